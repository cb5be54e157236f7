"""Read and write scraped lines as text files.

Each record holds ``file_id``, ``line_no``, ``source_id`` and the line, separated by tabs. Because
every record identifies its origin, the files are splittable, and a large scraped file does not
have to be processed by a single task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from ratesieve.sources.inputs import SCHEMAS
from ratesieve.sources.versions import VersionedFolder

# Field and record delimiters are percent-encoded, so quoting is disabled.
_ESCAPES = {"%": "%25", "\t": "%09", "\n": "%0A", "\r": "%0D", "\0": "%00"}
_CSV_OPTIONS = {"sep": "\t", "quote": "", "mode": "FAILFAST"}


def write_lines(lines: DataFrame, path: str, max_lines_per_file: int = 0) -> None:
    """Write ``lines`` as text files in a new folder. Null lines are written as empty strings."""
    line = F.coalesce("line_text", F.lit(""))
    escaped_line = _apply_replacements(
        line, _ESCAPES, only_if=line.rlike(f"[{''.join(_ESCAPES)}]")
    )
    records = lines.select(
        F.concat_ws("\t", "file_id", "line_no", "source_id", escaped_line)
    )
    records.write.option("maxRecordsPerFile", max_lines_per_file).text(path)


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read landed lines with their declared schema, using ``spark.read`` or ``spark.readStream``."""
    line = F.coalesce("line_text", F.lit(""))
    unescapes = {code: character for character, code in reversed(_ESCAPES.items())}
    records = reader.schema(SCHEMAS["extract_lines"]).options(**_CSV_OPTIONS).csv(path)
    return records.withColumn(
        "line_text", _apply_replacements(line, unescapes, only_if=line.contains("%"))
    )


class LandingFolder(VersionedFolder):
    """A landing folder that a job writes atomically."""

    def write(self, lines: DataFrame) -> None:
        """Write ``lines`` as a new version that supersedes any previous one."""
        with self.new_version() as path:
            write_lines(lines, path)

    def read(self) -> DataFrame:
        """Read the lines of the latest version."""
        return read_lines(self.spark.read, self.current_versions()[-1].path)


def _apply_replacements(
    text: Column, replacements: Mapping[str, str], only_if: Column
) -> Column:
    """Apply the replacements in order. The ``only_if`` guard skips the work for most lines."""
    result = text
    for old, new in replacements.items():
        result = F.replace(result, F.lit(old), F.lit(new))
    return F.when(only_if, result).otherwise(text)
