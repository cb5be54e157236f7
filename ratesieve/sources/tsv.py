"""TSV exports that round-trip without corrupting data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from ratesieve.sources.versions import VersionedFolder

# Text is never trimmed, and is quoted per RFC 4180 if it contains a tab, quote or line break.
_TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "header": True,
    "encoding": "UTF-8",
    "nullValue": "NULL",
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Files with quoted line breaks are not splittable, so limit their size.
_MAX_ROWS_PER_FILE = 1_000_000


class TsvExport(VersionedFolder):
    """A folder of UTF-8 TSV files, each with a header. Nulls are written as ``NULL``."""

    def write(self, rows: DataFrame, order_by: Sequence[Column | str] = ()) -> str:
        """Export ``rows`` and return the folder. Reading files in name order preserves row order."""
        output_df = rows.orderBy(*order_by) if order_by else rows
        with self.new_version() as path:
            output_df.write.options(
                **_TSV_OPTIONS, maxRecordsPerFile=_MAX_ROWS_PER_FILE
            ).csv(path)
        return path

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the latest export. The literal string ``NULL`` is read as null."""
        reader = self.spark.read.schema(schema).options(
            **_TSV_OPTIONS, multiLine=True, mode="FAILFAST"
        )
        return reader.csv(self.current_versions()[-1].path)
