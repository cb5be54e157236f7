"""Checks that prevent a restartable run from resuming another run's output."""

from hashlib import sha256
from itertools import zip_longest
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesieve.sources import files


class ChangedRunError(ValueError):
    """An output folder was begun from other input or with other settings."""


def claim_output(spark: SparkSession, output: str, **basis: object) -> str:
    """Bind an output folder to a run's inputs and settings, or raise an error listing mismatches.

    DataFrames are compared by :func:`fingerprint` and other values by ``repr``. Returns the run
    id, which is generated on the first call and stays the same across restarts.
    """
    digests = [_digest(value) for value in basis.values()]
    markers = [
        path.rsplit("-", 2)[1:] for path in files.glob_paths(spark, f"{output}/_RUN-*")
    ]
    for stored_digests, _ in markers:
        comparisons = zip_longest(
            basis, digests, stored_digests.split("."), fillvalue="job"
        )
        if mismatches := dict.fromkeys(
            name for name, current, stored in comparisons if current != stored
        ):
            raise ChangedRunError(
                f"{output} holds a run with other settings or input ({', '.join(mismatches)}); "
                "choose a new folder"
            )
    run_id = markers[0][1] if markers else uuid4().hex
    files.touch(spark, f"{output}/_RUN-{'.'.join(digests)}-{run_id}")
    return run_id


def fingerprint(df: DataFrame) -> tuple:
    """Return a fingerprint that identifies a DataFrame and is stable across processes.

    File-backed DataFrames are identified without a scan, by their query plan and each file's path,
    size and modification time. Other DataFrames are identified by row count and checksum.
    """
    if paths := files.input_paths(df):
        query_plan = df._jdf.queryExecution().analyzed().canonicalized().toString()
        return df.dtypes, query_plan, files.get_file_metadata(df.sparkSession, paths)
    checksum = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(28,0)"))
    return df.dtypes, *df.agg(F.count("*"), checksum).first()


def _digest(value: object) -> str:
    hash_input = fingerprint(value) if isinstance(value, DataFrame) else value
    return sha256(repr(hash_input).encode()).hexdigest()[:16]
