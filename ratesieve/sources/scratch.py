"""Materialize intermediate results in the shared folder so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ratesieve.session import is_local
from ratesieve.sources.files import OwnedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="ratesieve-")).as_uri())
    return sc.getCheckpointDir()


def resolve_job_folder(
    spark: SparkSession, job_name: str, output: str | None = None
) -> str:
    """Return ``output`` if given, otherwise a new path for the job under the shared folder."""
    return output or OwnedFolder(spark, get_shared_folder(spark), job_name).path


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Compute ``df`` once, write it to the shared folder and return the stored copy.

    The copy is deleted when the enclosing :func:`scratch_scope` ends, or else on application exit.
    Pass ``read_session`` to read it in another session and avoid a streaming session's settings.
    """
    spark = read_session or df.sparkSession
    with _scratch_folder(spark) as folder:
        df.write.parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


def iterate(df: DataFrame, step: Callable[[DataFrame], DataFrame | None]) -> DataFrame:
    """Repeatedly transform ``df`` with ``step`` until it returns ``None``.

    Each iteration is materialized, then deletes its own scratch data and the previous result.
    """
    spark, previous_folder = df.sparkSession, None
    while True:
        with _scratch_folder(spark) as folder, scratch_scope():
            if (next_df := step(df)) is None:
                return df
            next_df.write.parquet(folder.path)
        if previous_folder:
            previous_folder.remove()
        df = spark.read.schema(next_df.schema).parquet(folder.path)
        previous_folder = folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all data materialized inside a block or decorated function when it exits.

    Intended for jobs that write out their results: a lazy DataFrame would lose its input files.
    """
    folders: list[OwnedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def _scratch_folder(spark: SparkSession) -> Iterator[OwnedFolder]:
    """Yield a new folder, then register it for cleanup on scope or application exit."""
    folder = OwnedFolder(spark, get_shared_folder(spark), "scratch")
    try:
        yield folder
    finally:
        scope = _scope.get()
        if scope is None:
            folder.remove_at_exit()
        else:
            scope.append(folder)
