"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns,
regardless of their names. See each operator's docstring for how it handles nulls, long texts,
duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ratesieve.llm import queries
from ratesieve.llm.decontamination import drop_contaminated
from ratesieve.llm.mixing import mix_sources
from ratesieve.llm.sharding import assign_shards, write_shards
from ratesieve.llm.simhash import drop_near_duplicates
from ratesieve.llm.toxicity import drop_toxic
from ratesieve.plans.restart import claim_output
from ratesieve.session import build_session
from ratesieve.sources.scratch import resolve_job_folder, scratch_scope
from ratesieve.sources.table import Table
from ratesieve.sources.versions import VersionedFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data. Empty texts are kept."""
    return drop_toxic(
        docs, queries.train_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each SimHash cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Empty texts are kept."""
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, queries.LEAK_WINDOW)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Texts with no words are dropped."""
    return mix_sources(
        docs, queries.rotating_weights, queries.MIX_BUDGET, queries.MAX_REPEATS
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and a unique ``slot`` to every row, including duplicates.

    Input columns with conflicting names are preserved with an ``input_`` prefix.
    """
    for name in docs.columns:
        if name.lower() in ("size", "shard", "slot"):
            new_name = f"input_{name}"
            while new_name.lower() in map(str.lower, docs.columns):
                new_name = f"input_{new_name}"
            docs = docs.withColumnRenamed(name, new_name)
    return assign_shards(docs, queries.SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the output of the last stage.

    Each stage writes a Parquet table named after the stage, in ``output`` or a new shared folder by
    default, and the next stage reads it back. Rerunning an interrupted job skips completed stages,
    but raises if the documents, labels, benchmark or settings have changed.
    """
    folder = resolve_job_folder(spark, "corpus", output)
    docs = queries.read_table(spark, sf_dir)
    tables = {
        name: queries.read_table(spark, sf_dir, name)
        for name in ("labels", "benchmark")
    }
    claim_output(spark, folder, documents=docs, **tables, settings=_get_settings())
    for name, stage in STAGES:
        table = Table(spark, f"{folder}/{name}")
        if not table.exists():
            with scratch_scope():
                table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs


def _get_settings() -> tuple:
    return (
        [name for name, _ in STAGES],
        (queries.FOLDS, queries.TOXICITY_THRESHOLD),
        (queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS),
        queries.LEAK_WINDOW,
        (queries.SOURCE_WEIGHTS, queries.MIX_BUDGET, queries.MAX_REPEATS),
        queries.SHARDS,
    )


def main() -> None:
    """Run the pipeline from the command line and write one output folder per shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the stages and the shards"
    )
    args, spark = parser.parse_args(), build_session()
    sharded_df = run(spark, args.data, args.output)
    with VersionedFolder(spark, f"{args.output}/shards").new_version() as path:
        write_shards(sharded_df, path)
    print(path)


if __name__ == "__main__":
    main()
