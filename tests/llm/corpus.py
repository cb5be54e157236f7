"""Synthetic test documents: text built from random syllables, plus edge-case rows."""

import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_arrow_table, make_dataframe

DOCS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, label int"
TABLE_SCHEMAS = {
    "documents": f"{DOCS_SCHEMA}, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

_SYLLABLES = "ka lo mi ren tu sha vé ö dan pi wes no gu ber".split()
_EDGE_CASE_FRAGMENTS = (
    *"   \n\n\t\r\v\x1c\x85\xa0\u180e\u2028\ufeff\0.,;:!?'\"(-/",
    *"a Th the ing s 's 'll 'T 7 2024 ½ é e\u0301 ß İ 日本語 😀 <s> <0x41> <|endoftext|>".split(),
)


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: random.Random, lines: int = 4) -> str:
    def make_sentence() -> str:
        return " ".join(random_words(rng, rng.randint(5, 14))).capitalize() + "."

    return "\n".join(f"{make_sentence()} {make_sentence()}" for _ in range(lines))


def random_edge_case_text(rng: random.Random, n_fragments: int) -> str:
    """Concatenate random fragments that tokenizers treat specially."""
    return "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=n_fragments))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Build rows with nulls, blanks, unusual characters, long text, and duplicate rows and IDs."""
    rng = random.Random(first_id)
    shared = prose(rng)
    texts = [None, "", " \t\r\n", "one", "É 😀 \x1c\x85  İ", shared, prose(rng, 3500)]
    rows = list(enumerate(texts, first_id))
    duplicates = [
        rows[0],
        rows[5],
        rows[5],
        (first_id + 5, prose(rng)),
        (first_id + 7, shared),
    ]
    return [
        *rows,
        *duplicates,
        (None, shared),
        (None, prose(rng)),
        (None, None),
        (-(2**63), shared),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    return make_dataframe(spark, list(rows), schema).repartition(3)


def listed(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, converting structs to tuples."""

    def convert_structs(value: object) -> object:
        if isinstance(value, dict):
            return tuple(map(convert_structs, value.values()))
        return (
            [convert_structs(item) for item in value]
            if isinstance(value, list)
            else value
        )

    return sort_rows(
        map(convert_structs, df.select(*columns or "*").toArrow().to_pylist())
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, repr(row)))


def write_corpus(output_dir: Path, **tables: Sequence[tuple]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
