"""Test every operator, stage and query on edge-case rows, column name conflicts and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ratesieve.llm import queries
from ratesieve.llm.line_quality import fit_line_quality
from ratesieve.llm.quality_rules import (
    apply_cutoffs,
    calibrate_cutoffs,
    compute_text_metrics,
)
from ratesieve.plans.restart import ChangedRunError
from tests.builders import make_arrow_table
from tests.llm.corpus import (
    TABLE_SCHEMAS,
    sort_rows,
    listed,
    make_edge_case_rows,
    write_corpus,
)

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "size",
        "items",
        "kept",
        "n_words",
        "shard",
        "slot",
        "secrets",
        "notices",
        "label",
    ),
    *(
        "count",
        "row",
        "rest",
        "rows",
        "group",
        "text_hash",
        "weight",
        "variant",
        "cutoffs",
        "hash",
    ),
    *("_record", "_doc_id", "__text_hash", "_lookup__doc_id", "_copies", "a.b c"),
)


def quality_rules(spark, docs, folder):
    metrics_df = compute_text_metrics(docs)
    labels_df = queries.read_training_labels(spark, folder, "quality")
    return apply_cutoffs(metrics_df, calibrate_cutoffs(metrics_df, labels_df))


def line_quality(spark, docs, folder):
    model = fit_line_quality(
        docs, queries.read_training_labels(spark, folder, "quality")
    )
    return queries.score_line_quality(docs, model)


def toxicity(spark, docs, folder):
    model = queries.fit_toxicity(
        docs, queries.read_training_labels(spark, folder, "toxic")
    )
    return queries.score_toxicity(docs, model)


def leaks(spark, docs, folder):
    return queries.find_leaks(docs, queries.read_table(spark, folder, "benchmark"))


OPERATORS = {
    "mixing": lambda _, docs, __: queries.plan_mix(docs, queries.rotating_weights),
    "simhash": lambda _, docs, __: queries.simhash_components(docs),
    "secrets": lambda _, docs, __: queries.find_secrets(docs),
    "licenses": lambda _, docs, __: queries.find_licenses(docs),
    "substrings": lambda _, docs, __: queries.remove_repeated_passages(docs),
    "shards": lambda _, docs, __: queries.assign_shards(docs, 3),
    **{step.__name__: step for step in (quality_rules, line_quality, toxicity, leaks)},
}
STAGES = {f"{name} stage": stage for name, stage in corpus_pipeline.STAGES}
STEPS = OPERATORS | STAGES
ROWS = [
    (*row, ("en", None)[n % 2], ("a", None, "")[n % 3], None)
    for n, row in enumerate(make_edge_case_rows())
]
ROWS += ROWS[3:6]


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    labels = [(row[0], n % 2, n % 3 or None) for n, row in enumerate(ROWS)]
    benchmark = [(1, "one"), (1, "one"), (None, None), (2, "")]
    edge_case_dir = write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=ROWS,
        labels=labels,
        benchmark=benchmark,
    )
    empty_dir = write_corpus(tmp_path_factory.mktemp("none"))

    def run_step(step, folder, extra_cols=()):
        docs = queries.read_table(spark, folder).withColumns(
            {c: F.lit("mine") for c in extra_cols}
        )
        return step(spark, docs, folder).toArrow()

    cases = {
        "odd": (edge_case_dir,),
        "clashing": (edge_case_dir, CONFLICTING_COLUMNS),
        "empty": (empty_dir,),
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (name, case): pool.submit(run_step, step, *args)
            for case, args in cases.items()
            for name, step in STEPS.items()
        }


@pytest.mark.parametrize("name", [*OPERATORS, "sharding stage"])
def test_returns_one_output_row_per_edge_case_row(outcomes, name):
    actual = outcomes[name, "odd"].result()
    assert sort_rows(zip(actual["doc_id"].to_pylist())) == sort_rows(
        row[:1] for row in ROWS
    )
    nullable_cols = {
        "usage",
        "component_id",
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
    }
    assert {
        column for column in actual.column_names if actual[column].null_count
    } <= nullable_cols


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stage_does_not_modify_retained_edge_case_rows(outcomes, name):
    actual = {tuple(row.values()) for row in outcomes[name, "odd"].result().to_pylist()}
    assert actual and actual <= set(ROWS)


@pytest.mark.parametrize("name", STEPS)
def test_extra_columns_pass_through_without_affecting_results(outcomes, name):
    baseline, conflicting = (
        outcomes[name, case].result() for case in ("odd", "clashing")
    )
    # For rows with the same id and text, which one is retained or ordered first is unspecified.
    deterministic_cols = [
        column for column in baseline.column_names if column not in ("lang", "source")
    ]
    rows = [
        table.select(deterministic_cols).to_pylist()
        for table in (baseline, conflicting)
    ]
    assert sorted(rows[0], key=repr) == sorted(rows[1], key=repr)
    if name != "simhash":
        passthrough_cols = set(CONFLICTING_COLUMNS) - set(baseline.column_names)
        assert all(
            set(conflicting[column].to_pylist()) == {"mine"}
            for column in passthrough_cols
        )


def test_sharding_stage_preserves_conflicting_columns_with_prefix(outcomes):
    actual = outcomes["sharding stage", "clashing"].result()
    for name in ("input_size", "input_shard", "input_slot"):
        assert set(actual[name].to_pylist()) == {"mine"}


@pytest.mark.parametrize("name", STEPS)
def test_empty_input_returns_empty_output_with_same_columns(outcomes, name):
    empty, baseline = (outcomes[name, case].result() for case in ("empty", "odd"))
    assert (empty.num_rows, empty.column_names) == (0, baseline.column_names)


def test_pipeline_handles_empty_input_and_skips_completed_stages(
    spark, tmp_path, output, monkeypatch
):
    folder = write_corpus(tmp_path)
    assert listed(corpus_pipeline.run(spark, folder, output)) == []
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, None) for n, _ in corpus_pipeline.STAGES]
    )
    assert listed(corpus_pipeline.run(spark, folder, output)) == []


@pytest.mark.parametrize("changed", [*TABLE_SCHEMAS, "settings"])
def test_pipeline_resume_rejects_changed_inputs_or_settings(
    spark, tmp_path, output, monkeypatch, changed
):
    folder = write_corpus(tmp_path)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", lambda _, docs, __: docs)])
    corpus_pipeline.run(spark, folder, output)
    if changed in TABLE_SCHEMAS:
        null_table = make_arrow_table([(None,) * 5], TABLE_SCHEMAS[changed])
        pq.write_table(null_table, tmp_path / f"{changed}.parquet")
    else:
        monkeypatch.setattr(queries, "LEAK_WINDOW", 5)
    with pytest.raises(ChangedRunError, match=rf"\({changed}\)"):
        corpus_pipeline.run(spark, folder, output)
