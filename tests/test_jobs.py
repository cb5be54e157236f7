"""Tests for batch job outputs, recovery after interruption, and idempotency."""

from datetime import date, datetime
from pathlib import Path

import pytest

from ratesieve.cli import main
from ratesieve.operators.validation import DataQualityError, require_unique
from ratesieve.plans import (
    cleaning,
    extract_run,
    ingest,
    maintenance,
    reports,
    staged_cleaning,
    stored_reports,
)
from ratesieve.plans.history import RevisionHistory
from ratesieve.plans.staged_cleaning import run_cleaning
from ratesieve.policy import CleaningPolicy
from ratesieve.schema import CENTRAL, QUOTE_KEY, RATES
from ratesieve.sources import files
from ratesieve.sources.inputs import read_input, working_table
from ratesieve.sources.table import Table
from tests.builders import (
    make_dataframe,
    make_message,
    make_quote,
    rate,
    series,
    write_inputs,
)
from tests.comparison import (
    assert_same_table,
    get_files_by_partition,
    is_plain_scan,
    collect_sorted_rows,
)

AS_OF = date(2022, 7, 15)
POLICY = CleaningPolicy(AS_OF)

WEEK_WITH_TYPO = series([100, 101, (101.5, 1020, 102.5), 103, 104])
WEEK_REPORT = [(1, "US DOLLAR", 2020, 3, 101.5, 102, 102.5)]
DIRTY = [
    *WEEK_WITH_TYPO,
    make_quote(6, "2020-03-02", 7, " us dollar"),
    make_quote(7, "2020-03-08", 7),
    make_quote(8, "2020-03-02", 7, "NAIRA"),
    make_quote(9, "2001-12-10", 7),
    (10, 1, date(2020, 3, 2), "EURO", 20, "March", rate(1), rate(1), rate(1)),
]
LINES = [
    (1, n, 1, text)
    for n, text in enumerate(
        [
            "Rate_Date,Currency",
            "<html>",
            None,
            *[",".join(map(str, q[2:])) for q in WEEK_WITH_TYPO],
        ]
    )
]
FEED = [
    make_message(1, "2022-06-02", "2020-03-02", 200),
    make_message(2, "2022-06-01", "2020-04-01", 300, currency="us dollar "),
    make_message(3, "2022-06-01", "2020-04-01", 400),
    make_message(3, "2022-06-01", "2020-04-01", 400),
    make_message(4, "2022-06-03", "2020-04-01", (None, 1, 1)),
]


def read_stored_rows(spark, output, name, *columns):
    return collect_sorted_rows(Table(spark, f"{output}/{name}").read(), *columns)


def read_exported_rows(output, name):
    parts = sorted(Path(output, name).glob("*/part-*"))
    return [
        line.split("\t") for part in parts for line in part.read_text().splitlines()
    ]


def interrupt(*_):
    raise InterruptedError


def test_import_splits_lines_between_staging_and_quarantine(spark, output):
    staged = ingest.import_lines(make_dataframe(spark, LINES, "extract_lines"), output)
    assert collect_sorted_rows(staged, "line_no") == [(n,) for n in range(3, 8)]
    assert read_stored_rows(spark, output, "quarantine") == [
        (1, 1, "field_count", "<html>")
    ]


def test_reload_overwrites_table_and_cleans_up_staging_data(spark, output):
    rows = [(2, *make_quote(1, "2020-03-02", 1)), (1, *make_quote(9, "2020-03-02", 2))]
    staged = make_dataframe(
        spark, [*rows, (1, *make_quote(5, "2020-03-02", 3, "x" * 51))], "staged_quotes"
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    for _ in range(2):
        ingest.load_working_table(staged, output)
    assert read_stored_rows(spark, output, "quotes", "id", CENTRAL) == [(1, 2), (2, 1)]
    assert read_stored_rows(spark, output, "quarantine", "row_no", "reason") == [
        (5, "too_long")
    ]
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_data_quality_errors_fail_job_before_write(spark, output):
    quotes = make_dataframe(
        spark,
        [make_quote(1, "2020-03-02", 1), make_quote(2, "2020-03-02", (1, None, 1))],
    )
    with pytest.raises(DataQualityError, match="null"):
        cleaning.write_repaired_table(quotes, POLICY, "US DOLLAR", output)
    assert not Path(output).exists()
    with pytest.raises(DataQualityError, match="repeated"):
        require_unique(quotes, QUOTE_KEY)


def test_repeated_outlier_pass_adds_no_duplicates(spark, output):
    quotes = make_dataframe(spark, series([100, 101, (10, 1020, 102.5), 103, 104]))
    passes = ["selling_rate", "buying_rate", CENTRAL, "buying_rate"]
    outliers = cleaning.collect_outliers(quotes, POLICY, "US DOLLAR", passes, output)
    assert collect_sorted_rows(outliers, "view_id", "found_by") == [(3, "buying_rate")]


def test_each_profile_is_exported_separately(spark, output):
    cleaning.export_profiles(make_dataframe(spark, DIRTY), POLICY, output)
    header = ["category", "observations"]
    assert read_exported_rows(output, "weekday")[:2] == [header, ["Monday", "5"]]
    assert read_exported_rows(output, "currency")[1:] == [
        ["US DOLLAR", "7"],
        ["EURO", "1"],
        ["NAIRA", "1"],
    ]
    assert read_exported_rows(output, "duplicates") == [
        header,
        ["Total", "8"],
        ["Distinct", "7"],
    ]
    assert read_exported_rows(output, "consistency") == [
        header,
        ["Consistent", "6"],
        ["Inconsistent", "1"],
    ]


def test_inverse_report_filters_by_currency_and_as_of_date(spark, output):
    closes = {"2019-12-02": 4, "2020-03-02": 5, "2020-03-20": 9}
    euro_quotes = [make_quote(0, day, value, "Euros") for day, value in closes.items()]
    quotes = make_dataframe(spark, euro_quotes + WEEK_WITH_TYPO)
    reports.inverse_change_report(quotes, "euro", date(2020, 3, 10), output)
    assert read_exported_rows(output, "inverse_change_report_tsv") == [
        [
            "source_id",
            "currency",
            "rate_year",
            "inverse_rate",
            "change_ratio",
            "change_rate",
        ],
        ["1", "EURO", "2019", "0.25", "NULL", "NULL"],
        ["1", "EURO", "2020", "0.2", "-0.2", "-20.00%"],
    ]


class TestStagedCleaning:
    LEDGER = [
        (1, 10, 9, 0),
        (2, 9, 9, 1),
        (3, 9, 8, 0),
        (4, 8, 7, 0),
        (5, 7, 7, 1),
        (6, 7, 6, 0),
    ]

    def test_resumed_run_matches_uninterrupted_run(
        self, spark, tmp_path, output, monkeypatch
    ):
        quotes = make_dataframe(spark, DIRTY)
        baseline_dir = str(tmp_path / "unbroken")
        assert (
            collect_sorted_rows(run_cleaning(quotes, POLICY, baseline_dir))
            == self.LEDGER
        )

        assert (
            collect_sorted_rows(run_cleaning(quotes, POLICY, output, stop_after=2))
            == self.LEDGER[:2]
        )
        monkeypatch.setattr(staged_cleaning, "drop_invalid_dates", interrupt)
        run_cleaning(quotes, POLICY, output, stop_after=4)
        monkeypatch.setattr(staged_cleaning, "keep_first", lambda *_, **__: interrupt())
        assert collect_sorted_rows(run_cleaning(quotes, POLICY, output)) == self.LEDGER
        assert read_stored_rows(spark, output, "cleaned") == read_stored_rows(
            spark, baseline_dir, "cleaned"
        )
        assert read_stored_rows(spark, output, "cleaned") == collect_sorted_rows(
            cleaning.clean(quotes, POLICY)
        )

    def test_stage_without_ledger_entry_is_rerun(self, spark, output, monkeypatch):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "append", lambda *_, **__: interrupt())
            patch.setattr(
                staged_cleaning, "drop_invalid_dates", lambda df, *_: df.limit(1)
            )
            run_cleaning(make_dataframe(spark, DIRTY), POLICY, output)
        assert (
            collect_sorted_rows(
                run_cleaning(make_dataframe(spark, DIRTY), POLICY, output)
            )
            == self.LEDGER
        )

    def test_stage_can_drop_all_rows(self, spark, output):
        ledger = run_cleaning(
            make_dataframe(spark, [make_quote(1, "2020-03-02", 7, "naira")]),
            POLICY,
            output,
        )
        assert collect_sorted_rows(ledger)[1:4] == [
            (2, 1, 1, 1),
            (3, 1, 0, 0),
            (4, 0, 0, 0),
        ]

    def test_resume_rejects_changed_settings(self, spark, output):
        run_cleaning(make_dataframe(spark, DIRTY), POLICY, output, stop_after=1)
        with pytest.raises(ValueError, match="other settings"):
            run_cleaning(
                make_dataframe(spark, DIRTY), CleaningPolicy(date(2020, 1, 1)), output
            )

    def test_resume_rejects_changed_input(self, spark, tmp_path_factory, output):
        first_dir, second_dir = (
            write_inputs(tmp_path_factory.mktemp("in"), rate_quotes=DIRTY[:size])
            for size in (3, 9)
        )
        run_cleaning(
            read_input(spark, first_dir, "rate_quotes"), POLICY, output, stop_after=1
        )
        with pytest.raises(ValueError, match="input"):
            run_cleaning(read_input(spark, second_dir, "rate_quotes"), POLICY, output)


class TestExtractRun:
    @pytest.fixture
    def new_run(self, spark, tmp_path, output):
        data_dir = write_inputs(tmp_path, extract_lines=LINES)
        return lambda: extract_run.ExtractRun(
            spark, data_dir, output, AS_OF, "US DOLLAR"
        )

    def test_resumes_after_interruption_and_cleans_up_own_staging_data(
        self, new_run, monkeypatch
    ):
        run = new_run()
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(extract_run, "repaired_currency", interrupt)
            run.run()
        assert run.staging.exists()

        other_run_file = Path(
            run.staging.path, "00000000-full-of-another-run", "note.txt"
        )
        other_run_file.parent.mkdir()
        other_run_file.write_text("kept")

        monkeypatch.setattr(extract_run, "stage_lines", interrupt)
        assert collect_sorted_rows(new_run().run()) == WEEK_REPORT
        assert list(Path(run.staging.path).rglob("*")) == [
            other_run_file.parent,
            other_run_file,
        ]
        assert not list(Path(run.landing.path).iterdir())
        assert read_stored_rows(run.spark, run.output, "quarantine", "line_text") == [
            ("<html>",)
        ]
        assert (
            read_exported_rows(run.output, "monthly_report_tsv")[1][-1] == "102.500000"
        )

    def test_restart_skips_completed_steps(self, new_run, monkeypatch):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(extract_run, "publish_monthly_report", interrupt)
            new_run().run()
        monkeypatch.setattr(extract_run, "repaired_currency", interrupt)
        assert collect_sorted_rows(new_run().run()) == WEEK_REPORT
        monkeypatch.setattr(extract_run, "publish_monthly_report", interrupt)
        assert collect_sorted_rows(new_run().run()) == WEEK_REPORT


class TestRepeatedMaintenance:
    @pytest.fixture
    def table(self, spark, output):
        table = working_table(spark, f"{output}/quotes")
        table.replace(make_dataframe(spark, series([100, 101])))
        return table

    def test_fixes_are_idempotent(self, spark, table):
        early = datetime(2022, 1, 1)
        late = datetime(2022, 1, 2)
        fixes = [
            (9, 1, early, "update", rate(1), rate(1), rate(1), None),
            (1, 1, late, "update", None, rate(2), None, None),
            (2, 1, late, "update", None, rate(3), None, None),
            (3, 2, early, "delete", None, None, None, None),
            (4, 77, late, "update", rate(4), None, None, None),
        ]
        for _ in range(2):
            maintenance.apply_updates(
                table, make_dataframe(spark, fixes, "quote_fixes")
            )
            maintenance.apply_deletions(
                table, make_dataframe(spark, fixes, "quote_fixes")
            )
            assert collect_sorted_rows(table.read(), "id", *RATES) == [
                (1, 99.5, 3, 100.5)
            ]

    def test_fixes_rewrite_only_affected_partitions_and_are_visible_downstream(
        self, spark, tmp_path, output
    ):
        table = working_table(spark, f"{output}/rate_quotes")
        fix_time = datetime(2022, 1, 1)
        table.replace(
            make_dataframe(
                spark, [make_quote(n, f"201{n}-03-02", 99 + n) for n in (1, 2, 3, 4)]
            )
        )
        files_before = get_files_by_partition(table.read())
        contents_before = {
            path: path.read_bytes() for path in Path(table.path).rglob("*.parquet")
        }
        fixes = [
            (1, 1, fix_time, "update", None, rate(100), None, None),
            (2, 2, fix_time, "update", None, rate(7), None, None),
            (3, 3, fix_time, "delete", None, None, None, None),
        ]
        main(
            [
                "fix",
                "--data",
                write_inputs(tmp_path, quote_fixes=fixes),
                "--output",
                output,
            ]
        )

        quotes = read_input(spark, output, "rate_quotes")
        assert collect_sorted_rows(quotes, "id", CENTRAL) == [
            (1, 100),
            (2, 7),
            (4, 103),
        ]
        assert is_plain_scan(quotes)
        assert all(
            path.read_bytes() == content for path, content in contents_before.items()
        )
        files_after = get_files_by_partition(quotes)
        assert {
            year: files_after[year] == files_before[year] for year in files_after
        } == {
            2011: True,
            2012: False,
            2014: True,
        }
        assert read_stored_rows(
            spark, output, "fix_log", "fix_id", "outcome", "old_central_rate"
        ) == [
            (1, "unchanged", 100),
            (2, "updated", 101),
            (3, "deleted", 102),
        ]

    def test_append_is_idempotent(self, spark, table):
        feed = make_dataframe(spark, FEED, "quote_feed")
        assert collect_sorted_rows(
            maintenance.append_missing(table, feed), "id", CENTRAL
        ) == [(3, 300)]
        assert maintenance.append_missing(table, feed).isEmpty()
        assert collect_sorted_rows(table.read(), "id", CENTRAL) == [
            (1, 100),
            (2, 101),
            (3, 300),
        ]

    def test_merge_is_idempotent(self, spark, output):
        table = maintenance.daily_table(spark, f"{output}/daily")
        table.replace(
            make_dataframe(spark, series([100, 101])).select(*QUOTE_KEY, *RATES)
        )
        feed = make_dataframe(spark, FEED, "quote_feed")
        quarantine = Table(spark, f"{output}/quarantine")
        first = collect_sorted_rows(
            maintenance.merge_feed(table, feed, quarantine), CENTRAL, "change_kind"
        )
        assert first == [(101, "unchanged"), (200, "updated"), (400, "inserted")]
        second = collect_sorted_rows(
            maintenance.merge_feed(table, feed, quarantine), CENTRAL, "change_kind"
        )
        assert second == [(value, "unchanged") for value, _ in first]
        assert collect_sorted_rows(quarantine.read(), "message_id", "reason") == [
            (4, "missing_value")
        ]

    def test_small_merge_is_atomic_and_touches_only_affected_partitions(
        self, spark, output
    ):
        table = maintenance.daily_table(spark, f"{output}/daily")
        table.replace(
            make_dataframe(spark, series(range(10, 910), "2018-01-01")).select(
                *QUOTE_KEY, *RATES
            )
        )
        feed = make_dataframe(spark, FEED, "quote_feed")
        quarantine = Table(spark, f"{output}/quarantine")
        contents_before = {
            path: path.read_bytes() for path in Path(table.path).rglob("*.parquet")
        }
        files_before = get_files_by_partition(table.read())

        with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(
                files, "touch", lambda _, path: "daily" in path and interrupt()
            )
            maintenance.merge_feed(table, feed, quarantine)
        assert collect_sorted_rows(table.read(), CENTRAL) == [
            (value,) for value in range(10, 910)
        ]

        assert maintenance.merge_feed(table, feed, quarantine).count() == 900
        assert all(
            path.read_bytes() == content for path, content in contents_before.items()
        )
        files_after = get_files_by_partition(table.read())
        assert [
            year
            for year in (2018, 2019, 2020)
            if files_after[year] != files_before[year]
        ] == [2020]
        assert is_plain_scan(table.read())

        for path in contents_before:
            # Corrupt the original files so that the merge fails if it reads any of them.
            path.write_text("unreadable")
        maintenance.merge_feed(table, feed, quarantine)
        assert get_files_by_partition(table.read()) == files_after

    def test_history_merges_late_messages_idempotently(self, spark, output):
        history = RevisionHistory(spark, output)
        history.start(make_dataframe(spark, series([100])))
        unchanged_message = make_message(5, "2022-06-09", "2020-03-02", 100)
        late_messages = [
            make_message(n, "2022-06-05", "2020-03-02", value)
            for n, value in ((2, 105), (1, 999))
        ]
        for batch in ([unchanged_message], late_messages, late_messages):
            history.merge(make_dataframe(spark, batch, "quote_feed"))
        june_5 = datetime(2022, 6, 5)
        june_9 = datetime(2022, 6, 9)
        columns = ("version_no", "message_id", "valid_from", "valid_to", CENTRAL)
        assert sorted(history.versions.read().select(*columns).collect()) == [
            (1, None, None, june_5, 100),
            (2, 2, june_5, june_9, 105),
            (3, 5, june_9, None, 100),
        ]
        assert collect_sorted_rows(history.known_at(june_5), CENTRAL) == [(105,)]
        assert [len(table.current_versions()) for table in vars(history).values()] == [
            3,
            3,
        ]

    def test_history_recovers_from_interruption_between_table_writes(
        self, spark, output
    ):
        history = RevisionHistory(spark, output)
        history.start(make_dataframe(spark, series([100])))
        first_batch, second_batch = (
            make_dataframe(
                spark, [make_message(n, f"2022-06-0{n}", "2020-03-02", n)], "quote_feed"
            )
            for n in (2, 1)
        )
        with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(history.statements, "append", interrupt)
            history.merge(first_batch)
        for batch in (first_batch, second_batch):
            RevisionHistory(spark, output).merge(batch)
        assert collect_sorted_rows(history.versions.read(), "version_no", CENTRAL) == [
            (1, 100),
            (2, 1),
            (3, 2),
        ]

    def test_monthly_refresh_is_idempotent(self, spark, output):
        quotes = make_dataframe(
            spark, [*series([100, 101]), make_quote(3, "2020-02-03", 50)]
        )
        monthly = maintenance.monthly_table(spark, output)
        maintenance.build_monthly_table(monthly, quotes)
        first, second = (
            maintenance.refresh_monthly_table(
                monthly, quotes, make_dataframe(spark, FEED, "quote_feed")
            )
            for _ in range(2)
        )
        actual = collect_sorted_rows(
            first, "rate_month", "avg_central_rate", "refreshed"
        )
        assert actual == [(2, 50, False), (3, 150.5, True), (4, 400, True)]
        assert_same_table(second, first)
        assert is_plain_scan(second) and get_files_by_partition(
            second
        ) == get_files_by_partition(first)


class TestCommandLine:
    def test_lists_queries(self, capsys):
        main(["list"])
        assert "dollar_monthly_report" in capsys.readouterr().out

    def test_writes_query_result(self, spark, tmp_path, output):
        data_dir = write_inputs(tmp_path, rate_quotes=DIRTY)
        main(["query", "duplicate_summary", "--data", data_dir, "--output", output])
        assert read_stored_rows(spark, output, "result") == [
            ("Distinct", 9),
            ("Total", 10),
        ]

    def test_builds_report_from_flat_files(self, spark, tmp_path, output):
        source_dir = tmp_path / "scraped" / "source_id=1"
        source_dir.mkdir(parents=True)
        (source_dir / "rates.csv").write_text(
            "\n".join(line[3] or "" for line in LINES)
        )
        path_args = ["--data", str(source_dir.parent), "--output", output]
        main(["extract-run", *path_args, "--as-of", "2022-07-15"])
        assert read_stored_rows(spark, output, "monthly_report") == WEEK_REPORT

    def test_query_filters_by_currency_and_as_of_date(self, spark, tmp_path, output):
        closes = {"2019-12-02": 4, "2020-03-02": 5, "2020-03-20": 9}
        euro_quotes = [
            make_quote(0, day, value, "Euros") for day, value in closes.items()
        ]
        path_args = [
            "--data",
            write_inputs(tmp_path, rate_quotes=euro_quotes),
            "--output",
            output,
        ]
        filter_args = ["--currency", "euro", "--as-of", "2020-03-10"]
        main(["query", "dollar_yearly_change_report", *path_args, *filter_args])
        actual = read_stored_rows(
            spark, output, "result", "currency", "rate_year", "change_rate"
        )
        assert actual == [("EURO", 2019, None), ("EURO", 2020, "25.00%")]

    def test_loads_user_files_and_builds_yearly_reports(
        self, spark, tmp_path, output, monkeypatch
    ):
        rows = [
            make_quote(0, "2019-12-02", 80),
            *WEEK_WITH_TYPO,
            make_quote(0, "2020-03-20", 7),
        ]
        records = [
            ",".join(map(str, row[2:])).replace("US DOLLAR", "Euros") for row in rows
        ]
        input_dir = tmp_path / "own"
        working_dir = str(tmp_path / "working")
        (input_dir / "source_id=3").mkdir(parents=True)
        (input_dir / "a.csv").write_text(
            "\r\n".join(["Rate_Date,Currency", '"broken', *records])
        )
        (input_dir / "source_id=3" / "b.csv").write_text(
            "2020-03-02,NULL,2020,March,1,2,3"
        )
        for _ in range(2):
            main(
                [
                    "load",
                    "--data",
                    str(input_dir),
                    "--output",
                    working_dir,
                    "--source-id",
                    "1",
                ]
            )
        loaded = read_stored_rows(
            spark, working_dir, "rate_quotes", "id", "source_id", CENTRAL
        )
        assert (loaded[:2], loaded[6:]) == (
            [(1, 1, 80), (2, 1, 100)],
            [(7, 1, 7), (8, 3, 2)],
        )
        ((path, text),) = read_stored_rows(
            spark, working_dir, "quarantine", "path", "line_text"
        )
        assert (Path(path).name, text) == ("a.csv", '"broken')

        command = [
            "reports",
            "--data",
            working_dir,
            "--output",
            output,
            "--currency",
            "euro",
        ]
        main([*command, "--as-of", "2020-03-10"])
        assert read_exported_rows(output, "yearly_change_report_tsv")[1:] == [
            ["1", "EURO", "2019", "80.000000", "NULL", "NULL"],
            ["1", "EURO", "2020", "102.000000", "0.275", "27.50%"],
        ]
        other_reports = (
            "monthly_report",
            "inverse_change_report",
            "yearly_median_report",
        )
        assert [
            len(read_exported_rows(output, f"{name}_tsv")) for name in other_reports
        ] == [3, 3, 3]

        monkeypatch.setattr(stored_reports, "write_repaired_table", interrupt)
        main([*command, "--as-of", "2020-03-10"])
        with pytest.raises(ValueError, match="other settings"):
            main([*command, "--as-of", "2020-03-31"])
