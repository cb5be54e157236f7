"""Restartable pipeline from scraped text to the exported monthly report."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratesieve.plans.cleaning import repaired_currency
from ratesieve.plans.ingest import stage_lines
from ratesieve.plans.reports import MONTHLY_REPORT, publish_monthly_report
from ratesieve.plans.restart import ChangedRunError, claim_output
from ratesieve.policy import CleaningPolicy
from ratesieve.sources import files
from ratesieve.sources.flat_files import FlatFiles
from ratesieve.sources.inputs import input_path, read_input
from ratesieve.sources.lines import LandingFolder
from ratesieve.sources.scratch import scratch_scope
from ratesieve.sources.table import Table
from ratesieve.sources.tsv import TsvExport


class ExtractRun:
    """Land, stage, clean, repair and report on the scraped lines of an input folder.

    Reads the folder's ``extract_lines`` table, falling back to its flat files except ``ignored``.
    Each output folder belongs to one run. After an interruption, calling :meth:`run` on this or a
    new instance resumes from the last completed table. It raises if an input file has been
    modified, added or removed since the run started, including during the read.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_folder: str,
        output: str,
        as_of: date,
        currency: str,
        ignored: Sequence[str] = (),
    ):
        self.spark = spark
        self.input_folder = input_folder
        self.output = output
        self.policy = CleaningPolicy(as_of)
        self.currency = currency
        self.ignored = ignored
        run_id = self._claim()
        self.landing = LandingFolder(spark, f"{output}/landing", run_id)
        self.staging = Table(spark, f"{output}/staging", run_id=run_id)
        self.repaired = Table(spark, f"{output}/repaired")
        self.export = TsvExport(spark, f"{output}/{MONTHLY_REPORT}_tsv")

    @scratch_scope()
    def run(self) -> DataFrame:
        """Run the remaining steps, drop the landing and staging data, and return the report."""
        self._claim()
        if self.export.exists():
            report = Table(self.spark, f"{self.output}/{MONTHLY_REPORT}").read()
        else:
            report = publish_monthly_report(self._repaired_quotes(), self.output)
        self.landing.drop_run()
        self.staging.drop_run()
        return report

    def _claim(self) -> str:
        """Check that the current input and settings match the run's, and return the run id."""
        if files.glob_paths(self.spark, input_path(self.input_folder, "extract_lines")):
            lines = read_input(self.spark, self.input_folder, "extract_lines")
            source, self._read_lines = lines, lambda: lines
        else:
            flat_files = FlatFiles(self.spark, self.input_folder, self.ignored)
            source, self._read_lines = flat_files.wanted, flat_files.lines
        settings = {"policy": self.policy, "currency": self.currency}
        return claim_output(self.spark, self.output, files=source, **settings)

    def _repaired_quotes(self) -> DataFrame:
        if not self.repaired.exists():
            order_by = ["file_id", "line_no"]
            staged = self._staged_quotes()
            self.repaired.replace(
                repaired_currency(staged, self.policy, self.currency, order_by)
            )
        return self.repaired.read()

    def _staged_quotes(self) -> DataFrame:
        if not self.staging.exists():
            stage_lines(self._landed_lines(), self.staging, self.output)
        return self.staging.read()

    def _landed_lines(self) -> DataFrame:
        if not self.landing.exists():
            self.landing.write(self._read_lines())
            try:
                self._claim()
            except ChangedRunError:
                self.landing.drop_run()
                raise
        return self.landing.read()
