"""Access to the stored source tables of a fetch history.

``fetch_runs`` has one row per fetch attempt, ``directory_pages`` one row per
HTTP response, as does ``archived_pages`` for run dates that have landed, and
``bronze_lines`` one row per line of a landed bronze file.
They are Parquet tables below one folder; column pruning and filters reach
the scan because every reader below is a plain ``spark.read.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SourceTables:
    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(f"{self.root.rstrip('/')}/{name}.{self.fmt}")

    @property
    def fetch_runs(self) -> DataFrame:
        return self.table("fetch_runs")

    @property
    def directory_pages(self) -> DataFrame:
        return self.table("directory_pages")

    @property
    def archived_pages(self) -> DataFrame:
        return self.table("archived_pages")

    @property
    def bronze_lines(self) -> DataFrame:
        return self.table("bronze_lines")

    def bronze_lines_of(self, run_date: str | None) -> DataFrame:
        """Landed lines, restricted to one run date when given (pushed to the scan)."""
        lines = self.bronze_lines
        if run_date is not None:
            lines = lines.filter(F.col("run_date") == F.lit(run_date).cast("date"))
        return lines
