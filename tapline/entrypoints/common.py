"""Shared context of the entry functions: source tables, a fresh lake, run dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.plans.lake import Lake
from tapline.session import new_run_dir
from tapline.sources.bronze import current_landing, json_scan, scan_with_shape
from tapline.sources.tables import SourceTables


def sources(spark: SparkSession, sf_dir: str) -> SourceTables:
    return SourceTables(spark, sf_dir)


def fresh_lake(spark: SparkSession, name: str) -> Lake:
    return Lake(new_run_dir(spark, name))


def latest_landed_date(tables: SourceTables) -> str:
    """The latest run date that has landed bronze lines."""
    return tables.bronze_lines.agg(F.max("run_date")).first()[0].isoformat()


def landed_dates(tables: SourceTables, last: int) -> list[str]:
    """The ``last`` most recent landed run dates, oldest first."""
    rows = tables.bronze_lines.select("run_date").distinct().orderBy(F.col("run_date").desc()).limit(last).collect()
    return sorted(r.run_date.isoformat() for r in rows)


def first_unlanded_fetch_date(tables: SourceTables) -> str:
    """The earliest run date with page responses and no landed bronze; else the latest landed date."""
    landed = tables.bronze_lines.select("run_date").distinct()
    pending = tables.directory_pages.select("run_date").distinct().join(landed, "run_date", "left_anti")
    first = pending.agg(F.min("run_date")).first()[0]
    return first.isoformat() if first is not None else latest_landed_date(tables)


def current_scan(tables: SourceTables, run_date: str | None) -> DataFrame:
    """Typed scan of the current landings, of one run date or all."""
    return json_scan(current_landing(tables.bronze_lines_of(run_date)))


def current_objects(tables: SourceTables, run_date: str | None = None) -> DataFrame:
    """Typed scan rows whose line is a JSON object."""
    shaped = scan_with_shape(current_landing(tables.bronze_lines_of(run_date)))
    return shaped.filter("is_object").drop("is_object")
