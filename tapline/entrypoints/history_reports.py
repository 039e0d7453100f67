"""Directory history across run dates: upserts, diffs, versions and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.entrypoints.common import current_scan, fresh_lake, latest_landed_date, sources
from tapline.operators import history as hist
from tapline.plans.lake import read_or_empty
from tapline.spec import BREWERIES
from tapline.sources.tables import SourceTables

DIRECTORY_SCHEMA = ", ".join(f"`{c}` string" for c in BREWERIES.fields) + ", first_seen date, last_seen date"


def _chosen(tables: SourceTables) -> DataFrame:
    """Chosen rows of every run date, materialized once in the shared checkpoint folder.

    The history reports read them twice (each date against the previous
    one); the checkpoint keeps the scan, parse and deduplication to one pass.
    """
    return hist.chosen_rows(current_scan(tables, None)).checkpoint()


def _steps(tables: SourceTables) -> DataFrame:
    return hist.date_steps(tables.bronze_lines.select("run_date"))


def read_directory(spark: SparkSession, path: str) -> DataFrame:
    """The stored directory table, empty when it does not exist yet."""
    return read_or_empty(spark, path, DIRECTORY_SCHEMA)


MERGED_SCHEMA = "run_date date, version long"


def merge_into_directory(spark: SparkSession, root: str, chosen: DataFrame) -> str:
    """Upsert the chosen rows of every run date not merged yet into the stored directory.

    Each merge writes the next version folder from the previous version and
    the new dates' rows, and records which run dates it merged; versions are
    never rewritten in place. Returns the folder of the current version.
    """
    log_path = f"{root}/_merged"
    merged = read_or_empty(spark, log_path, MERGED_SCHEMA)
    version = merged.agg(F.max("version")).first()[0] or 0
    pending = chosen.select("run_date").distinct().join(merged, "run_date", "left_anti")
    dates = [r.run_date for r in pending.collect()]
    if not dates:
        return f"{root}/v{version}"
    incoming = hist.directory_rows(chosen.filter(F.col("run_date").isin(dates)))
    target = f"{root}/v{version + 1}"
    hist.merge_directory(read_directory(spark, f"{root}/v{version}"), incoming).write.mode("overwrite").parquet(target)
    spark.createDataFrame([(d, version + 1) for d in dates], MERGED_SCHEMA).write.mode("append").parquet(log_path)
    return target


def latest_directory_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current directory: every id ever seen with its latest row and first/last run dates."""
    tables = sources(spark, sf_dir)
    lake = fresh_lake(spark, "directory")
    target = merge_into_directory(spark, lake.path("directory"), _chosen(tables))
    latest = latest_landed_date(tables)
    return read_directory(spark, target).withColumn(
        "present", F.col("last_seen") == F.lit(latest).cast("date")
    )


def snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids added, removed or changed against the previous run date."""
    tables = sources(spark, sf_dir)
    steps = _steps(tables)
    return hist.snapshot_diff(hist.paired_snapshots(_chosen(tables), steps))


def changed_field_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per run date and column, ids whose value changed since the previous run date."""
    tables = sources(spark, sf_dir)
    steps = _steps(tables)
    return hist.changed_field_counts(hist.paired_snapshots(_chosen(tables), steps), steps)


def type_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Breweries whose type changed, per (from, to) pair and run date."""
    tables = sources(spark, sf_dir)
    return hist.type_transitions(hist.paired_snapshots(_chosen(tables), _steps(tables)))


def directory_growth_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Directory size per country and run date with added and removed breweries."""
    tables = sources(spark, sf_dir)
    return hist.growth_by_country(hist.paired_snapshots(_chosen(tables), _steps(tables)))


def directory_scd2_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type-2 history: one row per version of every brewery."""
    tables = sources(spark, sf_dir)
    history = hist.scd2_history(_chosen(tables), _steps(tables))
    return history.select(
        "id", "version", "valid_from", "valid_to", "name", "brewery_type", "country", "state", "city", "phone",
        "website_url", "latitude", "longitude",
    )


def daily_type_location_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct breweries per country and type on every run date."""
    return hist.type_location_trend(_chosen(sources(spark, sf_dir)))
