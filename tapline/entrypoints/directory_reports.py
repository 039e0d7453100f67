"""Reports on breweries rather than records: neighbours, merged entries and differences between sources."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.entrypoints.cleaning_reports import cleaned_silver
from tapline.entrypoints.common import fresh_lake, sources
from tapline.operators.aggregate import type_mix
from tapline.operators.comparison import record_differences
from tapline.operators.entity import canonical_ids, merge_entities
from tapline.operators.nearest import nearest_places
from tapline.operators.transform import cast_coordinates
from tapline.plans.catalog import publish_table
from tapline.plans.jobs import LayerNames, as_partition_values, backfill
from tapline.plans.lake import Lake
from tapline.sources.bronze import current_landing, json_scan
from tapline.sources.pages import combined_fetch_status, resumed_records
from tapline.spec import BREWERIES

log = logging.getLogger("tapline")


def nearest_brewery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every located brewery with the closest other one, wherever that is."""
    return nearest_places(cleaned_silver(spark, sf_dir, "nearest"))


def canonical_brewery_directory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The directory with one entry per brewery; the id mapping and counts without duplicates are stored beside it."""
    lake, database = fresh_lake(spark, "canonical"), LayerNames().silver_db
    silver = cleaned_silver(spark, sf_dir, "canonical-silver")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(lake.path(name))
        return spark.table(publish_table(spark, database, name, lake.path(name), rows.schema))

    ids = stored(canonical_ids(silver), "brewery_ids")
    merged = stored(merge_entities(silver, ids), "canonical_breweries")
    stored(merged.groupBy(*BREWERIES.group_keys).agg(F.count(F.lit(1)).alias(BREWERIES.count_column)), "canonical_counts")
    return merged


def refresh_source_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Breweries that come out differently from archived pages and from landed bronze."""
    tables = sources(spark, sf_dir)
    pages, keys = tables.archived_pages, ["feed", "run_date"]
    lines = current_landing(tables.bronze_lines.join(pages.select("run_date").distinct(), "run_date", "left_semi"))
    combined = combined_fetch_status(pages)
    landed = lines.select(*keys).distinct().withColumn("landed", F.lit(True))
    shards = combined[1].join(landed, keys, "left").checkpoint()
    for row in shards.where("NOT succeeded OR landed IS NULL").orderBy(*keys).toLocalIterator():
        log.warning("%s can't be compared for %s: %s", row.feed, row.run_date, row.problem or "nothing landed")
    both = shards.where("succeeded AND landed").select(*keys)

    def typed(records: DataFrame) -> DataFrame:
        rows = cast_coordinates(json_scan(records.join(both, keys, "left_semi")), BREWERIES)
        return as_partition_values(rows, BREWERIES.silver_partitions)

    return record_differences(typed(resumed_records(pages, combined)), typed(lines), ("from_pages", "from_bronze"))


def lake_dashboard_refresh(spark: SparkSession, sf_dir: str, lake: Lake | None = None) -> DataFrame:
    """The mix of brewery types per state, country and overall for every run date, from the lake's stored gold.

    With a ``lake`` that holds run dates already, only missing ones are built.
    """
    lake = lake or fresh_lake(spark, "dashboard")
    rows = type_mix(backfill(sources(spark, sf_dir), lake))
    rows.write.mode("overwrite").parquet(lake.path("dashboard"))
    return spark.table(publish_table(spark, LayerNames().gold_db, "type_mix", lake.path("dashboard"), rows.schema))
