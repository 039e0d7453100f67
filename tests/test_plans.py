"""Physical plans: filters reach the scans, only needed columns are read, one exchange per count."""

import os

import pytest
from pyspark.sql import functions as F

from tapline.operators.aggregate import count_by_type_location
from tapline.plans import jobs
from tapline.plans.lake import Lake, read_snapshot
from tapline.sources.bronze import current_landing, json_scan
from tapline.sources.tables import SourceTables
from tapline.spec import BREWERIES


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored_silver(spark, data_dir):
    from tapline.session import new_run_dir

    tables = SourceTables(spark, os.path.join(data_dir, "sf0.001"))
    lake = Lake(new_run_dir(spark, "plans"))
    day = tables.bronze_lines.agg(F.max("run_date")).first()[0].isoformat()
    jobs.transform(spark, lake, tables.bronze_lines_of(day), day, jobs.LayerNames(), publish=False)
    return tables, lake, day


def test_run_date_filter_reaches_the_bronze_scan(spark, stored_silver):
    tables, _, day = stored_silver
    plan = plan_of(json_scan(current_landing(tables.bronze_lines_of(day))))
    assert f"EqualTo(run_date,{day})" in plan
    # The side that picks current landings reads no record text.
    assert "ReadSchema: struct<run_date:date,feed:string,fetch_id:bigint,landed_at:timestamp_ntz>" in plan


def test_gold_count_reads_three_columns_with_one_exchange(spark, stored_silver):
    _, lake, _ = stored_silver
    silver = read_snapshot(spark, lake.silver, BREWERIES.silver_schema, BREWERIES.silver_partitions)
    plan = plan_of(count_by_type_location(silver))
    # country and state are partition columns, so only brewery_type is read from the files.
    assert "ReadSchema: struct<brewery_type:string>" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_partition_filters_prune_silver(spark, stored_silver):
    _, lake, _ = stored_silver
    silver = read_snapshot(spark, lake.silver, BREWERIES.silver_schema, BREWERIES.silver_partitions)
    plan = plan_of(silver.filter(F.col("country") == "Valdoria").select("id"))
    assert "PartitionFilters: [isnotnull(country" in plan and "(country#" in plan
    assert "ReadSchema: struct<id:string>" in plan
