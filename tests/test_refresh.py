"""A whole refresh from page responses: lands, publishes, reruns cleanly, and refuses incomplete fetches."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tapline.plans import jobs, versions
from tapline.plans.lake import Lake
from tapline.sources.tables import SourceTables

DAY, BAD_DAY = dt.date(2026, 2, 1), dt.date(2026, 2, 2)
RUNS = "run_id bigint, feed string, run_date date, attempt int, trigger string, started_at timestamp_ntz, " \
       "ended_at timestamp_ntz, outcome string, resume_from_page int, error string"
PAGES = "fetch_id bigint, feed string, run_date date, attempt int, page int, url string, status int, body string, " \
        "fetched_at timestamp_ntz"
LINES = "run_date date, feed string, fetch_id bigint, line_no bigint, record string, landed_at timestamp_ntz"


def body(prefix, n, country):
    # Directory records made up for the test.
    return json.dumps([{"id": f"{prefix}{i}", "name": f"B{i}", "brewery_type": "micro", "country": country,
                        "state": "S"} for i in range(n)])


def write_sources(spark, root):
    t = dt.datetime(2026, 2, 1, 2, 0)
    runs = [(1, "f1", DAY, 1, "scheduled", t, t, "success", 1, None),
            (2, "f2", DAY, 1, "scheduled", t, None, None, 1, None),
            (3, "f2", DAY, 2, "retry", t, t, "success", 2, None),
            (4, "f1", BAD_DAY, 1, "scheduled", t, t, "success", 1, None)]
    pages = [(1, "f1", DAY, 1, 1, "u", 200, body("a", 3, "X"), t),
             (1, "f1", DAY, 1, 2, "u", 200, "[]", t + dt.timedelta(seconds=1)),
             (2, "f2", DAY, 1, 1, "u", 200, body("b", 2, "Y"), t),
             (3, "f2", DAY, 2, 2, "u", 200, body("c", 1, "Y"), t + dt.timedelta(minutes=5)),
             (3, "f2", DAY, 2, 3, "u", 200, "[]", t + dt.timedelta(minutes=6)),
             (4, "f1", BAD_DAY, 1, 1, "u", 500, '{"message":"oops"}', t)]
    spark.createDataFrame(runs, RUNS).write.parquet(f"{root}/fetch_runs.parquet")
    spark.createDataFrame(pages, PAGES).write.parquet(f"{root}/directory_pages.parquet")
    spark.createDataFrame([], LINES).write.parquet(f"{root}/bronze_lines.parquet")


def test_refresh_from_pages(spark, run_dir):
    root = run_dir("refresh-sources")
    write_sources(spark, root)
    tables = SourceTables(spark, root)
    lake = Lake(run_dir("refresh-lake"))
    names = jobs.LayerNames(bronze_db="rf_bronze", silver_db="rf_silver", gold_db="rf_gold")
    gold = sorted(map(tuple, jobs.refresh(tables, lake, DAY.isoformat(), names).collect()))
    assert gold == [("micro", "X", "S", 3), ("micro", "Y", "S", 3)]
    landed = spark.table("rf_bronze.landed_lines")
    assert landed.count() == 6
    assert sorted(r.fetch_id for r in landed.select("feed", "fetch_id").distinct().collect()) == [1, 3]
    assert spark.table("rf_bronze.breweries_raw").count() == 6
    again = sorted(map(tuple, jobs.refresh(tables, lake, DAY.isoformat(), names).collect()))
    assert again == gold and spark.table("rf_bronze.landed_lines").count() == 6
    with pytest.raises(jobs.FetchIncomplete, match="f1"):
        jobs.refresh(tables, lake, BAD_DAY.isoformat(), names)
    kept = sorted(map(tuple, spark.table("rf_gold.breweries_by_type_location")
                      .select("brewery_type", "country", "state", "brewery_count").collect()))
    assert kept == gold
    assert spark.table("rf_silver.breweries").filter(F.col("ingestion_date") == DAY).count() == 6


def test_a_refresh_that_fails_at_any_step_changes_no_layer(spark, run_dir, monkeypatch):
    root = run_dir("failing-sources")
    write_sources(spark, root)
    tables, lake = SourceTables(spark, root), Lake(run_dir("failing-lake"))
    names = jobs.LayerNames(bronze_db="ff_bronze", silver_db="ff_silver", gold_db="ff_gold")
    stored = ["ff_bronze.breweries_raw", "ff_bronze.landed_lines", "ff_silver.breweries", "ff_gold.breweries_by_type_location"]
    jobs.refresh(tables, lake, DAY.isoformat(), names)
    shown = lambda: [sorted(map(str, spark.table(t).collect())) for t in stored]
    before = shown()
    assert all(before)

    def broken(*args, **options):
        raise OSError("disk full")

    steps = [(jobs, "land_lines"), (jobs, "store_bronze"), (jobs, "to_silver"), (jobs, "count_by_type_location"),
             (jobs, "publish_version"), (versions, "_point_to")]
    for module, step in steps:
        with monkeypatch.context() as patch:
            patch.setattr(module, step, broken)
            with pytest.raises(OSError, match="disk full"):
                jobs.refresh(tables, lake, DAY.isoformat(), names, cleaning=True)
        assert shown() == before, step


def test_earlier_versions_stay_readable_and_can_be_restored(spark, run_dir):
    lake = Lake(run_dir("version-lake"))
    names = jobs.LayerNames(bronze_db="vv_bronze", silver_db="vv_silver", gold_db="vv_gold")
    at = dt.datetime(2026, 2, 1, 2, 0)

    def publish(day, ids):
        # Directory records made up for the test.
        lines = [(day, "f1", 1, n + 1, json.dumps({"id": i, "country": "X"}), at) for n, i in enumerate(ids)]
        jobs.refresh_from_lines(spark, versions.new_refresh(lake), spark.createDataFrame(lines, LINES), day.isoformat(), names)

    ids = lambda rows: sorted(r.id for r in rows.select("id").collect())
    publish(DAY, "ab")
    publish(BAD_DAY, "c")
    silver = jobs.published_layers(lake, names)[1]
    assert ids(spark.table("vv_silver.breweries")) == ["c"]
    assert ids(versions.read_version(spark, lake, silver, 1)) == ["a", "b"]
    assert versions.restore_version(spark, lake, 1, names.bronze_db) == 3
    assert ids(spark.table("vv_silver.breweries")) == ["a", "b"] == ids(spark.table("vv_bronze.breweries_raw"))
    with pytest.raises(ValueError, match="no version 9"):
        versions.restore_version(spark, lake, 9, names.bronze_db)
