"""Streaming jobs fed out of order and restarted: results equal the batch jobs."""

import json
import re

from pyspark.sql import functions as F

from landed_frames import lines_frame
from test_pages import frame as pages_frame
from test_pages import page_rows, records

from tapline.operators.history import chosen_rows, directory_rows, merge_directory
from tapline.sources.bronze import current_landing, json_scan
from tapline.sources.pages import fetch_verdicts, resumed_records, status_report
from tapline.spec import BREWERIES
from tapline.streaming import jobs


def landing(run_date, feed, fetch_id, landed_at, items):
    return [(run_date, feed, fetch_id, n + 1, item, landed_at) for n, item in enumerate(items)]


# Landings made up for the test. Shard s1 of 01-01 is landed again on 01-04
# (replacing the first landing) and an older retry of it arrives last.
ARRIVALS = [
    landing("2026-01-01", "s1", 1, "2026-01-01 02:00:00", [{"id": "a", "brewery_type": "micro", "country": "X"},
                                                           {"id": "b", "brewery_type": "micro", "country": ""}]),
    landing("2026-01-02", "s1", 2, "2026-01-02 02:00:00", [{"id": "a", "brewery_type": "closed", "country": "X"},
                                                           "   ", '{"id":"cut"']),
    landing("2026-01-01", "s2", 3, "2026-01-01 02:30:00", [{"id": "c", "brewery_type": " Micro ", "country": "Y"}]),
    landing("2026-01-01", "s1", 4, "2026-01-04 08:00:00", [{"id": "a", "brewery_type": "brewpub", "country": "X"}]),
    landing("2026-01-01", "s1", 5, "2026-01-01 05:00:00", [{"id": "z", "brewery_type": "micro", "country": "Z"}]),
]


def feed_bronze(spark, run_dir):
    root = run_dir("stream-test")
    arrivals, store, checkpoint = f"{root}/arrivals", f"{root}/store", f"{root}/checkpoint"
    for batch in ARRIVALS:
        lines_frame(spark, batch).write.mode("append").parquet(arrivals)
        jobs.start_bronze_stream(spark, arrivals, store, checkpoint).awaitTermination()
    every = lines_frame(spark, [row for batch in ARRIVALS for row in batch])
    return store, every


def test_bronze_stream_equals_batch(spark, run_dir):
    store, every = feed_bronze(spark, run_dir)
    scan = json_scan(current_landing(every))
    silver = jobs.streamed_silver(spark, store)
    assert sorted((r.run_date, r.feed, r.line_no, r.id) for r in silver.collect()) == sorted(
        (r.run_date, r.feed, r.line_no, r.id) for r in scan.collect()
    )
    as_stored = scan.replace("", None, subset=["country", "state"])
    batch_gold = as_stored.groupBy("run_date", *BREWERIES.group_keys).agg(F.count(F.lit(1)).alias("brewery_count"))
    gold = jobs.streamed_gold(spark, store)
    assert sorted(map(tuple, gold.collect()), key=str) == sorted(map(tuple, batch_gold.collect()), key=str)
    chosen = chosen_rows(scan)
    empty = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in BREWERIES.fields)
                                  + ", first_seen date, last_seen date")
    expected = {r.id: (r.brewery_type, r.first_seen, r.last_seen)
                for r in merge_directory(empty, directory_rows(chosen)).collect()}
    got = {r.id: (r.brewery_type, r.first_seen, r.last_seen) for r in jobs.streamed_directory(spark, store).collect()}
    assert got == expected
    assert got["a"][0] == "closed" and "z" not in got


def test_directory_brings_rows_of_an_id_together_once(spark, run_dir):
    store, _ = feed_bronze(spark, run_dir)
    plan = jobs.streamed_directory(spark, store)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*\bid#", plan)) == 1


def test_page_stream_equals_batch(spark, run_dir):
    rows = page_rows(10, "s", 1, [(1, 200, records("a", 3)), (2, 429, json.dumps({"message": "slow"}))])
    rows += page_rows(11, "s", 2, [(2, 200, records("b", 2)), (3, 200, "[]")], 100)
    rows += page_rows(12, "t", 1, [(1, 200, records("c", 1))], 50)
    root = run_dir("page-stream-test")
    arrivals, store, checkpoint = f"{root}/arrivals", f"{root}/store", f"{root}/checkpoint"
    for chunk in (rows[3:], rows[:1], rows[1:3]):
        pages_frame(spark, chunk).write.mode("append").parquet(arrivals)
        jobs.start_page_stream(spark, arrivals, store, checkpoint, landing=f"{root}/landing").awaitTermination()
    every = pages_frame(spark, rows)
    assert sorted(map(tuple, jobs.streamed_records(spark, store).collect())) == sorted(
        map(tuple, resumed_records(every).collect())
    )
    assert sorted(map(tuple, jobs.streamed_verdicts(spark, store).collect())) == sorted(
        map(tuple, fetch_verdicts(status_report(every)).collect())
    )
