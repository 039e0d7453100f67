"""Reports over the sample tables against plain counts."""

import pytest
from pyspark.sql import functions as F

from tapline.entrypoints import fetch_reports, history_reports, layers
from tapline.entrypoints.common import current_scan, sources
from tapline.operators.clean import normalize
from tapline.plans import jobs
from tapline.sources.pages import labelled_responses
from tapline.spec import BREWERIES


def test_trend_counts_every_id_once_a_day(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    trend = history_reports.daily_type_location_trend(spark, tables)
    got = trend.groupBy("run_date").agg(F.sum("breweries").alias("ids"))
    records = normalize(current_scan(sources(spark, tables), None).select("run_date", *BREWERIES.fields))
    wanted = records.groupBy("run_date").agg(F.count_distinct("id").alias("ids"))
    assert sorted(got.collect()) == sorted(wanted.collect())


def test_reconciliation_covers_every_date_and_fails_when_rows_are_lost(spark, data_dir, monkeypatch):
    tables = f"{data_dir}/sf0.001"
    report = layers.gold_reconciliation(spark, tables).collect()
    dates = {r.run_date for r in sources(spark, tables).bronze_lines.select("run_date").distinct().collect()}
    assert {r.run_date for r in report} == dates and all(r.balanced for r in report)
    lost = str(max(dates))
    read = jobs.read_history
    monkeypatch.setattr(jobs, "read_history", lambda *a: read(*a).filter(F.col("run_date") != lost))
    monkeypatch.setattr(jobs, "backfill", lambda *a, backfill=jobs.backfill, **k: backfill(*a, **k))
    with pytest.raises(RuntimeError, match=lost):
        layers.gold_reconciliation(spark, tables)


def test_request_plan_lists_the_pages_without_a_good_response(spark, data_dir):
    tables = sources(spark, f"{data_dir}/sf0.001")
    responses = labelled_responses(tables.directory_pages).collect()
    dates = {r.run_date for r in responses}
    attempts = {(r.feed, r.run_date, r.attempt) for r in [*responses, *tables.fetch_runs.collect()] if r.run_date in dates}
    wanted = set()
    for feed, day, attempt in attempts:
        mine = [r for r in responses if (r.feed, r.run_date) == (feed, day) and r.attempt <= attempt]
        labels = {r.page: r.label for r in sorted(mine, key=lambda r: (r.fetched_at, r.fetch_id))}
        end = min((p for p, label in labels.items() if label == "empty"), default=None)
        last = max(labels, default=0) if end is None else end - 1
        rows = {(p, "failed" if p in labels else "missing") for p in range(1, last + 1) if labels.get(p) != "ok"}
        rows |= {(last + 1, "next")} if end is None else set()
        current = attempt == max(a for f, d, a in attempts if (f, d) == (feed, day))
        wanted |= {(feed, day, attempt, page, reason, current) for page, reason in rows}
    got = [tuple(r) for r in fetch_reports.resume_request_plan(spark, f"{data_dir}/sf0.001").collect()]
    assert len(got) == len(wanted) and set(got) == wanted


def test_published_counts_ignore_what_arrived_later(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    lines = sources(spark, tables).bronze_lines
    sizes = {(r.run_date, r.landed_at, r.fetch_id, r.feed): r.n for r in lines.filter("trim(record) <> ''").groupBy(
        "run_date", "landed_at", "fetch_id", "feed").agg(F.count(F.lit(1)).alias("n")).collect()}
    wanted = {}
    for day in {key[0] for key in sizes}:
        seen = [key for key in sizes if key[0] <= day and key[1].date() <= day]
        shown = [max(key for key in seen if key[3] == feed) for feed in {key[3] for key in seen}]
        if shown:
            wanted[day] = (sum(sizes[k] for k in shown), sum(sizes[k] for k in shown if k[0] < day))
    got = layers.gold_as_published(spark, tables).groupBy("publish_date").agg(F.sum("brewery_count"), F.sum("stale_count"))
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == wanted
