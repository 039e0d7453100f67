"""A refresh from a live source that answers badly at first, stops and resumes."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tapline.plans import jobs, live_refresh
from tapline.plans.lake import Lake

NAMES = jobs.LayerNames(bronze_db="live_bronze", silver_db="live_silver", gold_db="live_gold")


def _source(spark, bodies, asked):
    """Answers the n-th request of a page with its n-th body, later ones with the last; None is a timeout."""
    at = dt.datetime(2026, 2, 1, 2, 0)
    rows = [(f, p, n + 1, n + 1 == len(b), None if x is None else 500 if x == "busy" else 200, x, at + dt.timedelta(seconds=n))
            for (f, p), b in bodies.items() for n, x in enumerate(b)]
    stored = spark.createDataFrame(rows, "feed string, page int, n int, last boolean, status int, body string, fetched_at timestamp_ntz")

    def answer(requests):
        asked.extend((r.feed, r.page, r.request) for r in requests.collect())
        same = (F.col("n") == F.col("request")) | F.col("last") & (F.col("n") < F.col("request"))
        found = requests.join(stored, ["feed", "page"]).where(same).drop("n", "last")
        return requests.join(found, ["feed", "page", "request"], "left")

    return answer


def test_a_stopped_refresh_goes_on_and_failed_pages_change_nothing(spark, run_dir):
    # Directory records made up for the test.
    page = lambda *ids: json.dumps([{"id": i, "country": "X", "state": "S", "brewery_type": "micro"} for i in ids])
    bodies = {
        ("f", 1): [None, "busy", page("a", "b")], ("f", 2): [page("c")[:-3], page("c")], ("f", 3): ["[]"], ("f", 4): [page("z")],
        ("g", 1): [page("d")], ("g", 2): [page(*"efgh")], ("g", 3): [page("i")], ("g", 4): [page("j")], ("g", 5): ["busy", "[]"],
    }
    feeds, lake, asked = spark.createDataFrame([("f",), ("g",)], "feed string"), Lake(run_dir("live")), []
    answer = _source(spark, bodies, asked)

    def stopping(requests):
        if len(asked) >= 8:
            raise ConnectionError("the job was stopped")
        return answer(requests)

    with pytest.raises(ConnectionError):
        live_refresh.live_refresh(spark, lake, feeds, stopping, "2026-02-01", names=NAMES)
    pages = live_refresh.live_refresh(spark, lake, feeds, answer, "2026-02-01", names=NAMES)
    expected = {("f", 1): (3, "ok", 2), ("f", 2): (2, "ok", 1), ("f", 3): (1, "empty", 0), ("g", 1): (1, "ok", 1), ("g", 2): (1, "ok", 4),
                ("g", 3): (1, "ok", 1), ("g", 4): (1, "ok", 1), ("g", 5): (2, "empty", 0)}
    assert {(r.feed, r.page): (r.requests, r.label, r.records) for r in pages.collect()} == expected
    assert len(asked) == len(set(asked)) and all((f, p, n + 1) not in asked for (f, p), (n, _, _) in expected.items())
    landed = spark.table("live_bronze.landed_lines").orderBy("feed", "line_no").collect()
    assert "".join(json.loads(r.record)["id"] for r in landed) == "abcdefghij"
    assert [r.line_no for r in landed] == [1, 2, 3, *range(1, 8)]
    gold = spark.table("live_gold.breweries_by_type_location")
    assert [r.brewery_count for r in gold.collect()] == [10]

    broken = _source(spark, bodies | {("g", 2): ["busy"]}, [])
    pages = live_refresh.live_refresh(spark, lake, feeds, broken, "2026-02-02", names=NAMES)
    assert [tuple(r) for r in pages.where("feed = 'g'").orderBy("page").collect()] == [("g", 1, 1, "ok", 1), ("g", 2, 10, "failed", None)]
    assert [r.brewery_count for r in gold.collect()] == [10] and spark.table("live_bronze.landed_lines").count() == 10


def test_a_web_source_answers_open_requests(spark, tmp_path):
    (tmp_path / "f-1.json").write_text("[1]")
    requests = spark.createDataFrame([("f", 1, 1), ("f", 2, 1)], "feed string, page int, request int")
    answers = live_refresh.web_source(spark, f"file://{tmp_path}/{{feed}}-{{page}}.json")(requests)
    assert {r.page: (r.status, r.body) for r in answers.collect()} == {1: (200, "[1]"), 2: (404, None)}
