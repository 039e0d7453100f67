"""A refresh from a live paged source: request pages, retry bad answers, resume after a stop, then publish.

The source is a function from requests to responses, so a job can ask a web
API (``web_source``) or anything else that answers by feed and page. Every
response is stored as it arrives. What to request next always follows from
the stored responses, so a stopped fetch goes on where it was, and no page
with a good response is requested again.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.operators.sequence import exclusive_offsets
from tapline.plans.jobs import LayerNames, refresh_from_lines
from tapline.plans.lake import Lake, land_lines, read_landed, read_or_empty
from tapline.plans.versions import new_refresh
from tapline.session import ship_package
from tapline.sources.pages import array_length, explode_elements, label_of
from tapline.sources.paged_api import fetch

log = logging.getLogger("tapline")

#: A page has failed after so many bad responses.
MOST_REQUESTS = 10
#: While a feed's end isn't known, so many further pages are requested at once.
PAGES_AHEAD = 4
RESPONSES = (
    "feed string, page int, request int, status int, body string, fetched_at timestamp_ntz, label string, n_elements int"
)

#: Answers ``(feed, page, request)``, the n-th request of a page, with ``status, body, fetched_at`` added.
Source = Callable[[DataFrame], DataFrame]


def web_source(spark: SparkSession, url_template: str, timeout: float = 30.0) -> Source:
    """A source that executors ask in parallel; ``{feed}`` and ``{page}`` in the template are filled in."""
    ship_package(spark)

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for requests in batches:
            for row in requests.itertuples(index=False):
                status, body = fetch(url_template.format(feed=row.feed, page=row.page), timeout, retries=0)
                fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
                yield pd.DataFrame([(row.feed, row.page, row.request, status, body, fetched_at)],
                                   columns=["feed", "page", "request", "status", "body", "fetched_at"])

    schema = "feed string, page int, request int, status int, body string, fetched_at timestamp_ntz"
    return lambda requests: requests.repartition("feed", "page").mapInPandas(answer, schema)


def page_outcomes(responses: DataFrame) -> DataFrame:
    """``feed, page, requests, label, records``, and ``last``: the first page of the feed that was empty or failed.

    The label is NULL while a page is still to be requested.
    """
    pages = responses.groupBy("feed", "page").agg(
        F.max("request").alias("requests"), F.max_by(F.struct("label", "n_elements"), "request").alias("latest")
    )
    bad = F.col("latest.label") == "failed"
    settled = pages.select(
        "feed", "page", "requests",
        F.when(~bad | (F.col("requests") >= MOST_REQUESTS), F.col("latest.label")).alias("label"),
        F.when(~bad, F.col("latest.n_elements")).alias("records"),
    )
    ends = F.when(F.col("label").isin("empty", "failed"), F.col("page"))
    return settled.withColumn("last", F.min(ends).over(Window.partitionBy("feed")))


def open_requests(responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """The requests ``(feed, page, request)`` that the fetch still needs, given all responses so far."""
    pages = page_outcomes(responses)
    again = pages.where("label IS NULL AND page < coalesce(last, page + 1)").select(
        "feed", "page", (F.col("requests") + 1).alias("request")
    )
    known = pages.groupBy("feed").agg(F.max("page").alias("highest"), F.max("last").alias("last"))
    start = F.coalesce(F.col("highest"), F.lit(0))
    further = feeds.select("feed").distinct().join(known, "feed", "left").where("last IS NULL").select(
        "feed", F.explode(F.sequence(start + 1, start + PAGES_AHEAD)).alias("page"), F.lit(1).alias("request")
    )
    return again.unionByName(further)


def fetch_pages(feeds: DataFrame, source: Source, path: str) -> DataFrame:
    """Request every feed's pages up to its first empty or failed one; all responses are kept at ``path``.

    Requests go out in waves, one for each open page, so a wave is one job
    whatever the number of feeds.
    """
    spark = feeds.sparkSession
    while True:
        wanted = open_requests(read_or_empty(spark, path, RESPONSES), feeds).checkpoint()
        if wanted.isEmpty():
            return spark.read.schema(RESPONSES).parquet(path) if feeds.take(1) else read_or_empty(spark, path, RESPONSES)
        answers = source(wanted).withColumn("n", array_length(F.col("body")).cast("int"))
        answers.withColumn("label", label_of(F.col("status"), F.col("n"))).select(
            "feed", "page", "request", "status", "body", "fetched_at", "label",
            F.when(F.col("label") != "failed", F.col("n")).alias("n_elements"),
        ).write.mode("append").parquet(path)


def fetched_records(responses: DataFrame, run_date: str, fetch_id: int) -> DataFrame:
    """The records of all ok pages before each feed's end as lines to land, numbered across its pages."""
    used = page_outcomes(responses).where("label = 'ok' AND page < last")
    offsets = exclusive_offsets(used.select("feed", "page", "records", F.col("requests").alias("request")), ["feed"], "page", "records")
    landed_at = responses.groupBy("feed").agg(F.max("fetched_at").alias("landed_at"))
    bodies = responses.select("feed", "page", "request", "body").join(offsets, ["feed", "page", "request"]).join(landed_at, "feed")
    return explode_elements(bodies, ["feed", "offset", "landed_at"]).select(
        F.lit(run_date).cast("date").alias("run_date"), "feed", F.lit(fetch_id).cast("long").alias("fetch_id"),
        (F.col("offset") + F.col("position")).alias("line_no"), "record", "landed_at",
    )


def live_refresh(spark: SparkSession, lake: Lake, feeds: DataFrame, source: Source, run_date: str, fetch_id: int = 1,
                 names: LayerNames | None = None) -> DataFrame:
    """Fetch ``feeds`` for ``run_date`` and rebuild and publish all layers, unless a page failed.

    Returns ``feed, page, requests, label, records`` for each page read, the
    feed's last one included. Feeds with a failed page are logged, and then no
    table changes. Calling it again with the same lake, run date and fetch
    goes on with the stored responses.
    """
    responses = fetch_pages(feeds, source, lake.path(f"responses/{run_date}/{fetch_id}"))
    pages = page_outcomes(responses).where("page <= last").drop("last").checkpoint()
    failed = pages.where("label = 'failed'")
    if failed.isEmpty():
        fresh = new_refresh(lake)
        land_lines(fetched_records(responses, run_date, fetch_id), fresh.landing)
        refresh_from_lines(spark, fresh, read_landed(spark, fresh.landing), run_date, names or LayerNames(), landed=True)
    else:
        for row in failed.orderBy("feed").toLocalIterator():
            log.error("fetch of %s for %s failed at page %s after %s requests", row.feed, run_date, row.page, row.requests)
    return pages
