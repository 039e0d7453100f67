"""Parallel reader for paged JSON APIs.

A Python data source (``tapline_paged_api``) requests pages of one or more
URL templates, one input partition per page range, so executors fetch in
parallel and each response becomes one row ``(source, page, status, body,
fetched_at)``. ``scan_paged_api`` reads in waves: it stores each wave once
(retries and later actions never fetch again), stops every source at its
first empty page, and fails when a source stops answering before it.

The transport is ``urllib``; ``file://`` templates let tests serve pages from
files without a server.
"""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.request
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tapline.session import new_run_dir, ship_package

RESPONSE_SCHEMA = "source string, page int, status int, body string, fetched_at timestamp_ntz"


class PageRange(InputPartition):
    def __init__(self, source: str, template: str, first: int, last: int):
        super().__init__((source, first, last))
        self.source, self.template, self.first, self.last = source, template, first, last


def _request(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Status and body of one request, both None if no whole response came."""
    try:
        if url.startswith("file://"):
            with open(url[len("file://"):], encoding="utf-8") as handle:
                return 200, handle.read()
        try:
            response = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except FileNotFoundError:
        return 404, None
    except (OSError, http.client.HTTPException):
        return None, None


def fetch(url: str, timeout: float, retries: int) -> tuple[int | None, str | None]:
    """A page's (status, body), asked for again after a growing pause while the source can't serve it.

    That is after lost connections and bodies cut short, which leave both
    values None, throttling (429) and server errors (from 500).
    """
    for attempt in range(retries + 1):
        status, body = _request(url, timeout)
        if status is not None and status != 429 and status < 500:
            break
        if attempt < retries:
            time.sleep(min(2.0**attempt, 30.0))
    return status, body


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.templates = json.loads(options["templates"])
        self.first = int(options.get("first_page", "1"))
        self.last = int(options["last_page"])
        self.per_partition = int(options.get("pages_per_partition", "8"))
        self.timeout = float(options.get("timeout", "30"))
        self.retries = int(options.get("retries", "2"))

    def partitions(self):
        ranges = []
        for source, template in sorted(self.templates.items()):
            for start in range(self.first, self.last + 1, self.per_partition):
                ranges.append(PageRange(source, template, start, min(start + self.per_partition - 1, self.last)))
        return ranges

    def read(self, partition: PageRange):
        for page in range(partition.first, partition.last + 1):
            status, body = fetch(partition.template.format(page=page), self.timeout, self.retries)
            fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
            yield (partition.source, page, status, body, fetched_at)
            if status == 200 and body is not None and body.strip() == "[]":
                return


class PagedApiSource(DataSource):
    """``spark.read.format('tapline_paged_api')`` with options ``templates`` (JSON
    object of source name to URL template with ``{page}``), ``first_page``,
    ``last_page``, ``pages_per_partition``, ``timeout`` and ``retries``."""

    @classmethod
    def name(cls) -> str:
        return "tapline_paged_api"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(dict(self.options))


class PagedFetchIncomplete(RuntimeError):
    """A source stopped serving pages, or had none that was empty within the pages asked for."""


def scan_paged_api(spark: SparkSession, templates: dict[str, str], wave_pages: int = 64,
                   max_pages: int | None = None, pages_per_partition: int = 8) -> DataFrame:
    """All responses of every source up to its first empty page.

    Fails when a source serves no page of a whole wave, or has no empty page
    within ``max_pages``, if given.
    """
    if not templates:
        return spark.createDataFrame([], RESPONSE_SCHEMA)
    ship_package(spark)
    spark.dataSource.register(PagedApiSource)
    store = new_run_dir(spark, "paged-api")
    pending = dict(templates)
    first = 1
    while pending and (max_pages is None or first <= max_pages):
        last = first + wave_pages - 1 if max_pages is None else min(first + wave_pages - 1, max_pages)
        wave = (
            spark.read.format(PagedApiSource.name())
            .option("templates", json.dumps(pending))
            .option("first_page", str(first))
            .option("last_page", str(last))
            .option("pages_per_partition", str(pages_per_partition))
            .load()
        )
        wave.write.mode("append").parquet(store)
        served = (
            spark.read.schema(RESPONSE_SCHEMA).parquet(store)
            .filter((F.col("page") >= first) & (F.col("status") == 200))
            .groupBy("source").agg(F.bool_or(F.trim(F.col("body")) == "[]").alias("ended"))
        )
        ended = {r.source: r.ended for r in served.collect()}
        silent = sorted(pending.keys() - ended.keys())
        if silent:
            raise PagedFetchIncomplete(f"no page from {first} to {last} was served: {', '.join(silent)}")
        pending = {k: v for k, v in pending.items() if not ended[k]}
        first = last + 1
    if pending:
        raise PagedFetchIncomplete(f"no empty page within {max_pages} pages: {', '.join(sorted(pending))}")
    responses = spark.read.schema(RESPONSE_SCHEMA).parquet(store)
    ends = (
        responses.filter((F.col("status") == 200) & (F.trim(F.col("body")) == "[]"))
        .groupBy("source")
        .agg(F.min("page").alias("_end"))
    )
    return responses.join(ends, "source").filter(F.col("page") <= F.col("_end")).drop("_end")
