"""Reports and jobs over fetch attempts and page responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.entrypoints.common import fresh_lake, sources
from tapline.plans import jobs
from tapline.sources import pages as pg
from tapline.sources.bronze import landing_report


def page_status_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Final response and label of every requested page, per fetch attempt."""
    return pg.status_report(sources(spark, sf_dir).directory_pages)


def fetch_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict of each fetch attempt from its own pages."""
    return pg.fetch_verdicts(pg.status_report(sources(spark, sf_dir).directory_pages))


def page_records_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per raw record of each attempt's ok pages before its end."""
    return pg.flatten_pages(sources(spark, sf_dir).directory_pages)


def resume_stopped_fetch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All attempts of a shard and run date combined into one numbered fetch."""
    return pg.resumed_records(sources(spark, sf_dir).directory_pages)


def resume_request_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per fetch attempt, the pages that a restart still has to request."""
    tables = sources(spark, sf_dir)
    return pg.pages_to_request(tables.fetch_runs, tables.directory_pages)


def page_overlap_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records returned on more than one page of the same combined fetch."""
    return pg.overlapping_records(pg.resumed_records(sources(spark, sf_dir).directory_pages))


def page_status_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Responses and pages per HTTP status, shard and run date."""
    return pg.status_counts(sources(spark, sf_dir).directory_pages)


def fetch_extract_to_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the complete fetches of every fetched run date as bronze JSON lines."""
    tables = sources(spark, sf_dir)
    lake = fresh_lake(spark, "extract")
    _, landed = jobs.extract(tables, lake)
    return landed.select("run_date", "feed", "fetch_id", "line_no", "record")


def run_attempt_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attempts per shard and run date, with their outcome and bronze landings."""
    tables = sources(spark, sf_dir)
    runs = tables.fetch_runs
    summary = runs.groupBy("feed", "run_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("started_at").alias("first_started_at"),
        F.max("ended_at").alias("last_ended_at"),
        F.max_by(F.coalesce(F.col("outcome"), F.lit("unknown")), F.struct("attempt", "run_id")).alias("final_outcome"),
        F.count(F.when(F.coalesce(F.col("outcome"), F.lit("")) != "success", 1)).alias("failed_attempts"),
    )
    landings = (
        landing_report(tables.bronze_lines)
        .groupBy("feed", "run_date")
        .agg(F.count(F.lit(1)).alias("landings"))
    )
    return summary.join(landings, ["feed", "run_date"], "left").select(
        "feed",
        "run_date",
        "attempts",
        "first_started_at",
        "last_ended_at",
        "final_outcome",
        "failed_attempts",
        F.coalesce(F.col("landings"), F.lit(0)).alias("landings"),
    )


def shard_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per shard: the latest landed, completely fetched and attempted run dates, and how far behind it is.

    ``run_dates_behind`` counts attempted run dates after the latest date that
    is either landed or completely fetched: dates a refresh still has to land.
    """
    tables = sources(spark, sf_dir)
    landed = tables.bronze_lines.groupBy("feed").agg(F.max("run_date").alias("last_landed_run_date"))
    _, status = pg.combined_fetch_status(tables.directory_pages)
    fetched = status.filter("succeeded").groupBy("feed").agg(F.max("run_date").alias("last_complete_fetch_run_date"))
    attempted = tables.fetch_runs.select("feed", "run_date").distinct()
    report = (
        attempted.groupBy("feed").agg(F.max("run_date").alias("last_attempted_run_date"))
        .join(landed, "feed", "full_outer")
        .join(fetched, "feed", "full_outer")
    )
    ready = F.greatest("last_landed_run_date", "last_complete_fetch_run_date")
    behind = (
        attempted.join(report.select("feed", ready.alias("_ready")), "feed")
        .filter(F.col("_ready").isNull() | (F.col("run_date") > F.col("_ready")))
        .groupBy("feed")
        .agg(F.count(F.lit(1)).alias("run_dates_behind"))
    )
    return report.join(behind, "feed", "left").select(
        "feed",
        "last_landed_run_date",
        "last_complete_fetch_run_date",
        "last_attempted_run_date",
        F.coalesce(F.col("run_dates_behind"), F.lit(0)).alias("run_dates_behind"),
    )


def page_retry_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per shard and run date: pages asked for, pages asked for more than once, responses and failures.

    Exact copies of a response count once; a failed response is a non-200
    or missing status.
    """
    pages = sources(spark, sf_dir).directory_pages
    responses = pages.groupBy("feed", "run_date", "fetch_id", "page", "fetched_at").agg(
        F.max(F.coalesce(F.col("status") != 200, F.lit(True)).cast("int")).alias("failed")
    )
    per_page = responses.groupBy("feed", "run_date", "page").agg(
        F.count(F.lit(1)).alias("tries"), F.sum("failed").alias("failed")
    )
    return per_page.groupBy("feed", "run_date").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("tries") > 1, 1)).alias("pages_retried"),
        F.sum("tries").cast("long").alias("responses"),
        F.sum("failed").cast("long").alias("failed_responses"),
        F.max("tries").cast("long").alias("max_tries"),
    )


def short_page_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per completed shard and run date: pages before the last one that hold fewer records than a full page.

    The page size is the ``per_page`` parameter of the request URL. Only the
    last page before the end may legitimately be short; earlier short pages
    hint at a source that truncated a response.
    """
    pages = sources(spark, sf_dir).directory_pages
    final, status = pg.combined_fetch_status(pages)
    size = F.regexp_extract(F.col("url"), r"[?&]per_page=([0-9]+)", 1).try_cast("int")
    usable = final.join(status.filter("succeeded").select("feed", "run_date", "end_page"), ["feed", "run_date"])
    before_last = usable.filter(F.col("page") < F.col("end_page") - 1)
    short = F.col("n_elements") < size
    return before_last.groupBy("feed", "run_date").agg(
        F.count(F.lit(1)).alias("pages_before_last"),
        F.count(F.when(short, 1)).alias("short_pages"),
        F.min(F.when(short, F.col("page"))).alias("first_short_page"),
        F.max(size).alias("page_size"),
    )
