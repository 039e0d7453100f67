"""The lake's jobs: extract pages to bronze, bronze to silver, silver to gold.

Each job reads only what Spark can prune and push down, writes one
snapshot, publishes it and logs its row counts through ``observe`` so that
counting never rescans the data.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.operators.aggregate import count_by_type_location, preview_rows
from tapline.operators.clean import REASONS, clean
from tapline.operators.transform import to_silver
from tapline.plans.catalog import drop_published, publish_table, quote
from tapline.plans.lake import (
    LANDED_SCHEMA,
    LANDING_LOG_SCHEMA,
    Lake,
    land_lines,
    log_landings,
    read_landed,
    read_or_empty,
    read_snapshot,
    write_raw_records,
    write_snapshot,
)
from tapline.plans.versions import PublishedLayer, RefreshFolders, new_refresh, publish_version
from tapline.sources.bronze import current_landing, json_scan
from tapline.sources.pages import combined_fetch_status, resumed_records
from tapline.sources.tables import SourceTables

log = logging.getLogger("tapline")

REJECTED_SCHEMA_EXTRA = T.StructField("reasons", T.ArrayType(T.StringType()), True)


class FetchIncomplete(RuntimeError):
    """A shard and run date has no complete fetch; nothing was written."""


@dataclass(frozen=True)
class LayerNames:
    """Catalog names of the published layers."""

    bronze_db: str = "directory_bronze"
    silver_db: str = "directory_silver"
    gold_db: str = "directory_gold"
    bronze_table: str = "breweries_raw"
    silver_table: str = "breweries"
    gold_table: str = "breweries_by_type_location"
    rejected_table: str = "breweries_rejected"
    landed_table: str = "landed_lines"


def _count_while(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _observed_rows(obs: Observation) -> int:
    """Rows seen by an observation; a write of no rows reports no metrics at all."""
    try:
        return obs.get.get("rows", 0)
    except Py4JJavaError:
        return 0


def landing_fetch_ids(tables: SourceTables, pages: DataFrame) -> DataFrame:
    """Per (feed, run_date): the largest fetch attempt id that has pages."""
    with_pages = pages.select(F.col("fetch_id").alias("run_id")).distinct()
    return (
        tables.fetch_runs.join(with_pages, "run_id", "left_semi")
        .groupBy("feed", "run_date")
        .agg(F.max("run_id").alias("fetch_id"))
    )


def fetched_lines(tables: SourceTables, pages: DataFrame, combined: tuple[DataFrame, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The records of every complete fetch as lines to land, and the landing of each of its shards.

    A shard whose source was empty has a landing without lines.
    """
    final, status = combined
    landed_at = final.groupBy("feed", "run_date").agg(F.max("fetched_at").alias("landed_at"))
    landings = (
        status.filter("succeeded").select("feed", "run_date")
        .join(landing_fetch_ids(tables, pages), ["feed", "run_date"])
        .join(landed_at, ["feed", "run_date"])
    )
    lines = resumed_records(pages, combined).join(landings, ["feed", "run_date"])
    return lines.select("run_date", "feed", "fetch_id", "line_no", "record", "landed_at"), landings


def log_fetches(combined: tuple[DataFrame, DataFrame]) -> None:
    """Log the records of each complete shard and run date, and where the others failed."""
    final, status = combined
    # Records per shard come from the page metadata: the ok pages below each end page.
    fetched = (
        final.join(status.filter("succeeded").select("feed", "run_date", "end_page"), ["feed", "run_date"])
        .filter(F.col("page") < F.col("end_page"))
        .groupBy("feed", "run_date")
        .agg(F.sum("n_elements").alias("records"))
    )
    totals = fetched.agg(F.count(F.lit(1)).alias("shards"), F.sum("records").alias("records")).first()
    log.info("records fetched: %s from %s complete shards and run dates", totals.records, totals.shards)
    for row in fetched.orderBy("run_date", "feed").toLocalIterator():
        log.info("records fetched for %s on %s: %s", row.feed, row.run_date, row.records)
    failed = status.filter(~F.col("succeeded"))
    for row in failed.orderBy("run_date", "feed").toLocalIterator():
        log.warning("fetch of %s for %s failed: %s at page %s", row.feed, row.run_date, row.problem, row.bad_page)


def extract(tables: SourceTables, lake: Lake, names: LayerNames | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate the pages of each (feed, run_date) and land the complete ones.

    Returns (status per feed and run date, landed lines of those run dates
    as read back). A failed shard lands nothing and keeps any bronze it had;
    each failure is logged with its first failed or missing page. The landed
    lines are published as a view of the current landings.
    """
    spark = tables.spark
    names = names or LayerNames()
    pages = tables.directory_pages
    combined = combined_fetch_status(pages)
    lines, landings = fetched_lines(tables, pages, combined)
    land_lines(lines, lake.landing)
    log_landings(landings, lake.path("landing_log"))
    log_fetches(combined)
    keys = ("run_date", "feed")
    files = publish_table(spark, names.bronze_db, f"{names.landed_table}_stored", lake.landing, LANDED_SCHEMA, keys, fmt="json")
    current = publish_table(spark, names.bronze_db, f"{names.landed_table}_log", lake.path("landing_log"),
                            T._parse_datatype_string(LANDING_LOG_SCHEMA), keys)
    view = f"{quote(names.bronze_db)}.{quote(names.landed_table)}"
    drop_published(spark, view, "TABLE")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT l.* FROM {files} l LEFT SEMI JOIN {current} c"
              " ON (l.run_date, l.feed, l.fetch_id, l.landed_at) = (c.run_date, c.feed, c.fetch_id, c.landed_at)")
    dates = pages.select("run_date").distinct()
    landed = read_landed(spark, lake.landing, lake.path("landing_log")).join(dates, "run_date", "left_semi")
    return combined[1], landed


def store_bronze(lake: Lake, lines: DataFrame) -> None:
    """Store the raw records of the current landings as the bronze layer."""
    lines, obs = _count_while(lines, "bronze")
    write_raw_records(lines, lake.bronze)
    log.info("bronze lines: %s", _observed_rows(obs))


def publish_bronze_and_silver(spark: SparkSession, lake: Lake, names: LayerNames, cleaning: bool = False) -> None:
    """Point the catalog at the stored bronze, silver and, after cleaning, rejected rows."""
    spec = lake.spec
    publish_table(spark, names.bronze_db, names.bronze_table, lake.bronze, spec.text_schema, (), fmt="json")
    if cleaning:
        rejected_schema = T.StructType(list(spec.text_schema.fields) + [REJECTED_SCHEMA_EXTRA])
        publish_table(spark, names.silver_db, names.rejected_table, lake.rejected, rejected_schema)
    publish_table(spark, names.silver_db, names.silver_table, lake.silver, spec.silver_schema,
                  spec.silver_partitions, lake.fmt)


def publish_gold(spark: SparkSession, lake: Lake, names: LayerNames) -> None:
    """Point the catalog at the stored gold."""
    spec = lake.spec
    publish_table(spark, names.gold_db, names.gold_table, lake.gold, spec.gold_schema, spec.gold_partitions, lake.fmt)


def transform(spark: SparkSession, lake: Lake, lines: DataFrame, run_date: str, names: LayerNames,
              cleaning: bool = False, publish: bool = True) -> DataFrame:
    """Type one run date's current bronze landings and replace the silver snapshot."""
    spec = lake.spec
    current = current_landing(lines)
    scan = json_scan(current, spec)
    if publish:
        store_bronze(lake, current)
    rows = scan
    if cleaning:
        rows, rejected = clean(scan, spec)
        write_snapshot(rejected, lake.rejected, ())
        counts = (
            spark.read.parquet(lake.rejected)
            .select(F.explode("reasons").alias("reason"))
            .groupBy("reason")
            .count()
        )
        for row in counts.collect():
            log.info("rows rejected for %s: %s", row["reason"], row["count"])
    silver, obs = _count_while(to_silver(rows, run_date, spec), "silver")
    write_snapshot(silver, lake.silver, spec.silver_partitions, lake.fmt)
    log.info("silver rows for %s: %s", run_date, _observed_rows(obs))
    if publish:
        publish_bronze_and_silver(spark, lake, names, cleaning)
    return read_snapshot(spark, lake.silver, spec.silver_schema, spec.silver_partitions, lake.fmt)


def aggregate(spark: SparkSession, lake: Lake, names: LayerNames, publish: bool = True) -> DataFrame:
    """Count the stored silver snapshot per type and location and replace gold."""
    spec = lake.spec
    silver = read_snapshot(spark, lake.silver, spec.silver_schema, spec.silver_partitions, lake.fmt)
    gold, obs = _count_while(count_by_type_location(silver, spec), "gold")
    write_snapshot(gold, lake.gold, spec.gold_partitions, lake.fmt)
    log.info("groups: %s", _observed_rows(obs))
    stored = read_snapshot(spark, lake.gold, spec.gold_schema, spec.gold_partitions, lake.fmt)
    for row in preview_rows(stored, 5, spec).collect():
        log.info("gold preview %s", row.asDict())
    if publish:
        publish_gold(spark, lake, names)
    return stored


def check_fetches(tables: SourceTables, pages: DataFrame, run_date: str) -> tuple[DataFrame, DataFrame]:
    """Fail, naming the shards, unless every shard fetched on ``run_date`` is complete."""
    combined = combined_fetch_status(pages)
    _, status = combined
    feeds = tables.fetch_runs.filter(F.col("run_date") == F.lit(run_date).cast("date")).select("feed").distinct()
    bad = feeds.join(status.filter("succeeded"), "feed", "left_anti")
    names = [r.feed for r in bad.orderBy("feed").toLocalIterator()]
    if names:
        raise FetchIncomplete(f"no complete fetch for {run_date}: {', '.join(names)}")
    return combined


def published_layers(lake: Lake, names: LayerNames, cleaning: bool = False, landed: bool = False) -> list[PublishedLayer]:
    """The views that a refresh moves together; rejected rows and landed lines only if it has them."""
    spec = lake.spec
    layers = [
        PublishedLayer("bronze", names.bronze_db, names.bronze_table, spec.text_schema, (), "json"),
        PublishedLayer("silver", names.silver_db, names.silver_table, spec.silver_schema, spec.silver_partitions, lake.fmt),
        PublishedLayer("gold", names.gold_db, names.gold_table, spec.gold_schema, spec.gold_partitions, lake.fmt),
    ]
    if cleaning:
        rejected = T.StructType([*spec.text_schema.fields, REJECTED_SCHEMA_EXTRA])
        layers.append(PublishedLayer("rejected", names.silver_db, names.rejected_table, rejected))
    if landed:
        layers.append(PublishedLayer("landing", names.bronze_db, names.landed_table, LANDED_SCHEMA, ("run_date", "feed"), "json", True))
    return layers


def refresh_from_lines(spark: SparkSession, fresh: RefreshFolders, lines: DataFrame, run_date: str, names: LayerNames,
                       cleaning: bool = False, landed: bool = False) -> DataFrame:
    """Store one run date's lines as bronze, silver and gold in new folders, then publish all as one version."""
    store_bronze(fresh, current_landing(lines))
    transform(spark, fresh, lines, run_date, names, cleaning=cleaning, publish=False)
    gold = aggregate(spark, fresh, names, publish=False)
    version = publish_version(spark, fresh, run_date, published_layers(fresh, names, cleaning, landed))
    log.info("published version %s for %s", version, run_date)
    return gold


def refresh(tables: SourceTables, lake: Lake, run_date: str, names: LayerNames | None = None,
            cleaning: bool = False) -> DataFrame:
    """One daily refresh: pages or landed bronze of ``run_date`` to bronze, silver and gold.

    Every page is validated before the first write. Each refresh stores its
    landed lines and layers in new folders, and all published layers move
    there in one step when they are complete, so a run that fails at any step
    leaves the earlier ones as they were.
    """
    spark = tables.spark
    names = names or LayerNames()
    fresh = new_refresh(lake)
    pages = tables.directory_pages.filter(F.col("run_date") == F.lit(run_date).cast("date"))
    from_pages = not pages.isEmpty()
    if from_pages:
        combined = check_fetches(tables, pages, run_date)
        log_fetches(combined)
        land_lines(fetched_lines(tables, pages, combined)[0], fresh.landing)
        lines = read_landed(spark, fresh.landing)
    else:
        lines = tables.bronze_lines_of(run_date)
    return refresh_from_lines(spark, fresh, lines, run_date, names, cleaning, landed=from_pages)


#: Batches of run dates that a backfill works on at the same time.
BATCHES_AT_ONCE = 4
MANIFEST_SCHEMA = "run_date date, batch string, finished_at timestamp_ntz"


def backfill(tables: SourceTables, lake: Lake, dates_per_job: int | None = 1) -> DataFrame:
    """Rebuild silver and gold for every landed run date into history tables.

    Pending run dates are processed one by one, or ``dates_per_job`` together
    (None: all), with ``BATCHES_AT_ONCE`` such batches under way, since a date's
    many small steps leave most of a cluster idle. A run that stops keeps the
    dates it finished.
    History is partitioned by run date only, the key its readers filter on;
    values that the snapshot layouts keep in partition folders get the same
    treatment here ('' reads back as NULL), so a date's history rows equal
    its snapshot tables as read back.
    Each batch writes into its own folder, partitioned by run date, and is
    then recorded in a manifest; readers take every run date from its latest
    recorded batch. A restart skips recorded dates, a rerun of a date
    replaces it as a whole, and other dates are never touched.
    """
    spark = tables.spark
    spec = lake.spec
    manifest_path = lake.path("history/_manifest")
    manifest = read_or_empty(spark, manifest_path, MANIFEST_SCHEMA)
    finished = {r.run_date for r in manifest.select("run_date").collect()}
    dates = [r.run_date for r in tables.bronze_lines.select("run_date").distinct().orderBy("run_date").collect()]
    pending = [d for d in dates if d not in finished]
    step = dates_per_job or max(len(pending), 1)
    parts = [pending[start:start + step] for start in range(0, len(pending), step)]

    failures: list[BaseException] = []

    def build(part: list) -> str | None:
        if failures:
            return None
        batch = uuid.uuid4().hex[:12]
        lines = tables.bronze_lines.filter(F.col("run_date").isin(part))
        scan = json_scan(current_landing(lines), spec)
        silver = to_silver(scan.withColumn("_day", F.col("run_date")), F.col("_day"), spec).withColumn(
            "run_date", F.col(spec.stamp_column)
        )
        silver_path = lake.path(f"history/silver/batch={batch}")
        write_snapshot(as_partition_values(silver, spec.silver_partitions), silver_path, ("run_date",), lake.fmt)
        stored = read_snapshot(spark, silver_path, _with_run_date(spec.silver_schema), ("run_date",), lake.fmt)
        gold = stored.groupBy("run_date", *spec.group_keys).agg(F.count(F.lit(1)).alias(spec.count_column))
        write_snapshot(as_partition_values(gold, spec.gold_partitions), lake.path(f"history/gold/batch={batch}"),
                       ("run_date",), lake.fmt)
        return batch

    with ThreadPoolExecutor(BATCHES_AT_ONCE) as pool:
        running = {pool.submit(build, part): part for part in parts}
        for ended in as_completed(running):
            # after a failure, batches under way are still recorded, and the others are left for the next run
            if ended.exception():
                failures.append(ended.exception())
            elif ended.result():
                done = spark.createDataFrame([(d, ended.result()) for d in running[ended]], "run_date date, batch string")
                done.withColumn("finished_at", F.localtimestamp()).write.mode("append").parquet(manifest_path)
    if failures:
        raise failures[0]
    return read_history(spark, lake, "gold")


def as_partition_values(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Values as a partition folder stores them: an empty string becomes NULL."""
    for c in columns:
        df = df.withColumn(c, F.when(F.col(c) != F.lit(""), F.col(c)))
    return df


def _with_run_date(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("run_date", T.DateType(), True)] + list(schema.fields))


def read_history(spark: SparkSession, lake: Lake, layer: str) -> DataFrame:
    """A history table as read back: every run date from its latest recorded batch."""
    spec = lake.spec
    schema = spec.gold_schema if layer == "gold" else spec.silver_schema
    full = T.StructType([T.StructField("batch", T.StringType(), True)] + list(_with_run_date(schema).fields))
    stored = read_snapshot(spark, lake.path(f"history/{layer}"), full, ("batch", "run_date"), lake.fmt)
    latest = (
        read_or_empty(spark, lake.path("history/_manifest"), MANIFEST_SCHEMA)
        .groupBy("run_date")
        .agg(F.max_by("batch", "finished_at").alias("batch"))
    )
    return stored.join(latest, ["batch", "run_date"], "left_semi").drop("batch")


__all__ = [
    "REASONS",
    "FetchIncomplete",
    "LayerNames",
    "aggregate",
    "backfill",
    "check_fetches",
    "extract",
    "read_history",
    "refresh",
    "transform",
]
