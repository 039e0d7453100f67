"""Streaming jobs over landed bronze lines and page responses.

Bronze stream: each micro-batch's lines are typed once and stored; then, for
every (run_date, feed) whose current landing the batch changed, three small
versions are rewritten: the typed silver rows of that landing, their counts
by type and location, and the per-id best rows (deduplication winners).
Counts and winners merge associatively, so gold and the directory are
exact sums and minimums over the latest version of every shard. A batch
reads the stored rows of the run dates it touches and of no others.

Page stream: each micro-batch's responses are stored; for every touched
(feed, run_date) the combined fetch is judged again and its records landed
when complete, and every touched fetch attempt gets a fresh verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapline.operators.clean import deduplicate, normalize
from tapline.operators.history import directory_rows, merge_directory
from tapline.operators.transform import cast_coordinates
from tapline.plans.lake import LANDED_COLUMNS, LANDED_SCHEMA, land_lines, read_or_empty
from tapline.sources.bronze import LANDING_KEYS, scan_with_shape
from tapline.sources.pages import combined_fetch_status, fetch_verdicts, resumed_records, status_report
from tapline.spec import BREWERIES, DatasetSpec
from tapline.streaming.versions import read_latest, read_stored, store_batch, write_version

PAGE_SCHEMA = (
    "fetch_id bigint, feed string, run_date date, attempt int, page int, url string, status int, "
    "body string, fetched_at timestamp_ntz"
)
SHARD_KEYS = ["run_date", "feed"]


def _text_cols(spec: DatasetSpec) -> str:
    return ", ".join(f"`{c}` string" for c in spec.fields)


# --- bronze lines -------------------------------------------------------------------------


def process_bronze_batch(batch: DataFrame, batch_id: int, store: str, spec: DatasetSpec = BREWERIES) -> None:
    """Store one batch of landed lines and refresh the versions of the shards it changed."""
    spark = batch.sparkSession
    lines = batch.select(*LANDED_COLUMNS)
    store_batch(lines.select(*LANDING_KEYS).distinct(), f"{store}/landings", batch_id)
    typed = scan_with_shape(lines, spec, keep=("fetch_id", "landed_at")).drop("is_object")
    store_batch(typed, f"{store}/typed", batch_id)

    touched = lines.select(*SHARD_KEYS).distinct()
    touched_dates = [r.run_date for r in touched.select("run_date").distinct().collect()]
    registry = read_stored(
        spark, f"{store}/landings", "feed string, fetch_id bigint, landed_at timestamp_ntz, run_date date, batch long",
        touched_dates,
    )
    current = (
        registry.join(touched, SHARD_KEYS, "left_semi")
        .groupBy(*SHARD_KEYS)
        .agg(F.max(F.struct("landed_at", "fetch_id")).alias("_cur"))
        .select(*SHARD_KEYS, F.col("_cur.fetch_id").alias("fetch_id"), F.col("_cur.landed_at").alias("landed_at"))
    )
    # Only shards whose current landing arrived in this batch change.
    changed = current.join(lines.select(*LANDING_KEYS).distinct(), list(LANDING_KEYS), "left_semi")
    stored_typed = read_stored(
        spark, f"{store}/typed",
        f"line_no bigint, fetch_id bigint, landed_at timestamp_ntz, {_text_cols(spec)}, feed string, "
        "run_date date, batch long",
        touched_dates,
    )
    rows = (
        stored_typed.join(changed, list(LANDING_KEYS), "left_semi")
        .select("run_date", "feed", "line_no", *spec.fields)
    )
    keys = changed.select(*SHARD_KEYS)
    silver = cast_coordinates(rows, spec)
    for c in spec.silver_partitions:
        silver = silver.withColumn(c, F.when(F.col(c) != F.lit(""), F.col(c)))
    write_version(silver, keys, f"{store}/silver", batch_id)
    partial = silver.groupBy("run_date", "feed", *spec.group_keys).agg(F.count(F.lit(1)).alias(spec.count_column))
    write_version(partial, keys, f"{store}/gold_partial", batch_id)
    normalized = normalize(rows.select("run_date", "feed", *spec.fields), spec).filter(F.col(spec.key).isNotNull())
    winners = deduplicate(normalized, spec, keys=("run_date", "feed"))
    write_version(winners, keys, f"{store}/winners", batch_id)


def start_bronze_stream(spark: SparkSession, landing: str, store: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Process every landed-lines file that has arrived in ``landing``, then stop."""
    reader = spark.readStream.schema(LANDED_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (
        reader.load(landing)
        .writeStream.foreachBatch(lambda df, batch_id: process_bronze_batch(df, batch_id, store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def streamed_silver(spark: SparkSession, store: str, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Typed rows of every shard's current landing, as the stream has seen them."""
    cols = ", ".join(
        f"`{c}` {'double' if c in spec.coordinate_names else 'string'}" for c in spec.fields
    )
    return read_latest(spark, f"{store}/silver", SHARD_KEYS, f"run_date date, feed string, line_no bigint, {cols}",
                       "run_date date, feed string")


def streamed_gold(spark: SparkSession, store: str, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Counts per run date, type and location: the sum of every shard's latest counts."""
    keys = ", ".join(f"`{c}` string" for c in spec.group_keys)
    partial = read_latest(spark, f"{store}/gold_partial", SHARD_KEYS,
                          f"run_date date, feed string, {keys}, {spec.count_column} bigint",
                          "run_date date, feed string")
    return partial.groupBy("run_date", *spec.group_keys).agg(
        F.sum(spec.count_column).cast("long").alias(spec.count_column)
    )


def streamed_directory(spark: SparkSession, store: str, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """The current directory from every shard's latest winners, by run date."""
    winners = read_latest(spark, f"{store}/winners", SHARD_KEYS,
                          f"run_date date, feed string, {_text_cols(spec)}", "run_date date, feed string")
    # Rows of an id are brought together once, for the choice per run date and for the merge over run dates.
    by_id = winners.select("run_date", *spec.fields).repartition(spec.key)
    rows = directory_rows(deduplicate(by_id, spec, keys=("run_date",), keep_null_keys=False), spec)
    directory = merge_directory(rows.limit(0), rows, spec)
    latest = read_or_empty(spark, f"{store}/landings", "run_date date, batch long").agg(F.max("run_date")).first()[0]
    return directory.withColumn("present", F.col("last_seen") == F.lit(latest))


# --- page responses -------------------------------------------------------------------------


def process_page_batch(batch: DataFrame, batch_id: int, store: str, landing: str | None = None) -> None:
    """Store one batch of responses; re-judge touched fetches and land completed shards."""
    spark = batch.sparkSession
    store_batch(batch, f"{store}/responses", batch_id)
    touched_dates = [r.run_date for r in batch.select("run_date").distinct().collect()]
    in_dates = read_stored(spark, f"{store}/responses", f"{PAGE_SCHEMA}, batch long", touched_dates).drop("batch")

    shards = batch.select("feed", "run_date").distinct()
    shard_pages = in_dates.join(shards, ["feed", "run_date"], "left_semi")
    combined = combined_fetch_status(shard_pages)
    records = resumed_records(shard_pages, combined)
    write_version(records, shards, f"{store}/records", batch_id)
    if landing is not None:
        _, status = combined
        fetch_ids = shard_pages.groupBy("feed", "run_date").agg(
            F.max("fetch_id").alias("fetch_id"), F.max("fetched_at").alias("landed_at")
        )
        done = records.join(status.filter("succeeded").select("feed", "run_date"), ["feed", "run_date"], "left_semi")
        land_lines(done.join(fetch_ids, ["feed", "run_date"]), landing)

    attempts = batch.select("fetch_id").distinct()
    attempt_pages = in_dates.join(attempts, "fetch_id", "left_semi")
    write_version(fetch_verdicts(status_report(attempt_pages)), attempts, f"{store}/verdicts", batch_id)


def start_page_stream(spark: SparkSession, arrivals: str, store: str, checkpoint: str,
                      landing: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Process every page-response file that has arrived in ``arrivals``, then stop."""
    reader = spark.readStream.schema(PAGE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (
        reader.load(arrivals)
        .writeStream.foreachBatch(lambda df, batch_id: process_page_batch(df, batch_id, store, landing))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def streamed_records(spark: SparkSession, store: str) -> DataFrame:
    """Records of every completed shard and run date, as the stream has seen them."""
    return read_latest(spark, f"{store}/records", ["feed", "run_date"],
                       "feed string, run_date date, line_no bigint, page int, record string",
                       "feed string, run_date date")


def streamed_verdicts(spark: SparkSession, store: str) -> DataFrame:
    """The latest verdict of every fetch attempt."""
    return read_latest(
        spark, f"{store}/verdicts", ["fetch_id"],
        "fetch_id bigint, feed string, run_date date, attempt int, first_page int, end_page int, "
        "failed_page int, verdict string, records bigint",
        "fetch_id bigint",
    )
