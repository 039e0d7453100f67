"""Layer jobs and the reports read from their stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.entrypoints.common import (
    current_scan,
    first_unlanded_fetch_date,
    fresh_lake,
    landed_dates,
    latest_landed_date,
    sources,
)
from tapline.operators import aggregate as agg
from tapline.plans import jobs
from tapline.plans.catalog import catalog_partitions, list_layer_tables, quote
from tapline.plans.lake import Lake
from tapline.plans.query import as_text_records, export_delimited, read_delimited, run_sql
from tapline.sources.bronze import LANDING_KEYS, landings_at_close, scan_with_shape
from tapline.sources.tables import SourceTables
from tapline.spec import BREWERIES

# The query the directory ships with: every row and column of the published gold table.
SHIPPED_QUERY = "SELECT brewery_type, country, state, brewery_count FROM {table};"


def _silver(spark: SparkSession, tables: SourceTables, lake: Lake, run_date: str,
            names: jobs.LayerNames | None = None, publish: bool = True) -> DataFrame:
    return jobs.transform(spark, lake, tables.bronze_lines_of(run_date), run_date,
                          names or jobs.LayerNames(), publish=publish)


def bronze_to_silver(spark: SparkSession, sf_dir: str, run_date: str | None = None) -> DataFrame:
    """Type one run date's bronze and store it as the silver snapshot, read back."""
    tables = sources(spark, sf_dir)
    day = run_date or latest_landed_date(tables)
    return _silver(spark, tables, fresh_lake(spark, "silver"), day)


def count_by_type_location(spark: SparkSession, sf_dir: str, run_date: str | None = None) -> DataFrame:
    """Entries per brewery type, country and state in the stored silver snapshot of a run date."""
    tables = sources(spark, sf_dir)
    day = run_date or latest_landed_date(tables)
    silver = _silver(spark, tables, fresh_lake(spark, "flagship"), day, publish=False)
    return agg.count_by_type_location(silver)


def silver_to_gold(spark: SparkSession, sf_dir: str, run_date: str | None = None) -> DataFrame:
    """Count stored silver per type and location and store gold, read back."""
    tables = sources(spark, sf_dir)
    day = run_date or latest_landed_date(tables)
    lake = fresh_lake(spark, "gold")
    names = jobs.LayerNames()
    _silver(spark, tables, lake, day, names)
    return jobs.aggregate(spark, lake, names)


def gold_as_published(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold counts as they stood at the close of each run date, before later landings arrived.

    Each landing is counted once, however many dates show it. The shards shown
    from an earlier run date are stored beside, as ``stale_feeds``.
    """
    lines = sources(spark, sf_dir).bronze_lines
    shown = landings_at_close(lines).checkpoint()
    stale = F.col("run_date") < F.col("publish_date")
    shown.filter(stale).select("publish_date", "feed", "run_date").write.parquet(
        fresh_lake(spark, "as-published").path("stale_feeds")
    )
    keys = BREWERIES.group_keys
    used = lines.join(shown.select(*LANDING_KEYS).distinct(), list(LANDING_KEYS), "left_semi")
    typed = jobs.as_partition_values(scan_with_shape(used, keep=("fetch_id", "landed_at")), keys)
    counts = typed.groupBy(*LANDING_KEYS, *keys).agg(F.count(F.lit(1)).alias("n"))
    return shown.join(counts, list(LANDING_KEYS)).groupBy("publish_date", *keys).agg(
        F.sum("n").alias("brewery_count"), F.sum(F.when(stale, F.col("n")).otherwise(0)).alias("stale_count")
    )


def group_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of distinct type-and-location groups in the stored silver snapshot."""
    tables = sources(spark, sf_dir)
    silver = _silver(spark, tables, fresh_lake(spark, "groups"), latest_landed_date(tables), publish=False)
    return agg.group_cardinality(silver)


def _gold_in_memory(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    tables = sources(spark, sf_dir)
    silver = _silver(spark, tables, fresh_lake(spark, name), latest_landed_date(tables), publish=False)
    return agg.count_by_type_location(silver)


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first five groups in key order, as the aggregate job logs them."""
    return agg.preview_rows(_gold_in_memory(spark, sf_dir, "preview"))


def count_by_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Entries per state, per country and overall."""
    return agg.count_by_location(_gold_in_memory(spark, sf_dir, "by-location"))


def type_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and share of entries per brewery type."""
    return agg.type_distribution(_gold_in_memory(spark, sf_dir, "type-share"))


def silver_partition_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored silver partitions with their row counts."""
    tables = sources(spark, sf_dir)
    silver = _silver(spark, tables, fresh_lake(spark, "inventory"), latest_landed_date(tables), publish=False)
    return agg.partition_inventory(silver)


def layer_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows scanned into bronze, stored in silver and produced as gold groups for a run date."""
    tables = sources(spark, sf_dir)
    day = latest_landed_date(tables)
    lake = fresh_lake(spark, "counts")
    names = jobs.LayerNames()
    bronze = current_scan(tables, day)
    silver = _silver(spark, tables, lake, day, names, publish=False)
    gold = agg.count_by_type_location(silver)

    def counted(layer: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(layer).alias("layer"), "row_count")

    return counted("bronze", bronze).unionByName(counted("silver", silver)).unionByName(counted("gold", gold))


def gold_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per run date: bronze rows, silver rows and gold groups and sum; fails when unbalanced."""
    tables = sources(spark, sf_dir)
    lake = fresh_lake(spark, "reconcile")
    gold = jobs.backfill(tables, lake, dates_per_job=None)
    silver = jobs.read_history(spark, lake, "silver")
    bronze_rows = current_scan(tables, None).groupBy("run_date").agg(F.count(F.lit(1)).alias("bronze_rows"))
    silver_rows = silver.groupBy("run_date").agg(F.count(F.lit(1)).alias("silver_rows"))
    gold_rows = gold.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("gold_groups"), F.sum("brewery_count").cast("long").alias("gold_sum")
    )
    report = (
        tables.bronze_lines.select("run_date").distinct()
        .join(bronze_rows, "run_date", "full_outer")
        .join(silver_rows, "run_date", "full_outer")
        .join(gold_rows, "run_date", "full_outer")
        .select(
            "run_date",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
              for c in ("bronze_rows", "silver_rows", "gold_groups", "gold_sum")],
        )
        .withColumn(
            "balanced",
            (F.col("bronze_rows") == F.col("silver_rows")) & (F.col("silver_rows") == F.col("gold_sum")),
        )
    )
    stored = lake.path("reports/reconciliation")
    report.write.mode("overwrite").parquet(stored)
    result = spark.read.parquet(stored)
    unbalanced = [r.run_date for r in result.filter(~F.col("balanced")).orderBy("run_date").collect()]
    if unbalanced:
        raise RuntimeError(f"rows lost or invented on {', '.join(str(d) for d in unbalanced)}")
    return result


def medallion_refresh(spark: SparkSession, sf_dir: str, run_date: str | None = None) -> DataFrame:
    """One full refresh from pages (or landed bronze) to gold, each layer published."""
    tables = sources(spark, sf_dir)
    day = run_date or first_unlanded_fetch_date(tables)
    return jobs.refresh(tables, fresh_lake(spark, "refresh"), day)


def medallion_refresh_cleaned(spark: SparkSession, sf_dir: str, run_date: str | None = None) -> DataFrame:
    """The full refresh with cleaning between bronze and silver."""
    tables = sources(spark, sf_dir)
    day = run_date or first_unlanded_fetch_date(tables)
    return jobs.refresh(tables, fresh_lake(spark, "refresh-clean"), day, cleaning=True)


def backfill_all_run_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver and gold rebuilt for every landed run date, as a gold history."""
    tables = sources(spark, sf_dir)
    history = jobs.backfill(tables, fresh_lake(spark, "backfill"))
    return history.select("run_date", "brewery_type", "country", "state", "brewery_count")


def publish_layer_tables(spark: SparkSession, sf_dir: str, names: jobs.LayerNames | None = None) -> DataFrame:
    """Each layer as a catalog table in its own database, with its partition keys and row count."""
    tables = sources(spark, sf_dir)
    names = names or jobs.LayerNames()
    lake = fresh_lake(spark, "publish")
    _silver(spark, tables, lake, latest_landed_date(tables), names)
    jobs.aggregate(spark, lake, names)
    spec = lake.spec
    layers = [
        ("bronze", names.bronze_db, names.bronze_table, ()),
        ("silver", names.silver_db, names.silver_table, spec.silver_partitions),
        ("gold", names.gold_db, names.gold_table, spec.gold_partitions),
    ]
    frames = []
    for layer, db, table, parts in layers:
        full = f"{quote(db)}.{quote(table)}"
        frames.append(
            spark.table(full).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(layer).alias("layer"),
                F.lit(db).alias("database"),
                F.lit(table).alias("table_name"),
                F.array(*[F.lit(p) for p in parts]).cast("array<string>").alias("partition_columns"),
                "rows",
            )
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def layer_table_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tables held by the three layer databases after publishing, temporary views excluded."""
    names = jobs.LayerNames(bronze_db="listing_bronze", silver_db="listing_silver", gold_db="listing_gold")
    publish_layer_tables(spark, sf_dir, names).count()
    return list_layer_tables(spark, [names.bronze_db, names.silver_db, names.gold_db])


def partition_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalog partitions of silver after one snapshot replaced another in the same folder."""
    tables = sources(spark, sf_dir)
    earlier, later = landed_dates(tables, 2)
    lake = fresh_lake(spark, "repartition")
    names = jobs.LayerNames(silver_db="refresh_silver")
    _silver(spark, tables, lake, earlier, names)
    _silver(spark, tables, lake, later, names)
    spec = lake.spec
    full = f"{quote(names.silver_db)}.{quote(names.silver_table)}"
    return catalog_partitions(spark, full, spec.silver_partitions)


def snapshot_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver after loading one run date, then the next one twice: only the last snapshot remains."""
    tables = sources(spark, sf_dir)
    earlier, later = landed_dates(tables, 2)
    lake = fresh_lake(spark, "overwrite")
    names = jobs.LayerNames(silver_db="overwrite_silver", gold_db="overwrite_gold")
    for day in (earlier, later, later):
        _silver(spark, tables, lake, day, names)
        jobs.aggregate(spark, lake, names)
    silver = spark.table(f"{quote(names.silver_db)}.{quote(names.silver_table)}")
    return silver.groupBy("country", "state").agg(
        F.count(F.lit(1)).alias("rows"), F.max("ingestion_date").alias("ingestion_date")
    )


def _published_gold(spark: SparkSession, sf_dir: str, name: str) -> tuple[Lake, str]:
    tables = sources(spark, sf_dir)
    lake = fresh_lake(spark, name)
    names = jobs.LayerNames(gold_db=f"{name.replace('-', '_')}_gold")
    _silver(spark, tables, lake, latest_landed_date(tables), names)
    jobs.aggregate(spark, lake, names)
    return lake, f"{quote(names.gold_db)}.{quote(names.gold_table)}"


def gold_query_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shipped query over the published gold table, every value as text, saved per query."""
    lake, table = _published_gold(spark, sf_dir, "records")
    result = as_text_records(run_sql(spark, SHIPPED_QUERY.format(table=table)))
    folder = lake.path("results/select_all_gold")
    result.write.mode("overwrite").parquet(folder)
    return spark.read.schema(result.schema).parquet(folder)


def query_result_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shipped query's text records exported as CSV and read back unchanged."""
    lake, table = _published_gold(spark, sf_dir, "export")
    result = as_text_records(run_sql(spark, SHIPPED_QUERY.format(table=table)))
    folder = lake.path("exports/select_all_gold")
    export_delimited(result, folder)
    return read_delimited(spark, folder, result.columns)


def sql_over_layers(spark: SparkSession, sf_dir: str, text: str | None = None) -> DataFrame:
    """Caller SQL over the published bronze, silver and gold tables.

    Without a statement, the example joins the layers: per country, the
    bronze records, silver rows and gold total.
    """
    tables = sources(spark, sf_dir)
    names = jobs.LayerNames(bronze_db="sql_bronze", silver_db="sql_silver", gold_db="sql_gold")
    lake = fresh_lake(spark, "sql")
    _silver(spark, tables, lake, latest_landed_date(tables), names)
    jobs.aggregate(spark, lake, names)
    statement = text or (
        "SELECT s.country, s.silver_rows, g.gold_total FROM "
        f"(SELECT country, count(*) AS silver_rows FROM {names.silver_db}.{names.silver_table} GROUP BY country) s "
        f"FULL OUTER JOIN (SELECT country, sum(brewery_count) AS gold_total FROM {names.gold_db}.{names.gold_table} "
        "GROUP BY country) g ON s.country <=> g.country;"
    )
    return run_sql(spark, statement)





def gold_history_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per run date after the first: the type-and-location groups whose count moved since the previous run date.

    Built from the backfilled gold history; a group missing on one side counts
    as 0 there, and NULL keys match NULL keys.
    """
    from tapline.operators.history import date_steps

    tables = sources(spark, sf_dir)
    keys = ["brewery_type", "country", "state"]
    # Stored gold may hold two rows of one key (an empty and a NULL type both
    # read back as NULL); they are one group here.
    gold = (
        jobs.backfill(tables, fresh_lake(spark, "gold-diff"), dates_per_job=None)
        .groupBy("run_date", *keys)
        .agg(F.sum("brewery_count").alias("brewery_count"))
    )
    steps = date_steps(tables.bronze_lines.select("run_date"))
    shifted = (
        gold.join(steps.select("run_date", "next_date"), "run_date")
        .filter(F.col("next_date").isNotNull())
        .select(
            F.col("next_date").alias("p_run_date"),
            *[F.col(k).alias(f"p_{k}") for k in keys],
            F.col("brewery_count").alias("previous_count"),
        )
    )
    current = gold.select("run_date", *keys, F.col("brewery_count").alias("current_count"))
    on = [F.col("run_date") == F.col("p_run_date")] + [F.col(k).eqNullSafe(F.col(f"p_{k}")) for k in keys]
    paired = current.join(shifted, on, "full_outer").select(
        F.coalesce(F.col("run_date"), F.col("p_run_date")).alias("run_date"),
        *[F.when(F.col("run_date").isNotNull(), F.col(k)).otherwise(F.col(f"p_{k}")).alias(k) for k in keys],
        F.coalesce(F.col("previous_count"), F.lit(0)).cast("long").alias("previous_count"),
        F.coalesce(F.col("current_count"), F.lit(0)).cast("long").alias("current_count"),
    )
    has_previous = steps.filter(F.col("prev_date").isNotNull()).select("run_date")
    return (
        paired.join(has_previous, "run_date", "left_semi")
        .withColumn("change", F.col("current_count") - F.col("previous_count"))
        .filter(F.col("change") != 0)
    )
