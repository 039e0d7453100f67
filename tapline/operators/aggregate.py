"""Counts by type and location, and the summaries built on them.

Every aggregate here is a ``groupBy`` with map-side partial aggregation, so
a hot country or state adds rows to the partial buffers, not to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.spec import BREWERIES, DatasetSpec


def count_by_type_location(silver: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Rows per (brewery_type, country, state); NULL is a group value, text compared exactly."""
    return silver.groupBy(*spec.group_keys).agg(F.count(F.lit(1)).alias(spec.count_column))


def group_cardinality(silver: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Number of distinct key triples, NULL counting as a value."""
    return silver.select(*spec.group_keys).distinct().agg(F.count(F.lit(1)).alias("groups"))


def preview_rows(gold: DataFrame, n: int = 5, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """The first ``n`` groups ordered by the keys, NULL first, text in code point order."""
    order = [F.col(c).asc_nulls_first() for c in spec.group_keys]
    top = gold.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *spec.group_keys, spec.count_column)


def count_by_location(gold: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Totals per state, per country and overall; ``level`` separates subtotals from real NULLs."""
    count = spec.count_column
    rolled = gold.rollup("country", "state").agg(
        F.sum(count).cast("long").alias(count), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, F.lit("state")).when(F.col("_gid") == 1, F.lit("country")).otherwise(
        F.lit("total")
    )
    return rolled.select(level.alias("level"), "country", "state", count)


def type_distribution(gold: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Count and share of all entries per brewery type."""
    count = spec.count_column
    per_type = gold.groupBy("brewery_type").agg(F.sum(count).cast("long").alias(count))
    # One row per distinct type remains after the aggregate, so the grand
    # total is a window over that small result, not over the entries.
    total = F.sum(count).over(Window.partitionBy())
    return per_type.select("brewery_type", count, (F.col(count) / total).alias("share"))


def partition_inventory(silver: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Rows per stored silver partition."""
    return silver.groupBy(*spec.silver_partitions).agg(F.count(F.lit(1)).alias("rows"))


def coordinate_cells(silver: DataFrame) -> DataFrame:
    """Breweries per one-degree cell; a value on an edge belongs to the cell above it."""
    located = silver.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.groupBy(
        F.floor("latitude").cast("int").alias("cell_lat"), F.floor("longitude").cast("int").alias("cell_lon")
    ).agg(F.count(F.lit(1)).alias("breweries"))


def type_mix(gold: DataFrame) -> DataFrame:
    """How the types share the entries of each state, each country and the whole, per run date.

    ``level`` tells a missing country or state from a subtotal over all of them.
    """
    counts = gold.groupingSets(
        [["run_date", "brewery_type", "country", "state"], ["run_date", "brewery_type", "country"], ["run_date", "brewery_type"]],
        "run_date", "brewery_type", "country", "state",
    ).agg(F.grouping_id().alias("summed"), F.sum("brewery_count").alias("brewery_count"))
    level = F.when(F.col("summed") == 0, "state").when(F.col("summed") == 1, "country").otherwise("total")
    location = Window.partitionBy("run_date", "level", "country", "state")
    return counts.withColumn("level", level).select(
        "run_date", "level", "country", "state", "brewery_type", "brewery_count",
        (F.col("brewery_count") / F.sum("brewery_count").over(location)).alias("share"),
    )
