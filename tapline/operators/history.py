"""Directory history across run dates.

The chosen row of an id on a run date is its deduplicated, normalized
record of that date's current landings. Everything here derives from the
chosen rows with joins on ``(run_date, id)`` and windows partitioned by
``id``: an id has at most one row per run date, so no window partition
grows with the data, and the date sequence itself is a small table with
one row per run date.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.operators.clean import deduplicate, normalize
from tapline.spec import BREWERIES, DatasetSpec


def chosen_rows(scan: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """One normalized, deduplicated row per (run_date, non-NULL id)."""
    normalized = normalize(scan.select("run_date", *spec.fields), spec)
    return deduplicate(normalized.filter(F.col(spec.key).isNotNull()), spec, keys=("run_date",),
                       keep_null_keys=False)


def date_steps(dates: DataFrame) -> DataFrame:
    """Each run date with its index, previous and next run date.

    ``dates`` holds one row per run date, so the unpartitioned window runs
    over as many rows as there are days.
    """
    order = Window.orderBy("run_date")
    return dates.select("run_date").distinct().select(
        "run_date",
        F.row_number().over(order).alias("date_idx"),
        F.lag("run_date").over(order).alias("prev_date"),
        F.lead("run_date").over(order).alias("next_date"),
    )


def rows_equal(left: str, right: str, columns: tuple[str, ...]) -> Column:
    """Null-safe equality of two row structs over the given columns."""
    return reduce(
        lambda acc, c: acc & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")),
        columns,
        F.lit(True),
    )


def paired_snapshots(chosen: DataFrame, steps: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Each id's chosen row on every run date beside its row on the previous run date.

    Rows: ``run_date, id, cur, prev, has_prev_date``; ``cur`` or ``prev`` is
    NULL when the id is absent on that side.
    """
    row = F.struct(*[F.col(c) for c in spec.fields])
    cur = chosen.select("run_date", spec.key, row.alias("cur"))
    prev = (
        chosen.join(steps.select("run_date", "next_date"), "run_date")
        .filter(F.col("next_date").isNotNull())
        .select(F.col("next_date").alias("run_date"), spec.key, row.alias("prev"))
    )
    paired = cur.join(prev, ["run_date", spec.key], "full_outer")
    return paired.join(steps.select("run_date", "prev_date"), "run_date").withColumn(
        "has_prev_date", F.col("prev_date").isNotNull()
    )


def snapshot_diff(paired: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Ids added, removed or changed between each run date and the previous one."""
    change = (
        F.when(F.col("prev").isNull(), F.lit("added"))
        .when(F.col("cur").isNull(), F.lit("removed"))
        .when(~rows_equal("cur", "prev", spec.fields), F.lit("changed"))
    )
    return (
        paired.filter("has_prev_date")
        .select("run_date", spec.key, change.alias("change"))
        .filter(F.col("change").isNotNull())
    )


def changed_field_counts(paired: DataFrame, steps: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Per run date after the first and per declared column except the key: ids whose value changed."""
    columns = [c for c in spec.fields if c != spec.key]
    both = paired.filter(F.col("cur").isNotNull() & F.col("prev").isNotNull())
    counts = both.groupBy("run_date").agg(
        *(F.count_if(~F.col(f"cur.{c}").eqNullSafe(F.col(f"prev.{c}"))).alias(c) for c in columns)
    )
    changed = F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("changed"))
        for c in columns
    ))
    dates = steps.filter(F.col("prev_date").isNotNull()).select("run_date")
    return dates.join(counts, "run_date", "left").select("run_date", F.inline(changed))


def type_transitions(paired: DataFrame) -> DataFrame:
    """Ids whose brewery type differs from the previous run date, per (from, to) pair."""
    both = paired.filter(F.col("cur").isNotNull() & F.col("prev").isNotNull())
    moved = both.filter(~F.col("cur.brewery_type").eqNullSafe(F.col("prev.brewery_type")))
    return moved.groupBy(
        "run_date", F.col("prev.brewery_type").alias("from_type"), F.col("cur.brewery_type").alias("to_type")
    ).agg(F.count(F.lit(1)).alias("breweries"))


def growth_by_country(paired: DataFrame) -> DataFrame:
    """Per run date and country: breweries present, added and removed."""
    present = paired.filter(F.col("cur").isNotNull()).select(
        "run_date",
        F.col("cur.country").alias("country"),
        F.lit(1).alias("p"),
        F.col("prev").isNull().cast("int").alias("a"),
        F.lit(0).alias("r"),
    )
    removed = paired.filter(F.col("cur").isNull()).select(
        "run_date", F.col("prev.country").alias("country"), F.lit(0).alias("p"), F.lit(0).alias("a"), F.lit(1).alias("r")
    )
    return present.unionByName(removed).groupBy("run_date", "country").agg(
        F.sum("p").cast("long").alias("breweries"),
        F.sum("a").cast("long").alias("added"),
        F.sum("r").cast("long").alias("removed"),
    )


def type_location_trend(chosen: DataFrame) -> DataFrame:
    """Distinct breweries per (run_date, country, brewery_type); chosen rows are unique per id."""
    return chosen.groupBy("run_date", "country", "brewery_type").agg(F.count(F.lit(1)).alias("breweries"))


def scd2_history(chosen: DataFrame, steps: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """One row per version of an id: a maximal run of consecutive run dates with an identical row."""
    row = F.struct(*[F.col(c) for c in spec.fields])
    indexed = chosen.join(steps.select("run_date", "date_idx"), "run_date").select(
        spec.key, "run_date", "date_idx", row.alias("row")
    )
    by_id = Window.partitionBy(spec.key).orderBy("date_idx")
    starts = (
        indexed.withColumn("_prev_idx", F.lag("date_idx").over(by_id))
        .withColumn("_prev_row", F.lag("row").over(by_id))
        .withColumn(
            "_new",
            (
                F.col("_prev_idx").isNull()
                | (F.col("_prev_idx") != F.col("date_idx") - 1)
                | ~rows_equal("row", "_prev_row", spec.fields)
            ).cast("int"),
        )
        .withColumn("version", F.sum("_new").over(by_id.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    )
    versions = starts.groupBy(spec.key, "version").agg(
        F.min("run_date").alias("valid_from"),
        F.max("date_idx").alias("_last_idx"),
        F.min_by("row", "date_idx").alias("row"),
    )
    after = steps.select((F.col("date_idx") - 1).alias("_last_idx"), F.col("run_date").alias("valid_to"))
    return versions.join(after, "_last_idx", "left").select(
        spec.key,
        "version",
        "valid_from",
        "valid_to",
        *[F.col(f"row.{c}").alias(c) for c in spec.fields if c != spec.key],
    )


def directory_rows(chosen: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Chosen rows in the stored directory's shape: a row plus its first and last run date."""
    return chosen.select(
        *spec.fields, F.col("run_date").alias("first_seen"), F.col("run_date").alias("last_seen")
    )


def merge_directory(stored: DataFrame, incoming: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Upsert directory rows by id: the row of the latest run date wins, first/last seen widen.

    The merge is commutative and idempotent, so merging run dates in any
    order, or one date twice, gives the same directory.
    """
    row = F.struct(*[F.col(c) for c in spec.fields])
    both = stored.select(*spec.fields, "first_seen", "last_seen").unionByName(
        incoming.select(*spec.fields, "first_seen", "last_seen")
    )
    merged = both.groupBy(spec.key).agg(
        F.max(F.struct(F.col("last_seen"), row.alias("row"))).alias("_latest"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return merged.select(*[F.col(f"_latest.row.{c}").alias(c) for c in spec.fields], "first_seen", "last_seen")
