"""Cleaning between bronze and silver: normalize, deduplicate, validate, fill.

Deduplication keeps, per id, the most complete row with a deterministic
tie-break. It is an aggregate (``min`` over an ordering struct that holds
the row's values), not a
window, so all copies of one id are combined map-side before the shuffle:
a group of copies as large as a third of the data still costs one small
partial buffer per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.functions.coordinates import coordinate_invalid
from tapline.functions.text import blank_to_null
from tapline.spec import BREWERIES, DatasetSpec

REASONS = ("id_missing", "name_missing", "latitude_invalid", "longitude_invalid")


def normalize(df: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Trim spaces, blank to NULL, lower-case the type, fill state and street from fallbacks."""
    cleaned = {c: blank_to_null(F.col(c)) for c in spec.fields}
    for c in spec.lower_case:
        cleaned[c] = F.lower(cleaned[c])
    for target, fallback in spec.fallbacks:
        cleaned[target] = F.coalesce(cleaned[target], cleaned[fallback])
    others = [c for c in df.columns if c not in cleaned]
    ordered = [F.col(c) if c in others else cleaned[c].alias(c) for c in df.columns]
    return df.select(*ordered)


def completeness(spec: DatasetSpec = BREWERIES) -> Column:
    """Number of non-NULL declared values of a row."""
    return sum((F.col(c).isNotNull().cast("int") for c in spec.fields), F.lit(0))


def _order_key(spec: DatasetSpec) -> Column:
    """Struct whose minimum is the most complete, then smallest, row.

    Each column sorts as (is NULL, value): values in binary order, NULL last.
    The struct is flat, as nested ones take twice the space in a shuffle.
    """
    parts = [(-completeness(spec)).alias("_rank")]
    for i, c in enumerate(spec.fields):
        parts += [F.col(c).isNull().alias(f"_missing{i}"), F.col(c).alias(f"_value{i}")]
    return F.struct(*parts)


def deduplicate(df: DataFrame, spec: DatasetSpec = BREWERIES, keys: tuple[str, ...] = (),
                keep_null_keys: bool = True) -> DataFrame:
    """One row per non-NULL id (within ``keys``); every row with a NULL id is kept unless told otherwise."""
    group = [*keys, spec.key]
    # The ordering struct carries every value, so its minimum is the kept row.
    best = F.min(_order_key(spec)).alias("_best")
    kept = (
        df.filter(F.col(spec.key).isNotNull())
        .groupBy(*group)
        .agg(best)
        .select(*keys, *[F.col(c if c == spec.key else f"_best._value{i}").alias(c) for i, c in enumerate(spec.fields)])
    )
    if not keep_null_keys:
        return kept
    orphans = df.filter(F.col(spec.key).isNull()).select(*keys, *spec.fields)
    return kept.unionByName(orphans)


def rule_reasons(spec: DatasetSpec = BREWERIES) -> Column:
    """Array of every failed rule, in the fixed order of ``REASONS``."""
    lat_limit = dict(spec.coordinates)["latitude"]
    lon_limit = dict(spec.coordinates)["longitude"]
    checks = [
        F.when(F.col(spec.key).isNull(), F.lit("id_missing")),
        F.when(F.col("name").isNull(), F.lit("name_missing")),
        F.when(coordinate_invalid(F.col("latitude"), lat_limit), F.lit("latitude_invalid")),
        F.when(coordinate_invalid(F.col("longitude"), lon_limit), F.lit("longitude_invalid")),
    ]
    return F.array_compact(F.array(*checks))


def validate(df: DataFrame, spec: DatasetSpec = BREWERIES) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that pass every rule and those that fail, with reasons."""
    flagged = df.withColumn("reasons", rule_reasons(spec))
    valid = flagged.filter(F.size("reasons") == 0).drop("reasons")
    rejected = flagged.filter(F.size("reasons") > 0)
    return valid, rejected


def fill_missing(df: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Drop rows whose declared columns are all NULL, then fill missing group keys."""
    present = df.dropna(how="all", subset=list(spec.fields))
    return present.fillna(spec.unknown, subset=list(spec.group_keys))


def clean(records: DataFrame, spec: DatasetSpec = BREWERIES) -> tuple[DataFrame, DataFrame]:
    """Normalize, deduplicate, validate and fill: (clean rows, rejected rows with reasons)."""
    deduped = deduplicate(normalize(records.select(*spec.fields), spec), spec)
    valid, rejected = validate(deduped, spec)
    return fill_missing(valid, spec), rejected
