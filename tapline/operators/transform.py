"""Silver typing: declared text columns to their silver types plus a load stamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.functions.coordinates import parse_coordinate
from tapline.spec import BREWERIES, DatasetSpec


def cast_coordinates(df: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Coordinates to double in place; bad text becomes NULL, no range check."""
    for name in spec.coordinate_names:
        df = df.withColumn(name, parse_coordinate(F.col(name)))
    return df


def stamp_ingestion_date(df: DataFrame, run_date: str | Column | None, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Add the processing date (a date text or a column); the current date when none is given."""
    if isinstance(run_date, Column):
        stamp = run_date.cast("date")
    else:
        stamp = F.lit(run_date).cast("date") if run_date else F.current_date()
    return df.withColumn(spec.stamp_column, stamp)


def to_silver(records: DataFrame, run_date: str | Column | None, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Declared columns in order, coordinates typed, stamped with the run date."""
    extra = [c for c in records.columns if c.startswith("_")]
    typed = cast_coordinates(records.select(*spec.fields, *extra), spec)
    return stamp_ingestion_date(typed, run_date, spec).select(*spec.silver_schema.fieldNames())


def coordinate_cast(scan: DataFrame) -> DataFrame:
    """Coordinate texts beside their parsed values, per scanned line."""
    return scan.select(
        "run_date",
        "feed",
        "line_no",
        F.col("latitude").alias("lat_text"),
        F.col("longitude").alias("lon_text"),
        parse_coordinate(F.col("latitude")).alias("latitude"),
        parse_coordinate(F.col("longitude")).alias("longitude"),
    )
