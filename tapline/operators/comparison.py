"""Differences between the records that two ways of refreshing give."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.spec import BREWERIES, DatasetSpec


def record_differences(left: DataFrame, right: DataFrame, names: tuple[str, str], spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Per run date, shard and id: the rows of both sides and how many pair off, unless all do.

    Rows pair off one to one if all declared columns are equal, NULL equal to
    NULL. Equal rows are counted before they are matched, so a record that is
    repeated very often costs no more than one.
    """
    keys = ["run_date", "feed"]
    sides = left.select(*keys, *spec.fields, F.lit(1).alias("l"), F.lit(0).alias("r")).unionByName(
        right.select(*keys, *spec.fields, F.lit(0).alias("l"), F.lit(1).alias("r"))
    )
    equal = sides.groupBy(*keys, *spec.fields).agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    per_id = equal.groupBy(*keys, spec.key).agg(
        F.sum("l").alias(names[0]), F.sum("r").alias(names[1]), F.sum(F.least("l", "r")).alias("common")
    )
    return per_id.where((F.col(names[0]) != F.col("common")) | (F.col(names[1]) != F.col("common")))
