"""Data-quality profiles of scanned bronze records.

One pass over the records yields every column's figures per run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.functions.coordinates import coordinate_state
from tapline.spec import BREWERIES, DatasetSpec


def _stack(columns: list[str], value_of) -> F.Column:
    args = []
    for c in columns:
        args += [F.lit(c), value_of(c)]
    return F.stack(F.lit(len(columns)), *args)


def column_completeness(objects: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Per run date and declared column: rows, NULLs, blanks and filled values."""
    given = [F.count(c).alias(f"given_{c}") for c in spec.fields]
    blank = [F.count_if(F.trim(F.col(c), F.lit(" ")) == "").alias(f"blank_{c}") for c in spec.fields]
    counts = objects.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows"), *given, *blank)
    columns = F.array(*(
        F.struct(
            F.lit(c).alias("column_name"), "rows", (F.col("rows") - F.col(f"given_{c}")).alias("nulls"),
            F.col(f"blank_{c}").alias("blanks"), (F.col(f"given_{c}") - F.col(f"blank_{c}")).alias("filled"),
        )
        for c in spec.fields
    ))
    return counts.select("run_date", F.inline(columns))


def coordinate_quality(objects: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Per run date and coordinate: how many values are missing, unparseable, out of range or valid."""
    limits = dict(spec.coordinates)
    cols = list(spec.coordinate_names)
    long = objects.select(
        "run_date", _stack(cols, lambda c: coordinate_state(F.col(c), limits[c])).alias("column_name", "state")
    )
    return long.groupBy("run_date", "column_name", "state").agg(F.count(F.lit(1)).alias("values"))


def duplicate_ids(scan: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Ids seen in two or more rows of a run date, with copies and distinct versions."""
    keyed = scan.filter(F.col(spec.key).isNotNull())
    # Distinct versions are counted exactly: first collapse identical rows
    # (NULL equal to NULL), then count the versions of each id.
    versions = keyed.groupBy("run_date", *spec.fields).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("run_date", spec.key)
        .agg(F.sum("_n").cast("long").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .filter(F.col("copies") >= 2)
    )
