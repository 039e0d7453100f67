"""Keyed, versioned result tables written from ``foreachBatch``.

A version is the set of result rows for some keys, recomputed by one
micro-batch. Rows go to ``<root>/rows/batch=<id>``, and one registry row per
key to ``<root>/keys/batch=<id>``; the registry also records keys whose
result became empty. Writing a batch again replaces exactly its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.plans.lake import read_or_empty


def write_version(rows: DataFrame, keys: DataFrame, root: str, batch_id: int) -> None:
    """Store the recomputed rows and the keys they cover for one batch."""
    rows.write.mode("overwrite").parquet(f"{root}/rows/batch={batch_id}")
    keys.distinct().write.mode("overwrite").parquet(f"{root}/keys/batch={batch_id}")


def read_latest(spark: SparkSession, root: str, key_cols: list[str], rows_schema: str, keys_schema: str) -> DataFrame:
    """Every key's rows from the latest batch that recomputed it."""
    keys = read_or_empty(spark, f"{root}/keys", keys_schema + ", batch long")
    rows = read_or_empty(spark, f"{root}/rows", rows_schema + ", batch long")
    latest = keys.groupBy(*key_cols).agg(F.max("batch").alias("batch"))
    joined = rows.join(latest, [*key_cols, "batch"], "left_semi")
    return joined.drop("batch")


def store_batch(batch: DataFrame, root: str, batch_id: int, by: str = "run_date") -> None:
    """Keep a micro-batch's input rows under ``<root>/<by>=<value>/batch=<id>``.

    A replayed batch replaces exactly its own folders (dynamic overwrite), and
    readers list only the values they need, so the cost of a micro-batch does
    not grow with the number of batches before it.
    """
    (
        batch.withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by, "batch")
        .parquet(root)
    )


def read_stored(spark: SparkSession, root: str, schema: str, values: list, by: str = "run_date") -> DataFrame:
    """Stored batch rows for the given values of ``by`` (listing only their folders)."""
    if not values:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/{by}={v.isoformat() if hasattr(v, 'isoformat') else v}" for v in values]
    return spark.read.schema(schema).option("basePath", root).parquet(*paths)
