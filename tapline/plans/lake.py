"""Storage layout of the lake and snapshot writers.

Silver and gold are partitioned snapshots: a load replaces the whole table
(static overwrite), including partitions the new data lacks. Landed bronze
is kept per ``(run_date, feed)`` and replaced one shard at a time (dynamic
overwrite), so a failed shard keeps its previous landing.

Partition values are path names: an empty string and NULL both read back
as NULL, and partition columns move to the end of the stored schema, so
every reader restores the declared column order with the declared schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.spec import BREWERIES, DatasetSpec

# Landed lines, the same shape as a landed bronze file line.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("record", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("run_date", T.DateType(), True),
        T.StructField("feed", T.StringType(), True),
    ]
)
LANDED_COLUMNS = ("run_date", "feed", "fetch_id", "line_no", "record", "landed_at")


@dataclass(frozen=True)
class Lake:
    """Folder layout of one lake below ``root``."""

    root: str
    fmt: str = "parquet"
    spec: DatasetSpec = field(default=BREWERIES)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def landing(self) -> str:
        return self.path("landing")

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def silver(self) -> str:
        return self.path("silver")

    @property
    def gold(self) -> str:
        return self.path("gold")

    @property
    def rejected(self) -> str:
        return self.path("rejected")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")


def partitioned_schema(schema: T.StructType, partitions: tuple[str, ...]) -> T.StructType:
    """The stored layout: data columns first, partition columns last."""
    data = [f for f in schema.fields if f.name not in partitions]
    parts = [schema[p] for p in partitions]
    return T.StructType(data + parts)


def write_snapshot(df: DataFrame, path: str, partitions: tuple[str, ...], fmt: str = "parquet") -> None:
    """Replace the whole table at ``path`` with ``df``, partitioned by ``partitions``.

    The rebalance hint lets adaptive execution size the output files and
    split a hot partition value over several tasks.
    """
    out = df.hint("rebalance", *partitions) if partitions else df
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partitions)
        .format(fmt)
        .save(path)
    )


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType, partitions: tuple[str, ...],
                  fmt: str = "parquet") -> DataFrame:
    """Read a stored snapshot with its declared schema and column order."""
    stored = spark.read.schema(partitioned_schema(schema, partitions)).format(fmt).load(path)
    return stored.select(*schema.fieldNames())


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A stored table, or no rows if nothing was ever stored at ``path``; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def land_lines(lines: DataFrame, path: str) -> None:
    """Write landed lines as JSON Lines, one folder per (run_date, feed), replacing only those folders.

    Each line carries its ``line_no``, so a hot shard may be split over
    several files without losing the order of its records. Landing times keep
    their microseconds, by which readers find the current landing.
    """
    (
        lines.select(*LANDED_COLUMNS)
        .hint("rebalance", "run_date", "feed")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .partitionBy("run_date", "feed")
        .json(path)
    )


LANDING_LOG_SCHEMA = "fetch_id bigint, landed_at timestamp_ntz, run_date date, feed string"


def log_landings(landings: DataFrame, path: str) -> None:
    """Record the current landing (fetch_id, landed_at) of each landed shard and run date.

    One row per shard, replaced whenever the shard lands again, also when it
    lands no records at all; readers keep only the logged landing's lines.
    """
    (
        landings.select("fetch_id", "landed_at", "run_date", "feed")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date", "feed")
        .parquet(path)
    )


def read_landed(spark: SparkSession, path: str, log_path: str | None = None) -> DataFrame:
    """Landed lines in the shape of a landed bronze file line.

    With a landing log, only the lines of each shard's logged landing are kept.
    """
    lines = spark.read.schema(LANDED_SCHEMA).json(path).select(*LANDED_COLUMNS)
    if log_path is None:
        return lines
    log = spark.read.schema(LANDING_LOG_SCHEMA).parquet(log_path)
    return lines.join(log, ["run_date", "feed", "fetch_id", "landed_at"], "left_semi")


def write_raw_records(lines: DataFrame, path: str) -> None:
    """Replace the bronze layer folder with raw record text, one JSON line each."""
    lines.select("record").write.mode("overwrite").text(path)


def replace_run_dates(df: DataFrame, root: str, run_dates: list) -> None:
    """Replace the folder of each given run date under ``root`` with that date's rows.

    The rows are materialized once and written in one job (dynamic partition
    overwrite). A processed date that held rows before and has none now gets
    an empty folder, which dynamic overwrite alone would leave untouched.
    Other dates stay as they are.
    """
    spark = df.sparkSession
    rows = df.checkpoint()
    existing = {r.run_date for r in read_or_empty(spark, root, rows.schema).select("run_date").distinct().collect()}
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(root)
    written = {r.run_date for r in rows.select("run_date").distinct().collect()}
    empty = rows.limit(0).drop("run_date")
    for day in run_dates:
        if day in existing and day not in written:
            text = day.isoformat() if hasattr(day, "isoformat") else str(day)
            empty.write.mode("overwrite").parquet(f"{root}/run_date={text}")
