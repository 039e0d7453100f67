"""Refreshes published as versions: every layer switches in one step.

Each refresh writes its layers into folders of its own. One table, the
pointer, names the refresh of every version, and the published layers are
views that read the refresh of the latest version. Adding one row to the
pointer therefore moves all of them at once, and a refresh that breaks
before leaves every layer as it was. Earlier versions stay readable.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.plans.catalog import drop_published, publish_table, quote
from tapline.plans.lake import Lake, read_or_empty

POINTER_SCHEMA = "version int, refresh string, run_date date, published_at timestamp_ntz"


@dataclass(frozen=True)
class RefreshFolders(Lake):
    """The folders of one refresh, each beside those of the other refreshes of its layer."""

    refresh: str = ""

    def path(self, name: str) -> str:
        return f"{layer_folder(self, name)}/refresh={self.refresh}"


@dataclass(frozen=True)
class PublishedLayer:
    """A layer's folder name below the lake, and the view that shows it."""

    folder: str
    database: str
    view: str
    schema: T.StructType
    partitions: tuple[str, ...] = ()
    fmt: str = "parquet"
    #: Whether the view shows the latest refresh of every run date instead of the latest one alone.
    every_run_date: bool = False


def layer_folder(lake: Lake, name: str) -> str:
    return f"{lake.root.rstrip('/')}/versions/{name}"


def new_refresh(lake: Lake) -> RefreshFolders:
    return RefreshFolders(lake.root, lake.fmt, lake.spec, uuid.uuid4().hex[:12])


def _pointer(lake: Lake) -> str:
    return f"{lake.root.rstrip('/')}/versions/published"


def published_versions(spark: SparkSession, lake: Lake) -> DataFrame:
    """``version, refresh, run_date, published_at`` of every version, the current one being the highest."""
    return read_or_empty(spark, _pointer(lake), POINTER_SCHEMA)


def _point_to(spark: SparkSession, lake: Lake, refresh: str, run_date: str) -> int:
    latest = published_versions(spark, lake).agg(F.max("version")).first()[0]
    version = (latest or 0) + 1
    row = spark.range(1).select(
        F.lit(version).alias("version"), F.lit(refresh).alias("refresh"), F.lit(run_date).cast("date").alias("run_date"),
        F.localtimestamp().alias("published_at"),
    )
    # one row is one file, which appears whole or not at all
    row.coalesce(1).write.mode("append").parquet(_pointer(lake))
    return version


def _stored_table(layer: PublishedLayer) -> str:
    return f"{layer.view}_versions"


def publish_version(spark: SparkSession, fresh: RefreshFolders, run_date: str, layers: list[PublishedLayer]) -> int:
    """Make the stored layers of ``fresh`` the current version; returns its number.

    The views belong to one lake; one writer at a time publishes there.
    """
    pointer_db = layers[0].database
    # a first version needs its pointer's folder before the views can be made
    if published_versions(spark, fresh).isEmpty():
        spark.createDataFrame([], POINTER_SCHEMA).write.mode("overwrite").parquet(_pointer(fresh))
    pointer = publish_table(spark, pointer_db, "published_versions", _pointer(fresh), T._parse_datatype_string(POINTER_SCHEMA))
    for layer in layers:
        columns = [*layer.schema.fields, T.StructField("refresh", T.StringType())]
        stored = publish_table(
            spark, layer.database, _stored_table(layer), layer_folder(fresh, layer.folder), T.StructType(columns),
            ("refresh", *layer.partitions), layer.fmt,
        )
        shown = ", ".join(quote(f.name) for f in layer.schema.fields)
        chosen = (
            f"refresh IN (SELECT max_by(refresh, version) FROM {pointer} GROUP BY run_date)" if layer.every_run_date
            else f"refresh = (SELECT max_by(refresh, version) FROM {pointer})"
        )
        view = f"{quote(layer.database)}.{quote(layer.view)}"
        drop_published(spark, view, "TABLE")
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {shown} FROM {stored} WHERE {chosen}")
    version = _point_to(spark, fresh, fresh.refresh, run_date)
    spark.sql(f"REFRESH TABLE {pointer}")
    return version


def restore_version(spark: SparkSession, lake: Lake, version: int, pointer_db: str) -> int:
    """Show an earlier version again, as a new version, without building anything."""
    earlier = published_versions(spark, lake).filter(F.col("version") == version).first()
    if earlier is None:
        raise ValueError(f"there is no version {version}")
    restored = _point_to(spark, lake, earlier.refresh, earlier.run_date.isoformat())
    spark.sql(f"REFRESH TABLE {quote(pointer_db)}.published_versions")
    return restored


def read_version(spark: SparkSession, lake: Lake, layer: PublishedLayer, version: int) -> DataFrame:
    """A layer as any version, past or current, shows it."""
    wanted = published_versions(spark, lake).filter(F.col("version") == version).select("refresh")
    stored = spark.table(f"{quote(layer.database)}.{quote(_stored_table(layer))}")
    return stored.join(wanted, "refresh", "left_semi").select(*layer.schema.fieldNames())
