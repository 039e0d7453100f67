"""Publishing lake folders as catalog tables.

Each layer gets its own database. A table is registered at its folder
(external, so dropping it never removes data) and its partition list is
synchronised with the folders on storage, dropping stale partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.plans.lake import partitioned_schema

HIVE_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_location(spark: SparkSession, full_name: str) -> str | None:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {full_name}").filter(F.col("col_name") == "Location")
    row = details.select("data_type").first()
    return row[0] if row else None


def _same_location(a: str | None, b: str) -> bool:
    def norm(p: str) -> str:
        p = p.rstrip("/")
        return p[len("file:"):] if p.startswith("file:") else p

    return a is not None and norm(a) == norm(b)


def drop_published(spark: SparkSession, full_name: str, kind: str) -> None:
    """Remove a catalog entry of the given kind (``TABLE`` or ``VIEW``), if there is one; files stay."""
    if spark.catalog.tableExists(full_name) and (spark.catalog.getTable(full_name).tableType == "VIEW") == (kind == "VIEW"):
        spark.sql(f"DROP {kind} {full_name}")


def publish_table(spark: SparkSession, database: str, table: str, path: str, schema: T.StructType,
                  partitions: tuple[str, ...] = (), fmt: str = "parquet") -> str:
    """Register ``path`` as ``database.table``; create what is absent, sync partitions.

    A table already registered at another folder or with another schema is
    dropped from the catalog (its files stay) and registered again.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
    full = f"{quote(database)}.{quote(table)}"
    stored = partitioned_schema(schema, partitions)
    drop_published(spark, full, "VIEW")
    if spark.catalog.tableExists(full):
        current = spark.table(full).schema
        if not _same_location(table_location(spark, full), path) or current.simpleString() != stored.simpleString():
            spark.sql(f"DROP TABLE {full}")
    columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in stored.fields)
    partition_clause = f" PARTITIONED BY ({', '.join(quote(p) for p in partitions)})" if partitions else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {full} ({columns}) USING {fmt}{partition_clause} LOCATION {_literal(path)}"
    )
    if partitions:
        spark.sql(f"MSCK REPAIR TABLE {full} SYNC PARTITIONS")
    spark.sql(f"REFRESH TABLE {full}")
    return full


def list_layer_tables(spark: SparkSession, databases: list[str]) -> DataFrame:
    """Catalog tables of the given databases, without temporary views."""
    frames = [
        spark.sql(f"SHOW TABLES IN {quote(db)}")
        .filter(~F.col("isTemporary"))
        .select(F.lit(db).alias("database"), F.col("tableName").alias("table_name"))
        for db in databases
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _unescape(value: F.Column) -> F.Column:
    """Undo path-name escaping (%XX) of a partition value; the default partition is NULL."""
    decoded = F.expr(
        "java_method('java.net.URLDecoder', 'decode', replace(_v, '+', '%2B'), 'UTF-8')"
    )
    return F.when(value == HIVE_NULL_PARTITION, F.lit(None)).otherwise(decoded)


def catalog_partitions(spark: SparkSession, full_name: str, partitions: tuple[str, ...]) -> DataFrame:
    """The partitions the catalog lists for a table, one column per partition key."""
    listed = spark.sql(f"SHOW PARTITIONS {full_name}")
    parts = F.split(F.col("partition"), "/")
    cols = []
    for i, name in enumerate(partitions):
        cols.append(F.regexp_extract(parts[i], r"^[^=]*=(.*)$", 1).alias(name))
    raw_values = listed.select(*cols)
    decoded = raw_values
    for name in partitions:
        decoded = decoded.withColumn("_v", F.col(name)).withColumn(name, _unescape(F.col("_v"))).drop("_v")
    return decoded
