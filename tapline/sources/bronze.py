"""Landed bronze lines: current landings, typed scan, quarantine and drift.

A landing is the set of lines that share ``(fetch_id, landed_at)``. For each
``(run_date, feed)`` the landing with the latest ``landed_at`` (then the
larger ``fetch_id``) is current, however late it arrived. Choosing it is an
aggregate (map-side combined, so a hot shard does not overload one task)
followed by a semi join against a table with one row per shard and run
date, which adaptive execution broadcasts once it has measured it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.functions.json_text import is_blank, is_json_object, is_single_json_value, number_as_written
from tapline.spec import BREWERIES, DatasetSpec

LANDING_KEYS = ("run_date", "feed", "fetch_id", "landed_at")


def current_landing_keys(lines: DataFrame) -> DataFrame:
    """One row per (run_date, feed): the fetch_id and landed_at of its current landing.

    The distinct landings come first (a hash aggregate that leaves a handful
    of rows per task); only those few rows are ordered to pick the latest.
    """
    latest = F.max(F.struct(F.col("landed_at"), F.col("fetch_id"))).alias("latest")
    return (
        lines.select(*LANDING_KEYS)
        .distinct()
        .groupBy("run_date", "feed")
        .agg(latest)
        .select("run_date", "feed", F.col("latest.fetch_id").alias("fetch_id"),
                F.col("latest.landed_at").alias("landed_at"))
    )


def current_landing(lines: DataFrame) -> DataFrame:
    """Every line of the current landing of each (run_date, feed), unchanged."""
    return lines.join(current_landing_keys(lines), list(LANDING_KEYS), "left_semi").select(*lines.columns)


def landings_at_close(lines: DataFrame) -> DataFrame:
    """Per run date and shard, the landing that readers saw when that date ended (UTC).

    That is the shard's landing of the latest run date that had arrived by
    then, so ``run_date`` is earlier than ``publish_date`` where a landing was late.
    """
    landings = lines.select(*LANDING_KEYS).distinct()
    dates = F.array(*[F.lit(r.run_date) for r in lines.select("run_date").distinct().collect()]).cast("array<date>")
    seen_from = F.greatest(F.col("run_date"), F.col("landed_at").cast("date"))
    order = F.struct("run_date", "landed_at", "fetch_id")
    arrived = landings.groupBy("feed", seen_from.alias("seen_from")).agg(F.max(order).alias("landing"))
    return (
        arrived.select("feed", "landing", F.explode(F.filter(dates, lambda d: d >= F.col("seen_from"))).alias("publish_date"))
        .groupBy("publish_date", "feed").agg(F.max("landing").alias("landing"))
        .select("publish_date", "feed", "landing.*")
    )


def landing_report(lines: DataFrame) -> DataFrame:
    """One row per landing with its size, lateness and whether it is current."""
    landings = lines.groupBy("fetch_id", "landed_at", "run_date", "feed").agg(
        F.count(F.lit(1)).alias("lines")
    )
    current = current_landing_keys(lines).withColumn("current", F.lit(True))
    next_day = F.date_add(F.col("run_date"), 1).cast("timestamp_ntz")
    delay_us = F.expr("timestampdiff(MICROSECOND, CAST(run_date AS TIMESTAMP_NTZ), landed_at)")
    return landings.join(current, list(LANDING_KEYS), "left").select(
        "run_date",
        "feed",
        "fetch_id",
        "landed_at",
        "lines",
        (F.col("landed_at") >= next_day).alias("late"),
        (delay_us / F.lit(3_600_000_000.0)).alias("delay_hours"),
        F.coalesce(F.col("current"), F.lit(False)).alias("current"),
    )


def scan_with_shape(lines: DataFrame, spec: DatasetSpec = BREWERIES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Non-blank lines typed with the declared schema, plus an ``is_object`` flag.

    Lines that are not exactly one JSON object keep a row with every declared
    column NULL, so counts stay whole. ``keep`` names extra line columns to carry.
    """
    record = F.col("record")
    # The parsed struct is its own column, so each line is parsed once and
    # the 16 fields are read from it.
    parsed = lines.filter(~is_blank(record)).select(
        "run_date",
        "feed",
        "line_no",
        *keep,
        is_json_object(record).alias("is_object"),
        F.from_json(record, spec.text_schema).alias("_fields"),
        record.alias("_record"),
    )
    fields = F.when(F.col("is_object"), F.col("_fields"))
    # Coordinates may arrive as bare JSON numbers, whose text Spark would
    # reprint in shortest form; for them the number text is kept as written.

    def value(c: str) -> Column:
        plain = fields.getField(c)
        if c not in spec.coordinate_names:
            return plain
        return number_as_written(F.col("_record"), c, plain)

    return parsed.select(
        "run_date",
        "feed",
        "line_no",
        *keep,
        *[value(c).alias(c) for c in spec.fields],
        "is_object",
    )


def json_scan(lines: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """One row per non-blank line with the 16 declared text columns."""
    return scan_with_shape(lines, spec).drop("is_object")


def quarantine_reason(record: Column, spec: DatasetSpec = BREWERIES) -> Column:
    """Why a non-blank line is not a directory record, or NULL for a good record."""
    declared = F.array(*[F.lit(c) for c in spec.fields])
    has_declared = F.coalesce(F.arrays_overlap(F.json_object_keys(record), declared), F.lit(False))
    return (
        F.when(~is_single_json_value(record), F.lit("not_json"))
        .when(~is_json_object(record), F.lit("not_object"))
        .when(~has_declared, F.lit("no_declared_key"))
    )


def malformed_lines(lines: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Non-blank lines that are not directory records, with a reason."""
    return (
        lines.filter(~is_blank(F.col("record")))
        .select("run_date", "feed", "line_no", "record", quarantine_reason(F.col("record"), spec).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def _object_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_blank(F.col("record")) & is_json_object(F.col("record")))


def discovered_schema(lines: DataFrame) -> DataFrame:
    """Every top-level key of the JSON object lines with its inferred type and frequency."""
    objects = _object_lines(lines).select(
        F.array_distinct(F.json_object_keys("record")).alias("keys"),
        F.try_variant_get(F.try_parse_json("record"), "$", "map<string,variant>").alias("fields"),
    )
    presence = objects.select(F.explode("keys").alias("column_name")).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("records")
    )
    kinds = objects.select(F.explode("fields").alias("column_name", "value")).select(
        "column_name", F.schema_of_variant("value").alias("kind")
    )
    kind = F.col("kind")
    integral = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.rlike(r"^DECIMAL\(\d+,0\)$")
    fractional = kind.isin("DOUBLE", "FLOAT") | (kind.startswith("DECIMAL") & ~integral)

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    typed = kinds.groupBy("column_name").agg(
        n(kind != "VOID").alias("nonnull"),
        n(integral).alias("n_int"),
        n(fractional).alias("n_frac"),
        n(kind == "BOOLEAN").alias("n_bool"),
        n(kind == "STRING").alias("n_str"),
        n(kind.startswith("ARRAY")).alias("n_arr"),
        n(kind.startswith("OBJECT")).alias("n_obj"),
    )
    nonnull = F.coalesce(F.col("nonnull"), F.lit(0))
    data_type = (
        F.when(nonnull == 0, F.lit("string"))
        .when(F.col("n_int") == nonnull, F.lit("bigint"))
        .when(F.col("n_int") + F.col("n_frac") == nonnull, F.lit("double"))
        .when(F.col("n_bool") == nonnull, F.lit("boolean"))
        .when(F.col("n_str") == nonnull, F.lit("string"))
        .when(F.col("n_arr") == nonnull, F.lit("array"))
        .when(F.col("n_obj") == nonnull, F.lit("struct"))
        .otherwise(F.lit("string"))
    )
    return presence.join(typed, "column_name", "left").select(
        "column_name", data_type.alias("data_type"), "records"
    )


def undeclared_keys(lines: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Per run date, each key outside the declared schema with its record count and share."""
    declared = F.array(*[F.lit(c) for c in spec.fields])
    objects = _object_lines(lines).select(
        "run_date", F.array_except(F.array_distinct(F.json_object_keys("record")), declared).alias("extra")
    )
    totals = objects.groupBy("run_date").agg(F.count(F.lit(1)).alias("objects"))
    per_key = objects.select("run_date", F.explode("extra").alias("key_name")).groupBy(
        "run_date", "key_name"
    ).agg(F.count(F.lit(1)).alias("records"))
    return per_key.join(totals, "run_date").select(
        "run_date", "key_name", "records", (F.col("records") / F.col("objects")).alias("share")
    )
