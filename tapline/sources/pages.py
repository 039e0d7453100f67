"""Page responses of the paged directory API.

One row of ``directory_pages`` is one HTTP response. A page can be asked for
more than once (retries, resumed or restarted attempts) and rows can repeat
exactly. The final response of a page is its latest one; its label says
whether it is a non-empty JSON array (``ok``), the end marker ``[]``
(``empty``) or anything else (``failed``).

Labels and element counts are computed where the responses are read, so
choosing final responses shuffles only small metadata. Bodies move once,
and only for the ok pages whose records are actually needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.functions.json_text import is_single_json_value
from tapline.operators.sequence import exclusive_offsets

PAGE_COLUMNS = ("fetch_id", "feed", "run_date", "attempt", "page", "url", "status", "fetched_at")
RESPONSE_KEYS = ["fetch_id", "page", "fetched_at"]


def array_length(body: Column) -> Column:
    """Element count when the whole body is exactly one JSON array, else NULL."""
    is_array = is_single_json_value(body) & F.coalesce(body.rlike(r"^\s*\["), F.lit(False))
    return F.when(is_array, F.json_array_length(body))


def label_of(status: Column, n_elements: Column) -> Column:
    """'ok' for a 200 non-empty array, 'empty' for a 200 ``[]``, else 'failed'."""
    ok200 = F.coalesce(status == 200, F.lit(False))
    return (
        F.when(ok200 & (n_elements >= 1), F.lit("ok"))
        .when(ok200 & (n_elements == 0), F.lit("empty"))
        .otherwise(F.lit("failed"))
    )


def labelled_responses(pages: DataFrame) -> DataFrame:
    """Every response's metadata with its label and element count; the body stays behind."""
    counted = pages.select(*PAGE_COLUMNS, array_length(F.col("body")).cast("int").alias("_n"))
    label = label_of(F.col("status"), F.col("_n"))
    return counted.select(
        *PAGE_COLUMNS,
        label.alias("label"),
        F.when(label != "failed", F.col("_n")).alias("n_elements"),
    )


def final_responses(pages: DataFrame, keys: list[str]) -> DataFrame:
    """Latest response per key (ties broken by fetch_id), with its label and tries; no body.

    The result is materialized (checkpointed) when called.
    """
    labelled = labelled_responses(pages)
    fields = [*PAGE_COLUMNS, "label", "n_elements"]
    latest = F.max_by(
        F.struct(*[F.col(c) for c in fields]),
        F.struct(F.col("fetched_at"), F.col("fetch_id")),
    ).alias("final")
    grouped = labelled.groupBy(*keys).agg(latest, F.count_distinct("fetched_at").alias("tries"))
    final = grouped.select(*[F.col(f"final.{c}").alias(c) for c in fields], F.col("tries").cast("int").alias("tries"))
    # One small row per page, read by several steps: keep it in the shared
    # checkpoint folder so the bodies are read and parsed only once.
    return final.checkpoint()


def with_bodies(pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """``chosen`` responses with their bodies; exact copies of a response count once."""
    bodies = (
        pages.select(*RESPONSE_KEYS, "body")
        .join(chosen.select(*RESPONSE_KEYS).distinct(), RESPONSE_KEYS, "left_semi")
        .groupBy(*RESPONSE_KEYS)
        .agg(F.max("body").alias("body"))
    )
    # Without the hint, bodies that look small would be broadcast, and so pass through the driver.
    return chosen.join(bodies.hint("merge"), RESPONSE_KEYS)


def status_report(pages: DataFrame) -> DataFrame:
    """One row per (fetch_id, page): final status, label, element count and tries."""
    return final_responses(pages, ["fetch_id", "page"]).select(
        "fetch_id", "page", "feed", "run_date", "attempt", "status", "label", "n_elements", "tries"
    )


def _end_and_failure(report: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: first page, end page, first failed page below the end."""
    end_page = F.min(F.when(F.col("label") == "empty", F.col("page")))
    min_failed = F.min(F.when(F.col("label") == "failed", F.col("page")))
    agg = report.groupBy(*keys).agg(
        F.min("page").alias("first_page"), end_page.alias("end_page"), min_failed.alias("_min_failed")
    )
    failed_page = F.when(F.col("end_page").isNull(), F.col("_min_failed")).when(
        F.col("_min_failed") < F.col("end_page"), F.col("_min_failed")
    )
    return agg.withColumn("failed_page", failed_page).drop("_min_failed")


def fetch_verdicts(report: DataFrame) -> DataFrame:
    """Judge each fetch attempt from its own pages: complete, failed, empty_source or no_end."""
    bounds = _end_and_failure(report, ["fetch_id"])
    attrs = report.groupBy("fetch_id").agg(
        F.max("feed").alias("feed"), F.max("run_date").alias("run_date"), F.max("attempt").alias("attempt")
    )
    below_end = F.col("end_page").isNotNull() & (F.col("page") < F.col("end_page"))
    records = (
        report.select("fetch_id", "page", "label", "n_elements")
        .join(bounds.select("fetch_id", "end_page"), "fetch_id")
        .groupBy("fetch_id")
        .agg(F.sum(F.when(below_end & (F.col("label") == "ok"), F.col("n_elements"))).alias("ok_elements"))
    )
    verdict = (
        F.when(F.col("failed_page").isNotNull(), F.lit("failed"))
        .when(F.col("end_page").isNull(), F.lit("no_end"))
        .when(F.col("end_page") == 1, F.lit("empty_source"))
        .otherwise(F.lit("complete"))
    )
    return (
        bounds.join(attrs, "fetch_id")
        .join(records, "fetch_id")
        .withColumn("verdict", verdict)
        .select(
            "fetch_id",
            "feed",
            "run_date",
            "attempt",
            F.col("first_page").cast("int").alias("first_page"),
            F.col("end_page").cast("int").alias("end_page"),
            F.col("failed_page").cast("int").alias("failed_page"),
            "verdict",
            F.when(F.col("verdict") == "complete", F.coalesce(F.col("ok_elements"), F.lit(0)))
            .cast("long")
            .alias("records"),
        )
    )


def element_texts(body: Column) -> Column:
    """The elements of a JSON array body as JSON texts.

    Objects and arrays keep their key order; strings are re-quoted and a JSON
    null becomes ``null``, so every element is valid JSON text.
    """
    texts = F.from_json(body, "array<string>")
    kinds = F.transform(
        F.try_variant_get(F.try_parse_json(body), "$", "array<variant>"), lambda v: F.schema_of_variant(v)
    )

    def as_json(text: Column, kind: Column) -> Column:
        quoted = F.regexp_extract(F.to_json(F.array(text)), r"^\[(.*)\]$", 1)
        return (
            F.when(kind == "STRING", quoted)
            .when(text.isNull(), F.lit("null"))
            .otherwise(text)
        )

    return F.when(kinds.isNull(), texts).otherwise(F.zip_with(texts, kinds, as_json))


def explode_elements(final: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of each ``body``, with its 1-based ``position`` and JSON text ``record``."""
    return final.select(*keep, F.posexplode(element_texts(F.col("body"))).alias("_pos", "record")).withColumn(
        "position", (F.col("_pos") + 1).cast("int")
    ).drop("_pos")


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per element of each attempt's ok pages before its end page."""
    final = final_responses(pages, ["fetch_id", "page"])
    ends = _end_and_failure(final.select("fetch_id", "page", "label"), ["fetch_id"]).select("fetch_id", "end_page")
    usable = final.join(ends, "fetch_id").filter(
        (F.col("label") == "ok") & (F.col("end_page").isNull() | (F.col("page") < F.col("end_page")))
    )
    return explode_elements(with_bodies(pages, usable), ["fetch_id", "feed", "run_date", "page"]).select(
        "fetch_id", "feed", "run_date", "page", "position", "record"
    )


def combined_fetch_status(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Combine all attempts of each (feed, run_date) into one fetch.

    Returns the final responses per (feed, run_date, page) and one status row
    per (feed, run_date): end page, whether it succeeded, and the first
    failed or missing page below the end.
    """
    keys = ["feed", "run_date"]
    final = final_responses(pages, [*keys, "page"])
    labels = final.select(*keys, "page", "label", "n_elements")
    bounds = _end_and_failure(labels, keys)
    # Pages below the end that have no final response count as failed: the
    # first gap is the smallest page p >= 1 whose predecessor is present or p = 1.
    present = labels.select(*keys, "page")
    candidates = present.select(*keys, (F.col("page") + 1).alias("page")).unionByName(
        present.select(*keys).distinct().withColumn("page", F.lit(1))
    )
    gaps = (
        candidates.join(present, [*keys, "page"], "left_anti")
        .groupBy(*keys)
        .agg(F.min("page").alias("first_gap"))
    )
    status = (
        bounds.join(gaps, keys, "left")
        .withColumn(
            "first_missing",
            F.when(F.col("end_page").isNotNull() & (F.col("first_gap") < F.col("end_page")), F.col("first_gap")),
        )
        .withColumn(
            "bad_page",
            F.when(
                F.col("end_page").isNull(),
                F.coalesce(F.col("failed_page"), F.col("first_gap")),
            ).otherwise(F.least(F.col("failed_page"), F.col("first_missing"))),
        )
        .withColumn("succeeded", F.col("end_page").isNotNull() & F.col("bad_page").isNull())
        .withColumn(
            "problem",
            F.when(F.col("end_page").isNull(), F.lit("no_end"))
            .when(F.col("failed_page").isNotNull() & (F.col("failed_page") == F.col("bad_page")), F.lit("failed_page"))
            .when(F.col("bad_page").isNotNull(), F.lit("missing_page")),
        )
        .select(*keys, "end_page", "bad_page", "problem", "succeeded")
    )
    return final, status


def resumed_records(pages: DataFrame, combined: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Records of every successful (feed, run_date), numbered across its pages."""
    keys = ["feed", "run_date"]
    final, status = combined if combined is not None else combined_fetch_status(pages)
    good = status.filter("succeeded").select(*keys, "end_page")
    usable = final.join(good, keys).filter(F.col("page") < F.col("end_page"))
    offsets = exclusive_offsets(
        usable.select(*keys, "page", "n_elements"), keys, "page", "n_elements", out_col="page_offset"
    ).drop("n_elements")
    chosen = usable.select(*keys, "page", "fetch_id", "fetched_at")
    numbered = with_bodies(pages, chosen).join(offsets, [*keys, "page"])
    return explode_elements(numbered, [*keys, "page", "page_offset"]).select(
        *keys,
        (F.col("page_offset") + F.col("position")).cast("long").alias("line_no"),
        "page",
        "record",
    )


def pages_to_request(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Pages that a restart after each attempt has to request, given the responses up to that attempt.

    These are the pages before the end that failed or are missing, and while
    no end is known, the next page. Attempts without responses count too.
    """
    keys = ["feed", "run_date", "attempt"]
    final = final_responses(pages, [*keys, "page"])
    attempts = (
        runs.select(*keys).join(final.select("run_date").distinct(), "run_date", "left_semi").select(*keys)
        .unionByName(final.select(*keys)).distinct()
    )
    responses = final.select(
        "feed", "run_date", F.col("attempt").alias("made_by"), "page", "label", "fetched_at", "fetch_id"
    )
    known = (
        attempts.join(responses, ["feed", "run_date"]).filter(F.col("made_by") <= F.col("attempt"))
        .groupBy(*keys, "page").agg(F.max_by("label", F.struct("fetched_at", "fetch_id")).alias("label"))
    )
    ends = known.groupBy(*keys).agg(
        F.min(F.when(F.col("label") == "empty", F.col("page"))).alias("end_page"), F.max("page").alias("highest")
    )
    bounds = attempts.join(ends, keys, "left").withColumn("last", F.coalesce(F.col("end_page") - 1, "highest", F.lit(0)))
    wanted = bounds.filter(F.col("last") >= 1).select(*keys, F.explode(F.sequence(F.lit(1), F.col("last"))).alias("page"))
    bad = wanted.join(known, [*keys, "page"], "left").filter(F.coalesce(F.col("label"), F.lit("")) != "ok").select(
        *keys, "page", F.when(F.col("label").isNull(), F.lit("missing")).otherwise(F.lit("failed")).alias("reason")
    )
    following = bounds.filter(F.col("end_page").isNull()).select(
        *keys, (F.col("last") + 1).alias("page"), F.lit("next").alias("reason")
    )
    newest = attempts.groupBy("feed", "run_date").agg(F.max("attempt").alias("newest"))
    return bad.unionByName(following).join(newest, ["feed", "run_date"]).select(
        *keys, "page", "reason", (F.col("attempt") == F.col("newest")).alias("current")
    )


def overlapping_records(records: DataFrame) -> DataFrame:
    """Records whose string id appears on two or more pages of the same fetch."""
    value = F.try_variant_get(F.try_parse_json(F.col("record")), "$.id", "variant")
    is_string = F.schema_of_variant(value) == "STRING"
    rid = F.when(is_string, F.try_variant_get(F.try_parse_json(F.col("record")), "$.id", "string"))
    ids = records.select("feed", "run_date", "page", rid.alias("id")).filter(F.col("id").isNotNull())
    return (
        ids.groupBy("feed", "run_date", "id")
        .agg(F.array_sort(F.collect_set("page")).alias("pages"), F.count(F.lit(1)).alias("copies"))
        .filter(F.size("pages") >= 2)
    )


def status_counts(pages: DataFrame) -> DataFrame:
    """Responses and distinct pages per (feed, run_date, status); exact copies count once."""
    return pages.groupBy("feed", "run_date", "status").agg(
        F.count_distinct("fetch_id", "page", "fetched_at").alias("responses"),
        F.count_distinct("fetch_id", "page").alias("pages"),
    )
