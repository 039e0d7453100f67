"""Personal data in texts: well-formed entities, and identifiers that stand where such entities stand.

Entities of fixed formats are the seeds. The words around them form lexical
patterns. Spark scores patterns by the identifiers they surround and
identifiers by their patterns, in turns, and what a trusted pattern surrounds
counts as personal data too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.text_arrays import store

_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: Kinds in the order of their spans, with the format of each. The formats say
#: where a match may start, so that the search doesn't try every character.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Words that could identify someone: letters and digits mixed, or long numbers.
LEARNED = "identifier"
_IDENTIFIER = r"(?<![\p{L}\p{N}_])(?=[A-Za-z_]*+[0-9])[A-Za-z0-9_]{8,64}+(?![\p{L}\p{N}_])"
KINDS = [*FORMATS, LEARNED]

#: Characters around a span in which its neighbouring words are looked for.
CONTEXT_CHARS = 40
#: A pattern needs so many different seeds or confident identifiers, and is trusted from this score on.
LEAST_SEEDS, TRUSTED = 3, 0.5
#: Identifiers support further patterns from this score on.
CONFIDENT = 0.8
#: Patterns and identifiers are scored so many times before further patterns are looked for.
ROUNDS = 3
#: Matches of a text are placed in blocks of so many, since each step copies those of its block.
BLOCK = 64
#: Candidates in a common pattern are dealt over so many keys.
SALTS = 16


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


_VALID = {
    "ip": lambda found: found.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
    "card": lambda found: F.call_function("luhn_check", _digits(found)),
    "phone": lambda found: F.char_length(_digits(found)).between(10, 15),
}
_HINTS = {"email": "@", "phone": "+"}
_SPANS = "array<struct<start:int,kind:int,end:int,found:string,patterns:array<string>>>"


def _patterns(before: Column, after: Column) -> Column:
    """The words next to a span, as patterns; without a word near by, a pattern that learning ignores."""
    left, right = F.right(before, F.lit(CONTEXT_CHARS)), F.left(F.coalesce(after, F.lit("")), F.lit(CONTEXT_CHARS))
    return F.array(
        F.concat(F.lit("before "), F.lower(F.regexp_extract(left, r"(\p{L}++)[^\p{L}]*+$", 1))),
        F.concat(F.lit("after "), F.lower(F.regexp_extract(right, r"^[^\p{L}]*+(\p{L}++)", 1))),
    )


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """Valid matches of one format, with their places counted from what lies between matches."""

    def parts(between: Column) -> Column:
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        return F.arrays_zip(between.alias("before"), found.alias("found"), F.slice(between, 2, F.size(between)).alias("after"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["before"])
        end = start + F.coalesce(F.char_length(part["found"]), F.lit(0))
        valid = part["found"].isNotNull() & (_VALID[kind](part["found"]) if kind in _VALID else F.lit(True))
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), part["found"].alias("found"),
            _patterns(part["before"], part["after"]).alias("patterns"),
        )
        spans = F.when(valid, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def length(total: Column, part: Column) -> Column:
        return total + F.char_length(part["before"]) + F.coalesce(F.char_length(part["found"]), F.lit(0))

    def place(blocks: Column) -> Column:
        ends = F.aggregate(
            blocks, F.array(F.lit(0)), lambda ends, block: F.concat(ends, F.array(F.aggregate(block, F.element_at(ends, -1), length)))
        )
        return F.flatten(F.transform(
            F.arrays_zip(blocks.alias("parts"), F.slice(ends, 1, F.size(blocks)).alias("at")),
            lambda b: F.aggregate(b["parts"], F.struct(b["at"].alias("at"), none.alias("spans")), add, lambda done: done["spans"]),
        ))

    def in_blocks(split: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(split), F.lit(BLOCK))
        return F.transform(starts, lambda start: F.slice(split, start, BLOCK))

    none = F.array().cast(_SPANS)
    split = F.transform(F.array(F.split(text, pattern, -1)), parts)
    spans = F.flatten(F.transform(F.transform(split, in_blocks), place))
    likely = F.contains(text, F.lit(_HINTS[kind])) if kind in _HINTS else text.rlike(pattern)
    return F.when(likely, spans).otherwise(none)


def with_entities(documents: DataFrame) -> DataFrame:
    """Adds ``entities``, spans of the fixed formats, and ``candidates``, other identifiers with their context.

    Both are sorted by place, which counts code points. Null texts are empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = documents.withColumn("text", text).withColumns({
        "entities": F.sort_array(F.concat(*(_spans(F.col("text"), kind, pattern) for kind, pattern in FORMATS.items()))),
        "candidates": _spans(F.col("text"), LEARNED, _IDENTIFIER),
    })
    free = F.filter("candidates", lambda c: ~F.exists("entities", lambda e: (e["start"] < c["end"]) & (c["start"] < e["end"])))
    return found.withColumn("candidates", free)


def learn_patterns(found: DataFrame) -> DataFrame:
    """``pattern, trust`` of all trusted patterns, from ``found(entities, candidates)`` of many documents.

    A pattern's score is the mean score of the different identifiers that it
    surrounds, as if there were one more that isn't personal; a candidate's is
    the chance that not all of its patterns are wrong. Identifiers are counted
    once per pattern, so copies of a document add nothing.

    Seeds alone support the first patterns. Identifiers that these make
    confident support further ones, until no more patterns become trusted and
    no more identifiers confident. Scores only rise on the way, so what is
    trusted stays so.
    """
    pairs = store(
        found.select(F.explode(F.concat("entities", "candidates")).alias("s"))
        .select("s.found", (F.col("s.kind") < KINDS.index(LEARNED)).alias("seed"), F.explode("s.patterns").alias("pattern"))
        .where("pattern NOT IN ('before ', 'after ')").distinct(),
        "pattern-instances",
    )
    scores, now, before = pairs.select("found", "seed", F.col("seed").cast("double").alias("score")).distinct(), 0, -1
    while now > before:
        support = pairs.join(scores.where(F.col("score") >= CONFIDENT), ["found", "seed"]).groupBy("pattern").count()
        # stored, since each round of scores would select the patterns again
        known = store(pairs.join(support.where(F.col("count") >= LEAST_SEEDS).select("pattern"), "pattern"), "supported-patterns")
        for _ in range(ROUNDS):
            trust = known.join(scores, ["found", "seed"]).groupBy("pattern").agg((F.sum("score") / (F.count(F.lit(1)) + 1)).alias("trust"))
            trust = store(trust, "pattern-trust")
            wrong = F.log1p(-F.coalesce("trust", F.lit(0.0)))
            doubt = pairs.join(trust, "pattern", "left").groupBy("found", "seed").agg(F.sum(wrong).alias("doubt"))
            scores = doubt.select("found", "seed", F.when(F.col("seed"), 1.0).otherwise(1 - F.exp("doubt")).alias("score"))
        scores = store(scores, "identifier-scores")
        before, now = now, trust.where(F.col("trust") >= TRUSTED).count() + scores.where(F.col("score") >= CONFIDENT).count()
    return trust.where(F.col("trust") >= TRUSTED)


def _learned(found: DataFrame, patterns: DataFrame) -> DataFrame:
    """``digest, learned``: where candidates in trusted patterns start, for each text of ``found(digest, candidates)`` with any."""
    each = found.where(F.size("candidates") > 0).select("digest", F.explode("candidates").alias("c"))
    placed = each.select("digest", "c.start", F.explode("c.patterns").alias("pattern"))
    salted = patterns.select("pattern", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return (
        placed.withColumn("salt", F.pmod(F.hash("digest", "start"), F.lit(SALTS))).join(salted, ["pattern", "salt"])
        .groupBy("digest").agg(F.collect_set("start").alias("learned"))
    )


def _with_spans(found: DataFrame, learned: DataFrame) -> DataFrame:
    """Adds ``spans``: entities, and the candidates that stand in a trusted pattern, by place and kind."""
    trusted = F.filter("candidates", lambda c: F.array_contains("learned", c["start"]))
    return found.join(learned, "digest", "left").withColumn(
        "spans", F.sort_array(F.concat("entities", F.coalesce(trusted, F.array().cast(_SPANS))))
    )


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )


def mask_private_data(documents: DataFrame) -> DataFrame:
    """``documents`` with every span of personal data in ``text`` replaced by its kind in angle brackets.

    Overlapping spans are replaced together, under the kind of the first. Null
    texts stay null, and other columns stay as they are, whatever their names.
    Texts are searched once and stored with what was found. Only those with
    candidates are joined to what was learned.
    """
    whole = documents.select(F.struct("*").alias("document"), "text")
    found = store(
        with_entities(whole).select("document", "text", "entities", "candidates", F.sha2("text", 256).alias("digest")), "private-spans"
    )
    learned = _learned(found, learn_patterns(found))
    names = F.array(*(F.lit(f"<{kind}>") for kind in KINDS))

    def replace(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        kept = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(done["parts"], F.array(kept, F.element_at(names, span["kind"] + 1)))).otherwise(done["parts"]).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = F.aggregate(
        "spans", start, replace,
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(F.col("text"), done["at"] + 1, F.char_length("text"))),
    )
    clear = found.where(F.size("candidates") == 0).withColumn("spans", F.col("entities"))
    marked = _with_spans(found.where(F.size("candidates") > 0), learned).select(*clear.columns).unionByName(clear)
    text = F.when(F.col("document.text").isNull(), F.lit(None)).when(F.size("spans") > 0, rest).otherwise(F.col("text"))
    return marked.select(*(text.alias(c) if c == "text" else F.col(f"document.`{c}`") for c in documents.columns))


def document_private_data(spark: SparkSession, tables: str) -> DataFrame:
    """Places of personal data in every document, counted by kind."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = store(with_entities(documents).select("*", F.sha2("text", 256).alias("digest")).drop("text"), "private-spans")
    kinds = F.transform("entities", lambda e: e["kind"])
    counts = [
        (F.size("entities") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(FORMATS)
    ]
    clear = found.where(F.size("candidates") == 0).withColumn("spans", F.col("entities"))
    doubtful = _with_spans(found.where(F.size("candidates") > 0), _learned(found, learn_patterns(found)))
    return clear.unionByName(doubtful.select(*clear.columns)).select(
        "doc_id", *counts, F.sha2(_listed(F.col("entities")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )
