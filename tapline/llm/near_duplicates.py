"""Near-duplicate documents: minima of universal hashes, banding, verification, components.

A document's set holds its distinct runs of five words. Two documents are
linked when their sets overlap by at least 75 %, and linked documents form
groups of which the smallest id is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.components import connected_components
from tapline.llm.text_arrays import SPACED, in_chunks, mix, ragged, split_words, store, text_bytes

SHINGLE_WORDS = 5
#: Documents are linked from this overlap, in percent of the union.
SIMILAR_PERCENT = 75
#: 32 bands of 4 minima miss a pair at 75 % with probability 0.000006.
BANDS, BAND_ROWS = 32, 4
#: Pairs agreeing in the last byte of fewer of the 128 minima are dropped unseen: five deviations below 75 %.
LEAST_AGREEING = 72
#: Bits of the bitmap by which tasks find the documents whose full sets are needed: 2 MB.
FILTER_BITS = 24


def _universal(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors (odd) and summands of ``count`` functions ``a * x + b`` modulo 2**32."""
    drawn = mix(np.arange(1, 2 * count + 1, dtype=np.uint64)) >> np.uint64(32)
    return (drawn[:count] | np.uint64(1)).astype(np.uint32), drawn[count:].astype(np.uint32)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, joined, and how many each text has."""
    words = split_words(*text_bytes(column), SPACED)
    hashes, counts, n = words.hashes(), words.counts(), SHINGLE_WORDS
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    joined = np.zeros(len(hashes), np.uint64)
    for k in range(n):
        # words beyond the text's end count as absent: only short texts keep such a shingle
        here = padded[k : k + len(hashes)].copy()
        short = np.flatnonzero((counts > 0) & (counts < n))
        here[words.first[short][counts[short] <= k]] = 0
        joined = mix(joined + here * np.uint64(2 * k + 3) + np.uint64(k))
    rank = np.arange(len(hashes)) - np.repeat(words.first[:-1], counts)
    keep = rank < np.repeat(np.maximum(counts - n + 1, 1), counts)
    joined, sizes = joined[keep], np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    ends = np.cumsum(sizes)
    for start, end in zip(ends - sizes, ends, strict=True):
        joined[start:end].sort()
    new = np.ones(len(joined), bool)
    new[1:] = joined[1:] != joined[:-1]
    new[(ends - sizes)[sizes > 0]] = True
    total = np.concatenate([[0], np.cumsum(new)])
    return joined[new], total[ends] - total[ends - sizes]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors, summands = _universal(BANDS * BAND_ROWS)
    for batch in in_chunks(batches, "text"):
        shingles, sizes = shingle_sets(batch.column("text"))
        full = sizes > 0
        starts = (np.cumsum(sizes) - sizes)[full]
        digest = np.zeros((2, len(sizes)), np.uint64)
        minima = np.zeros((len(sizes), BANDS * BAND_ROWS), np.uint32)
        if len(starts):
            digest[0, full] = np.add.reduceat(mix(shingles + np.uint64(1)), starts)
            digest[1, full] = np.add.reduceat(mix(shingles ^ np.uint64(_SECOND)), starts)
            short = (shingles >> np.uint64(32)).astype(np.uint32)
            for i in range(BANDS * BAND_ROWS):
                minima[full, i] = np.minimum.reduceat(short * factors[i] + summands[i], starts)
        bands = np.zeros((len(sizes), BANDS), np.uint64)
        for row in range(BAND_ROWS):
            bands = mix(bands + minima[:, row::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64) * np.uint64(1 << 33))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(digest[0].view(np.int64)),
                pa.array(digest[1].view(np.int64)), ragged(minima.astype(np.int8).ravel(), np.full(len(sizes), BANDS * BAND_ROWS)),
                ragged(bands.view(np.int64).ravel(), np.full(len(sizes), BANDS)),
            ],
            names=["doc_id", "n_shingles", "digest_a", "digest_b", "minima", "bands"],
        )


_SECOND = 0x5851F42D4C957F2D


def _slot(ids: np.ndarray) -> np.ndarray:
    ids = ids.astype(np.int64).view(np.uint64)
    return ((ids ^ (ids >> np.uint64(FILTER_BITS))) & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)


def _sets_of(ids: DataFrame, documents: DataFrame) -> DataFrame:
    """``id, shingles`` of the documents in ``ids(id)``, and of few others.

    A bitmap of fixed size tells the tasks which documents to look at, so that
    the texts of the others are neither hashed nor shuffled. Where it fills
    up, more documents pass, and later joins drop them.
    """
    slot = f"((id ^ shiftrightunsigned(id, {FILTER_BITS})) & {(1 << FILTER_BITS) - 1})"
    used = ids.selectExpr(f"{slot} AS slot").groupBy(F.expr("shiftright(slot, 6)").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 AS int)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bitmap[used["word"].to_numpy()] = used["bits"].to_numpy().view(np.uint64)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = _slot(batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False))
            wanted = (bitmap[slots >> 6] >> (slots & 63).astype(np.uint64)) & np.uint64(1)
            for part in in_chunks(iter([batch.filter(pa.array(wanted.astype(bool)))]), "text"):
                shingles, sizes = shingle_sets(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), ragged(shingles.view(np.int64), sizes)], names=["id", "shingles"]
                )

    return store(documents.select("doc_id", "text").mapInArrow(sets, "id long, shingles array<long>"), "shingle-sets")


def _similar(a: str, b: str) -> Column:
    """Whether two sets, given as arrays, overlap enough; sizes alone settle many pairs."""
    total = F.size(a) + F.size(b)
    possible = (100 + SIMILAR_PERCENT) * F.least(F.size(a), F.size(b)) >= SIMILAR_PERCENT * total
    return possible & ((100 + SIMILAR_PERCENT) * F.size(F.array_intersect(a, b)) >= SIMILAR_PERCENT * total)


def _hub_links(buckets: DataFrame, signed: DataFrame, documents: DataFrame) -> DataFrame:
    """Links ``(u, v)`` between bucket members and their bucket's smallest id, verified by minima, then by sets."""
    minima = signed.select(F.col("doc_id").alias("id"), "minima")
    agreeing = F.size(F.filter(F.zip_with("m", "minima", lambda x, y: x == y), lambda same: same))
    likely = store(
        buckets.where("doc_id <> hub").select(F.col("hub").alias("v"), F.col("doc_id").alias("u")).distinct()
        .join(minima.withColumnsRenamed({"id": "v", "minima": "m"}).hint("merge"), "v")
        .join(minima.withColumnRenamed("id", "u").hint("merge"), "u")
        .where(agreeing >= LEAST_AGREEING).select("u", "v"),
        "likely-links",
    )
    sets = _sets_of(likely.select(F.explode(F.array("u", "v")).alias("id")), documents)
    return (
        likely.join(sets.withColumnsRenamed({"id": "v", "shingles": "s"}), "v")
        .join(sets.withColumnRenamed("id", "u"), "u").where(_similar("s", "shingles")).select("u", "v")
    )


def _links_across(buckets: DataFrame, groups: DataFrame, documents: DataFrame) -> DataFrame:
    """Links between members of one hub's buckets that are in different groups so far.

    Only members outside their hub's group are compared with the others, and
    the join itself tests their sets, so pairs that aren't similar are no rows.
    It is a left join, of which Spark splits a hot hub's left side only: an
    inner join would become a task for each piece of one side with each of the
    other. Members without a link therefore have a row with a null ``v``.
    """
    found = groups.withColumnRenamed("id", "doc_id")
    hubs = buckets.groupBy("doc_id").agg(F.array_sort(F.collect_set("hub")).alias("hubs"))
    members = hubs.join(found, "doc_id", "left").select(
        F.explode("hubs").alias("hub"), "doc_id", F.coalesce("component", "doc_id").alias("component"), "hubs"
    )
    centres = members.where("doc_id = hub").select("hub", F.col("component").alias("centre"))
    placed = store(members.join(centres, "hub").withColumn("outside", F.col("component") != F.col("centre")), "hub-members")
    mixed = placed.where("outside").select("hub").distinct()
    compared = placed.where("doc_id <> hub").join(mixed, "hub", "left_semi")
    sets = _sets_of(compared.select(F.col("doc_id").alias("id")), documents)
    filled = compared.join(sets.withColumnRenamed("id", "doc_id"), "doc_id")
    columns = ("doc_id", "component", "hubs", "shingles")
    x = filled.where("outside").select("hub", *(F.col(c).alias(f"x_{c}") for c in columns))
    y = filled.select("hub", "outside", *(F.col(c).alias(f"y_{c}") for c in columns))
    once = F.col("x_component") != F.col("y_component")
    once &= ~F.col("outside") | (F.col("x_doc_id") > F.col("y_doc_id"))
    once &= F.array_min(F.array_intersect("x_hubs", "y_hubs")) == F.col("hub")
    here = x.withColumnRenamed("hub", "x_hub").join(
        y, (F.col("x_hub") == F.col("hub")) & once & _similar("x_shingles", "y_shingles"), "left"
    )
    return here.select(F.col("x_doc_id").alias("u"), F.col("y_doc_id").alias("v")).distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents(doc_id, text)``.

    Documents with equal sets count as one node. Each bucket of the banding
    compares its members with its smallest id first. Only members that this
    leaves outside the smallest id's group are compared with the others, so a
    large group of copies costs comparisons in proportion to its size, yet no
    candidate pair across groups goes unseen. Joins whose sides both grow with
    the documents are merge joins at any size.

    Null or blank texts have no shingles and stay alone. Rows without an id
    are kept and have no component; rows that repeat an id share its component.
    """
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = store(
        source.mapInArrow(_signatures, "doc_id long, n_shingles long, digest_a long, digest_b long, minima array<tinyint>, bands array<long>"),
        "signatures",
    )
    equal = ["n_shingles", "digest_a", "digest_b"]
    with_words = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = store(with_words.groupBy(*equal).agg(F.min("doc_id").alias("node")), "equal-sets")
    nodes = signed.select("doc_id", "bands").join(classes.select(F.col("node").alias("doc_id")).hint("merge"), "doc_id", "left_semi")
    entries = store(nodes, "nodes").select("doc_id", F.explode("bands").alias("band"))
    hubs = entries.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("members")).where("members > 1")
    buckets = store(entries.join(hubs.select("band", "hub").hint("merge"), "band"), "buckets")

    groups = connected_components(_hub_links(buckets, signed, source))
    across = store(_links_across(buckets, groups, source), "links-across").where("v IS NOT NULL")
    if not across.isEmpty():
        groups = connected_components(across.unionByName(groups.select(F.col("id").alias("u"), F.col("component").alias("v"))))

    member = classes.join(groups.withColumnRenamed("id", "node"), "node", "left").select(
        *equal, F.coalesce("component", "node").alias("component")
    )
    return signed.select("doc_id", *equal).join(member.hint("merge"), equal, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
