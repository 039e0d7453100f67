"""Document fingerprints from chains of content words that follow very common words."""

from __future__ import annotations

from collections.abc import Callable

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.llm.components import connected_components
from tapline.llm.text_arrays import store

#: Very common words of English, German, French and Spanish. Chains start after them.
ANCHORS = "the of and to der die und in de la le et que el y en".split()
#: Content words in a chain.
CHAIN_WORDS = 2
#: Fingerprints are linked from this likeness on. The search's bounds on sizes and shared hashes follow from one half.
LINKED_FROM = 0.5
#: Common hashes are known from one fingerprint in so many, and so many of them are told from rare ones.
DRAWN_ONE_IN, COMMON, SLOTS = 16, 50_000, 1 << 18
#: Larger fingerprints get parities of their own length, of so many words at most.
LARGE, MOST_WORDS = 128, 64


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed a single time, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def spots(text: Column) -> Column:
    """The sorted distinct hashes of a text's chains; null texts are empty.

    A chain holds the next content words after an anchor, further anchors left
    out. A text without chains gets one hash of all its words.
    """

    def chains(pieces: Column) -> Column:
        following = F.arrays_zip(pieces.alias("this"), F.slice(pieces, 2, F.size(pieces)).alias("that"))
        return F.transform(
            following, lambda p: F.hash(F.substring_index(F.concat_ws("", p["this"], p["that"]), " ", CHAIN_WORDS + 1))
        )

    def of_words(words: Column) -> Column:
        # what stands before the first anchor follows none, and anchors in a row open one chain
        between = F.split(words, f" (?:{'|'.join(ANCHORS)})(?= |$)")
        pieces = F.filter(F.slice(between, 2, F.size(between)), lambda piece: piece != "")
        return _once(_once(pieces, chains), lambda found: F.when(F.size(found) > 0, found).otherwise(F.array(F.hash(words))))

    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")))
    return F.sort_array(F.array_distinct(_once(words, of_words)))


def printed(spot_set: Column) -> Column:
    """A fingerprint as text: eight hex digits for each hash."""
    return F.array_join(F.transform(spot_set, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes of two fingerprints as a share of all of theirs, 0 to 1."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def compare_versions(texts: DataFrame) -> DataFrame:
    """Fingerprints of ``texts(doc_id, text, edited, following)`` and how alike they are.

    Adds ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next`` to the columns given, less the texts, and replaces columns of
    those names. Null texts count as empty, and empty texts are like each other
    only.
    """
    own, changed, other = F.col("own"), F.col("changed"), F.col("other")
    found = {
        "fingerprint": printed(own), "edited_fingerprint": printed(changed),
        "near_edited": likeness(own, changed), "near_next": likeness(own, other),
    }
    kept = [c for c in texts.columns if c not in ("text", "edited", "following", *found)]
    return texts.select(
        F.struct(*kept).alias("kept"), spots(F.col("text")).alias("own"), spots(F.col("edited")).alias("changed"),
        spots(F.col("following")).alias("other"),
    ).select("kept.*", *(value.alias(name) for name, value in found.items()))


def _rarest_first(sets: DataFrame) -> DataFrame:
    """``node, n, rarest``: the hashes in ``spots``, common ones last.

    The search relies only on all fingerprints being sorted alike. How well
    common hashes are known decides how many pairs it has to look at.
    """
    drawn = sets.where(F.pmod(F.xxhash64("node"), F.lit(DRAWN_ONE_IN)) == 0).select(F.explode("spots").alias("spot"))
    common = drawn.groupBy("spot").count().where("count > 1").orderBy(F.desc("count"), "spot").limit(COMMON).collect()
    ranks = bytearray(SLOTS)
    for spot, count in reversed(common):
        ranks[spot % SLOTS] = min(255, int(12 * log2(count)))
    # a subquery, since a literal's whole text would stand in every description of the plan that the driver keeps
    table = sets.sparkSession.createDataFrame([(bytes(ranks),)], "ranks binary").scalar()

    def sort(rank: Column) -> Column:
        return F.sort_array(F.transform("spots", lambda s: F.struct(F.substring(rank, s.bitwiseAND(SLOTS - 1) + 1, F.lit(1)), s.alias("spot"))))

    return sets.select("node", "n", "spots", table.alias("ranks")).select(
        "node", "n", F.transform(_once(F.col("ranks"), sort), lambda r: r["spot"]).alias("rarest")
    )


def _parities(spot_set: Column) -> list[Column]:
    """256 bits of a fingerprint in four numbers. Each hash flips one bit, so bits that differ between two show hashes they don't share."""

    def flipped(word: int) -> Column:
        return F.aggregate(spot_set, F.lit(0).cast("long"), lambda bits, s: F.when(
            F.shiftright(s, 6).bitwiseAND(3) == word, bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), s.bitwiseAND(63)))
        ).otherwise(bits))

    return [flipped(word).alias(f"bits_{word}") for word in range(4)]


def _long_parity(spot_set: Column) -> Column:
    """Two to four bits for each hash of a large fingerprint, flipped likewise; none for others, whose 256 bits suffice."""
    n = F.size(spot_set)
    words = F.least(F.lit(MOST_WORDS), F.pow(F.lit(2), F.char_length(F.bin(F.floor(n / 32))))).cast("int")

    def flipped(word: Column) -> Column:
        here = F.filter(spot_set, lambda s: F.shiftright(s, 6).bitwiseAND(words - 1) == word)
        return F.aggregate(here, F.lit(0).cast("long"), lambda bits, s: bits.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), s.bitwiseAND(63))
        ))

    return F.when(n > LARGE, F.transform(F.sequence(F.lit(0), words - 1), flipped)).otherwise(F.array().cast("array<bigint>"))


def _unshared(a: Column, b: Column) -> Column:
    """So many hashes at least aren't shared, by two long parities of which one may have twice the words of the other."""
    words = F.least(F.size(a), F.size(b))

    def folded(bits: Column) -> Column:
        halves = F.zip_with(F.slice(bits, F.lit(1), words), F.slice(bits, words + 1, words), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(bits) > words, halves).otherwise(bits)

    differing = F.zip_with(folded(a), folded(b), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.when(words > 0, F.aggregate(differing, F.lit(0), lambda total, bits: total + bits)).otherwise(0)


def _possible(a: str, b: str) -> Column:
    """Whether two fingerprints can share half of their hashes, by sizes and parities, given as columns that start with ``a`` and ``b``.

    Those that do have at most a third of the sum of their sizes unshared.
    """
    n, m = F.col(f"{a}n"), F.col(f"{b}n")
    unshared = sum((F.bit_count(F.col(f"{a}bits_{w}").bitwiseXOR(F.col(f"{b}bits_{w}"))) for w in range(4)), F.lit(0))
    return (2 * F.least(n, m) >= F.greatest(n, m)) & (3 * unshared <= n + m)


def _named(frame: DataFrame, start: str, *kept: str) -> DataFrame:
    return frame.select(*(F.col(c).alias(c if c in kept else start + c) for c in frame.columns))


def _entries(sets: DataFrame) -> DataFrame:
    """``key, node``: any two nodes that share half of their hashes have a key in common.

    Fingerprints are partitioned by the bit length of their size, their level.
    Two that share half of all their hashes are on one level or on neighbouring
    ones, and the rarest few hashes of both have one in common: the more they
    must share, the fewer of the rarest suffice.
    """
    n, level = F.col("n"), F.char_length(F.bin("n"))

    def keys(count: Column, at: Column) -> Column:
        return F.transform(F.slice("rarest", 1, count.cast("int")), lambda s: s.cast("long") * 64 + at)

    upwards = keys(F.floor((2 * n - F.pow(F.lit(2), level)) / 3) + 1, level + 1)
    return _rarest_first(sets).select(
        F.explode(F.concat(keys(F.floor(n / 2) + 1, level), upwards)).alias("key"), "node"
    )


def _linked(pairs: DataFrame, sets: DataFrame, bounds: DataFrame) -> DataFrame:
    """The ``pairs(u, v)`` of nodes that share half of their hashes.

    Sizes and parities are compared first, so that few fingerprints are sent to each other.
    """
    of = sets.select("node", "spots")
    likely = (
        pairs.join(_named(bounds, "u_").withColumnRenamed("u_node", "u"), "u").join(_named(bounds, "v_").withColumnRenamed("v_node", "v"), "v")
        .where(_possible("u_", "v_")).where(3 * _unshared(F.col("u_parity"), F.col("v_parity")) <= F.col("u_n") + F.col("v_n"))
        .select("u", "v")
    )
    return (
        likely.join(of.toDF("u", "spots_u"), "u").join(of.toDF("v", "spots_v"), "v")
        .where(likeness(F.col("spots_u"), F.col("spots_v")) >= LINKED_FROM).select("u", "v").distinct()
    )


def _links_across(buckets: DataFrame, bounds: DataFrame, groups: DataFrame) -> DataFrame:
    """Possible links ``u, v`` between nodes of a bucket that are in different groups so far.

    Members of the group of the bucket's smallest node aren't compared with each other.
    """
    placed = buckets.join(
        bounds.drop("parity").join(groups.toDF("node", "component"), "node", "left").withColumn("component", F.coalesce("component", "node")), "node"
    )
    centres = placed.where("node = hub").groupBy("key").agg(F.min("component").alias("centre"))
    members = store(
        placed.join(centres, "key").withColumn("outside", F.col("component") != F.col("centre")).drop("hub", "centre"), "bucket-members"
    )
    x, y = _named(members.where("outside"), "x_", "key"), _named(members, "y_", "key")
    once = F.expr("x_component <> y_component AND (NOT y_outside OR x_node > y_node)")
    return x.join(y, "key").where(once & _possible("x_", "y_")).select(F.col("x_node").alias("u"), F.col("y_node").alias("v")).distinct()


def fingerprint_classes(documents: DataFrame) -> DataFrame:
    """``doc_id, class_id`` for every row of ``documents(doc_id, text)`` that has an id.

    Documents are linked when their fingerprints share half of all their hashes
    or more, wherever they stand, and ``class_id`` is the smallest id that links
    lead to. Texts that repeat an id count as linked.

    Equal fingerprints are one node, named by their smallest id. Nodes with a
    rare hash in common form a bucket. Each is compared with its bucket's
    smallest node first, and then only with those of other groups, so that a
    large group of near copies costs comparisons in proportion to its size.
    """
    code = F.xxhash64("spots").alias("code")
    prints = store(documents.where("doc_id IS NOT NULL").select("doc_id", spots(F.col("text")).alias("spots")), "fingerprints")
    sets = store(
        prints.groupBy("spots").agg(F.min("doc_id").alias("node")).select("*", code, F.size("spots").alias("n")), "distinct-fingerprints"
    )
    bounds = store(sets.select("node", "n", *_parities(F.col("spots")), _long_parity(F.col("spots")).alias("parity")), "fingerprint-bounds")
    entries = _entries(sets)
    hubs = entries.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").drop("last")
    buckets = store(entries.join(hubs, "key"), "fingerprint-buckets")

    near_hub = buckets.where("node <> hub").select(F.col("node").alias("u"), F.col("hub").alias("v")).distinct()
    groups = connected_components(_linked(near_hub, sets, bounds))
    across = store(_linked(_links_across(buckets, bounds, groups), sets, bounds), "links-across")
    if not across.isEmpty():
        groups = connected_components(across.unionByName(groups.toDF("u", "v")))
    known = sets.select("code", "node").join(groups.toDF("node", "component"), "node", "left")
    return prints.select("doc_id", code).join(known, "code").select("doc_id", F.coalesce("component", "node").alias("class_id"))
