"""Benchmark passages in documents, found through a positional inverted index.

The documents are cut into segments. A segment's index lists, for each word
that any benchmark item uses, the positions where it stands. Passages are
found by intersecting these lists, shifted by the words' places in the
passage, from the rarest word on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.text_arrays import ALPHANUMERIC, in_chunks, lookup, ragged, spans_to_indices, split_words, store, text_bytes

#: So many consecutive words of an item count as a passage of it.
WINDOW_WORDS = 13
#: A document is contaminated from this share of its words on: one in ...
CONTAMINATED_ONE_IN = 20
#: A loose match has this share of an item's rarest words, of which it counts so many.
NEAR_SHARE, NEAR_WORDS = 0.75, 8
#: They may be out of place against each other by this share of the item's length.
NEAR_SHIFT = 0.25
#: Words of benchmark items that are searched in one pass over the documents.
BLOCK_WORDS = 2_000_000
SEGMENT_BYTES = 4 << 20

INDEX = "segment long, doc_ids array<long>, n_words array<int>, terms array<long>, counts array<int>, positions array<int>"
MATCH = "segment long, row long, doc_id long, n_words long, exact array<struct<item_id:string,start:int,end:int>>, near array<string>"


@dataclass
class Items:
    """A block of benchmark items: their ids, and the hashes of their words, joined."""

    ids: list[str]
    words: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[str, str]]) -> Items:
        words = split_words(*text_bytes(pa.array([text for _, text in rows], pa.string())), ALPHANUMERIC)
        return cls([item for item, _ in rows], words.hashes(), words.first)


def _blocks(items: DataFrame) -> Iterator[Items]:
    """All items, as many at a time as hold ``BLOCK_WORDS`` words."""
    rows, size = [], 0
    for item, text in items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        if item is None or text is None:
            continue
        rows.append((item, text))
        size += len(text) // 5 + 1
        if size >= BLOCK_WORDS:
            yield Items.of(rows)
            rows, size = [], 0
    yield Items.of(rows)


def _document_starts(n_words: np.ndarray) -> np.ndarray:
    """Where each document's positions start: with a gap, so that no phrase reaches the next document."""
    return np.concatenate([[0], np.cumsum(n_words.astype(np.int64) + 1)])


def _known_words(batch: pa.RecordBatch, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of the sorted ``terms`` stand in the texts and at which words, and how many words each text has.

    Texts are hashed a chunk at a time, so a segment needs little more memory than its lists.
    """
    none = np.zeros(0, np.int64)
    found, places, n_words, before = [none], [none], [none], 0
    for part in in_chunks(iter([batch]), "text"):
        words = split_words(*text_bytes(part.column("text")), ALPHANUMERIC)
        term = lookup(terms, words.hashes())
        known = np.flatnonzero(term >= 0)
        found.append(term[known])
        places.append(known + before)
        n_words.append(words.counts())
        before += len(term)
    return np.concatenate(found), np.concatenate(places), np.concatenate(n_words)


def _index(terms: np.ndarray):
    """Index segments of documents for a sorted array of word hashes."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(in_chunks(batches, "text", SEGMENT_BYTES)):
            term, places, n_words = _known_words(batch, terms)
            order = np.argsort(term, kind="stable")
            used, counts = np.unique(term, return_counts=True)
            apart = np.repeat(_document_starts(n_words)[:-1] - (np.cumsum(n_words) - n_words), n_words)
            lists = [n_words.astype(np.int32), terms[used].view(np.int64), counts.astype(np.int32),
                     (places + apart[places])[order].astype(np.int32)]
            ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column("doc_id").cast(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([task + number]), ids, *(ragged(x, np.array([len(x)])) for x in lists)],
                names=["segment", "doc_ids", "n_words", "terms", "counts", "positions"],
            )

    return build


class _Postings:
    """The lists of one segment."""

    def __init__(self, row: dict):
        terms = row["terms"].view(np.uint64)
        self._order = np.argsort(terms)
        self._terms = terms[self._order]
        self._ends = np.cumsum(row["counts"])
        self._counts = row["counts"]
        self._positions = row["positions"]

    def slots(self, terms: np.ndarray) -> np.ndarray:
        at = lookup(self._terms, terms)
        return np.where(at >= 0, self._order[at] if len(self._order) else -1, -1)

    def of(self, slot: int) -> np.ndarray:
        return self._positions[self._ends[slot] - self._counts[slot] : self._ends[slot]]


def _phrase(postings: _Postings, slots: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Where words with these lists stand in a row, intersected in the given order."""
    starts = postings.of(slots[order[0]]) - order[0]
    for k in order[1:]:
        if not len(starts):
            break
        places = postings.of(slots[k])
        at = np.minimum(np.searchsorted(places, starts + k), len(places) - 1)
        starts = starts[places[at] == starts + k]
    return starts


def _near(postings: _Postings, slots: np.ndarray, offsets: np.ndarray, first: np.ndarray, shift: int) -> np.ndarray:
    """Documents that hold most of an item's rarest words about as far from each other as the item does.

    ``slots`` are the lists of those words, from the rarest on, and
    ``offsets`` their places in the item. If so few may be missing, one of the
    first words is there, and only places of those are tried.
    """
    needed = int(np.ceil(NEAR_SHARE * len(slots)))
    tried = [(postings.of(s), o) for s, o in zip(slots[: len(slots) - needed + 1], offsets, strict=False) if s >= 0]
    places = np.concatenate([np.zeros(0, np.int64), *(at for at, _ in tried)]).astype(np.int64)
    starts = places - np.repeat([o for _, o in tried], [len(at) for at, _ in tried]).astype(np.int64)
    docs = np.searchsorted(first, places, "right") - 1
    present = np.zeros(len(places), np.int64)
    for slot, offset in zip(slots, offsets, strict=True):
        if slot >= 0:
            low = np.maximum(starts + offset - shift, first[docs])
            high = np.minimum(starts + offset + shift, first[docs + 1] - 1)
            at = postings.of(slot)
            present += np.searchsorted(at, high, "right") > np.searchsorted(at, low)
    return np.unique(docs[present >= needed])


def _search(items: Items, frequency: np.ndarray):
    """Matches of the items in index segments; ``frequency`` is of each item word in all documents."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].values.to_numpy(zero_copy_only=False) for name in batch.schema.names[2:]}
                exact, near = _matches(_Postings(row), row["n_words"], items, frequency)
                n = len(row["n_words"])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, batch.column("segment")[i].as_py())), pa.array(np.arange(n)),
                        batch.column("doc_ids")[i].values, pa.array(row["n_words"].astype(np.int64)),
                        pa.array([exact.get(k, []) for k in range(n)], pa.list_(pa.struct(
                            [("item_id", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
                        pa.array([near.get(k, []) for k in range(n)], pa.list_(pa.string())),
                    ],
                    names=["segment", "row", "doc_id", "n_words", "exact", "near"],
                )

    return search


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, joined where they overlap or touch."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and joined[-1][1] >= start:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def _matches(postings: _Postings, n_words: np.ndarray, items: Items, frequency: np.ndarray) -> tuple[dict, dict]:
    first = _document_starts(n_words)
    slots = postings.slots(items.words)
    absent = np.concatenate([[0], np.cumsum(slots < 0)])
    spans: dict[tuple[int, str], list] = {}
    near: dict[int, list] = {}
    for item, start, end in zip(items.ids, items.first[:-1], items.first[1:], strict=True):
        size = min(WINDOW_WORDS, end - start)
        if not size:
            continue
        windows = np.arange(start, end - size + 1)
        found = [np.zeros(0, np.int64)]
        for w in windows[absent[windows + size] == absent[windows]]:
            found.append(_phrase(postings, slots[w : w + size], np.argsort(frequency[w : w + size], kind="stable")))
        hits = np.unique(np.concatenate(found))
        docs = np.searchsorted(first, hits, "right") - 1
        for doc, hit in zip(docs.tolist(), (hits - first[docs]).tolist(), strict=True):
            spans.setdefault((doc, item), []).append((hit, hit + int(size)))
        rare = np.unique(items.words[start:end], return_index=True)[1] + start
        rare = rare[np.argsort(frequency[rare], kind="stable")][:NEAR_WORDS]
        for doc in _near(postings, slots[rare], rare - start, first, int(NEAR_SHIFT * (end - start))).tolist():
            near.setdefault(doc, []).append(item)
    exact: dict[int, list] = {}
    for (doc, item), found in spans.items():
        exact.setdefault(doc, []).extend({"item_id": item, "start": a, "end": b} for a, b in _merged(found))
    return exact, near


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, exact, near`` for every row of ``documents(doc_id, text)``.

    ``exact`` lists spans of words that repeat at least ``WINDOW_WORDS``
    consecutive words of an item of ``benchmark(item_id, text)``, or a shorter
    item whole. ``near`` lists items of which most of the rarest words stand
    about as far from each other as in the item, so that edited copies count.
    Null or empty texts have no words and no matches;
    items without an id or words are ignored, and items that repeat an id
    count as one.

    The index is stored once. The benchmark is searched in blocks; the driver
    holds 8 bytes for each of its words.
    """
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = list(_blocks(benchmark))
    terms = np.unique(np.concatenate([items.words for items in blocks]))
    index = store(source.mapInArrow(_index(terms), INDEX), "word-index")
    counted = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms").agg(F.sum("t.counts"))
    total = np.zeros(len(terms) + 1, np.int64)
    for term, count in counted.toLocalIterator():
        total[np.searchsorted(terms, np.int64(term).view(np.uint64))] = count
    matches = [
        index.mapInArrow(_search(items, total[np.searchsorted(terms, items.words)]), MATCH) for items in blocks
    ]
    if len(matches) > 1:
        matches[0] = reduce(DataFrame.unionByName, matches).groupBy("segment", "row", "doc_id", "n_words").agg(
            F.flatten(F.collect_list("exact")).alias("exact"), F.flatten(F.collect_list("near")).alias("near")
        )
    return matches[0].select("doc_id", "n_words", "exact", "near")


def judge_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, n_near`` per document."""
    places = F.flatten(F.transform("exact", lambda m: F.sequence(m["start"], m["end"] - 1)))
    items = F.array_sort(F.array_distinct(F.transform("exact", lambda m: m["item_id"])))
    return (
        benchmark_matches(documents, benchmark)
        .select(
            "doc_id", "n_words", F.size(F.array_distinct(places)).cast("long").alias("n_hit"),
            F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
            F.size(F.array_distinct("near")).cast("long").alias("n_near"),
        )
        .withColumn("contaminated", (F.col("n_hit") > 0) & (CONTAMINATED_ONE_IN * F.col("n_hit") >= F.col("n_words")))
        .select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "n_near")
    )


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in every document."""
    return judge_contamination(
        spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet")
    )
