"""Passages in which a text repeats itself over and over, found exactly at every period."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.text_arrays import SPACED, in_chunks, ragged, spans_to_indices, split_words, text_bytes

#: A run has at least so many words, and repeats its period at least so often.
LEAST_WORDS, LEAST_REPEATS = 6, 4


def _progressions(here: np.ndarray, period: np.ndarray, size: int) -> np.ndarray:
    """Runs from the places whose stretch of ``size`` words recurs one period later."""
    order = np.argsort(here)
    here, period = here[order], period[order]
    opens = np.ones(len(here), bool)
    opens[1:] = (np.diff(here) != 1) | (np.diff(period) != 0)
    begins = np.flatnonzero(opens)
    last = np.append(begins[1:], len(here))[: len(begins)] - 1
    start, period = here[begins], period[begins]
    length = here[last] + size + period - start
    return np.stack([start, length, period])[:, length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)]


def periodic_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start and period.

    ``words`` are equal where words are, and text ``i`` has those from
    ``first[i]`` to ``first[i + 1]``. For each power of two, every stretch of
    that many words gets a name, the same for equal stretches. Where a stretch
    next recurs so close that both lie within twice its length, the text has
    the distance as its period there. Equal distances at consecutive places
    are one progression, which extends as far as the period holds. Each period
    is read at the smallest power of two that isn't below it, so no run is
    found twice.
    """
    ends = np.repeat(first[1:], np.diff(first))
    sizes = np.repeat(np.diff(first), np.diff(first))
    names = np.unique(words, return_inverse=True)[1].astype(np.int64)
    places = np.arange(len(words))
    found = []
    size = 1
    while len(places):
        places = places[sizes[places] >= max(LEAST_WORDS, LEAST_REPEATS * (size // 2 + 1))]
        order = places[np.argsort(names[places], kind="stable")]
        here, following = order[:-1], order[1:]
        equal = (names[here] == names[following]) & (ends[here] == ends[following])
        here, following = here[equal], following[equal]
        near = (following - here <= size) & (following - here > size // 2)
        found.append(_progressions(here[near], (following - here)[near], size))
        # a stretch that stands in its text only once makes every longer one unique too
        recurs = np.zeros(len(words) + size, bool)
        recurs[here] = recurs[following] = True
        places = np.flatnonzero(recurs[:-size] & recurs[size:])
        places = places[places + 2 * size <= ends[places]]
        names[places] = np.unique(names[places] * (len(words) + 1) + names[places + size], return_inverse=True)[1]
        size *= 2
    start, length, period = np.concatenate([*found, np.zeros((3, 0), np.int64)], axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owners: np.ndarray, n: int) -> pa.Array:
    """The given words of each of ``n`` texts, joined by one space."""
    sizes = ends - starts + 1
    joined = np.append(data, np.uint8(0x20))[np.minimum(spans_to_indices(starts, sizes), len(data))]
    closing = np.cumsum(sizes) - 1
    joined[closing] = 0x20
    inner = np.ones(len(joined), bool)
    inner[closing[np.append(np.diff(owners) != 0, True)[: len(owners)]]] = False
    per_text = np.bincount(owners, sizes, n).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(np.maximum(per_text - 1, 0))])
    return pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(joined[inner]))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_chunks(batches, "text"):
        words = split_words(*text_bytes(batch.column("text")), SPACED)
        start, length, period = periodic_runs(words.hashes(fold=False), words.first)
        edges = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(edges, start + period, 1)
        np.add.at(edges, start + length, -1)
        kept = np.flatnonzero(np.cumsum(edges)[:-1] == 0)
        owners = np.repeat(np.arange(len(batch)), words.counts())
        texts = owners[start]
        runs = pa.StructArray.from_arrays(
            [pa.array(start - words.first[texts]), pa.array(length), pa.array(period)], names=["start", "length", "period"]
        )
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), pa.array(words.counts().astype(np.int64)),
                ragged(runs, np.bincount(texts, minlength=len(batch))),
                _collapsed(words.data, words.starts[kept], words.ends[kept], owners[kept], len(batch)).cast(pa.string()),
            ],
            names=["doc_id", "n_words", "runs", "collapsed"],
        )


def find_periodic_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``documents(doc_id, text)``.

    Words end at white space and are compared exactly (by a 64-bit hash). A
    run is a longest stretch of words that repeats its smallest period at
    least ``LEAST_REPEATS`` times and has ``LEAST_WORDS`` words or more; runs
    can overlap. ``runs`` gives their word numbers from 0, ordered by start
    and period, and ``collapsed`` is the text with only the first period of
    each run, its words joined by single spaces.

    Null, empty and blank texts have no words, no runs and an empty
    ``collapsed``. Repeated rows each get their result, other columns are
    ignored. A text is searched whole in one task, in memory that grows with
    its length.
    """
    source = documents.selectExpr("cast(doc_id AS bigint) AS doc_id", "cast(text AS string) AS text")
    return source.mapInArrow(
        _search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def summarize_runs(found: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs, the one with the smallest start and then period
    counts. Without runs its columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"), F.expr("-1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
