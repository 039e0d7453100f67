"""Words of Arrow text columns as numpy arrays, hashed without a loop over words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tapline.session import new_run_dir

#: Text that a task works on at a time. Its arrays take some hundred times as much memory.
CHUNK_BYTES = 1 << 18

_BYTES = np.arange(256)
_IS_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Bytes of words that end at white space only.
SPACED = ~_IS_SPACE
#: Bytes of words made of letters, digits and everything beyond ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
)
#: Every byte, with A-Z mapped to a-z.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


_BASE = 0x9E3779B97F4A7C15
_LETTER = mix(_BYTES.astype(np.uint64) + np.uint64(1))
_powers: list[np.ndarray] = []


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``length`` of each."""
    if not _powers or len(_powers[0]) < length:
        size = max(length, 2 * CHUNK_BYTES)
        _powers[:] = [
            np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, base, np.uint64)]))
            for base in (_BASE, pow(_BASE, -1, 1 << 64))
        ]
    return _powers[0], _powers[1]


@dataclass
class Words:
    """Words of several texts: byte positions in ``data``, and each text's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, fold: bool = True) -> np.ndarray:
        """A 64-bit hash of each word; with ``fold``, the same for A-Z and a-z."""
        letter = _LETTER[LOWER] if fold else _LETTER
        powers, inverse = _power_tables(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(letter[self.data] * powers[: len(self.data)], out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * inverse[self.starts])

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its texts; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> Words:
    """Maximal runs of ``letters`` (a table of 256 flags) that stay within one text."""
    inside = letters[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets))


def lookup(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The position of each value in a sorted table of distinct values, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    likely = np.zeros(1 << 16, bool)
    likely[(table >> np.uint64(48)).astype(np.int64)] = True
    some = np.flatnonzero(likely[(values >> np.uint64(48)).astype(np.int64)])
    at = np.minimum(np.searchsorted(table, values[some]), len(table) - 1)
    found = np.full(len(values), -1)
    found[some] = np.where(table[at] == values[some], at, -1)
    return found


def in_chunks(batches: Iterator[pa.RecordBatch], text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each take about ``limit`` bytes, or are one text."""
    for batch in batches:
        sizes = np.diff(text_bytes(batch.column(text))[1])
        whole = np.concatenate([[0], np.cumsum(sizes)])
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(whole, whole[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def ragged(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A list column from its joined values and the length of each row."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def spans_to_indices(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every span, joined."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    Later steps read the files, so a lost executor costs no recomputation.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
