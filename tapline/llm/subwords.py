"""Subword ids of texts: the likeliest segmentation into scored pieces, and back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tapline.llm.piece_trie import SPACE_MARK, Pieces, Trie, read_pieces, vocabulary_path
from tapline.llm.text_arrays import Words, in_chunks, ragged, spans_to_indices, text_bytes

VOCABULARY = "piece_bpe_32k.model"
#: How much less likely an unknown character is than the least likely piece.
UNKNOWN_PENALTY = 10.0


class Segmenter:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, vocabulary: Pieces):
        usable = np.flatnonzero(vocabulary.usable)
        if any(b" " in vocabulary.pieces[i].lstrip(b" ") for i in usable):
            raise ValueError("a piece holds a space after other characters")
        self._ids = usable
        self._trie = Trie.of(vocabulary.pieces[i] for i in usable)
        self._scores = vocabulary.scores[usable]
        self._unknown = self._scores.min() - UNKNOWN_PENALTY
        self._byte_ids = vocabulary.byte_ids
        shown = [piece if known or len(piece) == 1 else b"" for piece, known in
                 zip(vocabulary.pieces, vocabulary.usable | np.isin(np.arange(len(vocabulary.pieces)), vocabulary.byte_ids), strict=True)]
        self._lengths = np.array([len(x) for x in shown])
        self._bytes = np.frombuffer(b"".join(shown), np.uint8)
        self._offsets = np.cumsum(self._lengths) - self._lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, joined, and how many each text has. An empty text has none."""
        marked = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE_MARK, " ")
        data, offsets = text_bytes(marked)
        filled = np.flatnonzero(np.diff(offsets))
        spaced = np.insert(data, offsets[filled], 0x20)
        offsets = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
        opening = spaced == 0x20
        opening[1:] &= spaced[:-1] != 0x20
        opening[offsets[:-1][filled]] = True
        starts = np.flatnonzero(opening)
        ends = np.append(starts[1:], len(spaced))
        words = Words(spaced, starts, ends, np.searchsorted(starts, offsets))
        _, chosen, which = np.unique(words.hashes(fold=False), return_index=True, return_inverse=True)
        ids, counts = self._segment(spaced, starts[chosen], (ends - starts)[chosen])
        begins = np.cumsum(counts) - counts
        per_text = np.concatenate([[0], np.cumsum(counts[which])])[words.first]
        return ids[spans_to_indices(begins[which], counts[which])], np.diff(per_text)

    def _segment(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest pieces of each span: a Viterbi search over all spans at once."""
        data = data[spans_to_indices(starts, sizes)]
        ends = np.cumsum(sizes)
        span = np.repeat(np.arange(len(sizes)), sizes)
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        width = np.diff(np.append(heads, len(data)))
        begin, finish, piece = self._matches(data, heads, ends[span[heads]])
        single = np.zeros(len(data), bool)
        single[begin[finish - begin == np.repeat(width, np.diff(np.append(heads, len(data))))[begin]]] = True
        lone = ~single[heads]
        begin = np.concatenate([begin, heads[lone]])
        finish = np.concatenate([finish, (heads + width)[lone]])
        piece = np.concatenate([piece, np.full(lone.sum(), -1)])

        # points between bytes: span k owns those from its first byte + k to its end + k
        origin = ends - sizes
        reached = (finish - origin[span[begin]]).astype(np.int64)
        order = np.lexsort((begin, finish, reached))
        begin, finish, piece, reached = begin[order], finish[order], piece[order], reached[order]
        left, right = begin + span[begin], finish + span[begin]
        score = np.where(piece >= 0, self._scores[piece], self._unknown)
        best = np.full(len(data) + len(sizes) + 1, -np.inf)
        best[origin + np.arange(len(sizes))] = 0
        back = np.zeros(len(best), np.int64)
        steps = np.searchsorted(reached, np.arange(1, (int(sizes.max()) if len(sizes) else 0) + 2))
        for a, b in zip(steps[:-1], steps[1:], strict=True):
            if a == b:
                continue
            total = best[left[a:b]] + score[a:b]
            groups = np.flatnonzero(np.diff(right[a:b], prepend=-1))
            top = np.maximum.reduceat(total, groups)
            won = np.flatnonzero(total == np.repeat(top, np.diff(np.append(groups, b - a))))[::-1]
            best[right[a:b][groups]] = top
            back[right[a:b][won]] = a + won

        room = np.where(piece >= 0, 1, finish - begin)
        path, owner, point = [], np.arange(len(sizes)), ends + np.arange(len(sizes))
        counts = np.zeros(len(sizes), np.int64)
        while len(owner):
            edge = back[point]
            path.append((owner, edge, counts[owner].copy()))
            counts[owner] += room[edge]
            point = left[edge]
            open_ = begin[edge] > origin[owner]
            owner, point = owner[open_], point[open_]
        ids = np.zeros(int(counts.sum()), np.int32)
        last = np.cumsum(counts)
        for owner, edge, after in path:
            at = last[owner] - after - room[edge]
            known = piece[edge] >= 0
            ids[at[known]] = self._ids[piece[edge[known]]]
            at, edge = at[~known], edge[~known]
            for k in range(int(room[edge].max()) if len(edge) else 0):
                wide = room[edge] > k
                ids[at[wide] + k] = self._byte_ids[data[begin[edge[wide]] + k]]
        return ids, counts

    def _matches(self, data: np.ndarray, heads: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every piece that stands at a character of its span: begin, end and number."""
        found = [(np.zeros(0, np.int64),) * 3]
        nodes, at = np.zeros(len(heads), np.int32), heads
        begins = heads
        while len(at):
            nodes = self._trie.step(nodes, data[at])
            alive = nodes >= 0
            nodes, at, begins, limits = nodes[alive], at[alive] + 1, begins[alive], limits[alive]
            number = self._trie.value[nodes]
            whole = number >= 0
            found.append((begins[whole], at[whole], number[whole]))
            more = at < limits
            nodes, at, begins, limits = nodes[more], at[more], begins[more], limits[more]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts of joined ids: pieces without their marks, less the leading space."""
        lengths = self._lengths[ids]
        data = self._bytes[spans_to_indices(self._offsets[ids], lengths)]
        offsets = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        filled = offsets[:-1][np.diff(offsets) > 0]
        leading = filled[data[filled] == 0x20]
        offsets = offsets - np.searchsorted(leading, offsets, "left")
        return pa.LargeStringArray.from_buffers(
            len(counts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.delete(data, leading))
        )


def encode_texts(documents: DataFrame, vocabulary: Pieces) -> DataFrame:
    """``doc_id, n_tokens, token_ids, restored`` for every row of ``documents(doc_id, text)``.

    ``restored`` tells whether decoding the ids gives the text again; that
    fails only for texts which hold the space mark itself. Characters without
    a piece become one id per byte. Null and empty texts have no ids.
    """
    segmenter = Segmenter(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            texts = batch.column("text").cast(pa.large_string()).fill_null("")
            ids, counts = segmenter.encode(texts)
            same = pc.equal(segmenter.decode(ids, counts), texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), ragged(ids, counts), same],
                names=["doc_id", "n_tokens", "token_ids", "restored"],
            )

    source = documents.selectExpr("cast(doc_id AS bigint) AS doc_id", "cast(text AS string) AS text")
    return source.mapInArrow(encode, "doc_id long, n_tokens long, token_ids array<int>, restored boolean")


def decode_texts(encoded: DataFrame, vocabulary: Pieces) -> DataFrame:
    """``doc_id, text`` for every row of ``encoded(doc_id, token_ids)``; null ids give an empty text."""
    segmenter = Segmenter(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            texts = segmenter.decode(lists.flatten().to_numpy(zero_copy_only=False), counts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts.cast(pa.string())], names=["doc_id", "text"])

    return encoded.selectExpr("cast(doc_id AS bigint) AS doc_id", "token_ids").mapInArrow(decode, "doc_id long, text string")


def document_subwords(spark: SparkSession, tables: str) -> DataFrame:
    """Subword ids of every whole document."""
    return encode_texts(spark.read.parquet(f"{tables}/documents.parquet"), read_pieces(vocabulary_path(VOCABULARY)))
