"""Which tokens of two tokenizers stand for the same bytes of a text, and how firmly their ids belong together."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.piece_trie import read_pieces, vocabulary_path
from tapline.llm.text_arrays import Words, in_chunks, lookup, ragged, spans_to_indices, store, text_bytes

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Text that a task aligns at a time. Larger chunks repeat more words, which are encoded once.
CHUNK_BYTES = 1 << 19
#: Distinct words whose tokens a task remembers; beyond that it starts anew.
KNOWN_WORDS = 200_000
#: Links of a block of documents, which share one list of distinct id pairs; a longer document is a block of its own.
BLOCK_LINKS = 1_000_000

#: How byte-level tokenizers split texts before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words of more characters go to the slower of two encoders, which also copes with endless white space.
LONG_WORD = 20_000

_BYTES = np.arange(256)
#: Characters that begin with these bytes can be white space.
_UNSURE = np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_VISIBLE = _BYTES > 0x20


@dataclass
class Tokenizers:
    """The files of a byte-level tokenizer (A) and a sentencepiece one (B), and the bytes of their tokens by id."""

    byte_level: str
    byte_level_tokens: list[bytes]
    byte_level_special: set[int]
    pieces: bytes
    piece_tokens: list[bytes]


def _byte_letters() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte: itself if visible, else one from U+0100 on."""
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def read_tokenizers(byte_level: str, pieces: str) -> Tokenizers:
    """Both tokenizers, read where this is called, so that executors need no files."""
    stored = Path(byte_level).read_text(encoding="utf-8")
    settings = json.loads(stored)
    names = {i: name for name, i in settings["model"]["vocab"].items()}
    merged = [settings["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in settings["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"ids of {byte_level} don't follow the order of its merges")
    special = {token["id"]: token["content"].encode() for token in settings["added_tokens"]}
    letters = _byte_letters()
    tokens = [special[i] if i in special else bytes(letters[c] for c in names.get(i, "")) for i in range(max([*names, *special]) + 1)]
    return Tokenizers(stored, tokens, set(special), Path(pieces).read_bytes(), read_pieces(pieces).pieces)


def _words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Texts cut at every single space between two visible characters, which no token of either kind spans."""
    n = len(data)
    before = np.zeros(n, bool)
    before[1:] = _VISIBLE[data[:-1]]
    before[2:] &= data[:-2] != 0xC2
    before[3:] &= ~_UNSURE[data[:-3]]
    after = np.zeros(n, bool)
    after[:-1] = (_VISIBLE & ~_UNSURE)[data[1:]]
    cut = (data == 0x20) & before & after
    inner = offsets[(offsets > 0) & (offsets < n)]
    cut[inner] = cut[inner - 1] = False
    cuts, filled = np.flatnonzero(cut), np.flatnonzero(np.diff(offsets))
    starts = np.sort(np.concatenate([offsets[filled], cuts + 1]))
    ends = np.sort(np.concatenate([offsets[filled + 1], cuts]))
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


class _Table:
    """The tokens of one vocabulary: their bytes by id."""

    def __init__(self, tokens: list[bytes]):
        self.size = len(tokens)
        self.lengths = np.array([len(t) for t in tokens])
        self._data = np.frombuffer(b"".join(tokens), np.uint8)
        self._starts = np.cumsum(self.lengths) - self.lengths

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self._data[spans_to_indices(self._starts[ids], self.lengths[ids])]


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens by their bytes."""

    def __init__(self, tokenizers: Tokenizers):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        ranks = {token: i for i, token in enumerate(tokenizers.byte_level_tokens) if token and i not in tokenizers.byte_level_special}
        self._a = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_proto=tokenizers.pieces)
        self._stored = tokenizers.byte_level
        self._forget()
        self._tables = _Table(tokenizers.byte_level_tokens), _Table(tokenizers.piece_tokens)
        self.n_b = len(tokenizers.piece_tokens)
        numbers = range(max(len(tokenizers.byte_level_tokens), self.n_b))
        self._written = pa.array([f"{i}{end}" for i in numbers for end in (",", "|", ";", "")], pa.large_string())

    def _forget(self) -> None:
        nothing = np.zeros(0, np.int64)
        self._hashes, self._places, self._right = np.zeros(0, np.uint64), nothing, np.zeros(0, bool)
        self._ids, self._counts = [nothing.astype(np.int32)] * 2, [nothing] * 2

    def _remembered(self, hashes: np.ndarray, words: Words) -> np.ndarray:
        """Where the tokens of each distinct word are kept; unknown words are encoded."""
        if len(self._right) > KNOWN_WORDS:
            self._forget()
        known = lookup(self._hashes, hashes)
        new, n = np.flatnonzero(known < 0), len(self._right)
        right, encoded = self._encode(Words(words.data, words.starts[new], words.ends[new], words.first))
        for side, (ids, counts) in enumerate(encoded):
            self._ids[side] = np.concatenate([self._ids[side], ids])
            self._counts[side] = np.concatenate([self._counts[side], counts])
        self._right = np.concatenate([self._right, right])
        places = np.append(self._places, 0)[known]
        places[new] = n + np.arange(len(new))
        every = np.concatenate([self._hashes, hashes[new]])
        order = np.argsort(every)
        self._places = np.concatenate([self._places, places[new]])[order]
        self._hashes = every[order]
        return places

    def _encode_long(self, text: str) -> list[int]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self._stored)
        tokenizer.encode_special_tokens = True
        return tokenizer.encode(text, add_special_tokens=False).ids

    def _encode(self, words: Words) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Whether each word's tokens spell a space and the word, and for both tokenizers all ids and each word's number of them."""
        whole = words.data.tobytes()
        texts = [whole[s:e].decode() for s, e in zip(words.starts.tolist(), words.ends.tolist(), strict=True)]
        encoded = [self._a.encode_ordinary(" " + t) if len(t) < LONG_WORD else self._encode_long(" " + t) for t in texts]
        sizes = words.ends - words.starts + 1
        spelled = np.append(words.data, np.uint8(0x20))[np.maximum(spans_to_indices(words.starts - 1, sizes), -1)]
        spelled[np.cumsum(sizes) - sizes] = 0x20
        right, found = np.ones(len(texts), bool), []
        for table, lists in zip(self._tables, (encoded, self._b.encode(texts, num_threads=1)), strict=True):
            counts = np.fromiter(map(len, lists), np.int64, len(lists))
            ids = np.fromiter(chain.from_iterable(lists), np.int32, int(counts.sum()))
            word = np.repeat(np.arange(len(texts)), counts)
            same = np.bincount(word, table.lengths[ids], len(texts)) == sizes
            letters = table.spell(ids[same[word]])
            owner = np.repeat(np.flatnonzero(same), sizes[same])
            wrong = letters != spelled[np.repeat(same, sizes)]
            same[owner[wrong]] = False
            right &= same
            found.append((ids, counts))
        return right, found

    def align(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Per text the numbers of tokens, groups and links and the written groups; and all links with their texts."""
        data, offsets = text_bytes(texts)
        words = _words(data, offsets)
        hashes, chosen, which = np.unique(words.hashes(fold=False), return_index=True, return_inverse=True)
        which = self._remembered(hashes, Words(data, words.starts[chosen], words.ends[chosen], offsets))[which]
        owner = np.repeat(np.arange(len(texts)), words.counts())
        spelled = np.ones(len(texts), bool)
        spelled[owner[~self._right[which]]] = False
        which, owner = which[spelled[owner]], owner[spelled[owner]]
        sides = []
        for ids, counts, table in zip(self._ids, self._counts, self._tables, strict=True):
            begins = np.cumsum(counts) - counts
            ids = ids[spans_to_indices(begins[which], counts[which])]
            ends = np.cumsum(table.lengths[ids])
            sides.append(pd.DataFrame({
                "at": ends - table.lengths[ids], "text": np.repeat(owner, counts[which]).astype(np.int32), "id": ids,
                "token": np.arange(len(ids), dtype=np.int32),
            }))
        return self._link(*sides, len(texts))

    def _link(self, a: pd.DataFrame, b: pd.DataFrame, n: int) -> dict[str, np.ndarray | pa.Array]:
        keys = {"on": "at", "by": "text"}
        covering_b = pd.merge_asof(a[["at", "text"]], b[["at", "text", "token"]], **keys)["token"].to_numpy(np.int64)
        covering_a = pd.merge_asof(b[["at", "text"]], a[["at", "text", "token"]], **keys)["token"].to_numpy(np.int64)
        ids_a, ids_b, texts_a, texts_b = (side[c].to_numpy() for c in ("id", "text") for side in (a, b))
        opens_a = b["at"].to_numpy()[covering_b] == a["at"].to_numpy()
        opens_b = a["at"].to_numpy()[covering_a] == b["at"].to_numpy()
        # tokens that start together are found from both sides
        later = np.flatnonzero(~opens_b)
        links = np.concatenate([
            ids_a.astype(np.int64) * self.n_b + ids_b[covering_b], ids_a[covering_a[later]].astype(np.int64) * self.n_b + ids_b[later]
        ])
        linked_texts = np.concatenate([texts_a, texts_b[later]])
        return {
            "n_a": np.bincount(texts_a, minlength=n), "n_b": np.bincount(texts_b, minlength=n),
            "n_groups": np.bincount(texts_a[opens_a], minlength=n), "n_links": np.bincount(linked_texts, minlength=n),
            "groups": self._write(ids_a, texts_a, opens_a, ids_b, texts_b, opens_b, n), "links": links, "linked_texts": linked_texts,
        }

    def _write(self, ids_a, texts_a, opens_a, ids_b, texts_b, opens_b, n: int) -> pa.Array:
        """The ids of each group, those of A before those of B."""
        first_a, first_b = np.flatnonzero(opens_a), np.flatnonzero(opens_b)
        group_a, group_b = np.cumsum(opens_a) - 1, np.cumsum(opens_b) - 1
        codes = np.zeros(len(ids_a) + len(ids_b), np.int64)
        codes[np.arange(len(ids_a)) + first_b[group_a]] = 4 * ids_a.astype(np.int64) + np.append(opens_a[1:], True)[: len(ids_a)]
        last_b = np.append(opens_b[1:], True)[: len(ids_b)]
        of_text = np.append(np.diff(texts_b) != 0, True)[: len(ids_b)]
        codes[np.arange(len(ids_b)) + np.append(first_a[1:], len(ids_a))[group_b]] = 4 * ids_b.astype(np.int64) + 2 * last_b + of_text
        written = self._written.take(pa.array(codes))
        _, offsets, data = written.buffers()
        per_text = np.bincount(texts_a, minlength=n) + np.bincount(texts_b, minlength=n)
        ends = np.frombuffer(offsets, np.int64)[: len(codes) + 1][np.concatenate([[0], np.cumsum(per_text)])]
        return pa.LargeStringArray.from_buffers(n, pa.py_buffer(ends), data or pa.py_buffer(b""))


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string,"
    " block long, link_steps array<int>, pairs array<long>, pair_documents array<int>"
)


def _block_row(number: int, pairs: np.ndarray, documents: np.ndarray) -> pa.RecordBatch:
    row = {"block": [number], "pairs": [pairs], "pair_documents": [documents.astype(np.int32)]}
    names = ("doc_id", *_COUNTS, "groups", "block", "link_steps", "pairs", "pair_documents")
    types = (*5 * [pa.int64()], pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32()))
    return pa.RecordBatch.from_arrays([pa.array(row.get(name, [None]), kind) for name, kind in zip(names, types, strict=True)], names=names)


def align_tokens(documents: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """The alignment of every row of ``documents(doc_id, text)``, for ``link_statistics``.

    A space and the text are encoded with A, the text with B, which adds the
    space itself; special tokens in texts are ordinary text. Tokens are linked
    if they share bytes: each token is looked up among the other side's by
    where it starts. Where tokens of both sides end together, a group ends.
    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that one of the tokenizers doesn't
    reproduce, have no tokens. Repeated rows each get their row; other columns
    are ignored.

    Documents are dealt with in blocks. For each block a row without counts
    holds its distinct id pairs and how many of its documents link them;
    ``link_steps`` are a document's links as steps through that list.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizers)
        block = TaskContext.get().partitionId() << 32
        waiting, links, texts, size, rows = [], [], [], 0, 0

        def finish() -> Iterator[pa.RecordBatch]:
            pairs, at = np.unique(np.concatenate(links), return_inverse=True)
            owner = np.concatenate(texts)
            order = np.lexsort((at, owner))
            at, owner = at[order], owner[order]
            opens = np.ones(len(at), bool)
            opens[1:] = owner[1:] != owner[:-1]
            fresh = opens.copy()
            fresh[1:] |= at[1:] != at[:-1]
            steps = np.diff(at, prepend=0)
            steps[opens] = at[opens]
            yield _block_row(block, pairs, np.bincount(at[fresh], minlength=len(pairs)))
            bounds = np.searchsorted(owner, np.arange(rows + 1))
            start = 0
            for batch in waiting:
                end = start + len(batch)
                own = bounds[start : end + 1]
                nothing = pa.nulls(len(batch), pa.list_(pa.int64())), pa.nulls(len(batch), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.full(len(batch), block)), ragged(steps[own[0] : own[-1]].astype(np.int32), np.diff(own)), *nothing],
                    names=[*batch.schema.names, "block", "link_steps", "pairs", "pair_documents"],
                )
                start = end

        for batch in in_chunks(batches, "text", CHUNK_BYTES):
            found = aligner.align(batch.column("text"))
            waiting.append(pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(found[c].astype(np.int64)) for c in _COUNTS), found["groups"].cast(pa.string())],
                names=["doc_id", *_COUNTS, "groups"],
            ))
            links.append(found["links"])
            texts.append(found["linked_texts"] + rows)
            size, rows = size + len(found["links"]), rows + len(batch)
            if size >= BLOCK_LINKS:
                yield from finish()
                waiting, links, texts, size, rows = [], [], [], 0, 0
                block += 1
        if waiting:
            yield from finish()

    source = documents.selectExpr("cast(doc_id AS bigint) AS doc_id", "cast(text AS string) AS text")
    return source.mapInArrow(align, _ALIGNED)


def link_statistics(aligned: DataFrame, n_b: int) -> DataFrame:
    """How common each document's links are in all documents of ``aligned``.

    ``aligned`` is a stored result of ``align_tokens``, with B's vocabulary
    size ``n_b``; further columns are kept. An id pair counts once for each
    document that links it. ``count_sum`` adds up the counts of a document's
    links, and ``n_best`` counts the links that are the most common ones of
    their A id, ties included.

    Only the distinct pairs of each block are shuffled to their counts, and
    the counts return to the block's documents.
    """
    blocks = aligned.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "pair_documents")).alias("at", "pair"))
    rows = blocks.select("block", "at", F.col("pair.pairs").alias("pair"), F.col("pair.pair_documents").alias("documents"))
    counts = rows.groupBy("pair").agg(F.sum("documents").alias("count")).withColumn("a", F.expr(f"pair div {n_b}"))
    counts = store(counts, "pair-counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    judged = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    returned = rows.join(judged, "pair").select(F.col("block").alias("home"), "at", "count", "best")
    texts = aligned.where("pairs IS NULL").drop("pairs", "pair_documents")
    kept = [c for c in texts.columns if c not in ("block", "link_steps")]

    def add_up(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        documents, at = documents.combine_chunks(), pairs["at"].to_numpy()
        totals = np.zeros((2, len(at)), np.int64)
        totals[0, at], totals[1, at] = pairs["best"].to_numpy(), pairs["count"].to_numpy()
        steps = documents["link_steps"].combine_chunks()
        sizes = steps.value_lengths().to_numpy()
        begins = np.cumsum(sizes) - sizes
        walked = np.cumsum(steps.flatten().to_numpy(), dtype=np.int64)
        before = np.append(0, walked)[begins]
        places = walked - np.repeat(before, sizes)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        result = documents.select(kept)
        for name, values in zip(("n_best", "count_sum"), totals, strict=True):
            total = np.zeros(len(sizes), np.int64)
            np.add.at(total, owner, values[places])
            result = result.append_column(name, pa.array(total))
        return result

    schema = texts.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema
    return texts.groupBy("block").cogroup(returned.groupBy("home")).applyInArrow(add_up, schema)


def document_alignments(spark: SparkSession, tables: str) -> DataFrame:
    """Alignment figures of every whole document, with a digest of its groups."""
    tokenizers = read_tokenizers(vocabulary_path(BYTE_LEVEL), vocabulary_path(PIECES))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_tokens(spark.read.parquet(f"{tables}/documents.parquet"), tokenizers).withColumn("groups_sha256", digest).drop("groups")
    return link_statistics(store(aligned, "aligned-tokens"), len(tokenizers.piece_tokens)).select(
        "doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256"
    )
