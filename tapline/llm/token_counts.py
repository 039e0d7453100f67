"""Token counts by greedy longest match, in one pass over each word and without building the tokens."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tapline.llm.piece_trie import Trie, read_pieces, vocabulary_path
from tapline.llm.text_arrays import ALPHANUMERIC, SPACED, Words, in_chunks, text_bytes

VOCABULARY = "piece_bpe_32k.model"
#: First bytes in the trie that keep pieces which open a word apart from those which go on with it.
_OPENING, _GOING_ON = b"\x00", b"\x01"


class LongestMatchCounter:
    """A trie with failure links.

    ``pops`` is how many tokens a word has ended when it takes a node's
    failure link, and ``closing`` how many more it has if it ends at the node;
    -1 where the vocabulary can't spell the word.
    """

    def __init__(self, opening: Iterable[bytes], going_on: Iterable[bytes]):
        keys = [_OPENING + p for p in opening if p] + [_GOING_ON + p for p in going_on if p]
        trie = Trie.of(dict.fromkeys([*keys, _OPENING, _GOING_ON]))
        self._trie = trie
        self._root, again = (int(trie.step(np.zeros(1, np.int32), np.array([b]))[0]) for b in (0, 1))
        base, check = trie.base.tolist(), trie.check.tolist()
        below: dict[int, list[int]] = {}
        for child in np.flatnonzero(trie.check > 0).tolist():
            below.setdefault(check[child], []).append(child)
        fail, pops = np.full(len(base), -1, np.int32), np.zeros(len(base), np.int32)
        closing = np.full(len(base), -1, np.int32)
        closing[[self._root, again]] = 0
        waiting = [self._root, again]
        for node in waiting:
            for child in below.get(node, ()):
                byte = child - base[node]
                if trie.value[child] >= 0:
                    fail[child], pops[child] = again, 1
                else:
                    ended, at = pops[node], fail[node]
                    while at >= 0 and check[base[at] + byte] != at:
                        ended, at = ended + pops[at], fail[at]
                    if at >= 0:
                        fail[child], pops[child] = base[at] + byte, ended
                if fail[child] >= 0 and closing[fail[child]] >= 0:
                    closing[child] = pops[child] + closing[fail[child]]
                waiting.append(child)
        self._fail, self._pops, self._closing = fail, pops, closing

    def count(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Tokens of each span of bytes; 1 for a word that the vocabulary can't spell."""
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        nodes, total = np.full(len(starts), self._root, np.int32), np.zeros(len(starts), np.int64)
        longer = np.searchsorted(-sizes, -np.arange(int(sizes[0]) if len(sizes) else 0), "left")
        for k, active in enumerate(longer.tolist()):
            waiting = np.flatnonzero(nodes[:active] >= 0)
            while len(waiting):
                here = nodes[waiting]
                following = self._trie.step(here, data[starts[waiting] + k])
                moved = following >= 0
                nodes[waiting[moved]] = following[moved]
                waiting, here = waiting[~moved], here[~moved]
                total[waiting] += self._pops[here]
                nodes[waiting] = self._fail[here]
                waiting = waiting[self._fail[here] >= 0]
        rest = np.where(nodes >= 0, self._closing[nodes], -1)
        counts = np.zeros(len(order), np.int64)
        counts[order] = np.where(rest >= 0, total + rest, 1)
        return counts


def _pretokens(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of letters, digits and non-ASCII characters; every other visible character by itself."""
    letters, visible = ALPHANUMERIC[data], SPACED[data]
    starts, ends = visible.copy(), visible.copy()
    joined = letters[1:] & letters[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    joined[inner - 1] = False
    starts[1:] &= ~joined
    ends[:-1] &= ~joined
    begins = np.flatnonzero(starts)
    return Words(data, begins, np.flatnonzero(ends) + 1, np.searchsorted(begins, offsets))


def count_tokens(documents: DataFrame, counter: LongestMatchCounter) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every row of ``documents(doc_id, text)``; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            words = _pretokens(*text_bytes(batch.column("text")))
            _, chosen, which = np.unique(words.hashes(fold=False), return_index=True, return_inverse=True)
            each = counter.count(words.data, words.starts[chosen], (words.ends - words.starts)[chosen])
            total = np.concatenate([[0], np.cumsum(each[which])])[words.first]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts().astype(np.int64)), pa.array(np.diff(total))],
                names=["doc_id", "n_words", "n_tokens"],
            )

    source = documents.selectExpr("cast(doc_id AS bigint) AS doc_id", "cast(text AS string) AS text")
    return source.mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def word_piece_counter(path: str) -> LongestMatchCounter:
    """A counter for a sentencepiece vocabulary: pieces with a space mark open words, the others go on with them."""
    pieces = read_pieces(path)
    usable = [p for p, known in zip(pieces.pieces, pieces.usable, strict=True) if known]
    return LongestMatchCounter(
        [p[1:] for p in usable if p.startswith(b" ") and b" " not in p[1:]], [p for p in usable if b" " not in p]
    )


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of every whole document."""
    return count_tokens(spark.read.parquet(f"{tables}/documents.parquet"), word_piece_counter(vocabulary_path(VOCABULARY)))
