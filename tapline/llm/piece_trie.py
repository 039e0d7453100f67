"""A double-array trie over byte strings, and the vocabulary files that fill it."""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

#: How vocabularies mark a space.
SPACE_MARK = "▁"


@dataclass
class Trie:
    """Node ``s`` has a child for byte ``c`` if ``check[base[s] + c] == s``; that slot is the child."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, keys: Iterable[bytes]) -> Trie:
        """A trie in which the node of the i-th key has value i, and nodes of no key have -1."""
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for number, key in enumerate(keys):
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][byte]
            ends[node] = number
        taken = bytearray(2 * len(children) + 1024)
        taken[0] = 1
        base, check, value = (np.full(len(taken), fill, np.int32) for fill in (0, -1, -1))
        value[0] = ends[0]
        waiting, first_free = [(0, 0)], 0
        for node, slot in waiting:
            below = sorted(children[node])
            if not below:
                continue
            first_free = at = taken.find(0, first_free)
            while at < below[0] or any(taken[at - below[0] + byte] for byte in below[1:]):
                at = taken.find(0, at + 1)
            base[slot] = at - below[0]
            for byte in below:
                child = at - below[0] + byte
                taken[child], check[child], value[child] = 1, slot, ends[children[node][byte]]
                waiting.append((children[node][byte], child))
        return cls(base, check, value)

    def step(self, nodes: np.ndarray, following: np.ndarray) -> np.ndarray:
        """The child of each node for its byte, or -1."""
        child = self.base[nodes] + following
        return np.where(self.check[child] == nodes, child, -1)


@dataclass
class Pieces:
    """A piece vocabulary: bytes (spaces unmarked), log scores, and the ids of the single-byte pieces."""

    pieces: list[bytes]
    scores: np.ndarray
    usable: np.ndarray
    byte_ids: np.ndarray


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_pieces(path: str) -> Pieces:
    """The pieces of a sentencepiece model file.

    Models trained by merging store ranks in place of scores. Ranks become
    log scores by Zipf's law, so that frequent pieces are likely ones.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    names = [model.id_to_piece(i) for i in ids]
    scores = np.array([model.get_score(i) for i in ids])
    single = np.array([model.is_byte(i) for i in ids])
    usable = ~single & np.array([not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids])
    if np.array_equal(scores[usable], np.round(scores[usable])):
        scores = -np.log(10 - scores)
    byte_ids = np.full(256, -1)
    for i in np.flatnonzero(single):
        byte_ids[int(names[i][3:-1], 16)] = i
    pieces = [bytes([int(n[3:-1], 16)]) if b else n.replace(SPACE_MARK, " ").encode() for n, b in zip(names, single, strict=True)]
    return Pieces(pieces, scores, usable, byte_ids)
