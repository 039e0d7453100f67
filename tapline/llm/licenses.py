"""Licence notices in documents, by matching statistics over an automaton of template words."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.text_arrays import ALPHANUMERIC, in_chunks, lookup, split_words, text_bytes

#: Short phrases that name a licence, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices that are recognised even where words are missing or changed.
TEMPLATES = [
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
                   " General Public License as published by the Free Software Foundation, either version 3 of the"
                   " License, or (at your option) any later version."),
    ("apache-2", "Licensed under the Apache License, Version 2.0."),
    ("apache-notice", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except"
                      " in compliance with the License. You may obtain a copy of the License at"),
    ("mit-release", "Released under the MIT License."),
    ("mit-notice", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
                   " associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("cc-by-4", "Licensed under CC BY 4.0."),
    ("cc-by-nc-4", "Licensed under CC BY-NC 4.0."),
    ("bsd-notice", "Redistribution and use in source and binary forms, with or without modification, are permitted"
                   " provided that the following conditions are met"),
]

#: Matches of one notice may have so many other words between them.
GAP_WORDS = 8
#: Share of a template's words that a span must cover to carry its label.
LEAST_COVERED = 0.8

RESULT = (
    "doc_id long, n_words long, phrases array<struct<label:string,start:int>>,"
    " spans array<struct<label:string,start:int,end:int,covered:double>>"
)


@dataclass
class _State:
    length: int
    link: int = -1
    following: dict[int, int] = field(default_factory=dict)
    #: End of this state's words in each template that holds them, by template.
    places: dict[int, int] = field(default_factory=dict)
    #: Phrases that end wherever this state is reached: label and number of words.
    phrases: list[tuple[str, int]] = field(default_factory=list)


class NoticeAutomaton:
    """A suffix automaton of several word sequences."""

    def __init__(self, templates: list[tuple[str, str]], phrases: dict[str, str]):
        sequences = [*templates, *((label, phrase) for phrase, label in phrases.items())]
        split = split_words(*text_bytes(pa.array([text for _, text in sequences])), ALPHANUMERIC)
        hashes = split.hashes()
        self.words = np.unique(hashes)
        numbers = np.searchsorted(self.words, hashes).tolist()
        self.sequences = [numbers[a:b] for a, b in zip(split.first[:-1], split.first[1:], strict=True)]
        self.pairs = np.unique(np.array([a * len(self.words) + b for s in self.sequences for a, b in zip(s, s[1:], strict=False)]))
        self.labels = [label for label, _ in templates]
        self.states = [_State(0)]
        for sequence in self.sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        self._mark(len(templates), phrases)

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        known = states[last].following.get(word)
        if known is not None and states[known].length == states[last].length + 1:
            return known
        if known is not None:
            return self._split(last, known, word)
        states.append(_State(states[last].length + 1, 0))
        new, at = len(states) - 1, last
        while at >= 0 and word not in states[at].following:
            states[at].following[word] = new
            at = states[at].link
        if at >= 0:
            target = states[at].following[word]
            exact = states[target].length == states[at].length + 1
            states[new].link = target if exact else self._split(at, target, word)
        return new

    def _split(self, at: int, target: int, word: int) -> int:
        """Give the shorter words of ``target`` a state of their own."""
        states = self.states
        states.append(_State(states[at].length + 1, states[target].link, dict(states[target].following)))
        clone = len(states) - 1
        states[target].link = clone
        while at >= 0 and states[at].following.get(word) == target:
            states[at].following[word] = clone
            at = states[at].link
        return clone

    def _mark(self, templates: int, phrases: dict[str, str]) -> None:
        for number, sequence in enumerate(self.sequences):
            at = 0
            for end, word in enumerate(sequence, 1):
                at = self.states[at].following[word]
                above = at
                while above > 0 and number < templates:
                    self.states[above].places.setdefault(number, end)
                    above = self.states[above].link
            if number >= templates:
                self.states[at].phrases.append((list(phrases.values())[number - templates], len(sequence)))
        for state in sorted(self.states[1:], key=lambda s: s.length):
            state.phrases += self.states[state.link].phrases

    def read(self, words: list[int], start: int) -> tuple[list, list]:
        """Phrases, and the longest matches ``(start, end, state)``, of a run of template words."""
        at, length, phrases, matches = 0, 0, [], []
        for end, word in enumerate(words, start + 1):
            before = (end - 1 - length, end - 1, at)
            while at and word not in self.states[at].following:
                at = self.states[at].link
                length = self.states[at].length
            at = self.states[at].following.get(word, 0)
            length = length + 1 if at else 0
            if before[1] > before[0] and end - length > before[0]:
                matches.append(before)
            phrases += [{"label": label, "start": end - size} for label, size in self.states[at].phrases if size <= length]
        if length:
            matches.append((start + len(words) - length, start + len(words), at))
        return phrases, matches

    def chains(self, matches: list[tuple[int, int, int]]) -> list[dict]:
        """Spans in which matches follow one another as in a template.

        Each match ends the chain that covers most, which may begin with the
        match itself. Where chains of one template overlap, the best one counts.
        """
        chains: dict[int, list[tuple[int, int, int, int]]] = {}
        for start, end, state in matches:
            for number, place in self.states[state].places.items():
                known = chains.setdefault(number, [])
                covered, begin = end - start, start
                for other in reversed(known):
                    if start - other[1] > GAP_WORDS:
                        break
                    fresh = min(end - max(start, other[1]), place - other[2])
                    if fresh > 0 and other[3] + fresh > covered:
                        covered, begin = other[3] + fresh, other[0]
                known.append((begin, end, place, covered))
        spans = []
        for number, known in chains.items():
            taken: list[tuple[int, int]] = []
            size = len(self.sequences[number])
            enough = [c for c in known if c[3] >= LEAST_COVERED * size]
            for begin, end, _, covered in sorted(enough, key=lambda c: (-c[3], c[1] - c[0], c[0])):
                at = bisect(taken, (begin, end))
                if (not at or taken[at - 1][1] <= begin) and (at == len(taken) or end <= taken[at][0]):
                    taken.insert(at, (begin, end))
                    spans.append({"label": self.labels[number], "start": begin, "end": end, "covered": min(1.0, covered / size)})
        return sorted(spans, key=lambda s: (s["start"], s["end"], s["label"]))


def _scan(automaton: NoticeAutomaton):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            words = split_words(*text_bytes(batch.column("text")), ALPHANUMERIC)
            numbers = lookup(automaton.words, words.hashes())
            # a match of two words or more consists of word pairs that templates hold
            pair = np.zeros(len(numbers) + 1, bool)
            both = np.flatnonzero((numbers[:-1] >= 0) & (numbers[1:] >= 0))
            pair[both + 1] = np.isin(numbers[both] * len(automaton.words) + numbers[both + 1], automaton.pairs)
            pair[words.first] = False
            changes = np.diff(pair.astype(np.int8), prepend=0)
            begins, ends = np.flatnonzero(changes == 1) - 1, np.flatnonzero(changes == -1)
            phrases: dict[int, list] = {}
            matches: dict[int, list] = {}
            docs = np.searchsorted(words.first, begins, "right") - 1
            for doc, begin, end in zip(docs.tolist(), begins.tolist(), ends.tolist(), strict=True):
                found, longest = automaton.read(numbers[begin:end].tolist(), begin - int(words.first[doc]))
                phrases.setdefault(doc, []).extend(found)
                matches.setdefault(doc, []).extend(longest)
            spans = {doc: automaton.chains(runs) for doc, runs in matches.items()}
            kinds = pa.schema([
                ("doc_id", pa.int64()), ("n_words", pa.int64()),
                ("phrases", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32())]))),
                ("spans", pa.list_(pa.struct([
                    ("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("covered", pa.float64())]))),
            ])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts().astype(np.int64)),
                 *(pa.array([found.get(i, []) for i in range(len(batch))], kinds.field(name).type)
                   for name, found in (("phrases", phrases), ("spans", spans)))],
                schema=kinds,
            )

    return scan


def find_notices(
    documents: DataFrame, templates: list[tuple[str, str]] | None = None, phrases: dict[str, str] | None = None
) -> DataFrame:
    """``doc_id, n_words, phrases, spans`` for every row of ``documents(doc_id, text)``.

    ``phrases`` has every place of a licence's name. ``spans`` has stretches
    that follow a notice closely enough, with the share of it that they cover.
    Positions count words from 0. Null and empty texts have no words.
    """
    automaton = NoticeAutomaton(templates or TEMPLATES, phrases or PHRASES)
    source = documents.selectExpr("cast(doc_id AS bigint) AS doc_id", "cast(text AS string) AS text")
    return source.mapInArrow(_scan(automaton), RESULT)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence names and notices in every document, with a score for the most complete notice."""
    starts = F.transform("phrases", lambda p: p["start"])
    named = F.array_sort(F.array_distinct(F.transform("phrases", lambda p: p["label"])))
    noticed = F.transform("spans", lambda s: s["label"])
    return find_notices(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(named, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, noticed)), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["covered"])), F.lit(0.0)).alias("score"),
        "spans",
    )
