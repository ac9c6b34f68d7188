"""Licence notices in text, found with a suffix automaton of licence wording.

The automaton holds every run of words of all licence texts. Reading a
document word by word, it gives the longest run that ends at each word
(the matching statistics) and where in the licence texts that run stands. Long
runs of one text that follow each other in both places are chained, so a
notice is found with a few words changed, and its share of the text is known.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources.tables import table_path

# Short phrases of which every place is counted.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
# Notices of which most words must be there.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", 'you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("mit-notice", "Released under the MIT License"),
    ("mit-notice", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-4.0", "Licensed under CC BY 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
)
MIN_RUN = 3  # words of a run that counts for a notice
MAX_GAP = 6  # words between chained runs
MIN_COVERAGE = 0.8  # share of a notice's words

_WORD_BYTE = np.zeros(256, bool)  # digits, a-z and everything beyond ASCII
_WORD_BYTE[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word of a text whose A-Z are lower-cased."""
    inside = np.concatenate(([False], _WORD_BYTE[np.frombuffer(data, np.uint8)], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


class LicenseAutomaton:
    """A suffix automaton over the words of several texts, with each run's places."""

    def __init__(self, phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES):
        self.labels = [label for label, _ in (*phrases, *notices)]
        self.sizes: list[int] = []
        self.vocabulary: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.back = [-1]
        self.length = [0]
        self.places: list[list[tuple[int, int]]] = [[]]  # text and end of the run in it
        last = 0
        for number, (_, text) in enumerate((*phrases, *notices)):
            data = text.encode().lower()
            words = [data[a:b] for a, b in zip(*word_spans(data))]
            self.sizes.append(len(words))
            for end, word in enumerate(words, 1):
                last = self._add(last, self.vocabulary.setdefault(word, len(self.vocabulary)), (number, end))
            last = self._add(last, -1 - number, None)  # no document holds this word, so no run crosses texts
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__, reverse=True):
            self.places[self.back[state]].extend(self.places[state])
        self.places[0] = []
        wholes = {(n, self.sizes[n]) for n in range(len(phrases))}
        #: For each state, the phrases that end its run, with their number of words.
        self.phrases: list[list[tuple[int, int]]] = [[] for _ in self.step]
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            # A shorter run that ends this one may be a phrase as well.
            own = {(n, size) for n, size in wholes.intersection(self.places[state]) if size <= self.length[state]}
            self.phrases[state] = sorted(own.union(self.phrases[self.back[state]]))
        #: Fewest neighbouring known words that can hold a phrase or a notice's run.
        self.shortest = 1 if 1 in self.sizes[:len(phrases)] else 2
        # For the first two bytes of a word, the lengths of known words as bits.
        self.starts = np.zeros(1 << 16, np.uint64)
        for word in self.vocabulary:
            first = word[0] | (word[1] << 8 if len(word) > 1 else 0)
            self.starts[first] |= np.uint64(1 << min(len(word), 63))

    def _add(self, last: int, word: int, place: tuple[int, int] | None) -> int:
        new = self._state(self.length[last] + 1, {}, 0, [place] if place else [])
        at = last
        while at >= 0 and word not in self.step[at]:
            self.step[at][word] = new
            at = self.back[at]
        if at >= 0:
            old = self.step[at][word]
            if self.length[old] == self.length[at] + 1:
                self.back[new] = old
            else:
                copy = self._state(self.length[at] + 1, dict(self.step[old]), self.back[old], [])
                while at >= 0 and self.step[at].get(word) == old:
                    self.step[at][word] = copy
                    at = self.back[at]
                self.back[old] = self.back[new] = copy
        return new

    def _state(self, length: int, step: dict[int, int], back: int, places: list) -> int:
        self.length.append(length)
        self.step.append(step)
        self.back.append(back)
        self.places.append(places)
        return len(self.step) - 1

    def _known_runs(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
        """Ranges of ``shortest`` or more neighbouring words that may be in the vocabulary."""
        values = np.frombuffer(data + b"\0", np.uint8).astype(np.int64)
        size = ends - starts
        first = values[starts] | np.where(size > 1, values[starts + 1] << 8, 0)
        known = (self.starts[first] >> np.minimum(size, 63).astype(np.uint64)) & np.uint64(1) == 1
        edges = np.flatnonzero(np.diff(np.concatenate(([False], known, [False]))))
        long = edges[1::2] - edges[::2] >= self.shortest
        return zip(edges[::2][long].tolist(), edges[1::2][long].tolist())

    def scan(self, text: bytes | None) -> tuple[int, dict[int, list[int]], list[tuple[int, int, int, float]]]:
        """Number of words, the first words of each phrase's places, and the notices found.

        A notice is given by its number, its first word, the word after its
        last one, and the share of its words found.
        """
        data = (text or b"").lower()
        starts, ends = word_spans(data)
        phrases: dict[int, list[int]] = defaultdict(list)
        runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for a, b in self._known_runs(data, starts, ends) if len(starts) else ():
            state = length = 0
            for at, (first, end) in enumerate(zip(starts[a:b].tolist(), ends[a:b].tolist()), a + 1):
                word = self.vocabulary.get(data[first:end])
                before = state, length
                while state and word not in self.step[state]:
                    state = self.back[state]
                    length = self.length[state]
                state = self.step[state].get(word, 0)
                length = length + 1 if state else 0
                if length <= before[1]:
                    self._keep(runs, *before, at - 1)
                for number, size in self.phrases[state]:
                    if size <= length:
                        phrases[number].append(at - size)
            self._keep(runs, state, length, b)
        found = [(n, *span) for n, own in runs.items() for span in self._chains(own, self.sizes[n])]
        return len(starts), phrases, sorted(found, key=lambda x: (x[1], x[0]))

    def _keep(self, runs: dict, state: int, length: int, end: int) -> None:
        """Note a run that cannot be made longer, at each of its places."""
        if length >= MIN_RUN:
            for number, place in self.places[state]:
                runs[number].append((end - length, place - length, length))

    @staticmethod
    def _chains(runs: list[tuple[int, int, int]], size: int) -> Iterator[tuple[int, int, float]]:
        """Chains of runs in the same order in document and notice that cover enough of it.

        Runs come in the order of their ends. A chain goes on with a run that
        starts after it, within ``MAX_GAP`` words; chains do not overlap.
        """
        chains: list[tuple[int, int, int, int]] = []  # first word, end, end in the notice, words covered
        best: dict[int, tuple[int, int]] = {}  # by first word: most words covered, end
        for at, place, length in runs:
            chains = [c for c in chains if c[1] + MAX_GAP + size >= at]
            before = max(
                (c for c in chains if 0 <= at - c[1] <= MAX_GAP and 0 <= place - c[2] <= MAX_GAP),
                key=lambda c: c[3], default=(at, at, place, 0),
            )
            chain = (before[0], at + length, place + length, before[3] + length)
            chains.append(chain)
            if chain[3] >= MIN_COVERAGE * size:
                best[chain[0]] = max(best.get(chain[0], (0, 0)), (chain[3], chain[1]))
        reached = -1
        for first, (covered, end) in sorted(best.items()):
            if first >= reached:
                yield first, end, covered / size
                reached = end


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licence phrases and notices of every document.

    Returns ``id``; ``n_words``; ``phrases``, one entry for each phrase found
    with its ``label``, number of ``places`` and the first word of the first
    and last of them; and ``notices``, the spans of words found with their
    ``label`` and ``coverage``. Words are runs of digits, letters and
    non-ASCII characters, A-Z lower-cased, and are counted from 0.

    A null or empty text has no words and no findings. Repeated rows each get
    their row; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LicenseAutomaton(phrases, notices)
        for batch in batches:
            rows = []
            for (doc, text) in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                n, places, spans = automaton.scan(text.as_py())
                counted = [{"label": automaton.labels[k], "places": len(v), "first": v[0], "last": v[-1]} for k, v in places.items()]
                found = [{"label": automaton.labels[k], "start": a, "end": b, "coverage": c} for k, a, b, c in spans]
                rows.append({"id": doc, "n_words": n, "phrases": counted, "notices": found})
            yield pa.RecordBatch.from_pylist(rows, result)

    result = pa.schema([
        ("id", pa.int64()), ("n_words", pa.int64()),
        ("phrases", pa.list_(pa.struct([("label", pa.string()), ("places", pa.int64()), ("first", pa.int64()), ("last", pa.int64())]))),
        ("notices", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())]))),
    ])
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(
        run,
        "id long, n_words long, phrases array<struct<label string, places long, first long, last long>>, "
        "notices array<struct<label string, start long, end long, coverage double>>",
    )


def document_licenses_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, with the number and range of its licence phrases.

    ``score`` is 1 with a whole phrase, else the largest share of a notice found.
    """
    found = scan_licenses(spark.read.parquet(table_path(folder, "documents")))
    base, all_labels = F.col("phrases.label"), F.concat("phrases.label", "notices.label")
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.aggregate("phrases.places", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_base"),
        F.array_min("phrases.first").alias("first_word"),
        F.array_max("phrases.last").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(all_labels)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.coverage"), F.lit(0.0))).alias("score"),
    )
