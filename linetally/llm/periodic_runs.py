"""Runs of words that repeat with a fixed period, and texts without the repetitions.

Generated and scraped pages often get stuck and say the same few words over
and over. Such a run is found by the suffixes of its text: where a stretch
repeats with period p, the suffixes p words apart share all the words up to
the end of the run.

Suffixes are united into classes by the number of words they share, most words
first, as Kruskal's algorithm takes edges. Each class keeps its positions in
order. When two classes meet at a number of shared words, positions that
become neighbours and lie no further apart than that number are one period of
a run apart, and every run shows itself this way from its first word.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_PERIODS = 3


def _recurs(words: np.ndarray, width: int) -> bool:
    """Whether any ``width`` words may stand in two places; never False if they do."""
    hashes, length = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
    while 2 * length <= width:
        hashes = hashes[:-length] * np.uint64(0xD6E8FEB86659FD93) + (hashes[length:] ^ (hashes[length:] >> np.uint64(29)))
        length *= 2
    return len(np.unique(hashes)) < len(hashes)


def suffix_order(words: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order; ``words`` are numbers from 0."""
    rank, width = words.astype(np.int64), 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-width] = rank[width:] + 1
        distinct, rank = np.unique(rank * (len(rank) + 1) + following, return_inverse=True)
        if len(distinct) == len(rank):
            return np.argsort(rank)
        width *= 2


def shared_words(words: list[int], order: list[int]) -> list[int]:
    """For each suffix in order, the number of words it shares with the one before it."""
    n = len(words)
    place, shared, length = [0] * n, [0] * n, 0
    for at, start in enumerate(order):
        place[start] = at
    for start in range(n):
        if not place[start]:
            length = 0
            continue
        # One word less than the suffix before this one in the text shares.
        other = order[place[start] - 1]
        while max(start, other) + length < n and words[start + length] == words[other + length]:
            length += 1
        shared[place[start]] = length
        length = max(length - 1, 0)
    return shared


def find_runs(words: list[int], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run, by start and period.

    ``words`` are numbers from 0, below the text's length. A run is a stretch
    with smallest period ``period`` that can't be extended, at least
    ``min_words`` long and ``min_periods`` (two or more) periods.
    """
    # The first two periods of a run share at least this many words with what follows.
    least = max(1, ceil(min_words * (1 - 1 / min_periods)))
    numbers = np.array(words, np.int64)
    if len(words) < min_words or not _recurs(numbers, least):
        return []
    order = suffix_order(numbers).tolist()
    shared = shared_words(words, order)
    joint = [at for at in range(1, len(words)) if shared[at] >= least]
    parent = list(range(len(words)))
    classes = {at: [order[at]] for edge in joint for at in (edge - 1, edge)}

    def find(at: int) -> int:
        while parent[at] != at:
            parent[at] = at = parent[parent[at]]
        return at

    starts: dict[tuple[int, int], int] = {}  # by end and period
    for at in sorted(joint, key=lambda at: -shared[at]):
        length, a, b = shared[at], find(at - 1), find(at)
        if len(classes[a]) < len(classes[b]):
            a, b = b, a
        large, small = classes[a], classes.pop(b)
        parent[b] = a
        for i, start in enumerate(small):
            k = bisect_left(large, start)
            # Neighbours in the united class, one from each side.
            before = large[k - 1 : k] if k and (not i or small[i - 1] < large[k - 1]) else []
            after = large[k : k + 1] if i + 1 == len(small) or (k < len(large) and large[k] < small[i + 1]) else []
            for first, second in [(x, start) for x in before] + [(start, x) for x in after]:
                if second - first <= length:
                    run = second + length, second - first
                    starts[run] = min(starts.get(run, first), first)
        for start in small:
            insort(large, start)
    found = [(start, end - start, period) for (end, period), start in starts.items()]
    return sorted((s, n, p) for s, n, p in found if n >= max(min_words, min_periods * p))


def collapse_repetitions(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    min_periods: int = MIN_PERIODS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id, runs, text``: the runs of every document, and its words without the repetitions.

    Words are runs of anything but ASCII white space and are numbered from 0.
    ``runs`` are structs of ``start``, ``length`` and ``period`` in words, see
    :func:`find_runs`. A word is dropped from ``text`` if it stands in a run after
    the run's first period; the others are joined by single spaces.

    A null or empty text has no runs and an empty result. Repeated rows each
    get their row; other columns are ignored. Texts are handled one by one,
    and memory follows the longest one.
    """
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column(1).cast(pa.binary()):
                words = (text.as_py() or b"").split()
                numbers: dict[bytes, int] = {}
                found = find_runs([numbers.setdefault(w, len(numbers)) for w in words], min_words, min_periods)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                if found:
                    kept = np.ones(len(words), bool)
                    for start, length, period in found:
                        kept[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept).tolist()]
                texts.append(b" ".join(words))
            columns = [batch.column(0), pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "runs", "text"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, runs array<struct<start long, length long, period long>>, text string")


def strongest_run(runs: str) -> Column:
    """The run with the most periods, counted exactly; the first one of several, null without runs."""
    return F.reduce(
        runs,
        F.get(runs, F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its strongest run, and digests of all runs and of the collapsed text."""
    found = collapse_repetitions(docs).withColumn("best", strongest_run("runs"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
