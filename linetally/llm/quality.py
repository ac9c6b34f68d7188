"""Text quality from a generalised additive model with pairwise interactions.

A text is described by a few numbers: the share of repeated words, of symbols,
of capitals and so on. The model adds one looked-up value per number and one
per chosen pair of numbers, so each number's effect can be read off its table.

The tables are learned by boosting: round after round, every number in turn
gets a small tree of up to four leaves fitted to what is still unexplained,
and a step of the tree's values is added to its table. The pairs that explain
most of the rest then get two-way tables in the same way. Scoring bins the
numbers and adds up the looked-up values for a whole batch at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.common import held_out, labelled_sample
from linetally.sources.tables import table_path

FEATURES = (
    "log_words", "word_length", "distinct_words", "repeated_next", "top_word", "no_letters", "short_words",
    "capitals", "digits", "stops", "symbols", "line_words", "distinct_lines",
)
BINS = 32
ROUNDS = 150
PAIR_ROUNDS = 60
PAIRS = 8
STEP = 0.15
SMOOTHING = 5.0  # added to each leaf's weight
# Largest number of labelled texts the model is fitted on.
MAX_TRAINING_TEXTS = 20_000
THRESHOLD = 0.3

_STOPS = b".,;:!?'\"()-"
_KIND = np.zeros(256, np.int64)  # of a byte: 0 letters and the rest, 1 capital, 2 digit, 3 stop, 4 symbol, 5 white space
_KIND[33:127] = 4
_KIND[ord("a") : ord("z") + 1] = 0
_KIND[ord("A") : ord("Z") + 1] = 1
_KIND[ord("0") : ord("9") + 1] = 2
_KIND[list(_STOPS)] = 3
_KIND[list(b" \t\n\r\v\f")] = 5


def describe(text: str | None) -> list[float]:
    """The numbers named in ``FEATURES``; zeros for a null or empty text."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    kinds = np.bincount(_KIND[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], minlength=6)
    size = max(1, kinds[:5].sum())
    counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, n)
    lines = [line for line in text.split("\n") if line.strip()]
    return [
        np.log1p(n),
        lengths.mean(),
        len(counts) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        max(counts.values()) / n,
        sum(c for w, c in counts.items() if not any(map(str.isalpha, w))) / n,
        (lengths <= 3).mean(),
        *(kinds[1:5] / size),
        np.log1p(n / len(lines)),
        len(set(lines)) / len(lines),
    ]


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges and value tables of a fitted model."""

    edges: np.ndarray  # (features, BINS - 1)
    base: float
    single: np.ndarray  # (features, BINS)
    pairs: tuple[tuple[int, int], ...]
    double: np.ndarray  # (pairs, BINS, BINS)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row of feature values."""
        at = self.bins(rows)
        total = np.full(len(rows), self.base)
        for i, table in enumerate(self.single):
            total += table[at[:, i]]
        for (i, j), table in zip(self.pairs, self.double):
            total += table[at[:, i], at[:, j]]
        return 1 / (1 + np.exp(-total))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + SMOOTHING)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A value for each bin from a tree that cuts the bins ``depth`` times."""
    left = np.cumsum(np.stack([slope, weight]), axis=1)
    whole = left[:, -1]
    if depth and len(slope) > 1:
        gains = _gain(*left[:, :-1]) + _gain(*(whole[:, None] - left[:, :-1]))
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > _gain(*whole) + 1e-9:
            return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)])
    return np.full(len(slope), whole[0] / (whole[1] + SMOOTHING))


def _quarters(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a two-way table into four quarters: its gain and values."""
    corner = [np.cumsum(np.cumsum(x, axis=0), axis=1) for x in (slope, weight)]
    parts = []
    for c in corner:
        a, b, d = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1]
        parts.append(np.stack([a, b - a, d - a, c[-1, -1] - b - d + a]))
    gains = _gain(*parts).sum(axis=0)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    values = (parts[0][:, i, j] / (parts[1][:, i, j] + SMOOTHING)).reshape(2, 2)
    n = len(slope)
    return float(gains[i, j]), values[np.ix_((np.arange(n) > i).astype(int), (np.arange(n) > j).astype(int))]


def fit(rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the model to feature values and 0/1 labels.

    With one class only, or no rows, the model gives every text the same score.
    """
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T if len(rows) else np.zeros((rows.shape[1], BINS - 1))
    base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    single = np.zeros((rows.shape[1], BINS))
    model = AdditiveModel(edges, base, single, (), np.zeros((0, BINS, BINS)))
    if len(np.unique(labels)) < 2:
        return model
    at = model.bins(rows)
    total = np.full(len(rows), base)

    def rest() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for i in range(rows.shape[1]):
            slope, weight = (np.bincount(at[:, i], x, BINS) for x in rest())
            values = STEP * _tree(slope, weight)
            single[i] += values
            total += values[at[:, i]]

    flat = {(i, j): at[:, i] * BINS + at[:, j] for i, j in combinations(range(rows.shape[1]), 2)}

    def tables(pair: tuple[int, int]) -> list[np.ndarray]:
        return [np.bincount(flat[pair], x, BINS * BINS).reshape(BINS, BINS) for x in rest()]

    pairs = tuple(sorted(flat, key=lambda pair: -_quarters(*tables(pair))[0])[:PAIRS])
    double = np.zeros((len(pairs), BINS, BINS))
    for _ in range(PAIR_ROUNDS):
        for k, pair in enumerate(pairs):
            values = STEP * _quarters(*tables(pair))[1]
            double[k] += values
            total += values.ravel()[flat[pair]]
    return AdditiveModel(edges, base, single, pairs, double)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        rows = [describe(t.as_py()) for t in batch.column("text")]
        yield batch, np.array(rows, np.float64).reshape(batch.num_rows, len(FEATURES))


def learn_quality(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> AdditiveModel:
    """Fit the model on at most ``max_texts`` texts that ``labels.quality`` marks 0 or 1.

    Which texts are taken depends on a hash of their ids. Texts are described
    in the tasks; only their numbers come to the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _described(batches):
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows.tolist(), pa.list_(pa.float64()))], ["label", "numbers"])

    sample = labelled_sample(docs, labels, "quality", max_texts)
    found = sample.mapInArrow(run, "label int, numbers array<double>").collect()
    return fit(np.array([r.numbers for r in found], float).reshape(-1, len(FEATURES)), np.array([r.label for r in found], float))


def score_quality(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` of every document: the probability that its text is good.

    Null and empty texts are scored like a text whose numbers are all 0.
    Repeated rows each get their row; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _described(batches):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.score(rows))], ["id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, score double")


def quality_scores_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs, labels = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "labels"))
    found = score_quality(docs, learn_quality(docs, labels.where(~held_out())))
    return found.select(
        F.col("id").alias("doc_id"),
        held_out("id").alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
