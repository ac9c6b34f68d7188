"""Toxicity from a word classifier that is steady when identity terms are swapped.

A text is described by which words and word stems of a learned lexicon it
holds. In a plain classifier, a group's name that often stands in insults
becomes a sign of toxicity itself. Here every training sentence that names a
group is repeated with another group's name in its place, and the model pays
for each change of score between the two. Neutral mentions then score the same
whatever the group, while words that are abusive by themselves keep their weight.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.common import held_out, labelled_sample, saved
from linetally.sources.tables import table_path

# Terms that may stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("old", "young"),
    ("disabled", "blind", "deaf"),
)
# Largest number of labelled texts the model is fitted on.
MAX_TRAINING_TEXTS = 20_000
STEMS = (4, 5)  # first letters that make a stem
MIN_TEXTS = 3  # toxic texts that hold a lexicon entry
MIN_LIFT = 3.0  # times it is more frequent in toxic texts than in others
SWAP_PENALTY = 10.0
SHRINKAGE = 0.02
STEPS = 400
THRESHOLD = 0.5

_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE = re.compile(r"[.!?\n]+")


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each lexicon entry, and the score's starting point."""

    base: float
    weights: dict[str, float]

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        total = self.base + sum(self.weights[t] for t in self.weights.keys() & terms(text))
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def terms(text: str | None) -> set[str]:
    """The distinct words of a text, and their stems marked with a star."""
    words = set(_WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))


def swapped_pairs(text: str | None) -> Iterator[tuple[set[str], set[str]]]:
    """Terms of each sentence that names a group, with its name and with the next one's.

    The groups take turns, so each term is compared with the term after it.
    """
    following = {t: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, t in enumerate(group)}
    lowered = (text or "").lower()
    if following.keys().isdisjoint(_WORD.findall(lowered)):
        return
    for sentence in _SENTENCE.split(lowered):
        swapped = _WORD.sub(lambda m: following.get(m[0], m[0]), sentence)
        if swapped != sentence:
            yield terms(sentence), terms(swapped)


def fit(texts: list[tuple[int, list[str]]], swaps: list[tuple[list[str], list[str]]]) -> ToxicityModel:
    """Fit the model to labelled texts and pairs of swapped sentences, each given by its terms.

    Minimises the logistic loss plus ``SWAP_PENALTY`` times the mean squared
    difference of the pairs' scores (before the logistic function) plus a
    small penalty on the weights.
    """
    labels = np.array([label for label, _ in texts], float)
    names = sorted({t for _, held in texts for t in held} | {t for pair in swaps for held in pair for t in held})
    number = {t: i for i, t in enumerate(names)}
    row = np.repeat(np.arange(len(texts)), [len(held) for _, held in texts])
    column = np.array([number[t] for _, held in texts for t in held], np.int64)
    pair = np.array([i for i, ab in enumerate(swaps) for held in ab for _ in held], np.int64)
    term = np.array([number[t] for ab in swaps for held in ab for t in held], np.int64)
    sign = np.array([s for ab in swaps for s, held in zip((1.0, -1.0), ab) for _ in held])

    n = max(1, len(texts))
    base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    weights, speed, past = np.zeros(len(names)), np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, STEPS + 1):
        total = base + np.bincount(row, weights[column], len(texts))
        error = 1 / (1 + np.exp(-total)) - labels
        slope = np.bincount(column, error[row], len(names)) / n + SHRINKAGE / n * weights
        if len(swaps):
            change = np.bincount(pair, sign * weights[term], len(swaps))
            slope += 2 * SWAP_PENALTY / len(swaps) * np.bincount(term, sign * change[pair], len(names))
        slope = np.append(slope, error.sum() / n)
        speed = 0.9 * speed + 0.1 * slope
        past = 0.99 * past + 0.01 * slope**2
        move = 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(past / (1 - 0.99**step)) + 1e-8)
        move *= min(1.0, 4 * (1 - step / (STEPS + 1)))
        weights, base = weights - move[:-1], base - move[-1]
    return ToxicityModel(float(base), dict(zip(names, weights.tolist())))


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> ToxicityModel:
    """Fit the model on at most ``max_texts`` texts that ``labels.toxic`` marks 0 or 1.

    The lexicon holds the identity terms and all terms that clearly prefer toxic texts: they
    stand in at least ``MIN_TEXTS`` of them, ``MIN_LIFT`` times as often as in others. Texts are taken apart in the tasks; only their
    lexicon terms come to the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            pairs = [[{"a": sorted(a - b), "b": sorted(b - a)} for a, b in swapped_pairs(t)] for t in texts]
            columns = [
                batch.column("label"),
                pa.array([sorted(terms(t)) for t in texts], pa.list_(pa.string())),
                pa.array(pairs, pa.list_(pa.struct([("a", pa.list_(pa.string())), ("b", pa.list_(pa.string()))]))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["label", "terms", "swaps"])

    schema = "label int, terms array<string>, swaps array<struct<a array<string>, b array<string>>>"
    sample = saved(labelled_sample(docs, labels, "toxic", max_texts).mapInArrow(run, schema))
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    counts = (
        sample.select("label", F.explode("terms").alias("term"))
        .groupBy("term").agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
    )
    lift = (F.col("toxic") / toxic) / ((F.col("all") - F.col("toxic") + 0.5) / (n - toxic + 1)) if toxic else F.lit(0.0)
    lexicon = counts.where((F.col("toxic") >= MIN_TEXTS) & (lift >= MIN_LIFT)).select("term")
    identity = sorted(t for group in IDENTITY_TERMS for t in group)
    chosen = sorted({r.term for r in lexicon.collect()} | set(identity))

    def in_lexicon(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = set(chosen)
        for batch in batches:
            kept = [[t for t in ts if t in held] for ts in batch.column("terms").to_pylist()]
            pairs = [[{k: [t for t in ts if t in held] for k, ts in s.items()} for s in p] for p in batch.column("swaps").to_pylist()]
            columns = [batch.column("label"), pa.array(kept, batch.schema.field("terms").type), pa.array(pairs, batch.schema.field("swaps").type)]
            yield pa.RecordBatch.from_arrays(columns, ["label", "terms", "swaps"])

    found = sample.mapInArrow(in_lexicon, schema).collect()
    swaps = [(s.a, s.b) for r in found for s in r.swaps]
    return fit([(r.label, r.terms) for r in found], [s for s in swaps if s[0] or s[1]])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` of every document: the probability that its text is toxic.

    A null or empty text gets the score of a text without lexicon terms.
    Repeated rows each get their row; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(t.as_py()) for t in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), scores], ["id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, score double")


def toxicity_scores_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    docs, labels = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "labels"))
    found = score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out())))
    return found.select(
        F.col("id").alias("doc_id"),
        held_out("id").alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
