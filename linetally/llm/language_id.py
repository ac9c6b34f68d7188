"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A run of three letters is
the product of their vectors, rotated by the letter's place in the run, and a
text is the sum of its runs. A language's profile is the same sum over its
training texts, each text weighing the same. A text gets the language whose
profile has the largest cosine with its own vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.common import held_out
from linetally.sources.tables import table_path

DIMENSIONS = 1024
SEED = 20_240_601
UNKNOWN = "und"
# Cosines below this are too weak to name a language.
MIN_SCORE = 0.05

_SPACE = 32
_BITS = 21  # of a code point
_TEXTS = 256  # texts turned into vectors at once
_RUNS = 4096  # letter runs turned into vectors at once


@dataclass(frozen=True)
class Profiles:
    """Language names and, row by row, their profile vectors of length one."""

    names: tuple[str, ...]
    vectors: np.ndarray


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@cache
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng((SEED, code)).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def letter_runs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of three letters of a text and their counts.

    Anything between letters, and the ends of the text, count as one space.
    A text without letters has no runs.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.concatenate(([_SPACE], np.where(letter, codes, _SPACE), [_SPACE])).astype(np.int64)
    codes = codes[np.append(True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE))]
    return np.unique((codes[:-2] << 2 * _BITS) | (codes[1:-1] << _BITS) | codes[2:], return_counts=True)


def run_vectors(runs: np.ndarray) -> np.ndarray:
    """One vector for each letter run."""
    mask = (1 << _BITS) - 1
    out = np.ones((len(runs), DIMENSIONS), np.int8)
    for place in range(3):
        codes, index = np.unique((runs >> (_BITS * place)) & mask, return_inverse=True)
        out *= np.roll(np.stack([_letter_vector(c) for c in codes.tolist()]), place, axis=1)[index]
    return out


def _sums(groups: np.ndarray, runs: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` groups, the weighted sum of its runs' vectors."""
    total = np.zeros((n, DIMENSIONS), np.float32)
    known, index = np.unique(runs, return_inverse=True)
    order = np.argsort(index, kind="stable")
    groups, weights, index = groups[order], weights[order], index[order]
    for first in range(0, len(known), _RUNS):
        a, b = np.searchsorted(index, (first, first + _RUNS))
        part = known[first : first + _RUNS]
        counts = np.bincount(groups[a:b] * len(part) + index[a:b] - first, weights[a:b], n * len(part))
        total += counts.reshape(n, -1).astype(np.float32) @ run_vectors(part).astype(np.float32)
    return total


def _parts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, int]]:
    """Letter runs of a few texts at a time: first text, text numbers, runs, counts, texts."""
    for first in range(0, len(texts), _TEXTS):
        found = [letter_runs(t.as_py()) for t in texts.slice(first, _TEXTS)]
        numbers = np.repeat(np.arange(len(found)), [len(r) for r, _ in found])
        yield first, numbers, np.concatenate([r for r, _ in found]), np.concatenate([c for _, c in found]), len(found)


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """Profiles of the languages named in ``lang_col``, learned from all of ``docs``.

    Rows with a null text or language, or without a letter, teach nothing.
    Every task sums up its own texts; the sums are added by language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for first, numbers, runs, counts, n in _parts(batch.column(0)):
                share = counts / np.bincount(numbers, counts, n)[numbers]
                names, group = np.unique(langs[first : first + n].astype(str), return_inverse=True)
                for name, vector in zip(names.tolist(), _sums(group[numbers], runs, share, len(names))):
                    total[name] = total.get(name, 0) + vector.astype(np.float64)
        vectors = pa.array([v.tolist() for v in total.values()], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), vectors], ["lang", "vector"])

    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    sums = (
        rows.mapInArrow(run, "lang string, vector array<double>")
        .select("lang", F.posexplode("vector").alias("at", "value"))
        .groupBy("lang", "at").agg(F.sum("value").alias("value"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value")))["value"].alias("vector"))
    )
    found = sorted((r.lang, r.vector) for r in sums.collect() if any(r.vector))
    vectors = np.array([v for _, v in found], np.float64).reshape(len(found), DIMENSIONS)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return Profiles(tuple(name for name, _ in found), vectors.astype(np.float32))


def _nearest(texts: pa.Array, profiles: Profiles) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the number of the profile with the largest cosine, and the cosine.

    The number is -1 for a text without letters.
    """
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    for first, numbers, runs, counts, n in _parts(texts) if profiles.names else ():
        vectors = _sums(numbers, runs, counts, n)
        length = np.linalg.norm(vectors, axis=1)
        cosines = vectors @ profiles.vectors.T / np.where(length, length, 1)[:, None]
        best[first : first + n] = np.where(length, cosines.argmax(axis=1), -1)
        score[first : first + n] = np.where(length, cosines.max(axis=1), 0).clip(0, 1)
    return best, score


def identify_language(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, lang, score`` of every document.

    ``score`` is the cosine with the language's profile, 0 at least. A text
    that is null or has no letter is ``und`` with score 0, and so is every
    text if there are no profiles. Equal cosines go to the first name in
    alphabetical order. Repeated rows each get their row; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = _nearest(batch.column(1), profiles)
            langs = pa.array([profiles.names[i] if i >= 0 else UNKNOWN for i in best.tolist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), langs, pa.array(score)], ["id", "lang", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, lang string, score double")


def documents_with_language(
    docs: DataFrame, min_score: float = MIN_SCORE, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The documents whose text is in one of the languages of the ``lang_col`` column.

    Documents without a letter, and those that resemble none of the languages
    (a cosine under ``min_score``), are left out. A missing language is filled
    in with the one found; a given one is kept. If no document names a language
    there is nothing to compare with and all documents stay.

    Only the texts are sent to Python, and only a verdict comes back.
    """
    profiles = learn_profiles(docs.where(~held_out()), text_col, lang_col)
    if not profiles.names:
        return docs

    def language(texts: pa.Array) -> pa.Array:
        best, score = _nearest(texts, profiles)
        return pa.array([profiles.names[i] if i >= 0 and s >= min_score else None for i, s in zip(best.tolist(), score)], pa.string())

    # Not to be evaluated once for the filter and again for the column.
    found = F.arrow_udf(language, "string").asNondeterministic()(F.col(text_col).cast("string"))
    judged = docs.select(F.struct("*").alias("row"), found.alias("found")).where("found IS NOT NULL")
    return judged.select(
        *[F.coalesce(F.col("row")[c], "found").alias(c) if c == lang_col else F.col("row")[c].alias(c) for c in docs.columns]
    )


def document_languages_report(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    found = identify_language(docs, learn_profiles(docs.where(~held_out())))
    return found.select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), F.col("lang").alias("lang_pred"), "score"
    )
