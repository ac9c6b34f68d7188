"""Grouping spelling variants: words that differ by one letter from a far more frequent one.

Two words one edit apart share most of their letter pairs. Every word's pairs
are ordered from rare to frequent, and its three rarest make its prefix. Two of
these that do not overlap are its pivots, chosen by dynamic programming for the
fewest words that hold them. One edit can spoil only one of two pivots, so of
two words one edit apart, the pivots of one meet the prefix of the other.

Where they meet, the edit lies before or after the pivot. That fixes the
pivot's place from the start or from the end of the word, and the letters on
the other side, which are part of the key by which pivots and prefixes are
joined. The words that meet are then compared by their edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.common import saved

MIN_LETTERS = 7
MIN_COUNT = 2
# A word's form occurs at least this many times as often.
MIN_RATIO = 10
RUN = "[A-Za-zÀ-ÿ]"


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, text_col: str = "text") -> DataFrame:
    """``word, n``: the words of all texts with at least so many letters and occurrences.

    Words are the longest runs of Latin letters up to ÿ; only A-Z are lower-cased.
    Each task counts the words of a batch before they are shuffled.
    """
    letters = re.compile(f"{RUN}{{{min_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0).cast(pa.binary()):
                # On bytes, only A-Z are lower-cased.
                found.update(letters.findall((text.as_py() or b"").lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counts = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def pivots(prefix: list[int], costs: list[int]) -> tuple[int, int]:
    """The two places of ``prefix`` at least two letters apart with the lowest cost together.

    ``costs`` belong to the places, which are sorted. The best place up to each
    one is kept on the way, so each place is looked at once.
    """
    best, chosen = None, (prefix[0], prefix[-1])
    ended, cheapest = 0, None  # the cheapest place that ended before the current one
    for place, cost in zip(prefix, costs):
        while prefix[ended] <= place - 2:
            if cheapest is None or costs[ended] < cheapest[0]:
                cheapest = costs[ended], prefix[ended]
            ended += 1
        if cheapest and (best is None or cheapest[0] + cost < best):
            best, chosen = cheapest[0] + cost, (cheapest[1], place)
    return chosen


def keys_behind(word: str, at: int, min_letters: int) -> Iterator[str]:
    """What a word shares with any word one edit away, if the edit lies behind the letter pair at ``at``.

    A key names the length of the shorter word, ``min_letters`` at least, and
    the letters that are the same in both. If there are more letters behind the
    pair than before it, they are cut in half: one half has the edit, and the
    other is the same too.
    """
    for shorter in range(max(len(word) - 1, min_letters), len(word) + 1):
        after = shorter - at - 2  # letters behind the pair, in the shorter word
        if after >= 0:
            half = after // 2 if after >= at else 0
            yield f"{shorter} {word[: at + 2 + half]}>"
            if half:
                yield f"{shorter} {word[: at + 2]}>{word[len(word) - after + half :]}"


def keys_before(word: str, at: int, min_letters: int) -> Iterator[str]:
    """The same as :func:`keys_behind` for an edit before the letter pair."""
    for shorter in range(max(len(word) - 1, min_letters), len(word) + 1):
        before = shorter - len(word) + at  # letters before the pair, in the shorter word
        if before >= 0:
            half = before // 2 if before >= len(word) - at - 2 else 0
            yield f"{shorter} <{word[at - before + half if half else at :]}"
            if half:
                yield f"{shorter} {word[:half]}<{word[at:]}"


def near_words(words: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word, n, other, other_n``: every two words that differ by one letter, in both orders.

    ``words`` has distinct ``word`` values of ``min_letters`` (4 or more) Latin
    letters at least, and their counts ``n``. One letter was inserted, deleted or replaced.
    """
    if min_letters < 4:
        raise ValueError("words need at least four letters")
    # At most the square of the number of letters: a few thousand rows.
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    held = words.select(F.explode(F.array_distinct(pairs)).alias("pair")).groupBy("pair").count().collect()
    cost = {r.pair: r["count"] for r in held}
    order = {pair: rank for rank, pair in enumerate(sorted(cost, key=lambda pair: (cost[pair], pair)))}

    def keys(as_pivots: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row, found, last = [], [], []
                for i, word in enumerate(batch.column(0).to_pylist()):
                    ranks = [order[word[k : k + 2]] for k in range(len(word) - 1)]
                    third = sorted(ranks)[2]
                    before = behind = [k for k, rank in enumerate(ranks) if rank <= third]
                    if as_pivots:
                        # Every edit lies behind the first pivot or before the second.
                        first, second = pivots(before, [cost[word[k : k + 2]] for k in before])
                        behind, before = [first], [second]
                    own = [key for at in behind for key in keys_behind(word, at, min_letters)]
                    own += [key for at in before for key in keys_before(word, at, min_letters)]
                    found += [xxhash.xxh64_intdigest(key) - 2**63 for key in own]
                    row += [i] * len(own)
                    last += [third] * len(own)
                columns = [pa.array(found, pa.int64()), pa.array(last, pa.int32()), *[c.take(pa.array(row, pa.int32())) for c in batch.columns]]
                yield pa.RecordBatch.from_arrays(columns, ["key", "last", "word", "n"])

        return words.select("word", "n").mapInArrow(run, "key long, last int, word string, n long")

    prefixes = keys(False).toDF("key", "other_last", "other", "other_n")
    # The word whose prefix reaches further into the order meets the other one's pivots.
    met = keys(True).join(prefixes, "key").where("last <= other_last AND word <> other")
    # Distances above the limit of 1 come as -1.
    near = met.where(F.levenshtein("word", "other", 1) == 1)

    def row(*columns: str) -> Column:
        return F.struct(*[F.col(c).alias(name) for c, name in zip(columns, ("word", "n", "other", "other_n"))])

    both = F.array(row("word", "n", "other", "other_n"), row("other", "other_n", "word", "n"))
    return near.select(F.inline(both)).distinct()


def group_variants(
    docs: DataFrame,
    min_letters: int = MIN_LETTERS,
    min_count: int = MIN_COUNT,
    min_ratio: int = MIN_RATIO,
    text_col: str = "text",
) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: every word of the texts and the word it is a variant of.

    ``n_near`` counts the words one letter away. ``form`` is the most frequent
    of them, the first in code-point order if there are several, provided that
    it occurs at least ``min_ratio`` times as often as the word; ``form_n`` is
    its count. ``root`` is where the forms lead in the end, the word itself if it has none.

    Null and empty texts have no words, repeated rows count again, and other columns are ignored.
    """
    words = saved(count_words(docs, min_letters, min_count, text_col))
    best = near_words(words, min_letters).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    )
    frequent = -F.col("best.less") >= min_ratio * F.col("n")
    found = saved(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("best.other")).alias("form"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        )
    )
    # Counts grow along the forms, so the ways to the roots are short; each round doubles the steps taken.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
