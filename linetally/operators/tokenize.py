"""Splitting text into words, one row per word occurrence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions import words
from linetally.operators.malformed import carried


def tokenize(
    df: DataFrame, col: str = "value", keep: Sequence[str] = (), with_position: bool = False
) -> DataFrame:
    """One row per word of ``col``, as ``word`` (plus ``keep`` columns).

    A word is a maximal run of characters other than space, tab, line feed,
    carriage return and form feed, kept verbatim. Empty lines and NULLs give no
    row. With ``with_position`` a 1-based ``token_no`` gives the word's place
    in its line. The split and explode run inside whole-stage code generation.
    """
    kept = carried(df, keep)
    if with_position:
        return df.select(*kept, F.posexplode(words(F.col(col))).alias("_pos", "word")).select(
            *kept, (F.col("_pos") + F.lit(1)).cast("long").alias("token_no"), "word"
        )
    return df.select(*kept, F.explode(words(F.col(col))).alias("word"))
