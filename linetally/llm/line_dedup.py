"""Removing boilerplate lines that stand on many sites.

A line's spread is the number of distinct sites it stands on. HyperLogLog
sketches, one per line hash, count it: every task sketches its own lines and
the sketches are merged, so a line that a third of all documents share costs
one small sketch per task. Lines whose estimate is close to the threshold are
counted exactly before anything is removed.

Each of them stays in one document, so that nothing vanishes from the corpus
that was said only in shared lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.common import broadcast_if_small, join_spread, saved
from linetally.sources.tables import table_path

# A line on at least this many sites is boilerplate.
MIN_SITES = 5
# log2 of the sketch size: a standard error of 1.6 %.
SKETCH_BITS = 12
# Estimates within this factor of the threshold are counted exactly.
NEAR = 0.1


def _key(line: Column) -> Column:
    """Hash of a line without the white space around it."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r\f\u000b ")))


def spread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line`` hashes that stand on at least ``min_sites`` distinct sites.

    ``lines`` has the columns ``line`` and ``site``, both long and not null.
    """
    sketches = lines.groupBy("line").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"))
    sites = F.hll_sketch_estimate("sketch")
    estimates = broadcast_if_small(
        sketches.select("line", sites.alias("sites")).where(F.col("sites") >= F.lit(min_sites * (1 - NEAR)) - 1)
    )
    sure = F.col("sites") > F.lit(min_sites * (1 + NEAR)) + 1
    exact = (
        lines.join(estimates.where(~sure), "line", "left_semi")
        .distinct().groupBy("line").count()
        .where(F.col("count") >= min_sites)
    )
    return estimates.where(sure).select("line").unionByName(exact.select("line"))


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """Documents without the lines that stand on ``min_sites`` or more sites.

    Returns every row and column of ``docs``, with ``text_col`` rewritten and
    ``removed_lines`` and ``removed_chars`` (long) added in place of columns of
    these names. The other lines keep their order and text.

    Lines are compared without the white space around them; blank lines are
    never boilerplate. The document with the smallest id that holds such a line
    keeps it. A text made only of such lines stays as it is: copies of whole
    pages are a matter for document deduplication. Documents without a site
    count as one site together. Null and empty texts, and documents without an
    id, are returned unchanged. Rows that share an id are treated as one
    document's parts: a line is removed from, or kept in, each of them. Texts
    of any length are treated alike.
    """
    keys = F.transform(F.split(text_col, "\n"), _key)
    lines = saved(
        docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
        .select(
            F.col(id_col).alias("doc"),
            F.xxhash64(F.coalesce(F.col(site_col).cast("string"), F.lit(""))).alias("site"),
            F.explode(F.filter(F.array_distinct(keys), lambda line: line != _key(F.lit("")))).alias("line"),
        )
    )
    shared = broadcast_if_small(spread_lines(lines.select("line", "site"), min_sites))
    first = lines.join(shared, "line", "left_semi").groupBy("line").agg(F.min("doc").alias("keeper"))
    found = (
        join_spread(lines.select("doc", "line"), first, "line", "left")
        .groupBy("doc")
        .agg(
            F.collect_set(F.when(F.col("keeper") != F.col("doc"), F.col("line"))).alias("lines"),
            F.every(F.col("keeper").isNotNull()).alias("whole"),
        )
        .where(~F.col("whole") & (F.size("lines") > 0)).drop("whole")
    )

    rows = docs.select(F.col(id_col).alias("doc"), F.struct("*").alias("row"))
    text = F.col("row")[text_col]
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("lines", _key(line)))
    # Nothing is split and joined again unless the document has boilerplate.
    shorter = F.when(F.col("lines").isNotNull(), F.array_join(kept, "\n"))
    cleaned = rows.join(found, "doc", "left").select("row", text.alias("before"), shorter.alias("after"))
    gone = F.length("before") - F.length("after")
    changed = F.col("after").isNotNull() & (_key(F.translate("after", "\n", "")) != _key(F.lit("")))
    count = F.size(F.split("before", "\n")) - F.when(F.col("after") == "", 0).otherwise(F.size(F.split("after", "\n")))
    columns = [
        F.when(changed, F.col("after")).otherwise(F.col("before")).alias(c) if c == text_col else F.col("row")[c].alias(c)
        for c in docs.columns
        if c not in ("removed_lines", "removed_chars")
    ]
    return cleaned.select(
        *columns,
        F.when(changed, count).otherwise(0).cast("long").alias("removed_lines"),
        F.when(changed, gone).otherwise(0).cast("long").alias("removed_chars"),
    )


def documents_without_boilerplate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its cleaned text and what was removed from it."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return remove_boilerplate(docs).select("doc_id", "text", "removed_lines", "removed_chars")
