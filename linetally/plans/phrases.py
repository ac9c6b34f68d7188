"""A stored index of the words of text files, phrase search in it, and collocations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions import words
from linetally.operators import count_by_key
from linetally.sources import new_folder, read_table

# Phrases that the report looks for.
PHRASES = ("Table of contents", "of the archive", "reuse allowed with credit to", "* * *")
# Bytes of a file whose lines are numbered together.
BLOCK_BYTES = 16 << 20
# Places of a phrase's rarest word that are sent to all tasks.
MAX_BROADCAST_ROWS = 500_000

# Thresholds of a collocation: occurrences, and log-likelihood ratio (one in a thousand by chance).
MIN_PAIRS = 5
MIN_SCORE = 10.83

# Reference SQL (DuckDB) for the reports below, over views named like the tables.
PHRASE_SEARCH_SQL = rf"""
WITH lines AS (SELECT DISTINCT path, line_offset, regexp_extract_all(value, '[^ \t\n\r\f]+') AS words FROM text_lines),
tokens AS (SELECT path, line_offset, unnest(words) AS word, CAST(unnest(range(1, len(words) + 1)) AS BIGINT) AS token_no FROM lines),
placed AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY line_offset, token_no) AS pos FROM tokens),
asked AS (SELECT phrase, regexp_extract_all(phrase, '[^ \t\n\r\f]+') AS words FROM (SELECT unnest({list(PHRASES)}) AS phrase)),
parts AS (SELECT phrase, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS i FROM asked),
found AS (SELECT phrase, path, pos - i AS first FROM parts JOIN placed USING (word) GROUP BY phrase, n, path, pos - i HAVING count(*) = n)
SELECT phrase, path, line_offset, token_no FROM found JOIN placed USING (path) WHERE pos = first
"""

COLLOCATIONS_SQL = rf"""
WITH lines AS (SELECT DISTINCT path, line_offset, regexp_extract_all(value, '[^ \t\n\r\f]+') AS w FROM text_lines),
pairs AS (SELECT unnest(w[:-2]) AS first_word, unnest(w[2:]) AS second_word FROM lines WHERE len(w) > 1),
counts AS (SELECT first_word, second_word, count(*) AS cnt FROM pairs GROUP BY ALL),
sums AS (SELECT *, CAST(sum(cnt) OVER () AS DOUBLE) AS n, CAST(sum(cnt) OVER (PARTITION BY first_word) AS DOUBLE) AS a,
                CAST(sum(cnt) OVER (PARTITION BY second_word) AS DOUBLE) AS b FROM counts),
cells AS (SELECT *, [cnt, a - cnt, b - cnt, n - a - b + cnt] AS o, [a * b / n, a * (n - b) / n, (n - a) * b / n, (n - a) * (n - b) / n] AS e FROM sums)
SELECT first_word, second_word, cnt,
       2 * list_sum([CASE WHEN x[1] > 0 THEN x[1] * ln(x[1] / x[2]) ELSE 0 END FOR x IN list_zip(o, e)]) AS score
FROM cells WHERE cnt >= {MIN_PAIRS} AND cnt > a * b / n AND score >= {MIN_SCORE}
"""


def index_words(lines: DataFrame, index: str) -> None:
    """Write the word index of text lines to the new folder ``index``.

    The index has a row for each word occurrence: ``word, path, pos,
    line_offset, token_no``, where ``pos`` numbers the words of a file from 0
    over its line ends. Lines delivered more than once count once. Rows are
    sorted by word, so that a search reads only the parts with its words.

    Words are numbered in blocks of a file, which are then added up, so a
    large file is spread over many tasks.
    """
    once = lines.select("path", "line_offset", words(F.col("value")).alias("words")).dropDuplicates(["path", "line_offset"])
    filled = once.where(F.size("words") > 0).withColumn("block", F.floor(F.col("line_offset") / BLOCK_BYTES))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        filled.groupBy("path", "block").agg(F.sum(F.size("words")).alias("n"))
        .select("path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    )
    within = Window.partitionBy("path", "block").orderBy("line_offset").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("base") + F.coalesce(F.sum(F.size("words")).over(within), F.lit(0))
    (
        filled.join(blocks, ["path", "block"])
        .withColumn("start", start)  # for whole lines, before they are taken apart
        .select("path", "line_offset", "start", F.posexplode("words").alias("at", "word"))
        .select("word", "path", (F.col("start") + F.col("at")).alias("pos"), "line_offset", (F.col("at") + 1).cast("long").alias("token_no"))
        .repartitionByRange("word", "path", "pos")
        .sortWithinPartitions("word", "path", "pos")
        .write.parquet(index)
    )


def find_phrases(spark: SparkSession, index: str, phrases: Sequence[str]) -> DataFrame:
    """``phrase, path, line_offset, token_no`` of every place where a phrase's words follow each other.

    Line ends, white space and lines without a word may lie between them;
    occurrences may overlap. ``token_no`` is the first word's place in its
    line. Only the index is read; a phrase without words is nowhere.

    The places of each phrase's rarest word are the candidates, and the
    postings of its other words are merged with these only.
    """
    postings = spark.read.parquet(index)
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string").select("phrase", words(F.col("phrase")).alias("words"))
    split = {r.phrase: r.words for r in asked.collect() if r.words}
    held = sorted({w for ws in split.values() for w in ws})
    known = postings.where(F.col("word").isin(held))
    counts = {r.word: r.cnt for r in count_by_key(known, "word").collect()}
    parts = [(p, w, i, len(ws), i == min(range(len(ws)), key=lambda k: counts.get(ws[k], 0))) for p, ws in split.items() for i, w in enumerate(ws)]
    # A few rows: one for each word asked for.
    parts = F.broadcast(spark.createDataFrame(parts, "phrase string, word string, i int, size int, rarest boolean"))
    places = known.join(parts, "word").withColumn("first", F.col("pos") - F.col("i"))
    anchors = places.where("rarest").select("phrase", "path", "first")
    if sum(min(counts.get(w, 0) for w in ws) for ws in split.values()) <= MAX_BROADCAST_ROWS:
        anchors = F.broadcast(anchors)
    return (
        places.join(anchors, ["phrase", "path", "first"], "left_semi")
        .groupBy("phrase", "path", "first")
        .agg(F.count("*").alias("found"), F.first("size").alias("size"), F.min(F.struct("i", "line_offset", "token_no")).alias("start"))
        .where("found = size")
        .select("phrase", "path", "start.line_offset", "start.token_no")
    )


def collocations(lines: DataFrame, min_cnt: int = MIN_PAIRS, min_score: float = MIN_SCORE) -> DataFrame:
    """``first_word, second_word, cnt, score``: neighbouring words that meet far more often than by chance.

    Pairs are two words next to each other in a line, in this order; a line
    delivered twice counts once. ``score`` is the log-likelihood ratio of the
    pair's count against those of its words.
    """
    once = lines.select("path", "line_offset", words(F.col("value")).alias("w")).dropDuplicates(["path", "line_offset"])
    pair = F.arrays_zip(F.slice("w", F.lit(1), F.size("w") - 1).alias("first_word"), F.slice("w", F.lit(2), F.size("w") - 1).alias("second_word"))
    pairs = count_by_key(once.where(F.size("w") > 1).select(F.inline(pair)), ["first_word", "second_word"])
    total = pairs.agg(F.sum("cnt").cast("double")).scalar()
    # Only pairs that can be listed are joined with their words' counts.
    found = (
        pairs.where(F.col("cnt") >= min_cnt)
        .join(pairs.groupBy("first_word").agg(F.sum("cnt").cast("double").alias("a")), "first_word")
        .join(pairs.groupBy("second_word").agg(F.sum("cnt").cast("double").alias("b")), "second_word")
        .withColumn("n", total)
    )
    cnt, a, b, n = (F.col(c) for c in ("cnt", "a", "b", "n"))
    cells = [(cnt, a * b), (a - cnt, a * (n - b)), (b - cnt, (n - a) * b), (n - a - b + cnt, (n - a) * (n - b))]
    score = 2 * sum((F.when(o > 0, o * F.ln(o * n / e)).otherwise(0.0) for o, e in cells), F.lit(0.0))
    return (
        found.select("first_word", "second_word", "cnt", score.alias("score"), (cnt > a * b / n).alias("more"))
        .where(F.col("more") & (F.col("score") >= min_score)).drop("more")
    )


# reports over a folder of tables -------------------------------------------------

def phrase_search_report(spark: SparkSession, folder: str, phrases: Sequence[str] = PHRASES) -> DataFrame:
    """Places of ``phrases`` in the text lines, found in an index that is stored first."""
    index = new_folder(spark, "word-index")
    index_words(read_table(spark, folder, "text_lines"), index)
    return find_phrases(spark, index, phrases)


def collocations_report(spark: SparkSession, folder: str) -> DataFrame:
    return collocations(read_table(spark, folder, "text_lines"))
