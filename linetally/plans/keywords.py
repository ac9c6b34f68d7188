"""The words that characterize each text file against the whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.operators import count_by_key, tokenize
from linetally.sources import read_table

KEYWORDS = 10

# Reference SQL (DuckDB) for the report below, over views named like the tables.
FILE_KEYWORDS_SQL = r"""
WITH words AS (
  SELECT path, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word
  FROM (SELECT DISTINCT ON (path, line_offset) path, value FROM text_lines)),
tf AS (SELECT path, word, count(*) AS tf FROM words GROUP BY path, word),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
scored AS (SELECT path, word, tf, df, round(tf * ln((SELECT count(DISTINCT path) FROM tf) / df), 6) AS score
           FROM tf JOIN df USING (word))
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS INTEGER) AS rank, word, tf, df, score
FROM scored QUALIFY rank <= 10
"""


def file_keywords(lines: DataFrame, keywords: int = KEYWORDS) -> DataFrame:
    """``path, rank, word, tf, df, score``: each file's words with the highest scores.

    The score of a word is its number of occurrences in the file, ``tf``,
    times the logarithm of the number of files over the number ``df`` of files
    that hold it, rounded to 6 decimals; equal scores are ranked by word. A
    line delivered twice counts once.

    The text is read and shuffled once, for all three counts.
    """
    once = lines.dropDuplicates(["path", "line_offset"])
    words = tokenize(once, "value", keep=("path",))
    tf = count_by_key(words, ["path", "word"], "tf")
    df = count_by_key(tf, "word", "df")
    files = words.select("path").distinct().agg(F.count("*"))
    score = F.round(F.col("tf") * F.ln(files.scalar() / F.col("df")), 6)
    best = Window.partitionBy("path").orderBy(F.desc("score"), "word")
    return (
        tf.join(df, "word")
        .select("path", "word", "tf", "df", score.alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= keywords)
        .select("path", "rank", "word", "tf", "df", "score")
    )


def file_keywords_report(spark: SparkSession, folder: str) -> DataFrame:
    return file_keywords(read_table(spark, folder, "text_lines"))
