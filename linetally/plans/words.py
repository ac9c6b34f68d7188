"""Word jobs: tokenizing, word counts, word frequencies and frequent words.

A word is a maximal run of characters other than space, tab, line feed,
carriage return and form feed. Words are verbatim: case, punctuation and
Unicode form all matter. Strings sort in UTF-8 byte order.

Plan shape of a word count: scan, split and explode in one code-generated
stage, a partial count per task, a hash exchange on the word, the final count,
then a range exchange and a sort for the word order. Hot words cost one row
per task in the shuffle thanks to the partial count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linetally.operators import count_by_key, frequent_items, sort_by_key, tokenize, with_position
from linetally.plans.io import read_inputs
from linetally.sources import read_table, write_key_values

# Reference SQL (DuckDB) for the reports below, over views named like the tables.
WORDS_OF_TEXT_LINES_SQL = r"""
SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines
"""

WORD_COUNT_SQL = rf"""
SELECT word, count(*) AS cnt FROM ({WORDS_OF_TEXT_LINES_SQL}) GROUP BY word ORDER BY word
"""

WORDS_BY_FREQUENCY_SQL = rf"""
SELECT row_number() OVER (ORDER BY cnt, word) AS pos, word, cnt
FROM ({WORD_COUNT_SQL}) ORDER BY pos
"""

WORD_COUNT_PER_FILE_SQL = r"""
SELECT path, word, count(*) AS cnt
FROM (SELECT path, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY path, word ORDER BY path, word
"""

WORD_COUNT_DOCUMENTS_SQL = r"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
GROUP BY word ORDER BY word
"""

WORD_COUNT_ALL_CORPORA_SQL = r"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(v, '[^ \t\n\r\f]+')) AS word
      FROM (SELECT value AS v FROM text_lines UNION ALL SELECT text AS v FROM documents))
GROUP BY word ORDER BY word
"""

TOKENIZE_TEXT_SQL = r"""
SELECT path, line_offset, CAST(t.token_no AS BIGINT) AS token_no, t.word AS word
FROM text_lines,
     LATERAL (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word,
                     generate_subscripts(regexp_extract_all(value, '[^ \t\n\r\f]+'), 1) AS token_no) t
"""

# Support and error of the frequent-words report.
FREQUENT_WORDS_SUPPORT = 0.001
FREQUENT_WORDS_ERROR = 0.0001


def tokenize_text(lines: DataFrame) -> DataFrame:
    """One row per word occurrence: ``path, line_offset, token_no, word``."""
    return tokenize(lines, "value", keep=("path", "line_offset"), with_position=True)


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """``word, cnt`` over every row of ``lines``, in word order."""
    return sort_by_key(count_by_key(tokenize(lines, col), "word"), "word")


def word_count_per_file(lines: DataFrame) -> DataFrame:
    """``path, word, cnt``: word counts per file, ordered by path then word."""
    counts = count_by_key(tokenize(lines, "value", keep=("path",)), ["path", "word"])
    return sort_by_key(counts, "path", "word")


def words_by_frequency(lines: DataFrame, col: str = "value") -> DataFrame:
    """``pos, word, cnt``: word counts from least to most frequent, ties by word."""
    counts = count_by_key(tokenize(lines, col), "word")
    return with_position(counts, ["cnt", "word"]).select("pos", "word", "cnt")


def word_count_all_corpora(frames: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Word count over several text columns of different sources read as one bag.

    ``frames`` holds ``(DataFrame, text column)`` pairs; each source is
    tokenized on its own and the words are combined with UNION ALL before the
    count, so there is still one partial and one final aggregate.
    """
    words = None
    for df, col in frames:
        part = tokenize(df, col)
        words = part if words is None else words.unionByName(part)
    if words is None:
        raise ValueError("at least one input is required")
    return sort_by_key(count_by_key(words, "word"), "word")


def frequent_words(
    lines: DataFrame,
    col: str = "value",
    support: float = FREQUENT_WORDS_SUPPORT,
    error: float = FREQUENT_WORDS_ERROR,
) -> DataFrame:
    """``word, est_cnt`` for the frequent words, with a deterministic error bound.

    Every word with at least ``support`` of all word occurrences is reported,
    no word below ``support - error`` is, and each estimate is at most
    ``error`` of all occurrences below the exact count. Memory per task is
    bounded by ``1 / error`` counters, however many distinct words exist.
    """
    return frequent_items(tokenize(lines, col), "word", support, error).orderBy("word")


# reports over a folder of tables -------------------------------------------------

def tokenize_text_report(spark: SparkSession, folder: str) -> DataFrame:
    return tokenize_text(read_table(spark, folder, "text_lines"))


def word_count_report(spark: SparkSession, folder: str) -> DataFrame:
    return word_count(read_table(spark, folder, "text_lines"))


def word_count_per_file_report(spark: SparkSession, folder: str) -> DataFrame:
    return word_count_per_file(read_table(spark, folder, "text_lines"))


def words_by_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    return words_by_frequency(read_table(spark, folder, "text_lines"))


def word_count_documents_report(spark: SparkSession, folder: str) -> DataFrame:
    return word_count(read_table(spark, folder, "documents"), col="text")


def word_count_all_corpora_report(spark: SparkSession, folder: str) -> DataFrame:
    return word_count_all_corpora(
        [(read_table(spark, folder, "text_lines"), "value"), (read_table(spark, folder, "documents"), "text")]
    )


def frequent_words_report(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_words(read_table(spark, folder, "text_lines"))


# file-to-file runners ------------------------------------------------------------

def run_word_count(
    spark: SparkSession, inputs: str | Sequence[str], output: str, input_format: str = "text"
) -> None:
    """Write ``word<TAB>count`` lines in word order to the new folder ``output``."""
    write_key_values(word_count(read_inputs(spark, inputs, input_format)), "word", "cnt", output)


def run_words_by_frequency(
    spark: SparkSession, inputs: str | Sequence[str], output: str, input_format: str = "text"
) -> None:
    """Write ``word<TAB>count`` lines from least to most frequent to ``output``."""
    ranked = words_by_frequency(read_inputs(spark, inputs, input_format))
    write_key_values(ranked, "word", "cnt", output)


def run_word_count_documents(spark: SparkSession, documents: str, output: str, col: str = "text") -> None:
    """Write ``word<TAB>count`` lines of a Parquet document table's text column."""
    write_key_values(word_count(spark.read.parquet(documents), col=col), "word", "cnt", output)


def run_word_count_all_corpora(
    spark: SparkSession,
    text_inputs: str | Sequence[str],
    documents: str,
    output: str,
    input_format: str = "text",
    col: str = "text",
) -> None:
    """Write word counts over text files and a document table read as one bag."""
    frames = [(read_inputs(spark, text_inputs, input_format), "value"), (spark.read.parquet(documents), col)]
    write_key_values(word_count_all_corpora(frames), "word", "cnt", output)
