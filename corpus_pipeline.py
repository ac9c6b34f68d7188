"""A corpus pipeline: from raw documents to packed training windows.

Each stage takes ``(spark, docs, folder)``, works on all documents that the
stage before it kept, and returns a DataFrame. All but the last return the
columns of the documents table. ``folder`` holds the other tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from linetally.llm import decontamination, language_id, line_dedup, packing, simhash
from linetally.llm.common import checkpoint_folder
from linetally.sources.tables import table_path


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or in none of the corpus's languages, and fill in missing languages."""
    return language_id.documents_with_language(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that stand on many sites from every document but the first."""
    return line_dedup.remove_boilerplate(docs).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.distinct_documents(docs, shingle=4, max_bits=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training windows, with their token ids."""
    return packing.packed_pieces(docs)


STAGES = [
    ("language_id", known_languages),
    ("line_dedup", without_boilerplate),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``.

    Each stage's result is written as Parquet below the session's checkpoint
    folder and read again as the next one's documents.
    """
    docs = spark.read.parquet(table_path(folder, "documents"))
    target = f"{checkpoint_folder(spark)}/pipeline-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
