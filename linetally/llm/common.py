"""Helpers shared by the operators of this package."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest table, in rows, that is sent whole to every task.
MAX_BROADCAST_ROWS = 500_000
# Keys whose rows are not moved in a join, the most frequent ones.
HOT_KEYS = 1000


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    It is the one named by ``spark.checkpoint.dir``. A local session without
    one gets a temporary folder; on a cluster that is an error, since
    executors could not read each other's files.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if context.master != "local" and not context.master.startswith("local["):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """``df``, computed once and stored in the session's checkpoint folder."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df``, stored and counted, with a broadcast hint if it has at most ``max_rows`` rows.

    A larger table keeps no hint and is joined with a shuffle.
    """
    stored = saved(df)
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_texts: int) -> DataFrame:
    """``label, text`` of at most ``max_texts`` documents that ``labels`` marks 0 or 1.

    The documents with the smallest hashes of their ids are taken. A document
    with several labels counts once, with the largest.
    """
    marked = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    )
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    # The limit bounds the broadcast side.
    return texts.join(F.broadcast(marked), "doc_id").select("label", "text")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, which come sorted by their first column, cut between its values.

    Rows with the same value are never divided over two batches.
    """
    parts: list[pa.RecordBatch] = []  # all with the value that the last batch ended with
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch.column(0).to_numpy()
        start = int(np.searchsorted(cells, cells[-1]))
        if start or (parts and parts[-1].column(0)[0].as_py() != cells[0]):
            yield pa.concat_batches([*parts, batch.slice(0, start)])
            parts = []
        parts.append(batch.slice(start))
    if parts:
        yield pa.concat_batches(parts)


def join_spread(rows: DataFrame, values: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``values``, which has one row for each ``key``, without hot tasks.

    ``values`` is stored, and sent to all rows if it is small. Otherwise the
    rows of the ``HOT_KEYS`` most frequent keys stay where they are and get
    their values sent, and only the other rows are shuffled by key. ``rows``
    is then read several times and should be stored.
    """
    values = saved(values)
    if values.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(values), key, how)
    top = saved(rows.groupBy(key).count().orderBy(F.desc("count"), key).limit(HOT_KEYS).select(key))
    hot = rows.join(F.broadcast(top), key, "left_semi")
    near = F.broadcast(values.join(F.broadcast(top), key, "left_semi"))
    rest = rows.join(F.broadcast(top), key, "left_anti")
    return hot.join(near, key, how).unionByName(rest.join(values, key, how))


def tiles(rows: DataFrame, group: str, item: str, weight: Column, limit: int) -> DataFrame:
    """``rows`` with a ``cell`` in front, so that any two rows of a group share a cell.

    A group whose rows weigh more than ``limit`` together is dealt by ``item``
    to parts of about that weight, and every pair of parts is a cell. So no
    cell grows with its group.
    """
    parts = (
        rows.groupBy(group).agg(F.ceil(F.sum(weight) / limit).cast("long").alias("parts")).where("parts > 1")
    )
    own = F.pmod(F.xxhash64(item), F.col("parts"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda t: F.xxhash64(group, F.least(own, t), F.greatest(own, t)),
    )
    cells = F.when(F.col("parts").isNull(), F.array(F.xxhash64(group))).otherwise(pairs)
    return rows.join(broadcast_if_small(parts), group, "left").select(F.explode(cells).alias("cell"), *rows.columns)
