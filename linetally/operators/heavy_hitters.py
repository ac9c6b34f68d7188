"""Frequent items with a deterministic error bound (Misra-Gries summaries).

Each task keeps a Misra-Gries summary of at most ``k`` counters over the items
of its partition. A summary under-counts every item by at most ``n / (k + 1)``
where ``n`` is the number of items the task saw, and never over-counts. The
summaries are then summed per item with an ordinary ``groupBy`` (a hash
shuffle with a partial aggregate), so the summed estimate of an item lies
between ``cnt - N / (k + 1)`` and ``cnt``, where ``N`` is the total number of
items. With ``k + 1 >= 1 / error`` the estimate is within ``error * N`` of the
exact count, and reporting every item whose estimate reaches
``(support - error) * N`` reports each item with ``cnt >= support * N`` and
none with ``cnt < (support - error) * N``. These bounds always hold; nothing
is sampled.

The per-task summary is the only Python step, and it stays in Arrow's C++
kernels: each Arrow batch is counted with ``value_counts`` and folded into the
summary with the mergeable-summary rule (add counters, subtract the (k+1)-th
largest value, keep the positive ones); no Python object is made per item.
Each task emits at most ``k`` rows and its number of items, so the shuffle
carries at most ``k + 1`` rows per task whatever the input size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("est", T.LongType()),
    ]
)


def counters_for(error: float) -> int:
    """Smallest counter budget ``k`` with ``1 / (k + 1) <= error``."""
    if not 0 < error < 1:
        raise ValueError("error must be between 0 and 1")
    return max(1, math.ceil(1.0 / error) - 1)


def _summaries(k: int):
    # Everything the tasks run is defined in here, so the function is shipped
    # by value and executors need only pyarrow, not this package.
    def fold(items: pa.Array, counts: pa.Array) -> tuple[pa.Array, pa.Array]:
        table = pa.table({"item": items, "est": counts}).group_by("item").aggregate([("est", "sum")])
        items, counts = table["item"].combine_chunks(), table["est_sum"].combine_chunks()
        if len(counts) <= k:
            return items, counts
        top = pc.select_k_unstable(pa.table({"c": counts}), k + 1, [("c", "descending")])
        cut = pc.min(pc.take(counts, top)).as_py()
        reduced = pc.subtract(counts, cut)
        keep = pc.greater(reduced, 0)
        return pc.filter(items, keep), pc.filter(reduced, keep)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = pa.array([], pa.string())
        counts = pa.array([], pa.int64())
        seen = 0
        for batch in batches:
            column = pc.drop_null(batch.column(0)).cast(pa.string())
            if len(column) == 0:
                continue
            seen += len(column)
            batch_counts = pc.value_counts(column)
            items, counts = fold(
                pa.concat_arrays([items, batch_counts.field("values")]),
                pa.concat_arrays([counts, batch_counts.field("counts")]),
            )
        yield pa.RecordBatch.from_arrays([items, counts], names=["item", "est"])
        # The number of items seen goes along as the count of the null item.
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.string()), pa.array([seen])], names=["item", "est"])

    return summarise


def frequent_items(
    df: DataFrame, col: str, support: float, error: float, name: str = "est_cnt"
) -> DataFrame:
    """Items of ``col`` whose count may reach ``support`` of all items, with estimates.

    Returns ``col`` and ``name``: every item with a count of at least
    ``support * N`` and no item below ``(support - error) * N``; each estimate
    is within ``error * N`` below the exact count. NULL items are not counted.
    """
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    k = counters_for(error)
    summaries = df.select(col).mapInArrow(_summaries(k), _SUMMARY_SCHEMA)
    # The few rows of each task are stored, so the input is read once.
    partial = summaries.checkpoint() if df.sparkSession.sparkContext.getCheckpointDir() else summaries.cache()
    totals = partial.groupBy("item").agg(F.sum("est").alias("est"))
    n_items = partial.where(F.col("item").isNull()).select(F.sum("est")).scalar()
    threshold = (F.lit(support) - F.lit(error)) * n_items
    return totals.where((F.col("est") >= threshold) & (F.col("est") > 0) & F.col("item").isNotNull()).select(
        F.col("item").alias(col), F.col("est").cast("long").alias(name)
    )
