"""Total orders over a DataFrame and 1-based positions in that order.

``orderBy`` range-partitions the rows (bounds come from a sample) and sorts
each partition, so the order holds at any parallelism and no single task sees
every row.

:func:`with_position` numbers rows in a total order without a window over one
partition. The rows are range-partitioned into a fixed number of partitions
and sorted; ``monotonically_increasing_id`` then encodes each row's partition
and index inside it. Counting rows per partition gives one small row per
partition, a running sum over those rows gives each partition's first
position, and a broadcast join adds it back. The broadcast table has exactly
one row per partition, so its size is bounded by the partition count chosen
here. The exchange is requested with an explicit partition count, which
adaptive execution leaves alone, and both uses share the one shuffle, so the
partition numbers agree; a lost map output is recomputed with the same range
bounds. (If a session turns exchange reuse off, the partitioned rows are
checkpointed once instead.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column

# monotonically_increasing_id keeps the partition index above bit 33.
_ROW_BITS = 33


def sort_by_key(df: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Rows ordered by the given keys, ascending; strings in UTF-8 byte order."""
    return df.orderBy(*keys)


def sort_by_count(df: DataFrame, key: str = "key", cnt: str = "cnt") -> DataFrame:
    """Rows ordered by count ascending, ties by key; every row is kept."""
    return df.orderBy(F.col(cnt).asc(), F.col(key).asc())


def directed(by: Sequence[str], ascending: bool | Sequence[bool] = True) -> list[Column]:
    """Sort expressions for ``by``, each ascending or descending."""
    flags = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    if len(flags) != len(by):
        raise ValueError("give one ascending flag per field")
    return [F.col(name).asc() if up else F.col(name).desc() for name, up in zip(by, flags)]


def sort_by_record(
    df: DataFrame, by: Sequence[str] = ("max_temp", "min_temp", "year"), ascending: bool | Sequence[bool] = True
) -> DataFrame:
    """Rows ordered by several fields of a record; every row is kept."""
    return df.orderBy(*directed(by, ascending))


def line_place(lines: DataFrame) -> list[str]:
    """The columns of ``lines`` that tell equal lines apart: file and offset, if present."""
    return [c for c in ("path", "line_offset") if c in lines.columns]


def with_position(
    df: DataFrame,
    order: Sequence[ColumnLike],
    tiebreak: Sequence[ColumnLike] = (),
    name: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order``.

    Rows come out in position order: partition by partition, each sorted.

    ``tiebreak`` columns and then all other columns end the sort key. They
    spread rows with equal keys over several range partitions, and they keep
    every column in use wherever the partitioned rows are read: a column that
    only one of the two uses needed would be dropped from the other, which
    would then sample range bounds of its own. Rows that are equal in all
    columns are interchangeable and may fall into one partition; give a
    ``tiebreak`` such as path and offset to rows that have one.
    ``num_partitions`` defaults to the session's shuffle partition count.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = df.columns
    key = [*order, *tiebreak, *(F.col(f"`{c}`") for c in columns)]
    ranged = df.repartitionByRange(parts, *key)
    if spark.conf.get("spark.sql.exchange.reuse", "true").lower() == "false":
        # Without exchange reuse each use would sample its own range bounds;
        # save the partitioned rows once so both uses see the same partitions.
        ranged = ranged.checkpoint(eager=True)
    # Counting needs only each row's partition, not the sorted order. There is
    # one row per partition, so a window without PARTITION BY is fine here.
    sizes = ranged.groupBy(F.spark_partition_id().alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_start"))
    ordered = ranged.sortWithinPartitions(*key).select("*", F.monotonically_increasing_id().alias("_rid"))
    rid = ordered["_rid"]
    numbered = ordered.join(F.broadcast(starts), F.shiftright(rid, _ROW_BITS) == starts["_part"])
    position = (F.col("_start") + rid.bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + F.lit(1)).cast("long")
    # The broadcast join keeps each partition's sorted order, so rows already
    # come out in position order; no second sort is needed.
    return numbered.select(*columns, position.alias(name))
