"""Parts that are bought together: the closed sets of parts of the order lines.

A set of parts is closed if no larger set that contains it occurs in the same
orders. The closed sets tell the number of orders of every other set as well,
and there are far fewer of them: two equal orders of 40 parts share one closed
set, but 2**40 sets.

Parts that occur in exactly the same orders always stand together, so one of
them represents all during the search; equal orders are counted as one with a
weight. What remains is searched breadth first. Each round extends all closed
sets of the round before by one part, counts the parts of the orders that
still match, and keeps an extension only if its closure adds no part smaller
than the new one. So every closed set is found once, from one parent, and sets
below the wanted number of orders are never extended.

Counting needs memory for nearly every pair of parts of every order, so each
step gets as many tasks as its rows need: more orders make more tasks, not
larger ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources import read_table
from linetally.sources.tables import new_folder

MIN_ORDERS = 2

# Rows that one task joins or counts. A million counted pairs take about 150 MB.
TASK_ROWS = 1_000_000

# Reference SQL (DuckDB): whatever two orders share, and all intersections of that.
BOUGHT_TOGETHER_SQL = rf"""
WITH RECURSIVE lines AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL),
baskets AS (SELECT o, list(p) AS parts FROM lines GROUP BY o),
shared AS (SELECT DISTINCT parts FROM (SELECT list(a.p ORDER BY a.p) AS parts FROM lines a JOIN lines b ON a.p = b.p AND a.o < b.o
                                       GROUP BY a.o, b.o HAVING count(*) >= 2)),
sets AS (SELECT parts FROM shared
         UNION
         SELECT list_sort(list_intersect(s.parts, t.parts)) FROM sets s JOIN shared t ON len(list_intersect(s.parts, t.parts)) >= 2)
SELECT s.parts, count(*) AS orders
FROM sets s JOIN lines l ON l.p = s.parts[1] JOIN baskets b ON b.o = l.o AND list_has_all(b.parts, s.parts)
GROUP BY s.parts HAVING count(*) >= {MIN_ORDERS}
"""


def _alike(pairs: DataFrame, key: str, other: str, least: int = 1) -> DataFrame:
    """``key, size, first, alike``: keys with equal sets of ``other`` share their smallest key as ``first``.

    Sets are compared by their size and 128 bits of hashes, which are combined
    before the shuffle, so no set is gathered. ``alike`` is the number of such
    keys. Keys with fewer than ``least`` of ``other`` are left out.
    """
    marks = pairs.groupBy(key).agg(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64(other)).alias("mark"),
        F.bit_xor(F.xxhash64(other, F.lit("second"))).alias("mark2"),
    ).where(F.col("size") >= least)
    same = ["size", "mark", "mark2"]
    firsts = marks.groupBy(*same).agg(F.min(key).alias("first"), F.count("*").alias("alike"))
    return marks.join(firsts, same).select(key, "size", "first", "alike")


def bought_together(lines: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Closed sets of two or more parts that at least ``min_orders`` orders hold.

    ``lines`` has ``l_orderkey`` and ``l_partkey``; rows without one of them
    are left out and repeated rows change nothing. Returns ``parts``, in
    ascending order, and ``orders``. Tables between the rounds are stored
    below the session's checkpoint folder.
    """
    if min_orders < 1:
        raise ValueError("min_orders must be at least 1")
    spark = lines.sparkSession
    # The number of tasks changes from step to step; the caller's session keeps its settings.
    steps = spark.newSession()
    steps.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    steps.conf.set("spark.sql.files.maxPartitionBytes", "8m")

    def tasks(rows: int) -> int:
        return max(spark.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))

    def stored(df: DataFrame, rows: int, reader: SparkSession = steps) -> DataFrame:
        """``df``, written once to the folder that all executors share, by tasks for ``rows`` rows."""
        steps.conf.set("spark.sql.shuffle.partitions", str(tasks(rows)))
        path = new_folder(spark, "baskets")
        df.write.parquet(path)
        return reader.read.schema(df.schema).parquet(path)

    n = lines.count()
    pairs = lines.select(F.col("l_orderkey").alias("order"), F.col("l_partkey").cast("long").alias("part")).dropna()
    # Dealt out first: a task that reads a large piece of a file would else hold all its pairs.
    pairs = stored(pairs.repartition(tasks(n), "order", "part").distinct(), n)

    parts = stored(_alike(pairs, "part", "order", min_orders).select("part", F.col("first").alias("item")), n)
    items = stored(pairs.join(parts.where("part = item"), "part").select("order", "item"), n)
    baskets = _alike(items, "order", "item").where("order = first").select("order", "size", F.col("alike").alias("weight"))
    items = stored(items.join(baskets, "order"), n)  # order, item, size (items of the order), weight

    # The first sets are single items. A set's last item is the one it was
    # extended by, and `below` counts the smaller items of the set it came from.
    sets = stored(
        items.groupBy("item").agg(F.sum("weight").alias("orders"))
        .select(F.col("item").alias("set"), F.col("item").alias("last"), "orders", F.lit(0).alias("below")),
        n,
    )
    held = items.select(F.col("item").alias("set"), "order", "size")
    items = items.select("order", "item", "weight")
    found: list[DataFrame] = []
    while True:
        n_pairs = held.agg(F.sum("size")).first()[0] or 0
        # More pairs than lines are made where both sides are dealt out by order, never beside a broadcast table.
        together = held.join(items.hint("merge") if n_pairs > n else items, "order")
        if not found:  # two single items are counted once, from the smaller one
            together = together.where("item >= set")
        counts = stored(together.groupBy("set", "item").agg(F.sum("weight").alias("cnt")).where(F.col("cnt") >= min_orders), max(n, n_pairs))
        if not found:
            counts = counts.union(counts.where("item > set").select("item", "set", "cnt"))
        closures = counts.join(sets, "set").where("cnt = orders").groupBy("set", "last", "orders", "below").agg(
            F.sort_array(F.collect_list("item")).alias("items")
        )
        n_counts = counts.count()
        closed = stored(closures.where("size(filter(items, i -> i < last)) = below").drop("below"), n_counts)
        found.append(closed.select(F.lit(len(found)).alias("round"), "set", "orders", "items"))
        longer = stored(
            counts.join(closed, "set").where("item > last AND cnt < orders").select(
                "set", "item", F.col("cnt").alias("orders"), F.expr("size(filter(items, i -> i < item))").alias("below"),
                F.monotonically_increasing_id().alias("next"),
            ),
            n_counts,
        )
        if longer.isEmpty():
            break
        sets = longer.select(F.col("next").alias("set"), F.col("item").alias("last"), "orders", "below")
        held = stored(
            held.join(longer, "set", "left_semi").join(items, "order").join(longer.select("set", "item", "next"), ["set", "item"])
            .select(F.col("next").alias("set"), "order", "size"),
            max(n, n_pairs),
        )
    closed = reduce(DataFrame.unionByName, found)
    n_items = closed.agg(F.sum(F.size("items"))).first()[0] or 0
    return stored(
        closed.select("round", "set", "orders", F.explode("items").alias("item"))
        .join(parts, "item")
        .groupBy("round", "set", "orders").agg(F.sort_array(F.collect_list("part")).alias("parts"))
        .where(F.size("parts") >= 2)
        .select("parts", "orders"),
        n_items,
        reader=spark,
    )


def bought_together_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of parts that occur together in more than one order."""
    return bought_together(read_table(spark, folder, "lineitem"))
