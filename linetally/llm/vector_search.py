"""Nearest neighbours by inner product, with a vantage-point tree per shard.

A vantage-point tree splits its vectors by their distance from one of them,
again and again. The triangle inequality then tells how near anything on the
far side can be at best, and the far side is skipped if that is not near
enough. In many dimensions this bound is seldom reached, so it is multiplied
by ``slack``: 1 gives an exact search, more skips more.

Distances need a metric, which inner products are not. Every vector gets one
more coordinate that makes all lengths equal to the longest one's, and queries
get a 0 there; the nearest vector is then the one with the largest inner product.
This coordinate must not outweigh the others, so each tree gets vectors of
similar length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linetally.llm.common import saved
from linetally.sources.tables import table_path

SLACK = 1.5
LEAF_ROWS = 128
# Vectors in a tree, queries searched by one task, and queries searched at once.
SHARD_ROWS = 16_384
TASK_QUERIES = 100_000
BLOCK_QUERIES = 1024


class VantagePointTree:
    """A tree over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray):
        squares = (vectors**2).sum(axis=1)
        self.vectors, self.square = vectors, squares.max()
        self.extra = np.sqrt(self.square - squares)
        self.root = self._node(np.arange(len(vectors)))

    def _node(self, rows: np.ndarray):
        """A leaf's rows, or a vantage point, the radius around it, and what is inside and outside."""
        if len(rows) <= LEAF_ROWS:
            return rows
        point = rows[len(rows) // 2]
        near = self.vectors[rows] @ self.vectors[point] + self.extra[rows] * self.extra[point]
        distance = np.sqrt(np.maximum(2 * self.square - 2 * near, 0))
        radius = np.median(distance)
        inside = distance <= radius
        if inside.all():
            inside = distance < radius
            if not inside.any():
                return rows  # all equally far: no ball divides them
        return point, radius, self._node(rows[inside]), self._node(rows[~inside])

    def search(self, queries: np.ndarray, k: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
        """Inner products and rows of the ``k`` nearest found for each query, in no order.

        Of equally near ones, the first rows are taken. Missing ones have row -1.
        """
        found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
        lengths = (queries**2).sum(axis=1) + self.square
        self._visit(self.root, queries, lengths, np.arange(len(queries)), *found, slack)
        return found

    def _visit(self, node, queries, lengths, at, scores, rows, slack) -> None:
        if not at.size:
            return
        if isinstance(node, np.ndarray):
            new = queries[at] @ self.vectors[node].T
            better = new.max(axis=1) >= scores[at].min(axis=1)
            at, new = at[better], new[better]
            own = np.concatenate([scores[at], new], axis=1)
            names = np.concatenate([rows[at], np.broadcast_to(node, new.shape)], axis=1)
            best = np.lexsort((names, -own), axis=1)[:, : scores.shape[1]]
            scores[at] = np.take_along_axis(own, best, axis=1)
            rows[at] = np.take_along_axis(names, best, axis=1)
            return
        point, radius, inside, outside = node
        distance = np.sqrt(np.maximum(lengths[at] - 2 * (queries[at] @ self.vectors[point]), 0))
        within = distance <= radius
        self._visit(inside, queries, lengths, at[within], scores, rows, slack)
        self._visit(outside, queries, lengths, at[~within], scores, rows, slack)
        # The distance to the worst neighbour so far; a small margin absorbs rounding.
        reach = np.sqrt(np.maximum(lengths[at] - 2 * scores[at].min(axis=1), 0)) + 1e-6
        open_side = np.abs(distance - radius) * slack <= reach
        self._visit(outside, queries, lengths, at[within & open_side], scores, rows, slack)
        self._visit(inside, queries, lengths, at[~within & open_side], scores, rows, slack)


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    slack: float = SLACK,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    task_queries: int = TASK_QUERIES,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``is_query`` holds.

    ``is_query`` is a condition on the column ``id``. Returns ``query, rank,
    id, score``, rank 1 being the nearest and equal scores going to the
    smaller id; a query is not its own neighbour. Scores are computed in double
    precision from the given vectors.

    Vectors that are null, empty or all zero, or that hold a null or a
    non-finite number, take no part, and neither do rows without an id.
    Vectors are compared with those of the same length only. Repeated rows
    count once. Other columns are ignored.

    Equal vectors are searched as one, of which the ``k + 1`` smallest ids can
    matter. Vectors are dealt to trees of at most about ``shard_rows``, in each
    of which the longest is at most twice as long as the shortest. Each tree
    meets the queries in groups of about ``task_queries``, one group in a task.
    """
    rows = (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & _usable("vector"))
        .select("id", F.transform("vector", lambda x: x + F.lit(0.0)).alias("vector"))  # -0.0 becomes 0.0
        .distinct()
    )
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    points = saved(
        rows.withColumn("copy", smallest).where(F.col("copy") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    # Vectors of length 1 are in the middle of their class.
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    bits = F.least(F.coalesce(F.log2(square), F.lit(-2000.0)), F.lit(2000.0))  # squares may round to 0 or overflow
    kind = [F.size("vector").alias("size"), F.round(bits / 2).cast("int").alias("length")]
    # A row for every tree: one for each class of lengths and for each ``shard_rows`` vectors.
    trees = saved(
        points.groupBy(*kind).agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
        .select("size", "length", "shards", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"))
    )
    queries = rows.where(is_query)
    groups = -(-queries.count() // task_queries) or 1

    none = F.lit(None).cast("long")
    sides = (
        points.select("ids", "vector", *kind)
        .join(F.broadcast(trees.where("shard = 0").drop("shard")), ["size", "length"])
        .select(
            "size", "length", F.pmod(F.xxhash64("ids"), "shards").cast("int").alias("shard"),
            F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), none.alias("query"), "ids", "vector",
        )
        .unionByName(
            queries.withColumn("size", F.size("vector")).join(F.broadcast(trees), "size")
            .select(
                "size", "length", "shard", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"),
                F.col("id").alias("query"), F.array().cast("array<long>").alias("ids"), "vector",
            )
        )
        .select(F.xxhash64("size", "length", "shard", "group").alias("cell"), "query", "ids", "vector")
        .repartition(max(1, trees.count() * groups), "cell")
        .sortWithinPartitions("cell", F.col("query").asc_nulls_first(), "ids")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A cell's vectors come before its queries.
        cell, tree, ids, parts = None, None, [], []
        for batch in batches:
            cells = batch.column(0).to_numpy()
            asks = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((cells[1:] != cells[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(cells)]):
                if a == b:
                    continue
                if cells[a] != cell:
                    cell, tree, ids, parts = cells[a], None, [], []
                part = batch.slice(a, b - a)
                matrix = part.column(3).flatten().to_numpy().reshape(b - a, -1)
                if not asks[a]:
                    parts.append(matrix)
                    ids.extend(part.column(2).to_pylist())
                elif parts:
                    tree = tree or VantagePointTree(np.concatenate(parts))
                    for at in range(0, b - a, BLOCK_QUERIES):
                        yield answers(tree, ids, part.column(1).slice(at, BLOCK_QUERIES), matrix[at : at + BLOCK_QUERIES])

    def answers(tree: VantagePointTree, ids: list[list[int]], names: pa.Array, block: np.ndarray) -> pa.RecordBatch:
        # One more than k, since a query may find itself.
        _, found = tree.search(block, k + 1, slack)
        query, place = np.nonzero(found >= 0)
        row = found[query, place]
        scores = np.einsum("ij,ij->i", block[query], tree.vectors[row])
        columns = [names.take(pa.array(query)), pa.array([ids[r] for r in row.tolist()], pa.list_(pa.int64())), pa.array(scores)]
        return pa.RecordBatch.from_arrays(columns, ["query", "ids", "score"])

    found = sides.mapInArrow(run, "query long, ids array<long>, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (
        found.select("query", F.explode("ids").alias("id"), "score").where("id != query")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query", "rank", "id", "score")
    )


def similar_embeddings_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    found = nearest_neighbours(spark.read.parquet(table_path(folder, "embeddings")), F.col("id") % 20 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
