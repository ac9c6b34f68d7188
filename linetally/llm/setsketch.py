"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles. For each register, every shingle
draws an exponentially distributed number, and the register keeps the smallest
one, rounded to a step of an exponential scale and cut to its range. Registers
of a union are the larger ones of its parts, so a sketch can be built piece by
piece, and two documents agree in a register about as often as their sets overlap.

Registers are taken in bands. Documents that agree in a whole band are
compared by the likelihood of their overlap given in how many registers either
of them is larger; those that may be similar enough form candidate groups.
Inside these groups the full sets decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.common import broadcast_if_small, join_spread, saved, tiles, whole_cells
from linetally.llm.components import connected_components
from linetally.sources.tables import table_path

# Documents that share 85 % of their shingles miss each other in all bands once in four million times.
BANDS, BAND_REGISTERS = 32, 6
REGISTERS = BANDS * BAND_REGISTERS
BASE = 1.001  # ratio of two steps of the registers' scale
RATE = 20.0
MAX_STEP = 2**16 - 1
# Estimates this many standard errors below the threshold are still checked on the full sets.
MARGIN = 5.0
# Sketches, and shingles of full sets, that one part of a group holds.
PART_SKETCHES = 20_000
PART_SHINGLES = 500_000

_SHINGLES = 1024  # sketched at once
_RANDOM = np.random.default_rng(20_250_701)
_FACTORS = _RANDOM.integers(0, 2**63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def _places(shingle: int) -> np.ndarray:
    """An odd factor for each place of a word in a shingle."""
    return np.random.default_rng(shingle).integers(0, 2**63, shingle, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None, shingle: int) -> np.ndarray:
    """The distinct shingles of a UTF-8 text as sorted 64-bit hashes.

    A-Z are lower-cased and words are runs of anything but ASCII white space.
    A text with fewer words than a shingle is one shingle; without words it has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle, len(words))
    count = len(words) - width + 1
    mixed = np.full(count, width, np.uint64)
    for place, factor in enumerate(_places(shingle)[:width]):
        mixed += hashes[place : place + count] * factor
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set of hashes: 16-bit registers, all 0 for an empty set."""
    least = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), _SHINGLES):
        np.minimum(least, (shingles[at : at + _SHINGLES, None] * _FACTORS).min(axis=0), out=least)
    if not len(shingles):
        return np.zeros(REGISTERS, np.uint16)
    with np.errstate(divide="ignore"):
        smallest = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
        steps = np.floor(1 - np.log(smallest) / np.log(BASE))
    return np.clip(steps, 0, MAX_STEP).astype(np.uint16)


def may_overlap(larger: np.ndarray, smaller: np.ndarray, size: int, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the likeliest Jaccard similarity of two sets is at least ``similarity``.

    ``larger`` and ``smaller`` count the registers in which the first set, of
    ``size`` elements, has the larger or smaller value than the others. The
    likelihood has a single peak, which lies above ``similarity`` if it still rises there.
    """
    share = size / (size + sizes)
    rest = 1 - share
    possible = similarity <= np.minimum(share, rest) / np.maximum(share, rest)
    c, step = (BASE - 1) / BASE, np.log(BASE)
    # Chance that a register is larger (or smaller), and its slope, as the similarity grows.
    only, other = (np.maximum(x - y * similarity, 1e-9) for x, y in ((share, rest), (rest, share)))
    above, below = (-np.log1p(-c * x) / step for x in (only, other))
    above_slope, below_slope = (-y * c / (1 - c * x) / step for x, y in ((only, rest), (other, share)))
    equal = np.maximum(1 - above - below, 1e-9)
    slope = larger * above_slope / above + smaller * below_slope / below
    slope -= (REGISTERS - larger - smaller) * (above_slope + below_slope) / equal
    return possible & (slope >= 0)


def spanning_links(first: int, end: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that reach whatever any links reach among the rows ``first`` to ``end - 1``.

    ``near(row, others)`` tells which of some other rows a row is linked with.
    A row is compared only with those that nothing has reached yet, so a group
    of near copies takes few comparisons.
    """
    left, reached = np.arange(first, end), []
    while left.size:
        if not reached:
            reached.append(int(left[0]))
            left = left[1:]
            continue
        row = reached.pop()
        linked = near(row, left)
        for other in left[linked].tolist():
            yield row, other
            reached.append(other)
        left = left[~linked]


def _cell_links(cells: DataFrame, compare: Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]) -> DataFrame:
    """``a, b`` for the links inside each cell; ``cells`` has ``cell, node`` and what ``compare`` needs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_cells(batches):
            cell, nodes = (batch.column(i).to_numpy() for i in range(2))
            cuts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1], [True]))).tolist()
            near = compare(batch)
            found = [link for a, b in pairwise(cuts) if b - a > 1 for link in spanning_links(a, b, near)]
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def _by_sketch(similarity: float) -> Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]:
    def compare(batch: pa.RecordBatch) -> Callable[[int, np.ndarray], np.ndarray]:
        sizes = batch.column(2).to_numpy()
        sketches = np.frombuffer(b"".join(batch.column(3).to_pylist()), "<u2").reshape(-1, REGISTERS)

        def near(row: int, others: np.ndarray) -> np.ndarray:
            theirs = sketches[others]
            larger, smaller = (sketches[row] > theirs).sum(axis=1), (sketches[row] < theirs).sum(axis=1)
            return may_overlap(larger, smaller, sizes[row], sizes[others], similarity)

        return near

    return compare


def _by_set(percent: int) -> Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]:
    def compare(batch: pa.RecordBatch) -> Callable[[int, np.ndarray], np.ndarray]:
        sets = batch.column(2).to_pylist()
        sizes = np.array([len(s) // 8 for s in sets], np.int64)
        starts = np.concatenate(([0], np.cumsum(sizes)))
        distinct, numbers = np.unique(np.frombuffer(b"".join(sets), "<u8"), return_inverse=True)
        held = np.zeros(len(distinct), np.int64)

        def near(row: int, others: np.ndarray) -> np.ndarray:
            own = numbers[starts[row] : starts[row + 1]]
            held[own] = 1
            a, b = others[0], others[-1] + 1
            both = np.add.reduceat(held[numbers[starts[a] : starts[b]]], starts[a:b] - starts[a])[others - a]
            held[own] = 0
            return 100 * both >= percent * (sizes[row] + sizes[others] - both)

        return near

    return compare


def _described(docs: DataFrame, shingle: int) -> DataFrame:
    """``id, size, content, sketch`` of ``id, text`` rows; ``content`` stands for the whole set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.binary()):
                found = shingle_set(text.as_py(), shingle)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), registers(found).tobytes()))
            size, content, sketch = zip(*rows) if rows else ((), (), ())
            columns = [batch.column(0), pa.array(size, pa.int64()), pa.array(content, pa.binary()), pa.array(sketch, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "size", "content", "sketch"])

    return docs.mapInArrow(run, "id long, size long, content binary, sketch binary")


def _full_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """``group, node, shingles`` of ``group, node, content, text`` rows whose text has that content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), shingle).tobytes() for t in batch.column(3).cast(pa.binary())]
            same = pa.array([xxhash.xxh3_128_digest(s) == c.as_py() for s, c in zip(sets, batch.column(2))], pa.bool_())
            columns = [batch.column(0), batch.column(1), pa.array(sets, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["group", "node", "shingles"]).filter(same)

    return docs.mapInArrow(run, "group long, node long, shingles binary")


def near_duplicates(
    docs: DataFrame,
    shingle: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_sketches: int = PART_SKETCHES,
    part_shingles: int = PART_SHINGLES,
) -> DataFrame:
    """``id, size, component`` of every document.

    ``size`` is the number of distinct shingles. Documents are linked if at
    least ``percent`` of the shingles that either has are in both, and
    ``component`` is the smallest id reachable over links, the document itself included.

    Null and empty texts have no shingles and are linked with nothing.
    Repeated rows each get their row. Rows without an id are left out, other
    columns are ignored, and an empty table gives an empty result. Very long
    texts are sketched piece by piece.

    Documents with equal sets are compared once. Large groups are cut into
    parts, so no task holds a whole one.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")
    described = saved(_described(texts, shingle))
    nodes = saved(
        described.where("size > 0").groupBy("content")
        .agg(F.min("id").alias("node"), F.first("size").alias("size"), F.first("sketch").alias("sketch"))
    )

    # Nodes that agree in a band, with their sketches.
    width = 2 * BAND_REGISTERS
    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("sketch", b * width + 1, width)) for b in range(BANDS)])
    banded = nodes.select("node", F.explode(bands).alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    met = saved(banded.join(broadcast_if_small(shared), "band", "left_semi"))
    sketched = tiles(met, "band", "node", F.lit(1), part_sketches).select("cell", "node")
    sketched = sketched.join(nodes.select("node", "size", "sketch"), "node").select("cell", "node", "size", "sketch")
    lowest = percent / 100
    lowest -= MARGIN * (lowest * (1 - lowest) / REGISTERS) ** 0.5
    candidates = saved(connected_components(_cell_links(sketched, _by_sketch(lowest))))

    # The full sets of the candidates, group by group.
    members = candidates.unionByName(candidates.select(F.col("component").alias("node"), "component").distinct())
    wanted = broadcast_if_small(
        members.join(nodes, "node").select(F.col("node").alias("id"), F.col("component").alias("group"), "content")
    )
    sets = saved(_full_sets(texts.join(wanted, "id").select("group", F.col("id").alias("node"), "content", "text"), shingle))
    cells = tiles(sets, "group", "node", F.length("shingles") / 8, part_shingles).select("cell", "node", "shingles")
    reached = connected_components(_cell_links(cells, _by_set(percent)))

    components = nodes.join(reached, "node", "left").select("content", F.coalesce("component", "node").alias("component"))
    found = join_spread(described.select("id", "size", "content"), components, "content", "left")
    return found.select("id", "size", F.coalesce("component", "id").alias("component"))


def near_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the group of near copies they belong to, and which one of each group to keep.

    Linked documents share at least 85 % of their distinct three-word shingles.
    """
    found = near_duplicates(spark.read.parquet(table_path(folder, "documents")), shingle=3, percent=85)
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )
