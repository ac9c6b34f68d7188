"""Near-duplicate documents by SimHash, compared at the anchors of a covering code.

A document's 64-bit fingerprint is the bitwise majority of its shingles'
hashes. Two documents are linked when their fingerprints differ in at most
``max_bits`` bits, and a component is everything reachable over links.

Links are found without comparing all pairs. The fingerprint is cut into two
blocks of 23 bits and one of 18, and the allowed differences are shared out
over the blocks, so that two linked fingerprints agree well enough in at least
one of them. The anchors of a 23-bit block are the 4,096 words of the perfect
Golay code: every block value lies within three bits (the covering radius) of
exactly one anchor, its home. A fingerprint is sent to its home and to every
anchor within the covering radius plus the block's share of the threshold, so
it meets each fingerprint it may be linked with at that one's home. In the
18-bit block every value is its own anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.common import broadcast_if_small, join_spread, saved, whole_cells
from linetally.llm.components import connected_components
from linetally.sources.tables import table_path

HASH_SEED = 42
GOLAY = 0b101011100011  # generator polynomial of the (23, 12) Golay code
BLOCKS = ((0, 23), (23, 23), (46, 18))  # first bit and width
MAX_BITS = 7
# An anchor with more fingerprints than this is compared in several tasks.
TILE_ROWS = 50_000
# Shingle hashes whose bits are counted at once.
_COUNT_ROWS = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The 64-bit fingerprint of a UTF-8 text; 0 for a text without words.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    a text with fewer words than a shingle is one shingle. A bit is 1 if it is
    set in over half of the shingles' XXH64 hashes, repeats included.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _COUNT_ROWS):
        part = hashes[at : at + _COUNT_ROWS].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, fingerprint`` of every document; the fingerprint is a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            values = np.array([fingerprint(t.as_py(), shingle) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    columns = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return columns.where("id IS NOT NULL").mapInArrow(run, "id long, fingerprint long")


def _remainder(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials by the code's generator: 0 for anchors."""
    rest = values.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GOLAY << (bit - 11))
    return rest


def _masks(width: int, bits: int) -> np.ndarray:
    """Every pattern of up to ``bits`` ones in ``width`` bits."""
    return np.array([sum(1 << b for b in c) for n in range(bits + 1) for c in combinations(range(width), n)], np.int64)


def _nearest_anchor(values: np.ndarray) -> np.ndarray:
    """Number (0 to 4095) of the one anchor within three bits of each 23-bit value."""
    errors = _masks(23, 3)
    by_remainder = np.zeros(2048, np.int64)
    by_remainder[_remainder(errors)] = errors
    return (values ^ by_remainder[_remainder(values)]) >> 11


def _shares(max_bits: int) -> list[int]:
    """Differences allowed in each block: more in all three add up to over ``max_bits``."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    over = max(0, max_bits - 2)
    return [(over + 1) // 2, over // 2, 0]


def anchors(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, anchor and whether it is the home, for every anchor of each fingerprint."""
    rows, keys, homes = [], [], []
    for block, ((first, width), share) in enumerate(zip(BLOCKS, _shares(max_bits))):
        values = ((prints.view(np.uint64) >> np.uint64(first)) & np.uint64((1 << width) - 1)).astype(np.int64)
        if width == 23:
            reached = _nearest_anchor((values[:, None] ^ _masks(width, share)[None, :]).ravel()).reshape(len(values), -1)
        else:
            reached = values[:, None]
        home = reached[:, 0].copy()
        reached = np.sort(reached, axis=1)
        first_seen = np.ones(reached.shape, bool)
        first_seen[:, 1:] = reached[:, 1:] != reached[:, :-1]
        row, column = np.nonzero(first_seen)
        anchor = reached[row, column]
        rows.append(row)
        keys.append(anchor | (block << 32))
        homes.append(anchor == home[row])
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(homes)


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of each pair; a label is its group's first row."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(la, lb)[apart], np.minimum(la, lb)[apart])
        while not np.array_equal(shorter := labels[labels], labels):
            labels = shorter


def linked_rows(keys: np.ndarray, homes: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each row, the first row it is linked with inside its anchor, directly or not.

    Rows come sorted by anchor, those at home first. Each home row is compared
    with all later rows of its anchor; the links are folded into groups as they
    are found, so memory follows the rows and not the pairs.
    """
    n = len(keys)
    labels = np.arange(n)
    last = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
    end = last[np.searchsorted(last, np.arange(n))] + 1
    prints = prints.view(np.uint64)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    waiting, step = 0, 1
    row = np.flatnonzero(homes)
    row = row[row + 1 < end[row]]
    while row.size:
        near = row[np.bitwise_count(prints[row] ^ prints[row + step]) <= max_bits]
        if near.size:
            found.append((near, near + step))
            waiting += near.size
        step += 1
        row = row[row + step < end[row]]
        if waiting > 4 * n or (waiting and not row.size):
            labels = _merge(labels, *(np.concatenate(x) for x in zip(*found)))
            found, waiting = [], 0
    return labels


def _anchor_rows(prints: DataFrame, max_bits: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).to_numpy()
            rows, keys, homes = anchors(values, max_bits)
            columns = [keys, homes, batch.column(0).to_numpy()[rows], values[rows]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "home", "node", "fingerprint"])

    return prints.mapInArrow(run, "anchor long, home boolean, node long, fingerprint long")


def _links(rows: DataFrame, max_bits: int) -> DataFrame:
    def compare(table: pa.RecordBatch) -> pa.RecordBatch:
        cell = table.column("cell").to_numpy()
        nodes = table.column("node").to_numpy()
        labels = linked_rows(cell, table.column("home").to_numpy(zero_copy_only=False), table.column("fingerprint").to_numpy(), max_bits)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[labels[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(compare, whole_cells(batches))

    return rows.select("cell", "home", "node", "fingerprint").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    shingle: int = 5,
    max_bits: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """``id, fingerprint, component`` of every document.

    ``component`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the document itself included.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows each get their row. Rows without an id are left out. Other
    columns are ignored, and an empty table gives an empty result.

    Documents with equal fingerprints are compared once. An anchor with more
    than ``tile_rows`` fingerprints is cut into parts whose pairs are compared
    in separate tasks, so a large group of near copies does not end up in one.
    """
    prints = saved(fingerprints(docs, shingle, id_col, text_col))
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("node")).select("node", "fingerprint"))
    rows = _anchor_rows(nodes, max_bits)
    parts = (
        rows.groupBy("anchor").count().where(F.col("count") > tile_rows)
        .select("anchor", F.ceil(F.col("count") / tile_rows).cast("long").alias("parts"))
    )
    mine = F.pmod(F.xxhash64("node"), F.col("parts"))
    tiles = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    # Home rows stand in one row of the grid of tiles, all rows in one column.
    as_home = F.transform(tiles, lambda t: F.struct((mine * F.col("parts") + t).alias("tile"), F.lit(True).alias("home")))
    as_other = F.transform(tiles, lambda t: F.struct((t * F.col("parts") + mine).alias("tile"), F.lit(False).alias("home")))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("tile"), F.col("home").alias("home")))
    places = (
        F.when(F.col("parts").isNull(), whole)
        .when(F.col("home"), F.concat(as_home, as_other))
        .otherwise(as_other)
    )
    cells = (
        rows.join(parts, "anchor", "left")
        .select("anchor", "node", "fingerprint", F.inline(places))
        .select(F.xxhash64("anchor", "tile").alias("cell"), "home", "node", "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell", F.desc("home"))
    )
    reached = connected_components(_links(cells, max_bits))
    groups = nodes.join(reached, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    return join_spread(prints, groups, "fingerprint").select("id", "fingerprint", "component")


def distinct_documents(docs: DataFrame, shingle: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that have the smallest id of their component, with all their columns.

    Documents without an id belong to no component and stay, and so do all
    repeated rows of a document that stays.
    """
    found = near_duplicates(docs, shingle, max_bits, id_col, text_col)
    copies = broadcast_if_small(found.where("id != component").select(F.col("id").alias(id_col)).distinct())
    return docs.join(copies, id_col, "left_anti")


def simhash_groups_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their fingerprint in hex and the near-duplicate group they belong to.

    Shingles have four words; fingerprints are linked at four or fewer differing bits.
    """
    docs = spark.read.parquet(table_path(folder, "documents"))
    found = near_duplicates(docs, shingle=4, max_bits=4)
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
