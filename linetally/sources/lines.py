"""Line inputs: line tables, raw text files, and landing raw files as a line table.

A line table has one row per line of a landed file:

* ``path``: the file the line came from,
* ``line_offset``: byte offset of the line's first byte in that file,
* ``value``: the line without its line end,
* ``landed_at``: when the file landed, the same for all lines of a file.

Several inputs are always read as one bag (UNION ALL): giving the same input
twice reads its lines twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def _as_list(paths: str | Sequence[str]) -> list[str]:
    items = [paths] if isinstance(paths, str) else list(paths)
    if not items:
        raise ValueError("at least one input is required")
    return items


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of frames with the same columns, matched by name."""
    return reduce(lambda left, right: left.unionByName(right), frames)


def _rounds(paths: list[str]) -> list[list[str]]:
    """Split paths into groups without repeats: a path given n times is in n groups.

    One scan reads a whole group, and the scans are combined with UNION ALL,
    so the plan has as many scans as the most repeated path, not one per path.
    """
    rounds: list[list[str]] = []
    seen: dict[str, int] = {}
    for path in paths:
        n = seen.get(path, 0)
        seen[path] = n + 1
        if n == len(rounds):
            rounds.append([])
        rounds[n].append(path)
    return rounds


def read_line_tables(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read one or more stored line tables (Parquet) as one bag of lines.

    A path given twice contributes its rows twice. The tables are read with
    the line table schema, so planning reads no file footers.
    """
    reader = spark.read.schema(LINE_SCHEMA)
    return union_all([reader.parquet(*group) for group in _rounds(_as_list(paths))])


def read_text_files(
    spark: SparkSession, paths: str | Sequence[str], valid_utf8: bool = True
) -> DataFrame:
    """Read raw text files, one row per line, with the file each line came from.

    A path may be a file, a directory or a glob; files whose names start with
    ``_`` or ``.`` are skipped and compressed files are decoded by extension.
    Lines may end in LF, CR LF or CR. With ``valid_utf8`` invalid UTF-8 bytes
    become U+FFFD, as a Java text decoder does. Returns ``path, value``.
    """
    frames = []
    for group in _rounds(_as_list(paths)):
        text = spark.read.text(group)
        value = F.make_valid_utf8("value") if valid_utf8 else F.col("value")
        frames.append(text.select(F.col("_metadata.file_path").alias("path"), value.alias("value")))
    return union_all(frames)


# Largest number of file splits, first splits not counted, whose start offsets
# are broadcast to the tasks; beyond it the offsets are joined with a shuffle.
MAX_BROADCAST_SPLITS = 2_000_000


# Names of files that the reader uncompresses.
COMPRESSED = r"\.(gz|bz2|lz4|snappy|deflate|zst)\z"


def _running_bytes_in_split():
    # Defined inside a function so that it is shipped by value: executors need
    # numpy and pyarrow only.
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    def running(batches):
        last_key, carry = None, 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                yield batch.append_column("_in_split", pa.array([], pa.int64()))
                continue
            files, splits = batch.column("_file"), batch.column("_split")
            sizes = batch.column("_bytes").to_numpy(zero_copy_only=False).astype(np.int64)
            change = np.ones(n, dtype=bool)
            if n > 1:
                moved = pc.or_(
                    pc.not_equal(files.slice(1), files.slice(0, n - 1)),
                    pc.not_equal(splits.slice(1), splits.slice(0, n - 1)),
                )
                change[1:] = moved.to_numpy(zero_copy_only=False)
            before = np.cumsum(sizes) - sizes
            segment = np.cumsum(change) - 1
            local = before - before[np.flatnonzero(change)][segment]
            if last_key == (files[0].as_py(), splits[0].as_py()):
                local[segment == 0] += carry
            last_key = (files[n - 1].as_py(), splits[n - 1].as_py())
            carry = int(local[-1] + sizes[-1])
            yield batch.append_column("_in_split", pa.array(local, pa.int64()))

    return running


def land_raw_lines(
    spark: SparkSession,
    root: str,
    landed_at: object | None = None,
) -> DataFrame:
    """Turn a folder of raw text files into a line table.

    Returns ``path`` (relative to ``root``), ``line_offset``, ``value`` and
    ``landed_at`` (default: the file's modification time). Lines may end in
    LF, CR LF or CR, and offsets are true byte offsets in the file; invalid
    UTF-8 bytes become U+FFFD. A byte-order mark is not part of the first
    line, which still starts at 0. In a compressed file, offsets are those in
    the uncompressed text without a byte-order mark.

    Files are read in splits as usual:

    * inside each task, a running byte count over the rows of each split, in
      the order the reader produced them, gives the offset of a line from its
      split's first line (Arrow kernels and numpy on whole batches);
    * a small aggregate, one row per split, with a running sum over the splits
      of each file gives each split's first offset. A file's first split starts
      at 0 and needs no row, so small files add nothing to this table;
    * that table is saved (checkpoint when the session has a checkpoint
      folder), counted, and broadcast when it has at most
      ``MAX_BROADCAST_SPLITS`` rows, so no line is shuffled; a larger one is
      joined with a shuffle.
    """
    base = root.rstrip("/")
    # The reader splits at LF only, so no byte but the mark's goes uncounted.
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(base)
    raw = text.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        (F.octet_length("value") + F.lit(1)).cast("long").alias("_bytes"),
        F.col("value"),
    )

    by_file = Window.partitionBy("_file")
    earlier = by_file.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    # The last line end may be missing, so a file that has two or three bytes more
    # than its lines starts with a byte-order mark, which the reader leaves out.
    uncounted = F.col("_size") - F.sum("_split_bytes").over(by_file)
    mark = F.when(~F.col("_file").rlike(COMPRESSED) & uncounted.isin(2, 3), 3).otherwise(0)
    split_starts = (
        raw.groupBy("_file", "_split", "_size").agg(F.sum("_bytes").alias("_split_bytes"))
        .select(
            "_file",
            "_split",
            mark.alias("_mark"),
            F.coalesce(F.sum("_split_bytes").over(earlier), F.lit(0)).alias("_split_offset"),
        )
        .where("_split_offset > 0 OR _mark > 0")
    )
    if spark.sparkContext.getCheckpointDir():
        split_starts = split_starts.checkpoint(eager=True)
    else:
        split_starts = split_starts.cache()
    small = split_starts.count() <= MAX_BROADCAST_SPLITS

    schema = T.StructType([*raw.schema.fields, T.StructField("_in_split", T.LongType())])
    local = raw.mapInArrow(_running_bytes_in_split(), schema)
    joined = local.join(F.broadcast(split_starts) if small else split_starts, ["_file", "_split"], "left")
    start = F.coalesce("_split_offset", F.lit(0)) + F.col("_in_split")
    start = F.when(start > 0, start + F.coalesce("_mark", F.lit(0))).otherwise(0)
    # What the reader took for one line may hold several that end in CR.
    parts = F.split(F.regexp_replace("value", r"\r\z", ""), "\r")
    several = joined.select("_file", "_mtime", start.alias("_start"), F.col("_mark"), parts.alias("_parts"))
    lines = several.select("*", F.posexplode("_parts").alias("_part", "value")).withColumn(
        "_before",
        F.when(F.col("_part") == 0, 0).otherwise(
            F.octet_length(F.array_join(F.slice("_parts", F.lit(1), F.col("_part")), "\r")) + 1
            + F.when(F.col("_start") == 0, F.coalesce("_mark", F.lit(0))).otherwise(0)
        ),
    )

    # File paths come as URIs: drop scheme and authority, take the part below
    # the root, and undo the percent-encoding ('+' is literal in a path).
    prefix = _root_path(spark, base).rstrip("/") + "/"
    file_path = F.regexp_replace("_file", r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    below_root = F.substring(file_path, len(prefix) + 1, 1 << 30)
    encoded = F.when(file_path.startswith(prefix), below_root).otherwise(file_path)
    relative = F.url_decode(F.regexp_replace(encoded, r"\+", "%2B"))
    stamp = F.col("_mtime") if landed_at is None else F.lit(landed_at).cast("timestamp")
    return lines.select(
        relative.alias("path"),
        (F.col("_start") + F.col("_before")).cast("long").alias("line_offset"),
        F.make_valid_utf8("value").alias("value"),
        stamp.alias("landed_at"),
    )


def _root_path(spark: SparkSession, path: str) -> str:
    """The absolute, percent-encoded path part of ``path`` on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toUri().getRawPath()
