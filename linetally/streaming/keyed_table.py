"""A keyed result table kept as a base snapshot plus update files, with commit files.

Layout of a table folder::

    <table>/base-<version>-<attempt>/   full rows as of a version (Parquet)
    <table>/v=<version>-<attempt>/      the keyed rows of one update (Parquet)
    <table>/_commits/<version>.json     {"version", "writer", "mark", "base", "updates", "keys", "rules"}
    <table>/_commits/_newest            number of the newest version, or of one shortly before it

An update writes only its own aggregated rows, so its cost follows the size
of the batch, not of the table. Readers combine the base and the updates
listed in the newest commit by key with the table's rules (``sum``, ``max``
or ``min`` per column). Every ``compact_every`` updates, the update folds the
base and the updates into a new base, so reads stay cheap.

Every folder is written once, under a name of its own for each attempt, and
published afterwards by writing the commit file under a temporary name and
renaming it, which is atomic on HDFS and local file systems. Nothing is
overwritten or deleted: a failed attempt leaves an unpublished folder behind,
and a repeated attempt at a version that is already committed keeps the first
commit. Readers use the newest commit only, so they never see a half-written
update, and the ``mark`` (how far the input has been read) is stored in the
same atomic step as the data it describes.

A table has one writer: a stream, known by the query id in its checkpoint, or
the incremental job. Version numbers and marks mean something to their own
writer only, so an update by another one is refused with an error.

Older folders are kept; they can be removed by whoever operates the table.
File system calls go through Hadoop's ``FileSystem`` API, so any file system
Spark can write to works.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources.lines import union_all

COMMITS = "_commits"
NEWEST = "_newest"

# Updates folded into a new base snapshot once this many have piled up.
COMPACT_EVERY = 8

_AGGREGATES = {"sum": F.sum, "max": F.max, "min": F.min}


@dataclass(frozen=True)
class Rules:
    """How rows of one key combine: the key columns and one rule per value column."""

    keys: tuple[str, ...]
    values: dict[str, str] = field(default_factory=dict)

    def combine(self, rows: DataFrame) -> DataFrame:
        """One row per key; decomposable, so Spark pre-aggregates before the shuffle."""
        aggs = [_AGGREGATES[rule](name).alias(name) for name, rule in self.values.items()]
        combined = rows.groupBy(*self.keys).agg(*aggs)
        return combined.select(
            *self.keys,
            *[F.col(n).cast(rows.schema[n].dataType).alias(n) for n in self.values],
        )


def sum_rules(keys: Sequence[str], col: str = "cnt") -> Rules:
    """Counts of a key add up."""
    return Rules(tuple(keys), {col: "sum"})


def extremes_rules(keys: Sequence[str], max_col: str = "max_temp", min_col: str = "min_temp") -> Rules:
    """A key keeps the greater maximum and the lesser minimum."""
    return Rules(tuple(keys), {max_col: "max", min_col: "min"})


@dataclass(frozen=True)
class Commit:
    version: int
    writer: str
    mark: int | None
    base: str
    updates: tuple[str, ...]
    rules: Rules


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _new_name(kind: str, version: int) -> str:
    return f"{kind}{version:012d}-{uuid.uuid4().hex[:12]}"


def _commit_files(spark: SparkSession, table: str) -> dict[int, object]:
    """Committed versions of ``table`` and their commit files, by name only."""
    fs, folder = _fs(spark, f"{table.rstrip('/')}/{COMMITS}")
    if not fs.exists(folder):
        return {}
    found = {}
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        stem = name[: -len(".json")]
        if name.endswith(".json") and stem.isdigit():
            found[int(stem)] = status.getPath()
    return found


def _read_commit_file(spark: SparkSession, table: str, path) -> Commit:
    fs, _ = _fs(spark, table)
    jvm = spark.sparkContext._jvm
    stream = fs.open(path)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        record = json.loads(reader.readLine())
    finally:
        stream.close()
    rules = Rules(tuple(record["keys"]), dict(record["rules"]))
    return Commit(int(record["version"]), record["writer"], record.get("mark"), record["base"], tuple(record["updates"]), rules)


def commits(spark: SparkSession, table: str) -> list[Commit]:
    """Every committed version of ``table``, oldest first."""
    files = _commit_files(spark, table)
    return [_read_commit_file(spark, table, files[v]) for v in sorted(files)]


def _commit_path(spark: SparkSession, table: str, name: str):
    fs, path = _fs(spark, f"{table.rstrip('/')}/{COMMITS}/{name}")
    return fs, path


def read_version(spark: SparkSession, table: str, version: int) -> Commit | None:
    """The commit of one version, or None if there is none."""
    fs, path = _commit_path(spark, table, f"{version:012d}.json")
    return _read_commit_file(spark, table, path) if fs.exists(path) else None


def latest_commit(spark: SparkSession, table: str) -> Commit | None:
    """The newest commit of ``table``.

    Versions have no gaps, so the search starts at the version noted in the
    ``_newest`` file and goes on while a next one exists; the cost does not
    grow with the table's history. Without the file the commits are listed.
    """
    fs, path = _commit_path(spark, table, NEWEST)
    if fs.exists(path):
        stream = fs.open(path)
        try:
            noted = spark.sparkContext._jvm.java.io.BufferedReader(
                spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            ).readLine()
        finally:
            stream.close()
        version = int(noted) if noted and noted.isdigit() else 0
    else:
        version = 0
    commit = read_version(spark, table, version)
    if commit is None:
        version = max(_commit_files(spark, table), default=0)
        commit = read_version(spark, table, version)
    while commit and (following := read_version(spark, table, commit.version + 1)):
        commit = following
    return commit


def read_commit(spark: SparkSession, table: str, commit: Commit) -> DataFrame:
    """The rows of ``table`` as of ``commit``: its base and updates combined by key."""
    base = table.rstrip("/")
    parts = [spark.read.parquet(f"{base}/{name}") for name in (commit.base, *commit.updates)]
    if len(parts) == 1:
        return parts[0]
    return commit.rules.combine(union_all(parts))


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The rows of ``table`` as of its newest commit."""
    commit = latest_commit(spark, table)
    if commit is None:
        raise FileNotFoundError(f"no committed version in {table}")
    return read_commit(spark, table, commit)


def _write_commit(spark: SparkSession, table: str, commit: Commit) -> Commit:
    fs, folder = _fs(spark, f"{table.rstrip('/')}/{COMMITS}")
    fs.mkdirs(folder)
    jvm = spark.sparkContext._jvm
    final = jvm.org.apache.hadoop.fs.Path(folder, f"{commit.version:012d}.json")
    staging = jvm.org.apache.hadoop.fs.Path(folder, f".{uuid.uuid4().hex}.json.tmp")
    record = {
        "version": commit.version,
        "writer": commit.writer,
        "mark": commit.mark,
        "base": commit.base,
        "updates": list(commit.updates),
        "keys": list(commit.rules.keys),
        "rules": commit.rules.values,
    }
    stream = fs.create(staging, False)
    try:
        stream.write(json.dumps(record).encode("utf-8"))
    finally:
        stream.close()
    if not fs.exists(final) and fs.rename(staging, final):
        note = fs.create(jvm.org.apache.hadoop.fs.Path(folder, NEWEST), True)
        try:
            note.write(str(commit.version).encode("utf-8"))
        finally:
            note.close()
        return commit
    # The version was committed by an earlier attempt; that commit stands.
    fs.delete(staging, False)
    existing = read_version(spark, table, commit.version)
    if existing is None:
        raise OSError(f"could not commit version {commit.version} of {table}")
    return existing


def publish(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    version: int,
    writer: str,
    mark: int | None,
    rules: Rules,
    compact_every: int = COMPACT_EVERY,
) -> Commit:
    """Add the keyed ``rows`` of one update to ``table`` as ``version``, with ``mark``.

    ``rows`` hold the update's values per key (a key may repeat; reads combine
    them). They are written on their own; when ``compact_every``
    updates have piled up since the base, the base and the updates are folded
    into a new base instead. The update builds on the version before
    ``version``. Returns the commit that holds for ``version`` afterwards: the
    new one, or the earlier one when this version had already been committed.

    Raises ``ValueError`` if the table has another writer than ``writer``, or
    if the version before is missing.
    """
    base = table.rstrip("/")
    newest = latest_commit(spark, table)
    if newest and newest.writer != writer:
        raise ValueError(f"{table} is written by {newest.writer}; {writer} needs a table of its own")
    if version > (newest.version if newest else 0) + 1:
        raise ValueError(f"{table} has no version {version - 1}; {writer} needs the table it began with")
    if newest and newest.version >= version:
        return read_version(spark, table, version) or newest
    previous = newest
    if previous is None:
        name = _new_name("base-", version)
        rules.combine(rows).write.mode("errorifexists").parquet(f"{base}/{name}")
        return _write_commit(spark, table, Commit(version, writer, mark, name, (), rules))
    if len(previous.updates) + 1 >= compact_every:
        name = _new_name("base-", version)
        everything = union_all([read_commit(spark, table, previous), rows])
        rules.combine(everything).write.mode("errorifexists").parquet(f"{base}/{name}")
        return _write_commit(spark, table, Commit(version, writer, mark, name, (), rules))
    name = _new_name("v=", version)
    rows.write.mode("errorifexists").parquet(f"{base}/{name}")
    return _write_commit(spark, table, Commit(version, writer, mark, previous.base, (*previous.updates, name), rules))
