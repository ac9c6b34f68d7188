"""Structured Streaming jobs that keep keyed results current as files land.

The source is a folder that receives line-table files (Parquet with the line
table schema), read with Spark's file source: new files are picked up in
modification-time order, ``max_files_per_trigger`` bounds a micro-batch, and
the query's checkpoint records which files each batch read.

Each micro-batch is folded into a keyed table (see
:mod:`linetally.streaming.keyed_table`) by ``foreachBatch``: the batch is
aggregated by key and published as update ``batch_id + 1``; a micro-batch
writes only its own aggregate. When a query stops mid-batch and is restarted
from its checkpoint, Spark replays that batch with the same id and the same
files; the replay builds on the same previous version and finds its version
already committed, so no line is lost or counted twice. There is
no watermark: a line for an old date or year counts whenever it arrives.

Malformed lines are skipped by the aggregate and written to the quarantine folder by a second query on the same source with Spark's
exactly-once file sink, together with their path and offset.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linetally.operators import (
    malformed_access_lines,
    malformed_observation_lines,
)
from linetally.operators.aggregate import count_by_key
from linetally.operators.tokenize import tokenize
from linetally.sources.lines import LINE_SCHEMA
from linetally.streaming.incremental import daily_counts, yearly_reading_extremes
from linetally.streaming.keyed_table import Rules, extremes_rules, publish, sum_rules


@dataclass
class StreamHandle:
    """The queries of one streaming job: the result table and the quarantine."""

    result: StreamingQuery
    quarantine: StreamingQuery | None = None

    @property
    def queries(self) -> list[StreamingQuery]:
        return [q for q in (self.result, self.quarantine) if q is not None]

    def await_termination(self) -> None:
        """Wait for every query (an ``available_now`` run ends by itself)."""
        for query in self.queries:
            query.awaitTermination()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def read_line_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame of the line-table files landing in ``source``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def fold_stream(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    aggregate: Callable[[DataFrame], DataFrame],
    rules: Rules,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that folds every micro-batch of ``lines`` into ``table``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The query's id is kept in its checkpoint: a new checkpoint is another writer.
        writer = f"stream {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        publish(spark, table, aggregate(batch), batch_id + 1, writer, batch_id, rules)

    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def quarantine_stream(
    malformed: DataFrame,
    folder: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query appending malformed lines to ``folder`` exactly once."""
    writer = (
        malformed.writeStream.format("parquet")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def word_counts(lines: DataFrame) -> DataFrame:
    """``word, cnt`` of a batch of text lines."""
    return count_by_key(tokenize(lines, "value"), "word")


def word_count_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamHandle:
    """Keep ``word, cnt`` current in ``table`` while text line files land in ``source``."""
    lines = read_line_stream(spark, source, max_files_per_trigger)
    result = fold_stream(
        lines, table, f"{checkpoint.rstrip('/')}/result", word_counts, sum_rules(["word"]),
        available_now, interval,
    )
    return StreamHandle(result)


def daily_access_count_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    quarantine: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamHandle:
    """Keep ``access_date, cnt`` current in ``table``; quarantine malformed lines."""
    lines = read_line_stream(spark, source, max_files_per_trigger)
    base = checkpoint.rstrip("/")
    result = fold_stream(
        lines, table, f"{base}/result", daily_counts, sum_rules(["access_date"]), available_now, interval
    )
    rejected = quarantine_stream(
        malformed_access_lines(lines), quarantine, f"{base}/quarantine", available_now, interval
    )
    return StreamHandle(result, rejected)


def yearly_extremes_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    quarantine: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamHandle:
    """Keep ``year, max_temp, min_temp`` current in ``table``; quarantine malformed lines."""
    lines = read_line_stream(spark, source, max_files_per_trigger)
    base = checkpoint.rstrip("/")
    result = fold_stream(
        lines, table, f"{base}/result", yearly_reading_extremes, extremes_rules(["year"]), available_now, interval
    )
    rejected = quarantine_stream(
        malformed_observation_lines(lines), quarantine, f"{base}/quarantine", available_now, interval
    )
    return StreamHandle(result, rejected)
