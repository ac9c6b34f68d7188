"""Named Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from linetally.sources.lines import LINE_SCHEMA

# Line tables: one row per line of a landed text file.
LINE_TABLES = ("access_log_lines", "weather_lines", "text_lines", "count_lines", "extreme_lines")


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """``df`` dealt round-robin to ``num_partitions`` tasks; unchanged if None.

    Meant for an input that few tasks can read, such as one compressed file,
    whose parsing would otherwise run in those tasks too. It costs a shuffle
    of the input, so it is done only where the caller asks for it.
    """
    return df if num_partitions is None else df.repartition(num_partitions)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; filters and projections reach the scan.

    Line tables are read with their known schema, which spares reading file
    footers to infer it while the job is planned.
    """
    reader = spark.read
    if name in LINE_TABLES:
        reader = reader.schema(LINE_SCHEMA)
    return reader.parquet(table_path(folder, name))


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that does not exist yet, below the session's checkpoint folder.

    Tables that a job stores between its steps go there, where all executors
    can read them. A local session without ``spark.checkpoint.dir`` gets a
    temporary folder; on a cluster that is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="run-")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
