"""Data-quality reports over line tables.

Files are sometimes delivered more than once, so a line table can hold every
line of a file twice, identical in all columns. The counting jobs count such
copies again, as a count over the landed files does. This report
finds the files concerned so that a data team can see how much of a count
comes from repeated deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources import read_table
from linetally.sources.lines import union_all
from linetally.sources.tables import LINE_TABLES

# Reference SQL (DuckDB) for the report below, over views named like the tables.
DUPLICATE_DELIVERIES_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, path, count(*) AS lines, min(n) AS min_copies, max(n) AS max_copies
FROM (SELECT path, line_offset, count(*) AS n FROM {name} GROUP BY path, line_offset)
GROUP BY path HAVING max(n) > 1"""
    for name in LINE_TABLES
) + " ORDER BY table_name, path"


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """``path, lines, min_copies, max_copies`` for files whose lines occur more than once.

    ``lines`` is the number of distinct lines (offsets) of the file;
    ``min_copies`` is the number of complete deliveries and ``max_copies`` the
    most copies of any one line. Two grouped aggregates: per line, then per file.
    The first groups by path and offset, so a file with a large share of all
    lines still spreads over many tasks.
    """
    per_line = lines.groupBy("path", "line_offset").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_line.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("n").alias("min_copies"),
        F.max("n").alias("max_copies"),
    )
    return per_file.where(F.col("max_copies") > 1)


def duplicate_deliveries_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated deliveries in every line table of ``folder``, by table and path."""
    reports = [
        duplicate_deliveries(read_table(spark, folder, name)).select(
            F.lit(name).alias("table_name"), "path", "lines", "min_copies", "max_copies"
        )
        for name in LINE_TABLES
    ]
    return union_all(reports).orderBy("table_name", "path")
