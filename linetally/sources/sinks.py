"""Text output: tab-separated lines with no header, quoting or escaping.

The CSV writer is not used on purpose: it quotes and escapes keys and may trim
spaces, and the output must hold keys verbatim. Every writer fails when the
output folder already exists. Rows are written in the order of the DataFrame's
partitions, so a globally sorted DataFrame gives part files whose
concatenation in name order is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions import plain_double_string


def _require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    # concat_ws skips NULLs, which would shift fields, so a NULL stops the write.
    missing = F.lit(False)
    for name in cols:
        missing = missing | F.col(name).isNull()
    return df.where(
        F.when(~missing, F.lit(True)).otherwise(
            F.raise_error(F.lit("cannot write a NULL field in " + ", ".join(cols)))
        )
    )


def _as_text(col: Column, dtype: str) -> Column:
    if dtype in ("double", "float"):
        return plain_double_string(col.cast("double"))
    return col.cast("string")


def key_value_lines(df: DataFrame, key: str, value: str, keep: Sequence[str] = ()) -> DataFrame:
    """``key<TAB>value`` lines, integers in plain decimal, as a ``value`` column.

    ``keep`` columns, such as a position, are carried in front of the text.
    """
    types = dict(df.dtypes)
    checked = _require_not_null(df, [key, value])
    return checked.select(
        *keep,
        F.concat_ws("\t", F.col(key).cast("string"), _as_text(F.col(value), types[value])).alias("value")
    )


def record_lines(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One tab-separated record per row; doubles in shortest plain form.

    ``keep`` columns, such as a position, are carried in front of the text.
    """
    types = dict(df.dtypes)
    checked = _require_not_null(df, cols)
    return checked.select(
        *keep,
        F.concat_ws("\t", *[_as_text(F.col(name), types[name]) for name in cols]).alias("value")
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as text; fails if ``path`` exists."""
    lines.write.mode("errorifexists").text(path)


def write_key_values(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``key<TAB>value`` lines with no header or quoting."""
    write_lines(key_value_lines(df, key, value), path)


def write_records(df: DataFrame, cols: Sequence[str], path: str) -> None:
    """Write keyless tab-separated records, one per row, e.g. ``year max min``."""
    write_lines(record_lines(df, cols), path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a typed table (Parquet) to the new folder ``path``; fails if it exists."""
    df.write.mode("errorifexists").parquet(path)
