"""What a job does with a line it cannot parse.

``"fail"`` stops the job with an error that names the line, so no result is
written from input that was not fully understood. ``"drop"`` skips the line;
the same lines can be listed for quarantine with the ``malformed_*``
functions, and the parsed rows and the malformed rows together cover every
input row exactly once.

The parsed row is emitted by a generator (``inline`` over a one-element or
empty array) that also holds the check. A generator decides how many rows
there are, so Catalyst never prunes the check away, even in a plan that only
counts rows; and unlike a filter on parsed columns it is not pushed below the
projection that splits the line, which would repeat the split once per field
the check reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POLICIES = ("fail", "drop")


def check_policy(on_malformed: str) -> str:
    if on_malformed not in POLICIES:
        raise ValueError(f"on_malformed must be one of {POLICIES}, not {on_malformed!r}")
    return on_malformed


def describe_line(df: DataFrame) -> Column:
    """Text naming a line: ``path:offset: value`` when the columns exist."""
    parts: list[Column] = []
    if "path" in df.columns:
        parts += [F.col("path"), F.lit(":")]
    if "line_offset" in df.columns:
        parts += [F.col("line_offset").cast("string"), F.lit(": ")]
    parts.append(F.coalesce(F.col("value"), F.lit("<null>")))
    return F.concat(*parts)


def emit(
    df: DataFrame, ok: Column, columns: Sequence[Column], on_malformed: str, line: Column
) -> DataFrame:
    """One row of ``columns`` per row of ``df`` where ``ok``.

    Other rows are dropped (``"drop"``) or stop the job with an error naming
    ``line`` (``"fail"``). ``columns`` must be named (aliased) expressions.
    """
    check_policy(on_malformed)
    good = F.coalesce(ok, F.lit(False))
    one_row = F.array(F.struct(*columns))
    if on_malformed == "drop":
        rows = F.when(good, one_row)
    else:
        rows = F.when(good, one_row).otherwise(
            F.raise_error(F.concat(F.lit("malformed line "), line))
        )
    return df.select(F.inline(rows))


def rejected(df: DataFrame, ok: Column, columns: Sequence[Column]) -> DataFrame:
    """One row of ``columns`` per row of ``df`` where ``ok`` is false or NULL."""
    bad = ~F.coalesce(ok, F.lit(False))
    return df.select(F.inline(F.when(bad, F.array(F.struct(*columns)))))


def carried(df: DataFrame, keep: Sequence[str]) -> list[str]:
    """The columns of ``keep`` that ``df`` has, in order."""
    return [name for name in keep if name in df.columns]
