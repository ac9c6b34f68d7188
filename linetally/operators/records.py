"""Parsers that turn raw lines into typed rows, one per record layout.

Each layout has an ``ok`` test and field expressions. ``parse_*`` keeps the
well-formed rows under the ``on_malformed`` policy; ``malformed_*`` returns
the complementary rows verbatim for quarantine. All expressions are built-in
Spark functions; nothing leaves the JVM.

Layouts:

* access log: ``user,date[,...]``. Trailing commas are removed, then fields are
  split on commas. A line with no comma left is malformed. Fields are verbatim.
* count table: ``key<TAB>count[<TAB>...]``. Trailing tabs are removed; the count
  is an optional sign and ASCII digits that fit in 64 bits.
* station summary: at least 19 fields split on whitespace runs after trimming;
  field 2 starts with the year, fields 17 and 18 are the daily high and low. A
  reading is the number formed by the field's first three characters only
  (``85.9`` reads 85.0, ``9999.9`` reads 999.0, the missing marker).
* yearly record: ``year max min`` split at single whitespace characters after
  trimming; max and min are finite decimal numbers at full precision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions import (
    WHITESPACE_CHAR,
    WHITESPACE_RUN,
    is_finite_decimal,
    is_signed_integer,
    java_trim,
    nth_field,
    unsigned_zero,
)
from linetally.operators.malformed import carried, describe_line, emit, rejected

LINE_KEYS = ("path", "line_offset")

# A 24-hour time, 00:00:00 to 23:59:59.
CLOCK_TIME = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# The number a missing temperature reading reads as after three-character truncation.
MISSING_READING = 999.0
# The missing-temperature marker as written in a station summary.
MISSING_FULL_READING = 9999.9


def _value() -> Column:
    return F.col("value")


def _parse(
    df: DataFrame,
    ok: Column,
    fields: dict[str, Column],
    keep: Sequence[str],
    on_malformed: str,
) -> DataFrame:
    columns = [F.col(name) for name in carried(df, keep)]
    columns += [expr.alias(name) for name, expr in fields.items()]
    return emit(df, ok, columns, on_malformed, describe_line(df))


def _malformed(df: DataFrame, ok: Column) -> DataFrame:
    columns = [F.col(name) for name in carried(df, LINE_KEYS)] + [_value()]
    return rejected(df, ok, columns)


# access log ------------------------------------------------------------------

def _access_fields() -> tuple[Column, dict[str, Column]]:
    line = F.rtrim(_value(), F.lit(","))
    ok = _value().isNotNull() & (F.instr(line, ",") > 0)
    # With two fields only, the third would read as the second.
    time = F.when(F.substring_index(line, ",", 2) != line, nth_field(line, ",", 2))
    return ok, {
        "user_name": nth_field(line, ",", 0),
        "access_date": nth_field(line, ",", 1),
        "hour": F.when(time.rlike(CLOCK_TIME), F.substring(time, 1, 2).cast("int")),
    }


def parse_access_log(
    lines: DataFrame,
    on_malformed: str = "fail",
    keep: Sequence[str] = LINE_KEYS,
    fields: Sequence[str] = ("user_name", "access_date"),
) -> DataFrame:
    """Login log lines to ``user_name, access_date`` (plus ``keep`` columns).

    ``fields`` picks the parsed fields to return; a job that needs only the
    date does not extract the user name. ``hour`` is a further field: the hour
    of the optional login time, NULL without a time ``HH:MM:SS``.
    """
    ok, exprs = _access_fields()
    return _parse(lines, ok, {name: exprs[name] for name in fields}, keep, on_malformed)


def malformed_access_lines(lines: DataFrame) -> DataFrame:
    """Login log lines that :func:`parse_access_log` cannot parse, verbatim."""
    ok, _ = _access_fields()
    return _malformed(lines, ok)


# count tables ---------------------------------------------------------------

def _count_fields() -> tuple[Column, dict[str, Column]]:
    line = F.rtrim(_value(), F.lit("\t"))
    text = nth_field(line, "\t", 1)
    cnt = text.try_cast("long")
    ok = _value().isNotNull() & (F.instr(line, "\t") > 0) & is_signed_integer(text) & cnt.isNotNull()
    return ok, {"key": nth_field(line, "\t", 0), "cnt": cnt}


def parse_counts(
    lines: DataFrame, on_malformed: str = "fail", keep: Sequence[str] = LINE_KEYS
) -> DataFrame:
    """Stored ``key<TAB>count`` lines to ``key, cnt BIGINT`` (plus ``keep``)."""
    ok, fields = _count_fields()
    return _parse(lines, ok, fields, keep, on_malformed)


def malformed_count_lines(lines: DataFrame) -> DataFrame:
    """Stored count lines that :func:`parse_counts` cannot parse, verbatim."""
    ok, _ = _count_fields()
    return _malformed(lines, ok)


# station summaries ------------------------------------------------------------

def _split_fields(lines: DataFrame, keep: Sequence[str], pattern: str) -> DataFrame:
    # The split is projected once; later expressions read the array column, so
    # Catalyst keeps a single split per line instead of one per field used.
    return lines.select(
        *carried(lines, keep), "value", F.split(java_trim(_value()), pattern).alias("_fields")
    )


def _field(i: int) -> Column:
    return F.get(F.col("_fields"), i)


def _prefix_reading(field: Column) -> tuple[Column, Column]:
    head = F.substring(field, 1, 3)
    ok = (F.length(field) >= 3) & is_finite_decimal(head)
    return ok, unsigned_zero(head.cast("double"))


def _observation_fields() -> tuple[Column, dict[str, Column]]:
    high_ok, high = _prefix_reading(_field(17))
    low_ok, low = _prefix_reading(_field(18))
    ok = (
        _value().isNotNull()
        & (F.size("_fields") >= 19)
        & (F.length(_field(2)) >= 4)
        & high_ok
        & low_ok
    )
    return ok, {
        "station": _field(0),
        "year": F.substring(_field(2), 1, 4),
        "month": F.substring(_field(2), 5, 2),
        "high": high,
        "low": low,
    }


def parse_observations(
    lines: DataFrame,
    on_malformed: str = "fail",
    keep: Sequence[str] = LINE_KEYS,
    with_station: bool = False,
    with_month: bool = False,
) -> DataFrame:
    """Station summary lines to ``year, high, low`` read from 3-character prefixes.

    The missing marker stays as 999.0; -0.0 is given as 0.0. With
    ``with_station`` the station number (field 0) is kept as ``station``. With
    ``with_month`` the two characters after the year are kept as ``month``,
    and a line whose date has no month is malformed.
    """
    split = _split_fields(lines, keep, WHITESPACE_RUN)
    ok, fields = _observation_fields()
    if not with_station:
        fields.pop("station")
    if with_month:
        ok = ok & (F.length(_field(2)) >= 6)
    else:
        fields.pop("month")
    return _parse(split, ok, fields, keep, on_malformed)


def malformed_observation_lines(lines: DataFrame) -> DataFrame:
    """Station summary lines that :func:`parse_observations` cannot parse."""
    split = _split_fields(lines, LINE_KEYS, WHITESPACE_RUN)
    ok, _ = _observation_fields()
    return _malformed(split, ok)


def _full_reading(field: Column) -> tuple[Column, Column]:
    number = F.regexp_replace(field, r"\*\z", "")
    return is_finite_decimal(number), unsigned_zero(number.cast("double"))


def parse_observations_full_precision(
    lines: DataFrame, on_malformed: str = "fail", keep: Sequence[str] = LINE_KEYS
) -> DataFrame:
    """Station summary lines to ``year, high, low`` at full precision.

    A reading is the whole field after removing one trailing ``*`` flag
    (``102.4*`` reads 102.4); the missing marker stays as 9999.9.
    """
    split = _split_fields(lines, keep, WHITESPACE_RUN)
    high_ok, high = _full_reading(_field(17))
    low_ok, low = _full_reading(_field(18))
    ok = _value().isNotNull() & (F.size("_fields") >= 19) & (F.length(_field(2)) >= 4) & high_ok & low_ok
    fields = {"year": F.substring(_field(2), 1, 4), "high": high, "low": low}
    return _parse(split, ok, fields, keep, on_malformed)


def parse_daily_observations(
    lines: DataFrame, on_malformed: str = "fail", keep: Sequence[str] = LINE_KEYS
) -> DataFrame:
    """Station summary lines to one typed record each.

    Returns ``station, secondary_no, obs_date, mean_temp, max_temp, min_temp``
    (plus ``keep``) at full precision, with NULL for the missing marker. The
    date must be a calendar date ``YYYYMMDD``.
    """
    split = _split_fields(lines, keep, WHITESPACE_RUN)
    day = F.when(_field(2).rlike(r"\A[0-9]{8}\z"), F.try_to_date(_field(2), "yyyyMMdd"))
    ok = _value().isNotNull() & (F.size("_fields") >= 19) & day.isNotNull()
    fields = {"station": _field(0), "secondary_no": _field(1), "obs_date": day}
    for name, i in (("mean_temp", 3), ("max_temp", 17), ("min_temp", 18)):
        number_ok, number = _full_reading(_field(i))
        ok = ok & number_ok
        fields[name] = F.when(number != F.lit(MISSING_FULL_READING), number)
    return _parse(split, ok, fields, keep, on_malformed)


# yearly records ---------------------------------------------------------------

def _extreme_fields() -> tuple[Column, dict[str, Column]]:
    # After trimming the last field is never empty, so no trailing empty field
    # can occur; adjacent separators give an empty, malformed field.
    ok = (
        _value().isNotNull()
        & (F.size("_fields") >= 3)
        & is_finite_decimal(_field(1))
        & is_finite_decimal(_field(2))
    )
    return ok, {
        "year": _field(0),
        "max_temp": unsigned_zero(_field(1).cast("double")),
        "min_temp": unsigned_zero(_field(2).cast("double")),
    }


def parse_extremes(
    lines: DataFrame, on_malformed: str = "fail", keep: Sequence[str] = LINE_KEYS
) -> DataFrame:
    """Stored ``year max min`` lines to typed rows at full precision, unfiltered."""
    split = _split_fields(lines, keep, WHITESPACE_CHAR)
    ok, fields = _extreme_fields()
    return _parse(split, ok, fields, keep, on_malformed)


def malformed_extreme_lines(lines: DataFrame) -> DataFrame:
    """Stored yearly record lines that :func:`parse_extremes` cannot parse."""
    split = _split_fields(lines, LINE_KEYS, WHITESPACE_CHAR)
    ok, _ = _extreme_fields()
    return _malformed(split, ok)
