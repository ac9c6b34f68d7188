"""Parsers, the malformed-line policy, aggregations, sorts and positions."""

from linetally.operators.aggregate import (
    count_by_key,
    drop_missing,
    extremes_by_key,
    pool_readings,
    pooled_extremes,
    sum_by_key,
)
from linetally.operators.heavy_hitters import frequent_items
from linetally.operators.malformed import emit
from linetally.operators.ordering import (
    line_place,
    sort_by_count,
    sort_by_key,
    sort_by_record,
    with_position,
)
from linetally.operators.records import (
    MISSING_FULL_READING,
    MISSING_READING,
    malformed_access_lines,
    malformed_count_lines,
    malformed_extreme_lines,
    malformed_observation_lines,
    parse_access_log,
    parse_counts,
    parse_daily_observations,
    parse_extremes,
    parse_observations,
    parse_observations_full_precision,
)
from linetally.operators.tokenize import tokenize

__all__ = [
    "MISSING_FULL_READING",
    "MISSING_READING",
    "count_by_key",
    "drop_missing",
    "emit",
    "extremes_by_key",
    "frequent_items",
    "line_place",
    "malformed_access_lines",
    "malformed_count_lines",
    "malformed_extreme_lines",
    "malformed_observation_lines",
    "parse_access_log",
    "parse_counts",
    "parse_daily_observations",
    "parse_extremes",
    "parse_observations",
    "parse_observations_full_precision",
    "pool_readings",
    "pooled_extremes",
    "sort_by_count",
    "sort_by_key",
    "sort_by_record",
    "sum_by_key",
    "tokenize",
    "with_position",
]
