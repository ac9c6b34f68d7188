"""Column expressions used by the parsers and jobs."""

from linetally.functions.text import (
    CONTROL_AND_SPACE,
    WHITESPACE_RUN,
    WHITESPACE_CHAR,
    is_finite_decimal,
    is_signed_integer,
    java_trim,
    nth_field,
    plain_double_string,
    unsigned_zero,
    words,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "WHITESPACE_RUN",
    "WHITESPACE_CHAR",
    "is_finite_decimal",
    "is_signed_integer",
    "java_trim",
    "nth_field",
    "plain_double_string",
    "unsigned_zero",
    "words",
]
