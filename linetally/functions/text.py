"""String and number expressions for line parsing.

All of these are plain Catalyst expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: the set a line trim strips from both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# One whitespace character as the line layouts define it: space, tab, LF, VT, FF, CR.
WHITESPACE_CHAR = "[ \\t\\n\\x0B\\f\\r]"
WHITESPACE_RUN = WHITESPACE_CHAR + "+"

# Word separators: space, tab, line feed, carriage return and form feed. Vertical
# tab, no-break space, ideographic space and every other character belong to words.
WORD_SEPARATORS = " \t\n\r\f"

# A finite decimal number: optional sign, then digits with an optional point, or a
# point followed by digits. No exponent, no NaN or Infinity, no surrounding space.
DECIMAL_LITERAL = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"

# An integer: optional sign followed only by ASCII digits.
SIGNED_INTEGER = r"\A[+-]?[0-9]+\z"


def java_trim(col: Column) -> Column:
    """Strip characters U+0000 to U+0020 from both ends, as a line trim does.

    Spark's ``trim`` removes spaces only; a tab or a control character at the end
    of a line must go too.
    """
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


# One word: a maximal run of characters that are not word separators.
WORD = "[^ \\t\\n\\r\\f]+"


def words(col: Column) -> Column:
    """Array of the words of ``col``: maximal runs of non-separator characters.

    Runs of separators and leading or trailing ones give no empty word; a NULL
    line gives NULL (no words). Extracting the matches was measured faster
    than splitting and removing empty strings.
    """
    return F.regexp_extract_all(col, F.lit(WORD), 0)


def nth_field(col: Column, sep: str, n: int) -> Column:
    """The ``n``-th (0-based) field of ``col`` split at the literal ``sep``.

    Returns the rest of the line for the last field. Uses ``substring_index``,
    which scans bytes and allocates one string, instead of splitting the whole
    line into an array. The caller checks that enough separators exist.
    """
    head = F.substring_index(col, sep, n + 1)
    return head if n == 0 else F.substring_index(head, sep, -1)


def is_finite_decimal(col: Column) -> Column:
    """True when ``col`` is a decimal number (sign, digits, a point) within a double's range."""
    finite = F.abs(col.try_cast("double")) < F.lit(float("inf"))
    return F.coalesce(col.rlike(DECIMAL_LITERAL) & finite, F.lit(False))


def is_signed_integer(col: Column) -> Column:
    """True when ``col`` is an optional sign followed only by ASCII digits."""
    return F.coalesce(col.rlike(SIGNED_INTEGER), F.lit(False))


def unsigned_zero(col: Column) -> Column:
    """Map -0.0 to 0.0 and leave every other double unchanged."""
    return col + F.lit(0.0)


def plain_double_string(col: Column) -> Column:
    """Format a double in its shortest round-trip form without an exponent.

    Spark's string cast already gives ``102.0``, ``9.5`` or ``-12.0`` for values
    from 1e-3 up to 1e7. Outside that range it writes ``d.dddE±n``; those strings
    are rewritten to plain notation by moving the decimal point, which keeps the
    same digits and therefore reads back to the same double.
    """
    text = col.cast("string")
    mantissa = F.substring_index(text, "E", 1)
    exponent = F.substring_index(text, "E", -1).cast("int")
    negative = mantissa.startswith("-")
    # Significant digits without sign and point; Java's padding zero is dropped.
    digits = F.regexp_replace(F.regexp_replace(mantissa, "[-.]", ""), "0+\\z", "")
    # Java writes one digit before the point, so the point moves to 1 + exponent.
    point = exponent + F.lit(1)
    whole = point >= F.length(digits)
    int_part = F.when(whole, F.rpad(digits, point, "0")).otherwise(
        F.substring(digits, F.lit(1), point)
    )
    frac_part = F.when(whole, F.lit("0")).otherwise(
        F.substring(digits, point + F.lit(1), F.length(digits))
    )
    large = F.concat(int_part, F.lit("."), frac_part)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    plain = F.when(exponent >= 0, large).otherwise(small)
    signed = F.when(negative, F.concat(F.lit("-"), plain)).otherwise(plain)
    return F.when(text.contains("E"), signed).otherwise(text)
