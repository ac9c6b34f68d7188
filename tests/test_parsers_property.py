"""Parsers against small Python models of each layout, on generated lines.

The lines are random strings over an alphabet rich in separators, signs,
digits and points, so the edge cases of trimming, splitting and number checks
come up often.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import lines_frame
from linetally.operators import (
    malformed_access_lines,
    malformed_count_lines,
    malformed_extreme_lines,
    malformed_observation_lines,
    parse_access_log,
    parse_counts,
    parse_extremes,
    parse_observations,
    tokenize,
)

DECIMAL = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)")
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

SETTINGS = settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.too_slow])


def _lines(alphabet, max_size=40):
    return st.lists(st.text(alphabet=alphabet, max_size=max_size), min_size=1, max_size=25)


def _model_access(line):
    trimmed = line.rstrip(",")
    if "," not in trimmed:
        return None
    fields = trimmed.split(",")
    return (fields[0], fields[1])


def _model_counts(line):
    trimmed = line.rstrip("\t")
    if "\t" not in trimmed:
        return None
    fields = trimmed.split("\t")
    if not re.fullmatch(r"[+-]?[0-9]+", fields[1]):
        return None
    value = int(fields[1])
    if not -(2**63) <= value < 2**63:
        return None
    return (fields[0], value)


def _reading(text):
    head = text[:3]
    if len(text) < 3 or not DECIMAL.fullmatch(head):
        return None
    return float(head) + 0.0


def _model_observation(line):
    fields = re.split(r"[ \t\n\x0b\f\r]+", line.strip(CONTROL_AND_SPACE))
    if len(fields) < 19 or len(fields[2]) < 4:
        return None
    high, low = _reading(fields[17]), _reading(fields[18])
    if high is None or low is None:
        return None
    return (fields[2][:4], high, low)


def _model_extremes(line):
    fields = re.split(r"[ \t\n\x0b\f\r]", line.strip(CONTROL_AND_SPACE))
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 3 or not DECIMAL.fullmatch(fields[1]) or not DECIMAL.fullmatch(fields[2]):
        return None
    return (fields[0], float(fields[1]) + 0.0, float(fields[2]) + 0.0)


def _check(spark, lines, parse, malformed, model, columns):
    df = lines_frame(spark, lines)
    got = sorted(tuple(r) for r in parse(df, "drop").select(*columns).collect())
    bad = sorted(r.value for r in malformed(df).collect())
    want = sorted(m for m in (model(line) for line in lines) if m is not None)
    want_bad = sorted(line for line in lines if model(line) is None)
    assert got == want
    assert bad == want_bad


@SETTINGS
@given(_lines(",ab \t\"é1-"))
def test_access_parser_matches_model(spark, lines):
    _check(spark, lines, parse_access_log, malformed_access_lines, _model_access, ["user_name", "access_date"])


@SETTINGS
@given(_lines("\tk +-0179. x"))
def test_count_parser_matches_model(spark, lines):
    _check(spark, lines, parse_counts, malformed_count_lines, _model_counts, ["key", "cnt"])


def _observation_lines():
    field = st.text(alphabet="0129.-+*x", min_size=0, max_size=6)
    sep = st.sampled_from([" ", "  ", "\t", " \x0b", "\x0c"])
    line = st.lists(st.tuples(field, sep), min_size=15, max_size=22).map(
        lambda parts: "".join(f + s for f, s in parts)
    )
    padded = st.tuples(st.sampled_from(["", " ", "\x01", "\t "]), line, st.sampled_from(["", " ", "\x1f"]))
    return st.lists(padded.map("".join), min_size=1, max_size=20)


@SETTINGS
@given(_observation_lines())
def test_observation_parser_matches_model(spark, lines):
    _check(spark, lines, parse_observations, malformed_observation_lines, _model_observation,
           ["year", "high", "low"])


@SETTINGS
@given(_lines("19 \t.-+5\x0bN", max_size=16))
def test_extremes_parser_matches_model(spark, lines):
    _check(spark, lines, parse_extremes, malformed_extreme_lines, _model_extremes,
           ["year", "max_temp", "min_temp"])


@SETTINGS
@given(_lines("ab \t\n\r\f\x0b 　é,"))
def test_tokenizer_matches_model(spark, lines):
    df = lines_frame(spark, lines)
    got = sorted(r.word for r in tokenize(df, "value").collect())
    want = sorted(w for line in lines for w in re.findall(r"[^ \t\n\r\f]+", line))
    assert got == want
