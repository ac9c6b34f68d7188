"""Inputs of the file-to-file job runners."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linetally.sources.lines import read_line_tables, read_text_files

INPUT_FORMATS = ("text", "lines")


def read_inputs(
    spark: SparkSession, inputs: str | Sequence[str], input_format: str = "text"
) -> DataFrame:
    """Read job inputs as one bag of lines.

    ``"text"`` reads raw text files (``path, value``); ``"lines"`` reads stored
    line tables (``path, line_offset, value, landed_at``).
    """
    if input_format == "text":
        return read_text_files(spark, inputs)
    if input_format == "lines":
        return read_line_tables(spark, inputs)
    raise ValueError(f"input_format must be one of {INPUT_FORMATS}, not {input_format!r}")
