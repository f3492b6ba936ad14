"""Expressions for cleaning raw strings and handling missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, btrim, expr, lit, when

from salesmart.functions.lookups import nested_literal

PADDING = " \t\r\n"

# Missing-value markers used in spreadsheet and DataFrame exports.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_if_missing(col: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    return when(~array_contains(nested_literal(tokens, "array<string>"), col), col)


def all_not_null(columns: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def strip(col: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return btrim(col, lit(PADDING))


def padded_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to match the entire string, allowing surrounding whitespace."""
    return rf"\A[{PADDING}]*+{pattern}[{PADDING}]*+\z"
