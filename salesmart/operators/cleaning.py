"""Clean and parse string columns. All transformations are row-wise, so they support streaming."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DataType

from salesmart.functions.dates import DATE_FORMATS, parse_date
from salesmart.functions.lookups import translate_code
from salesmart.functions.numbers import EXACT_DECIMAL, percent_to_ratio, to_number
from salesmart.functions.text import MISSING_TOKENS, null_if_missing


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip whitespace and byte order marks from column names."""
    return df.toDF(*[name.strip("\ufeff \t\r\n") for name in df.columns])


def project(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select, rename and order columns. ``column_mapping`` maps each new name to the old one."""
    return df.select(
        *[col(f"`{old}`").alias(new) for new, old in column_mapping.items()]
    )


def nullify(
    df: DataFrame, columns: Iterable[str], tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace values that exactly match one of ``tokens`` with null."""
    return df.withColumns({name: null_if_missing(df[name], tokens) for name in columns})


def parse_dates(
    df: DataFrame, column: str, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Parse a column as dates. Invalid dates become null."""
    return df.withColumn(column, parse_date(df[column], formats))


def coerce_numeric(
    df: DataFrame, columns: Iterable[str], kind: DataType = EXACT_DECIMAL
) -> DataFrame:
    """Parse columns as decimals or doubles. Non-numeric values become null."""
    return df.withColumns({name: to_number(df[name], kind=kind) for name in columns})


def parse_amount(
    df: DataFrame, column: str, default: int = 0, kind: DataType = EXACT_DECIMAL
) -> DataFrame:
    """Parse a column as numbers, ignoring thousands separators."""
    amount = to_number(df[column], ignoring=",", kind=kind)
    return df.withColumn(column, coalesce(amount, lit(default)))


def parse_percent(
    df: DataFrame, column: str, default: int = 0, kind: DataType = EXACT_DECIMAL
) -> DataFrame:
    """Parse a column as numbers, ignoring percent signs. Values are not rescaled."""
    value = to_number(df[column], ignoring="%", kind=kind)
    return df.withColumn(column, coalesce(value, lit(default)))


def normalize_ratio(
    df: DataFrame, column: str, above: int = 1, exact: str | None = None
) -> DataFrame:
    """Treat values greater than ``above`` as percentages and divide them by 100.

    Percentages are detected by value alone, so ``1%`` stays 1 and ``-5%`` stays -5. For a double
    column, ``exact`` names a column with the unrounded values to compare and scale.
    """
    value = df[exact or column]
    scaled = when(value > above, percent_to_ratio(value))
    return df.withColumn(column, scaled.otherwise(df[column]))


def decode(df: DataFrame, column: str, names: Mapping, out: str) -> DataFrame:
    """Add a column with each code's display name, or null for unknown codes."""
    return df.withColumn(out, translate_code(df[column], names))
