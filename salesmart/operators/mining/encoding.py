"""Ordinal encoding of categorical features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    try_element_at,
    when,
)

from salesmart.functions.lookups import nested_literal, translate_code
from salesmart.operators.frames import literal_table, union_all
from salesmart.operators.joins import join_dimensions
from salesmart.operators.keys import add_surrogate_key
from salesmart.runtime.scratch import MAX_INLINE_ROWS, materialize

# Codebooks up to this size are inlined as map literals; larger ones are joined as a lookup table.
_MAX_INLINE_CODES = 256


def encode_fixed(
    df: DataFrame, column: str, categories: Sequence[str], output_column: str
) -> DataFrame:
    """Encode each value as its index in ``categories``, or null if it is not listed."""
    codes = {value: code for code, value in enumerate(categories)}
    return df.withColumn(output_column, translate_code(df[column], codes))


@dataclass(frozen=True)
class Codebook:
    """Category-to-code mappings, stored as a table of ``column_name``, ``value`` and ``code``.

    Each column's values are numbered from 0 in code point order, with null last if present.
    Save ``table`` with a model and pass it back in to encode new rows consistently.
    """

    table: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Codebook:
        """Build a codebook from the distinct values of the string ``columns``."""
        combinations = df.select(*columns).distinct()
        head = combinations.take(MAX_INLINE_ROWS + 1)
        if len(head) > MAX_INLINE_ROWS:
            materialized = materialize(combinations, "categories")
            return cls(union_all(_assign_codes(materialized, name) for name in columns))
        rows = [
            (name, value, code)
            for name in columns
            for code, value in enumerate(
                sorted({row[name] for row in head}, key=_nulls_last)
            )
        ]
        schema = "column_name string, value string, code int"
        return cls(literal_table(df.sparkSession, rows, schema))

    def encode(self, df: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
        """Encode each column in ``outputs`` into its output column; unseen values become null."""
        if (mappings := self._short_lists) is not None:
            codes = {
                output_column: _lookup_code(name, mappings.get(name, {}))
                for name, output_column in outputs.items()
            }
            return df.withColumns(codes)
        for column, output_column in outputs.items():
            column_codes = self.table.filter(col("column_name") == column)
            lookup = column_codes.select(
                _null_safe_key("value").alias("_tag"), col("code").alias(output_column)
            )
            keyed = df.withColumn("_tag", _null_safe_key(column))
            df = join_dimensions(keyed, {"_tag": lookup}, df.columns, "left").drop(
                "_tag"
            )
        return df

    @cached_property
    def _short_lists(self) -> dict[str, dict[str | None, int]] | None:
        head = self.table.take(_MAX_INLINE_CODES + 1)
        if len(head) > _MAX_INLINE_CODES:
            return None
        mappings: dict[str, dict[str | None, int]] = {}
        for column, value, code in head:
            mappings.setdefault(column, {})[value] = code
        return mappings


def _nulls_last(value: str | None) -> tuple[bool, str | None]:
    return value is None, value


def _lookup_code(column: str, codes: Mapping[str | None, int]) -> Column:
    code_map = nested_literal(
        {k: code for k, code in codes.items() if k is not None}, "map<string,int>"
    )
    return when(isnull(column), codes.get(None)).otherwise(
        try_element_at(code_map, column)
    )


def _assign_codes(df: DataFrame, column: str) -> DataFrame:
    values = df.select(col(column).alias("value")).distinct()
    indexed = add_surrogate_key(values, [asc_nulls_last("value")], "code", start=0)
    return indexed.select(
        lit(column).alias("column_name"), "value", col("code").cast("int")
    )


def _null_safe_key(column: str) -> Column:
    """Build a non-null join key that distinguishes null from every string value."""
    return coalesce(concat(lit("="), column), lit(""))
