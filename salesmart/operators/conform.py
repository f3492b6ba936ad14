"""Cast rows to a target schema and flag those that do not conform."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, length, lit, named_struct, when
from pyspark.sql.types import DataType, FractionalType, IntegralType, VarcharType

from salesmart.operators.frames import prevent_filter_pushdown

# Struct column with ``column_name`` and ``reason`` fields; null for valid rows.
REJECTION = "refusal"

TOO_LONG = "too_long"
OUT_OF_RANGE = "out_of_range"


class RejectionRule(NamedTuple):
    """A rejection reason and the condition that triggers it."""

    reason: str
    applies: Column


def conform(
    df: DataFrame,
    target_types: Mapping[str, DataType],
    rules: Mapping[str, RejectionRule] | None = None,
) -> DataFrame:
    """Cast columns using database insert semantics and add the ``REJECTION`` column.

    Numbers are rounded half away from zero. Values are never truncated or wrapped. Instead, the row
    is rejected for the first column, in ``target_types`` order, that overflows, is too long or
    triggers one of the custom ``rules``.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    cast_exprs, checks = {}, []
    for name, target_type in target_types.items():
        if rules and name in rules:
            checks.append((name, rules[name]))
        if source_types[name] != target_type:
            cast_exprs[name], cast_rule = _checked_cast(
                df[name], source_types[name], target_type
            )
            checks.append((name, cast_rule))
    return prevent_filter_pushdown(
        df.withColumns({**cast_exprs, REJECTION: first_rejection(checks)}), REJECTION
    )


def first_rejection(checks: Iterable[tuple[str, RejectionRule]]) -> Column:
    """Return the ``REJECTION`` value for the first matching (column, rule) pair."""
    rejection = when(lit(False), _rejection_struct("", ""))
    for name, rule in checks:
        rejection = rejection.when(rule.applies, _rejection_struct(name, rule.reason))
    return rejection


def accepted_rows(conformed_df: DataFrame) -> DataFrame:
    return conformed_df.filter(isnull(REJECTION)).drop(REJECTION)


def rejected_rows(conformed_df: DataFrame) -> DataFrame:
    return conformed_df.filter(isnotnull(REJECTION))


def _checked_cast(
    value: Column, source_type: DataType, target_type: DataType
) -> tuple[Column, RejectionRule]:
    if isinstance(target_type, VarcharType):
        text = value.cast("string")
        return text, RejectionRule(TOO_LONG, length(text) > target_type.length)
    # A cast to a decimal type rounds, but a cast to an integer type would truncate.
    needs_rounding = isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    )
    cast_value = (F.round(value) if needs_rounding else value).try_cast(target_type)
    return cast_value, RejectionRule(
        OUT_OF_RANGE, isnotnull(value) & isnull(cast_value)
    )


def _rejection_struct(column: str, reason: str) -> Column:
    return named_struct(*map(lit, ("column_name", column, "reason", reason)))
