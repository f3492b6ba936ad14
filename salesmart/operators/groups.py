"""Add group-level values to rows: model parameters, overall aggregates and ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    monotonically_increasing_id,
    row_number,
    struct,
)

from salesmart.functions.lookups import nested_literal
from salesmart.operators.joins import join_dimensions


def with_parameters(
    df: DataFrame, parameters: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row to its group's parameters, producing one row per model in the group.

    If ``by`` is empty, ``parameters`` has one row per model and is inlined as literals.
    """
    if by:
        return join_dimensions(df, {tuple(by): parameters}, spread_by=df.columns)
    models = [row.asDict(recursive=True) for row in parameters.collect()]
    return df.select(
        "*",
        inline(nested_literal(models, f"array<{parameters.schema.simpleString()}>")),
    )


def with_overall_aggregates(report: DataFrame, **aggregates: Column) -> DataFrame:
    """Add report-wide aggregates to every row. Only suitable for reports with a few rows."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    aggregated = report.agg(
        collect_list(struct(*report.columns)).alias("_rows"), *agg_exprs
    )
    return aggregated.select(inline("_rows"), *aggregates)


def top_n_per_group(
    df: DataFrame, order_by: Sequence[Column | str], n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``rank_no``.

    Spark limits each task to its top ``n`` rows per group before the shuffle.
    """
    if not by:
        top_rows = df.orderBy(*order_by).limit(n)
        return top_rows.withColumn(
            "rank_no", (monotonically_increasing_id() + 1).cast("int")
        )
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)
