"""Backfill fact table foreign keys for late-arriving customers and products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from salesmart.functions.text import all_not_null
from salesmart.operators.cleaning import nullify
from salesmart.operators.frames import union_all
from salesmart.operators.joins import join_dimensions, build_key_lookup
from salesmart.plans.loading import integrity
from salesmart.runtime.scratch import materialize, scratch_scope
from salesmart.schemas import DIM_CUSTOMER, DIM_PRODUCT
from salesmart.sources.parquet_store import ParquetStore, Snapshot
from salesmart.sources.updates import rewrite_rows

LAST_BACKFILL = "last_backfill"

_LATE_ARRIVING_DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT)
_SURROGATE_KEYS = [table.key for table in _LATE_ARRIVING_DIMENSIONS]
_NATURAL_KEYS = [table.natural_key for table in _LATE_ARRIVING_DIMENSIONS]
_BACKFILLED_KEY_COLUMNS = {key: f"gained_{key}" for key in _SURROGATE_KEYS}


def backfill_keys(store: ParquetStore, table_name: str, raw_orders: DataFrame) -> None:
    """Resolve null foreign keys from the store's dimensions, for a fact table keyed by ``line_no``.

    Natural keys come from the order lines the facts were loaded from. Other values are unchanged,
    and keys that still have no match stay null. Updated rows are saved to ``LAST_BACKFILL``, with
    each backfilled key also recorded as ``gained_<key>``.
    """
    with scratch_scope(store.spark), store.change() as change:
        facts = change.read(table_name)
        has_null_key = ~all_not_null(_SURROGATE_KEYS)
        natural_keys = (
            nullify(raw_orders, _NATURAL_KEYS)
            .select("line_no", *_NATURAL_KEYS)
            .distinct()
        )
        unresolved = materialize(
            facts.filter(has_null_key).join(natural_keys, "line_no"), "unresolved"
        )
        lookups = {
            dim.natural_key: build_key_lookup(
                change.read(dim.name), unresolved, dim.natural_key, dim.key
            ).withColumnRenamed(dim.key, f"found_{dim.key}")
            for dim in _LATE_ARRIVING_DIMENSIONS
        }
        joined = join_dimensions(unresolved, lookups, ["line_no"], "left")
        resolved_keys = {key: coalesce(key, f"found_{key}") for key in _SURROGATE_KEYS}
        new_keys = {
            name: when(isnull(key), col(f"found_{key}"))
            for key, name in _BACKFILLED_KEY_COLUMNS.items()
        }
        updates = (
            joined.withColumns(new_keys)
            .dropna("all", subset=list(new_keys))
            .withColumns(resolved_keys)
        )
        backfilled = change.replace(
            LAST_BACKFILL, updates.select(*facts.columns, *new_keys)
        ).drop(*new_keys)
        integrity.enforce_references(
            backfilled, change, _LATE_ARRIVING_DIMENSIONS, row_id="line_no"
        )
        rewrite_rows(
            change,
            table_name,
            "line_no",
            stale=backfilled,
            fresh=backfilled,
            among=has_null_key,
        )


def with_backfill_status(store: Snapshot, table_name: str) -> DataFrame:
    """Label facts ``pending`` (null key), ``completed`` (by the last backfill) or else ``kept``.

    Late-arriving dimension rows get the highest keys. A fact whose keys are all below the minimum
    backfilled keys cannot have changed, so it is excluded from the join to the updated rows.
    """
    facts = store.read(table_name)
    last_backfill = store.read(LAST_BACKFILL)
    key_columns = [
        name if name in last_backfill.columns else key
        for key, name in _BACKFILLED_KEY_COLUMNS.items()
    ]
    is_candidate = lit(False)
    for key, min_key in zip(
        _SURROGATE_KEYS, last_backfill.agg(*map(F.min, key_columns)).first()
    ):
        if min_key is not None:
            is_candidate |= all_not_null(_SURROGATE_KEYS) & (col(key) >= min_key)
    backfilled = last_backfill.select("line_no", lit("completed").alias("outcome"))
    candidates = facts.filter(is_candidate).join(backfilled, "line_no", "left")
    outcome = when(
        all_not_null(_SURROGATE_KEYS), coalesce("outcome", lit("kept"))
    ).otherwise("pending")
    return union_all([candidates, facts.filter(~is_candidate)]).withColumn(
        "outcome", outcome
    )
