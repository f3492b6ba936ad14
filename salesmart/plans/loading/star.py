"""Build the star schema's dimension and fact rows from staged records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, month, quarter, year

from salesmart.functions import dates
from salesmart.operators.cleaning import nullify
from salesmart.operators.conform import REJECTION
from salesmart.operators.frames import literal_table
from salesmart.operators.joins import join_dimensions, build_key_lookup
from salesmart.operators.keys import add_surrogate_key
from salesmart.operators.merge import FIRST_SEEN, get_latest_records
from salesmart.plans.loading import staging
from salesmart.schemas import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_SALES,
    MEASURES,
    PRODUCTS,
    RECENCY_COLUMNS,
    Extract,
    Table,
)
from salesmart.sources.tables import Tables
from salesmart.vocabulary import LOCATIONS

# Dimensions that require a surrogate key lookup. The date key is computed instead.
LOOKUP_DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_LOCATION)
_NATURAL_KEYS = [dim.natural_key for dim in LOOKUP_DIMENSIONS]

# Staged order line columns needed to build a fact row.
LINE_COLUMNS = ("order_id", DIM_DATE.key, *_NATURAL_KEYS, *MEASURES)


@dataclass(frozen=True)
class MasterData:
    """A dimension that is loaded from its own extract."""

    table: Table
    extract: Extract
    stage: Callable[[DataFrame], DataFrame]

    def staged(self, extracts: Tables) -> DataFrame:
        return self.stage(extracts.read(self.extract.table_name))

    def current(self, staged: DataFrame) -> DataFrame:
        """Return the latest valid record for each natural key, without a surrogate key."""
        records = staging.valid_records(staged)
        table = self.table
        return get_latest_records(
            records, table.natural_key, table.attributes, RECENCY_COLUMNS, "line_no"
        )

    def dimension(self, staged: DataFrame) -> DataFrame:
        """Return the current records with surrogate keys assigned from 1 in first-seen order."""
        keyed = add_surrogate_key(self.current(staged), [FIRST_SEEN], self.table.key)
        return keyed.select(*self.table.columns)


CUSTOMER_DATA = MasterData(DIM_CUSTOMER, CUSTOMERS, staging.stage_customers)
PRODUCT_DATA = MasterData(DIM_PRODUCT, PRODUCTS, staging.stage_products)
MASTER_DATA_SPECS = (CUSTOMER_DATA, PRODUCT_DATA)


def dim_location(
    spark: SparkSession, hierarchy: Sequence[tuple[str, str, str]] = LOCATIONS
) -> DataFrame:
    """Build the country, region and continent rows, with surrogate keys from 1 in input order."""
    rows = [(key, *location) for key, location in enumerate(hierarchy, 1)]
    return literal_table(spark, rows, DIM_LOCATION.schema)


def dim_date(orders: DataFrame, column: str = "order_date") -> DataFrame:
    """Build the date dimension with one row per distinct date. Gaps are not filled."""
    day = col(column)
    days = orders.select(day).distinct().dropna()
    return days.select(
        dates.date_key(day).alias("date_id"),
        day.alias("full_date"),
        dayofmonth(day).alias("cal_day"),
        month(day).alias("cal_month"),
        dates.month_name(day).alias("month_name"),
        quarter(day).alias("cal_quarter"),
        year(day).alias("cal_year"),
        dates.weekday_name(day).alias("weekday_name"),
        dates.is_weekend(day).alias("is_weekend"),
    )


def assign_sale_ids(staged: DataFrame, first_id: int = 1) -> DataFrame:
    """Assign consecutive sale ids to deduplicated staged order lines in load order.

    Rejected lines sort last, so they leave no gaps in the valid ids. One materialized table can
    then feed the facts, the date dimension and the quarantine, and the extract is parsed once.
    """
    rejected_last = [col(REJECTION).isNotNull(), "line_no"]
    return add_surrogate_key(staged, rejected_last, FACT_SALES.key, first_id)


def build_fact_rows(
    lines: DataFrame,
    warehouse: Tables,
    row_id: str = FACT_SALES.key,
    raw_orders: DataFrame | None = None,
) -> DataFrame:
    """Replace the order lines' natural keys with surrogate keys. A failed lookup gives a null key.

    Partitions are sorted by date to enable data skipping in date range queries. ``lines`` need not
    be materialized if its source ``raw_orders`` is given, which is then scanned for keys instead.
    """
    key_source = lines if raw_orders is None else nullify(raw_orders, _NATURAL_KEYS)
    lookups = {
        dim.natural_key: build_key_lookup(
            warehouse.read(dim.name), key_source, dim.natural_key, dim.key
        )
        for dim in LOOKUP_DIMENSIONS
    }
    keyed = join_dimensions(
        lines, lookups, spread_by=[row_id], how="left", skewed_like=key_source
    )
    return keyed.select(row_id, *FACT_SALES.attributes).sortWithinPartitions(
        DIM_DATE.key
    )
