from __future__ import annotations

import pytest

from salesmart.operators.frames import literal_table

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "_key",
    "_found",
    "_fields",
    "_placed",
    "_row",
    "row",
    "row_key",
    "id",
    "a.b",
    "group",
]


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory for three-partition DataFrames with extra columns whose names conflict."""

    def create_df(records, schema="doc_id long, text string"):
        extra_fields = "".join(
            f", `{name}` string" for name in CONFLICTING_COLUMN_NAMES
        )
        rows = [(*record, *CONFLICTING_COLUMN_NAMES) for record in records]
        return literal_table(spark, rows, schema + extra_fields).coalesce(3)

    return create_df


@pytest.fixture(scope="session")
def collect():
    """Collect rows as dicts, dropping the extra columns after asserting that they are unchanged."""

    def collect_rows(df):
        rows = df.toArrow().to_pylist()
        assert set(CONFLICTING_COLUMN_NAMES) <= set(df.columns)
        assert all(
            row.pop(name) == name for row in rows for name in CONFLICTING_COLUMN_NAMES
        )
        return rows

    return collect_rows
