import json

import pytest

from salesmart import cli
from salesmart.schemas import CUSTOMERS, ORDERS, PRODUCTS
from tests.support.frames import rows
from tests.support.records import to_csv_text, customer, order, product


@pytest.fixture
def extracts(tmp_path):
    """Write three CSV extracts with only the columns that the source systems export."""
    source_data = [
        (ORDERS, [order(1), order(2, sales_amount="2.505"), order(3, quantity="1e12")]),
        (CUSTOMERS, [customer(1, "C1")]),
        (PRODUCTS, [product(1, "P1")]),
    ]
    for extract, records in source_data:
        (tmp_path / f"{extract.name}.csv").write_text(to_csv_text(extract, records))
    return str(tmp_path)


def test_query_and_sql_commands_read_refreshed_warehouse(
    spark, extracts, tmp_path, capsys
):
    warehouse, replica, report = (
        str(tmp_path / name) for name in ("dw", "copy", "report")
    )
    cli.main(
        [
            "refresh",
            extracts,
            warehouse,
            "--replica",
            replica,
            "--date-formats",
            "yyyy-dd-MM",
        ]
    )
    cli.main(["--output", report, "query", "sales_by_year", replica])
    assert [str(value) for value in rows(spark.read.parquet(report))[0]] == [
        "2024",
        "2",
        "12.51",
    ]

    cli.main(["sql", warehouse, "SELECT month_name FROM dim_date"])
    assert "January" in capsys.readouterr().out
    cli.main(["sql", warehouse, "SELECT coffee_name FROM dim_product"])
    assert "Arabica" in capsys.readouterr().out


def test_strict_refresh_exits_with_rejection_reason(spark, extracts, tmp_path):
    with pytest.raises(SystemExit, match="1 orders out_of_range"):
        cli.main(["strict-refresh", extracts, str(tmp_path / "dw")])


def test_list_prints_query_descriptions(capsys):
    cli.main(["list"])
    assert "order lines and sales per year" in capsys.readouterr().out
