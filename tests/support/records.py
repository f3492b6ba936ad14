"""Builders for valid rows of each table, with field overrides. All people and orders are fictional."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from decimal import Decimal

from salesmart.schemas import Extract

START = datetime(2024, 3, 1, 12, tzinfo=UTC)


def after_start(**offset: float) -> datetime:
    return START + timedelta(**offset)


def to_csv_text(extract: Extract, records: list[dict]) -> str:
    """Serialize records as CSV text with only the columns that the source system exports."""
    return "\n".join(
        ",".join(map(row.get, extract.cells)) for row in [extract.headers, *records]
    )


def order(line_no: int, **cells: object) -> dict:
    return {
        "line_no": line_no,
        "received_at": START,
        "order_id": f"O{line_no}",
        "order_date": "2024-03-01",
        "customer_id": "C1",
        "product_id": "P1",
        "quantity": "1",
        "email": "ann@shop.example",
        "country": "Ireland",
        "size_kg": "0.5",
        "unit_price": "10",
        "sales_amount": "10",
        "profit": "1",
        "profit_margin": "10%",
        **cells,
    }


def customer(line_no: int, customer_id: str | None, **cells: object) -> dict:
    return {
        "line_no": line_no,
        "received_at": START,
        "customer_id": customer_id,
        "customer_name": "Ann Example",
        "email": "ann@shop.example",
        "phone_number": "555 0100",
        "address_line1": "1 Test Lane",
        "city": "Cork",
        "country": "Ireland",
        "postcode": "00501",
        "loyalty_card": "Yes",
        **cells,
    }


def product(line_no: int, product_id: str | None, **cells: object) -> dict:
    return {
        "line_no": line_no,
        "received_at": START,
        "product_id": product_id,
        "coffee_type": "Ara",
        "roast_type": "L",
        "size_kg": "0.5",
        "unit_price": "10",
        "price_per_100g": "2",
        "profit": "1",
        **cells,
    }


def stored_customer(customer_sk: int, customer_id: str | None, **cells: object) -> dict:
    return {"customer_sk": customer_sk, **customer(0, customer_id, **cells)}


def stored_product(product_sk: int, product_id: str | None, **cells: object) -> dict:
    return {
        "product_sk": product_sk,
        "product_id": product_id,
        "coffee_type": "Ara",
        "coffee_name": "Arabica",
        "roast_type": "L",
        "roast_name": "Light",
        "size_kg": Decimal("0.50"),
        "unit_price": Decimal("10.00"),
        "price_per_100g": Decimal("2.00"),
        "profit_per_unit": Decimal("1.00"),
        **cells,
    }


def fact(
    sale_id: int, customer_sk: int | None, product_sk: int | None, **cells: object
) -> dict:
    return {
        "sale_id": sale_id,
        "order_id": f"S{sale_id}",
        "date_id": 20210615,
        "customer_sk": customer_sk,
        "product_sk": product_sk,
        "location_id": 1,
        "quantity": 1,
        "unit_price": Decimal("10.00"),
        "sales_amount": Decimal("10.00"),
        "profit": Decimal("1.00"),
        "profit_margin": Decimal("0.1000"),
        **cells,
    }
