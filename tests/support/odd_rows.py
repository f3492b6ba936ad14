"""Edge-case rows for every table. The data is synthetic and deliberately corrupted."""

from __future__ import annotations

from decimal import Decimal
from itertools import count

from tests.support.records import (
    START,
    after_start,
    customer,
    fact,
    order,
    product,
    stored_customer,
    stored_product,
)

# Start keys and line numbers here to avoid collisions with the sample tables.
BASE_ID = 5_000_000_000
_numbers = count(BASE_ID, 3)


def _make_orders(column: str, *values: str | None) -> list[dict]:
    return [order(next(_numbers), **{column: value}) for value in values]


def _make_customers(customer_id: str | None, *overrides: dict) -> list[dict]:
    return [customer(next(_numbers), customer_id, **fields) for fields in overrides]


def _make_products(product_id: str | None, *overrides: dict) -> list[dict]:
    return [product(next(_numbers), product_id, **fields) for fields in overrides]


def _make_facts(
    customer_offset: int, product_offset: int, *overrides: dict
) -> list[dict]:
    return [
        fact(
            next(_numbers),
            BASE_ID + customer_offset,
            BASE_ID + product_offset,
            **fields,
        )
        for fields in overrides
    ]


_ORDERS = [
    *_make_orders(
        "order_date",
        "2011-12-30",
        "1582-10-10",
        "0001-01-01",
        "9999-12-31",
        " 2/29/2024\t",
    ),
    *_make_orders(
        "order_date",
        "2023-02-29",
        "0000-01-01",
        "2024-3-1",
        "2024-03-01 24:00:00",
        None,
    ),
    *_make_orders(
        "quantity",
        "2.5",
        "-2.5",
        "2147483647.4",
        "2147483647.5",
        "-2147483648",
        "1e18",
        "٣",
    ),
    *_make_orders(
        "unit_price",
        "1.005",
        "99999999.994",
        "99999999.995",
        ".5",
        "5.",
        "+1.25E+2",
        "inf",
    ),
    *_make_orders(
        "sales_amount", "999999999999999999", "1,200", "NaN", " 7 ", "1d", None
    ),
    *_make_orders("profit", "1,234.505", ",", "$3", "-100000000"),
    *_make_orders(
        "profit_margin",
        "12.345%",
        "1%",
        "1.0001",
        "-5%",
        "%",
        "99999999.99",
        "100000000",
    ),
    *_make_orders("order_id", "😀" * 20, "x" * 21, "null", " null", 'say "a,b"\r\nc\\'),
    *_make_orders(
        "customer_id", "TWIN", "c1", " C1", "N/A", "TOO-LONG", "LATE", "TOO-LATE"
    ),
    *_make_orders("product_id", "TWIN", "BAD-SIZE", None),
    *_make_orders("country", "ireland", "", "France"),
    *_make_orders(
        "received_at", after_start(days=7, hours=11), after_start(days=7, hours=12)
    ),
    *[order(-1)] * 40,
]

_CUSTOMERS = [
    *_make_customers(
        "C1", {}, {}, {"city": "Cobh"}, {"city": "NA"}, {"city": None}, {}
    ),
    *_make_customers(
        "TWIN",
        {"received_at": after_start(days=2)},
        {"city": "older"},
        {"postcode": "9" * 21},
    ),
    *_make_customers("TOO-LONG", {"customer_name": "é" * 101}),
    *_make_customers(
        "LATE", {"received_at": after_start(days=30), "customer_name": "😀" * 100}
    ),
    *_make_customers(
        "TOO-LATE", {"received_at": after_start(days=30, microseconds=1), "email": "0"}
    ),
    *_make_customers(
        "QUOTES", {"address_line1": ' "a",\\"b"\r\n\rc\n ', "city": "#1 \\"}
    ),
    *_make_customers(None, {}, {}, {"city": "Cobh"}),
    *_make_customers("n/a", {}),
]

_PRODUCTS = [
    *_make_products(
        "P1", {"unit_price": "3.885"}, {"unit_price": "3.8850"}, {"unit_price": "3.894"}
    ),
    *_make_products(
        "TWIN", {"coffee_type": "ara", "profit": "n/a"}, {"size_kg": "99.995"}
    ),
    *_make_products("BAD-SIZE", {"size_kg": "1 kg"}, {"roast_type": "x" * 11}),
    *_make_products(
        None, {"unit_price": "1.001"}, {"unit_price": "1.002"}, {"unit_price": "oops"}
    ),
]

_STORED_CUSTOMERS = [
    stored_customer(BASE_ID + 1, "TWIN", loyalty_card="Yes"),
    stored_customer(BASE_ID + 2, "TWIN", loyalty_card=None, country="Éire"),
    stored_customer(BASE_ID + 3, None, loyalty_card="Gold", country=None),
    stored_customer(BASE_ID + 4, "", loyalty_card="", country="😀"),
    stored_customer(BASE_ID + 5, "NO-AMOUNT", country="Ａ", city="c" * 101),
]

_STORED_PRODUCTS = [
    stored_product(BASE_ID + 1, "TWIN"),
    stored_product(BASE_ID + 2, "TWIN", coffee_type="Rob", roast_type=None),
    stored_product(BASE_ID + 3, None, coffee_type="ara"),
    stored_product(BASE_ID + 4, "UNTYPED", coffee_type=None, size_kg=None),
]

_FACTS = [
    *_make_facts(
        1,
        1,
        {"order_id": "BOTH"},
        {"order_id": None},
        {"order_id": ""},
        {"quantity": None},
    ),
    *_make_facts(2, 2, {"order_id": "BOTH", "location_id": 2, "date_id": 20220615}),
    *_make_facts(2, 2, {"unit_price": None}),
    *_make_facts(
        3, 1, {"order_id": "BACK", "quantity": 2}, {"order_id": "BACK", "quantity": -2}
    ),
    *_make_facts(
        4,
        3,
        {"order_id": "BOTH"},
        {"order_id": "x" * 21, "sales_amount": Decimal("-10.00")},
    ),
    *_make_facts(5, 4, {"sales_amount": None, "profit": None}),
    *_make_facts(
        9, 9, {}, {"date_id": None}, {"date_id": 19990101}, {"location_id": 9}
    ),
    fact(-7, BASE_ID + 1, BASE_ID + 1),
]

_REPLICA = [
    *_FACTS[:4],
    _FACTS[0],
    {**_FACTS[1], "order_id": ""},
    {**_FACTS[1], "profit": None},
    {**_FACTS[4], "quantity": 5},
    *[fact(BASE_ID - 1, None, None)] * 2,
]

_FILES = {
    "empty.csv": "",
    "only a header.csv": "\ufeffOrder ID,Sales\r\n",
    "_hidden 100% [a]+é.csv": "\n\n Sales ,Order Date,Sales,Note\n1,1/2/2024,2,x\n\n3\n4,5,6,7,8",
    "q.csv": '\ufeff"Order ID",Order Date\r\n"a,""b""\r\n\r\nc",2024-01-02\r\n"NA",""\r\n,\r\n',
    "заказы" * 30 + ".csv": "Order Date\n2024-01-03",
    "a.csv._COPYING_": "Order Date\n2024-01-04",
    "resent/a.csv.gz": "Order Date,Quantity\n2024-01-02,1\n2024-01-02,1\n \n",
    "resent/b.csv": "Order Date,Quantity\n2024-01-02,1\n2024-01-02,1\n \n",
}

EDGE_CASE_ROWS = {
    "raw_orders": _ORDERS + _ORDERS[::5],
    "raw_customers": _CUSTOMERS + _CUSTOMERS[::2],
    "raw_products": _PRODUCTS + _PRODUCTS[::2],
    "order_files": [
        {"file_name": name, "received_at": START, "csv_text": text}
        for name, text in _FILES.items()
    ],
    "dim_customer": _STORED_CUSTOMERS,
    "dim_product": _STORED_PRODUCTS,
    "dim_location": [],
    "dim_date": [],
    "fact_sales": _FACTS,
    "replica_sales": _REPLICA,
}
