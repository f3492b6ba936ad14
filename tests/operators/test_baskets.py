import random

import pytest

from salesmart.operators.frames import literal_table
from salesmart.operators.mining import baskets
from tests.support.frames import rows


def make_baskets(spark, counts):
    records = [
        (items.split(),) for items, n_orders in counts.items() for _ in range(n_orders)
    ]
    return literal_table(spark, records, "basket array<string>")


def make_basket_counts(spark, counts):
    return baskets.count_distinct_baskets(make_baskets(spark, counts))


@pytest.mark.parametrize("catalogue", [None, ["c", "a", "b"]])
def test_baskets_are_net_of_returns(spark, catalogue):
    order_lines = [
        (1, "b", 1),
        (1, "a", 3),
        (1, "a", -1),
        (1, "c", None),
        (2, "a", 2),
        (2, "a", -2),
    ]
    df = literal_table(
        spark, [*order_lines, (None, "a", 1), (3, None, 1)], "o int, i string, q int"
    )
    assert rows(baskets.build_baskets(df, ["o"], "i", "q", catalogue)) == [
        (1, ["a", "b"]),
        (2, []),
    ]
