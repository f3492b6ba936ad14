import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import bround, col, lit
from pyspark.sql.types import DoubleType

from salesmart.functions.numbers import (
    ratio_at_least,
    mean_amount,
    to_number,
    to_wide_decimal,
)
from salesmart.operators.frames import literal_table
from salesmart.plans.loading import staging
from salesmart.schemas import ORDERS
from tests.support.frames import rows
from tests.support.records import order

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def read(spark, values, kind="decimal(38,20)"):
    df = literal_table(spark, [(value,) for value in values], "cell string")
    return dict(df.select("cell", to_number(col("cell")).cast(kind)).collect())


def test_parses_numbers_without_precision_loss(spark):
    values = [
        "2",
        "-0.1",
        "+.5",
        "5.",
        " 7\t\r\n",
        "1.25E+2",
        "1e-3",
        "0" * 50 + "1",
        "9" * 18,
    ]
    assert read(spark, values) == {value: Decimal(value) for value in values}


def test_malformed_and_out_of_range_numbers_are_null(spark):
    values = [
        "",
        ".",
        "1,200",
        "$3",
        "1d",
        "inf",
        "nan",
        "1e",
        "1 2",
        "٣",
        "1\x0b",
        "1e18",
        None,
    ]
    assert read(spark, values) == dict.fromkeys(values)


def test_extreme_exponents_parse_to_zero_or_null(spark):
    expected = {
        "0e99": 0,
        "-0.0E+999999999999": 0,
        "1e-999999999": 0,
        "1e999999999": None,
    }
    assert read(spark, expected) == expected


def test_avoids_double_rounding(spark):
    expected = {"1.005": Decimal("1.01"), "1.004" + "9" * 30: Decimal("1.00")}
    expected |= {
        "-1004" + "9" * 30 + "e-33": Decimal("-1.00"),
        "0." + "0" * 40 + "7e41": 7,
    }
    assert read(spark, expected, "decimal(10,2)") == expected


def test_cleaning_and_staging_use_full_input_precision(spark):
    values = {
        "quantity": "2.4999999999999999999999e0",
        "unit_price": "1e-25",
        "profit_margin": "1.000000000000000000001",
    }
    records = [order(1, **values).values(), order(2, profit_margin="1e-25%").values()]
    raw = literal_table(spark, records, ORDERS.schema)
    cleaned = staging.clean_orders(raw, DoubleType())
    assert rows(cleaned, "unit_price", "profit_margin") == [(1e-25, 0.01), (10, 1e-25)]
    assert rows(staging.stage_orders(raw), *values) == [
        (1, 10, 0),
        (2, 0, Decimal("0.01")),
    ]


def test_parsing_matches_python_decimal_on_random_input(spark):
    def parse_with_decimal(value):
        if NUMBER.fullmatch(value.strip()) and Decimal(value).copy_abs() < 10**18:
            return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return None

    rng = random.Random(1)
    values = {
        "".join(rng.choices("00145599..eE+- ", k=rng.randint(1, 8)))
        for _ in range(5000)
    }
    assert read(spark, values, "decimal(22,2)") == {
        value: parse_with_decimal(value) for value in values
    }


@pytest.mark.parametrize(
    ("part", "whole", "threshold", "reached"),
    [(7, 100, 0.07, True), (2, 25, 0.08, True), (8 * 10**15 - 1, 10**17, 0.08, False)],
)
def test_thresholds_compare_exact_ratios(spark, part, whole, threshold, reached):
    meets_threshold = ratio_at_least(
        to_wide_decimal(lit(part)), to_wide_decimal(lit(whole)), threshold
    )
    assert spark.range(1).select(meets_threshold).first()[0] is reached


def test_mean_on_half_cent_boundary_rounds_to_even(spark):
    mean = mean_amount(lit(Decimal("16.05")), lit(6))
    assert spark.range(1).select(bround(mean, 2)).first()[0] == 2.68
