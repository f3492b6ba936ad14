import re
from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType, IntegerType, VarcharType

from salesmart.operators import cleaning
from salesmart.operators.conform import accepted_rows, conform, rejected_rows
from salesmart.operators.frames import literal_table
from salesmart.plans.loading import staging
from salesmart.sources.tables import TableFolder
from tests.support.frames import get_query_plan, rows


def margin(df, column):
    return cleaning.normalize_ratio(cleaning.parse_percent(df, column), column)


@pytest.mark.parametrize(
    ("step", "expected"),
    [
        (
            cleaning.parse_amount,
            {"1,234.50": "1234.5", "$3": "0", "-2": "-2", None: "0"},
        ),
        (
            margin,
            {
                "9%": "0.09",
                "13": "0.13",
                "0.11": "0.11",
                "1%": "1",
                "-5%": "-5",
                "x": "0",
            },
        ),
    ],
)
def test_unparseable_profits_and_margins_default_to_zero(spark, step, expected):
    df = literal_table(
        spark, [(value, value) for value in expected], "raw string, cell string"
    )
    assert dict(step(df, "cell").collect()) == {
        k: Decimal(v) for k, v in expected.items()
    }


def test_nullify_requires_exact_null_token_match(spark):
    df = literal_table(
        spark, [("",), ("NA",), (" NA",), ("na",), ("0",)], "cell string"
    )
    assert rows(cleaning.nullify(df, ["cell"])) == [
        (None,),
        (None,),
        (" NA",),
        ("0",),
        ("na",),
    ]


def test_headers_are_trimmed_and_codes_decoded(spark):
    df = literal_table(spark, [("L",), ("l",)], "` Roast Type ` string")
    renamed_df = cleaning.project(cleaning.trim_headers(df), {"roast": "Roast Type"})
    decoded_df = cleaning.decode(renamed_df, "roast", {"L": "Light"}, "name")
    assert rows(decoded_df) == [("L", "Light"), ("l", None)]


def test_conform_rounds_or_rejects_values_without_truncating(spark):
    records = [
        ("😀😀", Decimal("-2.5"), Decimal("3.885")),
        ("abc", Decimal("1e10"), None),
        (None, Decimal("2147483647.5"), None),
        (None, None, Decimal("99.995")),
    ]
    df = literal_table(
        spark, records, "id string, bags decimal(20,4), price decimal(20,4)"
    )
    target_types = {
        "id": VarcharType(2),
        "bags": IntegerType(),
        "price": DecimalType(4, 2),
    }
    conformed_df = conform(df, target_types)
    assert rows(accepted_rows(conformed_df)) == [("😀😀", -3, Decimal("3.89"))]
    assert rows(rejected_rows(conformed_df), "refusal.*") == [
        ("bags", "out_of_range"),
        ("id", "too_long"),
        ("price", "out_of_range"),
    ]


def test_staging_parses_values_once_and_codegen_stays_under_jit_limit(
    spark, sample_dir
):
    staged_df = staging.stage_orders(TableFolder(spark, sample_dir).read("raw_orders"))
    valid_df = staging.valid_records(staged_df)
    assert get_query_plan(valid_df).count("RLIKE") == get_query_plan(staged_df).count(
        "RLIKE"
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(valid_df, "codegen")
    )
    assert max(map(int, method_sizes)) < 8000
