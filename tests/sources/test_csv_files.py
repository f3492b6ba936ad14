"""Tests for CSV ingestion. All input files are synthetic, and some are deliberately malformed."""

import os

import pytest
from pyspark.errors import PySparkException

from salesmart.operators.cleaning import nullify
from salesmart.plans.loading import shop_files
from salesmart.runtime.session import session_settings
from salesmart.schemas import EXTRACTS, ORIGIN_COLUMNS, PRODUCTS
from salesmart.sources import order_files
from salesmart.sources.extracts import CsvFolder, read_csv
from salesmart.sources.tables import TableFolder
from tests.support.frames import assert_same_rows, rows, values

HEADER = "\ufeff Size ,Product ID,Coffee Type,Roast Type,Unit Price,Price per 100g,Profit,Note\r\n"


@pytest.fixture
def price_list(spark, tmp_path):
    def write_and_read(text, name="products.csv", **options):
        (tmp_path / name).write_bytes(text.encode())
        return read_csv(spark, str(tmp_path), PRODUCTS, **options)

    return write_and_read


def test_csv_round_trip_preserves_extracts(spark, odd_dir, tmp_path):
    source = TableFolder(spark, odd_dir)
    target = CsvFolder(spark, str(tmp_path))
    target.export(source)
    for extract in EXTRACTS:
        dfs = [
            nullify(folder.read(extract.table_name), extract.cells)
            for folder in (target, source)
        ]
        assert_same_rows(*[df.toArrow() for df in dfs])


@pytest.mark.parametrize("ending", ["\r\n", "\n"])
def test_plain_csv_maps_columns_by_header_and_numbers_rows_in_file_order(
    price_list, ending
):
    records = [
        HEADER.rstrip(),
        '0.20,"Z\r\n1",Ara,L,1,2,"3\n","x"',
        '1.0,Unit 5" Dock',
        "",
    ]
    df = price_list(ending.join(records))
    assert (
        df.drop(*ORIGIN_COLUMNS).schema.simpleString() == PRODUCTS.schema.simpleString()
    )
    assert rows(df, "line_no", "product_id", "size_kg", "profit") == [
        (1, "Z\r\n1", "0.20", "3\n"),
        (2, 'Unit 5" Dock', "1.0", None),
    ]


def test_single_line_records_keep_order_across_partitions(spark, price_list):
    text = HEADER + "".join(f'1,{i}" pot\r\n' for i in range(30))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        actual = rows(price_list(text, line_breaks=False), "line_no", "product_id")
    assert actual == [(i + 1, f'{i}" pot') for i in range(30)]


def test_origin_columns_are_unaffected_by_mtime_or_new_files(price_list, tmp_path):
    text = HEADER + "1,A\r\n1,A\r\n"
    initial_origins = rows(price_list(text), *ORIGIN_COLUMNS)
    os.utime(tmp_path / "products.csv", (0, 0))
    (tmp_path / "again.csv").write_bytes(text.encode())
    reloaded_df = price_list(HEADER + "1,B\r\n", name="a.csv")
    assert (
        rows(reloaded_df.filter("product_id = 'A'"), *ORIGIN_COLUMNS) == initial_origins
    )
    assert len(set(initial_origins)) == 2


def test_load_fails_on_missing_column_or_extra_field(price_list):
    with pytest.raises(ValueError, match="lacks the columns"):
        price_list("Product ID\nA\n")
    with pytest.raises(PySparkException, match="too many fields"):
        price_list(HEADER + "1,2,3,4,5,6,7,8,9\r\n").collect()


def test_unmatched_quote_in_large_shop_file_drops_no_records(spark, tmp_path):
    records = [f"{i},{'x' * 3500}" for i in range(10_000)]
    records[9] = '9,x"y'
    (tmp_path / "big [1].csv").write_text("\n".join(["Order ID,Email", *records]))
    assert (tmp_path / "big [1].csv").stat().st_size > 33 << 20
    df = order_files.read_records(order_files.list_folder(spark, str(tmp_path)))
    assert values(df.selectExpr("int(order_id) AS number"), "number") == list(
        range(10_000)
    )


def test_records_with_extra_fields_are_quarantined_with_file_name(
    spark, store, tmp_path
):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "a.csv").write_text("Order ID,Sales\nfits,1\nshifted,1,200\n")
    listing = order_files.list_folder(spark, str(tmp_path / "drop"))
    valid_df = shop_files.read_order_cells(listing, quarantine=store)
    assert rows(valid_df, "order_id") == [("fits",)]
    rejected_df = store.snapshot().read(shop_files.REJECTED_RECORDS)
    assert rows(rejected_df) == [("a.csv", 2, "too_many_fields", "shifted,1,200")]
