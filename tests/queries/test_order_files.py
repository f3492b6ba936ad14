"""Compare order file queries with results from Python's built-in CSV reader."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from salesmart.queries.expected import get_expected_sql
from salesmart.schemas import MEASURES, ORDER_FILES, ORDERS, SCHEMAS
from tests.support.brute_force import parse_csv_records, parse_order_records
from tests.support.frames import assert_same_rows, connect_duckdb, write_tables
from tests.support.records import START


@pytest.fixture(scope="module")
def files(odd_dir):
    return pq.read_table(f"{odd_dir}/{ORDER_FILES}.parquet").to_pylist()


@pytest.fixture(scope="module")
def records(files):
    return [
        {"file_name": file["file_name"], **record}
        for file in files
        for record in parse_order_records(file["csv_text"])
    ]


def test_each_file_is_parsed_using_its_own_header(arrow_result, records):
    assert_same_rows(arrow_result("read_order_files"), pa.Table.from_pylist(records))


def test_audit_reports_metrics_for_every_file(arrow_result, files):
    expected = []
    first_file_by_content = {}
    known_headers = set(ORDERS.headers.values())
    for file in sorted(
        files, key=lambda file: (file["received_at"], file["file_name"])
    ):
        header, data_rows = parse_csv_records(file["csv_text"])
        expected.append(
            {
                "file_name": file["file_name"],
                "header_fields": len(header),
                "absent_columns": len(known_headers - set(header)),
                "extra_columns": sum(name not in known_headers for name in header),
                "record_count": len(data_rows),
                "short_records": sum(len(record) < len(header) for record in data_rows),
                "long_records": sum(len(record) > len(header) for record in data_rows),
                "copy_of": (
                    first_file_by_content.get(file["csv_text"]) if data_rows else None
                ),
            }
        )
        first_file_by_content.setdefault(file["csv_text"], file["file_name"])
    assert_same_rows(arrow_result("order_file_audit"), pa.Table.from_pylist(expected))


def test_streaming_cleaning_matches_batch_cleaning(arrow_result, records, tmp_path):
    raw_orders = [
        {"line_no": n, "received_at": START, **record}
        for n, record in enumerate(records)
    ]
    data_dir = write_tables(
        tmp_path, {**dict.fromkeys(SCHEMAS, []), ORDERS.table_name: raw_orders}
    )
    order_lines = (
        connect_duckdb(data_dir)
        .sql(get_expected_sql("conform_order_lines"))
        .to_arrow_table()
    )
    file_names = [
        records[line_no]["file_name"] for line_no in order_lines["line_no"].to_pylist()
    ]
    expected = order_lines.drop_columns(["line_no", "date_id"]).append_column(
        "file_name", [file_names]
    )
    assert_same_rows(arrow_result("stream_order_files"), expected)


def test_append_deduplicates_files_by_content_keeping_earliest(result, ask, files):
    latest_first = sorted(
        files, key=lambda f: (f["received_at"], f["file_name"]), reverse=True
    )
    first_file_by_content = {
        file["csv_text"]: file["file_name"] for file in latest_first
    }
    appended = result("append_order_files")
    streamed = result("stream_order_files")
    expected = streamed[streamed.file_name.isin(first_file_by_content.values())]
    common_columns = ["file_name", "order_id", *MEASURES]
    arrow_tables = [
        pa.Table.from_pandas(pdf[common_columns], preserve_index=False)
        for pdf in (appended, expected)
    ]
    assert_same_rows(*arrow_tables)
    first_id = ask("SELECT max(sale_id) + 1 AS id FROM fact_sales").id[0]
    assert sorted(appended.sale_id) == list(range(first_id, first_id + len(appended)))
    assert not appended.duplicated(["file_name", "record_no"]).any()
