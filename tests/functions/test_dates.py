from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from salesmart.functions.dates import DATE_FORMATS, parse_date, to_utc_date
from salesmart.operators.frames import literal_table


def read(spark, values, formats=DATE_FORMATS):
    df = literal_table(spark, [(value,) for value in values], "cell string")
    return dict(df.select("cell", parse_date(col("cell"), formats)).collect())


def test_all_formats_parse_date_skipped_by_session_time_zone(spark):
    values = [
        "2011-12-30",
        "12/30/2011",
        "2011-12-30 23:59:59",
        " 2011-12-30\r\n",
        "\t12/30/2011 ",
    ]
    assert read(spark, values) == dict.fromkeys(values, date(2011, 12, 30))


def test_invalid_and_malformed_dates_are_null(spark):
    invalid = ["2023-02-29", "13/1/2020", "0000-01-01", "2020-01-01 24:00:00"]
    malformed = ["2020-1-1", "2020", "1/1/20", "2020-01-01T10:00:00", "today", "", None]
    assert set(read(spark, invalid + malformed).values()) == {None}


def test_custom_formats_are_applied_and_validated(spark):
    actual = read(spark, ["05.09.2019", "2019-09-05"], ["dd.MM.yyyy"])
    assert actual == {"05.09.2019": date(2019, 9, 5), "2019-09-05": None}
    with pytest.raises(ValueError, match="must name the year"):
        parse_date(col("cell"), ["MM/dd"])


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
        datetime(2024, 3, 1, 23, tzinfo=UTC),
    ]
    df = literal_table(
        spark, [(timestamp,) for timestamp in timestamps], "at timestamp"
    )
    dates = [utc_date for (utc_date,) in df.select(to_utc_date(col("at"))).collect()]
    assert dates == [timestamp.date() for timestamp in timestamps]
