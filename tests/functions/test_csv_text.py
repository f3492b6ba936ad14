import csv
import io
import random

from pyspark.sql.functions import col, transform

from salesmart.functions import csv_text
from salesmart.operators.frames import literal_table


def parse(spark, texts):
    df = literal_table(spark, [(text,) for text in texts], "text string")
    parsed = transform(
        csv_text.split_records(col("text")),
        lambda record: csv_text.parse_fields(record),
    )
    return [records for (records,) in df.select(parsed).collect()]


def test_round_trips_python_csv_writer_output(spark):
    rng, expected, texts = random.Random(2), [], []
    fragments = ["a", "é", " ", ",", '"', "\n", "\r\n", "\\"]
    for _ in range(300):
        records = [
            [
                "".join(rng.choices(fragments, k=rng.randint(0, 4)))
                for _ in range(rng.randint(1, 4))
            ]
            for _ in range(rng.randint(0, 4))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = rng.choice(["\n", "\r\n", "\n\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(
            records
        )
        expected.append(records)
        texts.append(rng.choice(["", "\ufeff"]) + buffer.getvalue())
    assert parse(spark, texts) == expected


def test_long_fields_and_records_are_not_truncated(spark):
    texts = ['"' + 'a""' * 200_000 + '"', '"x",' * 20_000]
    assert parse(spark, texts) == [[['a"' * 200_000]], [["x"] * 20_000 + [""]]]
