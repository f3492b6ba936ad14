import random
from itertools import groupby
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import spark_partition_id

from salesmart.operators import joins
from salesmart.operators.constraints import check_references, check_unique
from salesmart.operators.frames import literal_table
from salesmart.operators.history import build_scd2_history
from salesmart.operators.joins import join_dimensions, build_key_lookup
from salesmart.operators.keys import add_surrogate_key
from salesmart.operators.mining.encoding import Codebook
from tests.support.frames import get_query_plan, rows, values


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have null keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    return spark.range(6000).selectExpr("id", key_expr)


@pytest.fixture
def dimension(spark):
    return spark.range(400).selectExpr("int(id) AS key", "id * 10 AS attribute")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, dimension, as_if_large, how):
    joined_df = join_dimensions(skewed, {"key": dimension}, ["id"], how)
    assert rows(joined_df) == rows(skewed.join(dimension, "key", how))


def test_hot_and_null_keys_are_distributed_across_partitions(
    skewed, dimension, as_if_large
):
    joined_df = join_dimensions(skewed, {"key": dimension}, ["id"], "left")
    partition_counts_df = (
        joined_df.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    assert max(values(partition_counts_df, "count")) < 6000 / 4


def test_hot_key_scan_is_cached_until_table_changes(
    spark, skewed, dimension, as_if_large, tmp_path, monkeypatch
):
    scan_spy = Mock(wraps=joins._scan_for_hot_keys)
    path = str(tmp_path / "facts")
    monkeypatch.setattr(joins, "_scan_for_hot_keys", scan_spy)
    for n_appends in (1, 2):
        skewed.write.parquet(path, mode="append")
        for how in ("inner", "left"):
            join_dimensions(spark.read.parquet(path), {"key": dimension}, ["id"], how)
        assert scan_spy.call_count == n_appends


def test_only_small_dimensions_are_broadcast(spark, skewed, dimension):
    assert "hashpartitioning" not in get_query_plan(
        join_dimensions(skewed, {"key": dimension}, ["id"])
    )
    large_dim_df = spark.range(10**12).toDF("key")
    assert "SortMergeJoin" in get_query_plan(
        join_dimensions(skewed, {"key": large_dim_df}, ["id"], "left")
    )


def test_key_lookup_filters_large_dimension_to_batch_keys(spark):
    large_dim_df = spark.range(2_000_000).selectExpr(
        "id AS key", "id div 2 AS name", "-id AS attribute"
    )
    batch_df = literal_table(spark, [(3,), (3,), (None,), (-1,)], "name bigint")
    assert rows(
        build_key_lookup(large_dim_df, batch_df, "name", "key", ["attribute"])
    ) == [(3, 6, -6)]


def test_surrogate_keys_are_contiguous_and_ordered_across_partitions(
    spark, as_if_large
):
    shuffled_df = spark.range(3000).selectExpr("xxhash64(id) AS place").repartition(5)
    keyed_rows = rows(
        add_surrogate_key(shuffled_df, ["place"], "key", start=11), "place", "key"
    )
    assert [key for _, key in keyed_rows] == list(range(11, 3011))


def test_check_unique_allows_nulls_only_when_nullable(spark):
    df = literal_table(spark, [(1,), (2,), (2,), (None,)], "key int")
    assert rows(check_unique(df, "key")) == [("2", 2)]
    assert rows(check_unique(df, "key", nullable=False)) == [(None, 1), ("2", 2)]


def test_check_references_ignores_null_foreign_keys(spark, dimension):
    facts_df = literal_table(
        spark, [(1, None), (2, 5), (3, 999), (4, 999)], "id int, key int"
    )
    assert rows(check_references(facts_df, {"key": dimension}, "id")) == [
        ("key", 999, 2, 3)
    ]


@pytest.mark.parametrize("categories", [3, 1500])
def test_category_codes_follow_code_point_order_at_any_cardinality(spark, categories):
    labels = ["", "Z", *[f"a{n:04}" for n in range(categories)], "Ａ", "😀", None]
    codebook = Codebook.fit(
        literal_table(spark, [(v,) for v in labels * 2], "c string"), ["c"]
    )
    test_df = literal_table(
        spark, [(value,) for value in [*labels, "unseen"]], "c string"
    )
    codes = dict(codebook.encode(test_df, {"c": "code"}).collect())
    assert codes == {
        **{value: code for code, value in enumerate(labels)},
        "unseen": None,
    }


def test_null_is_not_encoded_unless_seen_during_fit(spark):
    df = literal_table(spark, [("a",), (None,)], "c string")
    encoded_df = Codebook.fit(df.dropna(), ["c"]).encode(df, {"c": "code"})
    assert rows(encoded_df) == [(None, None), ("a", 0)]


@pytest.mark.parametrize("chance_of_change", [0.003, 0.5])
def test_scd2_history_for_key_spanning_multiple_partitions(
    spark, as_if_large, chance_of_change
):
    rng, records, state = random.Random(3), [], None
    for line_no in range(2000):
        state = (
            rng.choice(["a", "b", None]) if rng.random() < chance_of_change else state
        )
        records.append(
            (rng.choice(["hot"] * 20 + list("adkz")), line_no // 3, line_no, state)
        )
    expected = []
    for key, key_records in groupby(sorted(records), lambda record: record[0]):
        changes = [
            next(run) for _, run in groupby(key_records, lambda record: record[3])
        ]
        end_times = [change[1] for change in changes[1:]] + [None]
        for version_no, (change, valid_to) in enumerate(zip(changes, end_times), 1):
            expected.append(
                (key, version_no, change[3], change[1], valid_to, valid_to is None)
            )

    df = literal_table(spark, records * 2, "key string, at int, line int, state string")
    history_df = build_scd2_history(df, "key", ["key", "state"], "at", "line")
    columns = ["key", "version_no", "state", "valid_from", "valid_to", "is_current"]
    assert rows(history_df, *columns) == expected
