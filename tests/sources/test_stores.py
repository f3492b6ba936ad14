import pytest
from py4j.protocol import Py4JJavaError

from salesmart.operators.frames import literal_table
from salesmart.schemas import DIM_LOCATION, FACT_SALES, STAR
from salesmart.sources.database import Database
from salesmart.sources.documents import read_json, write_json
from salesmart.sources.parquet_store import RANGE_BITS, ConcurrentWriteError
from salesmart.sources.tables import run_query
from salesmart.sources.updates import UpsertTable, rewrite_rows
from tests.support.frames import assert_same_rows, rows, values


def test_commits_are_atomic_and_snapshots_are_isolated(spark, store):
    store.replace({"a": spark.range(1), "b": spark.range(1)})
    initial_snapshot = store.snapshot()
    with pytest.raises(InterruptedError), store.change() as txn:
        txn.replace("a", spark.range(2))
        raise InterruptedError
    assert store.snapshot().read("a").count() == 1

    store.replace({"a": spark.range(3)})
    assert [store.snapshot().read(name).count() for name in "ab"] == [3, 1]
    assert initial_snapshot.read("a").count() == 1


def test_concurrent_write_rejects_later_commit(spark, store):
    with pytest.raises(ConcurrentWriteError), store.change() as stale_txn:
        stale_txn.replace("a", spark.range(1))
        store.replace({"a": spark.range(2)})
    assert store.snapshot().read("a").count() == 2


def test_rows_are_appended_by_column_name(spark, store):
    store.append({"t": literal_table(spark, [(1, "a")], "id bigint, name string")})
    store.append({"t": literal_table(spark, [("b", 2)], "name string, id int")})
    assert rows(store.snapshot().read("t")) == [(1, "a"), (2, "b")]
    with pytest.raises(ValueError, match="has no columns"):
        store.append({"t": literal_table(spark, [(3,)], "other int")})


def test_rewrite_rows_replaces_only_affected_key_ranges(spark, store):
    step = 1 << (RANGE_BITS - 1)
    with store.change() as txn:
        txn.replace("t", spark.range(0, 8 * step, step, 1), ranged_by="id")
    initial_paths = set(txn.tables["t"].paths)
    with store.change() as txn:
        rewrite_rows(txn, "t", "id", stale=spark.range(1), fresh=spark.range(1, 3))
    assert values(txn.read("t"), "id") == [1, 2, *range(step, 8 * step, step)]
    assert (
        len(txn.tables["t"].paths),
        len(initial_paths & set(txn.tables["t"].paths)),
    ) == (4, 3)


def test_small_upserts_are_compacted_without_rewriting_base_data(spark, store):
    table = UpsertTable("latest", ("id",))
    with store.change() as txn:
        table.upsert(
            txn, spark.range(0, 20_000, 1, 1).selectExpr("id", "xxhash64(id) AS n")
        )
    (base_path,) = txn.tables["latest"].paths
    for step in range(18):
        with store.change() as txn:
            table.upsert(
                txn, literal_table(spark, [(step % 2, step)], "id long, n long")
            )
    snapshot = store.snapshot()
    assert snapshot.version == 19
    assert rows(table.read(snapshot).filter("id < 2")) == [(0, 16), (1, 17)]
    assert base_path in snapshot.tables["latest"].paths
    assert len(snapshot.tables["latest"].paths) < 9


def test_database_enforces_length_and_key_constraints(spark):
    database = Database.embedded(spark, "constraints")
    database.declare(STAR)

    def make_locations(*records):
        return {"dim_location": literal_table(spark, records, DIM_LOCATION.schema)}

    valid_rows = [
        (1, "A", None, None),
        (2, "A ", None, None),
        (3, None, "", ""),
        (4, None, "", ""),
    ]
    database.append(make_locations(*valid_rows))
    orphan_df = literal_table(
        spark, [(1, *[None] * 4, 9, *[None] * 5)], FACT_SALES.schema
    )
    for invalid_tables in (
        make_locations((1, "B", None, None)),
        make_locations((5, "A", None, None)),
        make_locations((5, "B" * 51, None, None)),
        {**make_locations((5, "B", None, None)), "fact_sales": orphan_df},
    ):
        with pytest.raises(Py4JJavaError, match="constraint|truncation"):
            database.append(invalid_tables)
    assert rows(database.read("dim_location")) == valid_rows


def test_replace_recreates_results_table_with_new_schema(spark):
    database = Database.embedded(spark, "results")
    detail = "é\N{HOT BEVERAGE}" * 40_000
    database.replace({"other": spark.range(1), "mining_results": spark.range(3)})
    metrics_df = literal_table(
        spark, [(None, detail)], "metric_value string, detail string"
    )
    database.replace({"mining_results": metrics_df})
    assert_same_rows(database.read("mining_results").toArrow(), metrics_df.toArrow())
    assert rows(database.read("other")) == [(0,)]


def test_repr_hides_connection_options(spark):
    # Dummy password, used only by this test.
    assert "s3cret" not in repr(
        Database(spark, {"url": "jdbc:x", "password": "s3cret"})
    )


def test_run_query_resolves_tables_without_leaking_temp_views(spark, store):
    store.replace({"t": spark.range(4)})
    sql = (
        "WITH odd AS (SELECT * FROM t WHERE id % 2 = 1) SELECT sum(id), '{x}' FROM odd;"
    )
    assert rows(run_query(store.snapshot(), ["t"], sql)) == [(4, "{x}")]
    assert not spark.catalog.tableExists("t")


def test_write_json_overwrites_file_and_preserves_nulls(spark, tmp_path):
    path = tmp_path / "results.json"
    schema = "part struct<score: double, name: string>"
    for name in ("first", "sécond"):
        write_json(literal_table(spark, [({"name": name},)], schema), str(path))
    assert '"score": null' in path.read_text()
    assert rows(read_json(spark, str(path), schema), "part.*") == [(None, "sécond")]
