from types import SimpleNamespace

import pytest

from salesmart.runtime import files
from salesmart.runtime.parallel import run_concurrently
from salesmart.runtime.scratch import (
    MAX_INLINE_ROWS,
    materialize,
    scratch_path,
    scratch_scope,
    inline_or_materialize,
)
from salesmart.runtime.sizes import repartition_for_parallelism
from tests.support.frames import get_query_plan, values


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_file = materialize(spark.range(1), "lasting").inputFiles()[0]
    with scratch_scope(spark):
        scoped_file = materialize(spark.range(1), "passing").inputFiles()[0]
    assert spark.conf.get("spark.checkpoint.dir") in scoped_file
    assert files.exists(spark, unscoped_file) and not files.exists(spark, scoped_file)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")


@pytest.mark.parametrize("size", [0, MAX_INLINE_ROWS, MAX_INLINE_ROWS + 2])
def test_inline_or_materialize_preserves_all_rows(spark, size):
    assert values(inline_or_materialize(spark.range(size), "numbers"), "id") == list(
        range(size)
    )


@pytest.mark.parametrize(
    ("size", "shuffled"), [(10, False), (200_000, True), (10**12, False)]
)
def test_only_medium_sized_tables_are_repartitioned(spark, size, shuffled):
    assert (
        "Exchange" in get_query_plan(repartition_for_parallelism(spark.range(size)))
    ) is shuffled


def test_run_concurrently_raises_after_other_tasks_finish(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: row_counts.append(spark.range(5).count())
        )
    assert row_counts == [5]
