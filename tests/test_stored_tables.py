from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfsmith.operators.joins import add_up
from shelfsmith.sources import files
from shelfsmith.sources.batch_log import BatchLog
from shelfsmith.sources.folded_log import CompactedLog, UpsertTable
from shelfsmith.sources.stored_table import PartitionedTable
from shelfsmith.sources.workspace import IterationCheckpointer
from tests.support.compare import assert_same_rows
from tests.support.faults import list_parquet_files, stopped_at
from tests.support.tables import create_df

SCHEMA = "store_id int, week int, units bigint"
SUM_UNITS = partial(add_up, measures=["units"])


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, values)


@pytest.fixture
def totals(spark, out):
    return PartitionedTable(spark, out, SCHEMA, "week")


def test_merge_is_idempotent_and_leaves_other_partitions_unchanged(totals, rows, out):
    assert totals.read().count() == 0
    totals.merge("a", rows((1, 1, 5), (None, 2, 7)), SUM_UNITS)
    files_before = list_parquet_files(f"{out}/week=1")
    for _ in range(2):
        totals.merge("b", rows((None, 2, 1), (1, 3, None)), SUM_UNITS)
    totals.merge("nothing", rows(), SUM_UNITS)
    assert_same_rows(totals.read(), [(1, 1, 5), (None, 2, 8), (1, 3, None)])
    assert list_parquet_files(f"{out}/week=1") == files_before
    assert not list_parquet_files(f"{out}/_staged")


@pytest.mark.parametrize(
    "owner, step, after",
    [
        (PartitionedTable, "_write", False),
        (PartitionedTable, "_write", True),
        (files, "touch", True),
    ],
)
def test_interrupted_merge_applies_exactly_once_on_retry(
    totals, rows, owner, step, after
):
    totals.merge("a", rows((1, 1, 5)), SUM_UNITS)
    with stopped_at(owner, step, after=after):
        totals.merge("b", rows((1, 1, 1)), SUM_UNITS)
    totals.merge("b", rows((1, 1, 1)), SUM_UNITS)
    totals.merge("c", rows((1, 1, 10)), SUM_UNITS)
    assert_same_rows(totals.read(), [(1, 1, 16)])


def test_merge_retry_restores_partition_lost_during_commit(totals, rows, out):
    totals.merge("a", rows((1, 1, 5)), SUM_UNITS)
    with stopped_at(PartitionedTable, "_write"):
        totals.merge("b", rows((2, 1, 1)), SUM_UNITS)
    for path in list_parquet_files(f"{out}/week=1"):
        path.unlink()
    totals.merge("b", rows((2, 1, 1)), SUM_UNITS)
    assert_same_rows(totals.read(), [(1, 1, 5), (2, 1, 1)])


def test_merge_evaluates_delta_once(spark, totals, rows):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda week: call_count.add(1) or week, "int")
    totals.merge("a", rows((1, 1, 5)), SUM_UNITS)
    totals.merge(
        "b", rows((1, 1, 1)).withColumn("week", counting_udf("week")), SUM_UNITS
    )
    assert call_count.value == 1


def test_log_writes_only_batch_rows_until_compaction(spark, out, rows):
    log = CompactedLog(spark, out, SCHEMA, SUM_UNITS, compact_after=3)
    log.add("a", rows(*((store, 1, 1) for store in range(500))))
    files_before = list_parquet_files(out)
    snapshot_df = log.read()
    for _ in range(2):
        log.add("b", rows((1, 1, 10), (None, 2, 7)))
    assert files_before < list_parquet_files(out)
    assert (
        spark.read.parquet(*map(str, list_parquet_files(out) - files_before)).count()
        == 2
    )

    with stopped_at(CompactedLog, "rebase"):
        log.add("c", rows((1, 1, 100)))
    for batch_id in "cba":
        log.add(batch_id, rows((1, 1, 100)))
    assert all("/bases/" in path for path in log.read().inputFiles())
    log.add("d", rows((None, 2, 1)))
    assert_same_rows(log.read().filter("units > 1"), [(1, 1, 111), (None, 2, 8)])
    assert snapshot_df.filter("units = 1").count() == 500


def test_replace_where_deletes_stale_rows_and_preserves_other_keys(spark, out, rows):
    table = UpsertTable(spark, out, SCHEMA, ["store_id"])
    table.replace_all(rows((1, 1, 1), (1, 2, 1), (2, 1, 2), (3, 1, 3)))
    files_before = list_parquet_files(out)
    table.replace_where(
        rows((1, 9, 9), (4, 1, 4)), create_df(spark, "store_id int", zip([1, 2, 4]))
    )
    assert_same_rows(table.read(), [(1, 9, 9), (3, 1, 3), (4, 1, 4)])
    assert files_before < list_parquet_files(out)
    table.replace_all(rows((2, 5, 5)))
    assert_same_rows(table.read(), [(2, 5, 5)])
    table.replace_where(rows(), create_df(spark, "store_id int", [(2,)]))
    assert table.read().count() == 0


def test_batch_log_ignores_uncommitted_batch_and_rewrites_it_on_retry(spark, out, rows):
    log = BatchLog(spark, out, SCHEMA)
    log.add("a", lambda: rows((1, 1, 1)))
    log.add("a", lambda: rows((9, 9, 9)))
    log.add("b", lambda: rows((8, 8, 8)))
    Path(f"{out}/batch=b/_SUCCESS").unlink()
    assert_same_rows(log.read(), [(1, 1, 1)])
    log.add("b", lambda: rows((2, 2, 2)))
    assert_same_rows(log.read(), [(1, 1, 1), (2, 2, 2)])


@pytest.mark.parametrize("batch", ["", "..", "a/b", "a.b", "_x"])
def test_rejects_path_unsafe_batch_names(spark, out, totals, rows, batch):
    with pytest.raises(ValueError):
        BatchLog(spark, out, SCHEMA).add(batch, rows)
    with pytest.raises(ValueError):
        totals.merge(batch, rows(), SUM_UNITS)
    with pytest.raises(ValueError):
        CompactedLog(spark, out, SCHEMA, SUM_UNITS).add(batch, rows())


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark, rows):
    checkpointer = IterationCheckpointer("doubling")
    first_df = checkpointer.advance(rows((1, 1, 1)))
    paths = first_df.inputFiles()
    assert_same_rows(
        checkpointer.advance(SUM_UNITS(first_df.union(first_df))), [(1, 1, 2)]
    )
    assert paths and not any(files.exists(spark, path) for path in paths)
