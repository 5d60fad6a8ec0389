"""Tests for table storage: atomic writes, partitions, upserts and the shared checkpoint directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from innledger.errors import ConcurrentWriteError, NotReadyError
from innledger.parallelism import run_in_parallel
from innledger.scratch import get_shared_folder
from innledger.sources.keyed import KeyedTable
from innledger.sources.warehouse import Warehouse

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def values(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def monthly(spark, warehouse):
    table = warehouse.table("area/monthly", "day DATE, amount BIGINT", month_of="day")
    rows = [(1, "2025-01-01", "dropped"), (2, "2025-02-01", "dropped")]
    table.replace(spark.createDataFrame(rows, "amount INT, day STRING, surplus STRING"))
    return table


def test_write_conforms_rows_to_declared_schema(monthly):
    assert monthly.read().dtypes == [("day", "date"), ("amount", "bigint")]
    assert values(monthly.read()) == [(JANUARY, 1), (FEBRUARY, 2)]


def test_missing_table_reads_as_empty_only_with_declared_schema(warehouse):
    assert warehouse.tax_mirror.read().count() == 0
    with pytest.raises(NotReadyError):
        warehouse.dim_company_limited.read()


def test_in_place_partition_overwrite_preserves_other_partitions_and_reader_snapshots(
    monthly,
):
    snapshot_df = monthly.read()
    january_files = monthly.read(months=[JANUARY]).inputFiles()
    monthly.replace_months(
        monthly.read(months=[FEBRUARY]).selectExpr("day", "amount * 10 AS amount"),
        [FEBRUARY],
    )

    assert values(monthly.read()) == [(JANUARY, 1), (FEBRUARY, 20)]
    assert monthly.read(months=[JANUARY]).inputFiles() == january_files
    assert values(snapshot_df) == [(JANUARY, 1), (FEBRUARY, 2)]
    assert monthly.version().months_changed_since(monthly.version(1)) == {FEBRUARY}


def test_overwrite_with_no_rows_clears_partition(monthly):
    monthly.replace_months(monthly.read().limit(0), [JANUARY])
    assert values(monthly.read()) == [(FEBRUARY, 2)]


def test_failed_write_is_not_committed(monthly):
    def failing_audit(_written_df):
        raise ValueError("rejected")

    version_before = monthly.version()
    january_df = monthly.read(months=[JANUARY])
    with pytest.raises(Exception, match="task failed"):
        monthly.replace(
            monthly.read().selectExpr(
                "day", "if(amount = 2, raise_error('task failed'), 0) AS amount"
            )
        )
    with pytest.raises(ValueError, match="rejected"):
        monthly.replace_months(january_df, [JANUARY], audit=failing_audit)
    with pytest.raises(ValueError, match="outside the months"):
        monthly.replace_months(january_df, [MARCH])
    assert monthly.version() == version_before


def test_concurrent_write_conflict_rejects_later_commit(monthly):
    january_df = monthly.read(months=[JANUARY])
    with pytest.raises(ConcurrentWriteError):
        monthly.replace_months(
            january_df, [JANUARY], audit=lambda _written_df: monthly.append(january_df)
        )
    assert monthly.read().count() == 3


def test_unused_folders_excludes_recent_and_released_versions(spark, warehouse):
    released = warehouse.silver.table("kept")
    unreleased = warehouse.table("area/plain")
    released.replace(spark.range(1))
    warehouse.silver.release(["kept"], {})
    for _ in range(3):
        released.replace(spark.range(1))
        unreleased.replace(spark.range(1))
    assert warehouse.unused_folders() == [
        f"{unreleased.path}/data/{unreleased.version(1).folders[0]}"
    ]


def test_unused_folders_excludes_silver_version_referenced_by_gold(spark, warehouse):
    staged = warehouse.silver.table("staged")
    for _ in range(4):
        staged.replace(spark.range(1))
        warehouse.silver.release(["staged"], {})
    warehouse.gold.release([], {"silver": 2})
    assert warehouse.unused_folders() == [
        f"{staged.path}/data/{staged.version(1).folders[0]}"
    ]


def test_sorted_table_is_globally_ordered_across_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = Warehouse(session, str(tmp_path)).table("sorted", sort_by=["key"])
    table.replace(session.range(1000).selectExpr("xxhash64(id) AS key"))

    files = sorted(Path(table.path).glob("data/*/*.parquet"))
    keys = [key for file in files for key in pq.read_table(file)["key"].to_pylist()]
    assert len(files) > 1 and keys == sorted(keys)


def test_compaction_preserves_upserts_and_deletes(spark, warehouse):
    table, expected = (
        KeyedTable(warehouse, "keyed", "key INT, value INT", ["key"], max_changes=2),
        {},
    )
    for batch in (
        {1: 1, 2: 2, None: 3},
        {1: None, None: 4},
        {1: None, None: 4},
        {3: 5, 9: None},
        {1: 6},
    ):
        table.upsert(
            spark.createDataFrame(list(batch.items()), "key INT, value INT"),
            delete_if="value IS NULL",
        )
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert values(table.read()) == sorted(expected.items(), key=str)
        assert not table.log.version().crowded_buckets(4)


def test_touched_groups_prunes_buckets_and_empty_upsert_skips_commit(spark, warehouse):
    table = KeyedTable(warehouse, "keyed", "key INT, value INT", ["key"])
    table.upsert(spark.range(100).selectExpr("id AS key", "0 AS value"))
    table.upsert(spark.range(1).selectExpr("7 AS key", "1 AS value"))
    changed_df = table.touched_groups("key")
    version_before = table.log.version()
    assert [(row.key, row.value) for row in changed_df.collect()] == [(7, 1)]
    assert (
        len({file.split("/")[-2] for file in changed_df.inputFiles()})
        == 1
        < len(version_before.folders) - 1
    )
    table.upsert(table.read().limit(0))
    assert (
        table.log.version() == version_before and table.touched_groups("key").isEmpty()
    )


def test_bucket_appends_are_compacted_without_rewriting_base_files(spark, warehouse):
    table = warehouse.table("bucketed", "key INT, value INT", bucket_by="key")
    base_version = table.replace(spark.range(100).selectExpr("id AS key", "0 AS value"))
    for value in (1, 2, 3):
        table.append(spark.range(1).selectExpr("7 AS key", f"{value} AS value"))
        table.merge_appends(3)
    assert len(table.version().folders) == len(base_version.folders) + 1
    assert values(table.added_since(base_version)) == [(7, 1), (7, 2), (7, 3)]


def fake_cluster(conf: dict):
    dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: dirs[0] if dirs else None,
        setCheckpointDir=dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(fake_cluster({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_cluster({}))


def test_scratch_warehouses_get_unique_roots_under_shared_folder(spark):
    first = Warehouse.scratch(spark)
    second = Warehouse.scratch(spark)
    assert first.root != second.root and first.root.startswith(get_shared_folder(spark))


def test_run_in_parallel_waits_for_all_steps_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(5).count())
        )
    assert finished == [5]
