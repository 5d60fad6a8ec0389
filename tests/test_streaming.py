"""Tests that streaming results are independent of batch boundaries, arrival order and restarts."""

import random
from pathlib import Path

import pytest

from innledger.sources.warehouse import Warehouse
from innledger.streaming import arrivals, register, turnover
from innledger.streaming.mirror import follow_tax_mirror, stream_tax_mirror
from innledger.streaming.runner import read_stream
from tests.support.builders import NAN, tax_row, housing_row
from tests.support.faults import stopped_at
from tests.support.tables import (
    assert_same_rows,
    run_sql_definition,
    to_dicts,
    read_rows,
    write_rows,
)

BRONZE_TABLES = ["housing_raw", "tax_raw"]

# SQL definition name -> (function that starts the stream, source tables, sink table accessor).
STREAMS = {
    "stream_housing_capacity": (
        register.follow_regional_capacity,
        ["housing_raw"],
        register.regional_capacity,
    ),
    "stream_accommodation_state": (
        register.follow_accommodation_states,
        ["housing_raw"],
        register.accommodation_states,
    ),
    "stream_company_quarter_upsert": (
        turnover.follow_company_figures,
        ["tax_raw"],
        turnover.company_figures,
    ),
    "stream_turnover_per_bed": (
        turnover.follow_turnover_per_bed,
        BRONZE_TABLES,
        turnover.turnover_per_bed,
    ),
    "stream_load_sessions": (
        arrivals.follow_arrivals,
        BRONZE_TABLES,
        arrivals.arrival_slots,
    ),
}


class StreamHarness:
    """Test harness that writes files to a landing directory and restarts the stream for each catch-up run."""

    def __init__(self, warehouse, start_stream, tables):
        self.warehouse = warehouse
        self.follow = start_stream
        self.tables = tables
        self.folder = Path(warehouse.root).with_name("landing")
        for table in tables:
            (self.folder / f"{table}.parquet").mkdir(parents=True)

    def land(self, table: str, rows: list[dict]) -> None:
        target_dir = self.folder / f"{table}.parquet"
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        write_rows(self.folder / "draft", table, rows)
        (self.folder / "draft").rename(
            target_dir / f"part-{len(list(target_dir.iterdir()))}.parquet"
        )

    def catch_up(self) -> None:
        spark = self.warehouse.spark
        streams = [
            read_stream(spark, str(self.folder), table, files_per_batch=1)
            for table in self.tables
        ]
        self.follow(self.warehouse, *streams).awaitTermination()

    def deliver_unevenly(self, data_dir: str) -> None:
        """Deliver all rows in random order over three batches, injecting a failure after a write in the second."""
        rows_by_table = {table: read_rows(data_dir, table) for table in self.tables}
        for table, rows in rows_by_table.items():
            random.Random(4).shuffle(rows)
            self.land(table, rows[0::3])
        self.catch_up()
        for table, rows in rows_by_table.items():
            self.land(table, rows[1::3])
            self.land(table, rows[2::3])
        with stopped_at(self.warehouse.root, after=True):
            self.catch_up()
        self.catch_up()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_after_out_of_order_input_and_restart(
    spark, odd_dir, tmp_path, side_by_side, name
):
    def run_stream(stream_name: str):
        start_stream, tables, get_sink = STREAMS[stream_name]
        warehouse = Warehouse(spark, str(tmp_path / stream_name / "warehouse"))
        StreamHarness(warehouse, start_stream, tables).deliver_unevenly(odd_dir)
        sink_df = get_sink(warehouse).read()
        return to_dicts(
            arrivals.sessionize_loads(sink_df)
            if get_sink is arrivals.arrival_slots
            else sink_df
        )

    assert_same_rows(side_by_side(run_stream), run_sql_definition(name, odd_dir))


def assert_each_new_hash_once(appended, data_dir: str) -> None:
    bronze_rows, appended = read_rows(data_dir, "tax_raw"), to_dicts(appended)
    existing_hashes = {row["record_hash"] for row in read_rows(data_dir, "tax_mirror")}
    new_hashes = {row["record_hash"] for row in bronze_rows} - existing_hashes
    assert sorted(row["record_hash"] for row in appended) == sorted(new_hashes)
    assert all(row in bronze_rows for row in appended)


def test_mirror_stream_deduplicates_single_batch(spark, odd_dir):
    assert_each_new_hash_once(stream_tax_mirror(spark, odd_dir), odd_dir)


def test_mirror_stream_deduplicates_after_out_of_order_input_and_restart(
    warehouse, odd_dir
):
    warehouse.adopt(odd_dir, "tax_mirror")
    version_before = warehouse.tax_mirror.version()
    StreamHarness(warehouse, follow_tax_mirror, ["tax_raw"]).deliver_unevenly(odd_dir)
    assert_each_new_hash_once(warehouse.tax_mirror.added_since(version_before), odd_dir)
    assert set(version_before.folders) < set(warehouse.tax_mirror.version().folders)


def test_mirror_stream_skips_commit_for_duplicate_batch(warehouse):
    harness = StreamHarness(warehouse, follow_tax_mirror, ["tax_raw"])
    for _ in range(2):
        harness.land("tax_raw", [tax_row(1, 2025)])
        harness.catch_up()
    assert warehouse.tax_mirror.version().number == 1


def test_turnover_per_bed_upserts_and_deletes_when_either_source_changes(warehouse):
    harness = StreamHarness(warehouse, turnover.follow_turnover_per_bed, BRONZE_TABLES)

    def ingest(table: str, *rows: dict) -> dict:
        harness.land(table, list(rows))
        harness.catch_up()
        return {
            row.company_id: row.turnover_per_bed
            for row in turnover.turnover_per_bed(warehouse).read().collect()
        }

    assert (
        ingest("housing_raw", housing_row("1|2", "Hut", "2025-08-01", beds_total=4))
        == {}
    )
    assert ingest(
        "tax_raw",
        *(tax_row(code, 2025, "2025-07-01", turnover_eur=[0, 80]) for code in (1, 12)),
    ) == {"12": 20}
    # The same business key now resolves to a different company.
    assert ingest(
        "housing_raw", housing_row("1", "2|Hut", "2025-09-01", beds_total=8)
    ) == {"1": 10}
    assert (
        ingest("tax_raw", tax_row(1, 2025, "2025-10-01", turnover_eur=[0, NAN])) == {}
    )
    assert (
        ingest(
            "tax_raw",
            tax_row(1, 2025, "2025-07-01", "2026-01-01", turnover_eur=[0, 99]),
        )
        == {}
    )


def test_running_stream_merges_sessions_when_late_row_fills_gap(spark, warehouse):
    harness = StreamHarness(warehouse, arrivals.follow_arrivals, BRONZE_TABLES)
    streams = [
        read_stream(spark, str(harness.folder), table) for table in BRONZE_TABLES
    ]
    query = arrivals.follow_arrivals(warehouse, *streams, every="100 milliseconds")

    def ingest_and_get_session_sizes(*times: str) -> list[int]:
        harness.land(
            "housing_raw",
            [housing_row(1, "Inn", at=f"2025-08-15 {time}") for time in times],
        )
        query.processAllAvailable()
        return [
            row.row_cnt
            for row in arrivals.sessionize_loads(
                arrivals.arrival_slots(warehouse).read()
            ).collect()
        ]

    try:
        assert ingest_and_get_session_sizes("10:00", "11:00") == [1, 1]
        assert ingest_and_get_session_sizes("10:30") == [3]
    finally:
        query.stop()
