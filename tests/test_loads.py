"""Test bronze and mirror loads: output, failed runs, write validation and crash recovery."""

import json
import logging
from datetime import date

import pytest

from innledger.errors import LoadError
from innledger.plans.bronze import compact_bronze
from innledger.plans.loads import (
    check_written,
    housing_monthly_load,
    load_housing_run,
    load_run_report,
    load_tax_run,
    load_waiting,
    tax_quarterly_load,
)
from innledger.plans.mirror import mirror_all_quarters, mirror_quarter
from innledger.sources.schemas import FEEDS, HOUSING
from innledger.sources.vocabulary import CODE_KEY
from innledger.sources.warehouse import read_input
from tests.support import plain_loads as plain
from tests.support.builders import sha256
from tests.support.faults import stopped_at
from tests.support.tables import (
    assert_same_rows,
    run_sql_definition,
    to_dicts,
    read_rows,
    utc,
)

REFERENCE_RUNS = {"housing": plain.housing_runs, "tax": plain.tax_runs}


def canonicalize_loaded_rows(rows, run_timestamps) -> list[dict]:
    """Verify the hashes of newly loaded rows, then canonicalize and rehash their JSON to match the reference load."""
    rows = to_dicts(rows)
    for row in rows:
        if row["ingested_at"] in run_timestamps:
            assert row["record_hash"] == sha256(row["raw_json"])
            row["raw_json"] = plain.to_canonical_json(row["raw_json"])
            row["record_hash"] = sha256(row["raw_json"])
    return rows


def register_highlights(record: dict) -> dict:
    source_keys = {
        "registry_code": CODE_KEY,
        "name": "Turismiobjekti nimi",
        "beds": "Voodikohad",
    }
    return {column: record.get(key) for column, key in source_keys.items()}


@pytest.mark.parametrize(
    ("source", "query", "highlights"),
    [
        ("housing", housing_monthly_load, register_highlights),
        ("tax", tax_quarterly_load, plain.tax_highlights),
    ],
)
def test_load_returns_rows_for_written_periods(
    spark, odd_dir, source, query, highlights
):
    runs = REFERENCE_RUNS[source](odd_dir)
    written_rows = [
        row
        for row in plain.build_expected_bronze(odd_dir, source)
        if row["ingested_at"] in runs
    ]
    expected = [row | highlights(json.loads(row["raw_json"])) for row in written_rows]
    assert_same_rows(canonicalize_loaded_rows(query(spark, odd_dir), runs), expected)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_load_recovers_from_crash_and_is_idempotent(warehouse, odd_dir, feed):
    warehouse.adopt(odd_dir, feed.table)
    table = warehouse.bronze(feed)
    with stopped_at(feed.table):
        load_waiting(warehouse, odd_dir, feed)
    assert_same_rows(table.read(), read_rows(odd_dir, feed.table))

    runs = load_waiting(warehouse, odd_dir, feed)
    committed_version = table.version()
    assert_same_rows(
        canonicalize_loaded_rows(table.read(), REFERENCE_RUNS[feed.name](odd_dir)),
        plain.build_expected_bronze(odd_dir, feed.name),
    )
    assert load_waiting(warehouse, odd_dir, feed) == runs
    assert table.version() == committed_version


def test_run_report(spark, odd_dir):
    expected = []
    for source, find_runs in REFERENCE_RUNS.items():
        runs = find_runs(odd_dir)
        last_success_at = {
            run.period: run_at for run_at, run in runs.items() if not run.failed
        }
        for run_at, run in runs.items():
            read = len(run.records)
            inserted = len(dict(run.records))
            counts = {
                "rows_read": read,
                "rows_inserted": inserted,
                "duplicates_dropped": read - inserted,
            }
            status = (
                "failed"
                if run.failed
                else "loaded" if last_success_at[run.period] == run_at else "superseded"
            )
            input_counts = {
                "inputs_cnt": run.inputs_cnt,
                "bad_inputs_cnt": run.bad_inputs_cnt,
            }
            outcome = {
                "source": source,
                "run_at": run_at,
                "period": run.period,
                "status": status,
            }
            expected.append(
                outcome
                | input_counts
                | (dict.fromkeys(counts) if run.failed else counts)
            )
    assert_same_rows(load_run_report(spark, odd_dir), expected)


def test_housing_load_deduplicates_and_ignores_stale_or_failed_runs(
    spark, warehouse, odd_dir, caplog
):
    files_df = read_input(spark, odd_dir, "housing_files")
    run = plain.housing_runs(odd_dir)[utc("2026-03-31 23:30")]
    distinct_count = len(dict(run.records))

    with caplog.at_level(logging.INFO, "innledger"):
        assert (
            load_housing_run(warehouse, files_df, utc("2026-03-31 23:30"))
            == distinct_count
        )
    assert (
        f"{len(run.records) - distinct_count} repeated records dropped" in caplog.text
    )
    committed_version = warehouse.housing_raw.version()
    assert [folder.split("/")[1] for folder in committed_version.folders] == [
        "month=2026-03-01"
    ]

    assert load_housing_run(warehouse, files_df, utc("2026-03-05")) == 0
    failures = {
        "2026-03-31 23:45": "5 of 6 inputs",
        "2026-04-15": "no records",
        "2030-01-01": "no run",
    }
    for run_at, reason in failures.items():
        with pytest.raises(LoadError, match=reason):
            load_housing_run(warehouse, files_df, utc(run_at))
    assert warehouse.housing_raw.version() == committed_version


def test_tax_rerun_in_different_mode_overwrites_quarter(spark, warehouse, odd_dir):
    pages_df = read_input(spark, odd_dir, "tax_pages").where("page_id = 100")
    files_df = read_input(spark, odd_dir, "tax_files")
    for mode, row_count in {"both": 4, "latest": 3, "historical": 1}.items():
        assert (
            load_tax_run(warehouse, pages_df, files_df, utc("2026-06-30 23:30"), mode)
            == row_count
        )
        assert [row.which for row in warehouse.tax_raw.read().collect()] == [
            mode
        ] * row_count
    with pytest.raises(ValueError, match="which must be"):
        load_tax_run(warehouse, pages_df, files_df, utc("2026-06-30 23:30"), "newest")


@pytest.mark.parametrize("hashes", [[], ["a"], ["a", "a"], ["a", "b", "c"]])
def test_written_rows_must_be_complete_and_distinct(spark, hashes):
    month = date(2026, 1, 1)
    written_df = spark.createDataFrame(
        [(month, value) for value in hashes], "period_date DATE, record_hash STRING"
    )
    with pytest.raises(LoadError, match="wrote 2 rows"):
        check_written(HOUSING, {month: 2}, written_df)


def test_incremental_mirror_matches_full_mirror(warehouse, odd_dir):
    warehouse.adopt(odd_dir, "tax_raw", "tax_mirror")
    quarters = sorted({row["period_quarter"] for row in read_rows(odd_dir, "tax_raw")})
    with stopped_at("tax_mirror"):
        mirror_quarter(warehouse, quarters[0])
    appended_count = sum(mirror_quarter(warehouse, quarter) for quarter in quarters)

    expected = run_sql_definition("tax_mirror_append", odd_dir)
    committed_version = warehouse.tax_mirror.version()
    assert_same_rows(warehouse.tax_mirror.read(), expected)
    assert appended_count == len(expected) - len(read_rows(odd_dir, "tax_mirror"))
    assert (
        mirror_all_quarters(warehouse)
        == mirror_quarter(warehouse, date(2030, 1, 1))
        == 0
    )
    assert warehouse.tax_mirror.version() == committed_version


def test_in_place_compaction_recovers_from_crash_without_data_loss(warehouse, odd_dir):
    warehouse.adopt(odd_dir, "housing_raw", "tax_raw")
    with stopped_at("tax_raw"):
        compact_bronze(warehouse)
    assert_same_rows(warehouse.tax_raw.read(), read_rows(odd_dir, "tax_raw"))
    compact_bronze(warehouse)

    columns = ["record_hash", "raw_json", "ingested_at"]
    actual = [
        row
        for feed in FEEDS
        for row in to_dicts(warehouse.bronze(feed).read().select(columns))
    ]
    assert_same_rows(
        actual, run_sql_definition("bronze_compaction", odd_dir).select(columns)
    )
