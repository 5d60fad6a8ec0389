"""End-to-end warehouse tests: refresh failure recovery, releases, roles, reports and the incremental fact table."""

from datetime import date
from pathlib import Path

import pytest

from innledger.analytics.companies import company_growth
from innledger.analytics.questions import company_performance, turnover_per_bed_by_type
from innledger.audits.taxes import tax_coverage_gaps
from innledger.catalog import discover_queries
from innledger.errors import GoldTestError, NotReadyError
from innledger.operators.checks import no_negatives
from innledger.plans.gold import build_gold
from innledger.plans.incremental import (
    fact_company_quarter_incremental,
    get_financial_fact_table,
    update_financial_fact,
)
from innledger.plans.latest import accommodation_own_features, build_latest
from innledger.plans.loads import load_waiting
from innledger.plans.publish import (
    ROLES,
    catalog_name,
    get_role_objects,
    publish,
    create_role_session,
)
from innledger.plans.refresh import refresh, warehouse_refresh
from innledger.plans.silver import build_silver
from innledger.plans.snapshots import DEFAULT_RUN_AT
from innledger.sources.schemas import TAX
from innledger.sources.warehouse import Warehouse, read_input
from tests.support import plain_loads as plain
from tests.support.builders import tax_row, housing_row
from tests.support.faults import stopped_at
from tests.support.tables import (
    ARROW_SCHEMAS,
    assert_same_rows,
    run_sql_definition,
    to_dicts,
    read_rows,
    utc,
    write_tables,
)


@pytest.fixture(scope="module")
def loaded_dir(odd_dir, tmp_path_factory):
    """Return a copy of the edge-case dataset with pending downloads ingested by the pure Python reference loader."""
    tables = {name: read_rows(odd_dir, name) for name in ARROW_SCHEMAS}
    bronze = {
        f"{source}_raw": plain.build_expected_bronze(odd_dir, source)
        for source in ("housing", "tax")
    }
    return write_tables(tmp_path_factory.mktemp("loaded"), **tables | bronze)


@pytest.fixture(scope="module")
def refreshed(spark, odd_dir, tmp_path_factory):
    """Return a warehouse whose refresh completed after one injected failure in each stage."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("refreshed")))
    warehouse.adopt(odd_dir, *warehouse.base_tables)
    failpoints = (
        "housing_raw",
        "stg_company_latest",
        "company_snapshot",
        "fact_company_quarter",
        "dim_company_limited",
    )
    for table in failpoints:
        with stopped_at(table):
            refresh(warehouse, odd_dir, DEFAULT_RUN_AT)
        assert (warehouse.silver.last_release() is None) == (
            table in ("housing_raw", "stg_company_latest")
        )
        assert (warehouse.gold.last_release() is None) == (
            table != "dim_company_limited"
        )
    refresh(warehouse, odd_dir, DEFAULT_RUN_AT)
    return warehouse


def test_turnover_per_bed_matches_hand_calculated_values(spark, tmp_path):
    listings = [(1, "A", "hotel", 10), (2, "B", "hotel", 5), (2, "C", "hostel", 5)]
    data_dir = write_tables(
        tmp_path,
        housing_raw=[
            housing_row(code, name, "2025-11-01", type=kind, beds_total=n)
            for code, name, kind, n in listings
        ],
        tax_raw=[
            tax_row(1, 2025, turnover_eur=[0, 0, 1000]),
            tax_row(2, 2025, turnover_eur=[0, 0, 300]),
        ],
    )
    actual = [tuple(row) for row in turnover_per_bed_by_type(spark, data_dir).collect()]
    assert actual == [("hotel", 20253, 1300 / 15, 15), ("hostel", 20253, 300 / 5, 5)]


def test_stored_tables_are_correct_after_failure_recovery(refreshed, loaded_dir):
    tables = refreshed.silver.read() | refreshed.gold.read()
    calendar = sorted(
        to_dicts(tables.pop("dim_calendar_quarter")), key=lambda row: row["quarter_sk"]
    )
    assert len(calendar) == 144 and calendar[-1] == {
        "quarter_sk": 20354,
        "quarter_start": utc("2035-10-01"),
    }

    tables["company_snapshot_merge"] = refreshed.company_snapshot.read()
    tables["accommodation_snapshot_merge"] = refreshed.accommodation_snapshot.read()
    tables["company_limited_publish"] = refreshed.dim_company_limited.read()
    for name, df in tables.items():
        assert_same_rows(df, run_sql_definition(name, loaded_dir))
    assert refreshed.tax_mirror.read().count() == len(
        run_sql_definition("tax_mirror_append", loaded_dir)
    )


def test_refresh_is_idempotent_and_reports_failed_runs(refreshed, odd_dir, caplog):
    def get_state():
        versions = [table.version() for table in refreshed.base_tables.values()]
        return versions, refreshed.silver.ready(), refreshed.gold.ready()

    state_before = get_state()
    failed_runs = [
        run
        for run in refresh(refreshed, odd_dir, DEFAULT_RUN_AT)
        if run.status == "failed"
    ]
    assert get_state() == state_before
    assert failed_runs and all(
        f"{run.source} run {run.run_at} failed" in caplog.text for run in failed_runs
    )


def test_refresh_cleans_up_shuffle_files_and_restores_config(
    spark, warehouse, tiny_dir
):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    files_before = list_shuffle_files()
    value_before = spark.conf.get(conf_key)
    refresh(warehouse, tiny_dir, DEFAULT_RUN_AT)
    assert list_shuffle_files() - files_before == set()
    assert spark.conf.get(conf_key) == value_before


def test_layer_build_fails_when_upstream_is_not_ready(warehouse, tiny_dir, tmp_path):
    downloads_dir = write_tables(
        tmp_path, housing_files=read_rows(tiny_dir, "housing_files")
    )
    with pytest.raises(NotReadyError, match="checked load of: tax"):
        refresh(warehouse, downloads_dir, DEFAULT_RUN_AT)
    with pytest.raises(NotReadyError, match="silver"):
        build_gold(warehouse, DEFAULT_RUN_AT)


@pytest.mark.parametrize(
    ("copies", "fault"),
    [(0, "no period is stored"), (2, "2025-10-01 has 1 repeated hashes")],
)
def test_imported_table_without_successful_run_is_validated(
    spark, tmp_path, caplog, copies, fault
):
    tax_raw = [tax_row(1, 2025, turnover_eur=[1, 1, 1])] * copies
    housing_raw = [housing_row(1, "A", "2025-07-01")] * 2 + [
        housing_row(1, "A", "2025-08-01")
    ]
    assert (
        warehouse_refresh(
            spark, write_tables(tmp_path, housing_raw=housing_raw, tax_raw=tax_raw)
        ).collect()
        == []
    )
    assert f"checked load of: tax ({fault})" in caplog.text


def test_other_session_reads_latest_published_views_from_catalog(spark, refreshed):
    reader_session = spark.newSession()

    def get_files(view_name: str) -> list[str]:
        return sorted(
            reader_session.sql(f"SELECT * FROM {catalog_name(view_name)}").inputFiles()
        )

    publish(refreshed)
    old_files = get_files("v_dim_company_limited")
    publish(refreshed)
    assert (
        old_files
        != get_files("v_dim_company_limited")
        == sorted(refreshed.dim_company_limited.read().inputFiles())
    )
    assert get_files("v_dim_company_full") == sorted(
        refreshed.gold.read()["dim_company"].inputFiles()
    )


def test_failed_error_severity_check_blocks_gold_release(refreshed):
    release = refreshed.gold.ready()
    error_check = no_negatives("fact_company_quarter", ["turnover_eur"], "error")
    with pytest.raises(GoldTestError, match="no_negatives on fact_company_quarter"):
        build_gold(refreshed, DEFAULT_RUN_AT, [error_check], force=True)
    assert refreshed.gold.ready() == release


def test_limited_role_never_reads_dim_company_files(refreshed):
    session = create_role_session(refreshed, "analyst_limited")
    table_names = [table.name for table in session.catalog.listTables()]
    assert sorted(table_names) == sorted(ROLES["analyst_limited"])
    assert not any(
        "/gold/dim_company/" in file
        for name in table_names
        for file in session.table(name).inputFiles()
    )
    with pytest.raises(ValueError, match="role must be"):
        get_role_objects(refreshed, "visitor")


def test_company_performance_reads_released_gold_with_predicate_pushdown(
    spark, refreshed, loaded_dir, capsys
):
    filtered_df = company_performance(spark, refreshed.root, ["100", "200"])
    all_rows = to_dicts(run_sql_definition("company_performance", loaded_dir))
    expected = [row for row in all_rows if row["company_id"] in ("100", "200")]
    assert expected and all("/gold/" in file for file in filtered_df.inputFiles())
    assert_same_rows(filtered_df, expected)
    filtered_df.explain("formatted")
    assert "In(company_id, [100,200])" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "layer_reconciliation",
        "star_integrity_checks",
        "company_version_asof",
        "turnover_per_bed_by_type_asof",
    ],
)
def test_reports_read_gold_layer_of_built_warehouse(
    spark, refreshed, odd_dir, tmp_path, side_by_side, name
):
    # Use the stored bronze rows: record hashes break ties between loaded rows and depend on JSON whitespace.
    bronze = {
        table: to_dicts(refreshed.base_tables[table].read())
        for table in ("housing_raw", "tax_raw")
    }
    data_dir = write_tables(
        tmp_path,
        **{table: read_rows(odd_dir, table) for table in ARROW_SCHEMAS} | bronze,
    )
    actual = side_by_side(
        lambda query_name: to_dicts(
            discover_queries()[query_name](spark, refreshed.root)
        )
    )
    assert_same_rows(actual, run_sql_definition(name, data_dir))


def test_reports_read_materialized_latest_tables_until_bronze_changes(
    spark, warehouse, odd_dir
):
    reports = (tax_coverage_gaps, company_growth, accommodation_own_features)
    warehouse.adopt(odd_dir, "housing_raw", "tax_raw")
    build_latest(warehouse)
    for report in reports:
        report_df = report(spark, warehouse.root)
        assert all("/warehouse/latest/" in file for file in report_df.inputFiles())
        assert_same_rows(report_df, run_sql_definition(report.__name__, odd_dir))

    warehouse.tax_raw.replace_months(
        warehouse.tax_raw.read().limit(0), [date(2025, 10, 1)]
    )
    for report in reports:
        assert all(
            "/warehouse/bronze/" in file
            for file in report(spark, warehouse.root).inputFiles()
        )


def test_latest_tables_built_from_parsed_silver_data_keep_edge_case_rows(
    refreshed, tmp_path
):
    bronze = {
        table: to_dicts(refreshed.base_tables[table].read())
        for table in ("housing_raw", "tax_raw")
    }
    data_dir = write_tables(tmp_path, **bronze)
    tables = refreshed.latest.read()
    assert_same_rows(
        tables["company_quarters"],
        run_sql_definition("company_quarter_latest", data_dir),
    )
    assert_same_rows(
        tables["accommodation_quarters"],
        run_sql_definition("accommodation_quarter_latest", data_dir),
    )
    assert_same_rows(
        tables["own_features"],
        run_sql_definition("accommodation_own_features", data_dir),
    )


def test_parsed_silver_data_is_not_reused_after_bronze_changes(
    spark, warehouse, tmp_path
):
    def build_latest_turnover() -> list[tuple]:
        latest_df = warehouse.latest.read(build_latest(warehouse))["company_quarters"]
        return [
            (row.company_id, row.quarter_sk, row.turnover_eur)
            for row in latest_df.collect()
        ]

    filings = [tax_row(1, 2025, turnover_eur=[None, 5])] * 2 + [
        tax_row(None, 2025, turnover_eur=[1]),
        tax_row(2, None),
    ]
    warehouse.adopt(
        write_tables(tmp_path / "first", tax_raw=filings), "housing_raw", "tax_raw"
    )
    build_silver(warehouse)
    assert build_latest_turnover() == [("1", 20252, 5.0)]

    updates_dir = write_tables(
        tmp_path / "later", tax_raw=[tax_row(1, 2025, "2026-01-01", turnover_eur=[7])]
    )
    warehouse.tax_raw.append(read_input(spark, updates_dir, "tax_raw"))
    assert build_latest_turnover() == [("1", 20251, 7.0)]


def test_incremental_changes_match_diff_of_full_rebuilds(spark, odd_dir, loaded_dir):
    old, new = (
        {
            (row["company_id"], row["quarter_sk"]): row
            for row in to_dicts(run_sql_definition("fact_company_quarter", data_dir))
        }
        for data_dir in (odd_dir, loaded_dir)
    )
    measures = ("turnover_eur", "state_taxes_eur", "labour_taxes_eur", "employees_cnt")
    expected = []
    for key in old.keys() | new.keys():
        action = (
            "insert" if key not in old else "delete" if key not in new else "update"
        )
        if action != "update" or any(
            abs(old[key][column] - new[key][column]) > 0.005 for column in measures
        ):
            change = {"company_id": key[0], "quarter_sk": key[1], "action": action}
            change |= {column: new.get(key, {}).get(column) for column in measures}
            expected.append(
                change | {"old_turnover_eur": old.get(key, {}).get("turnover_eur")}
            )
    assert {change["action"] for change in expected} == {"insert", "update", "delete"}
    assert_same_rows(fact_company_quarter_incremental(spark, odd_dir), expected)


def test_incremental_fact_matches_full_rebuild_after_failure_recovery(
    warehouse, odd_dir, loaded_dir
):
    warehouse.adopt(odd_dir, "tax_raw")
    update_financial_fact(warehouse)
    load_waiting(warehouse, odd_dir, TAX)
    with stopped_at("fact_company_quarter"):
        update_financial_fact(warehouse)
    assert_same_rows(
        get_financial_fact_table(warehouse).read(),
        run_sql_definition("fact_company_quarter", odd_dir),
    )

    assert not update_financial_fact(warehouse).isEmpty()
    load_waiting(warehouse, odd_dir, TAX)
    assert update_financial_fact(warehouse).isEmpty()
    assert_same_rows(
        get_financial_fact_table(warehouse).read(),
        run_sql_definition("fact_company_quarter", loaded_dir),
    )
