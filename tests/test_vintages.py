"""Tests for the monthly point-in-time vintages of turnover per bed. All rows built here are synthetic."""

from collections import defaultdict
from datetime import date

from innledger.analytics.revisions import report_vintages
from tests.support.builders import tax_row, housing_row
from tests.support.plans import count_shuffled_rows
from tests.support.tables import (
    assert_same_rows,
    run_sql_definition,
    read_rows,
    write_tables,
)


def month_of(row: dict) -> date:
    return row["ingested_at"].date().replace(day=1)


def compute_expected_vintages(data_dir: str, tmp_path) -> list[dict]:
    """For each ingestion month, run the allocation SQL on the rows ingested so far and aggregate the result."""
    bronze = {
        name: [row for row in read_rows(data_dir, name) if row["ingested_at"]]
        for name in ("housing_raw", "tax_raw")
    }
    expected, previous_per_bed = [], {}
    for month in sorted({month_of(row) for rows in bronze.values() for row in rows}):
        snapshot = {
            name: [row for row in rows if month_of(row) <= month]
            for name, rows in bronze.items()
        }
        groups, per_bed = defaultdict(list), {}
        for row in run_sql_definition(
            "turnover_allocation", write_tables(tmp_path / str(month), **snapshot)
        ).to_pylist():
            groups[row["type"], row["quarter_sk"]].append(row)
        for key, rows in groups.items():
            beds, turnover = (
                sum(row[column] for row in rows)
                for column in ("beds_total", "allocated_eur")
            )
            per_bed[key] = turnover / beds if beds else None
            expected.append(
                {
                    "known_month": month,
                    "type": key[0],
                    "quarter_sk": key[1],
                    "accommodations_cnt": len(rows),
                }
                | {"beds_total": beds, "turnover_eur": turnover}
                | {
                    "turnover_per_bed": per_bed[key],
                    "previous_per_bed": previous_per_bed.get(key),
                }
            )
        previous_per_bed = per_bed
    return expected


def test_each_vintage_matches_point_in_time_allocation(spark, odd_dir, tmp_path):
    assert_same_rows(
        report_vintages(spark, odd_dir), compute_expected_vintages(odd_dir, tmp_path)
    )


def test_vintages_handle_late_retracted_duplicate_and_incomplete_rows(spark, tmp_path):
    housing_raw = [
        *[housing_row(1, "A", "2025-05-01", type="hotel", beds_total=10)] * 2,
        housing_row(1, "A", "2025-07-01", type="inn", beds_total=20),
        housing_row(1, "A", "2025-06-01", "2025-08-02", type="late", beds_total=99),
        housing_row(1, "A", "2025-07-01", "2025-12-02", type="hotel", beds_total=10),
        *(housing_row(1, None, "2025-06-01", beds_total=beds) for beds in (5, 6)),
        housing_row(1, "B", "2025-05-01", type="tent", beds_total=0),
        housing_row(1, "C", "2025-05-01", beds_total=3) | {"ingested_at": None},
        housing_row(1, "D", "2025-05-01", beds_total=3) | {"period_date": None},
        housing_row(None, "E", "2025-09-01", beds_total=4),
        # One business key moves from a registry code with no digits to company 2, then its beds drop to zero.
        housing_row("x", "2|F", "2025-05-01", type="hut", beds_total=2),
        housing_row("x|2", "F", "2025-06-01", type="hut", beds_total=2),
        housing_row("x|2", "F", "2025-07-01", "2025-10-02", type="hut", beds_total=0),
    ]
    tax_raw = [
        *[tax_row(1, 2025, "2025-04-01", turnover_eur=[300])] * 2,
        tax_row(1, 2025, "2025-07-01", turnover_eur=[300, 50]),
        tax_row(1, 2025, "2025-10-01"),
        tax_row(1, 2025, "2025-07-01", "2025-11-02", turnover_eur=[999]),
        tax_row(1, 2025, "2025-10-01", "2025-12-02", turnover_eur=[-300]),
        tax_row(1, 2021, "2026-01-01", turnover_eur=[1]),
        tax_row(2, 2025, "2025-04-01", turnover_eur=[40]),
        tax_row(2, 2025, "2025-07-01", turnover_eur=[0]),
        tax_row(None, 2025, turnover_eur=[7]),
    ]
    data_dir = write_tables(
        tmp_path / "bronze", housing_raw=housing_raw, tax_raw=tax_raw
    )
    expected = compute_expected_vintages(data_dir, tmp_path)
    assert [row["known_month"].month for row in expected if row["type"] is None] == [
        6,
        7,
        8,
        9,
        12,
        1,
    ]
    assert_same_rows(report_vintages(spark, data_dir), expected)


def test_filing_with_period_takes_precedence_over_null_period(spark, tmp_path):
    tax_raw = [
        tax_row(1, 2025, "2025-05-01", turnover_eur=[40]) | {"period_quarter": None},
        tax_row(1, 2025, "2025-06-01", turnover_eur=[20]) | {"period_quarter": None},
        tax_row(1, 2025, "2025-07-01", turnover_eur=[10]),
        tax_row(1, 2025, "2025-08-01", turnover_eur=[80]) | {"period_quarter": None},
    ]
    data_dir = write_tables(
        tmp_path,
        housing_raw=[housing_row(1, "A", "2025-05-01", beds_total=2)],
        tax_raw=tax_raw,
    )
    actual = sorted(
        (row.known_month.month, row.turnover_eur)
        for row in report_vintages(spark, data_dir).collect()
    )
    assert actual == [(5, 40.0), (6, 20.0), (7, 10.0), (8, 10.0)]


def test_empty_tables_have_no_vintages(spark, tmp_path):
    assert report_vintages(spark, write_tables(tmp_path / "none")).collect() == []
    tax_only_dir = write_tables(
        tmp_path / "taxes", tax_raw=[tax_row(1, 2025, turnover_eur=[1])]
    )
    assert report_vintages(spark, tax_only_dir).collect() == []


def test_unchanged_months_add_minimal_shuffle_volume(spark, tmp_path):
    listings = [
        housing_row(code, "A", "2025-05-01", beds_total=code) for code in range(1, 501)
    ]
    tax_raw = [
        tax_row(code, 2025, "2025-04-01", turnover_eur=[code]) for code in range(1, 501)
    ]
    no_op_rows = [
        housing_row(None, "B", f"2026-{month:02}-01") for month in range(1, 13)
    ]

    def measure_shuffle(name: str, housing_raw: list[dict]) -> int:
        data_dir = write_tables(
            tmp_path / name, housing_raw=housing_raw, tax_raw=tax_raw
        )
        return count_shuffled_rows(
            spark, lambda: report_vintages(spark, data_dir).collect()
        )

    assert measure_shuffle("long", listings + no_op_rows) < 1.2 * measure_shuffle(
        "short", listings
    )
