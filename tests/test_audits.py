"""Test each audit on a few synthetic rows with known data quality issues against hand-computed findings."""

from datetime import date
from typing import NamedTuple

import pytest

from innledger.catalog import discover_queries
from tests.support.builders import (
    NAN,
    accommodation_version,
    bronze_row,
    company_version,
    tax_row,
    housing_row,
)
from tests.support.tables import assert_same_rows, to_dicts, write_tables

APRIL, JULY, OCTOBER = (date(2025, month, 1) for month in (4, 7, 10))


class AuditCase(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    findings: list[tuple]


CASES = {
    "bronze_schema_drift": AuditCase(
        {
            "housing_raw": [
                *[bronze_row({"beds": 1}, "2025-04-01")] * 2,
                bronze_row({"beds": "1", "note": NAN}, "2025-04-01"),
                bronze_row('{"cut": "of', "2025-07-01"),
                bronze_row({"beds": "", "Beds": True}, "2025-10-01"),
            ],
            "tax_raw": [bronze_row({"Year": None}, "2025-10-01")],
        },
        "source period json_key rows_cnt absent_cnt missing_cnt text_cnt number_cnt is_new",
        [
            ("housing", APRIL, "beds", 3, 0, 0, 1, 2, False),
            ("housing", APRIL, "note", 1, 2, 1, 0, 0, False),
            ("housing", OCTOBER, "beds", 1, 0, 1, 0, 0, False),
            ("housing", OCTOBER, "Beds", 1, 0, 0, 0, 0, True),
            ("tax", OCTOBER, "Year", 1, 0, 1, 0, 0, False),
        ],
    ),
    "snapshot_integrity_audit": AuditCase(
        {
            "company_snapshot": [
                company_version("touching", "2025-01-01", "2025-02-01"),
                company_version("touching", "2025-02-01"),
                *[company_version("repeated", "2025-01-01")] * 2,
                company_version("nested", "2025-01-01", "2025-06-01"),
                company_version("nested", "2025-02-01", "2025-03-01"),
                company_version("nested", "2025-04-01", "2025-05-01"),
                company_version("nested", "2025-08-01"),
                company_version(None, "2025-01-01"),
            ],
            "accommodation_snapshot": [
                accommodation_version("1", "A", "2025-01-01"),
                accommodation_version("1", "A", "2025-03-01", "2025-03-01"),
                accommodation_version("1", "a", "2025-01-01"),
            ],
        },
        "table_name business_key versions_cnt open_cnt empty_cnt overlap_cnt",
        [
            ("company_snapshot", "repeated", 2, 2, 0, 2),
            ("company_snapshot", "nested", 4, 1, 0, 3),
            ("company_snapshot", None, 1, 1, 0, 0),
            ("accommodation_snapshot", "1|A", 2, 1, 1, 0),
        ],
    ),
    "star_integrity_checks": AuditCase(
        {
            "housing_raw": [
                housing_row(1, "A", region="North"),
                housing_row(1, "a", region="South"),
                housing_row(1, "Lost", region="North"),
                housing_row(1, "Lost", region="South"),
                housing_row(2, "Files no taxes"),
            ],
            "tax_raw": [tax_row(1, 2025), tax_row(1, 1999)],
            # Matches the listing, but a null property_bk excludes it from the dimension, so there is no grain violation.
            "accommodation_snapshot": [
                accommodation_version("1", "Lost", "2025-01-01", property_bk=None)
            ],
        },
        "check_name table_name business_key quarter_sk rows_cnt",
        [
            ("several_current", "dim_accommodation", "1|a", None, 2),
            ("grain", "fact_accommodation_snapshot", "1|a", 20252, 2),
            ("no_company", "fact_accommodation_snapshot", None, 20252, 1),
            *(
                ("no_company", "fact_company_quarter", None, quarter_sk, 1)
                for quarter_sk in range(19991, 19995)
            ),
            *(
                ("no_quarter", "fact_company_quarter", None, quarter_sk, 1)
                for quarter_sk in range(19991, 19995)
            ),
        ],
    ),
    "tax_coverage_gaps": AuditCase(
        {
            "housing_raw": [
                housing_row(code, "A", beds_total=10) for code in ("n/a", 1, 2, 3, 4)
            ]
            + [housing_row(1, "B", beds_total=5)],
            "tax_raw": [
                tax_row(2, 2024, turnover_eur=[1, 2, 3, NAN]),
                tax_row(3, 2025, turnover_eur=[7, NAN, 9], employees_cnt=[1, 1]),
                tax_row(4, 2025, turnover_eur=[NAN, 0]),
            ],
        },
        "company_id quarter_sk accommodations_cnt beds_total reason last_reported_sk",
        [
            (None, 20252, 1, 10, "no_code", None),
            ("1", 20252, 2, 15, "unknown_company", None),
            ("2", 20252, 1, 10, "no_quarter", 20243),
            ("3", 20252, 1, 10, "no_turnover", 20251),
        ],
    ),
    "tax_restatements": AuditCase(
        {
            "tax_raw": [
                tax_row(1, 2025, "2025-04-01", turnover_eur=[100]),
                tax_row(1, 2025, "2025-07-01", turnover_eur=[999, 999]),
                tax_row(
                    1,
                    2025,
                    "2025-07-01",
                    "2025-07-20",
                    turnover_eur=[110, 200],
                    employees_cnt=[3],
                ),
                tax_row(
                    1,
                    2025,
                    "2025-10-01",
                    turnover_eur=[110, NAN, 300],
                    employees_cnt=[3],
                ),
            ]
        },
        "company_id quarter_sk period_quarter measure previous_period old_value new_value kind",
        [
            ("1", 20251, JULY, "turnover_eur", APRIL, 100.0, 110.0, "revised"),
            ("1", 20251, JULY, "employees_cnt", APRIL, None, 3.0, "filled"),
            ("1", 20252, OCTOBER, "turnover_eur", JULY, 200.0, None, "withdrawn"),
        ],
    ),
    "turnover_outliers": AuditCase(
        {
            "tax_raw": [
                tax_row(1, 2023, turnover_eur=[9, 10, 90, 110]),
                tax_row(1, 2024, turnover_eur=[1000, 1001, 0, -5]),
                tax_row(2, 2024, turnover_eur=[1, 1, 1, 5000]),
            ]
        },
        "company_id quarter_sk turnover_eur median_eur positive_cnt kind",
        [
            ("1", 20231, 9.0, 100.0, 6, "low"),
            ("1", 20242, 1001.0, 100.0, 6, "high"),
            ("1", 20243, 0.0, 100.0, 6, "low"),
            ("1", 20244, -5.0, 100.0, 6, "negative"),
        ],
    ),
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return {
        name: write_tables(tmp_path_factory.mktemp(name), **case.tables)
        for name, case in CASES.items()
    }


@pytest.mark.parametrize("name", CASES)
def test_audit_returns_exactly_the_expected_findings(
    spark, folders, side_by_side, name
):
    actual = side_by_side(
        lambda query_name: to_dicts(
            discover_queries()[query_name](spark, folders[query_name])
        )
    )
    assert_same_rows(
        actual,
        [
            dict(zip(CASES[name].columns.split(), row, strict=True))
            for row in CASES[name].findings
        ],
    )
