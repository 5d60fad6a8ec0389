"""Test reports against hand-calculated results on a small, fully synthetic warehouse.

Company 1 runs a hotel in the north, with 10 beds in Q2 and 20 in Q3. Company 2 opens a hotel
in the north and a hostel in the south in Q3. One housing row has no company code.
"""

from datetime import date

import pytest

from innledger.analytics.questions import company_performance
from innledger.catalog import discover_queries
from innledger.operators.checks import run_checks
from innledger.plans.facts import FACT_CAPACITIES
from innledger.plans.gold import GOLD_CHECKS
from innledger.plans.star import DerivedStar
from tests.support.builders import (
    accommodation_version,
    company_version,
    tax_row,
    housing_row,
)
from tests.support.tables import assert_same_rows, to_dicts, utc, write_tables

AUGUST, OCTOBER, NOVEMBER, DECEMBER = (
    date(2025, month, 1) for month in (8, 10, 11, 12)
)

# Query name -> (columns to select, filter condition, expected rows).
EXPECTED = {
    "turnover_per_bed_by_feature": (
        "feature quarter_sk turnover_per_bed beds_total",
        "true",
        [
            ("sauna", 20252, 50.0, 10),
            ("sauna", 20253, 2000 / 28, 28),
            ("wifi", 20253, 100.0, 8),
        ],
    ),
    "company_performance": (
        "company_id quarter_sk turnover_eur beds_total turnover_per_bed",
        "true",
        [
            ("1", 20252, 500.0, 10, 50.0),
            ("1", 20253, 1200.0, 20, 60.0),
            ("2", 20253, 800.0, 8, 100.0),
        ],
    ),
    "turnover_per_bed_by_geography": (
        "region quarter_sk turnover_per_bed beds_total",
        "true",
        [
            ("north", 20252, 50.0, 10),
            ("north", 20253, 1600 / 26, 26),
            ("south", 20253, 200.0, 2),
        ],
    ),
    "employees_per_100_beds": (
        "type quarter_sk employees_per_100_beds",
        "true",
        [("hotel", 20252, 20.0), ("hotel", 20253, 500 / 26), ("hostel", 20253, 50.0)],
    ),
    "turnover_change_breakdown": (
        "region quarter_sk continuing_cnt previous_eur entered_eur left_eur capacity_eur rate_eur turnover_eur",
        "true",
        [
            ("north", 20253, 1, 500.0, 300.0, 0.0, 500.0, 200.0, 1500.0),
            ("south", 20253, 0, 0.0, 100.0, 0.0, 0.0, 0.0, 100.0),
        ],
    ),
    "region_seat_flows": (
        "region county municipality companies_cnt beds_total turnover_eur labour_taxes_eur region_bed_share",
        "quarter_sk = 20253",
        [
            ("north", "Upper", "Town", 1, 20, 1200.0, 0.0, 20 / 26),
            ("north", "Lower", None, 1, 6, 300.0, 30.0, 6 / 26),
            ("south", "Lower", None, 1, 2, 100.0, 10.0, 1.0),
        ],
    ),
    "report_vintages": (
        "known_month type accommodations_cnt turnover_per_bed previous_per_bed",
        "quarter_sk = 20253",
        [
            (NOVEMBER, "hotel", 1, 60.0, None),
            (DECEMBER, "hotel", 2, 1500 / 26, 60.0),
            (DECEMBER, "hostel", 1, 50.0, None),
        ],
    ),
    "listing_code_recovery": (
        "name beds_total candidates_cnt votes_cnt status company_id",
        "true",
        [("D", 3, 2, 2, "matched", "1")],
    ),
    "versioned_star_build": (
        "accommodation_bk quarter_sk type company_from activity turnover_eur",
        "company_id = '1'",
        [
            ("1|a", 20252, "inn", utc("2025-01-01"), "old", 500.0),
            ("1|a", 20253, "inn", utc("2025-07-01"), "new", 1200.0),
        ],
    ),
    "gold_catalog_publish": (
        "column_name data_type row_cnt null_cnt empty_cnt distinct_cnt",
        "object_name LIKE 'v_fact%' AND column_name IN ('island', 'beds_total', 'turnover_eur')",
        [
            ("island", "string", 4, 0, 4, 1),
            ("beds_total", "bigint", 4, 0, 0, 4),
            ("turnover_eur", "double", 8, 0, 0, None),
        ],
    ),
    "company_history_repair": (
        "activity valid_from valid_to",
        "true",
        [
            ("old", utc("2025-01-01"), utc("2025-07-01")),
            ("new", utc("2025-07-01"), None),
        ],
    ),
    "contact_mask_exposure": (
        "column_name values_cnt unmasked_cnt singled_out_cnt",
        "true",
        [("email", 2, 0, 0), ("phone", 1, 0, 1), ("address", 1, 1, 1)],
    ),
    "region_attractiveness": (
        "region turnover_eur expected_eur",
        "quarter_sk = 20253",
        [("north", 1500.0, 1500.0), ("south", 100.0, 100.0)],
    ),
    "bronze_load_check": (
        "period row_cnt status",
        "source = 'housing'",
        [
            (AUGUST, 1, "ok"),
            (date(2025, 9, 1), 0, "empty"),
            (OCTOBER, 0, "empty"),
            (NOVEMBER, 4, "ok"),
        ],
    ),
    "bronze_unusable_rows": (
        "source period reason",
        "true",
        [("housing", NOVEMBER, "no_code")],
    ),
    "mirror_reconciliation": (
        "bronze_cnt mirrored_cnt missing_cnt duplicate_cnt",
        "true",
        [(2, 1, 1, 1)],
    ),
    "layer_reconciliation": (
        "measure silver_total dropped_total fact_total inflation",
        "quarter_sk = 20253",
        [("beds", 31.0, 3.0, 28.0, 1.0), ("turnover", 1600.0, 0.0, 1600.0, 1.0)],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    company_1 = {
        "type": "hotel",
        "region": "North",
        "amenities": "Sauna",
        "company_email": "ann@x.example",
    }
    company_2 = {"company_email": "abe@x.example", "company_address": "B 1"}
    match_fields = {
        "company_email": " ANN@x.example",
        "company_phone": "55-1",
        "company_name": "two",
    }
    measures = {
        "turnover_eur": [None, None, 400],
        "employees_cnt": [None, None, 1],
        "labour_taxes_eur": [0, 0, 40],
    }
    tax_raw = [
        tax_row(
            1,
            2025,
            county="Upper ( Town )",
            turnover_eur=[0, 500, 1200],
            employees_cnt=[0, 2, 4],
        ),
        tax_row(
            2, 2025, at="2025-12-05", county="Lower", company_name="Two", **measures
        ),
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        housing_raw=[
            housing_row(1, "A", "2025-08-01", beds_total=10, **company_1),
            housing_row(
                1, "A", "2025-11-01", beds_total=20, company_phone="551", **company_1
            ),
            housing_row(
                2,
                "B",
                "2025-11-01",
                beds_total=6,
                type="hotel",
                region="north",
                amenities="sauna",
                **company_2,
            ),
            housing_row(
                2,
                "C",
                "2025-11-01",
                beds_total=2,
                type="hostel",
                region="South",
                tags="WiFi",
                **company_2,
            ),
            housing_row(None, "D", "2025-11-01", beds_total=3, **match_fields),
        ],
        tax_raw=tax_raw,
        tax_mirror=tax_raw[:1] * 2,
        company_snapshot=[company_version("1", "2025-01-01", activity="old")] * 2
        + [company_version("1", "2025-07-01", activity="new")],
        accommodation_snapshot=[
            accommodation_version("1", "A", "2025-01-01", type="inn")
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, folder, side_by_side, name):
    def collect_rows(query: str) -> list[dict]:
        return to_dicts(
            discover_queries()[query](spark, folder)
            .where(EXPECTED[query][1])
            .select(EXPECTED[query][0].split())
        )

    columns, _, expected_rows = EXPECTED[name]
    assert_same_rows(
        side_by_side(collect_rows),
        [dict(zip(columns.split(), row, strict=True)) for row in expected_rows],
    )


def test_company_filter_materializes_only_selected_company(spark, folder):
    star = DerivedStar(
        spark, folder, ["dim_company", "fact_accommodation_snapshot"], company_ids=["2"]
    )
    assert (star.listed.count(), star.filed.count()) == (2, 1)
    assert list(map(tuple, company_performance(spark, folder, ["2"]).collect())) == [
        ("2", 20253, 800.0, 8, 100.0)
    ]


def test_all_gold_checks_warn_on_invalid_data(spark):
    negative_capacities = ", ".join(f"-1 AS {name}" for name in FACT_CAPACITIES)
    invalid_table_exprs = {
        "dim_company": "bigint(NULL) AS company_sk",
        "dim_accommodation": "bigint(NULL) AS accommodation_sk",
        "dim_geography": "bigint(NULL) AS geo_sk",
        "dim_calendar_quarter": "explode(array(20251, 20251, NULL)) AS quarter_sk",
        "fact_accommodation_snapshot": f"19991 AS quarter_sk, 5L AS geo_sk, {negative_capacities}",
    }
    results = run_checks(
        GOLD_CHECKS,
        {
            table: spark.sql(f"SELECT {exprs}")
            for table, exprs in invalid_table_exprs.items()
        },
    ).collect()
    assert [(result.status, result.failures) for result in results] == [("warn", 1)] * 8
