"""Tests for scans, JSON parsing and shuffles in the physical plans."""

import re

import pytest

from innledger.analytics.markets import top_operators_by_region
from innledger.analytics.questions import turnover_per_bed_by_geography
from innledger.audits.bronze import bronze_load_check
from innledger.catalog import discover_queries
from innledger.plans.latest import build_latest
from innledger.plans.silver import build_silver
from innledger.plans.star import bridge_accommodation_feature
from tests.support.plans import get_executed_plan, recorded_writes


def execute_query(df):
    df.collect()
    return df


def get_final_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    ("name", "tables_cnt"),
    [
        ("company_quarter_latest", 1),
        ("accommodation_own_features", 1),
        ("top_operators_by_region", 1),
        ("turnover_allocation", 2),
        ("dashboard_cube", 2),
        ("approx_turnover_per_bed_quantiles", 2),
        ("region_attractiveness", 2),
        ("company_contact_preview", 2),
        ("bronze_unusable_rows", 2),
    ],
)
def test_each_bronze_table_is_parsed_once(
    spark, tiny_dir, capsys, side_by_side, name, tables_cnt
):
    df = side_by_side(
        lambda query_name: execute_query(
            discover_queries()[query_name](spark, tiny_dir)
        )
    )
    assert (
        get_final_plan(df, capsys).count("from_json(StructField(fields") == tables_cnt
    ), name


def test_build_parses_housing_raw_once(warehouse, tiny_dir):
    warehouse.adopt(tiny_dir, "housing_raw", "tax_raw")
    with recorded_writes() as plans:
        build_silver(warehouse)
        build_latest(warehouse)
    scans = re.findall(r"FileScan parquet \[(.*?)]", "".join(plans))
    assert (
        sum("period_date" in columns and "raw_json" in columns for columns in scans)
        == 1
    )
    assert not any("ExistingRDD" in plan for plan in plans)


def test_build_parses_tax_raw_once_and_writes_listings_once(warehouse, tiny_dir):
    warehouse.adopt(tiny_dir, "housing_raw", "tax_raw")
    with recorded_writes() as plans:
        build_silver(warehouse)
        build_latest(warehouse)
    scans = re.findall(r"FileScan parquet \[(.*?)]", "".join(plans))
    assert (
        sum("period_quarter" in columns and "raw_json" in columns for columns in scans)
        == 1
    )
    assert not any(
        re.search(r"\b(quarter|booking_link)#", columns) for columns in scans
    )


def test_turnover_by_geography_skips_scd2_merge(spark, tiny_dir):
    assert "valid_to" not in get_executed_plan(
        turnover_per_bed_by_geography(spark, tiny_dir)
    )


def test_bridge_table_is_shuffled_only_for_sorting(spark, tiny_dir):
    with recorded_writes() as plans:
        bridge_accommodation_feature(spark, tiny_dir)
    assert re.findall(r"Exchange (\w+)", plans[-1].split("Join")[0]) == [
        "rangepartitioning"
    ]


def test_load_check_prunes_raw_json_column(spark, tiny_dir, capsys):
    plan = get_final_plan(execute_query(bronze_load_check(spark, tiny_dir)), capsys)
    scans = re.findall(r"FileScan parquet \[(.*?)]", plan)
    assert len(scans) == 2 and not any("raw_json" in columns for columns in scans)


def test_top_operators_applies_window_group_limit_before_shuffle(
    spark, tiny_dir, capsys
):
    plan = get_final_plan(
        execute_query(top_operators_by_region(spark, tiny_dir)), capsys
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)
