"""Check that each query with a reference SQL definition returns the same result as that SQL."""

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from innledger.catalog import discover_queries
from innledger.definitions import list_defined_queries
from tests.support.plans import get_executed_plan, recorded_writes
from tests.support.tables import assert_same_rows, run_sql_definition

QUERIES = discover_queries()

# Query name -> required sort order of its output.
SORT_KEYS = {
    "turnover_per_bed_by_type": [
        ("quarter_sk", "ascending"),
        ("turnover_per_bed", "descending"),
    ],
    "turnover_per_bed_by_feature": [
        ("quarter_sk", "ascending"),
        ("turnover_per_bed", "descending"),
    ],
    "employees_per_100_beds": [
        ("quarter_sk", "ascending"),
        ("employees_per_100_beds", "descending"),
    ],
    "turnover_per_bed_by_geography": [
        ("region", "ascending"),
        ("island", "ascending"),
        ("quarter_sk", "ascending"),
    ],
    "company_performance": [("quarter_sk", "ascending")],
}


@pytest.fixture(scope="module")
def stored_plans():
    with recorded_writes() as plans:
        yield plans


@pytest.mark.parametrize(
    "name", [name for name in list_defined_queries() if name in QUERIES]
)
def test_query_matches_sql_definition(spark, odd_dir, name, side_by_side, stored_plans):
    def evaluate(query_name: str):
        df = QUERIES[query_name](spark, odd_dir)
        return df, df.toArrow(), run_sql_definition(query_name, odd_dir)

    result_df, actual, expected = side_by_side(evaluate)
    assert len(expected) > 0
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, expected)
    assert name not in SORT_KEYS or actual.equals(actual.sort_by(SORT_KEYS[name]))
    for plan in (get_executed_plan(result_df), *stored_plans):
        assert not any(
            operator in plan
            for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        ), plan
