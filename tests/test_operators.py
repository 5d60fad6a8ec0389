"""Tests for the generic operators, using brute-force reference results and skewed keys."""

import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from innledger.errors import OutOfOrderError
from innledger.operators.checks import (
    no_negatives,
    not_null,
    relationships,
    run_checks,
    unique,
)
from innledger.operators.components import connected_components
from innledger.operators.grouping import aggregate
from innledger.operators.history import version_as_of
from innledger.operators.joins import salted_join, skew_join
from innledger.operators.running import RunningAggregate, with_running_aggregates
from innledger.plans.snapshots import COMPANY_SNAPSHOT
from innledger.sources.schemas import SCHEMAS
from tests.support.builders import company_version
from tests.support.tables import assert_same_rows, to_dicts, utc


@pytest.fixture
def cluster(spark):
    """Return a session that simulates large inputs: no broadcast joins or coalescing, and low skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


def make_skewed_df(session, num_rows: int):
    return session.range(num_rows, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def test_skew_join_splits_hot_key_between_aggregations(cluster, capsys):
    df = make_skewed_df(cluster, 60_000)
    joined_df = skew_join(
        df, aggregate(df, ["key"], "count(*) AS size"), ["key"], "left"
    )
    hot_key_df = aggregate(joined_df, ["key"], "sum(size) AS total", "max(id)").where(
        "total > 1"
    )

    assert [tuple(row) for row in hot_key_df.collect()] == [(0, 20_000**2, 59_997)]
    hot_key_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize(("match_nulls", "expected"), [(False, [1]), (True, [None, 1])])
def test_skew_join_matches_null_keys_only_when_enabled(spark, match_nulls, expected):
    df = spark.sql("SELECT explode(array(NULL, 1)) AS key")
    joined_df = skew_join(df, df, ["key"], match_nulls=match_nulls)
    assert [row.key for row in joined_df.orderBy("key").collect()] == expected


@pytest.mark.parametrize("session_name", ["cluster", "spark"])
def test_salted_join_distributes_hot_key_across_partitions(request, session_name):
    session = request.getfixturevalue(session_name)
    right = session.range(40).selectExpr("if(id < 30, 0, id) AS key", "id AS other")
    left = make_skewed_df(session, 6000)
    joined = to_dicts(
        salted_join(left, right, ["key"], rows_per_salt=20).selectExpr(
            "*", "spark_partition_id() AS task"
        )
    )

    rows_per_partition = Counter(row.pop("task") for row in joined)
    assert max(rows_per_partition.values()) < len(joined) / 4
    assert_same_rows(joined, left.join(right, "key"))


def test_running_aggregates_span_block_boundaries(cluster):
    rng = random.Random(2)
    amounts = [None, *range(50)]
    rows = [
        (key, at, rng.choice(amounts))
        for key in (None, "a")
        for at in rng.sample(range(500), 120)
    ]
    actual = with_running_aggregates(
        cluster.createDataFrame(rows, "key STRING, at INT, value INT"),
        ["key"],
        "at",
        "at DIV 17",
        total=RunningAggregate("sum", "value"),
        peak=RunningAggregate("max", "value"),
        coming=RunningAggregate("min", "value", "after"),
    )
    expected = []
    for key, at, value in rows:
        non_null = [
            (ts, amount)
            for row_key, ts, amount in rows
            if row_key == key and amount is not None
        ]
        before = [v for ts, v in non_null if ts < at]
        after = [v for ts, v in non_null if ts > at]
        aggregates = {
            "total": sum(before),
            "peak": max(before, default=None),
            "coming": min(after, default=None),
        }
        expected.append({"key": key, "at": at, "value": value, **aggregates})
    assert_same_rows(actual, expected)


def test_connected_components_handles_long_chain_large_star_and_pairs(cluster, capsys):
    nodes = [f"n{i}" for i in range(3000)]
    random.Random(3).shuffle(nodes)
    chain = nodes[:1500]
    star = nodes[1500:2900]
    pairs = list(zip(nodes[2900::2], nodes[2901::2], strict=True))
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *pairs,
        ("alone", "alone"),
    ]

    labels_df = connected_components(
        cluster.createDataFrame(edges, "a STRING, b STRING")
    )
    components = {}
    for row in labels_df.collect():
        components.setdefault(row.component, []).append(row.node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )

    # Size estimates that grow with each iteration would stall query planning on a larger graph.
    labels_df.explain("cost")
    assert not re.search(r"sizeInBytes=[0-9.]+E\+[0-9]{3}", capsys.readouterr().out)


def test_scd2_merge_handles_initial_load_update_delete_and_reinsert(spark, warehouse):
    def merge_snapshot(run_date: str, **names_by_code):
        rows = [
            company_version(code, run_date, name=name)
            for code, name in names_by_code.items()
        ]
        source_df = spark.createDataFrame(rows, SCHEMAS["company_snapshot"]).drop(
            "valid_from", "valid_to"
        )
        return COMPANY_SNAPSHOT.advance(warehouse, source_df, utc(run_date))

    merge_snapshot("2025-01-01", same=None, changed=None, returning="R")
    merge_snapshot("2025-02-01", same=None, changed="")
    merge_snapshot("2025-03-01", same=None, changed="", returning="R")
    assert_same_rows(
        merge_snapshot("2025-04-01", same=None, changed="", returning="R"),
        [
            company_version(
                code,
                start,
                end,
                name=name,
                activity=None,
                municipality=None,
                county=None,
            )
            for code, name, start, end in [
                ("same", None, "2025-01-01", None),
                ("changed", None, "2025-01-01", "2025-02-01"),
                ("changed", "", "2025-02-01", None),
                ("returning", "R", "2025-01-01", "2025-02-01"),
                ("returning", "R", "2025-03-01", None),
            ]
        ],
    )
    with pytest.raises(OutOfOrderError, match="already merged"):
        merge_snapshot("2025-03-15", same=None)


def test_version_as_of_returns_effective_version_or_fallback(spark):
    intervals = [
        ("k", 10, 20, "first"),
        ("k", 15, 18, "overlapping"),
        ("k", 30, 40, "a"),
        ("k", 30, 40, "b"),
    ]
    versions_df = spark.createDataFrame(
        intervals, "key STRING, since INT, until INT, name STRING"
    ).selectExpr(
        "*",
        "timestamp_seconds(since) AS effective_from",
        "timestamp_seconds(until) AS effective_to",
    )
    expected = {
        ("k", 5): (False, "first"),
        ("k", 10): (True, "first"),
        ("k", 16): (True, "overlapping"),
        ("k", 20): (False, "first"),
        ("k", 35): (True, "b"),
        ("unknown", 10): (False, None),
    }
    seconds_df = spark.createDataFrame(list(expected), "key STRING, second INT")
    lookups_df = seconds_df.selectExpr("*", "timestamp_seconds(second) AS at")
    actual = version_as_of(lookups_df, versions_df, "key", "at", ["name"]).collect()
    assert sorted(
        ((row.key, row.second), (row.in_force, row.name)) for row in actual
    ) == list(expected.items())


def test_run_checks_reports_failure_counts_and_status(spark):
    tables = {
        "child": spark.createDataFrame(
            [(1, -1, -1), (2, 0, None), (2, 1, -1), (None, 1, 1), (None, 1, 1)],
            "key INT, a INT, b INT",
        ),
        "parent": spark.sql("SELECT explode(array(1, 1, NULL)) AS key"),
    }
    checks = [
        not_null("child", "key"),
        not_null("child", "a", "error"),
        no_negatives("child", ["a", "b"], "error"),
        unique("child", "key"),
        relationships("child", "key", "parent"),
    ]
    report = run_checks(checks, tables).collect()
    assert {
        (row.check_name, row.column_name): (row.failures, row.status) for row in report
    } == {
        ("not_null", "key"): (2, "warn"),
        ("not_null", "a"): (0, "pass"),
        ("no_negatives", "*"): (2, "error"),
        ("unique", "key"): (1, "warn"),
        ("relationships", "key"): (2, "warn"),
    }
