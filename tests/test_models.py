"""Test the statistical models against exact solutions and on held-out data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from innledger.catalog import discover_queries
from innledger.errors import NotConvergedError
from innledger.models.effects import turnover_driver_model
from innledger.models.forecast import forecast_turnover, turnover_forecast
from innledger.models.ratings import star_rating_model
from innledger.models.ridge import fit_ridge
from innledger.models.segments import accommodation_segments, cluster_market_segments
from tests.support.builders import housing_row, sha256
from tests.support.tables import (
    run_sql_definition,
    to_dicts,
    get_feature_sets,
    write_tables,
)


def compute_exact_coefficients(folder: str) -> dict[str, tuple[int, float]]:
    features = get_feature_sets(folder)
    examples = []
    targets = []
    for row in to_dicts(run_sql_definition("turnover_allocation", folder)):
        if row["allocated_eur"] > 0:
            categoricals = {
                "type": row["type"] or "",
                "region": row["region"],
                "season": row["quarter_sk"] % 10,
            }
            terms = [
                "intercept",
                *(f"{name}={value}" for name, value in categoricals.items()),
            ]
            terms += [
                f"feature={feature}"
                for feature in features.get(row["accommodation_bk"], ())
            ]
            examples.append(
                dict.fromkeys(terms, 1.0) | {"ln_beds": math.log(row["beds_total"])}
            )
            targets.append(math.log(row["allocated_eur"] / row["beds_total"]))
    terms = sorted(set().union(*examples))
    design = np.array(
        [[example.get(term, 0) for term in terms] for example in examples]
    )
    penalty = np.diag(
        [0 if term == "intercept" else 0.01 * len(examples) for term in terms]
    )
    solution = np.linalg.solve(design.T @ design + penalty, design.T @ targets)
    return {
        term: (sum(term in example for example in examples), solution[i])
        for i, term in enumerate(terms)
    }


def assert_coefficients_close(coefficients_df, folder: str, tolerance: float) -> None:
    rows = coefficients_df.collect()
    exact = compute_exact_coefficients(folder)
    assert sorted((row.term, row.examples_cnt) for row in rows) == [
        (term, count) for term, (count, _) in exact.items()
    ]
    assert max(abs(row.coefficient - exact[row.term][1]) for row in rows) < tolerance


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_coefficients_match_closed_form_ridge_solution(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_coefficients_close(turnover_driver_model(spark, folder), folder, 1e-6)


def test_ridge_converges_with_rare_collinear_terms(spark):
    rng = np.random.default_rng(0)
    indicators = np.hstack(
        [
            rng.random((500, 10)) < 0.3,
            np.repeat(np.arange(500)[:, None] < 4, 40, axis=1),
        ]
    )
    size = rng.random(500) * 4
    targets = indicators @ rng.normal(0.1, 0.3, 50) + size + rng.normal(size=500) + 5
    terms = [[f"term {i:02}" for i in np.flatnonzero(row)] for row in indicators]
    rows = list(zip(targets.tolist(), size.tolist(), terms, strict=True))
    examples_df = spark.createDataFrame(
        rows, "target DOUBLE, size DOUBLE, terms ARRAY<STRING>"
    ).coalesce(2)
    design = np.column_stack([np.ones(500), size, indicators])
    exact = np.linalg.solve(
        design.T @ design + 5 * np.diag(np.arange(52) > 0), design.T @ targets
    )

    fitted = (
        fit_ridge(examples_df, ["size"], 0.01, tolerance=0.01, preconditioned_terms=8)
        .orderBy("term")
        .collect()
    )
    assert np.abs([row.coefficient for row in fitted] - exact).max() < 0.001
    with pytest.raises(NotConvergedError):
        fit_ridge(examples_df, ["size"], 0.01, max_steps=1, preconditioned_terms=8)


def test_clustering_converges_with_high_dimensional_features(spark):
    sets = [
        {f"kind {n % 8} {i}" for i in range(90)} | {f"own {n} {i}" for i in range(350)}
        for n in range(200)
    ]
    schema = "accommodation_bk INT, features ARRAY<STRING>"
    rows = cluster_market_segments(
        spark.createDataFrame(list(enumerate(map(sorted, sets))), schema)
    ).collect()
    clusters = [
        [sets[row.accommodation_bk] for row in rows if row.segment_no == segment_no]
        for segment_no in range(8)
    ]

    def compute_squared_distances(cluster: list[set]) -> np.ndarray:
        counts = Counter(feature for x in cluster for feature in x)
        centroid_norm_sq = (
            sum(count**2 for count in counts.values()) / len(cluster) ** 2
        )
        return np.array(
            [
                len(x)
                - 2 * sum(map(counts.__getitem__, x)) / len(cluster)
                + centroid_norm_sq
                for x in sets
            ]
        )

    assert all(clusters)
    distances = np.column_stack(
        [compute_squared_distances(cluster) for cluster in clusters]
    )
    assert all(
        row.squared_distance
        == pytest.approx(distances[row.accommodation_bk, row.segment_no])
        for row in rows
    )
    assert (
        np.mean(
            [
                row.squared_distance <= distances[row.accommodation_bk].min() + 1e-9
                for row in rows
            ]
        )
        >= 0.95
    )
    assert (
        sum(row.squared_distance for row in rows)
        <= 0.9 * compute_squared_distances(sets).sum()
    )


def test_star_predictions_beat_mean_baseline_on_test_split(spark, large_dir):
    rows = star_rating_model(spark, large_dir).collect()
    for row in rows:
        held_out = sha256(row.accommodation_bk)[0] in "0123"
        assert row.split_name == (
            "unrated"
            if row.stars not in range(1, 6)
            else "test" if held_out else "train"
        )
        assert 1 <= row.predicted_stars <= 5
    train_mean = np.mean([row.stars for row in rows if row.split_name == "train"])
    actual, predicted = np.array(
        [(row.stars, row.predicted_stars) for row in rows if row.split_name == "test"]
    ).T
    assert len(actual) >= 200 and np.linalg.norm(
        actual - predicted
    ) <= 0.85 * np.linalg.norm(actual - train_mean)


def test_held_out_ratings_do_not_leak_into_predictions(spark, tmp_path):
    def fit_predict(name: str, test_stars: int, train_stars_fn) -> dict:
        rows = [housing_row(0, None)]
        for code in range(1, 40):
            stars = (
                test_stars
                if sha256(f"{code}|inn")[0] in "0123"
                else train_stars_fn(code)
            )
            rows.append(
                housing_row(
                    code,
                    "Inn",
                    stars=stars,
                    beds_total=code,
                    amenities=f"kind {code % 5}, only {code}",
                )
            )
        predictions = star_rating_model(
            spark, write_tables(tmp_path / name, housing_raw=rows)
        ).collect()
        assert len(predictions) == len(rows)
        return {row.accommodation_bk: row.predicted_stars for row in predictions}

    assert fit_predict("low", 1, lambda code: code % 5 + 1) == fit_predict(
        "high", 5, lambda code: code % 5 + 1
    )
    assert set(fit_predict("all alike", 5, lambda code: 3).values()) == {3}
    assert set(fit_predict("none rated", 5, lambda code: 9).values()) == {None}


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_segments_are_compact_with_exact_centroid_distances(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sets = get_feature_sets(folder)
    rows = accommodation_segments(spark, folder).collect()
    features = sorted(set().union(*sets.values()))
    vectors = np.array(
        [
            [feature in sets[row.accommodation_bk] for feature in features]
            for row in rows
        ],
        float,
    )
    segment_ids, labels = np.unique(
        [row.segment_no for row in rows], return_inverse=True
    )
    centroids = np.array(
        [vectors[labels == i].mean(axis=0) for i in range(len(segment_ids))]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]

    assert sorted(row.accommodation_bk for row in rows) == sorted(sets) and list(
        segment_ids
    ) == list(range(8))
    assert [row.features_cnt for row in rows] == list(vectors.sum(axis=1))
    assert np.allclose(
        [row.squared_distance for row in rows], assigned_distances, rtol=0, atol=1e-9
    )
    assert len(np.unique(np.column_stack([vectors, labels]), axis=0)) == len(
        np.unique(vectors, axis=0)
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    assert (
        assigned_distances.sum() <= 0.9 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def test_forecasts_beat_seasonal_naive_baseline(spark, large_dir):
    history = defaultdict(dict)
    for row in to_dicts(run_sql_definition("company_quarter_latest", large_dir)):
        if (row["turnover_eur"] or 0) > 0:
            history[row["company_id"]][
                row["quarter_sk"] // 10 * 4 + row["quarter_sk"] % 10 - 1
            ] = row["turnover_eur"]
    latest_quarter = max(map(max, history.values()))
    expected = {
        (company, target // 4 * 10 + target % 4 + 1): (
            series.get(target),
            series[target - 4],
        )
        for company, series in history.items()
        for target in (latest_quarter, latest_quarter + 1)
        if all(target - lag in series for lag in (1, 2, 3, 4))
    }

    rows = turnover_forecast(spark, large_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert all(
        row.actual_eur == expected[row[:2]][0] and 0 < row.forecast_eur < math.inf
        for row in rows
    )
    log_turnover = np.log(
        [
            (row.actual_eur, row.forecast_eur, expected[row[:2]][1])
            for row in rows
            if row.actual_eur
        ]
    )
    model_error, naive_error = np.median(
        abs(log_turnover[:, 1:] - log_turnover[:, :1]), axis=0
    )
    assert len(log_turnover) >= 500 and model_error < naive_error


def test_backtest_has_no_target_leakage(spark):
    def run_backtest(holdout_turnover: float) -> dict:
        quarters = [
            year * 10 + quarter
            for year in (2022, 2023, 2024)
            for quarter in (1, 2, 3, 4)
        ]
        rows = [
            (str(code), key, float(code * (key % 7 + 1)))
            for code in range(1, 9)
            for key in quarters
        ]
        rows += [(str(code), 20251, holdout_turnover) for code in range(1, 9)]
        df = forecast_turnover(
            spark.createDataFrame(
                rows, "company_id STRING, quarter_sk INT, turnover_eur DOUBLE"
            )
        )
        return {
            row.company_id: row.forecast_eur
            for row in df.where("quarter_sk = 20251").collect()
        }

    forecasts = run_backtest(1.0)
    assert len(forecasts) == 8 and forecasts == run_backtest(1e9)


@pytest.mark.parametrize(
    "name",
    [
        "turnover_driver_model",
        "star_rating_model",
        "accommodation_segments",
        "turnover_forecast",
        "feature_bundles",
        "feature_uplift",
        "operator_groups",
        "approx_duplicate_listings",
        "approx_comparable_accommodations",
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, name, side_by_side):
    folder = write_tables(tmp_path)
    assert (
        side_by_side(
            lambda query_name: discover_queries()[query_name](spark, folder).collect()
        )
        == []
    ), name
