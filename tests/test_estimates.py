"""Test sketches, similarity search and frequent itemset mining against exact brute-force results."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from innledger.analytics.allocation import approx_turnover_per_bed_quantiles
from innledger.analytics.features import find_frequent_itemsets, feature_bundles
from innledger.audits.bronze import approx_distinct_profile
from innledger.matching.duplicates import approx_duplicate_listings
from innledger.matching.peers import approx_comparable_accommodations
from innledger.operators.itemsets import frequent_itemsets
from innledger.operators.minhash import find_candidate_pairs, find_similar_texts
from innledger.operators.neighbours import find_nearest_sets
from tests.support.builders import housing_row
from tests.support.tables import (
    assert_same_rows,
    run_sql_definition,
    to_dicts,
    get_feature_sets,
    read_rows,
    write_tables,
)


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def find_similar_pairs(texts: dict[str, str]) -> dict[tuple[str, str], float]:
    trigrams = {
        key: {text[i : i + 3] for i in range(len(text) - 2)}
        for key, text in texts.items()
    }
    scores = {
        (left, right): jaccard(trigrams[left], trigrams[right])
        for left, right in combinations(sorted(texts), 2)
    }
    return {pair: score for pair, score in scores.items() if score >= 0.7}


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_distinct_counts_are_within_five_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    loads = defaultdict(list)
    for row in to_dicts(run_sql_definition("housing_rows", folder)):
        loads["housing", row["period_date"]].append(
            {"companies": row["registry_code"], "payloads": row["record_hash"]}
        )
    for row in to_dicts(run_sql_definition("tax_rows", folder)):
        if row["quarter"] == 1:
            loads["tax", row["period_quarter"]].append(
                {"companies": row["company_id"], "payloads": row["record_hash"]}
            )

    profile = {
        (row["source"], row["period"]): row
        for row in to_dicts(approx_distinct_profile(spark, folder))
    }
    assert {load: row["row_cnt"] for load, row in profile.items()} == {
        load: len(rows) for load, rows in loads.items()
    }
    for load, estimates in profile.items():
        cumulative_rows = [
            row
            for key, rows in loads.items()
            if key[0] == load[0] and key <= load
            for row in rows
        ]
        for name in ("companies", "payloads"):
            for column, rows in {
                f"{name}_est": loads[load],
                f"{name}_so_far_est": cumulative_rows,
            }.items():
                exact = len({row[name] for row in rows if row[name]})
                assert abs(estimates[column] - exact) <= 0.05 * exact


def test_quantile_rank_error_is_within_one_percent(spark, sample_dir):
    groups = defaultdict(list)
    for row in to_dicts(run_sql_definition("turnover_allocation", sample_dir)):
        if row["beds_total"] > 0:
            groups[row["type"], row["quarter_sk"]].append(
                row["allocated_eur"] / row["beds_total"]
            )

    actual = to_dicts(approx_turnover_per_bed_quantiles(spark, sample_dir))
    assert len(actual) == len(groups)
    for row in actual:
        sorted_values = sorted(groups[row["type"], row["quarter_sk"]])
        count = len(sorted_values)
        assert row["accommodations_cnt"] == count
        for column, prob in {"p10": 0.1, "p50": 0.5, "p90": 0.9}.items():
            low = max(math.floor((prob - 0.01) * count), 1)
            high = min(math.ceil((prob + 0.01) * count) + 1, count)
            assert sorted_values[low - 1] <= row[column] <= sorted_values[high - 1]


def test_bundles_match_levelwise_itemset_search(spark, sample_dir):
    baskets = get_feature_sets(sample_dir)
    postings = defaultdict(set)
    for key, features in baskets.items():
        for feature in features:
            postings[feature].add(key)
    expected, level = [], {(feature,): keys for feature, keys in postings.items()}
    while level:
        candidates = {
            (*items, item): keys & postings[item]
            for items, keys in level.items()
            for item in postings
            if item > items[-1]
        }
        level = {
            items: keys
            for items, keys in candidates.items()
            if len(keys) >= max(15, len(baskets) / 20)
        }
        for items, keys in level.items():
            support = len(keys) / len(baskets)
            lift = support / math.prod(
                len(postings[feature]) / len(baskets) for feature in items
            )
            counts = {"features_cnt": len(items), "accommodations_cnt": len(keys)}
            expected.append(
                {"bundle": ",".join(items), **counts, "support": support, "lift": lift}
            )
    assert max(row["features_cnt"] for row in expected) > 3
    assert_same_rows(feature_bundles(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("others", "expected"),
    [(267, ["a,b", "c,d"]), (288, ["a,b"]), (307, ["a,b"]), (308, [])],
)
def test_min_support_threshold_is_inclusive(spark, others, expected):
    baskets = [(["a", "b"],)] * 17 + [(["c", "d"],)] * 16 + [(["e"],)] * others
    bundles_df = find_frequent_itemsets(
        spark.createDataFrame(baskets, "features ARRAY<STRING>")
    )
    assert sorted(row.bundle for row in bundles_df.collect()) == expected


@pytest.mark.parametrize("block_words", [1, 32])
def test_itemsets_are_exact_when_an_item_is_in_every_basket(spark, block_words):
    rng = random.Random(6)
    baskets = [
        [*sorted(rng.sample("abcdefghi", rng.randrange(9))), "z"] for _ in range(150)
    ] + [["rare", "z"]]
    counts = Counter(
        items
        for basket in baskets
        for size in range(1, 10)
        for items in combinations(basket, size)
    )
    baskets_df = spark.createDataFrame(
        [(basket,) for basket in baskets], "items ARRAY<STRING>"
    ).coalesce(2)
    itemsets = frequent_itemsets(baskets_df, 12, block_words).collect()
    actual = sorted((tuple(sorted(items)), freq) for items, freq in itemsets)
    assert actual == sorted(
        (items, count) for items, count in counts.items() if count >= 12
    )


def test_duplicate_listings_have_full_precision_and_high_recall(
    spark, sample_dir, tmp_path
):
    extra_rows = [
        *(housing_row(code, "Copy", address="1 Same Street") for code in range(12)),
        housing_row(20, "Copy", address="1 Same Streets"),
        *(housing_row(code, "a", address="b") for code in (30, 31)),
        *(
            housing_row(code, "😀😃😄😁😆😅😂🙂🙃😉", address=addr)
            for code, addr in ((40, "😊"), (41, "😇"))
        ),
        housing_row(50, "Moved", "2025-01-01", address="1 Same Street"),
        housing_row(50, "Moved", "2025-02-01", address="Elsewhere"),
    ]
    folder = write_tables(
        tmp_path, housing_raw=read_rows(sample_dir, "housing_raw") + extra_rows
    )
    rows = [
        row
        for row in to_dicts(run_sql_definition("keyed_listings", folder))
        if row["name"] and row["address"]
    ]
    rows.sort(key=lambda row: (row["period_date"], row["ingested_at"], row["address"]))
    expected = find_similar_pairs(
        {
            row["accommodation_bk"]: f"{row['name']} {row['address']}".lower()
            for row in rows
        }
    )

    pairs = approx_duplicate_listings(spark, folder).collect()
    actual = {(row.left_bk, row.right_bk): row.similarity for row in pairs}
    missed_scores = [score for pair, score in expected.items() if pair not in actual]
    assert len(actual) == len(pairs) and actual.items() <= expected.items()
    assert (
        len(missed_scores) <= 0.05 * sum(score < 1 for score in expected.values())
        and 1 not in missed_scores
    )


def test_splitting_oversized_buckets_preserves_pairs(spark):
    rng = random.Random(5)
    names = {"".join(rng.choices("abcdefgh", k=rng.randint(8, 16))) for _ in range(300)}
    texts = {
        text: text
        for text in (f"{name} the one address that all of them share" for name in names)
    }
    df = spark.createDataFrame(list(enumerate(texts)), "text_id BIGINT, text STRING")

    def find_pairs(max_bucket_size: int) -> set:
        return {
            tuple(sorted(row[:2]))
            for row in find_similar_texts(
                df, 0.7, crowded_above=max_bucket_size
            ).collect()
        }

    split_pairs = find_pairs(max_bucket_size=4)
    expected = find_similar_pairs(texts).keys()
    assert split_pairs == find_pairs(max_bucket_size=len(texts))
    assert split_pairs <= expected and len(split_pairs) >= 0.95 * len(expected) > 0


def test_templated_names_yield_few_candidate_pairs(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(60)]
    names = {
        f"{' '.join(rng.sample(words, 4))} at 1 long harbour road" for _ in range(1200)
    }
    texts_df = spark.createDataFrame(
        list(enumerate(sorted(names))), "text_id BIGINT, text STRING"
    )
    candidates = [
        tuple(sorted(pair)) for pair in find_candidate_pairs(texts_df, 0.7).collect()
    ]
    expected = find_similar_pairs(dict(enumerate(sorted(names)))).keys()
    assert len(set(candidates)) == len(candidates) < len(names) ** 2 / 50
    assert len(expected & set(candidates)) >= 0.95 * len(expected) > 0


def assert_peer_quality(
    rows: list, sets: dict[str, set], min_score_ratio: float
) -> None:
    peers_by_key = defaultdict(list)
    for key, rank_no, peer, similarity in sorted(map(tuple, rows)):
        peers_by_key[key].append((-similarity, peer))
        assert rank_no == len(peers_by_key[key])
    optimal_total = 0
    for key, items in sets.items():
        scores = {
            peer: jaccard(items, other)
            for peer, other in sets.items()
            if peer.split("|")[0] != key.split("|")[0]
        }
        top_scores = sorted(filter(None, scores.values()))[-5:]
        optimal_total += sum(top_scores)
        assert len(peers_by_key[key]) == len(top_scores) and peers_by_key[
            key
        ] == sorted(set(peers_by_key[key]))
        assert all(
            -negated_score == scores[peer] > 0
            for negated_score, peer in peers_by_key[key]
        )
    assert sum(row[3] for row in rows) >= min_score_ratio * optimal_total


def test_comparable_accommodations_are_near_optimal(spark, sample_dir):
    assert_peer_quality(
        approx_comparable_accommodations(spark, sample_dir).collect(),
        get_feature_sets(sample_dir),
        0.95,
    )


def test_finds_peers_when_one_owner_fills_entire_blocks(spark):
    sets = {f"chain|{i}": {"brand", "desk", "wifi"} for i in range(400)}
    sets |= {
        "a|1": {"wifi"},
        "a|2": {"wifi", "pool"},
        "b|1": {"pool"},
        "c|1": {"unique"},
    }
    rows = [(key, key.split("|")[0], sorted(items)) for key, items in sets.items()]
    df = spark.createDataFrame(rows, "id STRING, owner STRING, items ARRAY<STRING>")
    assert_peer_quality(
        find_nearest_sets(df, peers=5, orders=2, block_size=8).collect(), sets, 0.999
    )


def test_peers_are_near_optimal_with_owner_specific_features(spark):
    rng, count = np.random.default_rng(3), 40_000
    owners = np.arange(count) % 10
    common = rng.random((count, 120)) < 0.75 * 0.94 ** np.arange(120) + 0.01
    owner_specific = (np.arange(200) // 20 == owners[:, None]) & (
        rng.random((count, 200)) < 0.9
    )
    vectors = np.hstack([common, owner_specific]).astype(np.float32)
    rows = [
        (str(key), str(owners[key]), list(map(str, np.flatnonzero(row))))
        for key, row in enumerate(vectors)
    ]
    peers_df = find_nearest_sets(
        spark.createDataFrame(rows, "id STRING, owner STRING, items ARRAY<STRING>"),
        peers=5,
    )

    intersections = (vectors[:300] @ vectors.T) * (owners[:300, None] != owners)
    sizes = vectors.sum(axis=1)
    optimal_total = np.sort(
        intersections / (sizes[:300, None] + sizes - intersections), axis=1
    )[:, -5:].sum()
    assert (
        peers_df.where("int(id) < 300").selectExpr("sum(similarity)").first()[0]
        >= 0.95 * optimal_total
    )
