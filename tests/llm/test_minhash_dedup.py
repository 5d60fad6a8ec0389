from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from innledger.llm.banding import TensoredBands
from innledger.llm.minhash_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    reference_components,
    mutate_text,
    lower_ascii,
    generate_text,
    table,
    split_on_whitespace,
)


def make_near_duplicate_rows():
    """Build a large cluster near the Jaccard threshold, a transitive chain, exact duplicates and edge cases."""
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 600).split()
    texts = [mutate_text(base_text, seed, seed % 7) for seed in range(150)]
    texts += [
        f"{mutate_text(base_text, 900 + seed // 2, 5)} {'more ' * (seed % 2)}"
        for seed in range(40)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [generate_text(seed, 60) for seed in range(10, 40)]
    # One pair shares 17 of 20 shingles (exactly the threshold); the other shares 16 of 20.
    texts += [
        generate_text(3, 22),
        generate_text(3, 19),
        generate_text(4, 22),
        generate_text(4, 18),
    ]
    texts += [
        None,
        "",
        " ",
        "",
        "One two",
        "one\nTWO",
        "two one",
        "É",
        "é",
        generate_text(5, 30_000),
        generate_text(5, 29_000),
    ]
    rows = [(index * 37 % 1009, text) for index, text in enumerate(texts)]
    return [
        *rows,
        (2000, generate_text(6, 40)),
        (2000, generate_text(6, 40)),
        (2000, base_text),
        (None, generate_text(6, 40)),
        (None, "alone"),
    ]


def brute_force_dedup(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    doc_tokens = [tuple(split_on_whitespace(lower_ascii(text))) for _, text in rows]
    shingle_sets = [
        {
            tokens[start : start + 3]
            for start in range(max(len(tokens) - 2, bool(tokens)))
        }
        for tokens in doc_tokens
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 185 * len(a & b) >= 85 * (len(a) + len(b))
    ]
    for (doc_id, _), shingles, root in zip(
        rows, shingle_sets, reference_components(len(rows), edges), strict=True
    ):
        yield doc_id, len(shingles), rows[root][0], doc_id == rows[root][0]


@pytest.mark.parametrize("block_shingles", [2**20, 3000])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_shingles):
    rows = make_near_duplicate_rows()
    groups_df = find_near_duplicate_groups(
        table(spark, rows), MinHashConfig(3, 0.85, block_shingles=block_shingles)
    )
    assert Counter(map(tuple, groups_df.collect())) == Counter(brute_force_dedup(rows))


def test_keeps_one_row_per_duplicate_group(spark):
    base_text = generate_text(1, 200)
    rows = [
        (5, base_text),
        (3, mutate_text(base_text, 1, 1)),
        (3, mutate_text(base_text, 1, 1)),
        (None, base_text),
        (7, None),
        (8, ""),
        (9, "other"),
    ]
    docs_df = table(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 7, 8, 9]


def test_tensored_bands_match_predicted_miss_rate_with_fewer_minhashes():
    bands = TensoredBands(repetitions=1)
    rng = np.random.default_rng(0)
    shingle_hashes = [
        rng.integers(2**64, size=100, dtype=np.uint64) for _ in range(3000)
    ]
    left_keys, right_keys = (
        bands.keys(bands.halves([hashes[subset] for hashes in shingle_hashes]))
        for subset in (slice(85), slice(15, 100))
    )
    assert (left_keys != right_keys).all(axis=1).mean() == pytest.approx(
        bands.miss_rate(0.7), abs=0.03
    )
    assert (bands.tables, bands.minhashes) == (36, 60)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
