from collections import Counter

import numpy as np
import pytest

from innledger.llm.string_sort import multikey_quicksort
from innledger.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import make_repetitive_rows, table


def brute_force_dedup(rows, length):
    docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for doc_id, data in docs:
        for start in range(len(data) - length + 1):
            first_seen[data[start : start + length]] = min(
                first_seen.get(data[start : start + length], (doc_id, start)),
                (doc_id, start),
            )
    for (doc_id, data), row in zip(docs, rows, strict=True):
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if first_seen[data[start : start + length]] < (doc_id, start):
                removed_mask[start : start + length] = True
        removed_spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield row[0], np.frombuffer(data, np.uint8)[~removed_mask].tobytes(), tuple(
            map(tuple, removed_spans.tolist())
        )


@pytest.mark.parametrize("count", [0, 1, 2, 3000])
def test_multikey_quicksort_matches_builtin_sort(count):
    strings = np.random.default_rng(0).choice(
        np.array([0, 255], np.uint8), (count, 24), p=[0.9, 0.1]
    )
    assert [row.tobytes() for row in strings[multikey_quicksort(strings)]] == sorted(
        map(bytes, strings)
    )


@pytest.mark.parametrize("length, bucket_suffixes", [(100, 2**17), (100, 40), (20, 20)])
def test_dedup_matches_brute_force_regardless_of_partitioning(
    spark, length, bucket_suffixes
):
    rows = make_repetitive_rows()
    result = remove_repeated_bytes(
        table(spark, rows), length, bucket_suffixes
    ).collect()
    actual = Counter(
        (row.doc_id, bytes(row.kept), tuple(map(tuple, row.removed_spans)))
        for row in result
    )
    assert actual == Counter(brute_force_dedup(rows, length))
    assert {(row.id, row.spans) for row in result} == {("mine", "mine")}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(table(spark, [])).collect() == []
