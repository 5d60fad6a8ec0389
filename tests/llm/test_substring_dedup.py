from collections import Counter

import pytest

from innledger.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import make_repetitive_rows, table, split_on_whitespace


def brute_force_dedup(rows, window):
    docs = [
        (float("inf") if doc_id is None else doc_id, tuple(split_on_whitespace(text)))
        for doc_id, text in rows
    ]
    first_doc_ids = {}
    for doc_id, words in sorted(docs):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(words[start : start + window], doc_id)
    for (doc_id, words), row in zip(docs, rows, strict=True):
        duplicate_starts = (
            start
            for start in range(len(words) - window + 1)
            if first_doc_ids[words[start : start + window]] < doc_id
        )
        removed_positions = {
            pos for start in duplicate_starts for pos in range(start, start + window)
        }
        yield row[0], len(words), len(removed_positions), tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )


@pytest.mark.parametrize(
    "window, minimiser, bucket_words", [(50, 5, 2**20), (50, 5, 1000), (6, 2, 25)]
)
def test_dedup_matches_brute_force_regardless_of_partitioning(
    spark, window, minimiser, bucket_words
):
    rows = make_repetitive_rows()
    result = remove_repeated_passages(
        table(spark, rows), window, minimiser, bucket_words
    ).collect()
    actual = Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple(split_on_whitespace(row.kept_text)),
        )
        for row in result
    )
    assert actual == Counter(brute_force_dedup(rows, window))
    assert all(row.kept_text == (row.text or "") for row in result if not row.n_removed)
    assert {row.variant for row in result} == {"mine"}


def test_preserves_whitespace_outside_removed_passages(spark):
    rows = [(1, "a b c"), (2, "x\n\na  b\tc y\nz"), (3, "p q r p q r")]
    result = (
        remove_repeated_passages(table(spark, rows), window=3, minimiser=1)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in result] == ["a b c", "x\n\ny\nz", "p q r p q r"]
    assert [list(map(tuple, row.removed_spans)) for row in result] == [[], [(1, 4)], []]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
