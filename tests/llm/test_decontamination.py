from random import Random

import pytest

from innledger.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.corpus import mutate_text, generate_text, table

BENCHMARK_ITEMS = [
    (item_id, generate_text(f"item{item_id}", n_words))
    for item_id, n_words in enumerate((8, 9, 12, 13, 14, 20, 40, 60))
]
ITEM_SCHEMA = "item_id BIGINT, text STRING"


def brute_force_contamination(text, benchmark=BENCHMARK_ITEMS):
    words = text.split()
    matched_ids = set()
    overlap_positions = set()
    for item_id, item in benchmark:
        item = item.split()
        ngram_size = min(len(item), 13)
        for item_start in range(len(item) - ngram_size + 1):
            for doc_start in range(len(words) - ngram_size + 1):
                mismatches = sum(
                    a != b
                    for a, b in zip(
                        item[item_start : item_start + ngram_size],
                        words[doc_start : doc_start + ngram_size],
                        strict=True,
                    )
                )
                if mismatches <= 2 * ngram_size // 13:
                    matched_ids.add(item_id)
                    overlap_positions.update(range(doc_start, doc_start + ngram_size))
    return bool(matched_ids), sorted(matched_ids), len(overlap_positions)


def test_overlaps_with_substitutions_match_brute_force(spark):
    rng, rows = Random(0), []
    for doc_id in range(240):
        leaked_text = mutate_text(
            BENCHMARK_ITEMS[doc_id % 8][1], doc_id, rng.choice([0, 1, 2, 2, 3, 7])
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.choice([0, 1, 9]))} {leaked_text} {generate_text(-doc_id, doc_id % 3)}",
            )
        )
    flagged_rows = flag_contaminated(
        table(spark, rows), table(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    ).collect()
    assert (
        len(flagged_rows) == len(rows)
        and 80 < sum(row.contaminated for row in flagged_rows) < 200
    )
    for row in flagged_rows:
        assert (
            row.contaminated,
            row.item_ids,
            row.n_overlap_tokens,
        ) == brute_force_contamination(row.text)


def test_short_items_allow_substitutions_proportional_to_length(spark):
    items = [
        (length, generate_text(f"short{length}", length)) for length in range(1, 14)
    ]
    texts = []
    for length, item in items:
        words = item.split()
        texts += [
            item,
            " ".join(words[1:]),
            " ".join(words[:-1]),
            mutate_text(item, length, min(length, 2)),
        ]
        texts += [
            " ".join(["before", *words[:i], "other", *words[i + 1 :], "after"])
            for i in range(length)
        ]
    flagged_rows = flag_contaminated(
        table(spark, list(enumerate(texts))), table(spark, items, ITEM_SCHEMA)
    ).collect()
    assert {item_id for row in flagged_rows for item_id in row.item_ids} == set(
        range(1, 14)
    )
    for row in flagged_rows:
        assert (
            row.contaminated,
            row.item_ids,
            row.n_overlap_tokens,
        ) == brute_force_contamination(row.text, items)


def test_skips_items_below_min_tokens_and_logs_count(spark, caplog):
    benchmark_df = table(
        spark, [(1, None), (2, "?!"), (3, "yes"), (4, "two words")], ITEM_SCHEMA
    )
    clean_df = drop_contaminated(
        table(spark, [(1, "yes"), (2, "just two words")]),
        benchmark_df,
        OverlapConfig(min_tokens=2),
    )
    assert [row.doc_id for row in clean_df.collect()] == [1]
    assert "3 benchmark items have fewer than 2 tokens" in caplog.text


def test_reports_all_item_ids_for_shared_text(spark):
    leaked_text = generate_text("shared", 20)
    short_text = generate_text("brief", 10)
    items = [
        (1, f"{generate_text(1, 20)} {leaked_text} {generate_text(2, 20)}"),
        (2, leaked_text),
        (3, leaked_text),
        (4, short_text),
        (5, short_text),
        (6, "absent"),
    ]
    rows = [(1, leaked_text), (2, short_text), (3, f"{short_text} {leaked_text}")]
    flagged_df = flag_contaminated(
        table(spark, rows), table(spark, [*items, (None, leaked_text)], ITEM_SCHEMA)
    )
    actual = [
        (row.item_ids, row.n_overlap_tokens)
        for row in flagged_df.orderBy("doc_id").collect()
    ]
    assert actual == [([1, 2, 3], 20), ([4, 5], 10), ([1, 2, 3, 4, 5], 30)]


def test_ignores_case_and_punctuation_and_handles_edge_cases(spark):
    leaked_text = BENCHMARK_ITEMS[5][1]
    null_id_text = generate_text("unnamed", 20)
    first_half = " ".join(leaked_text.split()[:10])
    second_half = " ".join(leaked_text.split()[10:])
    contaminated_rows = [
        (1, leaked_text.upper().replace(" ", " - ")),
        (2, f"{generate_text(2, 50_000)} {leaked_text}."),
        (None, leaked_text),
        (3, null_id_text),
    ] * 2
    clean_rows = [
        (1, "another text under that id"),
        (4, None),
        (5, ""),
        (6, first_half),
        (7, second_half),
        (7, second_half),
    ]
    benchmark_df = table(
        spark,
        [*BENCHMARK_ITEMS, *BENCHMARK_ITEMS, (None, null_id_text), (9, None), (10, "")],
        ITEM_SCHEMA,
    )
    docs_df = table(spark, contaminated_rows + clean_rows, partitions=1)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert [
        (row.doc_id, row.text) for row in clean_df.orderBy("doc_id").collect()
    ] == clean_rows


def test_handles_saturated_bitmap_and_empty_inputs(spark):
    docs_df = table(spark, [(1, BENCHMARK_ITEMS[6][1]), (2, generate_text(2, 99))])
    benchmark_df = table(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    assert [
        row.id for row in find_overlaps(docs_df, benchmark_df, filter_bits=6).collect()
    ] == [1]
    assert drop_contaminated(docs_df, table(spark, [], ITEM_SCHEMA)).count() == 2
    assert flag_contaminated(table(spark, []), benchmark_df).collect() == []


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="no mask survives"):
        OverlapConfig(masks=("1111111",))
