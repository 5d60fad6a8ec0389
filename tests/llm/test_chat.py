from random import Random

import pytest
from pyspark.sql import functions as F

from innledger.llm.chat import (
    CONTROL_STRINGS,
    TokenBudget,
    escape,
    format_windows,
    extract_loss_targets,
    parse_turns,
    unescape,
)
from tests.llm.corpus import table
from tests.support.plans import get_executed_plan

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
COST_EXPR = "coalesce(length(text), 0) + 1"


def make_adversarial_text(rng, n_fragments):
    return "".join(
        rng.choices(
            [*CONTROL_STRINGS, *"<|>\\[\n😀a ", "/s>", "s>", "INST]"], k=n_fragments
        )
    )


def conversations():
    # All turns are synthetic test data.
    rng, rows = Random(0), []
    for conv_id in range(40):
        roles = ["system"] * (conv_id % 2) + ["user", "assistant"] * (
            300 if conv_id == 1 else rng.randint(1, 12)
        )
        for index, role in enumerate(roles):
            rows.append(
                (
                    conv_id,
                    3 * index - 9,
                    role,
                    make_adversarial_text(rng, rng.choice([0, 1, 2, 4, 9, 30])),
                )
            )
    rows += [
        (50, 0, "system", "alone"),
        (51, 0, "system", "s" * 200),
        (51, 1, "user", "u"),
        (51, 2, "assistant", "a"),
    ]
    rows += [(52, 1, "assistant", "twice")] * 2 + [(52, 1, "user", None)]
    rows += [(52, None, None, "last"), (52, 2, "a|>\n<", "")]
    return [
        *rows,
        (None, 0, "user", "hi"),
        (None, 1, "system", "late"),
        (None, 2, "assistant", "long " * 50_000),
    ]


def collect_windows(spark, rows, *format_args):
    windows_df = format_windows(
        table(spark, rows, SCHEMA).withColumn("tokens", F.lit("mine")), *format_args
    )
    parsed_cols = {
        "turns": parse_turns(F.col("text")),
        "targets": extract_loss_targets(F.col("text"), F.col("loss_spans")),
    }
    return windows_df.withColumns(parsed_cols).orderBy("first_turn").collect()


def test_escape_removes_control_strings_and_round_trips(spark):
    rng = Random(1)
    df = spark.createDataFrame(
        [(make_adversarial_text(rng, 8),) for _ in range(2000)], "text STRING"
    )
    for text, escaped, restored in df.select(
        "text", escape(df.text), unescape(escape(df.text))
    ).collect():
        assert restored == text and not any(
            control in escaped for control in CONTROL_STRINGS
        )


@pytest.mark.parametrize(
    "budget, block_turns", [(TokenBudget(60, 20, 2), 7), (TokenBudget(40, 0, 0), 4096)]
)
def test_windows_cover_each_turn_once_within_token_budget(spark, budget, block_turns):
    rows = conversations()
    windows = collect_windows(spark, rows, budget, COST_EXPR, block_turns)
    for conv_id in {row[0] for row in rows}:
        conv_rows = sorted(
            (index is None, index or 0, role or "", text or "")
            for row_conv_id, index, role, text in rows
            if row_conv_id == conv_id
        )
        turns = [turn[2:] for turn in conv_rows]
        offset = 0
        system_turns = turns[:1] if turns[0][0] == "system" else []
        for window in (window for window in windows if window.conv_id == conv_id):
            window_turns = list(map(tuple, window.turns))
            new_turns, history = (
                window_turns[window.n_repeated :],
                window_turns[len(system_turns) : window.n_repeated],
            )
            assert (
                window.first_turn == offset
                and new_turns
                and new_turns == turns[offset : offset + len(new_turns)]
            )
            assert (
                window_turns[: len(system_turns)] == system_turns
                and history == turns[offset - len(history) : offset]
            )
            assert len(history) <= budget.history_turns
            assert sum(len(text) + 1 for _, text in history) <= budget.history_tokens
            assert window.targets == [
                text for role, text in new_turns if role == "assistant"
            ]
            assert window.n_tokens == sum(len(text) + 1 for _, text in window_turns)
            assert window.over_budget == (window.n_tokens > budget.tokens)
            assert not window.over_budget or len(window_turns) <= len(system_turns) + 1
            offset += len(new_turns)
        assert offset == len(turns)


def test_windows_are_independent_of_block_size(spark):
    turns_df = table(spark, conversations(), SCHEMA)
    expected, *small_block_results = (
        sorted(
            map(
                str,
                format_windows(turns_df, TokenBudget(60, 20, 2), COST_EXPR, size)
                .drop("block", "n_blocks")
                .collect(),
            )
        )
        for size in (4096, 1, 40)
    )
    assert small_block_results == [expected, expected]


def test_grouping_windows_by_block_adds_no_shuffle(spark):
    windows_df = format_windows(table(spark, conversations(), SCHEMA))
    plan = get_executed_plan(windows_df.groupBy("block").agg(F.max("text")))
    assert "Union" in plan and "Exchange" not in plan.split("Union")[0]


def test_assistant_history_is_excluded_from_loss_targets(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    rows = [(1, turn, role, f"t{turn}") for turn, role in enumerate(roles)]
    first, second = collect_windows(spark, rows, TokenBudget(5, 2, 1), "1")
    assert [turn.text for turn in first.turns] == ["t0", "t1", "t2", "t3", "t4"]
    assert (
        second.text
        == "<|system|>\nt0</s>\n<|assistant|>\nt4</s>\n<|user|>\nt5</s>\n<|assistant|>\nt6</s>\n"
    )
    assert (first.targets, second.targets) == (["t2", "t4"], ["t6"])


def test_plan_has_no_python_udfs_and_handles_empty_input(spark):
    windows_df = format_windows(table(spark, [], SCHEMA))
    assert "Python" not in get_executed_plan(windows_df)
    assert windows_df.collect() == []
