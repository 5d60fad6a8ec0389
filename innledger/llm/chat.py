"""Formatting conversations as training windows under a token budget, with SQL functions alone.

A turn is written as `<|role|>`, a line break, its text, `</s>` and a line break. Inside roles and
texts every control string gets a backslash after its first character, which `unescape` takes out.

Prefix sums of the turns' tokens put each turn in a cell of its conversation. A cell's turns are one
window, or two if the last turn does not fit. Ahead of them a window repeats the system turn and a
little history, and those repeats are left out of the loss mask. The sums are taken within blocks of
turns and then over the blocks, so a long conversation is never in one task. Texts are shuffled once,
to their block; only the turns of a cell that lies across the seam of two blocks move again.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innledger.operators.grouping import aggregate
from innledger.parallelism import get_partition_count

ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"
# This template's markers, and those of other common templates that a tokenizer may treat as special.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
# A token for each word or mark of the text, and four for the markers.
ESTIMATED_TOKENS = (
    r"4 + regexp_count(coalesce(CAST(text AS STRING), ''), r'(?U)\w+|[^\w\s]')"
)


@dataclass(frozen=True)
class TokenBudget:
    """A window has at most `tokens`. Its history has at most `history_turns` turns and `history_tokens`."""

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 2

    def __post_init__(self):
        if self.history_turns < 0 or not 0 <= self.history_tokens < self.tokens:
            raise ValueError(
                "history cannot be negative and must leave room within tokens"
            )


def escape(text: Column) -> Column:
    """Break up the control strings in a text, reversibly."""
    return F.regexp_replace(text, _control_string_pattern(""), r"\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, _control_string_pattern(r"\\"), "")


def _control_string_pattern(
    wanted: str, strings: Sequence[str] = CONTROL_STRINGS
) -> str:
    return "|".join(
        rf"(?<=\Q{string[0]}\E){wanted}(?=\\*+\Q{string[1:]}\E)" for string in strings
    )


def format_windows(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    tokens: str = ESTIMATED_TOKENS,
    block_turns: int = 4096,
) -> DataFrame:
    """Turn rows of `conv_id`, `turn`, `role` and `text` into windows in which every turn is new exactly once.

    Returns per window `conv_id`, `first_turn` (the position of its first new turn, from 0), `text`,
    `n_repeated` (leading turns that are only context), `n_tokens`, `over_budget` and `loss_spans`:
    the ranges of code points, from 0 with the end excluded, that hold the texts of new assistant turns.
    The result is partitioned by `block`, one of the conversation's `n_blocks` ranges of `block_turns`
    turn numbers, so grouping by it costs no shuffle. The size of the blocks changes no window.

    `tokens` is an SQL expression over the input for what a turn costs; null or less counts as 1. A
    system turn is retained if it opens the conversation. No text is cut: a turn that does not fit
    beside the system turn gets a window that is `over_budget`. Null roles and texts are empty. Null
    turn numbers come last, ties go by role and text, and repeated rows are turns of their own. Rows
    without conv_id are one conversation. Other columns are ignored.
    """
    role, text = (
        F.expr(f"coalesce(CAST({name} AS STRING), '')") for name in ("role", "text")
    )
    number = f"coalesce(CAST(turn AS BIGINT), {2**63 - 1})"
    tasks = get_partition_count(turns.sparkSession)
    dealt = turns.select(
        # A struct is never null, so rows without conv_id join like any others and share the one shuffle.
        F.expr(f"struct(conv_id, {number} DIV {block_turns} AS number)").alias("block"),
        F.expr(number).alias("turn"),
        escape(role).alias("role"),
        escape(text).alias("text"),
        F.expr(f"greatest(CAST({tokens} AS BIGINT), 1)").alias("tokens"),
    ).repartition(tasks, "block")
    blocks = _compute_block_offsets(dealt)
    inner = _collect_cell_turns(
        _assign_turns_to_cells(dealt, blocks, budget).where("is_inner"), "block"
    )
    at_seams = _assign_turns_to_cells(
        dealt, blocks.where("n_blocks > 1"), budget
    ).where("NOT is_inner")
    mended = _collect_cell_turns(
        at_seams, "block.conv_id", "min(block) AS block"
    ).select(*inner.columns)
    return _render_windows(
        _build_windows(inner.union(mended.repartition(tasks, "block")), budget), budget
    )


def _compute_block_offsets(turns: DataFrame) -> DataFrame:
    """Give each block the turns and tokens before it, the tokens up to its end and its conversation's `system` turn."""
    totals = aggregate(
        turns,
        ["block"],
        "count(*) AS turns",
        "sum(tokens) AS tokens",
        "min(struct(turn, role, if(role = 'system', text, '') AS text, tokens)) AS opener",
    ).withColumn("opener", F.expr("if(opener.role = 'system', opener, NULL)"))
    in_order = (
        "PARTITION BY block.conv_id ORDER BY block.number ROWS UNBOUNDED PRECEDING"
    )
    return totals.selectExpr(
        "block",
        "count(*) OVER (PARTITION BY block.conv_id) AS n_blocks",
        f"count(*) OVER ({in_order}) AS block_no",
        f"sum(turns) OVER ({in_order}) - turns AS earlier_turns",
        f"sum(tokens) OVER ({in_order}) - tokens AS earlier_tokens",
        f"sum(tokens) OVER ({in_order}) AS reached_tokens",
        f"first(opener) OVER ({in_order}) AS system",
    )


def _assign_turns_to_cells(
    turns: DataFrame, blocks: DataFrame, budget: TokenBudget
) -> DataFrame:
    """Put each turn of `blocks` in its `home`, the `cell` in whose stride it begins, and as history in the next.

    The first cell has no history to repeat, so it is longer by that allowance. A cell `is_inner` if no
    other block can have a turn in it.
    """
    in_block = (
        "PARTITION BY block ORDER BY turn, role, text, tokens ROWS UNBOUNDED PRECEDING"
    )
    counted = turns.join(blocks, "block").selectExpr(
        "*",
        f"earlier_turns + row_number() OVER ({in_block}) - 1 AS position",
        f"earlier_tokens + sum(tokens) OVER ({in_block}) - tokens AS offset",
    )
    measured = counted.selectExpr(
        "*",
        "coalesce(system.tokens, 0) AS retained",
        f"{budget.tokens} - retained AS room",
        f"least({budget.history_tokens}, greatest(room DIV 2, 0)) AS allowance",
        "greatest(room - allowance, 1) AS stride",
        "offset - retained AS begin",
        "greatest(begin - allowance, 0) DIV stride AS home",
    )
    cells = "explode(if(begin >= (home + 1) * stride, array(home, home + 1), array(home))) AS cell"
    return measured.selectExpr("*", cells).selectExpr(
        *("block", "n_blocks", "system", "room", "home", "cell"),
        "begin < 0 AS is_system",
        "struct(position, role, text, tokens) AS turn",
        """(block_no = 1 OR retained + cell * stride > earlier_tokens)
        AND (block_no = n_blocks OR retained + (cell + 1) * stride + allowance <= reached_tokens) AS is_inner""",
    )


def _collect_cell_turns(placed: DataFrame, owner: str, *others: str) -> DataFrame:
    """Gather the turns that are at home in each cell of an `owner` as `fresh`, and those just before as `past`."""
    cells = aggregate(
        placed,
        [owner, "n_blocks", "cell", "room"],
        "any_value(system) AS system",
        "sort_array(collect_list(turn) FILTER (WHERE cell = home AND NOT is_system)) AS fresh",
        "sort_array(collect_list(turn) FILTER (WHERE cell <> home)) AS past",
        *others,
    )
    return cells.where("cell = 0 OR size(fresh) > 0")


def _sum_tokens_expr(turns: str) -> str:
    return f"aggregate({turns}, 0L, (total, one) -> total + one.tokens)"


def _build_windows(cells: DataFrame, budget: TokenBudget) -> DataFrame:
    """Give each window its `turns` in order, of which the first `n_repeated` are context."""
    but_last = "slice(fresh, 1, size(fresh) - 1)"
    whole = "array(struct(past, fresh))"
    parted = (
        f"array(struct(past, {but_last} AS fresh),"
        f" struct(concat(past, {but_last}) AS past, slice(fresh, -1, 1) AS fresh))"
    )
    spans = cells.selectExpr(
        "* EXCEPT (past, fresh)",
        f"inline(if(size(fresh) > 1 AND {_sum_tokens_expr('fresh')} > room, {parted}, {whole}))",
    )
    since = _sum_tokens_expr("slice(past, at + 1, size(past))")
    system_turn = (
        "array(struct(0L AS position, system.role, system.text, system.tokens))"
    )
    return spans.selectExpr(
        "*",
        f"least({budget.history_tokens}, room - {_sum_tokens_expr('fresh')}) AS spare",
        f"filter(past, (turn, at) -> size(past) - at <= {budget.history_turns} AND {since} <= spare) AS history",
        f"filter({system_turn}, turn -> system IS NOT NULL) AS opening",
        "coalesce(get(fresh, 0).position = size(opening), true) AS is_first",
    ).selectExpr(
        "block",
        "n_blocks",
        "if(is_first, 0, get(fresh, 0).position) AS first_turn",
        "if(is_first, 0, size(opening) + size(history)) AS n_repeated",
        "concat(opening, history, fresh) AS turns",
    )


def _render_windows(windows: DataFrame, budget: TokenBudget) -> DataFrame:
    def written(turn: Column) -> Column:
        return F.concat(
            F.lit(ROLE_OPEN),
            turn["role"],
            F.lit(ROLE_CLOSE),
            turn["text"],
            F.lit(TURN_END),
        )

    ends = "aggregate(pieces, array(0), (sums, piece) -> array_append(sums, element_at(sums, -1) + length(piece)))"
    spans = f"""transform(turns, (turn, at) -> if(
        at >= n_repeated AND turn.role = 'assistant',
        struct(ends[at + 1] - {len(TURN_END)} - length(turn.text) AS begin, ends[at + 1] - {len(TURN_END)} AS end),
        NULL))"""
    pieces = windows.withColumn("pieces", F.transform("turns", written)).withColumn(
        "ends", F.expr(ends)
    )
    return pieces.selectExpr(
        "block.conv_id",
        "first_turn",
        "array_join(pieces, '') AS text",
        "n_repeated",
        f"{_sum_tokens_expr('turns')} AS n_tokens",
        f"n_tokens > {budget.tokens} AS over_budget",
        f"array_compact({spans}) AS loss_spans",
        "block",
        "n_blocks",
    )


def parse_turns(text: Column) -> Column:
    """Read a window's text back into an array of `role` and `text`, unescaped."""

    def parsed(piece: Column) -> Column:
        role_end = F.instr(piece, ROLE_CLOSE)
        role = F.substring(piece, len(ROLE_OPEN) + 1, role_end - len(ROLE_OPEN) - 1)
        said = F.substr(piece, role_end + len(ROLE_CLOSE))
        return F.struct(unescape(role).alias("role"), unescape(said).alias("text"))

    return F.transform(F.array_remove(F.split(text, TURN_END), ""), parsed)


def extract_loss_targets(text: Column, loss_spans: Column) -> Column:
    """Return the texts under a window's loss mask, unescaped."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substring(text, span["begin"] + 1, span["end"] - span["begin"])
        ),
    )
