"""Detect faults in conversations and repair their structure at minimum edit cost.

Each row gets the first fault that applies: *blank* if its text is only ASCII whitespace,
*duplicate* if its role and text occurred earlier in the conversation, or *truncated* if its text
doesn't end in one of ``.!?``. Keeping a row costs 0, reassigning it to the user or assistant 2, and
deleting it 3. Blank and duplicate rows must be deleted. Inserting an empty turn costs 2, and
retaining a truncated row costs 1 extra. The *audit* string holds the initial of each edit in the
cheapest repair, with ties broken by ASCII order.

Conversations are reduced to signatures, which are deduplicated before solving and sorted by suffix
so that common suffixes share an automaton. A long conversation is split into parts, with costs
propagated backward and grammar states forward, so no task holds all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.columns import aggregate_by_key, add_columns
from courtledger.llm.arrays import split_batches
from courtledger.llm.frames import settle
from courtledger.llm.repair_automaton import (
    END_SYMBOL,
    PLAN_SCHEMA,
    NUM_STATES,
    RepairAutomaton,
)
from courtledger.operators.series import OrderedWindow
from courtledger.operators.skew import find_hot_keys, lookup_join

ROWS_PER_PART = 256
FAULT_TYPES = ("blank", "duplicate", "truncated")

_TURN_SERIES = OrderedWindow(
    key=("conv_id",), order=("has_turn", "turn", "role", "text")
)
# The conversation id is wrapped in a struct to make joins null-safe.
_PART_KEY = ["conversation", "part"]
_SUBPROBLEM_KEY = ["exit_costs", "signature"]
_ALL_STATES = f"sequence(0, {NUM_STATES - 1})"
_LAST_CHARACTER = r"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM text), 1)"


def _split_conversations(turns: DataFrame, rows_per_part: int) -> DataFrame:
    """Split each conversation's ``messages`` into fixed-size parts; only the first may be short."""
    normalized = turns.selectExpr(
        "conv_id",
        "turn IS NOT NULL AS has_turn",
        "CAST(turn AS BIGINT) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    numbered = _TURN_SERIES.numbered(
        normalized, find_hot_keys(normalized, "conv_id"), "place", "length"
    )
    last_part = f"(length - 1) div {rows_per_part:d}"
    part_index = f"{last_part} - (length - place) div {rows_per_part:d}"
    group_key = ["conv_id", f"{part_index} AS part", f"{last_part} + 1 AS parts"]
    aggregations = {
        "messages": "sort_array(collect_list(struct(place, turn, role, text)))"
    }
    return add_columns(
        aggregate_by_key(numbered, group_key, aggregations),
        {"conversation": "struct(conv_id)"},
    )


def _detect_faults(parts: DataFrame) -> DataFrame:
    """Compute each part's ``signature``, fault counts and ``illegal`` transitions starting in it."""
    messages = settle(
        parts.selectExpr(*_PART_KEY, "parts", "inline(messages)").selectExpr(
            *(*_PART_KEY, "parts", "place"),
            "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o') AS initial",
            f"{_LAST_CHARACTER} AS ending",
            "unhex(left(sha2(concat(length(role), ':', role, text), 256), 32)) AS content",
        )
    )
    dedup_key = ["conversation", "content"]
    messages = lookup_join(
        messages,
        aggregate_by_key(messages, dedup_key, {"first_place": "min(place)"}),
        dedup_key,
    )
    fault = """CASE WHEN ending = '' THEN 'blank' WHEN place > first_place THEN 'duplicate'
        WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END"""
    symbol = "IF(fault IS NULL, initial, IF(fault = 'truncated', upper(initial), 'x')) AS symbol"
    part_faults = aggregate_by_key(
        add_columns(messages, {"fault": fault}),
        [*_PART_KEY, "parts"],
        {name: f"count_if(fault = '{name}')" for name in FAULT_TYPES}
        | {"marks": f"sort_array(collect_list(struct(place, initial, {symbol})))"},
    )
    part_faults = settle(part_faults)
    next_initials = part_faults.filter("part > 0").selectExpr(
        "conversation", "part - 1 AS part", "marks[0].initial AS next_initial"
    )
    initials = "concat_ws('', marks.initial, next_initial)"
    return part_faults.join(next_initials, _PART_KEY, "left").selectExpr(
        *(*_PART_KEY, "parts", *FAULT_TYPES),
        f"length({initials}) - 1L - regexp_count({initials}, '[sa](?=u)|u(?=a)') AS illegal",
        f"concat_ws('', marks.symbol, IF(part = parts - 1, '{END_SYMBOL}', '')) AS signature",
    )


def _add_repair_plans(parts: DataFrame) -> DataFrame:
    """Add ``plans``, one per entry state, for each ``signature`` given its ``exit_costs``."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "signature"):
            exit_costs = (
                batch["exit_costs"].flatten().to_numpy().reshape(-1, NUM_STATES)
            )
            yield batch.append_column(
                "plans", RepairAutomaton.of(batch["signature"], exit_costs).plans()
            )

    subproblems = (
        parts.select(*_SUBPROBLEM_KEY)
        .distinct()
        .orderBy("exit_costs", F.reverse("signature"))
    )
    schema = f"exit_costs array<double>, signature string, plans array<{PLAN_SCHEMA}>"
    return lookup_join(
        parts, settle(subproblems.mapInArrow(solve, schema)), _SUBPROBLEM_KEY
    )


def _exclusive_scan(values: DataFrame, combine_expr: str, direction: int) -> DataFrame:
    """Compute an exclusive scan of ``value`` over each conversation's parts, as ``handed``.

    ``direction`` is 1 for forward and -1 for backward. ``combine_expr`` is SQL over ``value`` and
    ``further``, the partial result before it in scan order. The stride doubles with every join.
    """
    values, stride = settle(values), 1
    max_part = values.selectExpr("coalesce(max(part), 0)").first()[0]

    def shift_values(offset: int, alias: str) -> DataFrame:
        return values.selectExpr(
            "conversation", f"part + {offset} AS part", f"value AS {alias}"
        )

    while stride < max_part:
        joined = values.join(
            shift_values(direction * stride, "further"), _PART_KEY, "left"
        )
        values = settle(
            joined.selectExpr(
                *_PART_KEY, f"IF(further IS NULL, value, {combine_expr}) AS value"
            )
        )
        stride *= 2
    return shift_values(direction, "handed")


def _compute_exit_costs(parts: DataFrame) -> DataFrame:
    """Compute the cost-to-go after each non-final part, normalized to a minimum of zero.

    A part's state-to-state costs form a matrix, and matrices combine by the min-plus product. Only
    the differences between states matter, so normalizing lets parts share the automaton's sinks.
    """
    single_exit_costs = (
        f"transform({_ALL_STATES}, state -> IF(state = exit, 0D, double('Infinity')))"
    )
    per_exit = add_columns(
        add_columns(parts, {"exit": f"explode({_ALL_STATES})"}),
        {"exit_costs": single_exit_costs},
    )
    matrix_agg = {
        "value": "sort_array(collect_list(struct(exit, plans.cost AS costs))).costs"
    }
    min_plus = f"""transform(further, onward -> transform({_ALL_STATES}, state ->
        array_min(zip_with(value, onward, (costs, rest) -> costs[state] + rest))))"""
    matrices = _exclusive_scan(
        aggregate_by_key(_add_repair_plans(per_exit), _PART_KEY, matrix_agg),
        min_plus,
        -1,
    )
    min_costs = f"transform({_ALL_STATES}, state -> array_min(transform(handed, row -> row[state])))"
    return add_columns(matrices, {"costs": min_costs}).selectExpr(
        *_PART_KEY, "transform(costs, cost -> cost - array_min(costs)) AS later_costs"
    )


def _choose_plans(parts: DataFrame) -> DataFrame:
    """Add each part's ``plan`` from the minimum-cost repair of its conversation."""
    zero_costs = f"array_repeat(0D, {NUM_STATES})"
    if parts.filter("parts > 1").isEmpty():
        with_plans = _add_repair_plans(add_columns(parts, {"exit_costs": zero_costs}))
        return with_plans.selectExpr(*parts.columns, "plans[0] AS plan")
    with_costs = parts.join(
        _compute_exit_costs(parts.filter("parts > 1")), _PART_KEY, "left"
    )
    with_costs = settle(
        add_columns(with_costs, {"exit_costs": f"coalesce(later_costs, {zero_costs})"})
    )
    with_plans = _add_repair_plans(with_costs)
    exit_states = with_plans.filter("parts > 1").selectExpr(
        *_PART_KEY, "plans.exit AS value"
    )
    entry_states = _exclusive_scan(
        exit_states, "transform(further, state -> value[state])", 1
    )
    with_entry_states = with_plans.join(entry_states, _PART_KEY, "left")
    return with_entry_states.selectExpr(
        *parts.columns, "plans[coalesce(handed[0], 0)] AS plan"
    )


class ConversationRepair:
    """Fault detection and optimal repair for rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Rows are ordered by turn (nulls first), role and text, so a repeated row follows its original as
    a duplicate. Roles are classified by their first letter. A null role or text is treated as
    empty, and texts are compared in full. Rows with a null ``conv_id`` form one conversation. Extra
    columns are ignored, and empty input produces empty output. ``rows_per_part`` affects only
    performance, not the repair.
    """

    def __init__(self, turns: DataFrame, rows_per_part: int = ROWS_PER_PART) -> None:
        if rows_per_part < 1:
            raise ValueError("A part needs at least one row")
        self._parts = settle(_split_conversations(turns, rows_per_part))
        self._plans = settle(_choose_plans(settle(_detect_faults(self._parts))))

    def report(self) -> DataFrame:
        """Return each conversation's ``gaps``, fault counts, ``illegal`` count and repair ``cost``.

        There is one count for each of ``FAULT_TYPES``. ``gaps`` counts the missing turn numbers
        between the lowest and the highest, and is null if that overflows a long. ``illegal`` counts
        role transitions other than system-user, user-assistant and assistant-user.
        """
        turns = self._parts.selectExpr("conversation", "explode(messages.turn) AS turn")
        gap_count = (
            "CAST(max(turn) AS DECIMAL(21)) - min(turn) + 1 - count(DISTINCT turn)"
        )
        gaps = aggregate_by_key(
            turns, ["conversation"], {"gaps": f"try_cast(nvl({gap_count}, 0) AS LONG)"}
        )
        sums = {name: f"sum({name})" for name in (*FAULT_TYPES, "illegal")}
        sums["cost"] = "sum(CAST(plan.cost AS BIGINT))"
        totals = gaps.join(
            aggregate_by_key(self._plans, ["conversation"], sums), "conversation"
        )
        return totals.select("conversation.conv_id", "gaps", *sums)

    def parts(self) -> DataFrame:
        """Return each ``part`` with the part count ``parts``, ``audit`` and repaired ``messages``.

        Each message has a ``role``, a ``text``, the ``edit`` applied and its ``source_turn``.
        """
        source_message = "get(messages, plan.sources[step])"
        repaired_role = "IF(substr(plan.roles, step + 1, 1) = 'u', 'user', 'assistant')"
        edited_messages = f"""transform(split(plan.audit, ''), (edit, step) -> struct(
            IF(edit = 'K', {source_message}.role, {repaired_role}) AS role,
            IF(edit = 'I', '', {source_message}.text) AS text,
            edit AS edit,
            IF(edit = 'I', NULL, {source_message}.turn) AS source_turn))"""
        return self._parts.join(
            self._plans.select(*_PART_KEY, "plan"), _PART_KEY
        ).selectExpr(
            *("conv_id", "part", "parts", "plan.audit"),
            f"filter({edited_messages}, message -> message.edit != 'D') AS messages",
        )

    def turns(self) -> DataFrame:
        """Return one row per repaired message, with ``turn`` renumbered from 0."""
        sizes = self._plans.selectExpr(
            *_PART_KEY, "length(replace(plan.audit, 'D')) + 0L AS value"
        )
        offsets = _exclusive_scan(sizes.filter("parts > 1"), "value + further", 1)
        parts = add_columns(self.parts(), {"conversation": "struct(conv_id)"})
        parts = parts.join(offsets, _PART_KEY, "left")
        messages = parts.selectExpr(
            "conv_id", "handed", "posexplode(messages) AS (step, message)"
        )
        return messages.selectExpr(
            "conv_id", "coalesce(handed, 0) + step AS turn", "message.*"
        )
