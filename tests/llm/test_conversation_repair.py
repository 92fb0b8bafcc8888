"""Tests for conversation repair. All conversations are synthetic."""

from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtledger.llm.conversation_repair import ConversationRepair
from courtledger.llm.digests import summarize_repair
from courtledger.llm.repair_automaton import END_SYMBOL, NUM_STATES, RepairAutomaton
from courtledger.operators.skew import ROWS_PER_TASK_CONF
from courtledger.session import settings
from tests.llm.corpus import sort_rows
from tests.llm.plain_repair import find_best_repair, group_conversations, summary
from tests.support import frame, values

ROLES = [*["user", "assistant"] * 4, "system", "system", "tool", "", None]
ENDINGS = [".", ".", "!", "? \n", "", ". ", "😀"]


def turns(spark, rows):
    columns = ("conv_id", "turn", "role", "text")
    records = [dict(zip(columns, row)) for row in rows]
    conflicting_cols = dict.fromkeys(
        ["part", "place", "length", "messages", "plan", "a.b"], F.lit("extra")
    )
    schema = "conv_id long, turn long, role string, text string"
    return frame(spark, schema, records).withColumns(conflicting_cols)


def random_rows(rng: Random, conv_id: int | None, count: int) -> list[tuple]:
    rows = []
    for _ in range(count):
        text = f"said {rng.randrange(2 * count)}{rng.choice(ENDINGS)}"
        text = rng.choice([*[text] * 12, None, "", " \t\x0b\x0c\r\n"])
        turn = rng.choice([None, *range(-1, count + 2)])
        rows += [(conv_id, turn, rng.choice(ROLES), text)] * rng.choice([*[1] * 9, 2])
    return rows


def build_automaton(signatures: list[str]) -> RepairAutomaton:
    terminated = pa.array([signature + END_SYMBOL for signature in signatures])
    return RepairAutomaton.of(terminated, np.zeros((len(terminated), NUM_STATES)))


def test_short_signatures_get_lexicographically_smallest_min_cost_audit():
    def make_message(index: int, symbol: str) -> tuple[str, str]:
        return symbol.lower(), (
            "" if symbol == "x" else f"{index}{'.' * symbol.islower()}"
        )

    signatures = [
        "".join(chars)
        for size in range(5)
        for chars in product("suaoSUAx", repeat=size)
    ]
    for signature, plans in zip(
        signatures, build_automaton(signatures).plans().to_pylist()
    ):
        cost, audit, _ = find_best_repair(
            [make_message(*row) for row in enumerate(signature)]
        )
        assert (plans[0]["cost"], plans[0]["audit"]) == (cost, audit), signature


def test_identical_suffixes_share_one_node():
    signatures = ["suaua", "uaua", "xaua", "ua", "uA", "suaua"]
    suffixes = {
        f"{text}{END_SYMBOL}"[start:]
        for text in signatures
        for start in range(len(text) + 2)
    }
    assert len(build_automaton(signatures).symbols) == len(suffixes)


@pytest.mark.parametrize(("part_rows", "rows_per_task"), [(256, 1000), (3, 50)])
def test_repairs_match_reference_search(spark, part_rows, rows_per_task):
    rng = Random(part_rows)
    rows = [
        row
        for conv_id in range(60)
        for row in random_rows(rng, conv_id, rng.randint(1, 9))
    ]
    rows += random_rows(rng, None, 130)
    rows += [
        (70, turn, "user", "" if turn < 7 else "x" * 1_000_000) for turn in range(9)
    ]
    rows += [(71, turn, None, None) for turn in (None, None, None, None)]
    rng.shuffle(rows)
    expected = group_conversations(rows) | {99: []}
    with settings(spark, {ROWS_PER_TASK_CONF: rows_per_task}):
        repair = ConversationRepair(turns(spark, rows), part_rows)
    conversations_df = turns(spark, [*rows, (99,)])
    assert values(summarize_repair(repair, conversations_df)) == sort_rows(
        map(summary, *zip(*expected.items()))
    )
    assert values(repair.turns(), "conv_id", "turn", "role", "text") == sort_rows(
        (conv_id, turn, *message)
        for conv_id, conv_rows in expected.items()
        for turn, message in enumerate(
            find_best_repair([row[1:] for row in conv_rows])[2]
        )
    )


def test_repaired_turns_record_edit_and_source_turn(spark):
    messages = [
        ("system", "Be brief."),
        *(("user", text) for text in ("Hi!", "Hello.", "And", "")),
    ]
    repair = ConversationRepair(
        turns(spark, [(1, 2 * n, *row) for n, row in enumerate(messages)])
    )
    assert values(repair.report()) == [(1, 4, 1, 0, 1, 3, 8)]
    assert values(repair.turns(), "turn", "role", "edit", "source_turn") == [
        (0, "system", "K", 0),
        (1, "user", "K", 2),
        (2, "assistant", "I", None),
        (3, "user", "K", 4),
        (4, "assistant", "R", 6),
    ]


def test_handles_empty_input(spark):
    empty_df = turns(spark, [])
    assert summarize_repair(ConversationRepair(empty_df), empty_df).collect() == []
