"""Tests for chat event replay and formatting. All chat turns are synthetic."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from courtledger.llm.chat import (
    ChatTemplate,
    turns_to_events,
    replay_events,
    format_conversations,
)
from courtledger.llm.digests import parse_formatted_conversations
from courtledger.session import settings
from tests.support import frame, explain_plan, values

FIELDS = ("conv_id", "turn", "seq", "kind", "role", "text")
SCHEMA = "conv_id long, turn long, seq long, kind string, role string, text string"


def make_events_df(spark, events):
    df = frame(
        spark, SCHEMA, [dict(zip(FIELDS, event, strict=True)) for event in events]
    )
    return df.withColumns(
        dict.fromkeys(["part", "revision", "step", "piece"], F.lit("extra"))
    )


def test_replay_applies_deltas_edits_regenerations_and_deletions_in_order(spark):
    events = [
        (1, 0, 1, "message", "user", "Helo"),
        (1, 1, 2, "message", "assistant", None),
        (1, 1, 3, "delta", None, "Wh"),
        (1, 1, 4, "delta", None, "at?"),
        (1, 0, 5, "edit", None, "Hello"),
        (1, 1, 6, "regenerate", None, "H"),
        *[(1, 1, 7, "delta", None, "i")] * 2,
        (1, 1, 7, "delta", None, "loses the tie"),
        (1, 1, 10, "delta", None, "!"),
        (1, 1, 11, "typing", None, "ignored"),
        (1, 1, 12, None, None, "ignored"),
        (1, 2, 13, "message", "user", "oops"),
        (1, 2, 14, "delete", None, None),
        (1, 2, 15, "delta", None, "late"),
        (2, 0, 1, "delta", None, "orphan"),
        (2, 1, 2, "message", "user", "a"),
        (2, 1, 3, "delete", None, None),
        (2, 1, 4, "edit", "moderator", "restored"),
        (None, None, None, "message", None, None),
    ]
    Random(1).shuffle(events)
    assert values(
        replay_events(make_events_df(spark, events)), "conv_id", "turn", "role", "text"
    ) == [
        (None, None, "", ""),
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "Hi!"),
        (2, 0, "", "orphan"),
        (2, 1, "user", "restored"),
    ]


def test_transcripts_keep_duplicate_rows_and_sort_null_turns_last(spark):
    turns = [
        (7, None, None, None, "tool", "z"),
        *[(7, 1, None, None, "assistant", "é</s>")] * 2,
        (7, 0, None, None, "user", "a < b[0]"),
        (7, 0, None, None, "system", None),
    ]
    parts_df = format_conversations(
        turns_to_events(make_events_df(spark, turns))
    ).orderBy(F.asc_nulls_last("part"))
    first, last = parts_df.collect()
    assert first.text == r"[SYS][/SYS][INST]a < b[0][/INST]" + r"[REPLY]é<\/s></s>" * 2
    assert [first.text[start:end] for start, end in first.loss_spans] == [r"é<\/s>"] * 2
    assert (last.text, last.loss_spans) == ("[ROLE]tool[/ROLE]z[END]", [])


def test_adversarial_texts_and_roles_round_trip(spark):
    rng, template = Random(2), ChatTemplate()
    fragments = [
        *template.controls,
        *"<[\\\\/\n$😀",
        "/s>",
        "INST]",
        "<\\/s>",
        "[/",
        "ROLE]",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    turns = [
        (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
        for _ in range(600)
    ]
    turns.append(("assistant", "<" + "\\" * 50_000 + "/s>" + "long [" * 200_000))
    events_df = make_events_df(
        spark, [(1, i, i, "message", *turn) for i, turn in enumerate(turns)]
    )
    row = (
        format_conversations(events_df)
        .withColumn("read", template.parse(F.col("text")))
        .first()
    )
    assert list(map(tuple, row.read)) == turns
    assert (
        row.text.count("</s>")
        == len(row.loss_spans)
        == sum(r == "assistant" for r, _ in turns)
    )
    for start, end in row.loss_spans:
        assert (
            row.text[:start].endswith("[REPLY]")
            and row.text.index("</s>", start) == end
        )


def test_long_conversation_is_split_across_partitions_in_one_shuffle(spark):
    events_df = make_events_df(
        spark, [(1, i, i, "message", "user", str(i)) for i in range(-50, 350)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        parts_df = format_conversations(events_df, turns_per_part=10)
        assert explain_plan(parts_df).count("Exchange") == 1
        rows = values(parts_df.select("part", "text", F.spark_partition_id()))
    assert (
        "".join(text for _, text, _ in rows)
        == format_conversations(events_df).first().text
    )
    assert len({partition_id for *_, partition_id in rows}) > 4


def test_handles_empty_input_and_rejects_ambiguous_templates(spark):
    assert format_conversations(make_events_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(marks={"system": ("<<SYS>>", "<</SYS>>")})
    with pytest.raises(ValueError, match="own"):
        ChatTemplate(marks=dict.fromkeys(["user", "system"], ("[A]", "[B]")))


def reference_replay_events(events) -> dict[int, list[tuple[str, str]]]:
    """Replay events sequentially and return the (role, text) pairs of each conversation."""
    turns = defaultdict(list)
    conversations = defaultdict(list)
    for conv_id, turn, _, kind, role, text in sorted(
        set(events), key=lambda event: event[:3]
    ):
        messages = turns[conv_id, turn]
        if kind == "message" or kind != "typing" and not messages:
            messages.append({"role": None, "text": "", "deleted": False})
        if kind != "typing":
            latest = messages[-1]
            latest["role"] = latest["role"] or role
            if kind == "delta":
                latest["text"] += text or ""
            else:
                latest.update(text=text or "", deleted=kind == "delete")
    for (conv_id, _), messages in turns.items():
        for message in messages:
            if not message["deleted"]:
                conversations[conv_id].append((message["role"] or "", message["text"]))
    return conversations


@pytest.mark.parametrize("count", [0, 1500])
def test_random_event_logs_match_reference_replay_after_round_trip(spark, count):
    rng = Random(5)
    kinds = ["message", *["delta"] * 4, "edit", "regenerate", "delete", "typing"]
    roles = ["user", "assistant", "assistant", "system", "tool", None]
    texts = [
        None,
        "",
        "Hi.",
        " more",
        "</s>",
        "[IN",
        "ST]",
        "\\",
        "\n😀",
        "long " * 2000,
    ]
    events = [
        (
            rng.randrange(40),
            rng.randrange(7),
            seq,
            *map(rng.choice, (kinds, roles, texts)),
        )
        for seq in range(count)
    ]
    events += events[::9]
    rng.shuffle(events)

    expected = []
    for conv_id, turns in reference_replay_events(events).items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    result_df = parse_formatted_conversations(
        format_conversations(make_events_df(spark, events), turns_per_part=3)
    )
    assert values(result_df.drop("formatted_chars")) == expected
