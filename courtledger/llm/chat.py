"""Rebuild conversations from event logs and render them as training text with a loss mask.

An event has a ``conv_id``, the ``turn`` it applies to, a sequence number ``seq``, a ``role``,
a ``text`` and a ``kind``:

- ``message`` starts a message with the given role and text.
- ``delta`` appends streamed text to the turn's latest message.
- ``edit`` and ``regenerate`` replace its text; later deltas append to the new text.
- ``delete`` removes it, unless an edit or a regeneration follows.

Logs are partitioned by conversation and by ``part``, a range of turns, so that a very long
conversation is distributed across the cluster. Replay and rendering share that single shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.columns import aggregate_by_key, add_columns

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")

_PART_KEY = ["conv_id", "part"]
_EVENT_WINDOW = "PARTITION BY conv_id, part, turn ORDER BY seq, kind, role, text"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit each role's text.

    A role missing from ``marks`` is rendered as ``other[0] + role + other[1] + text + other[2]``.
    ``reserved`` strings are special tokens of the tokenizer, and are only escaped.
    """

    marks: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_DELIMITERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[END]")
    reserved: tuple[str, ...] = ("<s>", "<unk>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        controls = self.controls
        first_chars = {control[:1] for control in controls}
        tail_chars = {char for control in controls for char in control[1:]}
        has_prefix_conflict = any(
            a != b and a.startswith(b) for a in controls for b in controls
        )
        if (
            min(map(len, controls)) < 2
            or first_chars & tail_chars
            or "\\" in first_chars | tail_chars
            or has_prefix_conflict
        ):
            raise ValueError(
                "Control strings must not overlap, be one character or hold a \\"
            )
        if len(
            {self.other[0], *(delimiters[0] for delimiters in self.marks.values())}
        ) <= len(self.marks):
            raise ValueError("Each role needs an opening string of its own")

    @property
    def controls(self) -> list[str]:
        """All delimiters and reserved strings, which must be escaped in message text."""
        delimiters = (delimiter for pair in self.marks.values() for delimiter in pair)
        return sorted({*delimiters, *self.other, *self.reserved})

    def _after_first_character(self, pattern: str) -> str:
        """Build a regex for a control string's first character plus ``pattern``, at any escape depth."""
        alternatives = "|".join(
            rf"(?<={re.escape(control[0])}){pattern}(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )
        return f"([{re.escape(''.join(sorted({c[0] for c in self.controls})))}])(?:{alternatives})"

    def escape(self, text: Column) -> Column:
        r"""Escape control strings only: ``</s>`` becomes ``<\/s>``, which becomes ``<\\/s>``, etc."""
        return F.regexp_replace(text, self._after_first_character(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo one application of ``escape``."""
        return F.regexp_replace(text, self._after_first_character(r"\\"), "$1")

    def around(self, role: Column) -> tuple[Column, Column]:
        """Return the opening and closing delimiters for a role."""
        opening = F.concat(
            F.lit(self.other[0]), self.escape(role), F.lit(self.other[1])
        )
        closing = F.lit(self.other[2])
        for name, delimiters in self.marks.items():
            opening = F.when(role == name, delimiters[0]).otherwise(opening)
            closing = F.when(role == name, delimiters[1]).otherwise(closing)
        return opening, closing

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into an array of messages with ``role`` and ``text``."""
        role_start, role_end, message_end = map(re.escape, self.other)
        openings = [
            f"{role_start}.*?{role_end}",
            *(re.escape(pair[0]) for pair in self.marks.values()),
        ]
        closings = [message_end, *(re.escape(pair[1]) for pair in self.marks.values())]
        pattern = F.lit(f"(?s)({'|'.join(openings)})(.*?)(?:{'|'.join(closings)})")

        def parse_message(opening: Column, text: Column) -> Column:
            role = self.unescape(
                F.regexp_extract(opening, f"(?s){role_start}(.*){role_end}", 1)
            )
            for name, delimiters in self.marks.items():
                role = F.when(opening == delimiters[0], name).otherwise(role)
            return F.struct(role.alias("role"), self.unescape(text).alias("text"))

        return F.zip_with(
            *(F.regexp_extract_all(rendered, pattern, group) for group in (1, 2)),
            parse_message,
        )


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert transcript rows (``conv_id``, ``turn``, ``role``, ``text``) to ``message`` events."""
    return turns.selectExpr(
        "conv_id", "turn", "NULL AS seq", "'message' AS kind", "role", "text"
    )


def replay_events(events: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Replay a log into ``conv_id``, ``part``, ``turn``, ``message_no``, ``role`` and ``text``.

    A turn's events are deduplicated on ``seq``, keeping the first by kind, role and text, so
    redelivery is harmless. Events with a null ``seq`` are all applied first, in that same order.
    Events of an unknown or null kind are ignored, as are extra columns. A change to a turn with no
    message yet creates one. Null text becomes an empty string, as does a role that no event sets.
    Null conversation ids are grouped together, as are null turns.
    """
    valid_events = events.filter(F.col("kind").isin(*EVENT_KINDS)).selectExpr(
        "conv_id",
        f"CAST(turn AS BIGINT) div {turns_per_part:d} AS part",
        "CAST(turn AS BIGINT) AS turn",
        "CAST(seq AS BIGINT) AS seq",
        "kind",
        "CAST(role AS STRING) AS role",
        "coalesce(text, '') AS text",
    )
    with_prev_seq = add_columns(
        valid_events.repartition(*_PART_KEY),
        {"previous": f"lag(seq) OVER ({_EVENT_WINDOW})"},
    )
    numbered = add_columns(
        with_prev_seq.filter("(seq = previous) IS NOT TRUE"),
        {
            "message_no": f"count_if(kind = 'message') OVER ({_EVENT_WINDOW} {_CUMULATIVE_FRAME})",
            "revision": f"count_if(kind != 'delta') OVER ({_EVENT_WINDOW} {_CUMULATIVE_FRAME})",
            "step": f"row_number() OVER ({_EVENT_WINDOW})",
        },
    )
    message_key = [*_PART_KEY, "turn", "message_no"]
    revisions = aggregate_by_key(
        numbered,
        [*message_key, "revision"],
        {
            "speaker": "min(IF(role IS NULL, NULL, struct(step, role)))",
            "text": "array_join(sort_array(collect_list(struct(step, text))).text, '')",
            "deleted": "bool_or(kind = 'delete')",
        },
    )
    message_aggs = {
        "role": "coalesce(min(speaker).role, '')",
        "text": "max_by(text, revision)",
        "deleted": "max_by(deleted, revision)",
    }
    return (
        aggregate_by_key(revisions, message_key, message_aggs)
        .filter("NOT deleted")
        .drop("deleted")
    )


def render_messages(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render one row per conversation and part, with ``n_turns``, ``text`` and ``loss_spans``.

    Messages and parts are ordered by turn, with null turns last. The spans cover the trained role's
    text as zero-based code point offsets, from ``start`` (inclusive) to ``end`` (exclusive).
    """
    opening, closing = template.around(F.col("role"))
    rendered = messages.select(
        *_PART_KEY,
        F.struct("turn", "message_no").alias("place"),
        (F.col("role") == template.trained_role).alias("trained"),
        F.concat(opening, template.escape(F.col("text")), closing).alias("piece"),
        F.length(opening).alias("opening"),
        F.length(closing).alias("closing"),
    )
    end_offset = f"sum(length(piece)) OVER (PARTITION BY conv_id, part ORDER BY place {_CUMULATIVE_FRAME})"
    span = "named_struct('start', reached - length(piece) + opening, 'end', reached - closing)"
    return aggregate_by_key(
        add_columns(rendered, {"reached": end_offset}),
        _PART_KEY,
        {
            "n_turns": "count(1)",
            "text": "array_join(sort_array(collect_list(struct(reached, piece))).piece, '')",
            "loss_spans": f"sort_array(collect_list(IF(trained, {span}, NULL)))",
        },
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the output of ``replay_events``, omitting conversations with no remaining messages.

    Text is never truncated, and an empty log produces no rows.
    """
    return render_messages(replay_events(events, turns_per_part), template)
