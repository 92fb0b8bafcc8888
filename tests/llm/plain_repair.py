"""Reference implementation of conversation repair using an exhaustive search over edits."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import cache
from hashlib import sha256
from itertools import pairwise

SOUND = re.compile("(s?(ua)+)?")
BEGUN = re.compile("s?(ua)*u?")


def find_violations(messages) -> list[str | None]:
    violations = []
    for index, (role, text) in enumerate(messages):
        stripped = text.strip(" \t\n\x0b\x0c\r")
        if not stripped:
            violations.append("blank")
        elif (role, text) in messages[:index]:
            violations.append("duplicate")
        else:
            violations.append(None if stripped[-1] in ".!?" else "truncated")
    return violations


def find_best_repair(messages) -> tuple[int, str, tuple]:
    """Return the cost, audit string and repaired messages of the minimum-cost repair."""
    violations = find_violations(messages)
    infeasible = (10**9, "", ())

    @cache
    def search(
        index: int, role_prefix: str, consecutive_inserts: int
    ) -> tuple[int, str, tuple]:
        if not BEGUN.fullmatch(role_prefix) or consecutive_inserts > 3:
            return infeasible
        role_prefix = role_prefix.replace("uaua", "ua")
        transitions = []
        for new_role in ("user", "assistant"):
            transitions.append((2, "I", ((new_role, ""),), index))
        if index < len(messages):
            role, text = messages[index]
            transitions.append((3, "D", (), index + 1))
            if violations[index] in (None, "truncated"):
                penalty = int(violations[index] == "truncated")
                transitions.append((penalty, "K", ((role, text),), index + 1))
                for new_role in ("user", "assistant"):
                    transitions.append(
                        (2 + penalty, "R", ((new_role, text),), index + 1)
                    )
        is_complete = index == len(messages) and SOUND.fullmatch(role_prefix)
        candidates = [(0, "", ()) if is_complete else infeasible]
        for cost, edit, emitted, next_index in transitions:
            next_prefix = role_prefix + "".join(role[:1] or "?" for role, _ in emitted)
            suffix = search(
                next_index, next_prefix, consecutive_inserts + 1 if edit == "I" else 0
            )
            candidates.append((cost + suffix[0], edit + suffix[1], emitted + suffix[2]))
        return min(candidates)

    return search(0, "", 0)


def group_conversations(rows) -> dict[int | None, list[tuple]]:
    by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        by_id[conv_id].append((turn is not None, turn, role or "", text or ""))
    return {
        conv_id: [row[1:] for row in sorted(conv_rows)]
        for conv_id, conv_rows in by_id.items()
    }


def summary(conv_id: int | None, rows) -> tuple:
    turns = {row[0] for row in rows} - {None}
    messages = [row[1:] for row in rows]
    violations, (cost, audit, repaired) = find_violations(messages), find_best_repair(
        messages
    )
    return (
        conv_id,
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(violations.count, ("blank", "duplicate", "truncated")),
        sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        ),
        cost,
        audit,
        sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
