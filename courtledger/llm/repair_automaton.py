"""Minimum-cost repair of conversation role sequences, using a suffix-sharing DAWG.

A signature has one symbol per row: ``s``, ``u``, ``a`` or ``o`` for a system, user, assistant or
other turn, uppercase if the text is truncated, and ``x`` for a row that must be deleted. ``$`` ends
a conversation. A valid sequence is empty, or user/assistant pairs after an optional system turn.

Signatures are merged right to left, so equal suffixes share a node. The cost-to-go and the first
edit of the optimal edit script (the audit) are computed once per node and grammar state. The rest
of the script is read from the node and state that the edit transitions to.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from courtledger.llm.arrays import as_lists, counts_to_offsets, pack, unpack

END_SYMBOL = "$"
NUM_STATES = 4
PLAN_SCHEMA = (
    "struct<cost: double, audit: string, roles: string, sources: array<int>, exit: int>"
)

_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(NUM_STATES)
# Indexed by state: the role expected next (user or assistant) and the resulting state.
_EXPECTED_ROLE = "uuau"
_NEXT_STATE = np.array([_AFTER_USER, _AFTER_USER, _AFTER_ASSISTANT, _AFTER_USER])

_SYMBOLS = f"suaoSUAOx{END_SYMBOL}"
# In ASCII order, so that cost ties resolve to the lexicographically smallest edit script.
_EDIT_CODES = "DIKR"
_DELETE, _INSERT, _KEEP, _REROLE = range(len(_EDIT_CODES))
_DELETE_COST = 3
_INSERT_COST = 2
_REROLE_COST = 2
_TRUNCATED_COST = 1


def _build_edit_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the cost and transition tables for consuming a row, indexed by symbol, state, edit."""
    costs = np.full((128, NUM_STATES, len(_EDIT_CODES)), np.inf)
    targets = np.tile(np.arange(NUM_STATES)[:, None], (128, 1, len(_EDIT_CODES)))
    targets[..., _INSERT] = targets[..., _REROLE] = _NEXT_STATE
    costs[ord(END_SYMBOL), [_START, _AFTER_ASSISTANT], _KEEP] = 0
    for symbol in _SYMBOLS.removesuffix(END_SYMBOL):
        cost = costs[ord(symbol)]
        target = targets[ord(symbol)]
        cost[:, _DELETE] = _DELETE_COST
        if symbol != "x":
            penalty = _TRUNCATED_COST * symbol.isupper()
            cost[:, _REROLE] = _REROLE_COST + penalty
            is_expected = [role == symbol.lower() for role in _EXPECTED_ROLE]
            cost[is_expected, _KEEP], target[is_expected, _KEEP] = (
                penalty,
                _NEXT_STATE[is_expected],
            )
            if symbol.lower() == "s":
                cost[_START, _KEEP], target[_START, _KEEP] = penalty, _AFTER_SYSTEM
    return costs, targets


_COSTS, _TARGETS = _build_edit_tables()


def _solve_best_edits(
    symbols: np.ndarray, next_costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each node's cost-to-go and best first edit per state from its successor's costs."""
    edit_costs = (
        _COSTS[symbols]
        + next_costs[np.arange(len(next_costs))[:, None, None], _TARGETS[symbols]]
    )
    # Insertions don't advance the node. Two passes suffice, as a third insertion would cycle.
    for _ in range(2):
        edit_costs[..., _INSERT] = _INSERT_COST + edit_costs.min(axis=2)[:, _NEXT_STATE]
    return edit_costs.min(axis=2), edit_costs.argmin(axis=2).astype(np.uint8)


@dataclass(frozen=True)
class RepairAutomaton:
    """DAWG of (symbol, successor) nodes. Sinks come first, with symbol 0 and the exit costs."""

    starts: np.ndarray
    symbols: np.ndarray
    successors: np.ndarray
    costs: np.ndarray
    edits: np.ndarray

    @classmethod
    def of(cls, signatures: pa.Array, exit_costs: np.ndarray) -> RepairAutomaton:
        """Build and solve the automaton from signatures and their per-state exit costs."""
        chars, lengths = unpack(signatures)
        ends = counts_to_offsets(lengths)[1:]
        costs, nodes = np.unique(exit_costs, axis=0, return_inverse=True)
        sinks = np.arange(len(costs))
        levels = [(0 * sinks, sinks, costs, np.zeros(costs.shape, np.uint8))]
        level_offset = 0
        for depth in range(lengths.max()):
            active = np.flatnonzero(lengths > depth)
            edges = nodes[active] * 128 + chars[ends[active] - 1 - depth]
            unique_edges, inverse = np.unique(edges, return_inverse=True)
            successors, symbols = np.divmod(unique_edges, 128)
            next_costs = costs[successors - level_offset]
            level_offset = level_offset + len(costs)
            costs, edits = _solve_best_edits(symbols, next_costs)
            nodes[active] = level_offset + inverse
            levels.append((symbols, successors, costs, edits))
        return cls(nodes, *map(np.concatenate, zip(*levels)))

    def plans(self) -> pa.ListArray:
        """Return one ``PLAN_SCHEMA`` struct per entry state for each signature.

        A plan holds its cost (excluding the exit cost), edit script and exit state, and for each
        edit the initial of the role it would assign and the index of the row it applies to.
        """
        nodes = np.repeat(self.starts, NUM_STATES)
        states = np.tile(np.arange(NUM_STATES), len(self.starts))
        total_costs = self.costs[nodes, states]
        positions = np.zeros(len(nodes), np.int32)
        steps = []
        while (symbols := self.symbols[nodes]).any():
            edits = self.edits[nodes, states]
            emit_mask = (symbols > 0) & (
                (symbols != ord(END_SYMBOL)) | (edits == _INSERT)
            )
            steps.append((emit_mask, edits, states.astype(np.uint8), positions))
            states = _TARGETS[symbols, states, edits]
            nodes = np.where(edits == _INSERT, nodes, self.successors[nodes])
            positions = positions + (edits != _INSERT)

        emit_mask, edits, prev_states, sources = (
            np.column_stack(column) for column in zip(*steps)
        )
        counts = emit_mask.sum(axis=1)

        def to_strings(alphabet: str, codes: np.ndarray) -> pa.Array:
            chars = np.frombuffer(alphabet.encode(), np.uint8)[codes[emit_mask]]
            return pack(chars, counts).view(pa.string())

        fields = {
            "cost": total_costs
            - np.where(np.isfinite(total_costs), self.costs[nodes, states], 0),
            "audit": to_strings(_EDIT_CODES, edits),
            "roles": to_strings(_EXPECTED_ROLE, prev_states),
            "sources": as_lists(sources[emit_mask], counts),
            "exit": states.astype(np.int32),
        }
        plans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return as_lists(plans, np.full(len(self.starts), NUM_STATES))
