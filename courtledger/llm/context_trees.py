"""Byte-level prediction by partial matching (PPM) with a static model.

The tree has a node for every context of up to ``order`` bytes seen in training, and an edge for
every byte that followed it. A byte is encoded in the longest context in which it was observed. Each
longer context encodes an escape, estimated by method C (Moffat, 1990): distinct bytes / (bytes +
distinct bytes). The bytes observed there are then excluded from the shorter context. An escape from
the root falls back to a uniform distribution over all 256 bytes.

An n-gram (a context plus its next byte) is packed into an integer: a 1 bit followed by those bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from courtledger.functions.columns import aggregate_by_key, add_columns
from courtledger.llm.arrays import counts_to_offsets, run_starts, unpack
from courtledger.llm.frames import settle
from courtledger.operators.skew import lookup_join

MAX_ORDER = 6

# This byte never occurs in UTF-8. It pads the initial context and is encoded as end-of-text.
_BOUNDARY = b"\xff"
_LOG_UNIFORM = math.log10(1 / 256)
_MAX_BUFFERED_ENTRIES = 1 << 21


def validate_order(order: int) -> None:
    """Raise ``ValueError`` if ``order`` is negative or too large for an n-gram to fit in 64 bits."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram for each byte and end-of-text marker, and the n-gram count per text."""
    parts = (_BOUNDARY * order, texts.cast(pa.binary()), _BOUNDARY)
    data, sizes = unpack(pc.binary_join_element_wise(*parts, b""))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    ngrams = np.ndarray(len(data), ">u8", padded, strides=1) >> np.uint64(
        8 * (7 - order)
    )
    within_text = np.ones(len(data), bool)
    within_text[(counts_to_offsets(sizes)[1:, None] - 1 - np.arange(order)).ravel()] = (
        False
    )
    return ngrams[within_text].view(np.int64) | 1 << 8 * (order + 1), sizes - order


def count_keys(batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts (``key``, ``count``) of a task's keys, using bounded memory."""

    def merge_counts(
        partial_counts: list[tuple[np.ndarray, np.ndarray]],
    ) -> pa.RecordBatch:
        keys, counts = map(np.concatenate, zip(*partial_counts))
        sort_indices = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(run_starts(keys[sort_indices]))
        totals = np.add.reduceat(counts[sort_indices], starts)
        return pa.record_batch({"key": keys[sort_indices[starts]], "count": totals})

    partial_counts = []
    for keys in batches:
        partial_counts.append(np.unique(keys, return_counts=True))
        if (
            sum(len(unique_keys) for unique_keys, _ in partial_counts)
            > _MAX_BUFFERED_ENTRIES
        ):
            yield merge_counts(partial_counts)
            partial_counts = []
    if partial_counts:
        yield merge_counts(partial_counts)


def _ngram_suffix(ngram: str, depth: str) -> str:
    """Build a SQL expression that truncates an n-gram's context to its last ``depth`` bytes."""
    marker = f"shiftleft(1L, 8 * ({depth} + 1))"
    return f"(({ngram} & ({marker} - 1)) | {marker})"


def _explode_depths(ngrams: DataFrame, order: int) -> DataFrame:
    depths = add_columns(ngrams, {"depth": f"explode(sequence(0, {order}))"})
    suffixes = add_columns(depths, {"gram": _ngram_suffix("key", "depth")})
    return add_columns(suffixes, {"context": "shiftright(gram, 8)"})


@dataclass(frozen=True)
class ContextTree:
    """A distributed context tree, stored as two DataFrames. Logarithms are base 10.

    ``edges`` has each ``gram`` with its ``depth``, ``count`` and ``log_probability``. ``nodes`` has
    each ``context`` with its ``log_escape``, which includes the correction for exclusion.
    """

    edges: DataFrame
    nodes: DataFrame
    order: int

    @classmethod
    def grow(cls, counts: DataFrame, order: int, by: Sequence[str] = ()) -> ContextTree:
        """Build one tree per ``by`` group from n-gram counts (``key``, ``count``)."""
        node_key = [*by, "context"]
        edge_counts = aggregate_by_key(
            _explode_depths(counts, order),
            [*node_key, "depth", "gram"],
            {"count": "sum(count)"},
        )
        # No key is hot: a node has at most 256 edges, and an edge at most 256 one-byte extensions.
        with_totals = add_columns(
            edge_counts,
            {"total": f"sum(count + 1) OVER (PARTITION BY {', '.join(node_key)})"},
        )
        edges = settle(
            add_columns(with_totals, {"log_probability": "log10(count / total)"})
        )

        backoff_edges = edges.selectExpr(
            *by, "gram AS shorter", "count AS shorter_count", "total AS shorter_total"
        )
        with_suffix = add_columns(
            edges, {"shorter": _ngram_suffix("gram", "depth - 1")}
        )
        backoff_total = "coalesce(max(shorter_total), 256)"
        excluded = "sum(coalesce(shorter_count, 1))"
        log_escape = f"log10(count(1) / max(total)) + log10({backoff_total} / ({backoff_total} - {excluded}))"
        nodes = aggregate_by_key(
            with_suffix.join(backoff_edges, [*by, "shorter"], "left"),
            node_key,
            {"log_escape": log_escape},
        )
        return cls(edges, settle(nodes), order)

    def walk(self, ngrams: DataFrame) -> DataFrame:
        """Return the ``log_probability`` of each distinct ``key``, seen or not, in a single tree."""
        suffixes = _explode_depths(ngrams, self.order)
        suffixes = lookup_join(
            suffixes, self.edges.select("gram", "log_probability"), ["gram"]
        )
        suffixes = lookup_join(suffixes, self.nodes, ["context"])
        match_log_prob = (
            "max_by(log_probability, depth) FILTER (WHERE log_probability IS NOT NULL)"
        )
        escape_log_prob = "sum(log_escape) FILTER (WHERE log_probability IS NULL)"
        log_prob = f"coalesce({match_log_prob}, {_LOG_UNIFORM!r}D) + coalesce({escape_log_prob}, 0)"
        return aggregate_by_key(suffixes, ["key"], {"log_probability": log_prob})


class FrozenTree:
    """An in-memory context tree, small enough to be queried inside a task."""

    def __init__(self, edges: pa.Table, nodes: pa.Table, order: int) -> None:
        self._edges = self._sorted(edges, "gram", "log_probability")
        self._nodes = self._sorted(nodes, "context", "log_escape")
        self._order = order

    @staticmethod
    def _sorted(table: pa.Table, key: str, value: str) -> tuple[np.ndarray, np.ndarray]:
        table = table.sort_by(key)
        return np.append(table[key], np.iinfo(np.int64).max), np.append(table[value], 0)

    def walk(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log probability of each n-gram."""
        log_probs = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth in range(self._order, -1, -1):
            marker = 1 << 8 * (depth + 1)
            suffixes = ngrams[pending] & marker - 1 | marker
            keys, values = self._edges
            indices = np.searchsorted(keys, suffixes)
            matched = keys[indices] == suffixes
            log_probs[pending[matched]] += values[indices[matched]]

            pending = pending[~matched]
            contexts = suffixes[~matched] >> 8
            keys, values = self._nodes
            indices = np.searchsorted(keys, contexts)
            log_probs[pending] += np.where(
                keys[indices] == contexts, values[indices], 0
            )
        log_probs[pending] += _LOG_UNIFORM
        return log_probs
