"""Substring deduplication: remove passages seen earlier in the corpus, using window doubling.

A window can repeat only if both of its halves do. All short windows are counted first, and only
repeated ones are extended to twice the length at each level. The first level prunes unique text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtledger.functions.columns import aggregate_by_key
from courtledger.llm.arrays import (
    as_lists,
    hash_strings,
    join_words,
    counts_to_positions,
    counts_to_row_indices,
    run_lengths,
    run_starts,
    split_words,
    hash_windows,
    window_starts,
)
from courtledger.llm.blocks import (
    REQUEST_SCHEMA,
    Block,
    DocumentBlocks,
    process_requests,
    process_count_requests,
)
from courtledger.llm.frames import select_id_and_text, settle

# A second hash, since a collision would remove unique text, and the window's lowest id per block.
_OCCURRENCE_DTYPE = np.dtype([("check", np.uint64), ("doc_id", np.int64)])
_NULL_ID_SENTINEL = np.iinfo(np.int64).max

_CLEANED_SCHEMA = """doc_id bigint, text string, n_words bigint, n_removed bigint,
    removed array<struct<start: bigint, end: bigint>>"""


class _CandidateWindows:
    """A block's candidate windows of one length: all at first, then those with repeated halves."""

    def __init__(
        self, block: Block, length: int, starts: np.ndarray | None = None
    ) -> None:
        self.block, self.length = block, length
        self.words, self.counts = split_words(block.texts)
        self.digests = hash_strings(self.words)
        self.starts = window_starts(self.counts, length) if starts is None else starts

    @classmethod
    def asked(cls, block: Block, length: int) -> _CandidateWindows:
        """Restore the candidates of the block's previous request from its saved bitmap."""
        start_mask = np.unpackbits(np.frombuffer(block.note(), np.uint8))
        return cls(block, length, np.flatnonzero(start_mask))

    @classmethod
    def following(cls, block: Block, length: int) -> _CandidateWindows:
        """Return the windows whose halves both repeat, or all windows at the first level."""
        if block.replies is None:
            return cls(block, length)
        candidates = cls.asked(block, length // 2)
        is_repeated = np.zeros(len(candidates.words), bool)
        is_repeated[candidates.repeated()] = True
        starts = window_starts(candidates.counts, length)
        candidates.starts = starts[
            is_repeated[starts] & is_repeated[starts + candidates.length]
        ]
        candidates.length = length
        return candidates

    def keys(self) -> np.ndarray:
        return hash_windows(self.digests, self.length)[self.starts]

    def ask(self, keys: np.ndarray, payloads: np.ndarray) -> pa.Table:
        start_mask = np.zeros(len(self.words), bool)
        start_mask[self.starts] = True
        return self.block.ask(keys, payloads, np.packbits(start_mask).tobytes())

    def repeated(self) -> np.ndarray:
        _, inverse = np.unique(self.keys(), return_inverse=True)
        return self.starts[self.block.answers()[inverse] > 0]

    def occurrences(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return start offsets, keys and occurrence records, grouped by window in corpus order."""
        keys = self.keys()
        records = np.empty(len(self.starts), _OCCURRENCE_DTYPE)
        records["check"] = hash_windows(hash_strings(self.words, seed=1), self.length)[
            self.starts
        ]
        ids = self.block.ids.fill_null(_NULL_ID_SENTINEL).to_numpy()
        records["doc_id"] = np.repeat(ids, self.counts)[self.starts]
        order = np.lexsort((records["check"], keys))
        return self.starts[order], keys[order], records[order]


def _build_count_requests(length: int, block: Block) -> pa.Table:
    candidates = _CandidateWindows.following(block, length)
    keys, counts = np.unique(candidates.keys(), return_counts=True)
    return candidates.ask(keys, np.minimum(counts, 2).astype(np.uint32))


def _build_first_occurrence_requests(length: int, block: Block) -> pa.Table:
    candidates = _CandidateWindows.following(block, length)
    _, keys, records = candidates.occurrences()
    is_first = run_starts(keys, records["check"])
    return candidates.ask(keys[is_first], records[is_first])


def _has_earlier_occurrence(keys: np.ndarray, claims: np.ndarray) -> np.ndarray:
    """Flag each occurrence record whose window also appears under a lower ``doc_id``."""
    order = np.lexsort((keys, claims["check"]))
    ids = claims["doc_id"][order]
    is_first = run_starts(keys[order], claims["check"][order])
    min_ids = np.minimum.reduceat(ids, np.flatnonzero(is_first))
    has_earlier = np.empty(len(keys), np.uint8)
    has_earlier[order] = ids > np.repeat(min_ids, run_lengths(is_first))
    return has_earlier


def _remove_duplicate_windows(length: int, block: Block) -> pa.Table:
    candidates = _CandidateWindows.asked(block, length)
    starts, keys, records = candidates.occurrences()
    rows = counts_to_row_indices(candidates.counts)
    row_count = len(candidates.counts)
    is_first = run_starts(keys, records["check"])
    window_ids = np.cumsum(is_first) - 1
    duplicate_starts = starts[
        (block.answers()[window_ids] > 0)
        | (records["doc_id"] > records["doc_id"][is_first][window_ids])
        | ~run_starts(window_ids, rows[starts])
    ]
    coverage_deltas = np.zeros(len(rows) + 1, np.int64)
    coverage_deltas[duplicate_starts] += 1
    coverage_deltas[duplicate_starts + length] -= 1
    removed = np.cumsum(coverage_deltas[:-1]) > 0

    is_run_start = run_starts(rows, removed)
    span_starts = counts_to_positions(candidates.counts)[is_run_start & removed]
    span_ends = span_starts + run_lengths(is_run_start)[removed[is_run_start]]
    spans = pa.StructArray.from_arrays([span_starts, span_ends], ["start", "end"])
    n_removed = np.bincount(rows[removed], minlength=row_count)
    return pa.table(
        {
            "doc_id": block.ids,
            "text": join_words(
                candidates.words.filter(~removed), candidates.counts - n_removed
            ),
            "n_words": candidates.counts,
            "n_removed": n_removed,
            "removed": as_lists(
                spans, np.bincount(rows[is_run_start & removed], minlength=row_count)
            ),
        }
    )


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 20, min_window: int = 5
) -> DataFrame:
    """Remove every word covered by a window of words that also starts earlier in the input.

    Occurrences are ordered by ``doc_id``, then by position in the text. Words are split on ASCII
    whitespace and compared exactly. Doubling starts from the smallest exact half, quarter, etc. of
    ``window`` with at least ``min_window`` words, which affects only performance.

    Returns one row per input row with ``doc_id``, ``text`` (the remaining words joined by spaces),
    ``n_words``, ``n_removed`` and ``removed`` (zero-based ``[start, end)`` word spans). Null text
    has no words, and long texts are not truncated. Rows that share an id are not deduplicated
    against each other, and null ids sort last. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    if min(window, min_window) < 1:
        raise ValueError("Windows need at least one word")
    lengths = [window]
    while lengths[0] % 2 == 0 and lengths[0] // 2 >= min_window:
        lengths.insert(0, lengths[0] // 2)

    blocks, replies = DocumentBlocks(docs), None
    for length in lengths[:-1]:
        count_requests = blocks.map(
            partial(_build_count_requests, length), REQUEST_SCHEMA, replies
        )
        replies = process_count_requests(count_requests)
    occurrence_requests = blocks.map(
        partial(_build_first_occurrence_requests, window), REQUEST_SCHEMA, replies
    )
    return blocks.map(
        partial(_remove_duplicate_windows, window),
        _CLEANED_SCHEMA,
        process_requests(
            occurrence_requests, _has_earlier_occurrence, _OCCURRENCE_DTYPE
        ),
    )


def _find_ids_with_repeats(length: int, block: Block) -> pa.Table:
    candidates = _CandidateWindows.asked(block, length)
    rows = np.unique(counts_to_row_indices(candidates.counts)[candidates.repeated()])
    return pa.table(
        {"doc_id": block.ids.take(rows), "length": np.full(len(rows), length)}
    )


def compute_repeat_lengths(docs: DataFrame, min_window: int = 5) -> DataFrame:
    """Estimate the length of repeated passages by doubling the window until no repeats remain.

    Returns, per distinct ``doc_id``, the largest tested ``length`` at which one of its windows
    repeats, or 0. If nonzero, its longest repeated passage has fewer than twice as many words.
    """
    blocks = DocumentBlocks(docs)
    replies = None
    length = min_window
    lengths_df = select_id_and_text(docs).selectExpr("doc_id", "0L AS length")
    while True:
        count_requests = blocks.map(
            partial(_build_count_requests, length), REQUEST_SCHEMA, replies
        )
        replies = settle(process_count_requests(count_requests))
        repeats_df = settle(
            blocks.map(
                partial(_find_ids_with_repeats, length), lengths_df.schema, replies
            )
        )
        if repeats_df.isEmpty():
            return aggregate_by_key(lengths_df, ["doc_id"], {"length": "max(length)"})
        lengths_df = lengths_df.union(repeats_df)
        length = 2 * length
