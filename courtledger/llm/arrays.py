"""Texts as flat Arrow and numpy arrays, for the work inside a task.

A ragged collection is one flat array of values and one array with each row's number of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# Temporary arrays are some tens of times as large as the text that they describe.
_SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 32


def _slice_by_size(sizes: pa.Array) -> Iterator[slice]:
    ends = np.cumsum(
        sizes.fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES, dtype=np.int64
    )
    cuts = np.flatnonzero(np.diff(ends // _SLICE_BYTES)) + 1
    return (slice(*run) for run in pairwise([0, *cuts.tolist(), len(sizes)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about a megabyte of the column. No row is ever cut."""
    for batch in filter(len, batches):
        values = batch[column]
        measure = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        yield from (batch[run] for run in _slice_by_size(measure(values)))


def apply_text_udf(
    work: Callable[[pa.Array], pa.Array], returns: str, text: Column | str
) -> Column:
    """A column computed from about a megabyte of texts at a time. Null counts as empty."""

    def in_slices(texts: pa.Array) -> pa.Array:
        runs = _slice_by_size(pc.binary_length(texts))
        return pa.concat_arrays([work(texts[run].cast(pa.string())) for run in runs])

    return F.arrow_udf(in_slices, returns)(F.coalesce(text, F.lit("")))


def sum_over_batches(
    rows: DataFrame,
    terms: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """The sum of an array that is computed from each batch. The driver gets only that one array."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(terms, filter(len, batches)), np.zeros(shape)).ravel()
        yield pa.record_batch(
            {"place": np.flatnonzero(total), "term": total[total != 0]}
        )

    entries = rows.mapInArrow(per_task, "place bigint, term double")
    places, sums = entries.groupBy("place").sum("term").toArrow().columns
    total = np.zeros(shape)
    total.flat[places.to_numpy()] = sums.to_numpy()
    return total


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each row starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(counts)), counts)


def counts_to_positions(counts: np.ndarray) -> np.ndarray:
    """The place of each value in its row, from 0."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each position differs from the one before it in any of the columns."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def run_lengths(starts: np.ndarray) -> np.ndarray:
    """The lengths of the runs that ``run_starts`` marks."""
    return np.diff(np.flatnonzero(starts), append=len(starts))


def as_lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """One list per row."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def pack(values: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """One byte string per row, holding its values as they lie in memory."""
    offsets = pa.array(counts_to_offsets(counts) * values.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets.buffers()[1], data]
    )


def unpack(
    strings: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The values and counts of texts or byte strings: the inverse of ``pack``."""
    if not len(strings):
        return np.empty(0, dtype), np.empty(0, np.int64)
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets).astype(np.int64) // values.itemsize


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space, and how many each text has."""
    parts = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
    is_word = pc.not_equal(parts.flatten(), "")
    rows = pc.list_parent_indices(parts).filter(is_word).to_numpy()
    return parts.flatten().filter(is_word), np.bincount(rows, minlength=len(texts))


def join_words(words: pa.Array, counts: np.ndarray) -> pa.Array:
    """Each row's words with one space between them."""
    return pc.binary_join(as_lists(words, counts), " ")


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit digest of each string. Equal strings are hashed once."""
    coded = strings.cast(pa.binary()).dictionary_encode()
    distinct = [
        xxh3_64_intdigest(value, seed) for value in coded.dictionary.to_numpy(False)
    ]
    return np.array(distinct, np.uint64)[coded.indices.to_numpy()]


def _mix_hashes(digests: np.ndarray) -> np.ndarray:
    digests = digests * np.uint64(0x9E3779B97F4A7C15)
    return digests ^ (digests >> np.uint64(29))


def hash_windows(digests: np.ndarray, length: int) -> np.ndarray:
    """A digest of every ``length`` consecutive values, built from those of two shorter windows."""
    if length == 1:
        return digests
    head = length - 1 if length % 2 else length // 2
    heads = hash_windows(digests, head)
    tails = (digests if length % 2 else heads)[head:]
    return _mix_hashes(_mix_hashes(heads[: len(tails)]) + tails)


def window_starts(counts: np.ndarray, length: int) -> np.ndarray:
    """The positions at which a window fits into its row."""
    return np.flatnonzero(
        counts_to_positions(counts) + length <= np.repeat(counts, counts)
    )


def hash_shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A digest of every ``length`` consecutive words, and its row. Fewer words make one shingle."""
    words, counts = split_words(texts)
    missing = np.where(counts > 0, np.maximum(length - counts, 0), 0)
    padded = np.insert(
        hash_strings(words), np.repeat(counts_to_offsets(counts)[1:], missing), 0
    )
    starts = window_starts(counts + missing, length)
    return (
        hash_windows(padded, length)[starts],
        counts_to_row_indices(counts + missing)[starts],
    )
