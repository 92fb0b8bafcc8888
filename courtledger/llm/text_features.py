"""Text feature extraction: surface statistics and hashed bag-of-words frequencies."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtledger.llm.arrays import (
    hash_strings,
    counts_to_row_indices,
    run_lengths,
    run_starts,
    split_words,
    unpack,
    hash_windows,
    window_starts,
)

# Non-ASCII bytes count as lowercase letters. Bytes in no other class count as symbols.
_BYTE_CLASSES = {
    "small_letters": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t\r",
    "line_ends": b"\n",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": bytes(range(128)),
}
_CLASS_OF_BYTE = np.array(
    [
        [byte in members for members in _BYTE_CLASSES.values()].index(True)
        for byte in range(256)
    ]
)

SURFACE_FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "repeated_words",
    "commonest_word",
    "repeated_triples",
    "repeated_lines",
)
WORD_BUCKETS = 128
FEATURES = (*SURFACE_FEATURES, *(f"words_{bucket}" for bucket in range(WORD_BUCKETS)))


def _compute_category_fractions(
    categories: np.ndarray, counts: np.ndarray, num_categories: int
) -> np.ndarray:
    """Return the fraction of each row's values in each category (column)."""
    histogram = np.bincount(
        counts_to_row_indices(counts) * num_categories + categories,
        minlength=len(counts) * num_categories,
    )
    return histogram.reshape(-1, num_categories) / np.maximum(counts, 1)[:, None]


def _compute_repetition_ratios(
    hashes: np.ndarray, rows: np.ndarray, row_count: int
) -> np.ndarray:
    """Return each row's fraction of duplicate values, overall and for its most frequent value."""
    keys = np.sort(rows << 40 | (hashes >> np.uint64(24)).view(np.int64))
    is_first = run_starts(keys)
    key_rows = keys[is_first] >> 40
    repeats = run_lengths(is_first) - 1
    max_repeats = np.zeros(row_count, np.int64)
    np.maximum.at(max_repeats, key_rows, repeats)
    totals = np.maximum(np.bincount(rows, minlength=row_count), 1)
    return np.array([np.bincount(key_rows, repeats, row_count), max_repeats]) / totals


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per untruncated text. Ratios with a zero denominator are 0."""
    row_count = len(texts)
    data, byte_counts = unpack(texts)
    words, word_counts = split_words(pc.ascii_lower(texts))
    word_rows = counts_to_row_indices(word_counts)
    hashes = hash_strings(words)
    word_lengths = pc.utf8_length(words).to_numpy()
    trigram_starts = window_starts(word_counts, 3)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_rows, values, row_count) / np.maximum(word_counts, 1)

    lines = pc.split_pattern(texts, "\n")
    is_non_empty = pc.not_equal(lines.flatten(), "")
    line_rows = pc.list_parent_indices(lines).filter(is_non_empty).to_numpy()
    return np.column_stack(
        [
            _compute_category_fractions(
                _CLASS_OF_BYTE[data], byte_counts, len(_BYTE_CLASSES)
            ),
            np.log1p(word_counts),
            np.log1p(average_over_words(word_lengths)),
            average_over_words(word_lengths <= 3),
            average_over_words(word_lengths >= 20),
            *_compute_repetition_ratios(hashes, word_rows, row_count),
            _compute_repetition_ratios(
                hash_windows(hashes, 3)[trigram_starts],
                word_rows[trigram_starts],
                row_count,
            )[0],
            _compute_repetition_ratios(
                hash_strings(lines.flatten().filter(is_non_empty)), line_rows, row_count
            )[0],
            _compute_category_fractions(
                hashes.view(np.int64) % WORD_BUCKETS, word_counts, WORD_BUCKETS
            ),
        ]
    )
