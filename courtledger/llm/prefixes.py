"""Shingle sets and their token-combination prefix signatures, for an exact Jaccard similarity join.

Tokens (shingle hashes) are sorted by ascending document frequency in the corpus. Rare tokens form
one class whose signatures are single tokens. Frequent tokens are hash-partitioned into classes
whose signatures are all k-token combinations, which are far more selective (Wang et al., "Local
Similarity Search for Unstructured Text", 2016).

A set that matches none of the signatures built from m tokens of a class is missing at least
m - k + 1 of those tokens. The prefix is extended until this coverage, summed over all classes,
exceeds the number of tokens a similar set can be missing, so two similar sets always share a
signature. The number of classes scales with set size, in power-of-two bands, which keeps the
number of combinations linear in the set size.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from courtledger.llm.arrays import (
    as_lists,
    counts_to_offsets,
    counts_to_positions,
    run_lengths,
    run_starts,
    hash_shingles,
)
from courtledger.llm.blocks import Block
from courtledger.llm.buckets import SKETCH_WORDS, sketch

TOKEN_SET_SCHEMA = """doc_id bigint, size bigint, digest binary, tokens array<bigint>, sketch array<bigint>,
    signatures array<struct<signature: bigint, reach: int>>"""

_TOKENS_PER_CLASS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Two documents match when their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``threshold``.

    The other settings only affect performance. Tokens whose document frequency exceeds
    ``rare_documents`` (rounded up to a power of two) are indexed in combinations of
    ``combination_size``.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    rare_documents: int = 32
    combination_size: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        if (
            self.shingle_words < 1
            or self.rare_documents < 1
            or self.combination_size < 2
        ):
            raise ValueError(
                "Shingles and rare tokens need a count of 1, combinations one of 2"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so rounding cannot drop a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def overlap(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum overlap a set of ``size`` tokens needs to match another set."""
        return -(-size * self.ratio.numerator // self.ratio.denominator)


def _build_postings(block: Block, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's distinct (token, row) pairs as parallel arrays, sorted by token."""
    tokens, rows = hash_shingles(pc.ascii_lower(block.texts), shingle_words)
    order = np.argsort(tokens, kind="stable")
    order = order[run_starts(tokens[order], rows[order])]
    return tokens[order], rows[order]


def ask_frequencies(similarity: SimilarityConfig, block: Block) -> pa.Table:
    """Build frequency lookup requests containing each token's document count within the block."""
    tokens, _ = _build_postings(block, similarity.shingle_words)
    token_starts = run_starts(tokens)
    return block.ask(tokens[token_starts], run_lengths(token_starts).astype(np.uint32))


def _compute_band_signatures(
    tokens: np.ndarray,
    is_frequent: np.ndarray,
    size: int,
    band: int,
    similarity: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return signatures and reaches for pairs whose smaller set size is in ``[band, 2 * band)``."""
    uncovered_per_class = similarity.combination_size - 1
    # Cap the class count: each class leaves k - 1 tokens uncovered, so too many classes would make
    # the required coverage unreachable.
    class_count = (
        min(band // _TOKENS_PER_CLASS, similarity.overlap(band) - 1)
        // uncovered_per_class
    )
    frequent_idx = np.flatnonzero(is_frequent & (class_count > 0))
    classes = tokens[frequent_idx] % np.uint64(max(class_count, 1))
    class_order = np.argsort(classes, kind="stable")
    frequent_idx = frequent_idx[class_order]
    rank_in_class = counts_to_positions(run_lengths(run_starts(classes[class_order])))

    adds_coverage = np.ones(len(tokens), bool)
    adds_coverage[frequent_idx] = rank_in_class >= uncovered_per_class
    reach = len(tokens) - np.cumsum(adds_coverage) + adds_coverage
    in_prefix = reach >= similarity.overlap(size)

    # Build each combination backwards from its last token, adding an earlier token of the same
    # class on each iteration.
    cursors = np.flatnonzero(in_prefix[frequent_idx])
    last_idx = frequent_idx[cursors]
    hash_sums = tokens[last_idx]
    for _ in range(uncovered_per_class):
        candidate_counts = rank_in_class[cursors]
        cursors = (
            np.repeat(cursors, candidate_counts)
            - 1
            - counts_to_positions(candidate_counts)
        )
        last_idx = np.repeat(last_idx, candidate_counts)
        hash_sums = (
            np.repeat(hash_sums, candidate_counts) + tokens[frequent_idx[cursors]]
        )

    in_prefix[frequent_idx] = False
    return np.append(tokens[in_prefix], hash_sums), np.append(
        reach[in_prefix], reach[last_idx]
    )


def signatures(
    tokens: np.ndarray, is_frequent: np.ndarray, size: int, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's distinct prefix signatures and the reach of each.

    ``tokens`` must be in frequency order and exclude tokens unique to this set. A signature's reach
    is the maximum possible overlap with a set that shares no earlier signature.
    """
    band_exponents = range(similarity.overlap(size).bit_length() - 1, size.bit_length())
    band_signatures = [
        _compute_band_signatures(tokens, is_frequent, size, 1 << exponent, similarity)
        for exponent in band_exponents
    ]
    values, reaches = map(np.concatenate, zip(*band_signatures))
    order = np.lexsort((-reaches, values))
    order = order[run_starts(values[order])]
    return values[order], reaches[order]


def describe_sets(similarity: SimilarityConfig, block: Block) -> pa.Table:
    """Build a token set record for each row from the responses to ``ask_frequencies``.

    Every row gets its set ``size``. Sets with enough shared tokens to possibly match also get a
    ``digest``. The shared ``tokens``, their ``sketch`` and the ``signatures`` are populated only
    for the first row with each digest in the block.
    """
    tokens, rows = _build_postings(block, similarity.shingle_words)
    log_frequencies = np.repeat(block.answers(), run_lengths(run_starts(tokens)))
    sizes = np.bincount(rows, minlength=len(block.ids))
    shared_idx = np.flatnonzero(log_frequencies)
    shared_idx = shared_idx[np.lexsort((log_frequencies[shared_idx], rows[shared_idx]))]
    shared_counts = np.bincount(rows[shared_idx], minlength=len(sizes))
    offsets = counts_to_offsets(shared_counts)
    is_frequent = log_frequencies > (similarity.rare_documents - 1).bit_length()
    is_candidate = (shared_counts >= similarity.overlap(sizes)) & (sizes > 0)

    digests, seen_digests = [None] * len(sizes), set()
    set_arrays = [
        [np.empty(0, dtype) for dtype in (np.uint64, np.int64, np.uint64, np.int64)]
    ]
    token_counts, signature_counts = np.zeros((2, len(sizes)), np.int64)
    for row in np.flatnonzero(is_candidate & block.ids.is_valid().to_numpy(False)):
        token_idx = shared_idx[offsets[row] : offsets[row + 1]]
        size = int(sizes[row])
        # A set with any unshared token cannot equal another, so salt its digest with the document ID.
        salt = b"" if len(token_idx) == size else f"{block.ids[row]} {size}".encode()
        digests[row] = xxh3_128_digest(tokens[token_idx].tobytes() + salt)
        if digests[row] not in seen_digests:
            seen_digests.add(digests[row])
            values, reaches = signatures(
                tokens[token_idx], is_frequent[token_idx], size, similarity
            )
            set_arrays.append(
                [tokens[token_idx], sketch(tokens[token_idx]), values, reaches]
            )
            token_counts[row], signature_counts[row] = len(token_idx), len(values)

    tokens, sketches, values, reaches = map(np.concatenate, zip(*set_arrays))
    signature_fields = [values.view(np.int64), reaches.astype(np.int32)]
    return pa.table(
        {
            "doc_id": block.ids,
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "tokens": as_lists(tokens.view(np.int64), token_counts),
            "sketch": as_lists(sketches, np.sign(token_counts) * SKETCH_WORDS),
            "signatures": as_lists(
                pa.StructArray.from_arrays(signature_fields, ["signature", "reach"]),
                signature_counts,
            ),
        }
    )
