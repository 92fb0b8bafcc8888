"""Near-duplicate detection with MinHash LSH, exact verification and connected components.

A signature holds the minima of a few hundred universal hash functions over a document's shingles.
Two sets match at each position with probability equal to their Jaccard similarity (Broder, 1997).
Documents that match on a whole band become candidates. Candidate pairs are filtered by signature
distance, then verified on their full shingle sets, so there are no false positives. Alternating
large-star and small-star steps compute the connected components of the resulting edges.

Signatures are computed map-side. Only the texts of candidates that pass the filter are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from courtledger.functions.columns import aggregate_by_key, add_columns
from courtledger.llm.arrays import (
    as_lists,
    counts_to_offsets,
    run_starts,
    hash_shingles,
    split_batches,
    hash_windows,
)
from courtledger.llm.buckets import (
    TokenSets,
    find_cross_group_pairs,
    find_unresolved_buckets,
    split_buckets_by_size,
    sketch,
    filter_unconnected_pairs,
    add_component_id,
)
from courtledger.llm.frames import select_id_and_text, deduplicate_by_component, settle
from courtledger.operators.components import find_connected_components
from courtledger.operators.ranking import first_per_key
from courtledger.operators.skew import lookup_join

_SIGNATURE_SCHEMA = "doc_id bigint, size bigint, digest binary, bands array<bigint>, minima array<bigint>"
_TOKEN_SET_SCHEMA = (
    "doc_id bigint, size bigint, tokens array<bigint>, sketch array<bigint>"
)

# Four bits of each minimum are kept for the distance filter. Collisions can only lower a distance.
_MINIMA_PER_WORD = 16


def _hamming_distance(left: str, right: str) -> str:
    """Return SQL that counts the positions at which two packed signatures differ."""
    nibble_or = " | ".join(f"shiftright(bits, {shift})" for shift in range(4))
    return f"""aggregate(zip_with({left}, {right}, (a, b) -> a ^ b), 0,
        (total, bits) -> total + bit_count(({nibble_or}) & {0x1111111111111111}L))"""


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for matching at ``threshold`` Jaccard similarity on ``shingle_words``-word shingles.

    Banding and the signature distance filter each miss a pair exactly at the threshold with
    probability at most ``miss_chance``, and a more similar pair far less often. Increasing
    ``band_rows`` gives fewer false-positive candidates at the cost of more hashing.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    band_rows: int = 6
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_chance < 1):
            raise ValueError(
                "The threshold and the chance of a miss must lie between 0 and 1"
            )
        if self.shingle_words < 1 or self.band_rows < 1:
            raise ValueError("A shingle needs a word, and a band needs a row")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def bands(self) -> int:
        """The number of bands needed to keep the false-negative rate within ``miss_chance``."""
        band_miss_prob = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @property
    def hashes(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_rows

    @property
    def most_disagreements(self) -> int:
        """The maximum signature Hamming distance allowed for a match (a binomial quantile)."""
        pmf = np.ones(1)
        for _ in range(self.hashes):
            pmf = np.convolve(pmf, [self.threshold, 1 - self.threshold])
        return int((np.cumsum(pmf[::-1]) > self.miss_chance).sum()) - 1

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingle hashes, and the count per text."""
        tokens, rows = hash_shingles(pc.ascii_lower(texts), self.shingle_words)
        for start, end in pairwise(counts_to_offsets(np.bincount(rows)).tolist()):
            tokens[start:end].sort()
        distinct = run_starts(rows, tokens)
        return tokens[distinct], np.bincount(rows[distinct], minlength=len(texts))

    def minima(self, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum hash per set (row) and hash function (column), or 0 for an empty set.

        Each function is the upper 32 bits of ``a * key + b`` modulo 2 ** 64, a strongly universal
        family for 32-bit keys (Dietzfelbinger, 1996).
        """
        hash_params = np.random.default_rng(self.seed).integers(
            0, 2**64, (self.hashes, 2), np.uint64
        )
        keys = tokens >> np.uint64(32)
        starts = counts_to_offsets(sizes)[:-1][sizes > 0]
        hashed = np.empty_like(keys)
        min_hashes = np.empty((self.hashes, len(starts)), np.uint64)
        for (factor, offset), row in zip(hash_params, min_hashes):
            np.add(np.multiply(keys, factor, out=hashed), offset, out=hashed)
            np.minimum.reduceat(hashed, starts, out=row)
        minima = np.zeros((len(sizes), self.hashes), np.uint64)
        minima[sizes > 0] = min_hashes.T >> np.uint64(32)
        return minima

    def _sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions = np.arange(self.hashes, dtype=np.uint64)
        word_starts = np.arange(0, self.hashes, _MINIMA_PER_WORD)
        for batch in split_batches(batches, "text"):
            tokens, sizes = self.shingle_sets(batch["text"])
            minima = self.minima(tokens, sizes)
            indexed_minima = (minima | positions << 32).ravel()
            bands = hash_windows(indexed_minima, self.band_rows)[
                :: self.band_rows
            ].astype(np.int64)
            shifted = (minima & 15) << positions % _MINIMA_PER_WORD * 4
            packed = (
                np.bitwise_or.reduceat(shifted, word_starts, axis=1)
                .ravel()
                .view(np.int64)
            )
            token_sets = np.split(tokens, np.cumsum(sizes)[:-1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "digest": pa.array(map(xxh3_128_digest, token_sets), pa.binary()),
                    "bands": as_lists(bands, np.full(len(sizes), self.bands)),
                    "minima": as_lists(packed, np.full(len(sizes), len(word_starts))),
                }
            )

    def _describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            tokens, sizes = self.shingle_sets(batch["text"])
            sketches = [
                sketch(token_set)
                for token_set in np.split(tokens, np.cumsum(sizes)[:-1])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "tokens": as_lists(tokens.view(np.int64), sizes),
                    "sketch": pa.array(sketches, pa.list_(pa.int64())),
                }
            )

    def signatures(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, set ``size``, set ``digest``, ``bands`` and ``minima``."""
        return select_id_and_text(docs).mapInArrow(self._sign, _SIGNATURE_SCHEMA)

    def full_sets(self, docs: DataFrame, ids: DataFrame) -> TokenSets:
        """Compute the shingle sets of the documents whose ``doc_id`` is in ``ids``."""
        distinct_ids = settle(ids.select("doc_id").distinct())
        texts = lookup_join(
            select_id_and_text(docs), distinct_ids, ["doc_id"], "left_semi"
        ).distinct()
        return TokenSets(
            settle(texts.mapInArrow(self._describe, _TOKEN_SET_SCHEMA)), self.ratio
        )


def _explode_pair_ids(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(doc_id, partner)) AS doc_id")


def _find_shared_bands(signatures: DataFrame) -> DataFrame:
    """Return the members of LSH buckets with multiple sets; ``mates`` counts the other members."""
    postings = signatures.selectExpr(
        "doc_id", "size", "size AS reach", "explode(bands) AS signature"
    )
    collision_counts = aggregate_by_key(
        postings, ["signature"], {"mates": "count(1) - 1"}
    )
    return settle(
        lookup_join(
            postings,
            settle(collision_counts.filter("mates > 0")),
            ["signature"],
            "inner",
        )
    )


def _pair_with_representatives(members: DataFrame) -> DataFrame:
    """Pair each member with the one in its bucket that has the most collisions across all buckets.

    In a cluster of near-duplicates, that representative is the most similar to all the others.
    """
    ranked = members.join(
        aggregate_by_key(members, ["doc_id"], {"all_mates": "sum(mates)"}), "doc_id"
    )
    representatives = aggregate_by_key(
        ranked, ["signature"], {"partner": "max(struct(all_mates, doc_id)).doc_id"}
    )
    pairs = lookup_join(members, representatives, ["signature"], "inner").filter(
        "doc_id != partner"
    )
    return pairs.select("doc_id", "partner").distinct()


def _filter_by_signature_distance(
    pairs: DataFrame, minima: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Keep pairs within the maximum Hamming distance, adding the distance as ``disagreements``."""
    with_left = lookup_join(pairs, minima, ["doc_id"], "inner")
    with_both = lookup_join(
        with_left, minima.toDF("partner", "other_minima"), ["partner"], "inner"
    )
    with_distance = add_columns(
        with_both, {"disagreements": _hamming_distance("minima", "other_minima")}
    )
    similar_pairs = with_distance.filter(
        f"disagreements <= {config.most_disagreements}"
    )
    return settle(similar_pairs.select("doc_id", "partner", "disagreements"))


def _links(docs: DataFrame, signatures: DataFrame, config: MinHashConfig) -> DataFrame:
    """Connect identical sets, then bucket members to representatives, then the remaining pairs."""
    distinct_sets = settle(first_per_key(signatures, ["digest"], ["doc_id"]))
    canonical_ids = distinct_sets.selectExpr("digest", "doc_id AS low")
    exact_matches = lookup_join(
        signatures.selectExpr("digest", "doc_id AS high"), canonical_ids, ["digest"]
    )
    links = find_connected_components(
        exact_matches.filter("high > low").select("high", "low")
    )

    members = _find_shared_bands(distinct_sets)
    minima = distinct_sets.select("doc_id", "minima")
    representative_pairs = _filter_by_signature_distance(
        _pair_with_representatives(members), minima, config
    )
    token_sets = config.full_sets(docs, _explode_pair_ids(representative_pairs))
    links = token_sets.connect(
        first_per_key(representative_pairs, ["doc_id"], ["disagreements", "partner"]),
        links,
    )
    likely_pairs = representative_pairs.filter(
        f"disagreements <= {(1 - config.threshold) * config.hashes}"
    )
    links = token_sets.connect(filter_unconnected_pairs(likely_pairs, links), links)

    members, large_buckets = split_buckets_by_size(
        settle(find_unresolved_buckets(add_component_id(members, links)))
    )
    distance_filter = f"{_hamming_distance('minima', 'visitor.minima')} <= {config.most_disagreements}"
    pairs = settle(
        find_cross_group_pairs(
            members.join(minima, "doc_id"), distance_filter
        ).distinct()
    )
    token_sets = config.full_sets(
        docs, _explode_pair_ids(pairs).union(large_buckets.select("doc_id"))
    )
    if not large_buckets.isEmpty():
        large_bucket_pairs = token_sets.candidates(
            settle(token_sets.thin_out(large_buckets))
        ).distinct()
        pairs = pairs.union(
            _filter_by_signature_distance(large_bucket_pairs, minima, config).drop(
                "disagreements"
            )
        )
    return token_sets.connect(pairs, links)


def find_minhash_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the lowest id in the row's connected component.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts
    as one shingle, and long texts are not truncated. A null or blank text has no shingles and
    matches nothing. Rows with the same id keep separate sets, and all their matches count for that
    id. Rows with a null id have no component and are kept. Other columns are ignored, and empty
    input gives empty output.

    Identical sets are represented by their lowest id. Bucket size is not capped: oversized buckets
    are pruned losslessly using their documents' rarest shingles.
    """
    signatures = settle(config.signatures(docs))
    links = _links(docs, signatures.filter("size > 0 AND doc_id IS NOT NULL"), config)
    sizes = signatures.selectExpr("doc_id", "size AS n_shingles")
    groups = add_component_id(sizes, links, name="component_id")
    return add_columns(groups, {"kept": "doc_id <=> component_id"})


def minhash_dedup(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Drop near-duplicates, leaving other rows unchanged. Duplicate ids keep the first by text."""
    return deduplicate_by_component(docs, find_minhash_groups(docs, config))
