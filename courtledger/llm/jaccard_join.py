"""Exact Jaccard similarity join on word shingles, and near-duplicate grouping based on it.

Documents are bucketed by prefix signature, and only those in the same bucket can match. Identical
sets are represented by their lowest id, so exact duplicates add no comparisons. Oversized buckets
are reindexed on longer combinations before candidate pairs are generated.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from courtledger.functions.columns import aggregate_by_key, add_columns
from courtledger.llm.blocks import (
    REQUEST_SCHEMA,
    DocumentBlocks,
    process_count_requests,
)
from courtledger.llm.buckets import (
    TokenSets,
    find_unresolved_buckets,
    split_buckets_by_size,
    filter_unconnected_pairs,
    add_component_id,
)
from courtledger.llm.frames import deduplicate_by_component, settle
from courtledger.llm.prefixes import (
    TOKEN_SET_SCHEMA,
    SimilarityConfig,
    ask_frequencies,
    describe_sets,
)
from courtledger.operators.components import find_connected_components
from courtledger.operators.skew import lookup_join


class JaccardJoin:
    """Prefix index over a corpus, for finding similar pairs or just their connected components.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    forms a single shingle, and long texts are not truncated. A text that is null or has no words
    has no shingles and matches nothing. Rows with the same id keep separate sets, and all their
    matches count for that id. Rows with a null id have no matches and no group. Other columns are
    ignored. Empty input returns an empty result.
    """

    def __init__(
        self, docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
    ) -> None:
        blocks = DocumentBlocks(docs)
        frequencies = process_count_requests(
            blocks.map(partial(ask_frequencies, config), REQUEST_SCHEMA)
        )
        self._rows = settle(
            blocks.map(partial(describe_sets, config), TOKEN_SET_SCHEMA, frequencies)
        )
        sets = self._rows.filter("size(tokens) > 0").select(
            "doc_id", "size", "tokens", "sketch"
        )
        self._sets = TokenSets(sets, config.ratio)

        eligible = self._rows.filter("digest IS NOT NULL")
        canonical_ids = aggregate_by_key(
            eligible, ["digest"], {"original": "min(doc_id)"}
        )
        self._linkable = lookup_join(eligible, canonical_ids, ["digest"], "inner")
        distinct_sets = self._linkable.filter("doc_id = original")
        postings = distinct_sets.selectExpr("doc_id", "size", "inline(signatures)")
        self._members = settle(self._sets.reaching(postings))

    def copies(self) -> DataFrame:
        """Pair each exact duplicate (``high``) with the lowest id having the same set (``low``)."""
        duplicates = self._linkable.filter("doc_id > original")
        return duplicates.selectExpr("doc_id AS high", "original AS low")

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets as ``high``, ``low`` and ``jaccard``.

        Together with ``copies``, this is the full join. A group of n near duplicates has about
        n * n / 2 pairs, so prefer ``groups`` unless the individual pairs are needed.
        """
        members = settle(
            find_unresolved_buckets(add_columns(self._members, {"group": "doc_id"}))
        )
        candidates = self._sets.candidates(members).selectExpr(
            "greatest(doc_id, partner) AS doc_id", "least(doc_id, partner) AS partner"
        )
        return self._sets.verified(candidates)

    def _links(self) -> DataFrame:
        sets = self._sets
        non_leaders = self._members.filter("doc_id != leader.doc_id")
        leader_agg = {
            "partner": "min(struct(-postings AS rarity, leader)).leader.doc_id"
        }
        components = sets.connect(
            aggregate_by_key(non_leaders, ["doc_id"], leader_agg),
            find_connected_components(self.copies()),
        )
        leader_pairs = non_leaders.selectExpr(
            "doc_id", "leader.doc_id AS partner"
        ).distinct()
        components = sets.connect(
            filter_unconnected_pairs(leader_pairs, components), components
        )

        members = self._members.select("signature", "doc_id", "size", "reach")
        members, oversized = split_buckets_by_size(
            settle(find_unresolved_buckets(add_component_id(members, components)))
        )
        if not oversized.isEmpty():
            members = members.union(sets.thin_out(oversized))
        return sets.connect(sets.candidates(settle(members)), components)

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (lowest connected id).

        Each document is verified against the leader of its largest bucket, then its other bucket
        leaders, and finally any bucket members still in a different component. A pair is therefore
        skipped only if it is already connected or provably below the similarity threshold.
        """
        shingle_counts = self._rows.selectExpr("doc_id", "size AS n_shingles")
        return add_component_id(shingle_counts, self._links(), name="component_id")


def find_similar_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign documents to near-duplicate groups. See ``JaccardJoin.groups``."""
    return JaccardJoin(docs, config).groups()


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group unchanged, breaking ties by text.

    Rows with a null id belong to no group and are always kept.
    """
    return deduplicate_by_component(docs, find_similar_groups(docs, config))
