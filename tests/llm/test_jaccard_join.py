from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from courtledger.llm import buckets
from courtledger.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    find_similar_groups,
)
from courtledger.llm.prefixes import SimilarityConfig, signatures
from tests.llm.corpus import documents, edge_case_documents, random_text
from tests.llm.similar import (
    generate_near_duplicates,
    reference_groups,
    shingles,
    generate_templated_documents,
)
from tests.support import values


@pytest.mark.parametrize(
    ("similarity", "crowd"),
    [
        (SimilarityConfig(), 3),
        (SimilarityConfig(rare_documents=1), 100),
        (SimilarityConfig(1, 0.9, 2, combination_size=3), 0),
    ],
)
def test_groups_match_all_pairs_reference(spark, monkeypatch, similarity, crowd):
    monkeypatch.setattr(buckets, "_CROWD", crowd)
    rows = (
        generate_near_duplicates(Random(similarity.rare_documents))
        + edge_case_documents()
    )
    expected = reference_groups(rows, similarity)
    assert values(find_similar_groups(documents(spark, rows), similarity)) == expected
    assert 30 < len({group for *_, group in expected}) < 250


def test_join_returns_all_similar_pairs_and_exact_duplicates(spark):
    rows = sorted(generate_near_duplicates(Random(7)))
    canonical_ids = {}
    doc_sets = [(doc_id, shingles(text)) for doc_id, text in rows if text]
    id_pairs = [
        (doc_id, canonical_ids.setdefault(tokens, doc_id))
        for doc_id, tokens in doc_sets
    ]
    scored_pairs = (
        (high, low, len(a & b) / len(a | b))
        for (a, low), (b, high) in combinations(canonical_ids.items(), 2)
    )
    join = JaccardJoin(documents(spark, rows), SimilarityConfig(rare_documents=4))
    assert values(join.copies()) == [
        (high, low) for high, low in id_pairs if high != low
    ]
    assert values(join.pairs()) == sorted(
        pair for pair in scored_pairs if pair[2] >= 0.75
    )


@pytest.mark.parametrize("combination_size", [2, 3])
@pytest.mark.parametrize("threshold", [0.4, 0.75, 1])
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(
    threshold, combination_size
):
    rng = np.random.default_rng(9)
    similarity = SimilarityConfig(
        threshold=threshold, combination_size=combination_size
    )
    for _ in range(300):
        union_size = int(rng.integers(1, 300))
        tokens = rng.integers(0, 2**64, union_size, np.uint64)
        is_frequent = np.arange(union_size) >= rng.integers(0, union_size // 4 + 1)
        overlap = similarity.overlap(union_size)
        # Worst case: all non-shared tokens come before the shared ones.
        membership = np.append(
            rng.choice([1, 1, 2], union_size - overlap), [3] * overlap
        )
        left, right = (
            dict(
                zip(
                    *signatures(
                        tokens[mask], is_frequent[mask], int(mask.sum()), similarity
                    )
                )
            )
            for mask in (membership & 1 > 0, membership & 2 > 0)
        )
        assert any(
            min(left[key], right[key]) >= overlap for key in left.keys() & right.keys()
        )


def test_frequent_tokens_are_indexed_only_as_linear_number_of_combinations():
    tokens = np.random.default_rng(1).integers(0, 2**64, 20_000, np.uint64)
    signature_keys, _ = signatures(
        tokens, np.arange(20_000) >= 100, 20_000, SimilarityConfig()
    )
    assert set(signature_keys) & set(tokens) == set(tokens[:100])
    assert len(signature_keys) < 30_000


def test_similarity_threshold_is_inclusive(spark):
    words = random_text(Random(1), 13).split()
    rows = [
        (1, " ".join(words[:10])),
        (2, " ".join(words[:12])),
        (3, " ".join(words[:8])),
    ]
    assert values(find_similar_groups(documents(spark, rows))) == [
        (1, 6, 1),
        (2, 8, 1),
        (3, 4, 3),
    ]


def test_outliers_with_common_edits_are_not_verified_against_entire_cluster(
    spark, verified
):
    rng = Random(5)
    similarity = SimilarityConfig(rare_documents=2)
    base = random_text(rng, 150).split()

    def make_variant(num_edits: int) -> str:
        positions = rng.sample(range(len(base)), num_edits)
        return " ".join(
            "typo" if n in positions else word for n, word in enumerate(base)
        )

    rows = [(n, make_variant(n % 3 if n < 900 else 7)) for n in range(1000)]
    groups_df = find_similar_groups(documents(spark, rows), similarity)
    assert values(groups_df) == reference_groups(rows, similarity)
    assert sum(verified) < 2000


def test_verification_is_linear_for_large_clusters_and_shared_boilerplate(
    spark, verified
):
    rng = Random(3)
    base = random_text(rng, 100).split()
    boilerplate = random_text(rng, 80)

    def make_variant(num_edits: int) -> str:
        positions = rng.sample(range(len(base)), num_edits)
        return " ".join(
            random_text(rng, 1) if n in positions else word
            for n, word in enumerate(base)
        )

    # Every variant matches the original, which comes last, but few variants match each other.
    rows = [*((n, make_variant(2)) for n in range(1999)), (1999, make_variant(0))]
    rows += [(n, f"{boilerplate} {random_text(rng, 20)}") for n in range(2000, 4000)]
    groups = values(
        find_similar_groups(documents(spark, rows)), "doc_id", "component_id"
    )
    assert groups == [(n, 0 if n < 2000 else n) for n in range(4000)]
    assert sum(verified) <= 2000


def test_maximal_bucket_splitting_preserves_groups(spark, monkeypatch):
    overrides = {"_CROWD": 0, "_OVERSIZED": "true", "_AFFORDABLE_PAIRS": "max(0)"}
    overrides |= {"_FAMILY_SHARE": 2, "_MOST_GROWTH": 20}
    for name, value in overrides.items():
        monkeypatch.setattr(buckets, name, value)
    rows = generate_templated_documents(Random(2), 250, slots=7, wordings=3, words=6)
    expected = reference_groups(rows, SimilarityConfig(2, 0.7))
    assert (
        values(find_similar_groups(documents(spark, rows), SimilarityConfig(2, 0.7)))
        == expected
    )
    assert 30 < len({group for *_, group in expected}) < 200


def test_candidate_pairs_scale_linearly_for_templated_documents(spark, formed):
    for count in (1000, 2000):
        rows = generate_templated_documents(Random(count), count)
        rows += [(count + n, f"{text} and more") for n, text in rows[:20]]
        groups = values(find_similar_groups(documents(spark, rows)))
        assert groups == reference_groups(rows, SimilarityConfig())
    assert formed[1] < 2.6 * formed[0] and formed[1] < 100 * 2000


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = random_text(Random(4), 60)
    rows = [
        (3, f"{text} more"),
        (2, text),
        (2, text),
        (None, text),
        (5, None),
        (6, None),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id", "text") == [
        (None, text),
        (2, text),
        (5, None),
        (6, None),
    ]


def test_handles_empty_input(spark):
    assert find_similar_groups(documents(spark, [])).collect() == []
