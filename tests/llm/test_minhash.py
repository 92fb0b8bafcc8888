from __future__ import annotations

from math import comb
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from courtledger.llm import buckets
from courtledger.llm.minhash import MinHashConfig, minhash_dedup, find_minhash_groups
from tests.llm.corpus import documents, edge_case_documents, random_text
from tests.llm.similar import generate_near_duplicates, reference_groups
from tests.support import values

BIGRAM_MINHASH = MinHashConfig(shingle_words=2, threshold=0.8)


@pytest.mark.parametrize(
    ("minhash", "crowd"), [(BIGRAM_MINHASH, 4), (MinHashConfig(), 1000)]
)
def test_groups_match_all_pairs_reference(spark, monkeypatch, minhash, crowd):
    monkeypatch.setattr(buckets, "_CROWD", crowd)
    rows = generate_near_duplicates(Random(crowd)) + edge_case_documents(
        long_words=200_000
    )
    expected = reference_groups(rows, minhash)
    actual = values(find_minhash_groups(documents(spark, rows), minhash))
    assert actual == [(*row, row[0] == row[2]) for row in expected]
    assert 30 < len({group for *_, group in expected}) < 250


def test_signature_match_rate_approximates_jaccard_similarity():
    rng = Random(2)
    texts = [random_text(rng, 101, 10**9).split() for _ in range(400)]
    left_signatures, right_signatures = (
        BIGRAM_MINHASH.minima(
            *BIGRAM_MINHASH.shingle_sets(
                pa.array([" ".join(words[span]) for words in texts])
            )
        )
        for span in (slice(91), slice(10, None))
    )
    matches = left_signatures == right_signatures
    band_matches = matches.reshape(
        len(texts), BIGRAM_MINHASH.bands, BIGRAM_MINHASH.band_rows
    ).all(axis=2)
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert band_matches.mean() == pytest.approx(0.8**BIGRAM_MINHASH.band_rows, abs=0.02)
    assert (
        band_matches.any(axis=1).all()
        and (~matches).sum(axis=1).max() <= BIGRAM_MINHASH.most_disagreements
    )


def test_banding_and_verification_meet_false_negative_bound():
    def tail_probability(max_mismatches: int) -> float:
        counts = range(max_mismatches + 1, BIGRAM_MINHASH.hashes + 1)
        return sum(
            comb(BIGRAM_MINHASH.hashes, n) * 0.2**n * 0.8 ** (BIGRAM_MINHASH.hashes - n)
            for n in counts
        )

    assert (
        tail_probability(BIGRAM_MINHASH.most_disagreements)
        <= 1e-6
        < tail_probability(BIGRAM_MINHASH.most_disagreements - 1)
    )
    assert (1 - 0.8**BIGRAM_MINHASH.band_rows) ** BIGRAM_MINHASH.bands <= 1e-6
    assert (
        MinHashConfig(threshold=1).bands,
        MinHashConfig(threshold=1).most_disagreements,
    ) == (1, 0)
    with pytest.raises(ValueError, match="threshold"):
        MinHashConfig(threshold=0)


def test_signatures_are_independent_of_batching():
    texts = pa.array(["", "One", "a b c a b", " ", "x y"])
    unbatched = [
        BIGRAM_MINHASH.minima(*BIGRAM_MINHASH.shingle_sets(texts[n : n + 1]))
        for n in range(len(texts))
    ]
    assert np.array_equal(
        np.vstack(unbatched), BIGRAM_MINHASH.minima(*BIGRAM_MINHASH.shingle_sets(texts))
    )


def test_pair_count_is_linear_for_duplicates_near_duplicates_and_boilerplate(
    spark, verified, formed
):
    rng = Random(3)
    base_words = random_text(rng, 100).split()
    boilerplate = random_text(rng, 80)

    def make_variant(num_edits: int) -> str:
        positions = rng.sample(range(len(base_words)), num_edits)
        return " ".join(
            random_text(rng, 1) if n in positions else word
            for n, word in enumerate(base_words)
        )

    # Every variant matches the original, which comes last, but few variants match each other.
    rows = [*((n, make_variant(5)) for n in range(1999)), (1999, make_variant(0))]
    rows += [(n, f"{boilerplate} {random_text(rng, 20)}") for n in range(2000, 4000)]
    rows += [(n, "The same text") for n in range(4000, 6000)]
    groups = values(
        find_minhash_groups(documents(spark, rows), BIGRAM_MINHASH),
        "doc_id",
        "component_id",
    )
    assert groups == [(n, 0 if n < 2000 else min(n, 4000)) for n in range(6000)]
    assert sum(verified) < len(rows) and sum(formed) < 10 * len(rows)


def test_dedup_keeps_one_row_per_group_with_inclusive_threshold(spark):
    words = random_text(Random(1), 11).split()
    short_text, text, long_text = (" ".join(words[:size]) for size in (7, 9, 11))
    rows = [
        (3, long_text),
        (2, text),
        (2, text),
        (4, short_text),
        (None, text),
        (5, None),
        (6, ""),
    ]
    docs = documents(spark, rows)
    deduped_df = minhash_dedup(docs, BIGRAM_MINHASH)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id") == [(None,), (2,), (4,), (5,), (6,)]


def test_empty_input(spark):
    assert find_minhash_groups(documents(spark, [])).collect() == []
