from __future__ import annotations

import pytest

from courtledger.llm.buckets import TokenSets


@pytest.fixture
def verified(monkeypatch):
    """Record how many distinct candidate pairs each step verifies against full token sets."""
    original, counts = TokenSets.verified, []

    def spy(token_sets, pairs_df):
        counts.append(pairs_df.distinct().count())
        return original(token_sets, pairs_df)

    monkeypatch.setattr(TokenSets, "verified", spy)
    return counts


@pytest.fixture
def formed(monkeypatch):
    """Record how many candidate pairs each within-bucket join generates before filtering."""
    original, counts = TokenSets.candidates, []

    def spy(token_sets, members_df):
        counts.append(members_df.selectExpr("nvl(sum(outsiders), 0)").first()[0])
        return original(token_sets, members_df)

    monkeypatch.setattr(TokenSets, "candidates", spy)
    return counts
