from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest

from courtledger.llm.lm_scoring import LanguageModel
from tests.llm.corpus import (
    ascii_lower,
    documents,
    sort_rows,
    edge_case_documents,
    random_text,
    split_words,
)
from tests.llm.plain_ppm import ReferencePPM
from tests.support import values

COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def normalise_text(text: str | None) -> str:
    return " ".join(split_words(ascii_lower(text)))


def tokenize(text: str | None) -> list[str | None]:
    return [*split_words(ascii_lower(text)), None]


def reference_scores(train_rows, rows, order: int) -> list:
    model = ReferencePPM((normalise_text(text) for _, text in train_rows), order)
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    scored = (
        (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            counts.total(),
            sum(
                math.log10((counts[token] + 1) / smoothed_total)
                for token in tokenize(text)
            ),
            model.log_probability(normalise_text(text)),
        )
        for doc_id, text in rows
    )
    return [
        (*row[:4], *(pytest.approx(x, rel=1e-9) for x in row[4:]))
        for row in sort_rows(scored)
    ]


@pytest.mark.parametrize(
    ("order", "broadcast_entries"), [(4, [10**6, 300]), (0, [0]), (6, [50])]
)
def test_scores_match_reference_ppm_for_any_broadcast_limit(
    spark, order, broadcast_entries
):
    rng = Random(6)
    train_rows = [
        (n, random_text(rng, 30, vocabulary=150)) for n in range(20)
    ] + edge_case_documents(50)[3:9]
    rows = [
        *train_rows[:3],
        (50, random_text(rng, 60, vocabulary=300).upper()),
        *edge_case_documents(200),
    ]
    model = LanguageModel.train(documents(spark, train_rows), order)
    for broadcast_limit in broadcast_entries:
        scores = model.score(documents(spark, rows), broadcast_limit)
        assert values(scores, *COLUMNS) == reference_scores(train_rows, rows, order)


def test_long_text_is_not_truncated_in_training_or_scoring(spark):
    rows = [(1, random_text(Random(7), 60_000, vocabulary=50) + " the very end")]
    model = LanguageModel.train(documents(spark, rows), order=2)
    assert values(model.score(documents(spark, rows)), *COLUMNS) == reference_scores(
        rows, rows, 2
    )


def test_next_byte_probabilities_sum_to_one_for_any_context(spark):
    model = LanguageModel.train(
        documents(spark, [(1, "abracadabra alakazam")]), order=2
    )
    contexts = ", ".join(
        str(int.from_bytes(b"\x01" + pair)) for pair in (b"ab", b"qa", b"qq")
    )
    ngrams_df = spark.range(256).selectExpr(
        "id", f"explode(array({contexts})) AS known"
    )
    log_probs_df = model.tree.walk(ngrams_df.selectExpr("known * 256L + id AS key"))
    probs_df = log_probs_df.selectExpr(
        "key div 256 AS context", "pow(10, log_probability) AS chance"
    )
    totals = dict(values(probs_df.groupBy("context").sum("chance")))
    assert list(totals.values()) == pytest.approx([1, 1, 1])


def test_empty_training_and_scoring_inputs(spark):
    model = LanguageModel.train(documents(spark, []))
    rows = [(1, "two words"), (2, None)]
    assert values(model.score(documents(spark, rows)), *COLUMNS) == reference_scores(
        [], rows, 4
    )
    assert model.score(documents(spark, [])).collect() == []
