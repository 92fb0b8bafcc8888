"""Test the quality classifier, using deliberately corrupted texts as low-quality examples."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from courtledger.llm import quality
from courtledger.llm.quality import (
    RIDGE,
    QualityModel,
    classify_quality,
    fit_quality_model,
    minimise_risk,
    sample_trusted_documents,
)
from courtledger.llm.text_features import FEATURES, SURFACE_FEATURES, extract_features
from tests.llm.corpus import documents, edge_case_documents
from tests.support import frame, values


def good_text(dice: Random) -> str:
    def random_word() -> str:
        return "".join(dice.choices("etaoinshrd", k=dice.randint(2, 8)))

    sentences = (
        " ".join(random_word() for _ in range(12)) for _ in range(dice.randint(3, 12))
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def bad_text(dice: Random) -> str:
    text = good_text(dice)
    return dice.choice([text.upper(), text.replace(" ", " $$ "), text[:20] * 30])


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(10)
    web = [good_text(rng) for _ in range(700)] + [bad_text(rng) for _ in range(300)]
    trusted = [good_text(rng) for _ in range(400)] + [None]
    web_with_duplicates = web + web[-1:] * 500
    dfs = (
        documents(spark, enumerate(texts)) for texts in (trusted, web_with_duplicates)
    )
    return fit_quality_model(*dfs, sample_size=600)


def test_classifies_quality_without_negative_labels(spark, model):
    rng = Random(11)
    rows = [(n % 2, (good_text if n % 2 else bad_text)(rng)) for n in range(400)]
    predictions = values(
        classify_quality(documents(spark, rows), model), "doc_id", "predicted"
    )
    assert sum(label == predicted for label, predicted in predictions) >= 392
    assert model.prior == pytest.approx(0.7, abs=0.05)


def test_identifies_trusted_texts_from_vocabulary_alone(spark):
    rng = Random(12)

    def make_rows(count: int, word: str, label: int = 0):
        return [
            (label, good_text(rng).replace(".", f" {word} {word} ."))
            for _ in range(count)
        ]

    web_df = documents(spark, make_rows(300, "thus") + make_rows(300, "sale"))
    fitted_model = fit_quality_model(documents(spark, make_rows(200, "thus")), web_df)
    held_out_df = documents(spark, make_rows(50, "thus", 1) + make_rows(50, "sale"))
    assert (
        classify_quality(held_out_df, fitted_model).filter("predicted = doc_id").count()
        >= 98
    )


def test_model_is_independent_of_web_text_partitioning(spark):
    rng = Random(13)
    rows = [
        (int(n % 3 > 0), (good_text if n % 3 else bad_text)(rng)) for n in range(2400)
    ]
    trusted_df = documents(spark, [(1, good_text(rng)) for _ in range(400)])
    web_df = documents(spark, rows[:2000])
    held_out_df = documents(spark, rows[2000:])
    single_partition, multi_partition = (
        fit_quality_model(trusted_df, web_df.repartition(n)) for n in (1, 5)
    )
    assert single_partition.weights == pytest.approx(multi_partition.weights)
    assert (
        classify_quality(held_out_df, single_partition)
        .filter("predicted = doc_id")
        .count()
        >= 392
    )


def test_scores_every_edge_case_row(spark, model):
    rows = edge_case_documents(long_words=300_000)
    actual = values(
        classify_quality(documents(spark, rows), model), "text", "score", "predicted"
    )
    assert len(actual) == len(rows) and len(set(actual)) == len(
        {text for _, text in rows}
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in actual
    )
    assert {score for text, score, _ in actual if not (text or "").strip()} == {0}
    assert classify_quality(documents(spark, []), model).collect() == []


def random_features(num_rows: int, mean: float, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(mean, 0.05, (num_rows, len(FEATURES)))


def make_features_df(spark, features: np.ndarray):
    return frame(
        spark,
        "features array<double>",
        [{"features": row} for row in features.tolist()],
    )


@pytest.mark.parametrize(
    ("prior", "rows", "clamped"), [(0.6, 20, True), (0.2, 400, False)]
)
def test_weights_match_reference_optimiser_for_any_partition_count(
    spark, prior, rows, clamped
):
    model = QualityModel(*np.zeros((2, 2, len(SURFACE_FEATURES))), prior=prior)
    trusted = random_features(rows, 0.01, 1)
    web = np.vstack([random_features(rows, 0.01, 2), random_features(rows, -0.01, 3)])
    positives = model.inputs(trusted)
    unlabelled = model.inputs(web)

    def negative_loss_and_grad(
        inputs: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        margins = inputs @ weights
        probabilities = 1 / (1 + np.exp(-margins))
        return np.logaddexp(0, margins).mean(), probabilities @ inputs / len(inputs)

    # Gradient descent with momentum, scaling the negative-class risk by a multiplier in [0, 1].
    # If a multiplier of 1 would push that risk below zero, bisection finds one that holds it at zero.
    weights, velocity, multiplier = np.zeros(positives.shape[1]), 0, 0.5
    for bisection_step in range(2, 22):
        for _ in range(600):
            web_loss, web_grad = negative_loss_and_grad(unlabelled, weights)
            trusted_loss, trusted_grad = negative_loss_and_grad(positives, weights)
            grad = prior * negative_loss_and_grad(-positives, weights)[
                1
            ] + multiplier * (web_grad - prior * trusted_grad)
            velocity = 0.95 * velocity - 0.6 * (grad + RIDGE * weights)
            weights = weights + velocity
        negative_risk = web_loss - prior * trusted_loss
        multiplier += np.sign(negative_risk) / 2**bisection_step
    assert abs(negative_risk) < 1e-3 if clamped else negative_risk > 0.01

    for num_partitions in (1, 7):
        fitted_model = minimise_risk(
            model, trusted, make_features_df(spark, web).repartition(num_partitions)
        )
        assert fitted_model.weights == pytest.approx(weights, abs=1e-4)


def test_prior_matches_reference_best_bin_estimate(spark):
    ranker = QualityModel(*np.zeros((2, 2, len(SURFACE_FEATURES))), weights=0.01)
    trusted = random_features(300, 0.01, 4)
    web = np.vstack([random_features(600, 0.01, 5), random_features(400, -0.01, 6)])
    trusted_scores = sorted(ranker.scores(trusted))
    web_scores = ranker.scores(web)
    error_bound = np.sqrt(np.log(40) / 600) + np.sqrt(np.log(40) / 2000)
    tail_fractions = [
        (np.mean(web_scores >= trusted_scores[index]), 1 - index / 300)
        for index in (percentile * 299 // 100 for percentile in range(0, 91, 2))
    ]
    web_fraction, trusted_fraction = min(
        tail_fractions, key=lambda pair: (pair[0] + error_bound) / pair[1]
    )
    actual = quality._estimate_prior(ranker, trusted, make_features_df(spark, web))
    assert (
        actual == pytest.approx(web_fraction / trusted_fraction)
        and abs(actual - 0.6) < 0.06
    )


def test_features_match_hand_computed_values():
    features = dict(
        zip(FEATURES, extract_features(pa.array(["", "Go go go GO 7!\n\nx\nx"]))[1])
    )
    assert features["capitals"] == 3 / 19 and features["exclamations"] == 1 / 19
    assert features["repeated_words"] == 4 / 7 and features["commonest_word"] == 3 / 7
    assert features["repeated_triples"] == 1 / 5 and features["repeated_lines"] == 1 / 3


def test_trusted_sample_uses_only_listed_ids_present_in_corpus(spark):
    docs = documents(spark, [(None, "no id"), *((n, "text") for n in range(300))])
    trusted_ids = spark.range(0, 100_000, 2).toDF("doc_id")
    sampled_ids = values(
        sample_trusted_documents(docs, trusted_ids.union(trusted_ids), 50), "doc_id"
    )
    assert len(sampled_ids) == 50 and all(doc_id % 2 == 0 for (doc_id,) in sampled_ids)


def test_single_web_document_uses_default_prior(spark):
    trusted_df = documents(spark, [(1, "One text."), (2, "And another, longer one.")])
    assert fit_quality_model(trusted_df, documents(spark, [(3, "$$$")])).prior == 0.5


def test_empty_training_data_gives_neutral_score(spark):
    empty_model = fit_quality_model(documents(spark, []), documents(spark, []))
    assert values(
        classify_quality(documents(spark, [(1, "a")]), empty_model), "score"
    ) == [(0.5,)]
