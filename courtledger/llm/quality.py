"""Positive-unlabelled (PU) quality classifier trained on trusted documents and web text.

Web text is a mixture of positive (high-quality) and negative documents. The class prior, its
positive fraction, comes from best bin estimation with a trusted-vs-web classifier (Garg et al.,
2021). The negative-class risk is the risk on web text minus the prior-weighted risk on trusted
text, and is clamped at zero during training (non-negative PU learning; Kiryo et al., 2017).

The risk is computed globally over all web text. At each Newton step, tasks sum the loss, gradient
and Hessian over their rows and the driver clamps the total, so partitioning doesn't affect the fit.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.llm.arrays import as_lists, apply_text_udf, sum_over_batches
from courtledger.llm.frames import settle
from courtledger.llm.text_features import FEATURES, SURFACE_FEATURES, extract_features

SAMPLE_SIZE = 20_000
RIDGE = 1e-3

_TRUSTED_QUANTILES = (0.02, 0.98)
_WEB_QUANTILES = (0.1, 0.9)
_MIN_RANGE_WIDTH = 0.05
# Word frequencies are small, so scale them up to keep the ridge penalty from suppressing them.
_WORD_SCALE = 3.0
_BINS = np.linspace(0, 0.9, 46)
# The ranker's ridge penalty is divided by the number of trusted rows.
_RANKER_RIDGE = 0.1
_MIN_IMPROVEMENT = 1e-9


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _to_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES)).astype(float)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on hashed word frequencies and out-of-range surface features.

    ``lows`` and ``highs`` hold two typical ranges per surface feature: trusted text and web text.
    """

    lows: np.ndarray
    highs: np.ndarray
    weights: np.ndarray | float = 0.0
    prior: float = 0.5

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: intercept, tanh of out-of-range distances, word frequencies."""
        surface, word_freqs = np.hsplit(features, [len(SURFACE_FEATURES)])
        deviations = (
            np.tanh(np.maximum(distance, 0) / np.maximum(high - low, _MIN_RANGE_WIDTH))
            for low, high in zip(self.lows, self.highs, strict=True)
            for distance in (low - surface, surface - high)
        )
        return np.column_stack(
            [np.ones(len(features)), *deviations, _WORD_SCALE * word_freqs]
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Score each feature row. A row-wise sum keeps the result independent of batching."""
        return _sigmoid((self.inputs(features) * self.weights).sum(axis=1))

    def score(self, text: Column | str) -> Column:
        """Score similarity to trusted text from 0 to 1. Nulls and texts without words score 0."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features = extract_features(texts)
            return pa.array(
                self.scores(features) * (features[:, FEATURES.index("log_words")] > 0)
            )

        return apply_text_udf(score_batch, "double", text)


def _pack_quadratic_expansion(
    value: float, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Pack a value, gradient and Hessian into one upper-triangular matrix that can be summed."""
    return np.triu(np.block([[value, gradient], [gradient[:, None], hessian]]))


def _expand_logistic_loss(
    inputs: np.ndarray, weights: np.ndarray, label: int
) -> np.ndarray:
    """Return the quadratic expansion of the total logistic loss for one label (1 or -1)."""
    margins = label * (inputs @ weights)
    error_probs = _sigmoid(-margins)
    scaled = inputs * np.sqrt(error_probs * (1 - error_probs))[:, None]
    return _pack_quadratic_expansion(
        np.logaddexp(0, -margins).sum(),
        -label * error_probs @ inputs,
        scaled.T @ scaled,
    )


def _build_web_risk(
    model: QualityModel, web_df: DataFrame
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function of the weights that expands the mean loss on web text labelled negative."""
    row_count = web_df.count()

    def compute_risk(weights: np.ndarray) -> np.ndarray:
        def compute_batch_loss(batch: pa.RecordBatch) -> np.ndarray:
            return _expand_logistic_loss(
                model.inputs(_to_matrix(batch["features"])), weights, -1
            )

        return (
            sum_over_batches(web_df, compute_batch_loss, (len(weights) + 1,) * 2)
            / row_count
        )

    return compute_risk


def _minimise_max_risk(
    compute_risks: Callable[[np.ndarray], list[np.ndarray]],
    num_weights: int,
    ridge: float,
) -> np.ndarray:
    """Return the weights that minimise the maximum of two convex risks plus a ridge penalty.

    Each Newton step descends on the convex combination that equalises the two risks, or on the
    larger one if it still dominates. A backtracking line search halves the step until the
    objective decreases enough.
    """

    def compute_penalised_risks(weights: np.ndarray) -> np.ndarray:
        penalty = _pack_quadratic_expansion(
            weights @ weights / 2, weights, np.eye(num_weights)
        )
        return np.array(compute_risks(weights)) + ridge * penalty

    weights, mixture = np.zeros(num_weights), 1.0
    expansions = compute_penalised_risks(weights)
    while True:
        values = expansions[:, 0, 0]
        gradients = expansions[:, 0, 1:]
        upper_hessian = (expansions[0] + mixture * (expansions[1] - expansions[0]))[
            1:, 1:
        ]
        step_a, step_b = -np.linalg.solve(
            upper_hessian + np.triu(upper_hessian, 1).T, gradients.T
        ).T
        value_diff = values[1] - values[0]
        grad_diff = gradients[1] - gradients[0]
        span = grad_diff @ (step_a - step_b)
        mixture = (
            np.clip((value_diff + grad_diff @ step_a) / span, 0, 1) if span > 0 else 1.0
        )
        step = step_a + mixture * (step_b - step_a)
        improvement = values.max() - (values + gradients @ step).max()
        while improvement > _MIN_IMPROVEMENT:
            expansions = compute_penalised_risks(weights + step)
            if expansions[:, 0, 0].max() < values.max() - improvement / 10_000:
                break
            step, improvement = step / 2, improvement / 2
        weights = weights + step
        if improvement <= _MIN_IMPROVEMENT:
            return weights


def _fit_ranker(
    model: QualityModel, trusted: np.ndarray, web_df: DataFrame
) -> QualityModel:
    inputs = model.inputs(trusted)
    web_risk = _build_web_risk(model, web_df)

    def compute_risks(weights: np.ndarray) -> list[np.ndarray]:
        return [
            _expand_logistic_loss(inputs, weights, 1) / len(inputs) + web_risk(weights)
        ] * 2

    weights = _minimise_max_risk(
        compute_risks, inputs.shape[1], _RANKER_RIDGE / len(inputs)
    )
    return replace(model, weights=weights)


def minimise_risk(
    model: QualityModel, trusted: np.ndarray, web_df: DataFrame
) -> QualityModel:
    """Fit the model at its prior by minimising non-negative PU risk on trusted and web features.

    Clamping the negative-class risk at zero gives the maximum of two functions: the positive-class
    risk and the unbiased total risk. Both are convex under the logistic loss, so there is a single
    minimum.
    """
    inputs = model.inputs(trusted)
    web_risk = _build_web_risk(model, web_df)

    def compute_risks(weights: np.ndarray) -> list[np.ndarray]:
        pos_loss, neg_loss = (
            model.prior / len(inputs) * _expand_logistic_loss(inputs, weights, y)
            for y in (1, -1)
        )
        return [pos_loss, pos_loss + web_risk(weights) - neg_loss]

    return replace(
        model, weights=_minimise_max_risk(compute_risks, inputs.shape[1], RIDGE)
    )


def _compute_web_ranges(web_df: DataFrame) -> np.ndarray:
    """Return each surface feature's range. Rounding limits the memory used by exact percentiles."""
    thousandths = (
        F.rint(F.col("features")[i] * 1000) for i in range(len(SURFACE_FEATURES))
    )
    ranges = web_df.select(
        *(F.percentile(values, _WEB_QUANTILES) for values in thousandths)
    ).first()
    return np.array(list(ranges)).T / 1000


def _estimate_prior(
    ranker: QualityModel, trusted: np.ndarray, web_df: DataFrame
) -> float:
    """Estimate the prior as the ratio of web to trusted fractions above the best threshold."""
    scores = ranker.scores(trusted)
    thresholds = np.unique(np.quantile(scores, _BINS, method="lower"))

    def assign_bins(features: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                thresholds, ranker.scores(_to_matrix(features)), side="right"
            )
        )

    bin_counts = np.zeros(len(thresholds) + 1)
    binned_df = web_df.select(
        F.arrow_udf(assign_bins, "bigint")("features").alias("bin")
    )
    for bin_index, count in binned_df.groupBy("bin").count().collect():
        bin_counts[bin_index] = count
    web_above = 1 - np.cumsum(bin_counts)[:-1] / bin_counts.sum()
    trusted_above = (scores >= thresholds[:, None]).mean(axis=1)
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * n)) for n in (bin_counts.sum(), len(scores))
    )
    best_bin = np.argmin((web_above + error_bound) / trusted_above)
    return float(np.clip(web_above[best_bin] / trusted_above[best_bin], 0.01, 0.99))


def _estimate_cross_fitted_prior(
    model: QualityModel, trusted: np.ndarray, web_df: DataFrame
) -> float:
    """Average the prior estimates of two folds, each scored by a ranker fitted on the other.

    Estimating on the ranker's own training rows would bias the prior low.
    """
    folds = [
        (trusted[n::2], web_df.filter(f"pmod(hash(features), 2) = {n}")) for n in (0, 1)
    ]
    if any(fold_df.isEmpty() for _, fold_df in folds):
        return model.prior
    return fmean(
        _estimate_prior(_fit_ranker(model, *train), *held_out)
        for train, held_out in (folds, folds[::-1])
    )


def _extract_distinct_features(docs: DataFrame) -> DataFrame:
    def extract_batch(texts: pa.Array) -> pa.Array:
        flat = extract_features(texts).astype(np.float32).ravel()
        return as_lists(flat, np.full(len(texts), len(FEATURES)))

    return settle(
        docs.select(
            apply_text_udf(extract_batch, "array<float>", "text").alias("features")
        ).distinct()
    )


def _sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows by hash. A prefilter limits the sort to about twice as many."""
    unit_hash = F.pmod(F.xxhash64(*df.columns), F.lit(1 << 53)) / (1 << 53)
    return df.filter(unit_hash * df.count() < 2 * size).orderBy(unit_hash).limit(size)


def _collect_feature_sample(features_df: DataFrame, size: int) -> np.ndarray:
    return _to_matrix(
        _sample_by_hash(features_df, size).toArrow()["features"].combine_chunks()
    )


def sample_trusted_documents(
    docs: DataFrame, trusted_ids: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Sample the documents of up to ``sample_size`` trusted ids for ``fit_quality_model``.

    Sampling the ids first bounds the broadcast size and avoids shuffling the texts.
    """
    matched_ids = settle(trusted_ids.select("doc_id").intersect(docs.select("doc_id")))
    return docs.join(
        F.broadcast(_sample_by_hash(matched_ids, sample_size)), "doc_id", "left_semi"
    )


def fit_quality_model(
    trusted_df: DataFrame, web_df: DataFrame, sample_size: int = SAMPLE_SIZE
) -> QualityModel:
    """Fit a model on the ``text`` of trusted and unlabelled documents. Duplicates count once.

    At most ``sample_size`` trusted rows are sampled by hash, which bounds the broadcast size. All
    web text is used for the ranges, the prior and the weights. With fewer than two trusted texts
    or no web text, the model is untrained and scores 0.5 for any text with words. If there is too
    little web text to split into two folds, the prior stays at 0.5.
    """
    trusted = _collect_feature_sample(
        _extract_distinct_features(trusted_df), sample_size
    )
    web_features = _extract_distinct_features(web_df)
    if len(trusted) < 2 or web_features.isEmpty():
        return QualityModel(*np.zeros((2, 2, len(SURFACE_FEATURES))))

    ranges = [
        np.quantile(trusted[:, : len(SURFACE_FEATURES)], _TRUSTED_QUANTILES, axis=0),
        _compute_web_ranges(web_features),
    ]
    model = QualityModel(*np.stack(ranges, axis=1))
    prior = _estimate_cross_fitted_prior(model, trusted, web_features)
    return minimise_risk(replace(model, prior=prior), trusted, web_features)


def classify_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or overwrite the ``score`` and ``predicted`` columns, keeping duplicate rows.

    Texts are scored without truncation. Empty input returns an empty DataFrame.
    """
    score = model.score("text")
    return docs.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})
