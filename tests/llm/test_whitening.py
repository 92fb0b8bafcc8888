from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pytest

from courtledger.llm.digests import compute_whitened_coordinates
from courtledger.llm.spectrum import Spectrum, rank_one_update
from courtledger.llm.whitening import (
    identity_error,
    compute_incremental_spectrum,
    fit_whitener,
    whiten,
)
from tests.support import frame, values


def vectors(spark, embeddings, element_type="double"):
    records = [
        {"vec_id": vec_id, "embedding": embedding}
        for vec_id, embedding in enumerate(embeddings)
    ]
    return frame(spark, f"vec_id long, embedding array<{element_type}>", records)


def scatter_matrix(rows: np.ndarray) -> np.ndarray:
    centred = rows - rows.mean(axis=0)
    return centred.T @ centred


def assert_decomposes(eigenvalues, eigenvectors, matrix, tolerance=1e-13):
    scale = np.abs(matrix).max()
    assert np.all(np.diff(eigenvalues) >= 0)
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() < tolerance
    reconstructed = eigenvectors * eigenvalues @ eigenvectors.T
    assert np.abs(reconstructed - matrix).max() <= tolerance * scale


@pytest.mark.parametrize("kind", ["spread", "equal", "close", "graded", "zero"])
def test_rank_one_update_decomposes_updated_matrix(kind):
    rng = np.random.default_rng(1)
    for _ in range(200):
        size = int(rng.integers(1, 24))
        eigenvalues = {
            "spread": rng.random(size),
            "equal": rng.integers(0, 3, size).astype(float),
            "close": 1 + rng.random(size) * 10.0 ** rng.integers(-17, -8),
            "graded": 10.0 ** rng.integers(-20, 20, size),
            "zero": np.zeros(size),
        }[kind]
        eigenvalues = np.sort(eigenvalues)
        basis = np.linalg.qr(rng.normal(size=(size, size))).Q
        coefficients = rng.normal(size=size) * rng.choice(
            [0, 1e-16, 1e-8, 1, 1, 1], size
        )
        update_vector = basis @ coefficients * 10.0 ** rng.integers(-8, 8)
        matrix = basis * eigenvalues @ basis.T + np.outer(update_vector, update_vector)
        assert_decomposes(*rank_one_update(eigenvalues, basis, update_vector), matrix)


@pytest.mark.parametrize("block_rows", [1, 7, 300])
def test_block_updates_and_merges_match_full_spectrum(block_rows):
    rng = np.random.default_rng(2)
    rows = (
        rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) + np.arange(300)[:, None]
    )

    def compute_spectrum(partition: np.ndarray) -> Spectrum:
        blocks = np.split(partition, range(block_rows, len(partition), block_rows))
        return reduce(Spectrum.with_rows, blocks, Spectrum.empty(12))

    merged = reduce(Spectrum.merge, map(compute_spectrum, np.split(rows, [1, 5, 200])))
    assert merged.count == 300 and np.allclose(merged.mean, rows.mean(axis=0))
    assert_decomposes(merged.values, merged.vectors, scatter_matrix(rows), 1e-12)


def test_tree_reduced_spectrum_is_accurate_before_refinement(spark):
    rows = np.random.default_rng(3).normal(size=(500, 6))
    partitioned_df = vectors(spark, rows.tolist()).select("embedding").repartition(20)
    spectrum = compute_incremental_spectrum(partitioned_df, 6, block_rows=10)
    assert_decomposes(spectrum.values, spectrum.vectors, scatter_matrix(rows), 1e-12)


def test_coordinates_match_reference_pca_with_large_offset(spark):
    rng = np.random.default_rng(4)
    points = (rng.normal(size=(200, 9)) * np.arange(3, 30, 3)).astype(int) + 10**9
    points = np.vstack([points, *[points[:1]] * 100])
    invalid_vectors = [None, [], [None, *range(8)], [1, 2, 3]]
    actual = compute_whitened_coordinates(
        vectors(spark, points.tolist() + invalid_vectors, "long"), 4
    )
    actual = actual.toPandas().sort_values(["vec_id", "component"])

    scaled_deviations = 300 * points - points.sum(axis=0)
    variances, axes = (
        part[..., ::-1]
        for part in np.linalg.eigh(scatter_matrix(scaled_deviations / 300) / 300)
    )
    expected = scaled_deviations / 300 @ axes[:, :4] / np.sqrt(variances[:4])
    whitened = actual.whitened.to_numpy().reshape(300, 4)
    assert np.allclose(
        whitened, expected * np.sign(whitened[0] * expected[0]), atol=1e-7
    )
    assert np.allclose(actual.explained[:4], variances[:4] / variances.sum(), rtol=1e-7)
    assert list(actual.deviation[::4]) == list((scaled_deviations**2).sum(axis=1))
    assert list(actual.component[:4]) == [1, 2, 3, 4] and set(actual.n) == {300}
    assert actual.identity_error.max() < 1e-12


def test_whiten_keeps_invalid_rows_and_drops_zero_variance_components(spark):
    collinear_vectors = [[step, 2.0 * step, 0.1] for step in (-1.0, 1.0)]
    invalid_vectors = [
        None,
        [math.nan, 0, 0],
        [math.inf, 0, 0],
        [None, 0, 0],
        [1.0],
        [],
    ]
    df = vectors(spark, collinear_vectors + invalid_vectors).selectExpr(
        "*", "1 AS whitened", "2 AS vector"
    )
    model = fit_whitener(df)
    whitened_df = whiten(df, model)
    assert whitened_df.columns == df.columns
    expected = [[pytest.approx(-1)], [pytest.approx(1)], *[None] * len(invalid_vectors)]
    assert [row.whitened for row in whitened_df.orderBy("vec_id").collect()] == expected
    assert identity_error(
        vectors(spark, [[0, 0, 0], [4, 8, 0]]), model
    ) == pytest.approx(3)


@pytest.mark.parametrize("rows", [[], [None], [[7, 7]], [[2**62, 1]] * 5])
def test_zero_variance_input_returns_no_coordinates(spark, rows):
    assert values(compute_whitened_coordinates(vectors(spark, rows, "long"), 32)) == []
