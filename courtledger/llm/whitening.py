"""PCA whitening of embeddings using an incremental eigendecomposition.

Each partition computes its spectrum with centred rank-one updates, and a tree reduction merges the
spectra with further updates. A final pass projects all vectors onto the leading eigenvectors, and a
Rayleigh-Ritz step on the reduced covariance removes accumulated rounding error. Input vectors are
never shuffled, and the driver only collects matrices sized by the embedding dimension.

A vector is usable if it matches the model's dimension and all of its entries are finite.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.columns import add_columns, identifier
from courtledger.llm.arrays import as_lists, sum_over_batches
from courtledger.llm.frames import settle
from courtledger.llm.spectrum import EPSILON, Spectrum

BLOCK_ROWS = 10_000

_SPECTRUM_SCHEMA = "count bigint, numbers array<double>"
_SPECTRA_PER_MERGE = 16


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(float)


def _is_finite(column: str) -> Column:
    predicate = "(abs(CAST(entry AS DOUBLE)) < double('Infinity')) IS TRUE"
    return F.expr(f"forall({identifier(column)}, entry -> {predicate})")


@dataclass(frozen=True)
class Whitener:
    """PCA model of ``count`` vectors, with unit components as columns by descending variance."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / self.total_variance

    def is_usable(self, column: str) -> Column:
        """Return a predicate for whether the vector in ``column`` can be whitened."""
        size = F.size(identifier(column))
        return _is_finite(column) & (size == len(self.mean)) & (size > 0)

    def transform(self, column: str) -> Column:
        """Whiten the vector in ``column``, returning null if it is not usable."""
        projection = self.components / np.sqrt(self.variances)

        def project(vectors: pa.Array) -> pa.Array:
            valid_mask = vectors.is_valid().to_numpy(False)
            matrix = (
                vectors.flatten().to_numpy().reshape(valid_mask.sum(), len(self.mean))
            )
            flat_values = ((matrix - self.mean) @ projection).ravel()
            lists = as_lists(flat_values, valid_mask * len(self.variances))
            return pa.ListArray.from_arrays(
                lists.offsets, lists.values, mask=vectors.is_null()
            )

        vectors = F.when(
            self.is_usable(column), F.col(identifier(column)).cast("array<double>")
        )
        return F.arrow_udf(project, "array<double>")(vectors)


def _serialize_spectrum(spectrum: Spectrum) -> dict[str, pa.Array]:
    packed = np.vstack([spectrum.mean, spectrum.values, spectrum.vectors]).ravel()
    return {
        "count": pa.array([spectrum.count]),
        "numbers": as_lists(packed, [len(packed)]),
    }


def _deserialize_spectra(table: pa.Table, dimension: int) -> Iterator[Spectrum]:
    for count, packed in zip(table["count"].to_pylist(), table["numbers"]):
        matrix = packed.values.to_numpy().reshape(-1, dimension)
        yield Spectrum(count, matrix[0], matrix[1], matrix[2:])


def compute_incremental_spectrum(
    vectors: DataFrame, dimension: int, block_rows: int
) -> Spectrum:
    """Compute the spectrum of a single column of usable vectors. The input must not be empty."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            _to_matrix(batch[0][start : start + block_rows])
            for batch in batches
            for start in range(0, len(batch), block_rows)
        )
        spectrum = reduce(Spectrum.with_rows, blocks, Spectrum.empty(dimension))
        if spectrum.count:
            yield pa.record_batch(_serialize_spectrum(spectrum))

    def merge_spectra(table: pa.Table) -> pa.Table:
        merged = reduce(
            Spectrum.merge, _deserialize_spectra(table.sort_by("node"), dimension)
        )
        return pa.table(_serialize_spectrum(merged) | {"node": table["parent"][:1]})

    spectra = vectors.mapInArrow(fit_partition, _SPECTRUM_SCHEMA)
    spectra = settle(
        add_columns(spectra, {"node": "CAST(spark_partition_id() AS BIGINT)"})
    )
    while spectra.count() > 1:
        by_parent = add_columns(
            spectra, {"parent": f"node div {_SPECTRA_PER_MERGE}"}
        ).groupBy("parent")
        spectra = settle(
            by_parent.applyInArrow(merge_spectra, f"{_SPECTRUM_SCHEMA}, node bigint")
        )
    return next(_deserialize_spectra(spectra.toArrow(), dimension))


def _compute_covariance(
    vectors: DataFrame, centre: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute the covariance of a single vector column in ``basis``, centring before projection."""

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [np.ones(len(batch)), (_to_matrix(batch[0]) - centre) @ basis]
        )
        return augmented.T @ augmented

    sums = sum_over_batches(vectors, compute_moments, (basis.shape[1] + 1,) * 2)
    moments = sums / max(sums[0, 0], 1)
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])


def fit_whitener(
    df: DataFrame,
    column: str = "embedding",
    components: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> Whitener:
    """Fit the leading ``components`` (all by default) on the usable vectors in ``column``.

    The dimension is the most common length of the finite, non-empty vectors; ties go to the
    shortest. Rows are not deduplicated, and the population covariance is used. Zero-variance
    directions can't be whitened and are dropped, so empty or constant input yields no components.
    Components with equal variance form an arbitrary orthogonal basis of their eigenspace. Each
    component's largest-magnitude entry is positive. ``block_rows`` is the number of rows centred
    together and only affects performance.
    """
    finite_df = df.filter(_is_finite(column)).selectExpr(
        f"{identifier(column)} AS vector"
    )
    length_mode = F.mode(F.size("vector"), deterministic=True)
    dimension = finite_df.filter("size(vector) > 0").select(length_mode).first()[0]
    if dimension is None:
        return Whitener(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)
    usable_df = finite_df.filter(f"size(vector) = {dimension}")
    vectors = usable_df.selectExpr("CAST(vector AS ARRAY<DOUBLE>)")
    spectrum = compute_incremental_spectrum(vectors, dimension, block_rows)

    # Oversample the basis so that Rayleigh-Ritz also corrects the trailing components.
    num_components = dimension if components is None else components
    basis = np.linalg.qr(spectrum.vectors[:, ::-1][:, : 2 * num_components]).Q
    eigvals, eigvecs = np.linalg.eigh(
        _compute_covariance(vectors, spectrum.mean, basis)
    )
    top_indices = np.flatnonzero(
        eigvals > dimension * EPSILON * eigvals.max(initial=0)
    )[::-1][:num_components]
    axes = basis @ eigvecs[:, top_indices]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(top_indices))])
    total_variance = spectrum.values.sum() / spectrum.count
    return Whitener(
        spectrum.count, spectrum.mean, axes, eigvals[top_indices], total_variance
    )


def whiten(df: DataFrame, model: Whitener, column: str = "embedding") -> DataFrame:
    """Add or replace the ``whitened`` column, preserving all rows including duplicates."""
    return df.withColumn("whitened", model.transform(column))


def identity_error(df: DataFrame, model: Whitener, column: str = "embedding") -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    This measures numerical precision on the training data and drift on new data.
    """
    vectors = df.filter(model.is_usable(column)).select(identifier(column))
    covariance = _compute_covariance(
        vectors, model.mean, model.components / np.sqrt(model.variances)
    )
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
