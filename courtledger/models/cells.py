"""Partition a low-dimensional space into cells with a bounded number of points."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from courtledger.functions.columns import aggregate_by_key, add_columns
from courtledger.operators.skew import lookup_join
from courtledger.sources.scratch import materialize, materialize_with_metrics

_MAX_CHILD_CELLS = 16


def _cuts(points: DataFrame, axes: Sequence[str], limit: int) -> DataFrame:
    """Return each oversized cell's highest-variance ``axis`` and its split points (``cuts``)."""
    percentiles = ", ".join(
        str(i / _MAX_CHILD_CELLS) for i in range(1, _MAX_CHILD_CELLS)
    )
    axis_stats = ", ".join(
        f"""struct(max({name}) > min({name}) AS varies, var_pop({name}) AS width, {index} AS axis,
            min({name}) AS low, max({name}) AS high,
            percentile_approx({name}, array({percentiles}), 200) AS quantiles)"""
        for index, name in enumerate(axes)
    )
    cells = aggregate_by_key(
        points, ["cell"], {"size": "count(1)", "widest": f"greatest({axis_stats})"}
    )
    oversized = cells.filter(f"size > {limit:d} AND widest.varies").select(
        "cell", "size", "widest.*"
    )
    stride = (
        f"greatest({_MAX_CHILD_CELLS} / pow(2, ceil(log2(1.1 * size / {limit:d}))), 1)"
    )
    candidates = (
        f"filter(quantiles, (cut, no) -> (no + 1) % {stride} = 0 AND cut < high)"
    )
    # Fall back to the midpoint so the cell still splits when most points equal the maximum.
    splits = f"IF(size({candidates}) > 0, array_distinct({candidates}), array((low + high) / 2))"
    return oversized.selectExpr("cell", "axis", f"{splits} AS cuts")


def _assign_to_child_cells(
    df: DataFrame, splits: DataFrame, axes: Sequence[str], radius: str
) -> DataFrame:
    """Assign each row of a split cell to every child cell within ``radius``."""
    coordinate = f"array({', '.join(axes)})[axis]"
    first, last = (
        f"array_size(filter(cuts, cut -> cut < {coordinate} {op} {radius}))"
        for op in "-+"
    )
    child_exprs = {"part": f"explode_outer(sequence({first}, {last}))"}
    passthrough_columns = (name for name in df.columns if name != "cell")
    return add_columns(lookup_join(df, splits, ["cell"]), child_exprs).selectExpr(
        *passthrough_columns, "IF(part IS NULL, cell, xxhash64(cell, part)) AS cell"
    )


@dataclass(frozen=True)
class SpatialIndex:
    """Space-partitioning tree: points labelled by ``cell``, plus one split table per level."""

    points: DataFrame
    axes: Sequence[str]
    levels: list[DataFrame]

    @classmethod
    def fit(cls, points: DataFrame, axes: Sequence[str], limit: int) -> SpatialIndex:
        """Split cells at quantiles until each has at most ``limit`` points or only duplicates."""
        points = add_columns(points, {"cell": "0L"})
        levels = []
        while True:
            points = materialize(points)
            splits, metrics = materialize_with_metrics(
                _cuts(points, axes, limit), {"cells": "count(1)"}
            )
            if not metrics["cells"]:
                return cls(points, axes, levels)
            points = _assign_to_child_cells(points, splits, axes, "0")
            levels.append(splits)

    def reached(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and ``cell`` that may contain a point within its ``radius``."""
        queries = add_columns(queries, {"cell": "0L"})
        for splits in self.levels:
            queries = _assign_to_child_cells(queries, splits, self.axes, "radius")
        return queries
