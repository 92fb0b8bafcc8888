"""Filter a large table to the keys of a batch or request before any shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.columns import Expressions
from courtledger.operators.skew import lookup_join
from courtledger.sources.scratch import materialize_with_metrics

_MAX_IN_LIST_SIZE = 100
_MOST_BROADCAST_BYTES = 32 << 20
_BYTES_PER_ENTRY = 40


@dataclass(frozen=True)
class KeyFilter:
    """A filter on a set of key values that is pushed down to the table scan. Nulls never match.

    Small sets become an IN list and larger ones a range predicate, so the scan can skip
    non-matching pages of a sorted Parquet file. Rows within the range are then semi-joined with
    the keys in ``rows``, which are broadcast if their measured size allows.
    """

    column: str
    count: int
    condition: Column
    rows: DataFrame | None = None
    measured: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def listing(cls, column: str, values: Iterable[object]) -> KeyFilter:
        """Build an IN-list filter from explicit values, ignoring nulls."""
        values = [value for value in values if value is not None]
        return cls(column, len(values), F.col(column).isin(values))

    @classmethod
    def of(
        cls,
        df: DataFrame,
        column: str,
        path: str | None = None,
        also: Expressions | None = None,
    ) -> KeyFilter:
        """Build a filter by materializing ``df``, computing ``also`` aggregates in the same pass."""
        metric_aggs = {
            "count": "count(1)",
            "low": f"min({column})",
            "high": f"max({column})",
            "bytes": f"nvl(sum(octet_length(string({column})) + {_BYTES_PER_ENTRY}L), 0)",
        }
        materialized, metrics = materialize_with_metrics(
            df, {**metric_aggs, **(also or {})}, path
        )
        count, key = metrics["count"], F.col(column)
        if count > _MAX_IN_LIST_SIZE:
            condition = key.between(F.lit(metrics["low"]), F.lit(metrics["high"]))
        else:
            condition = key.isin(
                [row[0] for row in materialized.select(key).collect()] if count else []
            )
        return cls(column, count, condition, materialized, metrics)

    def among(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` that match one of the key values."""
        filtered = table.filter(self.condition)
        if self.rows is None or self.count <= _MAX_IN_LIST_SIZE:
            return filtered
        keys = self.rows.select(self.column)
        if self.measured["bytes"] <= _MOST_BROADCAST_BYTES:
            keys = F.broadcast(keys)
        return lookup_join(filtered, keys, [self.column], "left_semi")
