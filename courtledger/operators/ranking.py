"""Top-N selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from courtledger.functions.columns import add_columns

# Takes (rows, key, order) and keeps the first row per key in that order.
DeduplicateFn = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per key by the SQL sort expressions, numbered from 1 in ``place``.

    Spark applies the limit both before and after the shuffle, so each task shuffles at most ``n``
    rows of a hot key. Null key values are treated as equal.
    """
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order)})"
    )
    top_rows = add_columns(rows, {"_number": row_number_sql}).filter(
        f"_number <= {n:d}"
    )
    return add_columns(top_rows, {place: "CAST(_number AS BIGINT)"}).drop("_number")


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = ("arrival_no",)
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order`` (the earliest arrival by default)."""
    return top_n_per_key(rows, key, order, 1, "_place").drop("_place")


def first_per_key_clustered(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    *,
    cluster: str,
    hot: Column | None,
) -> DataFrame:
    """Like ``first_per_key``, but also partition by the ``cluster`` key column in the same shuffle.

    Rows matching the ``hot`` predicate from ``find_hot_keys`` stay spread across all partitions.
    """
    if hot is None:
        return first_per_key(rows.repartition(cluster), key, order)
    non_hot_rows = first_per_key(rows.filter(~hot).repartition(cluster), key, order)
    return non_hot_rows.union(first_per_key(rows.filter(hot), key, order))
