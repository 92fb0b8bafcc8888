"""Row numbers and rolling means over ordered series of any length.

A SQL window sends all rows of a key to one task. That is the cheapest plan for non-skewed keys, so
they use it. A hot key, one with more rows than a task's fair share, is split into slices across
the cluster instead. Both paths return the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.columns import (
    aggregate_by_key,
    add_columns,
    alias_expressions,
)
from courtledger.functions.numbers import ratio, round_half_up
from courtledger.operators.ranking import top_n_per_key
from courtledger.operators.skew import (
    lookup_join,
    rows_per_task,
    get_shuffle_partitions,
    sort_evenly,
)
from courtledger.sources.scratch import materialize

# With this many sampled rows per slice, a slice rarely reaches twice the average size.
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class OrderedWindow:
    """A skew-aware window, partitioned by ``key`` and sorted by ``order`` with nulls last.

    The methods take ``hot``, a predicate on the key from ``find_hot_keys``. It can be computed from
    a cheaper table than the input, since it only affects how the work is distributed.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    descending: tuple[str, ...] = ()

    def numbered(
        self,
        df: DataFrame,
        hot: Column | None,
        position_col: str,
        length: str | None = None,
    ) -> DataFrame:
        """Add a 1-based row number within each key and, optionally, the key's row count."""
        window_exprs = {
            "_position": f"CAST(row_number() OVER ({self._window}) AS BIGINT)",
            "_length": f"count(1) OVER ({self._window} "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
        }
        if hot is None:
            numbered = add_columns(df, window_exprs)
        else:
            non_skewed = add_columns(df.filter(~hot), window_exprs)
            numbered = non_skewed.unionByName(self._numbered_in_slices(df.filter(hot)))
        numbered = numbered.withColumnRenamed("_position", position_col)
        return (
            numbered.withColumnRenamed("_length", length)
            if length
            else numbered.drop("_length")
        )

    def trailing_means(
        self,
        df: DataFrame,
        hot: Column | None,
        mean_specs: Mapping[str, tuple[str, int]],
        sort: bool = False,
    ) -> DataFrame:
        """Add rounded rolling means of integer columns over the current and preceding rows.

        ``mean_specs`` maps each output column to its source column and window size. With ``sort``,
        the result is sorted by the key and then in window order. Evaluation is lazy, and a filter
        on the key is pushed down to the scan.
        """
        if hot is not None:
            lookback = max(size for _, size in mean_specs.values()) - 1
            non_skewed = add_columns(
                df.filter(~hot), {"_slice": "0", "_handed_on": "false"}
            )
            sliced = reduce(
                DataFrame.union, self._in_slices(df.filter(hot), lookback), non_skewed
            )
            slice_window = replace(self, key=(*self.key, "_slice"))
            averaged = slice_window.trailing_means(sliced, None, mean_specs, sort)
            return averaged.filter("NOT _handed_on").drop("_slice", "_handed_on")
        if sort:
            # Range partitioning by key suits both the window and the sort, so they share a shuffle.
            range_partitioned = df.repartitionByRange(*self.key)
            return _with_rolling_means(
                range_partitioned, self._window, mean_specs
            ).orderBy(*self._sort_columns)
        return _with_rolling_means(df, self._window, mean_specs)

    @property
    def _partition(self) -> str:
        return f"PARTITION BY {', '.join(self.key)}"

    @property
    def _order(self) -> str:
        sort_exprs = (
            f"{c} {'DESC' if c in self.descending else 'ASC'} NULLS LAST"
            for c in self.order
        )
        return f"ORDER BY {', '.join(sort_exprs)}"

    @property
    def _window(self) -> str:
        return f"{self._partition} {self._order}"

    @property
    def _sort_columns(self) -> list[Column | str]:
        order = (
            (
                F.desc_nulls_last(column)
                if column in self.descending
                else F.asc_nulls_last(column)
            )
            for column in self.order
        )
        return [*self.key, *order]

    def _numbered_in_slices(self, df: DataFrame) -> DataFrame:
        # Materialize the slices, because recomputing the sort could change partition boundaries.
        position_exprs = {
            "_slice": "spark_partition_id()",
            "_row": "monotonically_increasing_id()",
        }
        sliced = materialize(
            add_columns(sort_evenly(df, *self._sort_columns), position_exprs)
        )
        # Slices are contiguous, so there are fewer spans than hot keys and slices combined.
        span_key = [*self.key, "_slice"]
        span_offsets = aggregate_by_key(
            sliced, span_key, {"size": "count(1)", "last_row": "max(_row)"}
        ).selectExpr(
            f"struct({', '.join(span_key)}) AS _span",
            f"sum(size) OVER ({self._partition} ORDER BY _slice) - last_row AS _shift",
            f"sum(size) OVER ({self._partition}) AS _length",
        )
        return (
            add_columns(sliced, {"_span": f"struct({', '.join(span_key)})"})
            .join(F.broadcast(span_offsets), "_span")
            .selectExpr(*df.columns, "_row + _shift AS _position", "_length")
        )

    def _cuts(self, df: DataFrame, min_rows: int) -> DataFrame:
        """Return the sorted slice upper bounds, ``_cuts``, for each key too large for one task.

        Boundaries are sampled by hash, so they are deterministic. No key gets more slices than
        there are shuffle partitions, and each slice before a boundary has at least ``min_rows``.
        """
        spark = df.sparkSession
        sort_key = f"struct({', '.join(self.order)})"
        stride = max(_SAMPLES_PER_SLICE, min_rows)
        sampled = df.filter(
            f"pmod(xxhash64({sort_key}), {rows_per_task(spark)}) < {stride}"
        )
        samples_per_partition = (
            f"ceil(count(1) OVER ({self._partition}) / {get_shuffle_partitions(spark)})"
        )
        is_boundary = f"row_number() OVER ({self._window}) % greatest({stride}, {samples_per_partition}) = 0"
        flagged = add_columns(
            sampled.select(*self.key, *self.order).distinct(), {"_is_cut": is_boundary}
        )
        row_number = f"row_number() OVER ({self._window})"
        numbered = add_columns(flagged.filter("_is_cut"), {"_number": row_number})
        sorted_boundaries = (
            f"sort_array(collect_list(struct(_number, {sort_key} AS place))).place"
        )
        return aggregate_by_key(numbered, self.key, {"_cuts": sorted_boundaries})

    def _slice_number(self, max_boundaries: int) -> str:
        """Return SQL that counts the boundaries in ``_cuts`` before a row, using binary search."""
        boundary = "get(_cuts, passed + step - 1)"
        cases = " ".join(
            f"WHEN NOT {boundary}.{column} <=> {column} THEN {column} IS NULL "
            f"OR {boundary}.{column} {'>' if column in self.descending else '<'} {column}"
            for column in self.order
        )
        precedes_row = f"passed + step <= size(_cuts) AND CASE {cases} END"
        steps = ", ".join(
            str(1 << power) for power in reversed(range(max_boundaries.bit_length()))
        )
        merge_fn = f"(passed, step) -> IF({precedes_row}, passed + step, passed)"
        binary_search = f"aggregate(array({steps}), 0, {merge_fn})"
        return f"IF(_cuts IS NULL, 0, {binary_search})"

    def _in_slices(self, df: DataFrame, lookback: int) -> Iterator[DataFrame]:
        """Yield the rows with their ``_slice``, plus overlap rows flagged as ``_handed_on``.

        The overlap copies each slice's last ``lookback`` rows into the next slice. A boundary may
        fall between any two distinct rows, even within a day or a game.
        """
        (key,) = self.key
        reverse_order = [
            f"{column} {'ASC' if column in self.descending else 'DESC'} NULLS FIRST"
            for column in self.order
        ]
        slice_exprs = {
            "_slice": self._slice_number(get_shuffle_partitions(df.sparkSession))
        }
        # A key filter is pushed down to the boundary scan only through a plain equality, so null
        # keys get their own branch. Comparing arrays lets the optimizer prune it under such a filter.
        is_null_key = f"{key} IS NULL AND array({key}) = array(NULL)"
        for condition, join_key in (
            (f"{key} IS NOT NULL", key),
            (is_null_key, f"{key} IS NULL"),
        ):
            subset = df.filter(condition)
            boundaries = self._cuts(subset, lookback).selectExpr(
                f"{join_key} AS _series", "_cuts"
            )
            subset = add_columns(subset, {"_series": join_key})
            sliced = add_columns(
                lookup_join(subset, boundaries, ["_series"]), slice_exprs
            )
            yield sliced.selectExpr(*df.columns, "_slice", "false")
            split_key_rows = add_columns(
                lookup_join(subset, boundaries, ["_series"], "inner"), slice_exprs
            ).drop("_cuts")
            overlap = top_n_per_key(
                split_key_rows, [key, "_slice"], reverse_order, lookback, "_place"
            )
            yield overlap.selectExpr(*df.columns, "_slice + 1", "true")


def _with_rolling_means(
    df: DataFrame, window: str, mean_specs: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Add rolling means by differencing running totals, as Spark re-sums a sliding frame per row."""
    running_totals = {
        f"_{agg}_{column}": f"{agg}({column}) OVER ({window} ROWS UNBOUNDED PRECEDING)"
        for column, _ in mean_specs.values()
        for agg in ("sum", "count")
    }

    def frame_total_sql(total_col: str, size: int) -> str:
        return f"{total_col} - coalesce(lag({total_col}, {size:d}) OVER ({window}), 0)"

    unrounded = {
        name: ratio(
            frame_total_sql(f"_sum_{column}", size),
            frame_total_sql(f"_count_{column}", size),
        )
        for name, (column, size) in mean_specs.items()
    }
    rounded = {name: round_half_up(name, 1) for name in mean_specs}
    return add_columns(add_columns(df, running_totals), unrounded).selectExpr(
        *df.columns, *alias_expressions(rounded)
    )
