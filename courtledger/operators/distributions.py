"""Percentiles, quantiles and distinct counts from small mergeable summaries.

Shot distances are whole feet and published averages have one decimal, so their histograms stay
small regardless of row count. A histogram is exact and cheaper than a quantile sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.columns import (
    aggregate_by_key,
    add_columns,
    alias_expressions,
)
from courtledger.functions.text import month_key, month_start
from courtledger.operators.players import MAIN_STATS

DISTANCE_PERCENTS = (25, 50, 75, 90)
# HyperLogLog sketches of 2^14 buckets have a standard error of 0.8%.
_SKETCH_BITS = 14


def _build_cumulative_histogram(
    df: DataFrame, key: Sequence[str], value_column: str
) -> DataFrame:
    """Build a histogram per key, with cumulative (``at_most``) and ``total`` row counts."""
    partition_clause = f"PARTITION BY {', '.join(key)}"
    return add_columns(
        aggregate_by_key(df, [*key, value_column], {"frequency": "count(1)"}),
        {
            "at_most": f"sum(frequency) OVER ({partition_clause} ORDER BY {value_column})",
            "total": f"sum(frequency) OVER ({partition_clause})",
        },
    )


def compute_player_percentiles(
    players: DataFrame, stats: Sequence[str] = MAIN_STATS
) -> DataFrame:
    """Compute, per player and stat, the fraction of players with an equal or lower average."""
    averages = players.unpivot("player_name", list(stats), "stat", "per_game").dropna()
    histogram = _build_cumulative_histogram(averages, ["stat"], "per_game")
    return averages.join(histogram, ["stat", "per_game"]).selectExpr(
        "player_name", "stat", "per_game", "at_most / total AS percentile"
    )


def compute_shot_distance_quantiles(
    shots: DataFrame, percentiles: Sequence[int] = DISTANCE_PERCENTS
) -> DataFrame:
    """Compute nearest-rank percentiles of shot distance for each team and month."""
    distances = shots.filter("shot_distance IS NOT NULL").selectExpr(
        "team", f"{month_start('game_date')} AS month", "shot_distance"
    )
    quantile_aggs = {
        f"p{percentile}": f"min(shot_distance) FILTER (WHERE at_most * 100 >= total * {percentile:d})"
        for percentile in percentiles
    }
    histogram = _build_cumulative_histogram(
        distances, ["team", "month"], "shot_distance"
    )
    by_month = aggregate_by_key(
        histogram, ["team", "month"], {"attempts": "max(total)", **quantile_aggs}
    )
    return by_month.withColumn("month", F.expr(month_key("month")))


def _hll_union_estimate_sql(sketch_column: str) -> str:
    # Force a merge: the estimate of an unmerged sketch depends on row order.
    merged = f"hll_union_agg({sketch_column}, true)"
    return f"hll_sketch_estimate(hll_union({merged}, {merged}, true))"


def active_players(box_scores: DataFrame) -> DataFrame:
    """Estimate distinct player and game counts per team, by month and with a 'season' rollup.

    The rollup merges the monthly sketches, avoiding a second pass over the data.
    """
    monthly = aggregate_by_key(
        box_scores.filter("team IS NOT NULL"),
        ["team", f"{month_start('game_date')} AS month"],
        {
            "lines": "count(1)",
            "players": f"hll_sketch_agg(player_id, {_SKETCH_BITS})",
            "games": f"hll_sketch_agg(game_id, {_SKETCH_BITS})",
        },
    )
    estimates = {
        "line_count": "sum(lines)",
        "players": _hll_union_estimate_sql("players"),
        "games": _hll_union_estimate_sql("games"),
    }
    grouped = monthly.groupingSets([["team", "month"], ["team"]], "team", "month")
    return grouped.agg(*map(F.expr, alias_expressions(estimates))).selectExpr(
        "team", f"coalesce({month_key('month')}, 'season') AS month", *estimates
    )
