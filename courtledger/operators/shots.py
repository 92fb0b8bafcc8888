"""Shot location and accuracy aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtledger.functions.columns import aggregate_by_key
from courtledger.functions.numbers import mean, round_half_up
from courtledger.functions.text import month_key, month_label, month_start
from courtledger.season import Season

ZONE_KEY = ("shot_zone_basic", "shot_zone_area", "shot_zone_range", "shot_type")

# Zones that get their own percentage column. Backcourt and unknown zones count only in the total.
ZONE_SHARES = {
    "pct_restricted_area": "Restricted Area",
    "pct_paint_non_ra": "In The Paint (Non-RA)",
    "pct_midrange": "Mid-Range",
    "pct_corner_3_left": "Left Corner 3",
    "pct_corner_3_right": "Right Corner 3",
    "pct_above_break_3": "Above the Break 3",
}

# Bounds of the half court shown on charts, in tenths of a foot from the hoop.
_ON_COURT_CONDITION = "loc_x BETWEEN -250 AND 250 AND loc_y BETWEEN -47 AND 422"
GRID_CELL_SIZE = 20

_ACCURACY_AGGS = {
    "attempts": "count(1)",
    "makes": "sum(shot_made)",
    "fg_pct": round_half_up("sum(shot_made) / count(1)", 3),
}


def aggregate_team_zones(shots: DataFrame) -> DataFrame:
    """Aggregate attempts, makes, accuracy and mean distance by team and zone."""
    return aggregate_by_key(
        shots,
        ["team", *ZONE_KEY],
        {**_ACCURACY_AGGS, "avg_distance": mean("shot_distance")},
    )


def aggregate_game_zones(shots: DataFrame) -> DataFrame:
    """Aggregate attempts, makes and accuracy by game, team and zone."""
    return aggregate_by_key(
        shots, ["game_id", "game_date", "team", *ZONE_KEY], _ACCURACY_AGGS
    )


def compute_team_distribution(shots: DataFrame) -> DataFrame:
    """Compute the percentage of each team's attempts that come from each zone."""
    share_aggs = {
        column: round_half_up(
            f"count_if(shot_zone_basic = '{zone}') * 100 / count(1)", 1
        )
        for column, zone in ZONE_SHARES.items()
    }
    return aggregate_by_key(
        shots, ["team"], share_aggs | _ACCURACY_AGGS
    ).withColumnsRenamed(
        {
            "attempts": "total_attempts",
            "makes": "total_makes",
            "fg_pct": "overall_fg_pct",
        }
    )


def build_chart_grid(shots: DataFrame, cell_size: int = GRID_CELL_SIZE) -> DataFrame:
    """Bin each player's shots into square cells, for charts with too many to plot individually."""
    return aggregate_by_key(
        shots.filter(f"player_id IS NOT NULL AND {_ON_COURT_CONDITION}"),
        [
            "player_id",
            f"floor(loc_x / {cell_size:d}) AS cell_x",
            f"floor(loc_y / {cell_size:d}) AS cell_y",
        ],
        {
            "attempts": "count(1)",
            "makes": "count_if(shot_made = 1)",
            "misses": "count_if(shot_made = 0)",
        },
    )


def compute_month_coverage(shots: DataFrame, season: Season) -> DataFrame:
    """For each player with shot data, flag which months of the season have any shots."""
    months = {f"played_{month:%Y_%m}": f"DATE '{month}'" for month in season.months}
    month_flags = aggregate_by_key(
        shots.filter("player_id IS NOT NULL").selectExpr(
            "player_id", f"{month_start('game_date')} AS month"
        ),
        ["player_id"],
        {flag: f"bool_or(month = {month})" for flag, month in months.items()},
    )
    stack_args = ", ".join(
        f"{month_key(month)}, {month_label(month)}, {flag}"
        for flag, month in months.items()
    )
    return month_flags.selectExpr(
        "player_id",
        f"stack({len(months)}, {stack_args}) AS (month, month_label, has_data)",
    )
