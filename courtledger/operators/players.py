"""Season statistics for each player.

Most are computed per stint: a combination of player name, id and team. A traded player has one
stint per team. Box-score lines are aggregated before being joined to player profiles and teams.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions import metrics
from courtledger.functions.columns import (
    Expressions,
    aggregate_by_key,
    add_columns,
    alias_expressions,
)
from courtledger.functions.numbers import mean, ratio, round_half_up, null_if_nan
from courtledger.operators.league import with_team_details
from courtledger.operators.series import OrderedWindow
from courtledger.operators.skew import find_hot_keys, lookup_join

STINT_KEY = ("player_name", "player_id", "team")
MAIN_STATS = ("pts", "reb", "ast", "stl", "blk")
FORM_STATS = ("pts", "reb", "ast")
PERCENTAGE_STATS = ("fg_pct", "fg3_pct", "ft_pct")
SHOOTING_STATS = (
    "fgm",
    "fga",
    "fg_pct",
    "fg3m",
    "fg3a",
    "fg3_pct",
    "ftm",
    "fta",
    "ft_pct",
)
COUNTING_STATS = (
    *MAIN_STATS,
    "tov",
    *(stat for stat in SHOOTING_STATS if stat not in PERCENTAGE_STATS),
)

# Minimum sample size for a meaningful estimate of a player's variance.
MIN_GAMES_FOR_CONSISTENCY = 10
ROLLING_GAMES = (5, 10, 15)

# Partition by name so a trade doesn't reset the window. Columns after game_date are tie-breakers.
FORM_WINDOW = OrderedWindow(
    ("player_name",), ("game_date", "game_id", "player_id", "team", *FORM_STATS)
)


def stat_value_sql(stat: str) -> str:
    """Return SQL for a box-score column's value, treating NaN as null."""
    return stat if stat in COUNTING_STATS else null_if_nan(stat)


def stat_mean_sql(stat: str) -> str:
    """Return SQL for a stat's rounded mean. Percentages are unweighted means of per-game values."""
    return mean(stat_value_sql(stat), 3 if stat in PERCENTAGE_STATS else 1)


MEAN_AGGS = {
    stat: stat_mean_sql(stat) for stat in ("min", *MAIN_STATS, "tov", *SHOOTING_STATS)
}
TOTAL_AGGS = {
    f"total_{stat}": f"sum({stat_value_sql(stat)})"
    for stat in ("min", "fga", "fta", "tov")
}
SEASON_HIGH_AGGS = {
    f"season_high_{stat}": f"max({stat_value_sql(stat)})"
    for stat in (*MAIN_STATS, "fgm", "fg3m", "ftm", "min")
}
DISPERSION_AGGS = {
    **{f"avg_{stat}": mean(stat) for stat in FORM_STATS},
    **{
        f"std_{stat}": round_half_up(f"sqrt(var_samp({stat}))", 2)
        for stat in FORM_STATS
    },
    **{f"var_{stat}": round_half_up(f"var_samp({stat})", 2) for stat in FORM_STATS},
    **{
        f"cv_{stat}": round_half_up(ratio(f"sqrt(var_samp({stat}))", f"avg({stat})"), 3)
        for stat in FORM_STATS
    },
}


def aggregate_stints(box_scores: DataFrame, aggs: Expressions = MEAN_AGGS) -> DataFrame:
    """Compute distinct ``games_played`` and ``aggs`` per stint. The aggregates must ignore nulls.

    A distinct count alongside the other aggregates would shuffle all their partial sums once per
    line. Instead, each line counts as one game, and a second pass over just the keys adds a
    correction row with null stats for the few games in which a stint has multiple lines.
    """
    lines_per_game = aggregate_by_key(
        box_scores, [*STINT_KEY, "game_id"], {"lines": "count(1)"}
    )
    corrections = lines_per_game.filter("lines > 1").selectExpr(
        *STINT_KEY, "1 - lines AS games"
    )
    with_corrections = add_columns(box_scores, {"games": "1L"}).unionByName(
        corrections, allowMissingColumns=True
    )
    return aggregate_by_key(
        with_corrections, STINT_KEY, {"games_played": "sum(games)", **aggs}
    )


def with_player_info(df: DataFrame, player_info: DataFrame, *columns: str) -> DataFrame:
    """Add player profile columns. They are null for players without a profile."""
    return lookup_join(df, player_info.selectExpr("player_id", *columns), ["player_id"])


def with_team_ratings(df: DataFrame, teams: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the team's ``possessions`` and ``def_rating``, which the usage metrics need."""
    return with_team_details(
        df, teams.join(ratings, "team_id"), "possessions", "def_rating"
    )


def build_player_averages(
    stint_means: DataFrame, player_info: DataFrame, team_info: DataFrame
) -> DataFrame:
    """Add player and team details to stint ``MEAN_AGGS``. ``team_name`` comes from the profile."""
    profile_columns = ("headshot_url", "position", "jersey", "team_name")
    enriched = with_player_info(stint_means, player_info, *profile_columns)
    return with_team_details(
        enriched, team_info, "logo_url", "conference", "division"
    ).selectExpr(
        *STINT_KEY,
        *profile_columns,
        "logo_url AS team_logo_url",
        "conference",
        "division",
        "games_played",
        *MEAN_AGGS,
    )


def compute_efficiency(box_scores: DataFrame) -> DataFrame:
    """Compute shooting and ball-handling ratios for each stint."""
    return aggregate_stints(box_scores).selectExpr(
        *STINT_KEY,
        "games_played",
        *MAIN_STATS,
        "tov",
        *alias_expressions(metrics.shooting_metrics()),
    )


def compute_usage(
    box_scores: DataFrame, teams: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute usage rate and offensive and defensive ratings for each stint."""
    stints = with_team_ratings(
        aggregate_stints(box_scores, {"pts": MEAN_AGGS["pts"], **TOTAL_AGGS}),
        teams,
        ratings,
    )
    return stints.selectExpr(
        *STINT_KEY, "games_played", *alias_expressions(metrics.usage_metrics())
    )


def compute_impact(box_scores: DataFrame) -> DataFrame:
    """Compute box-score impact estimates for each stint."""
    return aggregate_stints(box_scores, MEAN_AGGS | TOTAL_AGGS).selectExpr(
        *STINT_KEY, "games_played", *alias_expressions(metrics.impact_metrics())
    )


def compute_advanced_stats(
    stint_means: DataFrame,
    player_info: DataFrame,
    team_info: DataFrame,
    ratings: DataFrame,
) -> DataFrame:
    """Compute all 13 metrics from stints aggregated with ``MEAN_AGGS`` and ``TOTAL_AGGS``.

    ``team_name`` comes from the stint's team.
    """
    enriched = with_team_ratings(stint_means, team_info, ratings)
    enriched = with_team_details(enriched, team_info, "team_name", "logo_url")
    return with_player_info(
        enriched, player_info, "headshot_url", "position"
    ).selectExpr(
        *STINT_KEY,
        "team_name",
        "headshot_url",
        "position",
        "logo_url AS team_logo_url",
        "games_played",
        "min",
        *COUNTING_STATS,
        *PERCENTAGE_STATS,
        *alias_expressions(metrics.all_metrics()),
    )


def compute_consistency(
    box_scores: DataFrame, min_games: int = MIN_GAMES_FOR_CONSISTENCY
) -> DataFrame:
    """Compute sample standard deviation, variance and coefficient of variation per stint.

    Stints with fewer than ``min_games`` box-score lines are excluded.
    """
    dispersion = aggregate_by_key(
        box_scores, STINT_KEY, {"games_played": "count(1)", **DISPERSION_AGGS}
    )
    return dispersion.filter(f"games_played >= {min_games:d}")


def compute_season_highs(box_scores: DataFrame) -> DataFrame:
    """Compute each stint's single-game highs, which may come from different games."""
    return aggregate_by_key(box_scores, STINT_KEY, SEASON_HIGH_AGGS)


def with_opponent(box_scores: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``opponent`` on game and team. A line repeats if it matches multiple results."""
    return lookup_join(
        box_scores, results.select("game_id", "team", "opponent"), ["game_id", "team"]
    )


def compute_averages_by_opponent(
    box_scores: DataFrame, results: DataFrame
) -> DataFrame:
    """Compute each stint's averages against each opponent."""
    mean_aggs = {
        f"avg_{stat}": stat_mean_sql(stat) for stat in (*MAIN_STATS, "min", "fg_pct")
    }
    lines = with_opponent(box_scores, results)
    splits = aggregate_by_key(
        lines,
        [*STINT_KEY, "opponent"],
        {"games_played": "count(opponent)", **mean_aggs},
    )
    # Drop unmatched rows after aggregating: with an inner join, Spark may mistake the compressed
    # box scores for the smaller side.
    return splits.filter("games_played > 0")


def build_rolling_mean_specs(
    stats: Sequence[str] = FORM_STATS, games: Sequence[int] = ROLLING_GAMES
) -> dict[str, tuple[str, int]]:
    """Map each rolling column name to its stat and window size in games."""
    return {
        f"rolling_{window_size}_{stat}": (stat, window_size)
        for window_size in games
        for stat in stats
    }


def compute_rolling_averages(
    box_scores: DataFrame,
    games: Sequence[int] = ROLLING_GAMES,
    partition_column: str = "player_name",
    measure_skew: bool = True,
) -> DataFrame:
    """Compute trailing means per line, sorted by player and date. Early lines use partial windows.

    Players with the same name share a series unless ``partition_column`` is ``player_id``. With
    ``measure_skew``, hot keys are detected up front so the other keys avoid a join. Without it the
    call is lazy, and the query plan itself determines which series to split.
    """
    lines = box_scores.selectExpr(*STINT_KEY, "game_date", "game_id", *FORM_STATS)
    is_hot_key = find_hot_keys(lines, partition_column) if measure_skew else F.lit(True)
    window = replace(FORM_WINDOW, key=(partition_column,))
    return window.trailing_means(
        lines, is_hot_key, build_rolling_mean_specs(games=games), sort=True
    )
