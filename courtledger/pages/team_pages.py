"""Queries for the team profile page and the team comparison page."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.columns import aggregate_by_key, alias_expressions
from courtledger.functions.display import compare_values
from courtledger.functions.text import format_record
from courtledger.operators.league import filter_league_teams
from courtledger.operators.players import PERCENTAGE_STATS
from courtledger.operators.ranking import first_per_key
from courtledger.operators.series import OrderedWindow
from courtledger.operators.skew import find_hot_keys
from courtledger.operators.teams import RECORD_AGGS, SCORING_AGGS, compute_game_results
from courtledger.sources.scratch import materialize

TeamPair = tuple[str, str]

# Stats used in team comparisons, mapped to whether a higher value is better.
RECORD_STATS = {
    "wins": True,
    "losses": False,
    "win_pct": True,
    "avg_pts": True,
    "avg_pts_allowed": False,
    "avg_point_diff": True,
    "avg_reb": True,
    "avg_ast": True,
    "avg_stl": True,
    "avg_blk": True,
    "avg_tov": False,
    "fg_pct": True,
    "fg3_pct": True,
    "ft_pct": True,
}
RATING_STATS = {
    "off_rating": True,
    "def_rating": False,
    "net_rating": True,
    "pace": True,
    "efg_pct": True,
    "ts_pct": True,
    "tov_pct": False,
    "pie": True,
}

_SCORING_SOURCES = (
    "avg_pts_paint",
    "avg_pts_fast_break",
    "avg_bench_points",
    "avg_pts_second_chance",
    "avg_pts_off_turnovers",
    "avg_lead_changes",
)
_PROFILE_RATINGS = ("off_rating", "def_rating", "net_rating", "pace", "pie", "efg_pct")
_HEAD_TO_HEAD_WINDOW = OrderedWindow(
    key=("team", "opponent"),
    order=("game_date", "game_id", "team_pts", "opponent_pts"),
    descending=("game_date",),
)


def _deduplicate_ratings_by_name(ratings: DataFrame) -> DataFrame:
    """Keep one row per team name, the join key that pages use for ratings."""
    return first_per_key(ratings, ["team_name"], ["team_id NULLS LAST"])


def _filter_team_pair(
    df: DataFrame, pair: TeamPair | None, team_a_col: str, team_b_col: str
) -> DataFrame:
    if pair is None:
        return df
    if pair[0] == pair[1]:
        raise ValueError(f"Choose two different teams, not {pair[0]} twice")
    return df.filter((F.col(team_a_col) == pair[0]) & (F.col(team_b_col) == pair[1]))


def build_profiles(
    records: DataFrame, advanced_stats: DataFrame, ratings: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return each league team's record, scoring sources and ratings, including non-league games."""
    team_ratings = _deduplicate_ratings_by_name(ratings).selectExpr(
        "team_name", *_PROFILE_RATINGS
    )
    return (
        filter_league_teams(records, teams)
        .join(advanced_stats.selectExpr("team", *_SCORING_SOURCES), "team", "left")
        .join(team_ratings, "team_name", "left")
        .selectExpr(
            "team",
            "team_name",
            "conference",
            "division",
            "logo_url",
            f"{format_record('wins', 'losses')} AS record",
            "win_pct",
            *SCORING_AGGS,
            *PERCENTAGE_STATS,
            *_SCORING_SOURCES,
            *_PROFILE_RATINGS,
        )
    )


def build_month_trends(monthly_stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each league team's monthly stats, numbered in chronological order."""
    month_no = "CAST(row_number() OVER (PARTITION BY team ORDER BY month) AS BIGINT) AS month_no"
    return filter_league_teams(monthly_stats, teams).selectExpr(
        "team", "month", month_no, *RECORD_AGGS, *SCORING_AGGS, "fg_pct", "fg3_pct"
    )


def compute_head_to_head(
    results: DataFrame, teams: DataFrame, pair: TeamPair | None = None
) -> DataFrame:
    """Compute head-to-head records for one or all league team pairs. Ties count as team B wins."""
    matchups = filter_league_teams(
        _filter_team_pair(results, pair, "team", "opponent"), teams, "team", "opponent"
    )
    return aggregate_by_key(
        matchups,
        ["team AS team_a", "opponent AS team_b"],
        {
            "games_played": RECORD_AGGS["games_played"],
            "team_a_wins": RECORD_AGGS["wins"],
            "team_b_wins": RECORD_AGGS["losses"],
            "avg_point_diff": SCORING_AGGS["avg_point_diff"],
        },
    )


def head_to_head_games(
    box_scores: DataFrame, teams: DataFrame, pair: TeamPair | None = None
) -> DataFrame:
    """List head-to-head games for one or all league team pairs, numbered newest first."""
    results = _filter_team_pair(
        compute_game_results(box_scores, ["pts"]), pair, "team", "opponent"
    )
    matchups = materialize(filter_league_teams(results, teams, "team", "opponent"))
    is_hot_key = find_hot_keys(matchups, "xxhash64(team, opponent)")
    numbered = _HEAD_TO_HEAD_WINDOW.numbered(matchups, is_hot_key, "meeting_no")
    return numbered.selectExpr(
        *_HEAD_TO_HEAD_WINDOW.key, "meeting_no", *_HEAD_TO_HEAD_WINDOW.order, "result"
    )


def _compare(
    team_stats: DataFrame, stats: Mapping[str, bool], pair: TeamPair | None
) -> DataFrame:
    """Compare teams pairwise. With one input row per team, league size bounds the self-join."""
    stack_args = ", ".join(
        f"'{stat}', CAST({stat} AS DOUBLE), {higher_is_better}"
        for stat, higher_is_better in stats.items()
    )
    team_a_stats = team_stats.selectExpr(
        "team AS team_a",
        f"stack({len(stats)}, {stack_args}) AS (stat, value_a, higher_is_better)",
    )
    team_b_stats = team_a_stats.selectExpr(
        "team_a AS team_b", "stat", "value_a AS value_b"
    )
    pairs = team_a_stats.join(F.broadcast(team_b_stats), "stat").filter(
        "team_a <> team_b"
    )
    comparison_exprs = alias_expressions(
        compare_values("value_a", "value_b", "higher_is_better")
    )
    return _filter_team_pair(pairs, pair, "team_a", "team_b").selectExpr(
        "team_a", "team_b", "stat", "value_a", "value_b", *comparison_exprs
    )


def compare_records(
    records: DataFrame, teams: DataFrame, pair: TeamPair | None = None
) -> DataFrame:
    """Compare season records for one or all league team pairs."""
    return _compare(filter_league_teams(records, teams), RECORD_STATS, pair)


def compare_ratings(
    ratings: DataFrame,
    results: DataFrame,
    teams: DataFrame,
    pair: TeamPair | None = None,
) -> DataFrame:
    """Compare ratings for one or all pairs of league teams that have both ratings and results."""
    teams_with_results = (
        results.select("team").distinct().join(F.broadcast(teams), "team")
    )
    team_ratings = teams_with_results.select("team", "team_name").join(
        _deduplicate_ratings_by_name(ratings), "team_name"
    )
    return _compare(team_ratings, RATING_STATS, pair)
