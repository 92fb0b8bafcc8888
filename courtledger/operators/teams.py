"""Game results and the team records derived from them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from courtledger.functions.columns import Expressions, aggregate_by_key
from courtledger.functions.numbers import mean, ratio, round_half_up
from courtledger.functions.text import month_key, month_start
from courtledger.operators.cleaning import CONTEXT_MEASURES, SUMMARY_MEASURES
from courtledger.operators.league import with_team_details
from courtledger.operators.players import COUNTING_STATS

TEAM_GAME_KEY = ("game_id", "game_date", "team")

RECORD_AGGS = {
    "games_played": "count(1)",
    "wins": "count_if(result = 'W')",
    "losses": "count_if(result = 'L')",
}
SCORING_AGGS = {
    "avg_pts": mean("team_pts"),
    "avg_pts_allowed": mean("opponent_pts"),
    "avg_point_diff": round_half_up("avg(team_pts) - avg(opponent_pts)", 1),
}


def _build_per_game_aggs(*stats: str) -> dict[str, str]:
    return {f"avg_{stat}": mean(f"team_{stat}") for stat in stats}


def _build_accuracy_aggs(*shot_types: str) -> dict[str, str]:
    """Build team shooting percentages, which unlike a player's are makes divided by attempts."""
    return {
        f"{shot_type}_pct": round_half_up(
            ratio(f"avg(team_{shot_type}m)", f"avg(team_{shot_type}a)"), 3
        )
        for shot_type in shot_types
    }


def compute_game_totals(
    box_scores: DataFrame, stats: Iterable[str] = COUNTING_STATS
) -> DataFrame:
    """Sum box score stats by game and team."""
    return aggregate_by_key(
        box_scores, TEAM_GAME_KEY, {f"team_{stat}": f"sum({stat})" for stat in stats}
    )


def compute_game_results(
    box_scores: DataFrame, stats: Iterable[str] = COUNTING_STATS
) -> DataFrame:
    """Compare each team's totals with every other team in its game. A tie is a loss for both.

    Box scores are aggregated before the self-join, so a game contributes one row per team
    regardless of how many box score rows it has.
    """
    totals = compute_game_totals(box_scores, stats)
    opponents = totals.selectExpr(
        "game_id", "team AS opponent", "team_pts AS opponent_pts"
    )
    return (
        totals.join(opponents, "game_id")
        .filter("team <> opponent")
        .selectExpr("*", "IF(team_pts > opponent_pts, 'W', 'L') AS result")
    )


def compute_records(results: DataFrame, team_info: DataFrame) -> DataFrame:
    """Compute each team's win-loss record, scoring and shooting stats."""
    detail_columns = ("team_name", "conference", "division", "logo_url")
    aggs = {
        **RECORD_AGGS,
        "win_pct": round_half_up(
            ratio(RECORD_AGGS["wins"], RECORD_AGGS["games_played"]), 3
        ),
        **SCORING_AGGS,
        **_build_per_game_aggs("reb", "ast", "stl", "blk", "tov"),
        **_build_accuracy_aggs("fg", "fg3", "ft"),
    }
    by_team = aggregate_by_key(results, ["team"], aggs)
    return with_team_details(by_team, team_info, *detail_columns).selectExpr(
        "team", *detail_columns, *aggs
    )


def compute_monthly_stats(results: DataFrame, team_info: DataFrame) -> DataFrame:
    """Compute each team's record, scoring and shooting stats by calendar month."""
    detail_columns = ("team_name", "conference", "logo_url")
    aggs = (
        RECORD_AGGS
        | SCORING_AGGS
        | _build_per_game_aggs("reb", "ast", "tov")
        | _build_accuracy_aggs("fg", "fg3")
    )
    by_month = aggregate_by_key(
        results, ["team", f"{month_start('game_date')} AS month"], aggs
    )
    return with_team_details(by_month, team_info, *detail_columns).selectExpr(
        "team", *detail_columns, f"{month_key('month')} AS month", *aggs
    )


def compute_records_by_opponent(results: DataFrame, team_info: DataFrame) -> DataFrame:
    """Compute head-to-head records and scoring. Each matchup appears twice, once per team."""
    aggs = RECORD_AGGS | SCORING_AGGS
    matchups = aggregate_by_key(results, ["team", "opponent"], aggs)
    matchups = with_team_details(matchups, team_info, "team_name", "logo_url")
    opponent_details = ("team_name AS opponent_name", "logo_url AS opponent_logo_url")
    return with_team_details(
        matchups, team_info, *opponent_details, on="opponent"
    ).selectExpr(
        "team",
        "team_name",
        "logo_url",
        "opponent",
        "opponent_name",
        "opponent_logo_url",
        *aggs,
    )


def _aggregate_summary_means(
    summaries: DataFrame, team_info: DataFrame, mean_aggs: Expressions
) -> DataFrame:
    by_team = aggregate_by_key(
        summaries, ["team"], {"games_played": "count(DISTINCT game_id)", **mean_aggs}
    )
    return with_team_details(by_team, team_info, "team_name", "logo_url").selectExpr(
        "team", "team_name", "logo_url", "games_played", *mean_aggs
    )


def advanced_stats(game_summary: DataFrame, team_info: DataFrame) -> DataFrame:
    """Compute each team's per-game means of the summary measures."""
    mean_aggs = {f"avg_{measure}": mean(measure) for measure in SUMMARY_MEASURES}
    return _aggregate_summary_means(game_summary, team_info, mean_aggs)


def compute_attendance(
    summaries_with_context: DataFrame, team_info: DataFrame
) -> DataFrame:
    """Compute each team's mean attendance, scoring breakdown, lead changes and ties, home and away."""
    measures = (*CONTEXT_MEASURES, "lead_changes", "times_tied")
    mean_aggs = {f"avg_{measure}": mean(measure) for measure in measures}
    mean_aggs["avg_attendance"] = mean("attendance", places=0)
    return _aggregate_summary_means(summaries_with_context, team_info, mean_aggs)
