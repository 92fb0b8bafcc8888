"""Daily conference standings, computed from game results.

Results are first aggregated to one row per team and day. All windows run over those rows, so their
size is bounded by the number of teams and days, regardless of how many games a team plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.columns import aggregate_by_key, add_columns
from courtledger.functions.numbers import ratio
from courtledger.operators.games import filter_to_season
from courtledger.operators.league import filter_league_teams
from courtledger.operators.ranking import top_n_per_key
from courtledger.season import Season
from courtledger.sources.scratch import materialize

RECENT_GAMES = 10

_TEAM_DAY_KEY = ["team", "game_date"]
_CUMULATIVE_WINDOW = (
    "OVER (PARTITION BY team ORDER BY game_date ROWS UNBOUNDED PRECEDING)"
)
_CONFERENCE_PARTITION = "PARTITION BY game_date, conference"

# A day extends the streak only if all of its results match the streak's outcome.
_STREAK_SQL = """aggregate(days, 0L, (streak, day) ->
    day.run + IF(abs(day.run) = day.games AND day.run * streak > 0, streak, 0))"""


def _aggregate_daily_results(results: DataFrame) -> DataFrame:
    """Aggregate games, wins, recent results and ending streak (negative for losses) by team and day."""
    sort_key = "struct(game_id, result)"
    last_outcomes = aggregate_by_key(
        results,
        _TEAM_DAY_KEY,
        {
            "last_win": f"max(IF(result = 'W', {sort_key}, NULL))",
            "last_loss": f"max(IF(result = 'L', {sort_key}, NULL))",
        },
    )
    trailing_wins = f"count_if(result = 'W' AND ({sort_key} < last_loss) IS NOT TRUE)"
    trailing_losses = f"count_if(result = 'L' AND ({sort_key} < last_win) IS NOT TRUE)"
    daily_counts = aggregate_by_key(
        results.join(F.broadcast(last_outcomes), _TEAM_DAY_KEY),
        _TEAM_DAY_KEY,
        {
            "games": "count(1)",
            "won": "count_if(result = 'W')",
            "run": f"{trailing_wins} - {trailing_losses}",
        },
    )
    latest_games = top_n_per_key(
        results, _TEAM_DAY_KEY, ["game_id DESC", "result DESC"], RECENT_GAMES
    )
    recent_results = aggregate_by_key(
        latest_games,
        _TEAM_DAY_KEY,
        {"recent": f"sort_array(collect_list({sort_key})).result"},
    )
    return daily_counts.join(recent_results, _TEAM_DAY_KEY)


def build_standings_history(
    results: DataFrame, teams: DataFrame, season: Season
) -> DataFrame:
    """Build cumulative standings with one row per league team and day of the season.

    Equal win percentages share a rank, and a team without results ranks last. Results on the same
    day are ordered by game ID.
    """
    league_results = filter_league_teams(
        filter_to_season(results, season), teams
    ).select(*_TEAM_DAY_KEY, "game_id", "result")
    season_dates = F.sequence(F.lit(season.first_day), F.lit(season.last_day))
    date_spine = teams.select(
        "team", "conference", F.explode(season_dates).alias("game_date")
    )
    cumulative = add_columns(
        filter_to_season(date_spine, season).join(
            F.broadcast(_aggregate_daily_results(materialize(league_results))),
            _TEAM_DAY_KEY,
            "left",
        ),
        {
            "wins": f"nvl(sum(won) {_CUMULATIVE_WINDOW}, 0)",
            "losses": f"nvl(sum(games - won) {_CUMULATIVE_WINDOW}, 0)",
            "results": f"flatten(collect_list(recent) {_CUMULATIVE_WINDOW})",
            "days": f"collect_list(IF(games > 0, struct(games, run), NULL)) {_CUMULATIVE_WINDOW}",
        },
    )
    recent_results = f"slice(reverse(results), 1, {RECENT_GAMES})"
    return add_columns(
        cumulative, {"win_pct": ratio("wins", "wins + losses")}
    ).selectExpr(
        "game_date AS standings_date",
        "team",
        "conference",
        "wins",
        "losses",
        "win_pct",
        f"CAST(rank() OVER ({_CONFERENCE_PARTITION} ORDER BY win_pct DESC) AS BIGINT) AS conference_rank",
        f"(max(wins - losses) OVER ({_CONFERENCE_PARTITION}) - (wins - losses)) / 2 AS games_back",
        f"CAST(size(array_remove({recent_results}, 'L')) AS BIGINT) AS last10_wins",
        f"{_STREAK_SQL} AS current_streak",
    )
