"""Team ratings: scoring margin adjusted for strength of schedule."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from courtledger.functions.columns import aggregate_by_key
from courtledger.operators.league import filter_league_teams
from courtledger.sources.scratch import create_small_dataframe


def compute_strength_ratings(results: DataFrame, teams: DataFrame) -> DataFrame:
    """Solve ``(games + 1) * rating = sum(margin + opponent's rating)`` for all league teams.

    The added 1 acts as one tied game against an average team, which makes the solution unique.
    Spark aggregates the results to one row per matchup, so the size of the linear system depends
    on the number of teams, not the number of games.
    """
    valid_results = results.filter("team_pts IS NOT NULL AND opponent_pts IS NOT NULL")
    matchup_aggs = {"games": "count(1)", "margin": "sum(team_pts - opponent_pts)"}
    matchup_totals = aggregate_by_key(valid_results, ["team", "opponent"], matchup_aggs)
    matchups = filter_league_teams(matchup_totals, teams, "team", "opponent").collect()

    index = {
        team: i for i, team in enumerate(sorted({matchup.team for matchup in matchups}))
    }
    matchup_counts = np.zeros((len(index), len(index)), dtype=np.int64)
    margins = np.zeros(len(index))
    for matchup in matchups:
        matchup_counts[index[matchup.team], index[matchup.opponent]] = matchup.games
        margins[index[matchup.team]] += matchup.margin
    games = matchup_counts.sum(axis=1)
    ratings = np.linalg.solve(np.diag(games + 1) - matchup_counts, margins)

    rows = [
        {
            "team": team,
            "games": games[i],
            "avg_margin": margins[i] / games[i],
            "rating": ratings[i],
        }
        for team, i in index.items()
    ]
    return create_small_dataframe(
        results.sparkSession,
        rows,
        "team string, games long, avg_margin double, rating double",
    )
