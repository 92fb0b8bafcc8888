"""Joins with the league's team lookup table.

The table has one row per team regardless of the number of games, so it is always broadcast. This
also avoids a skewed shuffle partition when one team plays a large share of the games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_league_teams(df: DataFrame, teams: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where every given column (``team`` by default) holds a league team code."""
    for column in columns or ("team",):
        team_codes = F.broadcast(teams.selectExpr("team AS _league_code"))
        df = df.join(team_codes, F.expr(f"{column} = _league_code")).drop(
            "_league_code"
        )
    return df


def with_team_details(
    df: DataFrame, teams: DataFrame, *select_exprs: str, on: str = "team"
) -> DataFrame:
    """Left-join the selected team columns. They are null for teams outside the league."""
    return df.join(
        F.broadcast(teams.selectExpr(f"team AS {on}", *select_exprs)), on, "left"
    )
