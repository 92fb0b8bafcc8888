"""The league overview page: leaderboards, conference tables and picker options."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.columns import alias_expressions
from courtledger.functions.text import parse_losses, parse_wins
from courtledger.operators.league import filter_league_teams
from courtledger.operators.players import MAIN_STATS, STINT_KEY, with_player_info
from courtledger.operators.ranking import first_per_key, top_n_per_key
from courtledger.operators.series import OrderedWindow
from courtledger.operators.skew import find_hot_keys
from courtledger.sources.scratch import materialize

# Minimum games played to appear on a leaderboard.
MIN_QUALIFYING_GAMES = 58
LEADERBOARD_STATS = ("pts", "reb", "ast", "fg3m", "stl", "blk")
LEADERBOARD_SIZE = 5
CONFERENCES = ("East", "West")


def build_stint_sort_order(measure: str) -> list[str]:
    """Build ascending sort expressions that put the stint with the highest ``measure`` first."""
    return [
        f"{measure} IS NULL",
        f"-{measure}",
        "player_id IS NULL",
        "player_id",
        "team",
    ]


def select_primary_stints(
    stints: DataFrame, teams: DataFrame, rank_by: str = "games_played"
) -> DataFrame:
    """Select one league stint per player name, since pages look players up by name.

    A traded player is represented by one stint rather than a total, and players who share a name
    are deduplicated to one row.
    """
    return first_per_key(
        filter_league_teams(stints, teams),
        ["player_name"],
        build_stint_sort_order(rank_by),
    )


def filter_qualified_players(
    players: DataFrame, min_games: int = MIN_QUALIFYING_GAMES
) -> DataFrame:
    """Keep players with a non-null name and at least ``min_games`` games played."""
    return players.filter(f"player_name IS NOT NULL AND games_played >= {min_games:d}")


def top_players(
    players: DataFrame,
    stats: Sequence[str] = LEADERBOARD_STATS,
    places: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Rank the top players per stat by published average, breaking ties by most games, then name."""
    id_columns = [*STINT_KEY, "games_played"]
    averages = players.unpivot(id_columns, list(stats), "stat", "per_game")
    order = ["per_game DESC", "games_played DESC", "player_name"]
    top_players = top_n_per_key(
        averages.filter("per_game IS NOT NULL"), ["stat"], order, places
    )
    return top_players.selectExpr("stat", "place", *id_columns, "per_game")


def get_stat_leaders(
    players: DataFrame, player_info: DataFrame, stats: Sequence[str] = MAIN_STATS
) -> DataFrame:
    """Return the top player in each stat, with a headshot for the leader card."""
    leaders = top_players(players, stats, places=1).drop("place")
    return with_player_info(leaders, player_info, "headshot_url")


def build_conference_tables(standings: DataFrame) -> DataFrame:
    """Rank each conference in playoff order, parsing wins and losses from ``record`` if absent."""
    window = (
        "PARTITION BY conference ORDER BY playoffrank NULLS LAST, teamid NULLS LAST"
    )
    parsed_record = alias_expressions(
        {"wins": parse_wins("record"), "losses": parse_losses("record")}
    )
    return standings.filter(F.col("conference").isin(*CONFERENCES)).selectExpr(
        "conference",
        f"CAST(row_number() OVER ({window}) AS BIGINT) AS place",
        "playoffrank",
        "teamid",
        "teamname",
        "record",
        *(("wins", "losses") if "wins" in standings.columns else parsed_record),
        "winpct",
        "conferencegamesback",
        "l10",
        "currentstreak",
    )


def build_picker_options(
    box_scores: DataFrame, shots: DataFrame, results: DataFrame, teams: DataFrame
) -> DataFrame:
    """Build numbered option lists for the player ID, player name, team name and zone pickers."""

    def build_options(
        list_name: str, df: DataFrame, column: str, sort_key: str = "0L"
    ) -> DataFrame:
        values = df.select(column).filter(f"{column} IS NOT NULL").distinct()
        return values.selectExpr(
            f"'{list_name}' AS list_name",
            f"CAST({column} AS STRING) AS option_text",
            f"{sort_key} AS number",
        )

    teams_with_results = teams.join(
        results.select("team").distinct(), "team", "left_semi"
    )
    options = materialize(
        build_options("player_id", box_scores, "player_id", sort_key="player_id")
        .union(
            build_options(
                "player_name", filter_league_teams(box_scores, teams), "player_name"
            )
        )
        .union(build_options("team_name", teams_with_results, "team_name"))
        .union(build_options("zone", shots, "shot_zone_basic"))
    )
    window = OrderedWindow(key=("list_name",), order=("number", "option_text"))
    return window.numbered(options, find_hot_keys(options, "list_name"), "place").drop(
        "number"
    )
