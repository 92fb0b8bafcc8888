"""Identify completed games and those that have not been loaded yet."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.columns import aggregate_by_key
from courtledger.operators.keys import KeyFilter
from courtledger.operators.ranking import first_per_key
from courtledger.operators.skew import SemiJoinFn, matching
from courtledger.season import Season

# The scoreboard's gamestatus value for a finished game.
STATUS_FINISHED = 3
GAME_KEY = ["game_id", "game_date"]


def filter_to_season(df: DataFrame, season: Season) -> DataFrame:
    """Filter to rows whose ``game_date`` falls within the season."""
    return df.filter(
        f"game_date BETWEEN DATE '{season.first_day}' AND DATE '{season.last_day}'"
    )


def filter_game_polls(scoreboard: DataFrame, season: Season) -> DataFrame:
    """Filter the scoreboard to in-season rows with a non-null game id."""
    return filter_to_season(scoreboard, season).filter("gameid IS NOT NULL")


def filter_finished_polls(scoreboard: DataFrame, season: Season) -> DataFrame:
    """Return the rows from ``filter_game_polls`` that have a finished status."""
    return filter_game_polls(scoreboard, season).filter(
        f"gamestatus = {STATUS_FINISHED}"
    )


def completed_games(scoreboard: DataFrame, season: Season) -> DataFrame:
    """Return each finished game with its tip-off time and the earliest date it showed as finished.

    A stale poll that arrives after the final result does not revert the game's status.
    """
    finished = filter_finished_polls(scoreboard, season)
    earliest_polls = first_per_key(finished, ["gameid"], ["game_date", "arrival_no"])
    return earliest_polls.selectExpr(
        "gameid AS game_id", "game_date", "gameet AS game_date_est"
    )


def filter_to_games(
    feed: DataFrame,
    games: DataFrame,
    id_column: str = "game_id",
    match: SemiJoinFn = matching,
) -> DataFrame:
    """Semi-join the feed to ``games`` on game id and date."""
    game_keys = games.selectExpr(f"game_id AS {id_column}", "game_date")
    return match(feed, game_keys, game_keys.columns)


def exclude_stored_games(games: KeyFilter, stored: DataFrame) -> DataFrame:
    """Exclude games already stored under any date. Only matching stored ids are shuffled."""
    return games.rows.join(
        games.among(stored).select("game_id").distinct(), "game_id", "left_anti"
    )


def with_row_counts(games: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``rows_in_<name>`` columns with each game's row count per table, regardless of date.

    All tables are counted in one aggregation, which reads only their ``game_id``.
    """
    tagged_ids = (
        df.selectExpr("game_id", f"{i} AS origin")
        for i, df in enumerate(tables.values())
    )
    count_aggs = {
        f"rows_in_{name}": f"count_if(origin = {i})" for i, name in enumerate(tables)
    }
    by_game = aggregate_by_key(
        reduce(DataFrame.union, tagged_ids), ["game_id"], count_aggs
    )
    return games.join(by_game, "game_id", "left").fillna(0, list(count_aggs))


def generate_season_dates(spark: SparkSession, season: Season) -> DataFrame:
    """Generate one ``game_date`` row for each day of the season."""
    day = F.date_add(F.lit(season.first_day), F.col("id").cast("int"))
    return spark.range(0, season.day_count, numPartitions=1).select(
        day.alias("game_date")
    )


def build_calendar(scoreboard: DataFrame, season: Season) -> DataFrame:
    """Build a daily calendar with listed and finished game counts and a load/skip outcome."""
    finished_agg = {"finished": f"bool_or(gamestatus = {STATUS_FINISHED})"}
    games = aggregate_by_key(
        filter_game_polls(scoreboard, season), ["game_date", "gameid"], finished_agg
    )
    daily_counts = aggregate_by_key(
        games, ["game_date"], {"listed": "count(1)", "finished": "count_if(finished)"}
    )
    return (
        generate_season_dates(scoreboard.sparkSession, season)
        .join(F.broadcast(daily_counts), "game_date", "left")
        .selectExpr(
            "game_date",
            "coalesce(listed, 0) AS games_listed",
            "coalesce(finished, 0) AS games_finished",
            "IF(finished > 0, 'load', 'skip') AS outcome",
        )
    )
