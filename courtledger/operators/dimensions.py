"""Player and team dimension tables, and snapshots of ratings and standings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger import schemas
from courtledger.functions.columns import add_columns, nan_to_null
from courtledger.operators.cleaning import filter_regular_season
from courtledger.operators.ranking import first_per_key
from courtledger.operators.skew import lookup_join
from courtledger.season import Season

# Image URL templates; %d is the player or team id.
HEADSHOT_URL = "https://img.example/headshots/%d.png"
LOGO_URL = "https://img.example/logos/%d.svg"

# Mappings from feed column names to table column names.
_PROFILE_COLUMN_RENAMES = {
    "display_first_last": "player_name",
    "team_abbreviation": "team",
}
_RATING_COLUMN_RENAMES = {
    "gp": "games_played",
    "w": "wins",
    "l": "losses",
    "w_pct": "win_pct",
    "tm_tov_pct": "tov_pct",
    "poss": "possessions",
}


def build_player_profiles(
    profile_feed: DataFrame, headshot_url: str = HEADSHOT_URL
) -> DataFrame:
    """Return the earliest profile for each player, with a headshot URL."""
    return (
        first_per_key(profile_feed, ["player_id"])
        .withColumnsRenamed(_PROFILE_COLUMN_RENAMES)
        .withColumn("headshot_url", F.format_string(headshot_url, "player_id"))
        .selectExpr(*schemas.PLAYER_INFO.names)
    )


def get_distinct_player_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null player ids."""
    return df.select("player_id").filter("player_id IS NOT NULL").distinct()


def player_info(
    profile_feed: DataFrame, box_scores: DataFrame, headshot_url: str = HEADSHOT_URL
) -> DataFrame:
    """Build profiles for the players who appear in the box scores."""
    profiles = lookup_join(
        profile_feed, get_distinct_player_ids(box_scores), ["player_id"], "left_semi"
    )
    return build_player_profiles(profiles, headshot_url)


def players_without_profile(
    profile_feed: DataFrame, box_scores: DataFrame
) -> DataFrame:
    """Return the player ids that appear in the box scores but have no profile."""
    return get_distinct_player_ids(box_scores).join(
        get_distinct_player_ids(profile_feed), "player_id", "left_anti"
    )


def team_info(league_teams: DataFrame, logo_url: str = LOGO_URL) -> DataFrame:
    """Add a logo URL to each league team."""
    return league_teams.withColumn("logo_url", F.format_string(logo_url, "team_id"))


def _get_latest_snapshot(feed: DataFrame, team_column: str) -> DataFrame:
    """Return one row per team from the latest snapshot, with no fallback to older snapshots."""
    recency_rank = {"age": "rank() OVER (PARTITION BY season ORDER BY landed_at DESC)"}
    return first_per_key(
        add_columns(feed, recency_rank).filter("age = 1"), ["season", team_column]
    )


def get_latest_team_ratings(rating_feed: DataFrame, season: Season) -> DataFrame:
    """Return the latest regular-season ratings as reported by the feed."""
    snapshot = _get_latest_snapshot(
        filter_regular_season(rating_feed, season), "team_id"
    )
    renamed = snapshot.withColumnsRenamed(_RATING_COLUMN_RENAMES)
    return nan_to_null(renamed.selectExpr(*schemas.TEAM_ADVANCED_SEASON.names))


def get_latest_standings(standings_feed: DataFrame, season: Season) -> DataFrame:
    """Return the latest standings, selecting the expected columns that are present in the feed."""
    available_columns = [
        name
        for name in schemas.STANDINGS_COLUMNS.names
        if name in standings_feed.columns
    ]
    # Without team ids, only redelivered rows can be identified as duplicates.
    team_column = "teamid" if "teamid" in available_columns else "arrival_no"
    snapshot = _get_latest_snapshot(
        standings_feed.filter(F.col("season") == season.label), team_column
    )
    return nan_to_null(snapshot.selectExpr(*available_columns, "season"))
