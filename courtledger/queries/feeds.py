"""Queries that read, clean and validate the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtledger import schemas
from courtledger.functions.columns import add_columns
from courtledger.functions.text import minutes_played, minutes_status
from courtledger.operators import audits, cleaning, dimensions, games
from courtledger.operators.keys import KeyFilter
from courtledger.plans import quarantine
from courtledger.plans.snapshots import report
from courtledger.queries.dataset import Dataset
from courtledger.sources import landed
from courtledger.sources.scratch import materialize


def read_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw scoreboard polls that have a game ID and a game date within the season."""
    data = Dataset(spark, data_dir)
    return games.filter_game_polls(data.read("scoreboard_feed"), data.season)


def completed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season's completed games, each with the earliest date it was marked final."""
    return Dataset(spark, data_dir).games()


def new_games_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed games with no stored box scores, which the next load will attempt."""
    data = Dataset(spark, data_dir)
    return games.exclude_stored_games(
        KeyFilter.of(data.games(), "game_id"), data.read("box_scores")
    )


def backfill_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every date in the season and whether it has completed games to load."""
    data = Dataset(spark, data_dir)
    return games.build_calendar(data.read("scoreboard_feed"), data.season)


def read_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw box-score rows for completed games, including duplicates."""
    data = Dataset(spark, data_dir)
    return games.filter_to_games(data.read("box_feed"), data.games(), "gameid")


def parse_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw playing times into minutes, flagging missing or malformed values."""
    raw_minutes = (
        Dataset(spark, data_dir)
        .read("box_feed")
        .select("arrival_no", "minutes")
        .distinct()
    )
    return add_columns(
        raw_minutes,
        {"status": minutes_status("minutes"), "min": minutes_played("minutes")},
    )


def rejected_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed games that fail validation, with the reason and a sample invalid value."""
    return cleaning.rejected_games(Dataset(spark, data_dir).screened_games())


def clean_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per completed game and player who played, and report rejected games."""
    data = Dataset(spark, data_dir)
    screened_games = materialize(data.screened_games())
    report(data.sandbox(), "rejected_games", cleaning.rejected_games(screened_games))
    return cleaning.clean_box_scores(data.read("box_feed"), screened_games)


def game_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league teams in each completed game, with the team IDs used in the shot feed."""
    data = Dataset(spark, data_dir)
    return cleaning.get_league_game_teams(data.feed_lines(), data.read("league_teams"))


def read_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw regular-season shots by league teams in completed games, including duplicates."""
    data = Dataset(spark, data_dir)
    shots = cleaning.filter_shots_with_box_scores(data.feed_shots(), data.feed_lines())
    return shots.selectExpr(*schemas.SHOT_FEED.names, "team")


def clean_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate regular-season shots by league teams in completed games and add team codes."""
    data = Dataset(spark, data_dir)
    return cleaning.clean_shots(data.feed_shots(), data.feed_lines())


def clean_game_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first summary per completed game and team, with metric columns renamed."""
    return Dataset(spark, data_dir).read("game_summary")


def game_summary_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lead changes, ties, attendance and timeouts to team summaries; report missing headers."""
    data = Dataset(spark, data_dir)
    feed = data.read("summary_feed")
    completed = data.games()
    report(
        data.sandbox(),
        "games_without_header",
        cleaning.find_games_without_header(feed, completed),
    )
    return cleaning.build_summaries_with_context(feed, completed)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the team summaries from both schemas by column name."""
    data = Dataset(spark, data_dir)
    feed = data.read("summary_feed")
    completed = data.games()
    return cleaning.union_batches(
        {
            "main": cleaning.clean_game_summaries(feed, completed),
            "context": cleaning.build_summaries_with_context(feed, completed),
        }
    )


def read_player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first profile for each player in the feed, including those who have not played."""
    return dimensions.build_player_profiles(
        Dataset(spark, data_dir).read("profile_feed")
    )


def players_without_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player IDs in the box scores whose profiles have not been fetched yet."""
    data = Dataset(spark, data_dir)
    return dimensions.players_without_profile(
        data.read("profile_feed"), data.read("box_scores")
    )


def read_box_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed JSON box-score lines and return the valid records."""
    lines = Dataset(spark, data_dir).read("landed_lines")
    return landed.box_records(landed.validate_box_lines(lines))


def read_shot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed CSV shot lines and return the valid records."""
    lines = Dataset(spark, data_dir).read("landed_lines")
    return landed.shot_records(landed.validate_shot_lines(lines))


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route landed lines to typed tables or quarantine, and return the quarantined records."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox()
    quarantine.route_lines(data.read("landed_lines"), warehouse)
    return warehouse.read("quarantine")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each game for missing, duplicate or incomplete data from earlier loads."""
    data = Dataset(spark, data_dir)
    return audits.load_audit(
        data.games(), data.read("box_scores"), data.read("shot_charts")
    )


def reconcile_shots_with_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between shot charts and box scores by game and player."""
    data = Dataset(spark, data_dir)
    return audits.shot_mismatches(data.read("box_scores"), data.read("shot_charts"))
