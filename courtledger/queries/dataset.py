"""Expose a data directory as a season's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtledger import schemas
from courtledger.operators import cleaning, dimensions, players
from courtledger.operators.games import completed_games
from courtledger.pages.overview import select_primary_stints, filter_qualified_players
from courtledger.plans.views import SeasonViews
from courtledger.season import DEFAULT_SEASON, Season
from courtledger.sources.feeds import Feeds
from courtledger.sources.scratch import scratch_path
from courtledger.sources.warehouse import Warehouse

_FACT_SCHEMAS = {"box_scores": schemas.BOX_SCORES, "shot_charts": schemas.SHOT_CHARTS}


class Dataset:
    """A data directory's stored fact tables, plus other tables derived from its feeds on demand."""

    def __init__(
        self, spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
    ) -> None:
        self.spark = spark
        self.season = season
        self.feeds = Feeds(spark, data_dir)
        self.views = SeasonViews(self)

    def read(self, name: str) -> DataFrame:
        """Read a table or feed by name."""
        match name:
            case "box_scores" | "shot_charts":
                return self.spark.read.schema(_FACT_SCHEMAS[name]).parquet(
                    self._stored_path(name)
                )
            case "game_summary":
                return cleaning.clean_game_summaries(
                    self.read("summary_feed"), self.games()
                )
            case "player_info":
                # Profiles are only joined on box-score player IDs, so extra ones need no filtering.
                return dimensions.build_player_profiles(self.read("profile_feed"))
            case "team_info":
                return dimensions.team_info(self.read("league_teams"))
            case "team_advanced_season":
                return dimensions.get_latest_team_ratings(
                    self.read("rating_feed"), self.season
                )
            case "league_standings":
                return dimensions.get_latest_standings(
                    self.feeds.read_standings(), self.season
                )
            case _:
                return self.feeds.read(name)

    def games(self) -> DataFrame:
        """Return the season's completed games."""
        return completed_games(self.read("scoreboard_feed"), self.season)

    def screened_games(self) -> DataFrame:
        """Return completed games, with a rejection reason for those whose lines fail validation."""
        return cleaning.validate_games(self.games(), self.read("box_feed"))

    def feed_lines(self) -> DataFrame:
        """Return cleaned box-score lines for completed games, including those already stored."""
        return cleaning.clean_box_scores(self.read("box_feed"), self.screened_games())

    def feed_shots(self) -> DataFrame:
        """Return the shot feed's regular-season rows for league teams."""
        return cleaning.filter_league_shots(
            self.read("shot_feed"), self.read("league_teams"), self.season
        )

    def players(self, min_games: int | None = None) -> DataFrame:
        """Return primary league stint averages per player name, with an optional games minimum."""
        stints = players.aggregate_stints(self.read("box_scores"))
        if min_games is not None:
            # The primary stint is the longest, so short ones can be dropped before shuffling by name.
            stints = filter_qualified_players(stints, min_games)
        return select_primary_stints(stints, self.read("league_teams"))

    def sandbox(self, *stored_tables: str) -> Warehouse:
        """Create a temporary warehouse seeded with shallow clones of the given stored tables."""
        warehouse = Warehouse(self.spark, scratch_path(self.spark, "warehouse"))
        for name in stored_tables:
            warehouse.table(name).adopt(self._stored_path(name))
        return warehouse

    def _stored_path(self, name: str) -> str:
        return f"{self.feeds.root}/{name}.parquet"
