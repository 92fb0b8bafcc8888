"""Define and register the named views over a season's tables."""

from __future__ import annotations

import logging
from functools import cache, cached_property, partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.operators import players, shots, teams
from courtledger.session import run_concurrently
from courtledger.sources.scratch import materialize
from courtledger.sources.warehouse import SeasonTables

log = logging.getLogger(__name__)

CREATED, FAILED = "created", "failed"

# Listed in dependency order.
VIEW_NAMES = (
    "team_game_results",
    "team_records",
    "team_monthly_stats",
    "team_vs_team",
    "team_advanced_stats",
    "player_averages",
    "player_advanced_stats",
    "player_consistency",
    "player_season_highs",
    "player_vs_opponent",
    "player_rolling_averages",
    "team_shot_zones",
    "team_shot_distribution",
    "game_shot_zones",
)

# Display sort order for each view; a leading minus sign means descending.
_SORT_ORDER_BY_VIEW = {
    "team_records": ("-win_pct", "team"),
    "team_monthly_stats": ("team", "month"),
    "team_vs_team": ("team", "opponent"),
    "team_advanced_stats": ("-avg_pts_paint", "team"),
    "player_vs_opponent": ("player_name", "-avg_pts", "opponent", "player_id", "team"),
    "team_shot_zones": ("team", "-attempts", *shots.ZONE_KEY),
    "team_shot_distribution": ("team",),
    "game_shot_zones": ("-game_date", "team", "game_id"),
}


class SeasonViews:
    """Expose each view as a method returning unsorted rows, sharing one snapshot of each table.

    With ``lazy``, defining a view triggers no Spark job, which suits views that may never be read.
    """

    def __init__(self, tables: SeasonTables, lazy: bool = False) -> None:
        self.spark = tables.spark
        self._lazy = lazy
        self.table = cache(tables.read)

    @cached_property
    def _results(self) -> DataFrame:
        return teams.compute_game_results(self.table("box_scores"))

    @cached_property
    def _stints(self) -> DataFrame:
        return players.aggregate_stints(
            self.table("box_scores"), players.MEAN_AGGS | players.TOTAL_AGGS
        )

    def share_work(self) -> None:
        """Materialize the inputs shared by seven views. Worthwhile if most of them will be read."""
        shared_dfs = {"results": self._results, "stints": self._stints}
        jobs = {name: partial(materialize, df) for name, df in shared_dfs.items()}
        self._results, self._stints = run_concurrently(self.spark, jobs).values()

    def rows(self, name: str) -> DataFrame:
        """Return the named view."""
        if name not in VIEW_NAMES:
            raise KeyError(f"There is no view {name}")
        return getattr(self, name)()

    def presented(self, name: str) -> DataFrame:
        """Return the named view sorted for display."""
        sort_cols = [
            F.desc(key[1:]) if key[0] == "-" else key
            for key in _SORT_ORDER_BY_VIEW.get(name, ())
        ]
        return self.rows(name).orderBy(*sort_cols) if sort_cols else self.rows(name)

    def register(self) -> dict[str, str]:
        """Create or replace every temp view for ``spark.sql``, and return each one's status.

        A view that can't be defined is logged and dropped; the others are still registered.
        """
        return {name: self._register(name) for name in VIEW_NAMES}

    def _register(self, name: str) -> str:
        try:
            self.presented(name).createOrReplaceTempView(name)
        except (PySparkException, Py4JJavaError, OSError, ValueError):
            log.exception("Could not define the view %s", name)
            self.spark.catalog.dropTempView(name)
            return FAILED
        return CREATED

    def team_game_results(self) -> DataFrame:
        """Return each team's totals, opponent and result per game."""
        return self._results

    def team_records(self) -> DataFrame:
        """Return each team's record, scoring margin and shooting stats."""
        return teams.compute_records(self._results, self.table("team_info"))

    def team_monthly_stats(self) -> DataFrame:
        """Return each team's record, scoring and shooting stats by calendar month."""
        return teams.compute_monthly_stats(self._results, self.table("team_info"))

    def team_vs_team(self) -> DataFrame:
        """Return each team's record and scoring against each opponent."""
        return teams.compute_records_by_opponent(self._results, self.table("team_info"))

    def team_advanced_stats(self) -> DataFrame:
        """Return each team's averages of the game summary metrics."""
        return teams.advanced_stats(self.table("game_summary"), self.table("team_info"))

    def player_averages(self) -> DataFrame:
        """Return per-game averages by player and team, with profile and team details."""
        return players.build_player_averages(
            self._stints, self.table("player_info"), self.table("team_info")
        )

    def player_advanced_stats(self) -> DataFrame:
        """Return averages and 13 efficiency, usage and impact metrics by player and team."""
        return players.compute_advanced_stats(
            self._stints,
            self.table("player_info"),
            self.table("team_info"),
            self.table("team_advanced_season"),
        )

    def player_consistency(self) -> DataFrame:
        """Return the game-to-game variability of each player's points, rebounds and assists."""
        return players.compute_consistency(self.table("box_scores"))

    def player_season_highs(self) -> DataFrame:
        """Return single-game highs by player and team."""
        return players.compute_season_highs(self.table("box_scores"))

    def player_vs_opponent(self) -> DataFrame:
        """Return each player's averages against each opponent."""
        return players.compute_averages_by_opponent(
            self.table("box_scores"), self._results
        )

    def player_rolling_averages(self) -> DataFrame:
        """Return lines with 5, 10 and 15-game rolling averages, already sorted by name and date."""
        return players.compute_rolling_averages(
            self.table("box_scores"), measure_skew=not self._lazy
        )

    def team_shot_zones(self) -> DataFrame:
        """Return each team's shooting stats by court zone."""
        return shots.aggregate_team_zones(self.table("shot_charts"))

    def team_shot_distribution(self) -> DataFrame:
        """Return the share of each team's attempts taken from each zone."""
        return shots.compute_team_distribution(self.table("shot_charts"))

    def game_shot_zones(self) -> DataFrame:
        """Return each team's shooting stats by game and court zone."""
        return shots.aggregate_game_zones(self.table("shot_charts"))


def register_views(tables: SeasonTables) -> dict[str, str]:
    """Register every view without reading any data, and return each one's status.

    Views are pinned to the current table versions; use ``LiveCatalog`` to pick up later loads.
    """
    return SeasonViews(tables, lazy=True).register()
