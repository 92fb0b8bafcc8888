"""Schemas, layouts and access for one season's warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from courtledger import schemas
from courtledger.sources.folders import OwnedFolder
from courtledger.sources.tables import Layout, Table

FACT_TABLES = ("box_scores", "game_summary", "shot_charts")
DIMENSION_TABLES = ("player_info", "team_info", "team_advanced_season")

_GAME_FEEDS = {
    "box_feed": schemas.BOX_FEED,
    "summary_feed": schemas.SUMMARY_FEED,
    "shot_feed": schemas.SHOT_FEED,
}
_DATED_FEEDS = {"scoreboard_feed": schemas.SCOREBOARD_FEED, **_GAME_FEEDS}
_PARSED_FEEDS = {"profile_feed": schemas.PROFILE_FEED, **_DATED_FEEDS}
_HELD_FEED_SCHEMAS = {
    f"{kind}_{feed}": schemas.build_deferred_schema(schema)
    for feed, schema in _GAME_FEEDS.items()
    for kind in ("waiting", "early")
} | {"landed_sides": schemas.LANDED_SIDES, "live_side_points": schemas.LIVE_SIDE_POINTS}

_SCHEMAS = {
    "box_scores": schemas.BOX_SCORES,
    "game_summary": schemas.GAME_SUMMARY,
    "shot_charts": schemas.SHOT_CHARTS,
    "player_info": schemas.PLAYER_INFO,
    "team_info": schemas.TEAM_INFO,
    "team_advanced_season": schemas.TEAM_ADVANCED_SEASON,
    "rejected_games": schemas.REJECTED_GAMES,
    "box_scores_games": schemas.GAME_IDS,
    "game_summary_games": schemas.GAME_IDS,
    "shot_charts_games": schemas.GAME_IDS,
    "box_scores_removed": schemas.BOX_SCORES,
    "shot_charts_removed": schemas.SHOT_CHARTS,
    **{
        f"parsed_{feed}": schemas.build_parsed_schema(schema)
        for feed, schema in _PARSED_FEEDS.items()
    },
    **{f"files_of_{feed}": schemas.PARSED_FILES for feed in _PARSED_FEEDS},
    **{f"released_{feed}": schema for feed, schema in _GAME_FEEDS.items()},
    **_HELD_FEED_SCHEMAS,
    "final_polls": schemas.FINAL_POLLS,
    "failed_responses": schemas.FAILED_RESPONSES,
    "box_responses": schemas.BOX_RESPONSES,
    "game_sources": schemas.GAME_SOURCES,
    "mended_files": schemas.FILES,
    "rejected_profiles": schemas.REJECTED_PROFILES,
    "numbered_lines": schemas.NUMBERED_LINES,
    "box_records": schemas.BOX_RECORDS,
    "shot_records": schemas.SHOT_RECORDS,
    "quarantine": schemas.QUARANTINE,
    "game_status": schemas.GAME_STATUS,
    "live_team_records": schemas.LIVE_TEAM_RECORDS,
    "live_player_form": schemas.LIVE_PLAYER_FORM,
    "live_shot_zones": schemas.LIVE_SHOT_ZONES,
}
_LAYOUTS = {
    **dict.fromkeys(FACT_TABLES, Layout("game_month", ("game_id",))),
    **{f"{name}_games": Layout(key=("game_id",), lookups=True) for name in FACT_TABLES},
    **{f"parsed_{feed}": Layout("game_day") for feed in _DATED_FEEDS},
    **dict.fromkeys(
        _HELD_FEED_SCHEMAS, Layout(key=("batch_time", "game_id"), lookups=True)
    ),
    "lines_by_player": Layout(key=("player_id", "game_date"), lookups=True),
    "lines_by_name": Layout(key=("player_name", "game_date"), lookups=True),
    "shots_by_player": Layout(key=("player_id", "game_date"), lookups=True),
}


class SeasonTables(Protocol):
    """Interface for reading a season's tables by name."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame:
        """Read the named table."""


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables. Views do not group by season, so each season has its own warehouse.

    With ``tidy``, data written by this instance is deleted one commit after it is replaced. This
    bounds a stream's disk usage but can cause a slow reader to fail. No other data is ever deleted.
    """

    spark: SparkSession
    root: str
    tidy: bool = False
    _written: dict[str, list[OwnedFolder]] = field(
        default_factory=dict, init=False, compare=False
    )

    def table(self, name: str) -> Table:
        """Open the named table at its latest version."""
        owned_folders = self._written.setdefault(name, []) if self.tidy else None
        path = f"{self.root}/{name}"
        layout = _LAYOUTS.get(name, Layout())
        return Table(self.spark, path, _SCHEMAS.get(name), layout, owned_folders)

    def read(self, name: str) -> DataFrame:
        """Read the latest version of the named table."""
        return self.table(name).read()
