"""Serving tables for looking up a player without scanning the whole season.

The fact tables are clustered by game, so a player's rows are spread across all their files. The
serving tables are sorted by player and written with small Parquet pages, so predicate pushdown
skips other players' pages. Opponents are denormalized onto each box-score line, so a lookup does
not need other players' lines.

Corrected games are upserted into the serving tables by player and game. Because the merge key
includes the player, lookups also skip other players' corrections.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from courtledger.functions.columns import aggregate_by_key, add_columns
from courtledger.operators.keys import KeyFilter
from courtledger.operators.skew import find_hot_keys, lookup_join, sort_evenly
from courtledger.operators.teams import compute_game_results
from courtledger.pages import player_pages, shot_charts
from courtledger.pages.whole_pages import PlayerSelection, PlayerPages, serve_pages
from courtledger.plans.loads import has_only_new_games_since
from courtledger.session import run_concurrently
from courtledger.sources.scratch import materialize, short_lived_path
from courtledger.sources.tables import Table
from courtledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# One or more player ids, or a DataFrame with a player_id column.
PlayerIds = int | Iterable[int] | DataFrame

_LINE_TABLE_BY_KEY = {"player_id": "lines_by_player", "player_name": "lines_by_name"}
_SHOTS_TABLE = "shots_by_player"
_SOURCE_TABLES = {
    **dict.fromkeys(_LINE_TABLE_BY_KEY.values(), "box_scores"),
    _SHOTS_TABLE: "shot_charts",
}
_GAME_TEAM_KEY = ["game_id", "team"]


def _with_opponents(lines: DataFrame) -> DataFrame:
    """Add an ``opponents`` array with one entry per team result. Input must contain whole games."""
    opponent_aggs = {"opponents": "sort_array(collect_list(opponent))"}
    opponents = aggregate_by_key(
        compute_game_results(lines, ["pts"]), _GAME_TEAM_KEY, opponent_aggs
    )
    return lookup_join(lines, opponents, _GAME_TEAM_KEY)


def _rebuild_changed_games(
    box_scores: Table, since_version: int, key: list[str], path: str
) -> DataFrame:
    """Rebuild the serving rows of games changed since a version, for a merge on ``key``.

    Whole games are rebuilt because one changed line can change every player's opponents. A key
    with no remaining lines, e.g. after a name correction, gets a tombstone row with a null date.
    """
    changed_game_ids = (
        box_scores.read_appended(since_version).select("game_id").distinct()
    )
    game_filter = KeyFilter.of(changed_game_ids, "game_id", f"{path}/games")
    lines = materialize(game_filter.among(box_scores.read()), f"{path}/lines")
    historical_keys = (
        game_filter.among(box_scores.read_appended(0)).select(*key).distinct()
    )
    tombstones = historical_keys.join(lines.select(*key).distinct(), key, "left_anti")
    changes = _with_opponents(lines).unionByName(tombstones, allowMissingColumns=True)
    return changes.dropna(subset=key)


def _to_id_filter(player_ids: PlayerIds) -> KeyFilter:
    if isinstance(player_ids, DataFrame):
        return KeyFilter.of(player_ids.select("player_id").distinct(), "player_id")
    return KeyFilter.listing(
        "player_id", [player_ids] if isinstance(player_ids, int) else player_ids
    )


class PlayerStore:
    """Serves game logs, shots and pages for selected players, as of the last ``refresh``.

    Lookups for unknown players return empty results.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse

    @property
    def is_current(self) -> bool:
        """Whether the serving tables are up to date with the fact tables."""
        get_table = self._warehouse.table
        return all(
            (synced_version := get_table(name).notes.get("source_version")) is not None
            and get_table(source).same_rows_until(synced_version)
            == get_table(source).version
            for name, source in _SOURCE_TABLES.items()
        )

    def _follow(self, name: str) -> int:
        target = self._warehouse.table(name)
        source = self._warehouse.table(_SOURCE_TABLES[name])
        synced_version = target.notes.get("source_version")
        commit_metadata = {"source_version": source.version}
        if (
            synced_version is not None
            and source.same_rows_until(synced_version) == source.version
        ):
            return 0
        transform = (
            shot_charts.plotted_shots if name == _SHOTS_TABLE else _with_opponents
        )
        with short_lived_path(source.spark, "served") as path:
            if synced_version is not None and has_only_new_games_since(
                source, synced_version
            ):
                df, write = (
                    transform(source.read_appended(synced_version)),
                    target.append,
                )
            elif (
                synced_version is not None
                and source.extends(synced_version)
                and name != _SHOTS_TABLE
            ):
                merge_key = [target.layout.key[0], "game_id"]
                df = _rebuild_changed_games(source, synced_version, merge_key, path)
                write = partial(target.merge, key=merge_key)
            else:
                df, write = transform(source.read()), target.replace
            if name != _SHOTS_TABLE:
                # Sorting samples its input first, so materialize to avoid joining opponents twice.
                df = materialize(df, f"{path}/served")
            rows_written = write(sort_evenly(df, *target.layout.key), **commit_metadata)
            if target.notes != commit_metadata:
                target.append(df.limit(0), even_if_empty=True, **commit_metadata)
        return rows_written

    def refresh(self) -> dict[str, int]:
        """Refresh the serving tables, and return the number of rows written to each.

        After regular loads, only new games are read and appended. After a corrections merge or an
        unchecked append to box_scores, only the affected games are rewritten. Any other change to
        a fact table, such as a repair, triggers a full rebuild of its serving tables.
        """
        jobs = {name: partial(self._follow, name) for name in _SOURCE_TABLES}
        rows_written = run_concurrently(self._warehouse.spark, jobs)
        log.info("Rows written for serving: %s", rows_written)
        return rows_written

    def lines(self, player_filter: KeyFilter) -> DataFrame:
        """Return the box-score lines matching the given player ids or names, with ``opponents``."""
        serving_df = self._warehouse.read(_LINE_TABLE_BY_KEY[player_filter.column])
        return player_filter.among(serving_df.filter("game_date IS NOT NULL"))

    def results(self, lines: DataFrame) -> DataFrame:
        """Return a row per ``opponent`` for each team and game in ``lines`` from this store."""
        game_teams = lines.select(*_GAME_TEAM_KEY, "opponents").distinct()
        return game_teams.selectExpr(*_GAME_TEAM_KEY, "explode(opponents) AS opponent")

    def game_logs(self, player_ids: PlayerIds) -> DataFrame:
        """Return game logs with opponent and full stat line, ordered by player, newest first."""
        lines = add_columns(
            self.lines(_to_id_filter(player_ids)),
            {"opponent": "explode_outer(opponents)"},
        )
        logs = player_pages.number_game_logs(lines, find_hot_keys(lines, "player_id"))
        return logs.orderBy("player_id", "game_no")

    def shots(self, player_ids: PlayerIds) -> DataFrame:
        """Return the players' shot chart data, ordered by player and date."""
        return shot_charts.get_player_shots(
            _to_id_filter(player_ids).among(self._warehouse.read(_SHOTS_TABLE))
        )

    def pages(self, selection: PlayerSelection) -> PlayerPages:
        """Return all page sections for players selected by id or name."""
        return serve_pages(self._warehouse, selection, self)
