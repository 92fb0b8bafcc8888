"""Build all four page sections for the selected players in a single request."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame

from courtledger.functions.columns import add_columns
from courtledger.operators.keys import KeyFilter
from courtledger.operators.skew import lookup_join
from courtledger.operators.teams import compute_game_results
from courtledger.pages import player_pages
from courtledger.sources.scratch import materialize
from courtledger.sources.warehouse import SeasonTables

# One or more player ids or names, or a DataFrame with a single player_id or player_name column.
PlayerSelection = int | str | Iterable[int | str] | DataFrame


@dataclass(frozen=True)
class PlayerPages:
    """Player page sections, with one ``profile`` row per page.

    ``trend`` is keyed by player name and the other sections by player id.
    """

    profile: DataFrame
    game_log: DataFrame
    trend: DataFrame
    opponents: DataFrame

    def stacked(self) -> DataFrame:
        """Union all sections, tagging rows with player name and id, ``section`` and ``row_no``.

        The player name as spelled in the opponent splits is kept as ``listed_as``.
        """
        page_keys = self.profile.select("player_name", "player_id")
        opponents = self.opponents.withColumnRenamed("player_name", "listed_as")
        sections = {
            "profile": (self.profile, "1L"),
            "game_log": (self.game_log.join(page_keys, "player_id"), "game_no"),
            "trend": (self.trend.join(page_keys, "player_name"), "point_no"),
            "opponents": (opponents.join(page_keys, "player_id"), "place"),
        }
        tagged_sections = (
            add_columns(df, {"section": f"'{name}'", "row_no": row_no_expr}).drop(
                row_no_expr
            )
            for name, (df, row_no_expr) in sections.items()
        )
        combined = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_sections,
        )
        leading_cols = [*page_keys.columns, "section", "row_no"]
        return combined.select(
            *leading_cols,
            *(name for name in combined.columns if name not in leading_cols),
        )


class BoxScoreSource(Protocol):
    """Source of box-score lines and opponents for player pages."""

    def lines(self, player_filter: KeyFilter) -> DataFrame:
        """Return the box-score lines matching the given player ids or names."""

    def results(self, lines: DataFrame) -> DataFrame:
        """Return a row per ``opponent`` for each team and game in the given lines."""


@dataclass(frozen=True)
class _FactTableSource:
    box_scores: DataFrame

    def lines(self, player_filter: KeyFilter) -> DataFrame:
        return player_filter.among(self.box_scores)

    def results(self, lines: DataFrame) -> DataFrame:
        game_ids = lines.select("game_id").distinct()
        return compute_game_results(
            lookup_join(self.box_scores, game_ids, ["game_id"], "left_semi"), ["pts"]
        )


def _to_key_filters(selection: PlayerSelection) -> list[KeyFilter]:
    if isinstance(selection, DataFrame):
        return [KeyFilter.of(selection.distinct(), *selection.columns)]
    players = [selection] if isinstance(selection, int | str) else list(selection)
    return [
        KeyFilter.listing(
            "player_name", (player for player in players if isinstance(player, str))
        ),
        KeyFilter.listing(
            "player_id", (player for player in players if not isinstance(player, str))
        ),
    ]


def _get_distinct_names(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, (df.select("player_name") for df in dfs)).distinct()


def serve_pages(
    tables: SeasonTables,
    selection: PlayerSelection,
    source: BoxScoreSource | None = None,
) -> PlayerPages:
    """Build pages for the selected players.

    Unknown players get no page, and an id gets one page per spelling of the player's name.

    Only lines matching the players' names are averaged, and opponents are resolved only for their
    games. Without a ``source``, both come from a scan of box_scores, which suits bulk requests.
    """
    key_filters = _to_key_filters(selection)
    teams = tables.read("team_info")
    source = source or _FactTableSource(tables.read("box_scores"))
    lines_by_name = materialize(
        source.lines(
            KeyFilter.of(
                _get_distinct_names(map(source.lines, key_filters)), "player_name"
            )
        )
    )
    ratings = tables.read("team_advanced_season")
    profiles = materialize(
        player_pages.build_profiles(
            lines_by_name, tables.read("player_info"), teams, ratings
        )
    )
    selected_names = _get_distinct_names(
        key_filter.among(profiles) for key_filter in key_filters
    )
    page_filter = KeyFilter.of(
        lookup_join(profiles, selected_names, ["player_name"], "left_semi"), "player_id"
    )
    lines_by_id = materialize(source.lines(page_filter))
    results = source.results(lines_by_id)
    return PlayerPages(
        page_filter.rows,
        player_pages.game_logs(lines_by_id, results),
        player_pages.compute_scoring_trends(
            lookup_join(lines_by_name, page_filter.rows, ["player_name"], "left_semi"),
            teams,
        ),
        player_pages.compute_opponent_splits(lines_by_id, results, teams),
    )
