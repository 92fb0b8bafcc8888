"""Loading raw box-score files response by response, so that a failed game recovers by itself.

A response, one game's lines in one file, fails if a line is broken or has malformed minutes. A
finished game that is not stored takes the first response to land that didn't fail and in which
somebody played. Nothing is mixed in from its other responses.

``box_responses`` keeps the outcome of every response, so a file is parsed only once, unless a sound
response in it could not be loaded and now can. ``game_sources`` tells which one each game took.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from courtledger import schemas
from courtledger.functions.columns import aggregate_by_key, add_columns
from courtledger.functions.text import has_played, minutes_status
from courtledger.operators import cleaning
from courtledger.operators.games import GAME_KEY, completed_games, exclude_stored_games
from courtledger.operators.keys import KeyFilter
from courtledger.operators.ranking import first_per_key
from courtledger.operators.skew import lookup_join
from courtledger.plans.loads import stored_games
from courtledger.plans.screening import (
    FILE_KEY,
    extract_game_id_sql,
    record_failures,
    summarize_responses,
)
from courtledger.plans.staging import stage_feeds
from courtledger.season import Season
from courtledger.session import run_concurrently
from courtledger.sources import landed
from courtledger.sources.feeds import Feeds
from courtledger.sources.folders import list_files, collect_paths
from courtledger.sources.scratch import materialize, short_lived_path
from courtledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_RESPONSE_KEY = ["file_name", "game_id"]


def _validate_response_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The typed lines with their file's landing time, ``game_id`` and any ``reason`` to fail."""
    checked = landed.validate_box_lines(lines).withColumnRenamed("reason", "fault")
    bad_minutes = (
        f"IF({minutes_status('minutes')} = 'malformed', 'malformed_minutes', NULL)"
    )
    judged = {
        "game_id": f"IF(fault IS NULL, gameid, {extract_game_id_sql('line_text', 'gameId')})",
        "reason": f"coalesce(fault, {bad_minutes})",
    }
    return lookup_join(
        add_columns(checked, judged).drop("line_text"),
        files.select(*FILE_KEY),
        ["file_name"],
    )


def _summarize_response_outcomes(lines: DataFrame) -> DataFrame:
    """The ``responses``, each with the ``dates`` under which somebody played in it."""
    played = lines.filter(f"reason IS NULL AND {has_played('minutes')}")
    dates = aggregate_by_key(
        played, _RESPONSE_KEY, {"dates": "sort_array(collect_set(game_date))"}
    )
    return (
        summarize_responses(lines)
        .join(dates, _RESPONSE_KEY, "left")
        .select(*schemas.BOX_RESPONSES.names)
    )


def _filter_loadable_responses(outcomes: DataFrame, lacking: DataFrame) -> DataFrame:
    sound = add_columns(
        outcomes.filter("reason IS NULL"), {"game_date": "explode(dates)"}
    )
    return sound.join(lacking, GAME_KEY, "left_semi")


def _load_response_files(
    files: DataFrame,
    read: Callable[[KeyFilter], DataFrame],
    feeds: Feeds,
    warehouse: Warehouse,
    season: Season,
) -> int:
    """Write the ledgers before the lines. A run that stops in between leaves its games loadable."""
    box_scores = warehouse.table("box_scores")
    ledger = warehouse.table("box_responses")
    polls = stage_feeds(feeds, warehouse, ["scoreboard_feed"], season).read(
        "scoreboard_feed"
    )
    stored = stored_games(warehouse, "box_scores", box_scores)
    with short_lived_path(warehouse.spark, "responses") as path:
        finished = KeyFilter.of(
            completed_games(polls, season), "game_id", f"{path}/finished"
        )
        lacking = materialize(exclude_stored_games(finished, stored), f"{path}/games")
        known = ledger.read()
        settled = known.join(
            _filter_loadable_responses(known, lacking), FILE_KEY, "left_anti"
        )
        wanted = KeyFilter.of(
            files.join(settled, FILE_KEY, "left_anti"), "file_name", f"{path}/files"
        )
        if not wanted.count:
            return 0
        lines = materialize(
            _validate_response_lines(read(wanted), wanted.rows), f"{path}/lines"
        )
        outcomes = materialize(_summarize_response_outcomes(lines), f"{path}/outcomes")
        first = first_per_key(
            _filter_loadable_responses(outcomes, lacking),
            ["game_id"],
            ["landed_at", "file_name"],
        )
        taken = lookup_join(
            lines, first.select(*_RESPONSE_KEY), _RESPONSE_KEY, "left_semi"
        )

        def record() -> None:
            record_failures(warehouse, outcomes)
            ledger.append(outcomes.join(wanted.among(known), FILE_KEY, "left_anti"))

        sources = first.select(*schemas.GAME_SOURCES.names)
        note_sources = partial(
            warehouse.table("game_sources").merge, sources, ["game_id"]
        )
        run_concurrently(warehouse.spark, {"outcomes": record, "sources": note_sources})
        added = box_scores.append(
            cleaning.clean_box_scores(taken, first), new_games=True
        )
    log.info("Loaded %d lines from %d box-score files", added, wanted.count)
    return added


def load_responses(
    lines: DataFrame, feeds: Feeds, warehouse: Warehouse, season: Season
) -> int:
    """Load the box-score files among landed lines, and return the number of rows added.

    The lines must make up whole files, and may include those of earlier runs. A file has landed
    with its last line. The feeds supply the scoreboard.
    """
    lines = lines.filter(f"feed = '{landed.BOX_FEED}'")
    files = aggregate_by_key(lines, ["file_name"], {"landed_at": "max(landed_at)"})
    return _load_response_files(
        files, lambda wanted: wanted.among(lines), feeds, warehouse, season
    )


def load_response_folder(
    folder: str, feeds: Feeds, warehouse: Warehouse, season: Season
) -> int:
    """Like ``load_responses``, for a folder of JSON Lines files. Known ones aren't opened."""

    def read(wanted: KeyFilter) -> DataFrame:
        return landed.read_text_folder(
            feeds.spark, collect_paths(wanted.rows), landed.BOX_FEED
        )

    return _load_response_files(
        list_files(feeds.spark, folder), read, feeds, warehouse, season
    )


def _with_held_flag(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    stored = stored_games(
        warehouse, "box_scores", warehouse.table("box_scores")
    ).distinct()
    marked = lookup_join(rows, add_columns(stored, {"stored": "true"}), ["game_id"])
    return add_columns(marked, {"held": "nvl2(game_id, stored IS NULL, NULL)"}).drop(
        "stored"
    )


def failed_responses(warehouse: Warehouse) -> DataFrame:
    """Every response that any load found fault with, and whether its game is still ``held``.

    That is null for broken lines that name no game.
    """
    return _with_held_flag(warehouse.read("failed_responses"), warehouse)


def get_game_load_status(warehouse: Warehouse) -> DataFrame:
    """Each game's ``responses`` and ``failed_responses``, its ``status`` and its ``loaded_from``.

    A game is 'held' while it has no lines, and 'stored' if they came by another job. Otherwise it
    was 'recovered' after a failed response, or simply 'loaded'.
    """
    sources = warehouse.read("game_sources").selectExpr(
        "game_id", "struct(landed_at, file_name) AS source"
    )
    games = aggregate_by_key(
        lookup_join(
            warehouse.read("box_responses").filter("game_id IS NOT NULL"),
            sources,
            ["game_id"],
        ),
        ["game_id"],
        {
            "responses": "count(1)",
            "failed_responses": "count(reason)",
            "source_time": "max(source.landed_at)",
            "recovered": "any(reason IS NOT NULL AND struct(landed_at, file_name) < source)",
        },
    )
    status = """CASE WHEN held THEN 'held' WHEN source_time IS NULL THEN 'stored'
        WHEN recovered THEN 'recovered' ELSE 'loaded' END"""
    return _with_held_flag(games, warehouse).selectExpr(
        "game_id",
        f"{status} AS status",
        "responses",
        "failed_responses",
        "IF(held, NULL, source_time) AS loaded_from",
    )
