"""Loading finished games into the fact tables.

A date range is loaded in one go, not day by day. The only state is the set of game ids that each
table holds, and a table gains whole games or nothing. So any load can be stopped and rerun: it
finds its remaining work from what is stored. Those ids are kept in a small table beside each fact
table, so that a load reads no facts but those added since the load before it. Of that table, it
reads only the pages that may hold its own games, and shuffles only those games' ids.

Each game's lines and shots are kept in one file, so that later aggregations by game shrink the data
before their shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Row

from courtledger.operators import cleaning
from courtledger.operators.games import (
    GAME_KEY,
    completed_games,
    filter_to_season,
    filter_to_games,
    with_row_counts,
)
from courtledger.operators.keys import KeyFilter
from courtledger.operators.ranking import DeduplicateFn, first_per_key_clustered
from courtledger.operators.skew import (
    SemiJoinFn,
    find_hot_keys,
    matching,
    matching_clustered,
    rows_per_task,
)
from courtledger.plans.staging import stage_feeds
from courtledger.season import Season
from courtledger.session import run_concurrently
from courtledger.sources.feeds import Feeds
from courtledger.sources.scratch import materialize_with_metrics, short_lived_path
from courtledger.sources.tables import Table
from courtledger.sources.warehouse import FACT_TABLES, Warehouse

log = logging.getLogger(__name__)

# The feeds with rows per game, and what each calls the game's id.
GAME_FEEDS = {"box_feed": "gameid", "summary_feed": "game_id", "shot_feed": "game_id"}

# The feed that fills each table. Games with unreadable lines are set aside in rejected_games.
_FEED_BY_TABLE = {
    "box_scores": "box_feed",
    "rejected_games": "box_feed",
    "game_summary": "summary_feed",
    "shot_charts": "shot_feed",
}
_GAME_FILTER_BY_TABLE = {
    "box_scores": "reason IS NULL",
    "rejected_games": "reason IS NOT NULL",
}


@dataclass(frozen=True)
class _PendingLoad:
    """The games that one table lacks, their days and landed rows, and which of them are hot."""

    games: DataFrame
    days: list[str]
    row_count: int
    hot: Column | None

    def on_its_days(self, feed: DataFrame) -> DataFrame:
        """Naming each day, and not a range, keeps one late game from widening the scan."""
        dates = ", ".join(f"DATE '{day}'" for day in self.days)
        return feed.filter(f"game_date IN ({dates})")

    def match(self, feed: DataFrame, id_column: str) -> SemiJoinFn:
        """How to pick the games' rows. Any game in the feed may be hot, wanted or not."""
        if self.row_count <= rows_per_task(feed.sparkSession):
            return matching
        return _choose_semi_join(find_hot_keys(feed, id_column))


def _choose_semi_join(hot: Column | None) -> SemiJoinFn:
    """Without hot games, one shuffle by game serves both to pick rows and to drop repeats."""
    return matching_clustered if hot is None else matching


def _make_game_deduplicator(hot: Column | None) -> DeduplicateFn:
    return partial(first_per_key_clustered, cluster="game_id", hot=hot)


def stored_games(warehouse: Warehouse, name: str, table: Table) -> DataFrame:
    """The ``game_id`` of each game in an opened table, possibly more than once."""
    if name not in FACT_TABLES:
        return table.read().select("game_id")
    ids = warehouse.table(f"{name}_games")
    covered = ids.notes.get("source_version", 0)
    if not table.extends(covered):
        ids.replace(
            table.read().select("game_id").distinct(), source_version=table.version
        )
    elif table.same_rows_until(covered) < table.version:
        added = table.read_appended(covered).select("game_id").distinct()
        ids.append(added, source_version=table.version)
    return ids.read()


def has_only_new_games_since(table: Table, version: int) -> bool:
    """Whether ``read_appended`` gives all that a fact table has gained, as whole new games."""
    later = map(table.commit_at, range(version + 1, table.version + 1))
    harmless = (
        commit.compacted_below or commit.notes.get("new_games") for commit in later
    )
    return table.extends(version) and all(harmless)


def _count_rows_per_game(
    finished: KeyFilter,
    season: Season,
    rows_by_feed: Mapping[str, DataFrame],
    stored: Mapping[str, DataFrame],
) -> DataFrame:
    """The finished games, with their numbers of rows in the feeds and among the stored ids."""
    games = finished.rows.select(*GAME_KEY)
    if "box_feed" in rows_by_feed:
        games = cleaning.validate_games(
            games, filter_to_season(rows_by_feed["box_feed"], season)
        )
    landed = {
        feed: filter_to_season(rows, season).selectExpr(
            f"{GAME_FEEDS[feed]} AS game_id"
        )
        for feed, rows in rows_by_feed.items()
    }
    own_ids = {name: finished.among(ids) for name, ids in stored.items()}
    return with_row_counts(games, landed | own_ids)


def _get_feed_count_column(table: str) -> str:
    """The census column with a game's number of rows in the feed that fills the table."""
    return f"rows_in_{_FEED_BY_TABLE[table]}"


def _is_pending_sql(table: str) -> str:
    """SQL for whether a game of the census has landed and belongs in the table, but isn't there."""
    belongs = _GAME_FILTER_BY_TABLE.get(table, "true")
    return (
        f"({_get_feed_count_column(table)} > 0 AND {belongs} AND rows_in_{table} = 0)"
    )


def _pending_stats_sql(table: str) -> str:
    """SQL for the days, the largest size and the total size of the games that a table lacks."""
    day = f"IF({_is_pending_sql(table)}, game_date, NULL)"
    size = f"IF({_is_pending_sql(table)}, {_get_feed_count_column(table)}, NULL)"
    sizes = f"max({size}) AS largest_game, sum({size}) AS row_count"
    return f"struct(collect_set(string({day})) AS days, {sizes})"


def _plan_pending_loads(
    census: DataFrame, tables: Collection[str], path: str
) -> dict[str, _PendingLoad]:
    """The work for each table that lacks any of the landed games.

    The list is made once for all tables and written to the path. Spark then knows its size, and
    joins a short one, such as a day's, to the feeds without shuffling them.
    """
    lacked_by_any = census.filter(" OR ".join(map(_is_pending_sql, tables)))
    games, extents = materialize_with_metrics(
        lacked_by_any, {t: _pending_stats_sql(t) for t in tables}, path
    )

    def work(name: str, extent: Row) -> _PendingLoad:
        own_games = games.filter(_is_pending_sql(name))
        hot = None
        if extent.largest_game > rows_per_task(games.sparkSession):
            hot = find_hot_keys(
                own_games, "game_id", weight=_get_feed_count_column(name)
            )
        return _PendingLoad(own_games, extent.days, extent.row_count, hot)

    return {
        name: work(name, extent)
        for name, extent in extents.items()
        if extent.largest_game
    }


def load_games(
    feeds: Feeds,
    warehouse: Warehouse,
    season: Season,
    finished: KeyFilter,
    rows_by_feed: Mapping[str, DataFrame],
    sides: DataFrame | None = None,
) -> dict[str, int]:
    """Store those of some finished games that are new, and return the rows added per table.

    The feed rows must hold whole games, since a game with any stored row is skipped from then on.
    Shots follow the landed lines, not the stored ones, so no table waits for another. The teams
    with lines are looked up in the box feed, unless their ``sides`` are given.
    """
    tables = {
        name: warehouse.table(name)
        for name in _FEED_BY_TABLE
        if _FEED_BY_TABLE[name] in rows_by_feed
    }
    if not finished.count:
        return dict.fromkeys(tables, 0)

    def cleaned(name: str, work: _PendingLoad) -> DataFrame:
        rows = work.on_its_days(rows_by_feed[_FEED_BY_TABLE[name]])
        if name == "rejected_games":
            return cleaning.rejected_games(work.games)
        if name == "box_scores":
            match = work.match(rows, "gameid")
            return cleaning.clean_box_scores(
                rows, work.games, _make_game_deduplicator(work.hot), match
            )
        if name == "game_summary":
            return cleaning.clean_game_summaries(rows, work.games)
        if sides is None:
            lines = filter_to_games(
                work.on_its_days(feeds.read("box_feed")), work.games, "gameid"
            )
            with_lines = cleaning.get_valid_game_teams(lines)
        else:
            with_lines = filter_to_games(sides, work.games)
        shots = cleaning.filter_league_shots(rows, feeds.read("league_teams"), season)
        match = work.match(rows, "game_id")
        return cleaning.clean_shots(
            shots,
            with_lines,
            deduplicate=_make_game_deduplicator(work.hot),
            match=match,
        )

    def load(name: str, work: _PendingLoad) -> int:
        return tables[name].append(cleaned(name, work), new_games=True)

    listings = {
        name: partial(stored_games, warehouse, name, tables[name]) for name in tables
    }
    stored = run_concurrently(warehouse.spark, listings)
    census = _count_rows_per_game(finished, season, rows_by_feed, stored)
    with short_lived_path(warehouse.spark, "missing-games") as path:
        to_do = _plan_pending_loads(census, tables, path)
        jobs = {name: partial(load, name, work) for name, work in to_do.items()}
        added = dict.fromkeys(tables, 0) | run_concurrently(warehouse.spark, jobs)
    log.info("Rows added for %s to %s: %s", season.first_day, season.last_day, added)
    if rejected := added.get("rejected_games"):
        log.warning(
            "%d games were rejected; see %s", rejected, tables["rejected_games"].path
        )
    return added


def backfill(
    feeds: Feeds,
    warehouse: Warehouse,
    season: Season,
    only: Collection[str] = GAME_FEEDS,
) -> dict[str, int]:
    """Load the games finished on the season's days from all feeds, or ``only`` some.

    Returns the rows added per table. A table without new games is not touched. Of JSON and CSV
    feeds only new files are parsed. Their broken lines are reported, as are the box-score responses
    that those spoil, and no other response is held back.
    """
    consulted = {
        "scoreboard_feed",
        *only,
        *(["box_feed"] if "shot_feed" in only else []),
    }
    feeds = stage_feeds(feeds, warehouse, consulted, season)
    games = completed_games(feeds.read("scoreboard_feed"), season).select(*GAME_KEY)
    with short_lived_path(warehouse.spark, "finished-games") as path:
        rows_by_feed = {feed: feeds.read(feed) for feed in only}
        return load_games(
            feeds, warehouse, season, KeyFilter.of(games, "game_id", path), rows_by_feed
        )


def daily_update(
    feeds: Feeds,
    warehouse: Warehouse,
    season: Season,
    day: date | None = None,
    only: Collection[str] = GAME_FEEDS,
) -> dict[str, int]:
    """Load one day's finished games, by default yesterday's."""
    return backfill(
        feeds, warehouse, season.on(day or date.today() - timedelta(days=1)), only
    )


def _screen_box_feed(
    feeds: Feeds, warehouse: Warehouse, season: Season
) -> tuple[DataFrame, DataFrame]:
    feeds = stage_feeds(feeds, warehouse, ["scoreboard_feed", "box_feed"], season)
    box_feed = filter_to_season(feeds.read("box_feed"), season)
    finished = completed_games(feeds.read("scoreboard_feed"), season)
    return box_feed, cleaning.validate_games(finished, box_feed)


def append_unchecked(feeds: Feeds, warehouse: Warehouse, season: Season) -> int:
    """Append every accepted box-score line, repeats and stored games included.

    Unlike the other jobs, this one adds the same rows again when it is rerun.
    """
    lines = cleaning.get_valid_lines(*_screen_box_feed(feeds, warehouse, season))
    added = warehouse.table("box_scores").append(lines.drop("arrival_no"))
    log.info("Appended %d unchecked lines to box_scores", added)
    return added


def apply_corrections(feeds: Feeds, warehouse: Warehouse, season: Season) -> int:
    """Merge each player's latest line into box_scores, and return the number of lines merged.

    This applies corrections and completes half-stored games, both of which a load skips.
    """
    box_feed, games = _screen_box_feed(feeds, warehouse, season)
    hot = find_hot_keys(box_feed.selectExpr("gameid AS game_id"), "game_id")
    changes = cleaning.get_latest_box_scores(
        box_feed, games, _make_game_deduplicator(hot), _choose_semi_join(hot)
    )
    merged = warehouse.table("box_scores").merge(changes, cleaning.LINE_KEY)
    log.info("Merged %d lines into box_scores", merged)
    return merged
