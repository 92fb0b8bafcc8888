"""Load, build, publish and query a basketball season."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from courtledger import schemas
from courtledger.pages.whole_pages import serve_pages
from courtledger.plans import (
    compaction,
    loads,
    profiles,
    quarantine,
    recovery,
    repair,
    running_averages,
    serving,
    snapshots,
    views,
)
from courtledger.plans.live_catalog import LiveCatalog
from courtledger.plans.player_store import PlayerStore
from courtledger.plans.season_build import build_season
from courtledger.queries.catalog import QUERIES
from courtledger.season import DEFAULT_SEASON, Season
from courtledger.session import start_session
from courtledger.sources import landed
from courtledger.sources.feeds import Feeds, stream_files
from courtledger.sources.tables import SMALL_FILE_BYTES
from courtledger.sources.warehouse import FACT_TABLES, Warehouse
from courtledger.streaming import (
    game_status,
    ingest,
    player_form,
    release,
    shot_zones,
    team_records,
)
from courtledger.streaming.batches import await_all


class Commands:
    """CLI subcommand handlers. Each method's docstring is used as its help text."""

    def __init__(self, spark: SparkSession, args: Namespace) -> None:
        self.spark, self.args = spark, args

    @property
    def feeds(self) -> Feeds:
        return Feeds(self.spark, self.args.feeds)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse, self.args.tidy)

    @property
    def loaded_warehouse(self) -> Warehouse:
        # Missing tables are read as empty, so a mistyped path would look like an empty season.
        if not self.warehouse.table("box_scores").exists:
            raise FileNotFoundError(
                f"No games have been loaded into {self.warehouse.root}"
            )
        return self.warehouse

    @property
    def season(self) -> Season:
        return Season(self.args.season, self.args.first_day, self.args.last_day)

    def adopt(self) -> None:
        """Add existing Parquet data to a fact table without copying it."""
        self.warehouse.table(self.args.table).adopt(self.args.parquet)

    def build_season(self) -> None:
        """Backfill the fact tables, overwrite the player and team tables, and validate views."""
        _require_views(build_season(self.feeds, self.warehouse, self.season).views)

    def backfill(self) -> None:
        """Load the finished games in a date range."""
        loads.backfill(self.feeds, self.warehouse, self.season)

    def daily_update(self) -> None:
        """Load one day's finished games (default: yesterday)."""
        loads.daily_update(self.feeds, self.warehouse, self.season, self.args.day)

    def apply_corrections(self) -> None:
        """Merge the latest box-score rows into the stored table."""
        loads.apply_corrections(self.feeds, self.warehouse, self.season)

    def refresh_averages(self) -> None:
        """Refresh the stored player averages."""
        running_averages.refresh_averages(self.loaded_warehouse)

    def refresh_standings(self) -> None:
        """Overwrite the standings with the latest snapshot."""
        snapshots.refresh_standings(self.feeds, self.warehouse, self.season)

    def publish(self) -> None:
        """Overwrite the dashboard's serving tables."""
        serving.publish_dashboard(
            self.loaded_warehouse, Warehouse(self.spark, self.args.serving)
        )

    def quarantine(self) -> None:
        """Parse a folder of raw text files into typed records and quarantine invalid lines."""
        lines_df = landed.read_text_folder(self.spark, self.args.folder, self.args.feed)
        quarantine.route_lines(lines_df, self.warehouse)

    def load_files(self) -> None:
        """Load folders of JSON box scores and CSV shots, and quarantine malformed records."""
        paths = {
            landed.BOX_FEED: self.args.box_files,
            landed.SHOT_FEED: self.args.shot_files,
        }
        dfs = (
            landed.read_text_folder(self.spark, p, feed)
            for feed, p in paths.items()
            if p
        )
        lines_df = reduce(DataFrame.union, dfs)
        quarantine.load_lines(lines_df, self.feeds, self.warehouse, self.season)

    def load_responses(self) -> None:
        """Load each game from its first valid response in a folder of JSON box scores."""
        recovery.load_response_folder(
            self.args.box_files, self.feeds, self.warehouse, self.season
        )

    def held_back(self) -> None:
        """Show failed responses for games that are still missing box-score rows."""
        failed_df = recovery.failed_responses(self.warehouse).filter(
            "held IS NOT FALSE"
        )
        self._deliver(failed_df.orderBy("landed_at", "file_name", "game_id"))

    def load_profiles(self) -> None:
        """Rebuild the player table from a folder of JSON profiles, named by player id."""
        lines_df = profiles.read_profile_folder(self.spark, self.args.folder)
        profiles.load_profiles(lines_df, self.loaded_warehouse)

    def refresh_players(self) -> None:
        """Refresh the player store used for single-player lookups."""
        PlayerStore(self.loaded_warehouse).refresh()

    def repair(self) -> None:
        """Move duplicate box-score rows and shots from the fact tables into side tables."""
        repair.remove_duplicates(self.loaded_warehouse)

    def compact(self) -> None:
        """Compact a table's small files and merged changes into a few large files."""
        if not self.warehouse.table(self.args.stored_table).exists:
            raise FileNotFoundError(
                f"{self.warehouse.root} has no table {self.args.stored_table}"
            )
        compaction.compact_table(
            self.warehouse, self.args.stored_table, self.args.small_bytes
        )

    def stream_games(self) -> None:
        """Stream games into the fact tables as their files arrive."""
        batch_size = self.args.files_per_batch
        interval = self.args.every
        await_all(
            [
                ingest.start(
                    self.feeds, self.warehouse, self.season, batch_size, interval
                )
            ]
        )

    def stream_release(self) -> None:
        """Buffer feed rows until their game's final poll arrives, then write them as released."""
        batch_size = self.args.files_per_batch
        interval = self.args.every
        await_all([release.start(self.feeds, self.warehouse, batch_size, interval)])

    def stream_status(self) -> None:
        """Track each game's status as scoreboard polls arrive."""
        polls = self.feeds.stream("scoreboard_feed", self.args.files_per_batch)
        await_all([game_status.start(polls, self.warehouse, self.args.every)])

    def stream_zones(self) -> None:
        """Update shooting stats by zone as shots arrive."""
        shots = self.feeds.stream("shot_feed", self.args.files_per_batch)
        teams = self.feeds.read("league_teams")
        await_all(
            [
                shot_zones.start(
                    shots, teams, self.warehouse, self.season, self.args.every
                )
            ]
        )

    def stream_form(self) -> None:
        """Update team records and player form as cleaned box-score Parquet files arrive."""
        path = self.args.folder
        batch_size = self.args.files_per_batch
        box_scores = stream_files(
            self.spark, path, schemas.BOX_SCORES, files_per_batch=batch_size
        )
        jobs = (team_records, player_form)
        await_all(
            [job.start(box_scores, self.warehouse, self.args.every) for job in jobs]
        )

    def sql(self) -> None:
        """Run a SQL statement over the tables and views."""
        self._deliver(LiveCatalog(self.loaded_warehouse).sql(self.args.statement))

    def player(self) -> None:
        """Show player pages by player name or id."""
        players = [
            int(player) if player.isdecimal() else player
            for player in self.args.players
        ]
        store = PlayerStore(self.loaded_warehouse)
        pages = serve_pages(
            self.warehouse, players, store if store.is_current else None
        ).stacked()
        self._deliver(pages.orderBy("player_name", "section", "row_no"))

    def shots(self) -> None:
        """Show the charted shots of players, given by id, as of the last refresh-players."""
        self._deliver(PlayerStore(self.loaded_warehouse).shots(self.args.ids))

    def query(self) -> None:
        """Run a named query on a data folder."""
        self._deliver(QUERIES[self.args.name](self.spark, self.args.folder))

    def _deliver(self, df: DataFrame) -> None:
        if self.args.output:
            df.write.parquet(self.args.output)
        else:
            df.show(self.args.show, truncate=False)


def _require_views(statuses: dict[str, str]) -> None:
    if failed := [name for name, status in statuses.items() if status == views.FAILED]:
        raise SystemExit(f"These views could not be defined: {', '.join(failed)}")


_DATE_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_ARGUMENTS = {
    "--feeds": {"required": True, "help": "folder of landed feeds"},
    "--warehouse": {"required": True, "help": "folder of the season's tables"},
    "--serving": {"required": True, "help": "folder of the serving tables"},
    "--season": {"default": DEFAULT_SEASON.label},
    "--first-day": _DATE_OPTIONS,
    "--last-day": _DATE_OPTIONS,
    "--day": _DATE_OPTIONS,
    "--every": {
        "help": "keep running at an interval such as '1 minute', instead of draining"
    },
    "--files-per-batch": {"type": int},
    "--tidy": {
        "action": "store_true",
        "help": "remove data of this run once it is replaced",
    },
    "--box-files": {"required": True, "help": "folder of JSON Lines box-score files"},
    "--shot-files": {"help": "folder of CSV shot files"},
    "--small-bytes": {
        "type": int,
        "default": SMALL_FILE_BYTES,
        "help": "files below this size",
    },
    "--output": {"help": "write all rows as Parquet to this new folder"},
    "--show": {
        "type": int,
        "default": 20,
        "help": "rows to print if there is no output folder",
    },
    "table": {"choices": FACT_TABLES},
    "stored_table": {"metavar": "table", "help": "any table of the warehouse"},
    "parquet": {"help": "Parquet file or folder"},
    "feed": {"choices": (landed.BOX_FEED, landed.SHOT_FEED)},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "folder": {},
    "statement": {},
    "players": {"nargs": "+"},
    "ids": {"nargs": "+", "type": int},
}
_JOB_ARGS = ("--feeds", "--warehouse", "--season")
_DATE_RANGE_ARGS = ("--first-day", "--last-day")
_STREAM_ARGS = ("--every", "--files-per-batch", "--tidy")
_OUTPUT_ARGS = ("--output", "--show")
_COMMAND_ARGS: dict[Callable[[Commands], None], tuple[str, ...]] = {
    Commands.adopt: ("table", "parquet", "--warehouse"),
    Commands.build_season: (*_JOB_ARGS, *_DATE_RANGE_ARGS),
    Commands.backfill: (*_JOB_ARGS, *_DATE_RANGE_ARGS),
    Commands.daily_update: (*_JOB_ARGS, "--day"),
    Commands.apply_corrections: (*_JOB_ARGS, *_DATE_RANGE_ARGS),
    Commands.refresh_averages: ("--warehouse",),
    Commands.refresh_standings: _JOB_ARGS,
    Commands.publish: ("--warehouse", "--serving"),
    Commands.quarantine: ("feed", "folder", "--warehouse"),
    Commands.load_files: (*_JOB_ARGS, *_DATE_RANGE_ARGS, "--box-files", "--shot-files"),
    Commands.load_responses: (*_JOB_ARGS, *_DATE_RANGE_ARGS, "--box-files"),
    Commands.held_back: ("--warehouse", *_OUTPUT_ARGS),
    Commands.load_profiles: ("folder", "--warehouse"),
    Commands.refresh_players: ("--warehouse",),
    Commands.repair: ("--warehouse",),
    Commands.compact: ("stored_table", "--warehouse", "--small-bytes"),
    Commands.stream_games: (*_JOB_ARGS, *_STREAM_ARGS),
    Commands.stream_release: ("--feeds", "--warehouse", *_STREAM_ARGS),
    Commands.stream_status: ("--feeds", "--warehouse", *_STREAM_ARGS),
    Commands.stream_zones: (*_JOB_ARGS, *_STREAM_ARGS),
    Commands.stream_form: ("folder", "--warehouse", *_STREAM_ARGS),
    Commands.sql: ("statement", "--warehouse", *_OUTPUT_ARGS),
    Commands.player: ("players", "--warehouse", *_OUTPUT_ARGS),
    Commands.shots: ("ids", "--warehouse", *_OUTPUT_ARGS),
    Commands.query: ("name", "folder", *_OUTPUT_ARGS),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="courtledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMAND_ARGS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(
            first_day=DEFAULT_SEASON.first_day, last_day=DEFAULT_SEASON.last_day
        )
        subparser.set_defaults(command=command, tidy=False)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("courtledger").setLevel(logging.INFO)
    try:
        args.command(Commands(start_session(), args))
    except FileNotFoundError as exc:
        raise SystemExit(f"courtledger: {exc}") from exc
