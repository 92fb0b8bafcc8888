"""Parse landed text into typed records, quarantining malformed lines instead of failing the job."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from courtledger import schemas
from courtledger.functions.columns import aggregate_by_key, add_columns
from courtledger.operators.skew import lookup_join
from courtledger.plans import loads
from courtledger.plans.screening import extract_game_id_sql, record_failures
from courtledger.plans.snapshots import report
from courtledger.season import Season
from courtledger.session import run_concurrently
from courtledger.sources import landed
from courtledger.sources.feeds import Feeds
from courtledger.sources.scratch import materialize, short_lived_path
from courtledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_TRANSFORM_BY_TABLE = {
    "box_records": landed.box_records,
    "shot_records": landed.shot_records,
    "quarantine": landed.rejected_lines,
}
_LANDED_LINE_KEY = ["feed", "file_name", "line_no", "text_hash"]


def _with_stable_arrival_numbers(
    lines: DataFrame, warehouse: Warehouse, path: str
) -> DataFrame:
    """Assign each line read from a folder an arrival_no that is stable across runs.

    A line is new if its file has not had that text at that line number before. New lines are
    numbered after the current maximum.
    """
    registry = warehouse.table("numbered_lines")
    lines = materialize(add_columns(lines, {"text_hash": "xxhash64(line_text)"}), path)
    arrival_numbers = (
        warehouse.read(name).select("arrival_no")
        for name in ("numbered_lines", *_TRANSFORM_BY_TABLE)
    )
    max_arrival_no = (
        reduce(DataFrame.union, arrival_numbers)
        .selectExpr("nvl(max(arrival_no), 0)")
        .first()[0]
    )
    new_lines = lines.join(registry.read(), _LANDED_LINE_KEY, "left_anti")
    # Each feed's folder was numbered independently, so each needs its own offset.
    feed_ranges = aggregate_by_key(
        new_lines, ["feed"], {"first": "min(arrival_no)", "last": "max(arrival_no)"}
    )
    for feed, first, last in sorted(feed_ranges.collect()):
        renumbered = new_lines.withColumn(
            "arrival_no", new_lines.arrival_no + (max_arrival_no + 1 - first)
        )
        registry.append(
            renumbered.filter(new_lines.feed == feed).select(
                *schemas.NUMBERED_LINES.names
            )
        )
        max_arrival_no += last - first + 1
    return lines.drop("arrival_no").join(registry.read(), _LANDED_LINE_KEY)


def _validate_lines(lines: DataFrame, warehouse: Warehouse, path: str) -> DataFrame:
    if "line_no" in lines.columns:
        lines = _with_stable_arrival_numbers(lines, warehouse, f"{path}/numbered")
    return materialize(landed.validate_lines(lines), f"{path}/checked")


def _append_new_lines(warehouse: Warehouse, name: str, checked: DataFrame) -> int:
    table = warehouse.table(name)
    df = _TRANSFORM_BY_TABLE[name](checked)
    return table.append(df.join(table.read(), ["arrival_no", "file_name"], "left_anti"))


def route_lines(lines: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Route lines to box_records, shot_records or quarantine, and return the count added to each.

    The input is landed_lines rows, or the output of one ``read_text_folder`` call per feed. Lines
    are parsed once for all three tables, and each table skips only the lines it already contains,
    so a file can be appended to or replaced between runs.
    """
    with short_lived_path(warehouse.spark, "lines") as path:
        checked = _validate_lines(lines, warehouse, path)
        jobs = {
            name: partial(_append_new_lines, warehouse, name, checked)
            for name in _TRANSFORM_BY_TABLE
        }
        counts = run_concurrently(warehouse.spark, jobs)
    log.info(
        "Accepted %(box_records)d box and %(shot_records)d shot lines; rejected %(quarantine)d",
        counts,
    )
    return counts


def _find_blocked_games(checked: DataFrame, rejected_box_lines: DataFrame) -> DataFrame:
    reasons_by_file = aggregate_by_key(
        rejected_box_lines, ["file_name"], {"reason": "min(reason)"}
    )
    games = checked.filter(f"feed = '{landed.BOX_FEED}'").selectExpr(
        "file_name",
        "CAST(NULL AS TIMESTAMP) AS landed_at",
        f"IF(reason IS NULL, gameid, {extract_game_id_sql('line_text', 'gameId')}) AS game_id",
    )
    return lookup_join(games.distinct(), reasons_by_file, ["file_name"], "inner")


def load_lines(
    lines: DataFrame, feeds: Feeds, warehouse: Warehouse, season: Season
) -> dict[str, int]:
    """Load landed text into box_scores and shot_charts, and return the row count added per table.

    Malformed lines are quarantined. A malformed shot affects only that row, but a box-score file
    with a malformed line would produce wrong scores, so the whole file is skipped and recorded in
    held_back_files, and its games in failed_responses. Those games load once the file is fixed or
    they are refetched. ``feeds`` supplies the scoreboard and the teams.
    """
    with short_lived_path(warehouse.spark, "lines") as path:
        checked = _validate_lines(lines, warehouse, path)
        rejected_box_lines = landed.rejected_lines(checked).filter(
            f"feed = '{landed.BOX_FEED}'"
        )
        held_back_files = aggregate_by_key(
            rejected_box_lines, ["file_name"], {"bad_lines": "count(1)"}
        )
        feed_overrides = {
            "box_feed": lookup_join(
                landed.box_records(checked), held_back_files, ["file_name"], "left_anti"
            ),
            "shot_feed": landed.shot_records(checked),
        }
        jobs = {
            "facts": partial(
                loads.backfill,
                replace(feeds, given=feed_overrides),
                warehouse,
                season,
                feed_overrides,
            ),
            "quarantine": partial(_append_new_lines, warehouse, "quarantine", checked),
            "held_back": partial(report, warehouse, "held_back_files", held_back_files),
            "games": partial(
                record_failures,
                warehouse,
                _find_blocked_games(checked, rejected_box_lines),
            ),
        }
        job_results = run_concurrently(warehouse.spark, jobs)
    return job_results["facts"] | {"quarantine": job_results["quarantine"]}
