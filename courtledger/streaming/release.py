"""Buffer box-score lines, summaries and shots until their game's final poll arrives.

A row is released, exactly once and unchanged, when both it and a final poll for its game and date
have arrived. It is then written to ``released_<feed>``, where any load can read it. Until then it
is buffered in ``early_<feed>``, with no timeout. ``final_polls`` lists the finished games.
Malformed lines in text feeds, and the responses they invalidate, are reported as in a load and are
not released.

Only keys and row positions are shuffled. Full rows are written by the task that reads them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from courtledger.functions.columns import aggregate_by_key, add_columns
from courtledger.operators.games import GAME_KEY
from courtledger.operators.keys import KeyFilter
from courtledger.operators.skew import lookup_join
from courtledger.plans.compaction import compact_tables
from courtledger.plans.loads import GAME_FEEDS
from courtledger.session import run_concurrently
from courtledger.sources.feeds import Feeds
from courtledger.sources.positions import POSITION_COLUMNS, PositionBitmap, packed
from courtledger.sources.warehouse import Warehouse
from courtledger.streaming.batches import for_each_batch, should_compact
from courtledger.streaming.waiting import (
    POLLS,
    GameStream,
    as_landed,
    earlier_batches,
    in_batches,
    set_aside,
    with_game_id,
)

JOB = "release"


def _read_pending_early_rows(warehouse: Warehouse, feed: str) -> DataFrame:
    return lookup_join(
        warehouse.read(f"early_{feed}"),
        warehouse.read("final_polls"),
        GAME_KEY,
        "left_anti",
    )


def _compact_release_tables(warehouse: Warehouse) -> None:
    for feed in GAME_FEEDS:
        buffer_table = warehouse.table(f"early_{feed}")
        buffer_table.replace(
            _read_pending_early_rows(warehouse, feed), **buffer_table.notes
        )
    compact_tables(
        warehouse, ["final_polls", *(f"released_{feed}" for feed in GAME_FEEDS)]
    )


def _get_packed_positions(
    rows_by_feed: Mapping[str, DataFrame], games: DataFrame
) -> DataFrame:
    """Return the ``packed`` positions of the rows that belong to the given games."""
    rows = reduce(
        DataFrame.union,
        (df.select(*GAME_KEY, *POSITION_COLUMNS) for df in rows_by_feed.values()),
    )
    return lookup_join(packed(rows, *GAME_KEY), games, GAME_KEY, "left_semi")


def _process_batch(
    stream: GameStream, warehouse: Warehouse, rows: DataFrame, batch_id: int
) -> None:
    with stream.opened(rows, warehouse) as batch:
        batch_ranges = {
            f: earlier_batches(f, f"first_in_{POLLS} = batch_time") for f in GAME_FEEDS
        }
        states = batch.states.filter(f"first_in_{POLLS} IS NOT NULL")
        finished = KeyFilter.of(
            states, "game_id", f"{batch.scratch}/finished", batch_ranges
        )
        games = finished.rows
        polled_games = finished.rows.filter(f"last_in_{POLLS} = batch_time")
        newly_finished = games.filter(f"first_in_{POLLS} = batch_time")

        def read_release_candidates(feed: str) -> DataFrame:
            buffered_rows = warehouse.table(f"early_{feed}").read_placed()
            return buffered_rows.filter(in_batches(finished.measured[feed])).filter(
                finished.condition
            )

        candidates = {feed: read_release_candidates(feed) for feed in GAME_FEEDS}
        positions = _get_packed_positions(batch.placed, games).union(
            _get_packed_positions(candidates, newly_finished)
        )
        release_bitmap = PositionBitmap.of(positions, f"{batch.scratch}/due")
        writes = {"final_polls": polled_games.select(*GAME_KEY, "finished_at")}
        for feed, incoming in batch.placed.items():
            writes[f"released_{feed}"] = as_landed(
                feed, release_bitmap.among(incoming.unionByName(candidates[feed]))
            )
            writes[f"early_{feed}"] = release_bitmap.removed_from(incoming).drop(
                *POSITION_COLUMNS
            )
        jobs = {
            name: partial(set_aside, warehouse.table(name), new_rows, batch_id)
            for name, new_rows in writes.items()
        }
        run_concurrently(warehouse.spark, jobs)
    if should_compact(batch_id):
        _compact_release_tables(warehouse)


def start(
    feeds: Feeds,
    warehouse: Warehouse,
    files_per_batch: int | Mapping[str, int] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start streaming the polls and the three game feeds. A game's rows may span multiple files."""
    feed_names = (POLLS, *GAME_FEEDS)
    if not isinstance(files_per_batch, Mapping):
        files_per_batch = dict.fromkeys(feed_names, files_per_batch)
    sources = {
        name: feeds.stream(name, files_per_batch[name], lenient=True)
        for name in feed_names
    }
    stream = GameStream(sources, GAME_KEY)
    process_batch = partial(_process_batch, stream, warehouse)
    return for_each_batch(
        stream.combined(once=True), process_batch, warehouse, JOB, every
    )


def released(warehouse: Warehouse, feed: str) -> DataFrame:
    """Read a feed's released rows as of the latest batch, with all columns."""
    return warehouse.read(f"released_{feed}")


def waiting(warehouse: Warehouse, feed: str) -> DataFrame:
    """Read a feed's pending rows as of the latest batch, with all columns."""
    return as_landed(feed, _read_pending_early_rows(warehouse, feed))


def compute_waiting_times(warehouse: Warehouse) -> DataFrame:
    """Return each row's ``state``, earliest release time and wait, based on arrival times.

    Final polls may be processed out of order, so the release time is only computed at read time.
    """
    parts = (
        with_game_id(feed, read(warehouse, feed)).selectExpr(
            f"'{feed}' AS feed",
            "arrival_no",
            *GAME_KEY,
            f"'{state}' AS state",
            "landed_at",
        )
        for feed in GAME_FEEDS
        for state, read in (("released", released), ("waiting", waiting))
    )
    polls = aggregate_by_key(
        warehouse.read("final_polls"), GAME_KEY, {"finished_at": "min(finished_at)"}
    )
    rows = lookup_join(reduce(DataFrame.union, parts), polls, GAME_KEY)
    released_at = "IF(state = 'released', greatest(landed_at, finished_at), NULL)"
    rows = add_columns(rows, {"released_at": released_at})
    wait_seconds = "(unix_micros(released_at) - unix_micros(landed_at)) div 1000000"
    return add_columns(rows, {"wait_seconds": wait_seconds}).drop(
        "landed_at", "finished_at"
    )
