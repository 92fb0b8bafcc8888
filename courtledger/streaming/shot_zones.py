"""Aggregate league teams' shooting by zone directly from the shot feed, deduplicating shots.

Duplicates can arrive arbitrarily late, so the state store keeps every shot's key for the season.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from courtledger.functions.columns import aggregate_by_key, add_columns
from courtledger.functions.numbers import round_half_up
from courtledger.operators.cleaning import SHOT_KEY, filter_league_shots
from courtledger.season import Season
from courtledger.sources.warehouse import Warehouse
from courtledger.streaming.batches import (
    add_to_totals,
    for_each_batch,
    is_batch_committed,
)

TABLE = "live_shot_zones"
INPUT_COLUMNS = (
    "arrival_no",
    "season",
    "season_type",
    "team_id",
    *SHOT_KEY,
    "shot_zone_basic",
    "shot_made_flag",
)


def _deduplicate_shots(
    shot_feed: DataFrame, teams: DataFrame, season: Season
) -> DataFrame:
    """Emit the earliest record of each shot, only in the batch where the shot first appears.

    ``dropDuplicates`` would keep an arbitrary record within a batch. In a stream,
    ``current_timestamp`` is fixed per batch and preserved on replay, so it distinguishes new shots
    from duplicates.
    """
    shots = aggregate_by_key(
        add_columns(
            filter_league_shots(shot_feed, teams, season),
            {"batch_time": "current_timestamp()"},
        ),
        SHOT_KEY,
        {
            "first": "min_by(struct(team, shot_zone_basic, shot_made_flag AS makes), arrival_no)",
            "is_new": "min(batch_time) = max(batch_time)",
        },
    )
    return shots.filter("is_new").selectExpr("1L AS attempts", "first.*")


def apply_batch(warehouse: Warehouse, new_shots: DataFrame, batch_id: int) -> None:
    """Add a batch's new shots to the totals, unless the batch is already committed."""
    table = warehouse.table(TABLE)
    if is_batch_committed(table, batch_id):
        # The state store only advances if the batch is evaluated, so run a no-op write.
        new_shots.write.format("noop").mode("append").save()
    else:
        derived_metrics = {"fg_pct": round_half_up("makes / attempts", 3)}
        add_to_totals(
            table, new_shots, ["team", "shot_zone_basic"], derived_metrics, batch_id
        )


def start(
    shot_feed: DataFrame,
    teams: DataFrame,
    warehouse: Warehouse,
    season: Season,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the table from the shot feed, which must be in arrival order."""
    shots = _deduplicate_shots(shot_feed.select(*INPUT_COLUMNS), teams, season)
    return for_each_batch(
        shots, partial(apply_batch, warehouse), warehouse, TABLE, every
    )


def current(warehouse: Warehouse) -> DataFrame:
    """Read every team's zone totals as of the latest batch."""
    return warehouse.read(TABLE)
