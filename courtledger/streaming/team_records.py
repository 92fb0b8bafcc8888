"""Incrementally update each team's record and scoring margin as box-score lines arrive.

A late line can add an opponent or reverse a result that was already counted. The state store
therefore holds each team's points per game, and ``live_side_points`` keeps their change history.
For each game that a batch affects, the previous results are retracted from the team totals and the
updated results are added. Only the earlier batches containing those games are read.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from courtledger.functions.columns import (
    aggregate_by_key,
    add_columns,
    alias_expressions,
)
from courtledger.functions.numbers import ratio, round_half_up
from courtledger.operators.keys import KeyFilter
from courtledger.operators.teams import TEAM_GAME_KEY, compute_game_results
from courtledger.session import run_concurrently
from courtledger.sources.scratch import short_lived_path
from courtledger.sources.warehouse import Warehouse
from courtledger.streaming.batches import (
    add_to_totals,
    for_each_batch,
    is_batch_committed,
)
from courtledger.streaming.waiting import NOW, earlier_batches, set_aside, woken

TABLE = "live_team_records"
INPUT_COLUMNS = (*TEAM_GAME_KEY, "pts")

# One game result's contribution to its team's totals.
_ADDITIVE_METRICS = {
    "games_played": "1",
    "wins": "IF(result = 'W', 1, 0)",
    "scored": "team_pts",
    "scored_games": "nvl2(team_pts, 1, 0)",
    "allowed": "opponent_pts",
    "allowed_games": "nvl2(opponent_pts, 1, 0)",
}
_SCORED = ratio("scored", "scored_games")
_ALLOWED = ratio("allowed", "allowed_games")
_DERIVED_METRICS = {
    "losses": "games_played - wins",
    "win_pct": round_half_up(ratio("wins", "games_played"), 3),
    "avg_pts": round_half_up(_SCORED, 1),
    "avg_pts_allowed": round_half_up(_ALLOWED, 1),
    "avg_point_diff": round_half_up(f"{_SCORED} - {_ALLOWED}", 1),
}


def _aggregate_points(lines: DataFrame) -> DataFrame:
    """Sum points per game and ``side``. The null side holds the whole game's batch time range."""
    side_column = {"side": "explode(array(struct(game_date, team), NULL))"}
    aggregations = {
        "pts": "sum(pts)",
        "batch_time": "max(batch_time)",
        "first_in_lines": "min(batch_time)",
        "last_in_lines": "max(batch_time)",
    }
    return aggregate_by_key(
        add_columns(lines, side_column | NOW), ["game_id", "side"], aggregations
    )


def _compute_team_deltas(
    previous_points: DataFrame, latest_points: DataFrame
) -> DataFrame:
    """Compute signed deltas to the team totals from each side's previous and latest points."""
    updates = add_columns(latest_points, {"sign": "1L"})
    versions = add_columns(previous_points, {"sign": "explode(array(1L, -1L))"}).union(
        updates
    )
    group_key = ["struct(game_id, sign) AS game_id", "game_date", "team"]
    points = aggregate_by_key(versions, group_key, {"pts": "max_by(pts, batch_time)"})
    signed_metrics = {
        name: f"game_id.sign * {expr}" for name, expr in _ADDITIVE_METRICS.items()
    }
    return compute_game_results(points, ["pts"]).selectExpr(
        "team", *alias_expressions(signed_metrics)
    )


def apply_batch(warehouse: Warehouse, points: DataFrame, batch_id: int) -> None:
    """Apply a batch's result changes to the team records, unless the batch is already committed."""
    records = warehouse.table(TABLE)
    history = warehouse.table("live_side_points")
    with short_lived_path(warehouse.spark, "touched-games") as temp_path:
        affected_games = KeyFilter.of(
            points, "game_id", temp_path, {"spans": earlier_batches("lines")}
        )
        sides = affected_games.rows.filter("side IS NOT NULL")
        latest_points = sides.select("game_id", "side.*", "pts", "batch_time")
        jobs = {"history": partial(set_aside, history, latest_points, batch_id)}
        if not is_batch_committed(records, batch_id):
            deltas = _compute_team_deltas(
                woken(history, affected_games, affected_games.measured["spans"]),
                latest_points,
            )
            jobs["records"] = partial(
                add_to_totals, records, deltas, ["team"], _DERIVED_METRICS, batch_id
            )
        run_concurrently(warehouse.spark, jobs)


def start(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates the table from box_scores rows arriving in any order."""
    process_batch = partial(apply_batch, warehouse)
    return for_each_batch(
        _aggregate_points(lines.select(*INPUT_COLUMNS)),
        process_batch,
        warehouse,
        TABLE,
        every,
    )


def current(warehouse: Warehouse) -> DataFrame:
    """Read every team's record as of the latest batch."""
    return warehouse.read(TABLE).selectExpr(
        "team", "games_played", "wins", *_DERIVED_METRICS
    )
