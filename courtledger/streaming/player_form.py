"""Maintain each player's rolling averages over recent games, including late-arriving games.

Box-score lines are append-only, so a line that drops out of a player's latest 15 cannot re-enter.
The state store therefore holds, and each task shuffles, only 15 lines and a count per player name.
A batch does not read any table; it only upserts the players that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction
from pyspark.sql.streaming import StreamingQuery

from courtledger.functions.columns import add_columns, alias_expressions
from courtledger.functions.numbers import ratio, round_half_up
from courtledger.operators.players import (
    FORM_WINDOW,
    ROLLING_GAMES,
    build_rolling_mean_specs,
)
from courtledger.sources.warehouse import Warehouse
from courtledger.streaming.batches import for_each_batch

TABLE = "live_player_form"
INPUT_COLUMNS = (*FORM_WINDOW.key, *FORM_WINDOW.order)


def _recent_mean_sql(stat: str, games: int) -> str:
    non_null = f"array_compact(slice(latest.{stat}, 1, {games}))"
    return ratio(
        f"aggregate({non_null}, 0L, (total, value) -> total + value)",
        f"size({non_null})",
    )


def compute_latest_form(lines: DataFrame) -> DataFrame:
    """Return the line count, last game date and latest rolling averages for each player name."""
    # An IS NULL flag before each column makes the structs sort with nulls last.
    struct_fields = ", ".join(
        f"{column} IS NULL AS no_{column}, {column}" for column in FORM_WINDOW.order
    )
    # Spark 4.1's only aggregate that keeps just the k largest values is not exposed in SQL.
    latest = InternalFunction.collect_top_k(
        F.expr(f"struct({struct_fields})"), max(ROLLING_GAMES), False
    )
    lines_by_player = lines.filter("player_name IS NOT NULL").groupBy("player_name")
    states = lines_by_player.agg(
        F.expr("count(1) AS line_count"), latest.alias("latest")
    )
    means = {
        name: _recent_mean_sql(*spec)
        for name, spec in build_rolling_mean_specs().items()
    }
    return add_columns(states, means).selectExpr(
        "player_name",
        "line_count",
        "array_max(latest.game_date) AS last_game_date",
        *alias_expressions({name: round_half_up(name, 1) for name in means}),
    )


def start(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates the table from box_scores rows arriving in any order."""

    def upsert_batch(changed_players: DataFrame, _batch_id: int) -> None:
        warehouse.table(TABLE).merge(changed_players, ["player_name"])

    return for_each_batch(
        compute_latest_form(lines.select(*INPUT_COLUMNS)),
        upsert_batch,
        warehouse,
        TABLE,
        every,
    )


def current(warehouse: Warehouse) -> DataFrame:
    """Read the rolling averages for every player name as of the latest batch."""
    return warehouse.read(TABLE)
