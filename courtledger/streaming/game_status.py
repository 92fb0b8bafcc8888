"""Track each game's highest status from scoreboard polls, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from courtledger.functions.columns import aggregate_by_key, add_columns
from courtledger.operators.games import STATUS_FINISHED
from courtledger.sources.warehouse import Warehouse
from courtledger.streaming.batches import for_each_batch

TABLE = "game_status"

# The UTC date of finished_at, regardless of the session time zone.
_LANDING_DAY = (
    "date_from_unix_date(CAST(floor(unix_seconds(finished_at) / 86400) AS INT))"
)


def aggregate_game_states(polls: DataFrame) -> DataFrame:
    """Return each game's highest status, poll count, and the arrival time of its first final poll."""
    finished_filter = f"FILTER (WHERE gamestatus = {STATUS_FINISHED})"
    states = aggregate_by_key(
        polls.filter("gameid IS NOT NULL").dropDuplicates(["arrival_no"]),
        ["gameid AS game_id"],
        {
            "status": "max(gamestatus)",
            "polls": "count(1)",
            "finished_date": f"min(game_date) {finished_filter}",
            "finished_at": f"min(landed_at) {finished_filter}",
        },
    )
    days_to_land = f"CAST(datediff({_LANDING_DAY}, finished_date) AS BIGINT)"
    return add_columns(states, {"days_to_land": days_to_land})


def start(
    polls: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each batch's changed games. Late polls are never dropped."""

    def upsert_batch(changed_games: DataFrame, _batch_id: int) -> None:
        warehouse.table(TABLE).merge(changed_games, ["game_id"])

    return for_each_batch(
        aggregate_game_states(polls), upsert_batch, warehouse, TABLE, every
    )


def read_current(warehouse: Warehouse) -> DataFrame:
    """Read every game's state as of the latest batch."""
    return warehouse.read(TABLE)
