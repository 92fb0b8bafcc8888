"""Helpers for ``foreachBatch`` processing and exactly-once table writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from courtledger.functions.columns import Expressions, aggregate_by_key, add_columns
from courtledger.session import settings
from courtledger.sources.tables import Table
from courtledger.sources.warehouse import Warehouse

_POLL_SECONDS = 1
_BATCHES_PER_TIDYING = 64

# Late rows are never dropped, so state lasts all season. Store it on disk, off the executor heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def for_each_batch(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    warehouse: Warehouse,
    job_name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with the trigger interval ``every``, such as '1 minute'.

    Without an interval, the query processes all available data and then stops.

    The checkpoint is stored in the warehouse, because it is only valid with the job's tables.
    State is kept in RocksDB unless the session configures another provider.
    """
    spark = rows.sparkSession
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with settings(
        spark,
        {key: spark.conf.get(key, value) for key, value in _STATE_STORE_CONFIG.items()},
    ):
        return (
            rows.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{warehouse.root}/_streams/{job_name}")
            .trigger(**trigger)
            .start()
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Check whether the batch is already committed to the table, as when a restart replays it."""
    return table.notes.get("batch_id", -1) >= batch_id


def should_compact(batch_id: int) -> bool:
    """Check whether this batch should also compact the small files written by earlier batches."""
    return (batch_id + 1) % _BATCHES_PER_TIDYING == 0


def add_to_totals(
    table: Table,
    changes: DataFrame,
    key: Sequence[str],
    derived: Expressions,
    batch_id: int,
) -> None:
    """Add a batch's deltas to a small table of totals per key and recompute its derived columns."""
    rows = changes.union(table.read().selectExpr(*changes.columns))
    sums = {column: f"sum({column})" for column in changes.columns if column not in key}
    table.replace(
        add_columns(aggregate_by_key(rows, key, sums), derived), batch_id=batch_id
    )
