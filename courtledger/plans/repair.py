"""Remove duplicate box-score lines and shots that unvalidated loads left in the fact tables.

Removed rows are archived in ``<table>_removed`` before the fact table is overwritten. An
interrupted repair therefore loses no data, and a rerun does not archive the same rows twice.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from courtledger.functions.columns import aggregate_by_key, add_columns, nan_to_null
from courtledger.operators.cleaning import LINE_KEY, SHOT_KEY
from courtledger.operators.ranking import first_per_key
from courtledger.operators.skew import lookup_join
from courtledger.session import run_concurrently
from courtledger.sources.scratch import (
    materialize,
    materialize_with_metrics,
    short_lived_path,
)
from courtledger.sources.tables import Table
from courtledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DEDUP_KEYS = {"box_scores": LINE_KEY, "shot_charts": SHOT_KEY}


def _with_key_struct(df: DataFrame, name: str) -> DataFrame:
    """Add the deduplication key as a ``_key`` struct, which makes joins on it null-safe."""
    return add_columns(df, {"_key": f"struct({', '.join(DEDUP_KEYS[name])})"})


def _get_last_applied_version(table: Table, archive: Table) -> int:
    """Return the latest archive version whose rows have all been removed from the fact table."""
    if not archive.exists:
        return 0
    next_version = archive.notes["source_version"] + 1
    repair_committed = next_version <= table.version and table.commit_at(
        next_version
    ).notes.get("repaired")
    return archive.version if repair_committed else archive.notes["settled_version"]


def _deduplicate_table(warehouse: Warehouse, name: str) -> int:
    table = warehouse.table(name)
    archive = warehouse.table(f"{name}_removed")
    df = _with_key_struct(table.read(), name)
    duplicate_counts = _with_key_struct(
        aggregate_by_key(df, DEDUP_KEYS[name], {"size": "count(1)"}).filter("size > 1"),
        name,
    )
    with short_lived_path(warehouse.spark, "repeats") as path:
        duplicate_keys, metrics = materialize_with_metrics(
            duplicate_counts, {"surplus": "sum(size - 1)"}, f"{path}/keys"
        )
        if not metrics["surplus"]:
            return 0
        duplicates_df = materialize(
            lookup_join(df, duplicate_keys, ["_key"], "left_semi"), f"{path}/rows"
        )
        # Order by every column so that the result is deterministic across reruns.
        retained_df = first_per_key(
            duplicates_df, DEDUP_KEYS[name], ["game_date", *table.schema.names]
        )

        applied_version = _get_last_applied_version(table, archive)
        removed_df = (
            duplicates_df.exceptAll(retained_df)
            .drop("_key")
            .exceptAll(archive.read_appended(applied_version))
        )
        archive.append(
            removed_df, source_version=table.version, settled_version=applied_version
        )
        unique_df = lookup_join(df, duplicate_keys, ["_key"], "left_anti")
        table.replace(unique_df.union(retained_df).drop("_key"), repaired=True)
    return metrics["surplus"]


def remove_duplicates(warehouse: Warehouse) -> dict[str, int]:
    """Keep the earliest-dated row per key and return the number of rows removed per table."""
    jobs = {name: partial(_deduplicate_table, warehouse, name) for name in DEDUP_KEYS}
    counts = run_concurrently(warehouse.spark, jobs)
    log.info("Removed repeated rows: %s", counts)
    return counts


def summarize_repair(warehouse: Warehouse, name: str) -> DataFrame:
    """Count each game's retained rows, removed rows and duplicate keys with conflicting values."""
    retained_df = warehouse.read(name)
    removed_df = warehouse.read(f"{name}_removed")
    removed_with_key = _with_key_struct(removed_df, name)
    retained_matches = lookup_join(
        _with_key_struct(retained_df, name),
        removed_with_key.select("_key").distinct(),
        ["_key"],
        "left_semi",
    )
    distinct_counts = (
        nan_to_null(retained_matches.union(removed_with_key).drop("_key"))
        .distinct()
        .groupBy(*DEDUP_KEYS[name])
        .count()
    )
    labeled_df = (
        retained_df.selectExpr("game_id", "'kept' AS kind", "game_date")
        .union(removed_df.selectExpr("game_id", "'removed'", "NULL"))
        .union(
            distinct_counts.filter("count > 1").selectExpr(
                "game_id", "'conflict'", "NULL"
            )
        )
    )
    aggs = {
        "row_count": "count_if(kind = 'kept')",
        "rows_removed": "count_if(kind = 'removed')",
        "conflicting_keys": "count_if(kind = 'conflict')",
        "last_game_date": "max(game_date)",
    }
    return aggregate_by_key(labeled_df, ["game_id"], aggs).selectExpr(
        f"'{name}' AS table_name", "*"
    )
