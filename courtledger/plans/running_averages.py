"""Maintain player averages incrementally, without a full scan of box_scores.

The table stores sums and counts alongside the averages and records the last processed version of
box_scores. Loads only append new games, so their sums and game counts are additive. Any other
kind of write, such as a merge of corrections, triggers a full rebuild.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from courtledger.functions.columns import aggregate_by_key, add_columns
from courtledger.functions.numbers import ratio, round_half_up
from courtledger.operators.players import STINT_KEY, stat_value_sql, aggregate_stints
from courtledger.plans.loads import has_only_new_games_since
from courtledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TABLE = "running_player_averages"

_STATS = ("min", "pts", "reb", "ast")
_PARTIAL_AGGS = {
    f"{agg}_{stat}": f"{agg}({stat_value_sql(stat)})"
    for stat in _STATS
    for agg in ("sum", "count")
}
_AVERAGES = {
    stat: round_half_up(ratio(f"sum_{stat}", f"count_{stat}"), 1) for stat in _STATS
}


def _aggregate_totals(lines: DataFrame, games_added: str) -> DataFrame:
    # Use a struct as the join key so that stints match even if the name, ID or team is null.
    return aggregate_stints(lines, _PARTIAL_AGGS).selectExpr(
        f"struct({', '.join(STINT_KEY)}) AS stint",
        "games_played",
        f"{games_added} AS games_added",
        *_PARTIAL_AGGS,
    )


def refresh_averages(warehouse: Warehouse) -> int:
    """Refresh the stored averages and return the number of rows written."""
    box_scores = warehouse.table("box_scores")
    averages = warehouse.table(TABLE)
    processed_version = averages.notes.get("source_version")
    current_version = box_scores.version
    if (
        processed_version is not None
        and box_scores.same_rows_until(processed_version) == current_version
    ):
        return 0
    output_exprs = {**_AVERAGES, "source_version": f"{current_version}L"}
    if processed_version is None or not has_only_new_games_since(
        box_scores, processed_version
    ):
        df = add_columns(
            _aggregate_totals(box_scores.read(), games_added="0L"), output_exprs
        )
        count = averages.replace(df, source_version=current_version)
    else:
        new_totals = _aggregate_totals(
            box_scores.read_appended(processed_version), games_added="games_played"
        )
        existing_totals = averages.read().join(
            new_totals.select("stint"), "stint", "left_semi"
        )
        combined_totals = new_totals.unionByName(
            existing_totals.drop("games_added"), allowMissingColumns=True
        )
        sum_aggs = {
            column: f"sum({column})"
            for column in ("games_played", "games_added", *_PARTIAL_AGGS)
        }
        df = add_columns(
            aggregate_by_key(combined_totals, ["stint"], sum_aggs), output_exprs
        )
        count = averages.merge(df, ["stint"], source_version=current_version)
    log.info("Wrote %d rows of %s", count, TABLE)
    return count


def read_averages(warehouse: Warehouse) -> DataFrame:
    """Return the stored averages with the number of games the last refresh added to each stint."""
    averages = warehouse.table(TABLE)
    return averages.read().selectExpr(
        "stint.*",
        "games_played",
        f"IF(source_version = {averages.notes['source_version']}, games_added, 0) AS games_added",
        *_AVERAGES,
    )
