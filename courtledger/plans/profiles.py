"""Rebuild the player table from raw profile responses, which may be malformed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from courtledger import schemas
from courtledger.functions.columns import aggregate_by_key, add_columns
from courtledger.operators import dimensions
from courtledger.plans.snapshots import replace_player_info, report
from courtledger.session import run_concurrently
from courtledger.sources import landed
from courtledger.sources.scratch import materialize, short_lived_path
from courtledger.sources.warehouse import Warehouse


def read_profile_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's raw lines, taking the first number in each file name as the requested id."""
    player_id_expr = "try_cast(regexp_substr(substring_index(file_name, '/', -1), '[0-9]+') AS BIGINT)"
    return add_columns(
        landed.read_text_folder(spark, folder, "profiles"),
        {"player_id": player_id_expr},
    )


def load_profiles(
    lines: DataFrame, warehouse: Warehouse, headshot_url: str = dimensions.HEADSHOT_URL
) -> int:
    """Rebuild player_info from each player's first valid line, and return the written row count.

    Each input row has an ``arrival_no``, the requested ``player_id`` and the raw ``line_text``.
    ``rejected_profiles`` is overwritten with the malformed lines and their rejection reasons. If
    there are no valid lines, player_info is left unchanged.
    """
    with short_lived_path(warehouse.spark, "profiles") as path:
        validated = materialize(landed.validate_profile_lines(lines), path)
        rejected_df = validated.filter("reason IS NOT NULL").selectExpr(
            "arrival_no", "asked_id AS player_id", "reason", "line_text"
        )
        valid_df = validated.filter("reason IS NULL").select(
            "arrival_no", *schemas.PROFILE_LINE.names
        )
        jobs = {
            "players": partial(replace_player_info, valid_df, warehouse, headshot_url),
            "rejected": partial(report, warehouse, "rejected_profiles", rejected_df),
        }
        return run_concurrently(warehouse.spark, jobs)["players"]


def get_profile_load_status(warehouse: Warehouse) -> DataFrame:
    """Return ``status``, ``rejected_lines`` and any profile fields for each player in box_scores.

    The status is 'loaded' if the player is in player_info, 'failed' if they only have rejected
    lines, and 'not_fetched' otherwise.
    """
    rejected_counts = aggregate_by_key(
        warehouse.read("rejected_profiles"), ["player_id"], {"lines": "count(1)"}
    )
    players = (
        dimensions.get_distinct_player_ids(warehouse.read("box_scores"))
        .join(rejected_counts, "player_id", "left")
        .join(
            add_columns(warehouse.read("player_info"), {"loaded": "true"}),
            "player_id",
            "left",
        )
    )
    return players.selectExpr(
        "player_id",
        "IF(loaded, 'loaded', IF(lines > 0, 'failed', 'not_fetched')) AS status",
        "coalesce(lines, 0) AS rejected_lines",
        *schemas.PLAYER_INFO.names[1:],
    )
