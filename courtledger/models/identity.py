"""Find player ids that name-keyed pages conflate because of shared or incorrect names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtledger.functions.columns import aggregate_by_key
from courtledger.operators.components import find_connected_components, with_min_per_key
from courtledger.operators.skew import lookup_join
from courtledger.sources.scratch import materialize


def resolve_player_identities(box_scores: DataFrame) -> DataFrame:
    """Link player ids by shared name and label each with its component's minimum id and size."""
    id_name_pairs = materialize(
        box_scores.filter("player_id IS NOT NULL")
        .select("player_id", "player_name")
        .distinct()
    )
    # Link each id to the minimum id for its name to avoid generating all pairwise edges.
    edges = with_min_per_key(id_name_pairs, "player_name", "player_id").filter(
        "player_id > lowest"
    )
    components = find_connected_components(
        edges.selectExpr("player_id AS high", "lowest AS low")
    )

    members = components.selectExpr("high AS player_id", "low AS group_id")
    member_counts = aggregate_by_key(members, ["group_id"], {"others": "count(1)"})
    player_groups = (
        aggregate_by_key(
            id_name_pairs, ["player_id"], {"name_count": "count(player_name)"}
        )
        .join(members, "player_id", "left")
        .selectExpr(
            "player_id", "coalesce(group_id, player_id) AS group_id", "name_count"
        )
    )
    return lookup_join(player_groups, member_counts, ["group_id"]).selectExpr(
        "player_id", "group_id", "coalesce(others, 0) + 1 AS group_size", "name_count"
    )
