"""Shot chart data for the player profile page, with user-selected filters applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.columns import aggregate_by_key, add_columns
from courtledger.functions.numbers import ratio
from courtledger.functions.text import month_label, month_start, zone_label
from courtledger.operators.skew import skew_join, sort_evenly
from courtledger.pages.player_pages import filter_profile_selections

_PLOT_COLUMNS = (
    "game_date",
    "loc_x",
    "loc_y",
    "shot_made",
    "shot_zone_basic",
    "shot_type",
)
_SHOT_VIEW_CONDITION = """
    CASE shot_view WHEN 'Made' THEN shot_made = 1 WHEN 'Missed' THEN shot_made = 0 ELSE true END
"""


def _choice_filter_sql(choices: str, value: str) -> str:
    """Return a SQL predicate for ``value`` in ``choices``. A null or empty array matches all rows."""
    return f"((size({choices}) > 0) IS NOT TRUE OR array_contains({choices}, {value}))"


def _apply_selection_filters(joined: DataFrame) -> DataFrame:
    """Filter joined selection and shot rows to the selected months and zones."""
    zone_filtered = joined.filter(
        _choice_filter_sql("selected_zones", "shot_zone_basic")
    )
    return zone_filtered.filter(
        _choice_filter_sql("selected_months", month_label("game_date"))
    )


def _join_matching_counts(selections: DataFrame, shot_counts: DataFrame) -> DataFrame:
    """Join each selection to its player's shot counts in the selected months and zones."""
    return _apply_selection_filters(
        filter_profile_selections(selections).join(shot_counts, "player_id")
    )


def _aggregate_shot_counts(shots: DataFrame) -> DataFrame:
    """Pre-aggregate shots by player, month and zone, the finest grain that the filters need.

    Each selection then joins to a few dozen rows, regardless of how many shots its player took.
    """
    return aggregate_by_key(
        shots,
        ["player_id", f"{month_start('game_date')} AS game_date", "shot_zone_basic"],
        {
            "shots": "count(1)",
            "decided": "count(shot_made)",
            "made": "sum(shot_made)",
            "missed": "count_if(shot_made = 0)",
        },
    )


def plotted_shots(shots: DataFrame) -> DataFrame:
    """Select the chart columns for shots with a non-null player ID."""
    return shots.filter("player_id IS NOT NULL").selectExpr("player_id", *_PLOT_COLUMNS)


def get_player_shots(shots: DataFrame, player_id: int | None = None) -> DataFrame:
    """Return ``plotted_shots`` for one or all players, sorted by player and date."""
    player_shots = (
        shots if player_id is None else shots.filter(F.col("player_id") == player_id)
    )
    return sort_evenly(plotted_shots(player_shots), "player_id", "game_date")


def get_selected_shots(selections: DataFrame, shots: DataFrame) -> DataFrame:
    """Return the shots matching each selection's filters, sorted by selection and date."""
    choices = filter_profile_selections(selections).select(
        "selection_id", "player_id", "selected_months", "selected_zones", "shot_view"
    )
    joined = skew_join(choices, shots.select("player_id", *_PLOT_COLUMNS), "player_id")
    filtered = _apply_selection_filters(joined).filter(_SHOT_VIEW_CONDITION)
    chart_points = filtered.selectExpr("selection_id", "player_id", *_PLOT_COLUMNS)
    return sort_evenly(chart_points, "selection_id", "game_date")


def summarize_selections(selections: DataFrame, shots: DataFrame) -> DataFrame:
    """Compute shot totals per selection, 0 if no shots match. The made/missed toggle is ignored."""
    profile_selections = filter_profile_selections(selections)
    totals = aggregate_by_key(
        _join_matching_counts(selections, _aggregate_shot_counts(shots)).unionByName(
            profile_selections, allowMissingColumns=True
        ),
        ["selection_id", "player_id"],
        {
            "attempts": "coalesce(sum(shots), 0)",
            "makes": "coalesce(sum(made), 0)",
            "misses": "coalesce(sum(missed), 0)",
        },
    )
    return add_columns(
        totals, {"pct_made": f"coalesce({ratio('makes', 'attempts')} * 100, 0D)"}
    )


def compute_zone_breakdowns(selections: DataFrame, shots: DataFrame) -> DataFrame:
    """Rank each selection's zones by most attempts, with bar widths relative to the top zone.

    Only shots with a known outcome count as attempts. The made/missed toggle is ignored.
    """
    zone_totals = aggregate_by_key(
        _join_matching_counts(
            selections,
            _aggregate_shot_counts(shots.filter("shot_zone_basic IS NOT NULL")),
        ),
        ["selection_id", "shot_zone_basic"],
        {"attempts": "sum(decided)", "makes": "coalesce(sum(made), 0)"},
    )
    rank_window = "(PARTITION BY selection_id ORDER BY attempts DESC, shot_zone_basic)"
    relative_volume = ratio("attempts", f"max(attempts) OVER {rank_window}")
    return zone_totals.selectExpr(
        "selection_id",
        "shot_zone_basic",
        f"{zone_label('shot_zone_basic')} AS zone_label",
        f"CAST(row_number() OVER {rank_window} AS BIGINT) AS place",
        "attempts",
        "makes",
        f"rint({ratio('makes', 'attempts')} * 100 * 10) / 10 AS fg_pct",
        f"floor({relative_volume} * 100) AS bar_width",
    )
