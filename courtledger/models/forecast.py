"""Forecast a player's points in a game from season-to-date and recent scoring.

Box scores are first aggregated by player and date. This bounds each player's history to one row per
calendar day regardless of input size, and prevents leakage between games on the same day.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.columns import aggregate_by_key, add_columns

RECENT_GAME_DAYS = 5


def _build_feature_expressions() -> dict[str, str]:
    """Build SQL expressions for the intercept and the smoothed season and recent means.

    ``points / (games + 1)`` shrinks small-sample means, and pairing it with ``1 / (games + 1)``
    lets the regression learn a prior for players with little or no history.
    """
    features = {"constant": "1D"}
    for name, frame_start in (("season", "UNBOUNDED"), ("recent", RECENT_GAME_DAYS)):
        window = (
            "OVER (PARTITION BY player_id ORDER BY game_date "
            f"ROWS BETWEEN {frame_start} PRECEDING AND 1 PRECEDING)"
        )
        smoothed_count = f"(coalesce(sum(games) {window}, 0) + 1)"
        features[f"{name}_mean"] = (
            f"coalesce(sum(points) {window}, 0) / {smoothed_count}"
        )
        features[f"{name}_doubt"] = f"1 / {smoothed_count}"
    return features


_FEATURES = _build_feature_expressions()


def _build_daily_player_features(box_scores: DataFrame) -> DataFrame:
    daily_totals = aggregate_by_key(
        box_scores.filter("player_id IS NOT NULL"),
        ["player_id", "game_date"],
        {"points": "sum(pts)", "games": "count(pts)"},
    )
    return add_columns(daily_totals, _FEATURES)


@dataclass(frozen=True)
class PointsModel:
    """Linear model for forecasting points, with one weight per feature."""

    weights: dict[str, float]

    def forecast(self, box_scores: DataFrame, start_date: date) -> DataFrame:
        """Return actual and predicted points per player and game on or after ``start_date``."""
        linear_expr = " + ".join(
            f"{weight}D * {name}" for name, weight in self.weights.items()
        )
        predictions = _build_daily_player_features(box_scores).selectExpr(
            "player_id", "game_date", f"greatest({linear_expr}, 0D) AS predicted_pts"
        )
        actuals = aggregate_by_key(
            box_scores.filter(F.col("game_date") >= start_date),
            ["player_id", "game_id", "game_date"],
            {"actual_pts": "max(pts)"},
        )
        return actuals.join(predictions, ["player_id", "game_date"]).selectExpr(
            *actuals.columns, "predicted_pts"
        )


def fit_points_model(box_scores: DataFrame) -> PointsModel:
    """Fit least squares on all box scores, aggregating the fixed-size normal equations in Spark."""
    agg_exprs = [f"sum(games * {a} * {b})" for a in _FEATURES for b in _FEATURES]
    agg_exprs += [f"sum(points * {feature})" for feature in _FEATURES]
    totals = _build_daily_player_features(box_scores).selectExpr(*agg_exprs).first()
    equations = np.array([total or 0.0 for total in totals]).reshape(-1, len(_FEATURES))
    weights = np.linalg.lstsq(equations[:-1], equations[-1], rcond=1e-9)[0]
    return PointsModel(dict(zip(_FEATURES, weights.tolist(), strict=True)))
