"""Queries for rating, forecasting and clustering models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.models import (
    forecast,
    identity,
    plus_minus,
    shot_quality,
    styles,
    team_strength,
)
from courtledger.queries.dataset import Dataset

# Predictive models train on games before this date and score games on or after it.
HOLDOUT_START_DATE = date(2026, 3, 1)


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each league team's scoring margin, adjusted for strength of schedule."""
    data = Dataset(spark, data_dir)
    return team_strength.compute_strength_ratings(
        data.views.team_game_results(), data.read("league_teams")
    )


def adjusted_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's plus-minus per 48 minutes, adjusted for teammates and opponents."""
    return plus_minus.compute_adjusted_plus_minus(
        Dataset(spark, data_dir).read("box_scores")
    )


def player_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group player IDs into connected components linked by shared names."""
    return identity.resolve_player_identities(
        Dataset(spark, data_dir).read("box_scores")
    )


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each qualified player's three nearest neighbours on the five main averages."""
    qualified_players = Dataset(spark, data_dir).players(styles.MIN_GAMES)
    return styles.find_similar_players(styles.build_style_vectors(qualified_players))


def player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster qualified players into six playing styles and measure how well each player fits."""
    qualified_players = Dataset(spark, data_dir).players(styles.MIN_GAMES)
    return styles.cluster_archetypes(styles.build_style_vectors(qualified_players))


def shot_make_model(
    spark: SparkSession, data_dir: str, first_day: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train on shots before ``first_day`` and predict make probabilities for the rest."""
    shots = Dataset(spark, data_dir).read("shot_charts")
    is_holdout = F.col("game_date") >= first_day
    model = shot_quality.fit_shot_model(shots.filter(~is_holdout))
    return model.score(shots.filter(is_holdout)).selectExpr(
        "game_id",
        "game_date",
        "team",
        "player_id",
        "period",
        "minutes_remaining",
        "seconds_remaining",
        "loc_x",
        "loc_y",
        "shot_made",
        "make_probability",
    )


def points_forecast(
    spark: SparkSession, data_dir: str, first_day: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return each player's actual and forecast points for games on or after ``first_day``."""
    box_scores = Dataset(spark, data_dir).read("box_scores")
    model = forecast.fit_points_model(box_scores.filter(F.col("game_date") < first_day))
    return model.forecast(box_scores, first_day)
