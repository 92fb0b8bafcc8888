"""Shot zones and shot charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtledger.operators import distributions, shots
from courtledger.pages import shot_charts
from courtledger.queries.dataset import Dataset


def team_shot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts, makes, FG% and average distance by team and court zone."""
    return Dataset(spark, data_dir).views.presented("team_shot_zones")


def team_shot_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each team's attempts taken from each of six zones."""
    return Dataset(spark, data_dir).views.presented("team_shot_distribution")


def game_shot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts, makes and FG% by game, team and court zone."""
    return Dataset(spark, data_dir).views.presented("game_shot_zones")


def approx_shot_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 90th percentile of shot distance by team and month."""
    return distributions.compute_shot_distance_quantiles(
        Dataset(spark, data_dir).read("shot_charts")
    )


def player_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location, outcome and zone of each player's shots, in date order."""
    return shot_charts.get_player_shots(Dataset(spark, data_dir).read("shot_charts"))


def shot_chart_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's makes and misses per cell of a half-court grid."""
    return shots.build_chart_grid(Dataset(spark, data_dir).read("shot_charts"))


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which months of the season have shot data for each player in the shot charts."""
    data = Dataset(spark, data_dir)
    return shots.compute_month_coverage(data.read("shot_charts"), data.season)


def filter_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shots matching each page selection's month, zone and outcome filters."""
    data = Dataset(spark, data_dir)
    return shot_charts.get_selected_shots(
        data.read("page_selections"), data.read("shot_charts")
    )


def shot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attempts, makes, misses and FG% for each page selection's month and zone filters."""
    data = Dataset(spark, data_dir)
    return shot_charts.summarize_selections(
        data.read("page_selections"), data.read("shot_charts")
    )


def shot_zone_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attempts and FG% by zone for each page selection, with labels and bar widths."""
    data = Dataset(spark, data_dir)
    return shot_charts.compute_zone_breakdowns(
        data.read("page_selections"), data.read("shot_charts")
    )
