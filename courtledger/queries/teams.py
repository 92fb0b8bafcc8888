"""Team results, records and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.operators import cleaning, distributions, standings, teams
from courtledger.pages import overview, team_pages
from courtledger.plans import serving
from courtledger.queries.dataset import Dataset


def team_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum box scores by game and team, including games with no opponent rows."""
    return teams.compute_game_totals(Dataset(spark, data_dir).read("box_scores"))


def team_game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's totals, opponent and result for each game."""
    return Dataset(spark, data_dir).views.presented("team_game_results")


def league_game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's serving table of results for games between league teams."""
    return serving.build_serving_table(
        Dataset(spark, data_dir).views, "team_game_results"
    )


def team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's wins, losses, scoring margin and shooting stats, best record first."""
    return Dataset(spark, data_dir).views.presented("team_records")


def team_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's record, scoring and shooting stats by calendar month."""
    return Dataset(spark, data_dir).views.presented("team_monthly_stats")


def team_vs_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's record and scoring against each opponent."""
    return Dataset(spark, data_dir).views.presented("team_vs_team")


def team_advanced_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team averages for paint, fast-break and bench points and other summary metrics."""
    return Dataset(spark, data_dir).views.presented("team_advanced_stats")


def team_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's average attendance, scoring breakdown and game closeness metrics."""
    data = Dataset(spark, data_dir)
    summaries = cleaning.build_summaries_with_context(
        data.read("summary_feed"), data.games()
    )
    team_averages = teams.compute_attendance(summaries, data.read("team_info"))
    return team_averages.orderBy(F.desc("avg_pts_paint"), "team")


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player and game counts per team, by month and for the season."""
    return distributions.active_players(Dataset(spark, data_dir).read("box_scores"))


def conference_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conference standings in playoff order, with records parsed into wins and losses."""
    return overview.build_conference_tables(
        Dataset(spark, data_dir).read("league_standings")
    )


def team_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each league team's profile: record, shooting, scoring breakdown and season ratings."""
    data = Dataset(spark, data_dir)
    return team_pages.build_profiles(
        data.views.team_records(),
        data.views.team_advanced_stats(),
        data.read("team_advanced_season"),
        data.read("league_teams"),
    )


def team_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league team's monthly results, numbered in calendar order."""
    data = Dataset(spark, data_dir)
    return team_pages.build_month_trends(
        data.views.team_monthly_stats(), data.read("league_teams")
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wins and average margin for each pair of league teams that played each other."""
    data = Dataset(spark, data_dir)
    return team_pages.compute_head_to_head(
        data.views.team_game_results(), data.read("league_teams")
    )


def head_to_head_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the games and scores for each pair of league teams, numbered newest first."""
    data = Dataset(spark, data_dir)
    return team_pages.head_to_head_games(
        data.read("box_scores"), data.read("league_teams")
    )


def compare_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare league teams pairwise on 14 season stats, with the leader and relative gap."""
    data = Dataset(spark, data_dir)
    return team_pages.compare_records(
        data.views.team_records(), data.read("league_teams")
    )


def compare_teams_advanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare league teams pairwise on eight season ratings, with the leader and relative gap."""
    data = Dataset(spark, data_dir)
    return team_pages.compare_ratings(
        data.read("team_advanced_season"),
        data.views.team_game_results(),
        data.read("league_teams"),
    )


def standings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league team's end-of-day record, rank, games back, last-ten record and streak."""
    data = Dataset(spark, data_dir)
    results = teams.compute_game_results(data.read("box_scores"), ["pts"])
    return standings.build_standings_history(
        results, data.read("league_teams"), data.season
    )
