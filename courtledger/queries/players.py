"""Player averages, metrics, leaderboards and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtledger.operators import distributions, players
from courtledger.pages import overview, player_pages, reports
from courtledger.pages.whole_pages import serve_pages
from courtledger.queries.dataset import Dataset

_PAGE_SUMMARY_COLUMNS = """
    player_name player_id section row_no game_date game_id team opponent position games_played
    min pts fg_pct ts_pct usg_pct season_high_pts std_pts
    rolling_5_pts rolling_10_pts rolling_15_pts avg_pts avg_reb avg_ast avg_fg_pct
""".split()


def player_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-game averages by player and team, with profile and team details."""
    return Dataset(spark, data_dir).views.presented("player_averages")


def player_advanced_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return averages and 13 efficiency, usage and impact metrics by player and team."""
    return Dataset(spark, data_dir).views.presented("player_advanced_stats")


def player_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven shooting and ball-handling ratios by player and team."""
    return players.compute_efficiency(Dataset(spark, data_dir).read("box_scores"))


def usage_and_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage rate, offensive rating and team defensive rating by player and team."""
    data = Dataset(spark, data_dir)
    return players.compute_usage(
        data.read("box_scores"),
        data.read("league_teams"),
        data.read("team_advanced_season"),
    )


def impact_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plus-minus, value over replacement and win shares by player and team."""
    return players.compute_impact(Dataset(spark, data_dir).read("box_scores"))


def player_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game-to-game variability of each player's points, rebounds and assists."""
    return Dataset(spark, data_dir).views.presented("player_consistency")


def player_season_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return single-game season highs by player and team."""
    return Dataset(spark, data_dir).views.presented("player_season_highs")


def player_vs_opponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's averages against each opponent."""
    return Dataset(spark, data_dir).views.presented("player_vs_opponent")


def player_rolling_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 5, 10 and 15-game rolling average points, rebounds and assists per box-score row."""
    return Dataset(spark, data_dir).views.presented("player_rolling_averages")


def primary_stint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return averages per player name, using the league team with the most games played."""
    return Dataset(spark, data_dir).players()


def qualified_players(
    spark: SparkSession, data_dir: str, min_games: int = overview.MIN_QUALIFYING_GAMES
) -> DataFrame:
    """Return the leaderboard averages for players with at least ``min_games`` games."""
    qualified = Dataset(spark, data_dir).players(min_games)
    return qualified.selectExpr(
        *players.STINT_KEY, "games_played", "min", *players.MAIN_STATS, "fg3m"
    )


def stat_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league leaders in points, rebounds, assists, steals and blocks per game."""
    data = Dataset(spark, data_dir)
    return overview.get_stat_leaders(
        data.players(overview.MIN_QUALIFYING_GAMES), data.read("player_info")
    )


def top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five qualified players in each of six per-game stats."""
    return overview.top_players(
        Dataset(spark, data_dir).players(overview.MIN_QUALIFYING_GAMES)
    )


def approx_player_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's league percentile rank (0 to 1) for the five main averages."""
    return distributions.compute_player_percentiles(Dataset(spark, data_dir).players())


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build numbered picker options for player IDs, player names, team names and shot zones."""
    data = Dataset(spark, data_dir)
    return overview.build_picker_options(
        data.read("box_scores"),
        data.read("shot_charts"),
        data.views.team_game_results(),
        data.read("league_teams"),
    )


def player_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each player's profile: averages, advanced metrics, season highs and consistency."""
    data = Dataset(spark, data_dir)
    return player_pages.build_profiles(
        data.read("box_scores"),
        data.read("player_info"),
        data.read("league_teams"),
        data.read("team_advanced_season"),
    )


def compare_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basic, advanced and consistency stats for each requested player comparison."""
    data = Dataset(spark, data_dir)
    return player_pages.build_comparisons(
        data.read("page_selections"),
        data.read("box_scores"),
        data.read("league_teams"),
        data.read("team_advanced_season"),
    )


def player_stat_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's five main averages as a closed polygon for a radar chart."""
    return player_pages.build_stat_vectors(Dataset(spark, data_dir).players())


def player_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's box-score rows with the opponent, numbered newest first."""
    data = Dataset(spark, data_dir)
    return player_pages.game_logs(
        data.read("box_scores"), data.views.team_game_results()
    )


def game_log_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested ten-row page of a game log, with the total page count."""
    data = Dataset(spark, data_dir)
    return player_pages.paginate_game_logs(
        data.read("page_selections"),
        data.read("box_scores"),
        data.views.team_game_results(),
    )


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format game log values as display strings for a report."""
    game_logs = player_game_log(spark, data_dir).drop("game_id")
    return reports.format_as_report(game_logs, keep=("player_id", "game_no"))


def player_scoring_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's points and three rolling averages, numbered in date order."""
    data = Dataset(spark, data_dir)
    return player_pages.compute_scoring_trends(
        data.read("box_scores"), data.read("league_teams")
    )


def player_opponent_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's averages against league opponents, ranked by points descending."""
    data = Dataset(spark, data_dir)
    return player_pages.compute_opponent_splits(
        data.read("box_scores"),
        data.views.team_game_results(),
        data.read("league_teams"),
    )


def player_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary columns for all four sections of each requested player page."""
    data = Dataset(spark, data_dir)
    requested_ids = player_pages.filter_profile_selections(
        data.read("page_selections")
    ).select("player_id")
    return serve_pages(data, requested_ids).stacked().select(*_PAGE_SUMMARY_COLUMNS)
