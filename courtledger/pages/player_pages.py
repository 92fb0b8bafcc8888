"""The player profile and player comparison pages."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions import metrics
from courtledger.functions.columns import aggregate_by_key, add_columns, nan_to_null
from courtledger.operators import players
from courtledger.operators.league import filter_league_teams
from courtledger.operators.players import (
    FORM_WINDOW,
    FORM_STATS,
    MAIN_STATS,
    PERCENTAGE_STATS,
)
from courtledger.operators.series import OrderedWindow
from courtledger.operators.skew import find_hot_keys, lookup_join
from courtledger.pages.overview import build_stint_sort_order

PROFILE_PAGE = "Player Profile"
COMPARISON_PAGE = "Player Comparison"
GAMES_PER_PAGE = 10
MIN_COMPARED, MAX_COMPARED = 2, 4

_BASIC_COLUMNS = ("games_played", "min", *MAIN_STATS, "tov", *PERCENTAGE_STATS)
_METRIC_COLUMNS = (
    "ts_pct",
    "efg_pct",
    "usg_pct",
    "bpm_approx",
    "vorp_approx",
    "ws_approx",
    "ortg",
)
_SEASON_HIGH_COLUMNS = tuple(f"season_high_{stat}" for stat in MAIN_STATS)
_GAME_LOG_COLUMNS = (
    "game_date",
    "game_id",
    "team",
    "opponent",
    "min",
    *players.SHOOTING_STATS,
    *MAIN_STATS,
    "tov",
)
_GAME_LOG_WINDOW = OrderedWindow(
    key=("player_id",), order=_GAME_LOG_COLUMNS, descending=("game_date",)
)
_SPLITS_WINDOW = OrderedWindow(
    key=("player_id",),
    order=("avg_pts", "opponent", "team", "player_name"),
    descending=("avg_pts",),
)


def filter_profile_selections(selections: DataFrame) -> DataFrame:
    """Keep the selections made on the player profile page."""
    return selections.filter(f"page_name = '{PROFILE_PAGE}'")


def _filter_by_player(
    box_scores: DataFrame, column: str, player: int | str | None
) -> DataFrame:
    """Keep rows where ``column`` equals ``player``, or is non-null if ``player`` is None."""
    key = F.col(column)
    return box_scores.filter(key.isNotNull() if player is None else key == player)


def _best_stint_sql(columns: Iterable[str], measure: str) -> str:
    return f"min_by(struct({', '.join(columns)}), struct({', '.join(build_stint_sort_order(measure))}))"


def _build_player_cards(
    box_scores: DataFrame,
    teams: DataFrame,
    ratings: DataFrame,
    consistency_columns: Sequence[str],
) -> DataFrame:
    """Compute averages, metrics, season highs and the given consistency columns per player name.

    Each of the three sections selects its own best league stint, so they may come from different
    teams. A single aggregation computes all three, which avoids joining three views.
    """
    season_aggs = players.MEAN_AGGS | players.TOTAL_AGGS
    stints = players.aggregate_stints(
        box_scores.filter("player_name IS NOT NULL"),
        season_aggs
        | players.SEASON_HIGH_AGGS
        | players.DISPERSION_AGGS
        | {"lines": "count(game_id)"},
    )
    min_games_filter = f"FILTER (WHERE lines >= {players.MIN_GAMES_FOR_CONSISTENCY})"
    section_aggs = {
        "main": _best_stint_sql(
            ["player_id", "team", "games_played", *season_aggs], "games_played"
        ),
        "highs": _best_stint_sql(_SEASON_HIGH_COLUMNS, "season_high_pts"),
        "spreads": f"{_best_stint_sql(consistency_columns, 'lines')} {min_games_filter}",
    }
    by_name = aggregate_by_key(
        filter_league_teams(stints, teams), ["player_name"], section_aggs
    )
    cards = by_name.selectExpr("player_name", "main.*", "highs.*", "spreads.*")
    return add_columns(
        players.with_team_ratings(cards, teams, ratings), metrics.all_metrics()
    )


def build_profiles(
    box_scores: DataFrame,
    player_info: DataFrame,
    teams: DataFrame,
    ratings: DataFrame,
    player_name: str | None = None,
) -> DataFrame:
    """Build the profile page header for every player, or only for ``player_name`` if given."""
    bio_columns = ("team_name", "position", "jersey", "headshot_url")
    consistency_columns = [
        f"{agg}_{stat}" for stat in FORM_STATS for agg in ("std", "var", "cv")
    ]
    cards = _build_player_cards(
        _filter_by_player(box_scores, "player_name", player_name),
        teams,
        ratings,
        consistency_columns,
    )
    return players.with_player_info(cards, player_info, *bio_columns).selectExpr(
        *players.STINT_KEY,
        *bio_columns,
        *_BASIC_COLUMNS,
        *_METRIC_COLUMNS,
        *_SEASON_HIGH_COLUMNS,
        *consistency_columns,
    )


def build_comparisons(
    selections: DataFrame, box_scores: DataFrame, teams: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return player stats for each selection of two to four names, dropping unknown players."""
    selected_players = (
        selections.filter(f"page_name = '{COMPARISON_PAGE}'")
        .selectExpr(
            "selection_id", "array_distinct(array_compact(selected_players)) AS names"
        )
        .filter(f"size(names) BETWEEN {MIN_COMPARED} AND {MAX_COMPARED}")
        .selectExpr("selection_id", "explode(names) AS player_name")
    )
    consistency_columns = [
        f"{agg}_{stat}" for stat in FORM_STATS for agg in ("avg", "std", "cv")
    ]
    cards = _build_player_cards(box_scores, teams, ratings, consistency_columns)
    return lookup_join(selected_players, cards, ["player_name"], "inner").selectExpr(
        "selection_id",
        "player_name",
        "team",
        *_BASIC_COLUMNS,
        *_METRIC_COLUMNS,
        "drtg",
        *consistency_columns,
    )


def build_stat_vectors(
    primary_stints: DataFrame, stats: Sequence[str] = MAIN_STATS
) -> DataFrame:
    """Unpivot player averages into radar chart points, repeating the first to close the polygon."""
    polygon_stats = [*stats, stats[0]]
    stack_args = ", ".join(
        f"{index}L, '{stat}', {stat}" for index, stat in enumerate(polygon_stats)
    )
    return primary_stints.filter("player_name IS NOT NULL").selectExpr(
        "player_name",
        f"stack({len(polygon_stats)}, {stack_args}) AS (point_no, stat, per_game)",
    )


def _build_game_log_rows(box_scores: DataFrame, results: DataFrame) -> DataFrame:
    player_games = players.with_opponent(box_scores, results)
    return nan_to_null(player_games.selectExpr("player_id", *_GAME_LOG_COLUMNS))


def number_game_logs(player_games: DataFrame, hot: Column | None) -> DataFrame:
    """Build numbered game logs from box scores with ``opponent``. ``hot`` is from ``find_hot_keys``."""
    game_log = _GAME_LOG_WINDOW.numbered(
        nan_to_null(player_games.selectExpr("player_id", *_GAME_LOG_COLUMNS)),
        hot,
        "game_no",
    )
    return game_log.selectExpr("player_id", "game_no", *_GAME_LOG_COLUMNS)


def game_logs(
    box_scores: DataFrame, results: DataFrame, player_id: int | None = None
) -> DataFrame:
    """Build game logs for one or all players, numbered newest first, with the opponent if any."""
    player_games = _filter_by_player(box_scores, "player_id", player_id)
    return number_game_logs(
        players.with_opponent(player_games, results),
        find_hot_keys(player_games, "player_id"),
    )


def paginate_game_logs(
    selections: DataFrame,
    box_scores: DataFrame,
    results: DataFrame,
    page_size: int = GAMES_PER_PAGE,
) -> DataFrame:
    """Return the game log page requested by each selection. Page numbers are 0-based."""
    requests = filter_profile_selections(selections).selectExpr(
        "selection_id", "player_id", "coalesce(gamelog_page, 0) AS page_no"
    )
    player_games = lookup_join(
        box_scores, requests.select("player_id").distinct(), ["player_id"], "left_semi"
    )
    hot = find_hot_keys(box_scores, "player_id")
    game_log = _GAME_LOG_WINDOW.numbered(
        _build_game_log_rows(player_games, results), hot, "game_no", length="total_rows"
    )
    # Include the page in the join key so a request matches only that page, not the player's full log.
    paginated = add_columns(game_log, {"page_no": f"(game_no - 1) DIV {page_size:d}"})
    return paginated.join(requests, ["player_id", "page_no"]).selectExpr(
        *requests.columns,
        "total_rows",
        f"ceil(total_rows / {page_size:d}) AS total_pages",
        "game_no",
        *_GAME_LOG_COLUMNS,
    )


def compute_scoring_trends(
    box_scores: DataFrame, teams: DataFrame, player_name: str | None = None
) -> DataFrame:
    """Compute points and their rolling means for one or all player names.

    Games played for non-league teams count toward the means but are excluded from the output.
    """
    player_games = _filter_by_player(box_scores, "player_name", player_name).selectExpr(
        *FORM_WINDOW.key, *FORM_WINDOW.order
    )
    hot = find_hot_keys(player_games, "player_name")
    mean_specs = players.build_rolling_mean_specs(["pts"])
    league_games = filter_league_teams(
        FORM_WINDOW.trailing_means(player_games, hot, mean_specs), teams
    )
    return FORM_WINDOW.numbered(league_games, hot, "point_no").selectExpr(
        "player_name", "point_no", "game_date", "game_id", "pts", *mean_specs
    )


def compute_opponent_splits(
    box_scores: DataFrame,
    results: DataFrame,
    teams: DataFrame,
    player_id: int | None = None,
) -> DataFrame:
    """Compute averages by league opponent for one or all players, ranked highest scoring first."""
    player_games = _filter_by_player(box_scores, "player_id", player_id)
    detail_columns = ("player_name", "team", "opponent", "games_played")
    mean_columns = ("avg_pts", "avg_reb", "avg_ast", "avg_fg_pct")
    splits = players.compute_averages_by_opponent(
        player_games, filter_league_teams(results, teams, "opponent")
    )
    splits = splits.selectExpr("player_id", *detail_columns, *mean_columns)
    ranked = _SPLITS_WINDOW.numbered(
        splits, find_hot_keys(player_games, "player_id"), "place"
    )
    return ranked.selectExpr("player_id", "place", *detail_columns, *mean_columns)
