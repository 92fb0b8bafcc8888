"""Materialize views as dashboard serving tables, filtered to league teams."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from courtledger.functions.columns import add_columns
from courtledger.operators.league import filter_league_teams
from courtledger.pages.overview import select_primary_stints
from courtledger.plans.views import SeasonViews
from courtledger.session import run_concurrently
from courtledger.sources.warehouse import SeasonTables, Warehouse

log = logging.getLogger(__name__)

MAX_AGE_SECONDS = 3600

# Views reduced to one league stint per player name: the one with the highest value in this column.
_STINT_MEASURE_BY_TABLE = {
    "player_averages": "games_played",
    "player_advanced_stats": "games_played",
    "player_consistency": "games_played",
    "player_season_highs": "season_high_pts",
}
# Views filtered to rows with league teams in these columns.
_LEAGUE_COLUMNS = {
    "player_rolling_averages": ("team",),
    "player_vs_opponent": ("opponent",),
    "team_game_results": ("team", "opponent"),
    "team_records": ("team",),
    "team_monthly_stats": ("team",),
    "team_vs_team": ("team", "opponent"),
    "team_advanced_stats": ("team",),
    "team_shot_zones": ("team",),
}
_UNFILTERED_TABLES = ("team_advanced_season", "league_standings")
SERVING_TABLES = (*_STINT_MEASURE_BY_TABLE, *_LEAGUE_COLUMNS, *_UNFILTERED_TABLES)


def build_serving_table(views: SeasonViews, name: str) -> DataFrame:
    """Build a serving table, filtering non-league teams last so games against them still count."""
    if name in _UNFILTERED_TABLES:
        return views.table(name)
    view = views.rows(name)
    teams = views.table("team_info")
    if name in _STINT_MEASURE_BY_TABLE:
        return select_primary_stints(view, teams, _STINT_MEASURE_BY_TABLE[name])
    return filter_league_teams(view, teams, *_LEAGUE_COLUMNS[name])


def publish_dashboard(tables: SeasonTables, serving: Warehouse) -> dict[str, int]:
    """Overwrite all serving tables and return their row counts."""
    views = SeasonViews(tables)
    for name in _UNFILTERED_TABLES:
        # Fail fast if a snapshot was never loaded, before any table is overwritten.
        views.table(name)
    views.share_work()

    def publish_table(name: str) -> int:
        return serving.table(name).replace(build_serving_table(views, name))

    jobs = {name: partial(publish_table, name) for name in SERVING_TABLES}
    counts = run_concurrently(serving.spark, jobs)
    log.info("Published %s", counts)
    return counts


def get_or_refresh_table(
    tables: SeasonTables,
    cache: Warehouse,
    name: str,
    now: int,
    max_age: int = MAX_AGE_SECONDS,
) -> DataFrame:
    """Return a cached serving table with its ``built_second``, rebuilding it if missing or stale.

    ``now`` is in seconds on any clock that all callers share.
    """
    cached_table = cache.table(name)
    built_at = cached_table.notes.get("built_second")
    if built_at is None or now - built_at >= max_age:
        df = add_columns(
            build_serving_table(SeasonViews(tables), name),
            {"built_second": f"{now:d}L"},
        )
        cached_table.replace(df, built_second=now)
        log.info("Rebuilt %s at second %d", name, now)
    return cached_table.read()
