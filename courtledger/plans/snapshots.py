"""Full-refresh jobs. Each overwrites a table and returns the number of rows written."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from courtledger.operators import dimensions
from courtledger.plans.staging import stage_feeds
from courtledger.season import Season
from courtledger.session import run_concurrently
from courtledger.sources.feeds import Feeds
from courtledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _replace_unless_empty(warehouse: Warehouse, name: str, rows: DataFrame) -> int:
    """Overwrite the table unless ``rows`` is empty, which most likely indicates a failed fetch."""
    count = warehouse.table(name).replace(rows, keep_if_empty=True)
    if count:
        log.info("Replaced %s with %d rows", name, count)
    else:
        log.warning("Left %s as it was, since there are no new rows", name)
    return count


def report(warehouse: Warehouse, name: str, problems: DataFrame) -> int:
    """Overwrite an audit table with a job's rejected rows, and log a warning if there are any."""
    table = warehouse.table(name)
    count = table.replace(problems)
    if count:
        log.warning("%d %s; see %s", count, name.replace("_", " "), table.path)
    return count


def replace_player_info(
    profiles: DataFrame, warehouse: Warehouse, headshot_url: str
) -> int:
    """Rebuild player_info for all players in box_scores, and report those without a profile."""
    box_scores = warehouse.read("box_scores")
    player_info = dimensions.player_info(profiles, box_scores, headshot_url)
    unmatched_players = dimensions.players_without_profile(profiles, box_scores)
    jobs = {
        "found": partial(_replace_unless_empty, warehouse, "player_info", player_info),
        "missing": partial(
            report, warehouse, "players_without_profile", unmatched_players
        ),
    }
    return run_concurrently(warehouse.spark, jobs)["found"]


def refresh_player_info(
    feeds: Feeds, warehouse: Warehouse, headshot_url: str = dimensions.HEADSHOT_URL
) -> int:
    """Rebuild player_info from the profile feed. Corrupt lines are reported and skipped."""
    profiles = stage_feeds(feeds, warehouse, ["profile_feed"]).read("profile_feed")
    return replace_player_info(profiles, warehouse, headshot_url)


def refresh_team_info(
    feeds: Feeds, warehouse: Warehouse, logo_url: str = dimensions.LOGO_URL
) -> int:
    """Rebuild team_info from the league_teams feed."""
    teams = dimensions.team_info(feeds.read("league_teams"), logo_url)
    return _replace_unless_empty(warehouse, "team_info", teams)


def refresh_team_ratings(feeds: Feeds, warehouse: Warehouse, season: Season) -> int:
    """Overwrite team_advanced_season with the latest regular-season snapshot."""
    ratings = dimensions.get_latest_team_ratings(feeds.read("rating_feed"), season)
    return _replace_unless_empty(warehouse, "team_advanced_season", ratings)


def refresh_standings(feeds: Feeds, warehouse: Warehouse, season: Season) -> int:
    """Overwrite league_standings with the season's latest snapshot."""
    standings = dimensions.get_latest_standings(feeds.read_standings(), season)
    count = warehouse.table("league_standings").replace(standings)
    log.info("Replaced league_standings with %d rows", count)
    return count
