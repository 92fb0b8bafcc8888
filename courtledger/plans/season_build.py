"""Build a season end to end."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from courtledger.plans import loads, snapshots, views
from courtledger.plans.live_catalog import TABLE_NAMES, LiveCatalog
from courtledger.season import Season
from courtledger.session import run_concurrently
from courtledger.sources.feeds import Feeds
from courtledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class BuildReport:
    """The number of rows a build wrote to each table, and the status of each view."""

    rows_written: dict[str, int]
    views: dict[str, str]


def build_season(
    feeds: Feeds, warehouse: Warehouse, season: Season, share_work: bool = False
) -> BuildReport:
    """Backfill the fact tables, refresh the player, team and rating tables, and register SQL views.

    Set ``share_work`` if most views will be read next, to compute results and stints only once.
    """
    season_views = views.SeasonViews(warehouse, lazy=not share_work)

    def load_facts_and_players() -> dict[str, int]:
        rows_added = loads.backfill(feeds, warehouse, season)
        downstream_jobs = {
            "players": partial(snapshots.refresh_player_info, feeds, warehouse)
        }
        if share_work:
            downstream_jobs["views"] = season_views.share_work
        return rows_added | {
            "player_info": run_concurrently(warehouse.spark, downstream_jobs)["players"]
        }

    def refresh_teams() -> dict[str, int]:
        return {
            "team_info": snapshots.refresh_team_info(feeds, warehouse),
            "team_advanced_season": snapshots.refresh_team_ratings(
                feeds, warehouse, season
            ),
        }

    counts = run_concurrently(
        warehouse.spark, {"facts": load_facts_and_players, "teams": refresh_teams}
    )
    LiveCatalog(warehouse).register(TABLE_NAMES)
    return BuildReport(counts["facts"] | counts["teams"], season_views.register())
