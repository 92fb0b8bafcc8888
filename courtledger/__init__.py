"""Basketball season analytics on Spark: idempotent loads, views, page data and models."""

from courtledger.plans.live_catalog import LiveCatalog
from courtledger.plans.player_store import PlayerStore
from courtledger.season import DEFAULT_SEASON, Season
from courtledger.sources.feeds import Feeds
from courtledger.sources.warehouse import Warehouse

__all__ = [
    "DEFAULT_SEASON",
    "Feeds",
    "LiveCatalog",
    "PlayerStore",
    "Season",
    "Warehouse",
]
