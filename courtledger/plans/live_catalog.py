"""Run SQL against the latest version of a warehouse's tables and views at query time."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from courtledger import schemas
from courtledger.plans.views import VIEW_NAMES, SeasonViews
from courtledger.sources.warehouse import DIMENSION_TABLES, FACT_TABLES, Warehouse

TABLE_NAMES = (*FACT_TABLES, *DIMENSION_TABLES, "league_standings")
CATALOG_NAMES = (*TABLE_NAMES, *VIEW_NAMES)

_ALL_STANDINGS_COLUMNS = StructType(list(schemas.STANDINGS_COLUMNS)).add(
    "season", "string"
)


class LiveCatalog:
    """Resolves table and view names to the latest commits, including those from other processes."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self._warehouse = warehouse

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot, or an empty DataFrame if it was never loaded."""
        table = self._warehouse.table(name)
        if name == "league_standings" and not table.exists:
            return self.spark.createDataFrame([], _ALL_STANDINGS_COLUMNS).limit(0)
        return table.read()

    def register(self, names: Iterable[str] = CATALOG_NAMES) -> None:
        """Create or replace a temporary view for each name using the current table snapshots."""
        views = SeasonViews(self, lazy=True)
        for name in names:
            df = views.table(name) if name in TABLE_NAMES else views.presented(name)
            df.createOrReplaceTempView(name)

    def sql(
        self, statement: str, args: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run a SQL statement, binding ``args`` to its ``:name`` parameter markers.

        Only the tables and views named in the statement are registered.
        """
        tokens = set(re.findall(r"\w+", statement.lower()))
        self.register(name for name in CATALOG_NAMES if name in tokens)
        return self.spark.sql(statement, dict(args or {}))
