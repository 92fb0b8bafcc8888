"""Registry of queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from courtledger.queries import feeds, models, players, rehearsals, shots, teams

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (feeds, rehearsals, teams, players, shots, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if "data_dir" in inspect.signature(function).parameters
}
