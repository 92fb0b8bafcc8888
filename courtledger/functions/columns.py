"""Helpers for applying named SQL expressions to a DataFrame.

Scalar expressions are SQL strings rather than chained Column calls. This makes them reusable in SQL
over the registered views, and a wide view needs one JVM call per column instead of per operator.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from courtledger.functions.numbers import null_if_nan

Expressions = Mapping[str, str]


def identifier(name: str) -> str:
    """Quote a column name for SQL, so that names such as ``FG%`` can be used."""
    return "`" + name.replace("`", "``") + "`"


def alias_expressions(expressions: Expressions) -> list[str]:
    """Return an ``expr AS name`` select item for each expression."""
    return [f"{sql} AS {identifier(name)}" for name, sql in expressions.items()]


def add_columns(df: DataFrame, expressions: Expressions) -> DataFrame:
    """Append a column for each named SQL expression."""
    return df.selectExpr("*", *alias_expressions(expressions))


def aggregate_by_key(
    df: DataFrame, key: Iterable[str], aggregations: Expressions
) -> DataFrame:
    """Group by ``key`` and compute the named aggregations."""
    return df.groupBy(*map(F.expr, key)).agg(
        *map(F.expr, alias_expressions(aggregations))
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns. The feeds use NaN for missing values."""
    double_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns(
        {name: F.expr(null_if_nan(identifier(name))) for name in double_cols}
    )
