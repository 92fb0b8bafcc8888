"""Keeping work spread out when one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.columns import aggregate_by_key, add_columns
from courtledger.sources.scratch import create_small_dataframe

# Session setting: a key with up to this many rows is never split.
ROWS_PER_TASK_CONF = "spark.courtledger.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 200_000

# Keeps the rows whose key is in a table.
SemiJoinFn = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def rows_per_task(spark: SparkSession) -> int:
    """The number of rows that one task handles comfortably."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """The number of tasks that a shuffle is dealt to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _collect_oversized_keys(sizes: DataFrame) -> list[tuple[Row, int]]:
    """The rows whose ``size`` is too much for one task, each with the tasks that it would fill.

    Fewer rows than there are shuffle partitions can each exceed a partition's share of the total,
    which bounds what is collected.
    """
    spark = sizes.sparkSession
    comfortable = rows_per_task(spark)
    partitions = get_shuffle_partitions(spark)
    large = (
        sizes.filter(f"size > {comfortable}").orderBy(F.desc("size")).take(partitions)
    )
    fair_share = sizes.selectExpr("sum(size)").first()[0] / partitions if large else 0
    limit = max(comfortable, fair_share)
    return [(row, math.ceil(row.size / limit)) for row in large if row.size > limit]


def find_hot_keys(rows: DataFrame, key: str, weight: str = "1") -> Column | None:
    """A condition for the key's values that hold too many rows for one task, if there are any.

    ``key`` is a column or an expression, and ``weight`` the number of rows that each stands for.
    """
    sizes = aggregate_by_key(rows, [f"{key} AS value"], {"size": f"sum({weight})"})
    hot = [row.value for row, _ in _collect_oversized_keys(sizes)]
    if not hot:
        return None
    listed = F.expr(key).isin([value for value in hot if value is not None])
    return F.when(F.expr(key).isNull(), None in hot).otherwise(listed)


def skew_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """A many-to-many inner join in which no key makes much more than a task's share of the rows.

    Adaptive execution sees only the bytes that enter a join, not how they multiply. So a key with
    too many matches gets a grid of tasks: each side is dealt along one axis and copied along the
    other.
    """
    spark = left.sparkSession
    counts = aggregate_by_key(left, [key], {"lefts": "count(1)"}).join(
        aggregate_by_key(right, [key], {"rights": "count(1)"}), key
    )
    grids = []
    for row, tasks in _collect_oversized_keys(
        add_columns(counts, {"size": "CAST(lefts AS DOUBLE) * rights"})
    ):
        across = min(math.ceil(math.sqrt(tasks * row.lefts / row.rights)), tasks)
        grids.append(
            {key: row[key], "_columns": across, "_rows": math.ceil(tasks / across)}
        )
    if not grids:
        return left.join(right, key)
    grids = create_small_dataframe(
        spark, grids, f"{key} {dict(left.dtypes)[key]}, _columns long, _rows long"
    )
    cell = [key, "_column", "_row"]

    def on_grid(rows: DataFrame, dealt: str, copied: str) -> DataFrame:
        place = {
            dealt: f"pmod(xxhash64({', '.join(rows.columns)}), nvl({dealt}s, 1))",
            copied: f"explode(sequence(0, nvl({copied}s, 1) - 1))",
        }
        placed = add_columns(rows.join(F.broadcast(grids), key, "left"), place).drop(
            "_columns", "_rows"
        )
        # A stated number of partitions keeps Spark from merging the cells again.
        return placed.repartition(get_shuffle_partitions(spark), *cell)

    joined = on_grid(left, "_column", "_row").join(
        on_grid(right, "_row", "_column"), cell
    )
    return joined.drop("_column", "_row")


def lookup_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """An equi-join whose hot keys adaptive execution can split. The rows' columns come first.

    Spark splits a skewed join only if both sides are shuffled for that join alone. It doesn't when
    the table was just grouped by the key, or the result is grouped by it next. Joining on the key's
    hash as well changes no match, but gives the join a partitioning of its own.
    """
    hashed = {"_key_hash": f"hash({', '.join(key)})"}
    joined = add_columns(rows, hashed).join(
        add_columns(table, hashed), [*key, *hashed], how
    )
    added = (
        name
        for name in joined.columns
        if name not in rows.columns and name not in hashed
    )
    return joined.selectExpr(*rows.columns, *added)


def matching(rows: DataFrame, table: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows whose key is in the table, however hot it is."""
    return lookup_join(rows, table, key, "left_semi")


def matching_clustered(
    rows: DataFrame, table: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Like ``matching``, but any shuffle is by the first key column, which must not be hot.

    A later step that groups the rows by that column then needs no shuffle of its own. The other
    columns are compared as ranges, because Spark would partition by every equality.
    """
    cluster, *others = key
    wanted = table.selectExpr(*(f"{column} AS _{column}" for column in key))
    tests = [
        f"{cluster} = _{cluster}",
        *(f"{c} >= _{c} AND {c} <= _{c}" for c in others),
    ]
    return rows.join(wanted, F.expr(" AND ".join(tests)), "left_semi")


def sort_evenly(rows: DataFrame, *order: Column | str) -> DataFrame:
    """A global sort that also cuts long runs of equal rows.

    Ties are ordered by the task that produced them, which a retried task reproduces.
    """
    return (
        add_columns(rows, {"_task": "spark_partition_id()"})
        .orderBy(*order, "_task")
        .drop("_task")
    )
