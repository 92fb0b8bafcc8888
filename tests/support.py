"""Shared test helpers for Spark sessions, sample data and assertions."""

from __future__ import annotations

import io
import math
import os
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtledger.session import start_session
from courtledger.sources.tables import Table


def local_session() -> SparkSession:
    spark = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def frame(spark: SparkSession, schema: StructType | str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = rows.select(*columns) if columns else rows
    records = map(tuple, selected_df.collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def _row_multiset(table: pa.Table) -> Counter:
    def normalise_nan(value):
        return "NaN" if isinstance(value, float) and math.isnan(value) else value

    return Counter(
        zip(*(map(normalise_nan, column.to_pylist()) for column in table.columns))
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match exactly, including duplicates, in any row order."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    columns = [
        [f"{field.name} {field.type}" for field in table.schema]
        for table in (actual_table, expected_table)
    ]
    assert columns[0] == columns[1], f"columns: {columns[0]}\nexpected: {columns[1]}"
    actual_rows = _row_multiset(actual_table)
    expected_rows = _row_multiset(expected_table)
    unexpected, missing = (
        sorted(rows, key=repr)[:3]
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert not unexpected and not missing, f"surplus: {unexpected}\nmissing: {missing}"


def explain_plan(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        rows.explain(mode)
    return output.getvalue()


@contextmanager
def _job_group(spark: SparkSession, group: str):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@contextmanager
def no_jobs(spark: SparkSession):
    """Assert that the block triggers no Spark jobs."""
    group = uuid4().hex
    with _job_group(spark, group):
        yield
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(group)


def max_partition_rows(rows: DataFrame) -> int:
    partition_counts = (
        rows.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    return max(row["count"] for row in partition_counts.collect())


@contextmanager
def metered(spark: SparkSession):
    """Yield metrics with ``rows_read``, ``rows_shuffled`` and ``bytes_shuffled`` set on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def run_marker_stage() -> int:
        """Run a trivial job and return its stage ID."""
        group = uuid4().hex
        with _job_group(spark, group):
            spark.range(0, 1, 1, 1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return tracker.getJobInfo(tracker.getJobIdsForGroup(group)[0]).stageIds[0]

    metrics = SimpleNamespace()
    first_stage_id = run_marker_stage() + 1
    yield metrics
    # Spark may already have evicted skipped stages from its status store; they read no data.
    stage_ids = filter(tracker.getStageInfo, range(first_stage_id, run_marker_stage()))
    stages = [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.rows_shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.bytes_shuffled = sum(stage.shuffleWriteBytes() for stage in stages)


def simulate_data_loss(table: Table, data_dir: Path) -> None:
    """Register a directory with the table, then delete it to leave a dangling reference."""
    data_dir.mkdir()
    table.adopt(str(data_dir))
    data_dir.rmdir()
