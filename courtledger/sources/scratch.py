"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtledger.functions.columns import Expressions, alias_expressions
from courtledger.sources.folders import Folder, OwnedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"


def _new_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return Folder(spark, checkpoint_dir or tempfile.gettempdir()).new_subfolder(
        f"courtledger-{purpose}"
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir`` that is deleted on application exit."""
    folder = _new_scratch_folder(spark, purpose)
    folder.discard_on_exit()
    return f"{folder.path}/{purpose}"


@contextmanager
def short_lived_path(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique path and delete it after the block, so streams don't accumulate files."""
    folder = _new_scratch_folder(spark, purpose)
    try:
        yield folder.path
    finally:
        folder.discard()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write rows to scratch storage and read them back, truncating lineage and freezing values."""
    spark = rows.sparkSession
    path = path or scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, metrics: Expressions, path: str | None = None
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and compute aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *map(F.expr, alias_expressions(metrics))), path
    )
    return materialized_df, observation.get


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids starting Python workers."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
