"""Gathering wide rows by a key with few values, such as their day, in tasks of a bounded size.

A plain shuffle moves rows one by one, in several times the bytes that they take in a Parquet file.
Here the rows that one task sends to another travel in parcels, which are Parquet themselves.
The receiving tasks are sized by rows, not by shuffled bytes, so that a writer can sort each in
memory however well its rows compress.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.columns import aggregate_by_key
from courtledger.operators.skew import rows_per_task
from courtledger.sources.positions import POSITION_COLUMNS
from courtledger.sources.scratch import create_small_dataframe

# A task packs what it holds once that takes this much memory.
_MAX_BUFFER_BYTES = 32 << 20
_RANGES_PER_TASK = 8


def cluster_by_key(rows: DataFrame, key: str) -> DataFrame:
    """The rows without their ``POSITION``, and with each value of an integer key in few tasks.

    Rare values share a task. A frequent one is dealt over several, in stretches of neighbouring
    rows, which a retried task reproduces. The driver holds one count per value.
    """
    spark = rows.sparkSession
    share, places, total = rows_per_task(spark), [], 0
    sizes = aggregate_by_key(rows, [f"{key} AS value"], {"size": "count(1)"}).collect()
    for value, size in sorted(sizes, key=lambda row: (row.value is None, row.value)):
        places.append(
            {"_key": value, "_first": total // share, "_tasks": math.ceil(size / share)}
        )
        total += size
    if not total:
        return rows.drop(*POSITION_COLUMNS)

    places = F.broadcast(
        create_small_dataframe(spark, places, "_key long, _first long, _tasks long")
    )
    stretch = f"pmod(_file, _tasks) + _row div {math.ceil(share / _RANGES_PER_TASK)}"
    addressed = rows.join(places, F.expr(f"{key} <=> _key")).selectExpr(
        *rows.drop(*POSITION_COLUMNS).columns,
        f"int(_first + ({stretch}) % _tasks) AS _task",
    )
    return _shuffle_in_batches(addressed, math.ceil(total / share))


def _shuffle_in_batches(rows: DataFrame, tasks: int) -> DataFrame:
    """The rows, each moved to the partition that its ``_task`` names.

    The inner functions travel with the tasks, so executors need not have the library installed.
    """

    def parcels(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).sort_by("_task")
        runs = pc.value_counts(table["_task"])
        content = table.drop_columns("_task")
        packed, start = [], 0
        for size in runs.field("counts").to_pylist():
            sink = pa.BufferOutputStream()
            part = content.slice(start, size)
            pq.write_table(part, sink, compression="zstd", write_statistics=False)
            packed.append(sink.getvalue().to_pybytes())
            start += size
        return pa.record_batch({"_task": runs.field("values"), "parcel": packed})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in filter(len, batches):
            held.append(batch)
            size += batch.nbytes
            if size >= _MAX_BUFFER_BYTES:
                yield parcels(held)
                held, size = [], 0
        if held:
            yield parcels(held)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parcel in batch["parcel"]:
                yield from pq.ParquetFile(parcel.as_buffer()).read(
                    use_threads=False
                ).to_batches()

    sent = rows.mapInArrow(pack, "_task int, parcel binary").repartitionById(
        tasks, "_task"
    )
    return sent.mapInArrow(unpack, rows.drop("_task").schema)
