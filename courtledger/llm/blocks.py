"""Corpus-wide word n-gram statistics that shuffle only a few bytes per n-gram.

One row per n-gram would shuffle several times the corpus size. Instead, documents are
hash-partitioned into blocks of a few megabytes. Each block reduces its n-grams to sorted distinct
keys and sends packed requests to the shards that own them. Responses preserve request order, so
they can omit the keys.

An n-gram costs one entry per block, however many documents contain it. For very large corpora,
block size grows with the square root of the corpus size, which keeps a hot key's entry count below
that of a typical shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from courtledger.functions.columns import add_columns
from courtledger.llm.arrays import pack, run_lengths, run_starts, unpack
from courtledger.llm.frames import select_id_and_text

REQUEST_SCHEMA = "block int, shard int, keys binary, details binary"
_RESPONSE_SCHEMA = "block int, shard int, details binary"

_BLOCK_BYTES = 4 << 20
_MIN_BLOCK_BYTES = 1 << 10
_ROW_OVERHEAD_BYTES = 32
_WORD_BYTES = 8

# Takes all of a shard's keys and their payloads, and returns one response byte per key.
RequestHandler = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Block:
    """A task-local block: its documents sorted by id (nulls last) and any shard responses."""

    number: int
    shards: int
    ids: pa.Array
    texts: pa.Array
    replies: pa.Table | None

    def ask(
        self, keys: np.ndarray, payloads: np.ndarray, metadata: bytes = b""
    ) -> pa.Table:
        """Build per-shard requests for sorted 64-bit keys.

        A key's upper 32 bits select the shard, and only its lower 32 bits are sent. ``metadata``
        is returned unchanged with the responses.
        """
        shard = (
            (keys >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)
        ).astype(np.int32)
        is_run_start = run_starts(shard)
        counts = run_lengths(is_run_start)
        return pa.table(
            {
                "block": np.full(len(counts) + 1, self.number, np.int32),
                "shard": np.append(shard[is_run_start], np.int32(-1 - self.number)),
                "keys": pack(keys.astype(np.uint32), np.append(counts, 0)),
                "details": pa.concat_arrays(
                    [pack(payloads, counts), pa.array([metadata])]
                ),
            }
        )

    def answers(self) -> np.ndarray:
        """Return one response byte per requested key, in request order."""
        responses = self.replies.filter(pc.field("shard") >= 0).sort_by("shard")
        return unpack(responses["details"].combine_chunks())[0]

    def note(self) -> bytes:
        """Return the metadata that was sent with the requests."""
        return self.replies.filter(pc.field("shard") < 0)["details"][0].as_py()


def _build_block(docs: pa.Table, num_shards: int, responses: pa.Table | None) -> Block:
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    ids, texts = (docs[name].combine_chunks() for name in ("doc_id", "text"))
    return Block(docs["block"][0].as_py(), num_shards, ids, texts, responses)


def _compute_log_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    is_run_start = run_starts(keys[order])
    totals = np.add.reduceat(
        counts[order], np.flatnonzero(is_run_start), dtype=np.int64
    )
    log_counts = np.empty(len(keys), np.uint8)
    log_counts[order] = np.repeat(np.ceil(np.log2(totals)), run_lengths(is_run_start))
    return log_counts


class DocumentBlocks:
    """Documents hash-partitioned into blocks. Lazily chained steps reuse a single text shuffle."""

    def __init__(self, docs: DataFrame) -> None:
        docs = select_id_and_text(docs)
        size = (
            docs.selectExpr(
                f"sum(octet_length(text) + {_ROW_OVERHEAD_BYTES}L)"
            ).first()[0]
            or 1
        )
        partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        max_block_size = max(_BLOCK_BYTES, math.isqrt(size * _WORD_BYTES))
        self.count = math.ceil(
            size / min(max_block_size, max(size / partitions, _MIN_BLOCK_BYTES))
        )
        block_expr = f"CAST(pmod(xxhash64(doc_id, text), {self.count}) AS INT)"
        self._docs = add_columns(docs, {"block": block_expr})

    def map(
        self,
        func: Callable[[Block], pa.Table],
        schema: str,
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block, attaching any responses to its previous requests."""
        num_shards = self.count

        def process_group(docs: pa.Table) -> pa.Table:
            return func(_build_block(docs, num_shards, None))

        def process_cogroup(docs: pa.Table, block_responses: pa.Table) -> pa.Table:
            return func(_build_block(docs, num_shards, block_responses))

        blocks = self._docs.toDF(*self._docs.columns).groupBy("block")
        if responses is None:
            return blocks.applyInArrow(process_group, schema)
        return blocks.cogroup(responses.groupBy("block")).applyInArrow(
            process_cogroup, schema
        )


def process_requests(
    requests: DataFrame, handler: RequestHandler, dtype: np.dtype
) -> DataFrame:
    """Group requests by shard and apply ``handler`` to each group's keys and ``dtype`` payloads."""

    def process_shard(batch: pa.Table) -> pa.Table:
        batch = batch.combine_chunks().to_batches()[0]
        responses = batch["details"]
        if batch["shard"][0].as_py() >= 0:
            keys, counts = unpack(batch["keys"], np.uint32)
            responses = pack(handler(keys, unpack(batch["details"], dtype)[0]), counts)
        return pa.table(
            {"block": batch["block"], "shard": batch["shard"], "details": responses}
        )

    return requests.groupBy("shard").applyInArrow(process_shard, _RESPONSE_SCHEMA)


def process_count_requests(requests: DataFrame) -> DataFrame:
    """Sum each key's 32-bit counts and respond with ``ceil(log2(total))`` (0 for a unique key).

    Keys that collide on shard and lower 32 bits are counted together, so totals can be
    overestimated but never underestimated.
    """
    return process_requests(requests, _compute_log_counts, np.uint32)
