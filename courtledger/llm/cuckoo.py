"""Sharded cuckoo filter (Fan et al., 2014), stored as one 32 KB row per shard.

Unlike a Bloom filter, it supports deletion. It has no false negatives, and a false positive rate of
about 1 in 5,000.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.columns import add_columns
from courtledger.sources.scratch import materialize, create_small_dataframe

_NUM_BUCKETS = 4096
_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500
_NUM_FINGERPRINTS = 32767
_HASH_MULTIPLIER = 0x5BD1E995

# The target load factor of a new filter, and the load factor at which it is rebuilt.
_INITIAL_LOAD_FACTOR = 0.45
_MAX_LOAD_FACTOR = 0.9

_SHARD_SCHEMA = "shard int, slots array<smallint>, stash array<int>"


class CuckooShard:
    """A single in-memory cuckoo filter. Entries that can't be placed overflow into the stash."""

    def __init__(
        self, slots: list[int] | None = None, stash: list[int] | None = None
    ) -> None:
        self.slots = slots or [0] * (_NUM_BUCKETS * _SLOTS_PER_BUCKET)
        self.stash = stash or []
        self._random = Random(0)

    @staticmethod
    def buckets(bucket: int, fingerprint: int) -> tuple[int, int]:
        """Return both candidate buckets of an entry, given either one."""
        return bucket, bucket ^ (fingerprint * _HASH_MULTIPLIER >> 12) % _NUM_BUCKETS

    def _stashed(self, bucket: int, fingerprint: int) -> int:
        return fingerprint * _NUM_BUCKETS + min(self.buckets(bucket, fingerprint))

    def _replace(self, buckets: tuple[int, int], old: int, new: int) -> bool:
        for bucket in buckets:
            for slot in range(
                bucket * _SLOTS_PER_BUCKET, (bucket + 1) * _SLOTS_PER_BUCKET
            ):
                if self.slots[slot] == old:
                    self.slots[slot] = new
                    return True
        return False

    def add(self, bucket: int, fingerprint: int) -> None:
        """Insert an entry, evicting others to their alternate bucket if both candidates are full."""
        for _ in range(_MAX_KICKS):
            buckets = self.buckets(bucket, fingerprint)
            if self._replace(buckets, 0, fingerprint):
                return
            bucket = buckets[1]
            slot = bucket * _SLOTS_PER_BUCKET + self._random.randrange(
                _SLOTS_PER_BUCKET
            )
            fingerprint, self.slots[slot] = self.slots[slot], fingerprint
        self.stash.append(self._stashed(bucket, fingerprint))

    def remove(self, bucket: int, fingerprint: int) -> None:
        """Remove one previously added entry, keeping identical entries from colliding keys."""
        if not self._replace(self.buckets(bucket, fingerprint), fingerprint, 0):
            self.stash.remove(self._stashed(bucket, fingerprint))


def _apply_shard_changes(
    number: tuple[pa.Scalar, ...], stored: pa.Table, changes: pa.Table
) -> pa.Table:
    shard = CuckooShard(
        *(stored[name][0].as_py() for name in ("slots", "stash") if len(stored))
    )
    sort_keys = [(name, "ascending") for name in ("member", "bucket", "fingerprint")]
    for change in changes.sort_by(sort_keys).to_pylist():
        apply_change = shard.add if change["member"] else shard.remove
        apply_change(change["bucket"], change["fingerprint"])
    return pa.table(
        {
            "shard": pa.array([number[0].as_py()], pa.int32()),
            "slots": pa.array([shard.slots], pa.list_(pa.int16())),
            "stash": pa.array([shard.stash], pa.list_(pa.int32())),
        }
    )


@dataclass(frozen=True)
class ShardedCuckooFilter:
    """An immutable, sharded cuckoo filter over the ``key`` column. Updates return a new filter."""

    shards: DataFrame
    shard_count: int

    @classmethod
    def empty(cls, spark: SparkSession, expected_keys: int = 0) -> ShardedCuckooFilter:
        """Create an empty filter with a capacity of about twice ``expected_keys``."""
        shard_count = max(
            1,
            math.ceil(
                expected_keys
                / (_INITIAL_LOAD_FACTOR * _NUM_BUCKETS * _SLOTS_PER_BUCKET)
            ),
        )
        return cls(create_small_dataframe(spark, [], _SHARD_SCHEMA), shard_count)

    @property
    def capacity(self) -> int:
        """The number of keys above which inserts start to overflow into the stash."""
        return int(
            self.shard_count * _NUM_BUCKETS * _SLOTS_PER_BUCKET * _MAX_LOAD_FACTOR
        )

    def _located(self, df: DataFrame) -> DataFrame:
        hash_columns = {
            "shard": f"CAST(pmod(xxhash64(key, 1), {self.shard_count}) AS INT)",
            "bucket": f"pmod(xxhash64(key, 2), {_NUM_BUCKETS})",
            "fingerprint": f"pmod(xxhash64(key, 3), {_NUM_FINGERPRINTS}) + 1",
        }
        return add_columns(df, hash_columns)

    def changed(self, changes: DataFrame) -> ShardedCuckooFilter:
        """Add the keys with ``member`` true, which must be new, and remove the other keys."""
        entries = self._located(changes).select(
            "shard", "bucket", "fingerprint", "member"
        )
        by_shard = self.shards.groupBy("shard").cogroup(entries.groupBy("shard"))
        shards = materialize(by_shard.applyInArrow(_apply_shard_changes, _SHARD_SCHEMA))
        return ShardedCuckooFilter(shards, self.shard_count)

    def probe(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter.

        The membership test is a join condition. Spark broadcasts the shards if their files are
        within the broadcast threshold, and uses a shuffle join otherwise.
        """
        alt_bucket = f"(bucket ^ (shiftright(fingerprint * {_HASH_MULTIPLIER}, 12) % {_NUM_BUCKETS}))"
        slots = ", ".join(
            f"slots[CAST({bucket} * {_SLOTS_PER_BUCKET} + {slot} AS INT)]"
            for bucket in ("bucket", alt_bucket)
            for slot in range(_SLOTS_PER_BUCKET)
        )
        stash_entry = (
            f"CAST(fingerprint * {_NUM_BUCKETS} + least(bucket, {alt_bucket}) AS INT)"
        )
        join_condition = f"shard = number AND (fingerprint IN ({slots}) OR array_contains(stash, {stash_entry}))"
        shards = self.shards.withColumnRenamed("shard", "number")
        return (
            self._located(df)
            .join(shards, F.expr(join_condition), "left_semi")
            .select(*df.columns)
        )
