"""Filter stored rows by their position in Parquet files to avoid shuffling full rows.

A wide row takes about ten times as many bytes in a shuffle as in its file, so a large join that
only filters rows runs on just the join keys and ``POSITION_COLUMNS``. The result is a bitmap with
one bit per row, which is sent to the tasks that scan the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.columns import aggregate_by_key
from courtledger.sources.scratch import materialize_with_metrics

POSITION_COLUMNS = {
    "_file": "xxhash64(_metadata.file_path)",
    "_row": "_metadata.row_index",
}

_MOST_BROADCAST_BYTES = 64 << 20
_BITMAP_BYTES_SQL = "nvl(sum(9L * size(_words) + 100), 0)"
# Each word holds the bits for 64 consecutive rows, and each block holds up to 64 words.
_IN_BITMAP_SQL = """
    _file = _marked_file AND _row div 4096 = _block
    AND getbit(try_element_at(_words, tinyint(_row div 64 % 64)), int(_row % 64)) = 1
"""


def packed(rows: DataFrame, *key: str) -> DataFrame:
    """Pack row positions into 64-bit words, grouped by file and any ``key`` columns."""
    aggregations = {"_bits": "bit_or(shiftleft(1L, int(_row % 64)))"}
    return aggregate_by_key(rows, [*key, "_file", "_row div 64 AS _word"], aggregations)


@dataclass(frozen=True)
class PositionBitmap:
    """A bitmap of row positions. ``blocks`` is broadcast if its measured size is within the limit."""

    blocks: DataFrame | None = None

    @classmethod
    def of(cls, positions: DataFrame, path: str) -> PositionBitmap:
        """Build a bitmap from ``packed`` positions and materialize it at a scratch path."""
        words_df = aggregate_by_key(
            positions, ["_file", "_word"], {"_bits": "bit_or(_bits)"}
        )
        blocks_df = aggregate_by_key(
            words_df,
            ["_file AS _marked_file", "_word div 64 AS _block"],
            {
                "_words": "map_from_entries(collect_list(struct(tinyint(_word % 64), _bits)))"
            },
        )
        bitmap_df, metrics = materialize_with_metrics(
            blocks_df, {"bytes": _BITMAP_BYTES_SQL}, path
        )
        if not metrics["bytes"]:
            return cls()
        return cls(
            F.broadcast(bitmap_df)
            if metrics["bytes"] <= _MOST_BROADCAST_BYTES
            else bitmap_df
        )

    def among(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ``POSITION_COLUMNS`` are in the bitmap."""
        if self.blocks is None:
            return rows.limit(0)
        return rows.join(self.blocks, F.expr(_IN_BITMAP_SQL), "left_semi")

    def removed_from(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ``POSITION_COLUMNS`` are not in the bitmap."""
        if self.blocks is None:
            return rows
        return rows.join(self.blocks, F.expr(_IN_BITMAP_SQL), "left_anti")
