"""Cross-document line deduplication, with an index that supports inserts and deletes.

A line's key is its 128-bit digest after trimming ASCII whitespace and lowercasing A-Z. Exact tables
track which documents contain each key and its document frequency. Cuckoo filters store the keys
that are currently common and reject almost all other lines before the exact lookup. A key is
removed from the filters only when its count drops below the threshold, so a delete never removes
another key's entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from courtledger.functions.columns import aggregate_by_key
from courtledger.llm.arrays import (
    counts_to_positions,
    counts_to_row_indices,
    split_batches,
)
from courtledger.llm.cuckoo import ShardedCuckooFilter
from courtledger.llm.frames import (
    ROW_KEY,
    annotate_documents,
    select_keyed_texts,
    settle,
)
from courtledger.operators.skew import lookup_join
from courtledger.sources.scratch import create_small_dataframe

_LINE_SCHEMA = "doc_id bigint, id_key bigint, text_key bigint, line_no int, key binary"

# Bind the lines to a lambda variable so the text is split once, not once per retained line.
_CLEANED_TEXT_EXPR = """IF(line_nos IS NULL, row.text, transform(
    array(split(row.text, '\\n')),
    lines -> array_join(
        transform(array_except(sequence(0, size(lines) - 1), line_nos), no -> lines[no]), '\\n'
    )
)[0])"""
_REPORT_COLUMNS = {
    "n_lines": "CAST(size(split(coalesce(row.text, ''), '\\n')) AS BIGINT)",
    "n_dropped": "CAST(coalesce(array_size(line_nos), 0) AS BIGINT)",
    "dropped_lines": "coalesce(line_nos, array())",
}


def _extract_line_keys(docs: DataFrame, min_length: int) -> DataFrame:
    """Return one keyed row per line whose normalized length is at least ``min_length``."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            lines = pc.split_pattern(batch["text"], "\n")
            counts = pc.list_value_length(lines).to_numpy()
            normalized = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
            length_mask = pc.utf8_length(normalized).to_numpy() >= min_length
            encoded = normalized.filter(length_mask).cast(pa.binary()).to_numpy(False)
            digests = pa.array(
                [blake2b(line, digest_size=16).digest() for line in encoded],
                pa.binary(),
            )
            rows = batch.drop_columns("text").take(
                counts_to_row_indices(counts)[length_mask]
            )
            line_numbers = pa.array(
                counts_to_positions(counts)[length_mask].astype(np.int32)
            )
            yield rows.append_column("line_no", line_numbers).append_column(
                "key", digests
            )

    return select_keyed_texts(docs).mapInArrow(hash_lines, _LINE_SCHEMA)


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of a corpus's line keys. Updates return a new index; the old one stays valid.

    An update writes only the affected references and counts; ``save`` compacts them.
    """

    references: DataFrame
    counts: DataFrame
    filters: ShardedCuckooFilter
    common_keys: int
    min_documents: int
    min_length: int

    @classmethod
    def empty(
        cls, spark: SparkSession, min_documents: int = 5, min_length: int = 40
    ) -> LineIndex:
        """Create an empty index.

        A normalized line is common if it has at least ``min_length`` code points and occurs in at
        least ``min_documents`` documents.
        """
        if min_documents < 1:
            raise ValueError("min_documents must be at least 1")
        references = create_small_dataframe(spark, [], "key binary, doc_id bigint")
        counts = create_small_dataframe(
            spark, [], "key binary, documents bigint, keeper bigint"
        )
        return cls(
            references,
            counts,
            ShardedCuckooFilter.empty(spark),
            0,
            min_documents,
            min_length,
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Return an index with the documents added. Ids count once per key; nulls are skipped."""
        line_keys = _extract_line_keys(docs, self.min_length).filter(
            "doc_id IS NOT NULL"
        )
        unindexed = line_keys.select("key", "doc_id").join(
            self.references, ["key", "doc_id"], "left_anti"
        )
        new_refs = settle(unindexed.distinct())
        deltas = aggregate_by_key(
            new_refs, ["key"], {"gain": "count(1)", "largest": "max(doc_id)"}
        )
        changes = deltas.join(self.counts, "key", "left").selectExpr(
            "key",
            "coalesce(documents, 0) + gain AS documents",
            "greatest(keeper, largest) AS keeper",
            "coalesce(documents, 0) AS before",
        )
        return self._changed(self.references.unionByName(new_refs), changes)

    def delete(self, docs: DataFrame) -> LineIndex:
        """Return an index with the given ``doc_id`` values removed. Unknown ids are ignored."""
        doc_ids = settle(docs.select("doc_id").distinct())
        affected_keys = (
            self.references.join(doc_ids, "doc_id", "left_semi")
            .select("key")
            .distinct()
        )
        old_counts = settle(
            self.counts.join(affected_keys, "key").selectExpr(
                "key", "documents AS before"
            )
        )
        references = self.references.join(doc_ids, "doc_id", "left_anti")
        new_counts = aggregate_by_key(
            lookup_join(references, old_counts, ["key"], "left_semi"),
            ["key"],
            {"documents": "count(1)", "keeper": "max(doc_id)"},
        )
        changes = old_counts.join(new_counts, "key", "left").fillna({"documents": 0})
        return self._changed(references, changes)

    def _changed(self, references: DataFrame, changes: DataFrame) -> LineIndex:
        changes = settle(changes)
        upserts = changes.filter("documents > 0").drop("before")
        counts = self.counts.join(changes, "key", "left_anti").unionByName(upserts)

        is_common = f"(documents >= {self.min_documents})"
        filter_updates = changes.filter(
            f"{is_common} != (before >= {self.min_documents})"
        )
        net_change = (
            filter_updates.selectExpr(f"sum(IF({is_common}, 1, -1))").first()[0] or 0
        )
        filters = self.filters
        common_keys = self.common_keys + net_change
        if common_keys > filters.capacity:
            # Fingerprints can't be resharded, so rebuild the filters from the exact counts table.
            filters = ShardedCuckooFilter.empty(changes.sparkSession, common_keys)
            filter_updates = counts.filter(is_common)
        filters = filters.changed(
            filter_updates.selectExpr("key", f"{is_common} AS member")
        )
        return replace(
            self,
            references=references,
            counts=counts,
            filters=filters,
            common_keys=common_keys,
        )

    def clean(self, docs: DataFrame, report: bool = True) -> DataFrame:
        """Remove common lines, keeping each only in the highest indexed id that contains it.

        The documents need not be indexed. ``report`` adds the columns described in ``dedup_lines``.
        """
        candidates = self.filters.probe(_extract_line_keys(docs, self.min_length))
        common = self.counts.filter(f"documents >= {self.min_documents}")
        duplicates = lookup_join(candidates, common, ["key"], "inner").filter(
            "NOT doc_id <=> keeper"
        )
        lines_to_drop = aggregate_by_key(
            duplicates, ROW_KEY, {"line_nos": "sort_array(collect_set(line_no))"}
        )
        return annotate_documents(
            docs,
            lines_to_drop,
            {"text": _CLEANED_TEXT_EXPR} | (_REPORT_COLUMNS if report else {}),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory, settings last so a partial write can't be loaded."""
        self.references.write.parquet(f"{path}/references")
        self.counts.write.parquet(f"{path}/counts")
        self.filters.shards.write.parquet(f"{path}/filters")
        settings = {
            "shard_count": self.filters.shard_count,
            "common_keys": self.common_keys,
            "min_documents": self.min_documents,
            "min_length": self.min_length,
        }
        ddl = ", ".join(f"{name} bigint" for name in settings)
        create_small_dataframe(self.counts.sparkSession, [settings], ddl).write.parquet(
            f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load an index written by ``save``."""
        settings, references, counts, shards = (
            spark.read.parquet(f"{path}/{table}")
            for table in ("settings", "references", "counts", "filters")
        )
        settings = settings.first().asDict()
        filters = ShardedCuckooFilter(shards, settings.pop("shard_count"))
        return cls(references, counts, filters, **settings)


def dedup_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Deduplicate common lines, keeping each only in the highest ``doc_id`` that contains it.

    Returns every row with its remaining lines as ``text``, and adds or replaces ``n_lines`` (before
    deduplication), ``n_dropped`` and ``dropped_lines`` (zero-based). Null or empty text counts as
    one empty line and is unchanged; a text with all lines removed becomes empty. Rows with the same
    id count as one document. Rows with a null id don't count toward document frequency, but their
    common lines are still removed. Long texts and lines are not truncated. Empty input returns an
    empty result.
    """
    return (
        LineIndex.empty(docs.sparkSession, min_documents, min_length)
        .insert(docs)
        .clean(docs)
    )
