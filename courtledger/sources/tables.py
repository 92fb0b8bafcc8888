"""Parquet tables with atomic writes.

Loads skip every game that has a stored row, so a partially written game would stay incomplete
permanently, and a plain Parquet append or overwrite can be interrupted. Here Spark writes each
batch to a new directory, which becomes visible only once a numbered JSON commit file lists it::

    box_scores/commits/00000002.json    {"paths": ["data-4f0c...", "data-b911..."], ...}
    box_scores/data-4f0c.../part-*.parquet

Committed files are immutable, so readers are isolated from later writes. A table supports only one
writer at a time.
"""

from __future__ import annotations

import json
import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial, reduce
from itertools import groupby
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtledger.functions.columns import aggregate_by_key, add_columns, identifier
from courtledger.season import Season
from courtledger.session import run_concurrently
from courtledger.sources.folders import Folder, OwnedFolder, as_pattern, list_files
from courtledger.sources.positions import POSITION_COLUMNS, PositionBitmap, packed
from courtledger.sources.scratch import short_lived_path

SMALL_FILE_BYTES = 32 << 20

# The directory of a date-partitioned batch is itself named like a partition, so that Spark can read
# any number of batches in one scan.
_PARTITIONED_DATA_DIR = "batch=data"
_FILE_IN_PARTITION = re.compile(r"(/[^/=]+=[^/]*)+/[^/=]+$")
_PARTITION_EXPRESSIONS = {
    "game_month": "trunc(game_date, 'MM')",
    "game_day": "game_date",
}
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 500,
    "parquet.block.size": 16 << 20,
}
_COMPACTED_FILE_BYTES = 128 << 20
_MERGES_PER_COMPACTION = 32
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ROW_METADATA_COLUMNS = {"_file_name": "_metadata.file_path", **POSITION_COLUMNS}
# Rows in the same block of this many consecutive rows count as co-located.
_ROWS_PER_BLOCK = 4096


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and clustering settings.

    New data is partitioned by ``period``, 'game_month' or 'game_day'. Compaction keeps rows
    clustered by ``key``, and reclusters them if they are fragmented. With ``lookups``, every file
    is sorted by that key and has small pages, so that a filter on the key can skip most data using
    Parquet page statistics.
    """

    period: str | None = None
    key: tuple[str, ...] = ()
    lookups: bool = False

    @property
    def partitions(self) -> dict[str, str]:
        """The partition column, if any, mapped to its SQL expression."""
        return {self.period: _PARTITION_EXPRESSIONS[self.period]} if self.period else {}


@dataclass(frozen=True)
class CompactionResult:
    """File counts before and after a compaction, and the number of input files rewritten."""

    files_before: int
    files_after: int
    files_rewritten: int = 0


@dataclass(frozen=True)
class Commit:
    """A table snapshot after one write: its Parquet paths, schema and commit metadata (``notes``).

    Rows in the ``merged`` paths supersede rows with the same ``key`` in earlier paths. A compaction
    leaves the data unchanged and records its small-file threshold in ``compacted_below``.
    """

    paths: list[str] = field(default_factory=list)
    schema: dict[str, Any] | None = None
    notes: dict[str, Any] = field(default_factory=dict)
    merged: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    compacted_below: int = 0


class Table:
    """A snapshot of a table as of when it was opened, plus the writes made through this instance.

    A write raises ``FileExistsError`` if another writer has committed in the meantime, since it
    may be based on stale reads.

    If ``own_folders`` is given, new data directories are tracked in it, and deleted once neither of
    the last two commits references any of their files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        layout: Layout = Layout(),
        own_folders: list[OwnedFolder] | None = None,
    ) -> None:
        self.spark = spark
        self.layout = layout
        self._folder = Folder(spark, path)
        self._declared_schema = schema
        self._own_folders = own_folders
        self.version = self._latest_version()
        self._head = self.commit_at(self.version)

    @property
    def path(self) -> str:
        """The table's root directory."""
        return self._folder.path

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.version > 0

    @property
    def notes(self) -> dict[str, Any]:
        """The writer-supplied metadata of the latest commit."""
        return self._head.notes

    @property
    def schema(self) -> StructType:
        """The stored schema, or the declared schema if the table does not exist yet."""
        if self._head.schema is not None:
            return StructType.fromJson(self._head.schema)
        if self._declared_schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return self._declared_schema

    def commit_at(self, version: int) -> Commit:
        """Return the commit for a version. Version 0 is the state before the table was created."""
        if version == 0:
            return Commit()
        return Commit(**json.loads(self._folder.read_text(_commit_file(version))))

    def read(self, days: Season | None = None) -> DataFrame:
        """Read the table, optionally filtered to a date range.

        A missing table with a declared schema reads as empty; any other failure raises.
        """
        schema = self.schema
        rows = self._visible(lambda paths: self._scan(paths, schema, days))
        return (
            rows.filter(rows.game_date.between(days.first_day, days.last_day))
            if days
            else rows
        )

    def read_placed(self) -> DataFrame:
        """Read all rows with their ``POSITION_COLUMNS``."""
        return self._visible(
            partial(self._scan, schema=self.schema, also=POSITION_COLUMNS)
        )

    def same_rows_until(self, version: int) -> int:
        """Return the latest version reachable from ``version`` through compactions only."""
        while version < self.version and self.commit_at(version + 1).compacted_below:
            version += 1
        return version

    def extends(self, version: int) -> bool:
        """Check whether the current commit still references all data of an earlier version.

        Compactions that directly follow that version count as the same data.
        """
        return version <= self.version and self._paths_at(version) <= {
            *self._head.paths
        }

    def read_appended(self, since_version: int) -> DataFrame:
        """Read the rows written after ``since_version``. Requires ``extends(since_version)``."""
        old_paths = self._paths_at(since_version)
        return self._scan(
            [path for path in self._head.paths if path not in old_paths], self.schema
        )

    def adopt(self, parquet_path: str) -> None:
        """Register existing Parquet data without copying it. Its files are never modified."""
        source = Folder(self.spark, parquet_path)
        if not source.exists:
            raise FileNotFoundError(f"There is no data at {source.path}")
        if source.path not in self._head.paths:
            self._commit(self._with_paths([source.path]), self.schema, {})

    def append(
        self, rows: DataFrame, *, even_if_empty: bool = False, **notes: Any
    ) -> int:
        """Append rows, creating the table if needed, and return the number written.

        Empty input is not committed unless ``even_if_empty`` is set.
        """
        rows = self._conformed(rows)
        paths, count = self._write(rows)
        if count or even_if_empty:
            self._commit(self._with_paths(paths), rows.schema, notes)
        return count

    def replace(
        self, rows: DataFrame, *, keep_if_empty: bool = False, **notes: Any
    ) -> int:
        """Overwrite the table's data and schema, and return the number of rows written."""
        paths, count = self._write(rows)
        if count or not keep_if_empty:
            self._commit(Commit(paths), rows.schema, notes)
        return count

    def merge(self, changes: DataFrame, key: Sequence[str], **notes: Any) -> int:
        """Upsert rows, replacing all stored rows with the same key, and return the number written.

        This is merge-on-read: only the changes are written, and readers filter out superseded rows
        until a periodic compaction drops them. Null keys never match.
        """
        pending = self._head.merged
        if (
            len(pending) >= _MERGES_PER_COMPACTION
            or pending
            and self._head.key != list(key)
        ):
            self.compact()
        changes = self._conformed(changes)
        paths, count = self._write(changes)
        if count:
            merged_paths = self._head.merged + paths if self._head.paths else []
            commit = replace(
                self._with_paths(paths), merged=merged_paths, key=list(key)
            )
            self._commit(commit, changes.schema, notes)
        return count

    def compact(self, small_bytes: int = SMALL_FILE_BYTES) -> CompactionResult:
        """Rewrite files below ``small_bytes``, and files with superseded rows, as a few large ones.

        All other files stay in place. This is a no-op if there are no pending merges and no
        partition has multiple small files, or if nothing has changed since the last compaction.
        """
        head = self._head
        files_by_path = self._files(self._head.paths)
        all_files = [
            file for path_files in files_by_path.values() for file in path_files
        ]
        small_files = [file for file in all_files if file.size < small_bytes]
        partition_counts = Counter(self._partition_of(file) for file in small_files)
        if not head.merged and (
            head.compacted_below >= small_bytes
            or len(partition_counts) == len(small_files)
        ):
            return CompactionResult(len(all_files), len(all_files))

        with short_lived_path(self.spark, "replaced") as temp_path:
            superseded = self._replaced_rows(temp_path)
            large_files = [file for file in all_files if file.size >= small_bytes]
            rewrite_names = {file.file_name for file in small_files} | self._files_with(
                superseded, large_files
            )
            rewrite_files = [
                file for file in all_files if file.file_name in rewrite_names
            ]
            new_paths = self._rewrite(
                rewrite_files, superseded, max(_COMPACTED_FILE_BYTES, 2 * small_bytes)
            )
        retained_paths = []
        for path, path_files in files_by_path.items():
            unchanged = [
                self._relative(file.path)
                for file in path_files
                if file.file_name not in rewrite_names
            ]
            retained_paths += unchanged if len(unchanged) < len(path_files) else [path]
        commit = Commit(retained_paths + new_paths, compacted_below=max(small_bytes, 1))
        self._commit(commit, self.schema, head.notes)
        num_added = sum(map(len, self._files(new_paths).values()))
        return CompactionResult(
            len(all_files),
            len(all_files) - len(rewrite_names) + num_added,
            len(rewrite_names),
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list every commit file.
        """

        def is_missing(version: int) -> bool:
            return not self._folder.has(_commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _paths_at(self, version: int) -> set[str]:
        return set(self.commit_at(self.same_rows_until(version)).paths)

    def _with_paths(self, paths: list[str]) -> Commit:
        return replace(self._head, paths=self._head.paths + paths, compacted_below=0)

    def _located(self, path: str) -> str:
        return path if urlsplit(path).scheme else f"{self.path}/{path}"

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self.path}/")

    def _base_of(self, path: str) -> str | None:
        """Return the ``basePath`` needed to read partition values from a path's directory names."""
        if path.startswith(_PARTITIONED_DATA_DIR):
            return self.path
        partition_match = _FILE_IN_PARTITION.search(path)
        return path[: partition_match.start()] if partition_match else None

    def _partition_of(self, file: Row) -> str | None:
        path = self._relative(file.path)
        return path.split("/")[1] if path.startswith(_PARTITIONED_DATA_DIR) else None

    def _files(self, paths: list[str]) -> dict[str, list[Row]]:
        """Map each path to the ``list_files`` rows of the files at or below it."""
        files = {path: [] for path in paths}
        path_by_location = {self._located(path): path for path in paths}
        for file in (
            list_files(self.spark, [*map(as_pattern, path_by_location)]).collect()
            if paths
            else ()
        ):
            ancestor = file.path
            while ancestor and ancestor not in path_by_location:
                ancestor = ancestor.rpartition("/")[0]
            files[path_by_location[ancestor]].append(file)
        return files

    def _replaced_rows(self, temp_path: str) -> PositionBitmap:
        if not self._head.merged:
            return PositionBitmap()
        scan = partial(self._scan, schema=self.schema, also=POSITION_COLUMNS)
        return PositionBitmap.of(
            packed(self._against_merges(scan, "left_semi")), temp_path
        )

    def _rows_of(self, files: list[Row]) -> DataFrame:
        """Read the files' rows, including superseded ones, with ``_ROW_METADATA_COLUMNS``."""
        return self._scan(
            [self._relative(file.path) for file in files],
            self.schema,
            also=_ROW_METADATA_COLUMNS,
        )

    def _files_with(self, marks: PositionBitmap, files: list[Row]) -> set[str]:
        file_names = marks.among(self._rows_of(files)).select("_file_name").distinct()
        return {row[0] for row in file_names.collect()}

    def _rewrite(
        self, files: list[Row], superseded: PositionBitmap, target_bytes: int
    ) -> list[str]:
        """Rewrite the files without their superseded rows, and return the new paths."""
        total_bytes = sum(file.size for file in files)
        if not total_bytes:
            return []
        rows = superseded.removed_from(self._rows_of(files))
        if not (self.layout.lookups or self._is_scattered(rows)):
            return self._concatenate(files, superseded, target_bytes)

        # The input partition ID is the last range column, so that a hot key can be split too.
        range_columns = [
            *map(F.expr, self.layout.partitions.values()),
            *self.layout.key,
            "_task",
        ]
        rows = add_columns(
            rows.drop(*_ROW_METADATA_COLUMNS), {"_task": "spark_partition_id()"}
        )
        rows = rows.repartitionByRange(
            math.ceil(total_bytes / target_bytes), *range_columns
        ).drop("_task")
        return self._write(rows, sort=True)[0]

    def _is_scattered(self, rows: DataFrame) -> bool:
        """Check whether there are over three times as many (key, block) pairs as after sorting.

        The threshold allows for approximate counts, and for a single merge adding a second block
        to every key.
        """
        if not self.layout.key:
            return False
        key = ", ".join(self.layout.key)
        block = f"_file, _row div {_ROWS_PER_BLOCK}"
        column_groups = (key, block, f"{key}, {block}")
        count_exprs = (
            f"approx_count_distinct(xxhash64({columns}))" for columns in column_groups
        )
        num_keys, num_blocks, num_pairs = rows.selectExpr(*count_exprs).first()
        return num_pairs > 3 * (num_keys + num_blocks)

    def _concatenate(
        self, files: list[Row], superseded: PositionBitmap, target_bytes: int
    ) -> list[str]:
        """Coalesce the files into a few files per partition, without a shuffle or sort."""
        period = self.layout.period
        files_by_name = {file.file_name: file for file in files}
        partition_expr = _PARTITION_EXPRESSIONS[period] if period else "NULL"
        visible_rows = superseded.removed_from(self._rows_of(files))
        row_counts = aggregate_by_key(
            visible_rows,
            [f"{partition_expr} AS _period", "_file_name"],
            {"_rows": "count(1)"},
        )
        rows_per_file = Counter()
        counts_by_partition = defaultdict(dict)
        for partition, name, count in row_counts.collect():
            rows_per_file[name] += count
            counts_by_partition[partition][name] = count
        if not counts_by_partition:
            return []
        folder = self._folder.new_subfolder(_PARTITIONED_DATA_DIR if period else "data")

        def write_partition(partition: date | None, counts: Mapping[str, int]) -> None:
            estimated_bytes = sum(
                files_by_name[name].size * counts[name] / rows_per_file[name]
                for name in counts
            )
            rows = superseded.removed_from(
                self._rows_of([files_by_name[name] for name in counts])
            )
            rows = rows.filter(
                F.expr(partition_expr).eqNullSafe(F.lit(partition))
            ).drop(*_ROW_METADATA_COLUMNS)
            # Write directly to the partition directory, as partitionBy would sort all rows first.
            path = (
                f"{folder.path}/{period}={partition or _NULL_PARTITION}"
                if period
                else folder.path
            )
            rows.coalesce(math.ceil(estimated_bytes / target_bytes)).write.parquet(path)

        jobs = {
            str(partition): partial(write_partition, partition, counts)
            for partition, counts in counts_by_partition.items()
        }
        run_concurrently(self.spark, jobs)
        if self._own_folders is not None:
            self._own_folders.append(folder)
        return [folder.name]

    def _visible(self, scan: Callable[[list[str]], DataFrame]) -> DataFrame:
        """Scan the table's paths, excluding rows superseded by merges."""
        head = self._head
        return (
            self._against_merges(scan, "left_anti") if head.merged else scan(head.paths)
        )

    def _against_merges(
        self, scan: Callable[[list[str]], DataFrame], how: str
    ) -> DataFrame:
        head, schema = self._head, self.schema
        layers, changed_keys = [], []
        path_groups = groupby(
            head.paths, lambda path: path if path in head.merged else None
        )
        for layer_id, (merged_path, paths) in enumerate(path_groups):
            layers.append(add_columns(scan(list(paths)), {"_layer": str(layer_id)}))
            if merged_path:
                keys = self._scan([merged_path], schema).selectExpr(
                    *head.key, f"{layer_id} AS _layer"
                )
                changed_keys.append(keys)
        rows = reduce(DataFrame.union, layers)
        latest_layers = aggregate_by_key(
            reduce(DataFrame.union, changed_keys), head.key, {"_last": "max(_layer)"}
        )
        is_superseded = " AND ".join(
            ["_layer < _last", *(f"old.{k} = new.{k}" for k in head.key)]
        )
        return (
            rows.alias("old")
            .join(latest_layers.alias("new"), F.expr(is_superseded), how)
            .drop("_layer")
        )

    def _conformed(self, rows: DataFrame) -> DataFrame:
        if not self.exists and self._declared_schema is None:
            return rows
        expected = {
            column.name: column.dataType.simpleString() for column in self.schema
        }
        if dict(rows.dtypes) != expected:
            difference = sorted(set(rows.dtypes) ^ set(expected.items()))
            raise ValueError(
                f"The rows differ from {self.path} in the columns {difference}"
            )
        return rows if rows.columns == list(expected) else rows.select(*expected)

    def _scan(
        self,
        paths: list[str],
        schema: StructType,
        days: Season | None = None,
        also: Mapping[str, str] | None = None,
    ) -> DataFrame:
        if not paths:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins.
            nulls = self.spark.range(0).select(F.lit(None).cast(schema).alias("row"))
            return add_columns(
                nulls.select("row.*"), dict.fromkeys(also or (), "NULL")
            ).limit(0)
        patterns_by_base, scans = defaultdict(list), []
        for path in paths:
            patterns_by_base[self._base_of(path)].append(
                as_pattern(self._located(path))
            )
        for base_path, patterns in patterns_by_base.items():
            reader = self.spark.read.schema(schema)
            rows = (
                reader.option("basePath", base_path) if base_path else reader
            ).parquet(*patterns)
            if days and base_path == self.path and "game_day" in rows.columns:
                rows = rows.filter(rows.game_day.between(days.first_day, days.last_day))
            elif days and base_path == self.path:
                rows = rows.filter(rows.game_month.isin(days.months))
            if rows.columns != schema.names:
                rows = rows.select(*map(identifier, schema.names))
            scans.append(add_columns(rows, also) if also else rows)
        return reduce(DataFrame.union, scans)

    def _write(self, rows: DataFrame, sort: bool = False) -> tuple[list[str], int]:
        """Write rows without committing them, and return the new paths and the row count."""
        layout, observation = self.layout, Observation()
        folder = self._folder.new_subfolder(
            _PARTITIONED_DATA_DIR if layout.period else "data"
        )
        rows = add_columns(rows, layout.partitions)
        if layout.key and (sort or layout.lookups):
            rows = rows.sortWithinPartitions(*layout.partitions, *layout.key)
        writer = rows.observe(observation, F.expr("count(1) AS row_count")).write
        writer = writer.options(**_SMALL_PAGE_OPTIONS) if layout.lookups else writer
        writer.parquet(folder.path, partitionBy=list(layout.partitions))
        count = observation.get["row_count"]
        if not count:
            folder.discard()
        elif self._own_folders is not None:
            self._own_folders.append(folder)
        return [folder.name] if count else [], count

    def _commit(
        self, snapshot: Commit, schema: StructType, notes: dict[str, Any]
    ) -> None:
        commit = replace(snapshot, schema=schema.jsonValue(), notes=notes)
        self._folder.create_text(
            _commit_file(self.version + 1), json.dumps(asdict(commit))
        )
        referenced = {
            path.partition("/")[0] for path in (*self._head.paths, *commit.paths)
        }
        self.version, self._head = self.version + 1, commit
        for folder in [
            owned for owned in self._own_folders or () if owned.name not in referenced
        ]:
            self._own_folders.remove(folder)
            folder.discard()


def _commit_file(version: int) -> str:
    return f"commits/{version:08d}.json"
