from __future__ import annotations

import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from courtledger import Warehouse
from courtledger.sources import tables
from courtledger.sources.scratch import CHECKPOINT_DIR, materialize
from courtledger.sources.tables import Table
from tests.support import frame, simulate_data_loss, values


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "a table")


@pytest.fixture
def rows(spark):
    def make_df(*pairs):
        df = frame(
            spark,
            "id long, note string",
            [{"id": row_id, "note": note} for row_id, note in pairs],
        )
        return df.coalesce(1)

    return make_df


def make_failing_df(spark):
    return spark.range(0, 8, 1, 8).selectExpr(
        "id", "IF(id < 7, 'x', raise_error('lost')) AS note"
    )


def test_appends_accumulate_and_existing_readers_keep_their_snapshot(spark, path, rows):
    table = Table(spark, path)
    assert table.append(rows((1, "a"))) == 1
    snapshot_df = table.read()
    assert table.append(rows((1, "a"), (2, None)).select("note", "id")) == 2
    assert values(Table(spark, path).read()) == [(1, "a"), (1, "a"), (2, None)]
    assert values(table.read_appended(since_version=1)) == [(1, "a"), (2, None)]
    assert values(snapshot_df) == [(1, "a")]


def test_empty_append_commits_nothing(spark, path, rows):
    assert Table(spark, path).append(rows()) == 0
    assert not Table(spark, path).exists
    assert not list(Path(path).rglob("*.parquet"))


def test_missing_table_reads_as_empty_only_with_declared_schema(spark, path, rows):
    assert Table(spark, path, rows().schema).read().count() == 0
    with pytest.raises(FileNotFoundError):
        Table(spark, path).read()


def test_missing_data_files_raise_instead_of_reading_as_empty(
    spark, path, rows, tmp_path
):
    table = Table(spark, path, rows().schema)
    with pytest.raises(FileNotFoundError):
        table.adopt(str(tmp_path / "nowhere"))
    assert not table.exists
    simulate_data_loss(table, tmp_path / "gone")
    with pytest.raises(AnalysisException):
        table.read()


def test_append_rejects_schema_mismatch(spark, path, rows):
    with pytest.raises(ValueError, match="note"):
        Table(spark, path, rows().schema).append(
            rows((1, "a")).selectExpr("id", "1 AS note")
        )


def test_replace(spark, path, rows):
    table = Table(spark, path)
    table.replace(rows((1, "a")))
    table.replace(rows((2, "b")))
    table.replace(rows(), keep_if_empty=True)
    assert values(table.read()) == [(2, "b")]
    table.replace(rows())
    assert values(Table(spark, path).read()) == []


@pytest.mark.parametrize(
    "write", [Table.append, Table.replace, partial(Table.merge, key=["id"])]
)
def test_failed_write_leaves_table_unchanged(spark, path, rows, write):
    table = Table(spark, path)
    table.append(rows((1, "a")))
    with pytest.raises(SparkRuntimeException, match="lost"):
        write(table, make_failing_df(spark))
    assert values(Table(spark, path).read()) == [(1, "a")]
    assert Table(spark, path).append(rows((2, "b"))) == 1


def test_stale_writer_fails_on_commit_conflict(spark, path, rows):
    stale_writer = Table(spark, path)
    Table(spark, path).append(rows((1, "a")))
    with pytest.raises(FileExistsError):
        stale_writer.append(rows((1, "again")))
    assert values(Table(spark, path).read()) == [(1, "a")]


def test_merge_upserts_by_key_without_rewriting_files(spark, path, rows, tmp_path):
    table = Table(spark, path)
    table.append(rows((9, "far")))
    initial_files = set(table.read().inputFiles())
    table.append(rows((1, "old"), (1, "older"), (2, "kept"), (None, "kept")))
    expected = [(None, "kept"), (1, None), (2, "kept"), (3, "new"), (9, "far")]
    for _ in range(2):
        assert table.merge(rows((1, None), (3, "new")), ["id"]) == 2
        assert values(table.read()) == expected
    assert initial_files < set(table.read().inputFiles())

    copied_df = Table(spark, str(shutil.copytree(path, tmp_path / "copy"))).read()
    assert values(copied_df) == expected
    assert all("/copy/" in file for file in copied_df.inputFiles())


def test_merge_writes_only_changed_rows_until_compaction(
    spark, path, rows, monkeypatch
):
    def count_rows_on_disk() -> int:
        return sum(
            pq.read_metadata(file).num_rows for file in Path(path).rglob("*.parquet")
        )

    table = Table(spark, path)
    table.append(rows(*((row_id, "old") for row_id in range(500))))
    for batch in range(1, 11):
        table.merge(rows((0, f"batch {batch}"), (batch * 40, "new")), ["id"])
        assert count_rows_on_disk() == 500 + 2 * batch
    table.append(rows((0, "appended later")))
    before = values(table.read())
    assert (
        before[:3] == [(0, "appended later"), (0, "batch 10"), (1, "old")]
        and len(before) == 501
    )

    monkeypatch.setattr(tables, "_MERGES_PER_COMPACTION", 10)
    table.merge(rows((500, "last")), ["id"])
    assert values(Table(spark, path).read()) == [*before, (500, "last")]
    assert len(table.commit_at(table.version).paths) == 2


def test_warehouse_vacuums_only_its_own_superseded_files(spark, rows, tmp_path):
    source = str(tmp_path / "source")
    root = tmp_path / "tidy"
    rows((1, "adopted")).write.parquet(source)
    Warehouse(spark, str(root)).table("t").append(rows((2, "earlier run")))
    existing_dirs = set(root.glob("t/data-*"))
    warehouse = Warehouse(spark, str(root), tidy=True)
    warehouse.table("t").adopt(source)
    for row_id in range(4):
        snapshot_df = warehouse.read("t")
        warehouse.table("t").replace(rows((row_id, "new")))
    assert values(snapshot_df) == [(2, "new")] and values(warehouse.read("t")) == [
        (3, "new")
    ]
    assert (
        existing_dirs < set(root.glob("t/data-*"))
        and len(list(root.glob("t/data-*"))) == 3
    )
    assert spark.read.parquet(source).count() == 1


def test_external_files_are_never_modified(spark, path, rows, tmp_path):
    source = str(tmp_path / "source")
    rows((1, "a"), (2, "b")).write.parquet(source)
    table = Table(spark, path, rows().schema)
    table.adopt(source)
    table.adopt(source)
    table.merge(rows((1, "changed")), ["id"])
    assert values(table.read()) == [(1, "changed"), (2, "b")]
    assert values(spark.read.parquet(source)) == [(1, "a"), (2, "b")]


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR, str(tmp_path))
    materialized_df = materialize(session.range(3))
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
