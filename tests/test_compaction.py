from __future__ import annotations

import random

import pytest

from courtledger.operators.skew import ROWS_PER_TASK_CONF
from courtledger.plans import loads
from courtledger.session import settings
from courtledger.sources import positions
from courtledger.sources.tables import CompactionResult, Layout, Table
from tests.league import SEASON, make_box_feed_row, make_shot_feed_row, make_poll_row
from tests.support import metered, values

SMALL_FILE_THRESHOLD = 20_000
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def make_range_df(spark, start: int, count: int, note: str = "old"):
    return spark.range(start, start + count, 1, 1).selectExpr("id", f"'{note}' AS note")


def test_compaction_rewrites_large_files_only_if_rows_were_replaced(spark, warehouse):
    table = warehouse.table("t")
    table.append(spark.range(0, 60_000, 1, 3).selectExpr("id", "'old' AS note"))
    original_files = set(table.read().inputFiles())
    table.merge(make_range_df(spark, 30_000, 2, "first"), ["id"])
    table.merge(make_range_df(spark, 70_000, 20_000, "large"), ["id"])
    table.merge(make_range_df(spark, 30_001, 2, "second"), ["id"])
    table.append(make_range_df(spark, 30_000, 1, "appended"))
    rows_before = values(table.read())

    assert table.compact(SMALL_FILE_THRESHOLD) == CompactionResult(7, 4, 4)
    assert (
        values(warehouse.read("t")) == rows_before
        and not table.commit_at(table.version).merged
    )
    assert len(original_files & set(table.read().inputFiles())) == 2


def test_compaction_preserves_partition_values_of_adopted_files(
    spark, warehouse, tmp_path
):
    df = make_range_df(spark, 0, 20_000, "large").union(make_range_df(spark, 0, 1, "a"))
    df = df.union(make_range_df(spark, 0, 1, "b")).select("note", "id")
    df.write.parquet(f"{tmp_path}/old", partitionBy="note")
    table = Table(spark, f"{warehouse.root}/t", df.schema)
    table.adopt(f"{tmp_path}/old")
    assert table.compact(SMALL_FILE_THRESHOLD) == CompactionResult(3, 2, 2)
    assert values(table.read()) == values(df)


@pytest.mark.parametrize("marks_fit", [True, False])
def test_compaction_by_month_avoids_row_shuffle_when_broadcasting(
    spark, tmp_path, monkeypatch, marks_fit
):
    def make_games_df(start: int, step: int, date_expr: str):
        return spark.range(start, 20_000, step, 2).selectExpr(
            "id",
            "id div 20 AS game",
            f"{date_expr} AS game_date",
            f"sha2(id || '{step}', 512) AS note",
        )

    if not marks_fit:
        monkeypatch.setattr(positions, "_MOST_BROADCAST_BYTES", 0)
    base_df = make_games_df(
        0, 1, "IF(id < 40, NULL, DATE '2025-11-01' + int(id div 400))"
    )
    updates_df = make_games_df(63, 3, "DATE '2026-01-05'")
    base_df.write.parquet(f"{tmp_path}/old")
    table = Table(
        spark, f"{tmp_path}/t", base_df.schema, Layout("game_month", ("game",))
    )
    table.adopt(f"{tmp_path}/old")
    table.merge(updates_df, ["id"])
    with settings(spark, NO_BROADCAST), metered(spark) as metrics:
        assert table.compact() == CompactionResult(4, 4, 4)
    assert values(table.read()) == values(
        base_df.filter("id < 63 OR id % 3 > 0").union(updates_df)
    )
    assert values(table.read(SEASON)) == values(
        table.read().filter("month(game_date) = 11")
    )
    assert (metrics.bytes_shuffled < 20_000 * 40) == marks_fit


def test_compaction_clusters_rows_by_key(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/t", layout=Layout(key=("game",)))
    table.append(spark.range(0, 400, 1, 4).selectExpr("id % 100 AS game"))
    assert table.compact() == CompactionResult(4, 1, 4)
    assert [row.game for row in table.read().collect()] == sorted([*range(100)] * 4)


def test_large_load_shuffles_each_shot_once(spark, landing, warehouse):
    # Use long synthetic names so that they dominate the shuffle size.
    game_ids = [f"G{i}" for i in range(20)]
    rng = random.Random(1)
    shots = [
        make_shot_feed_row(
            game_id, 1, 1, player_id, player_name=rng.randbytes(1000).hex()
        )
        for game_id in game_ids
        for player_id in range(20)
    ]
    landing.add("scoreboard_feed", *(make_poll_row(game_id, 1) for game_id in game_ids))
    landing.add(
        "box_feed", *(make_box_feed_row(game_id, 1, "AAA", 1) for game_id in game_ids)
    )
    excluded_shots = (
        make_shot_feed_row("G1", 2, 1, 90),
        make_shot_feed_row("G1", 1, 2, 91),
        make_shot_feed_row(None, 1, 1, 92),
    )
    landing.add("shot_feed", *shots, shots[0], *excluded_shots)
    with settings(spark, NO_BROADCAST | {ROWS_PER_TASK_CONF: 100}), metered(
        spark
    ) as metrics:
        loads.backfill(landing.feeds, warehouse, SEASON, only=["shot_feed"])
    stored_keys = values(warehouse.read("shot_charts"), "game_id", "player_id")
    assert stored_keys == sorted((shot["game_id"], shot["player_id"]) for shot in shots)
    assert metrics.bytes_shuffled < 1.5 * len(shots) * 2000
