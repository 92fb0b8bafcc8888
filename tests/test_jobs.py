from __future__ import annotations

import logging
import math
import re
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from courtledger import LiveCatalog, Warehouse
from courtledger.plans import loads, repair, serving, snapshots
from courtledger.plans.running_averages import read_averages, refresh_averages
from courtledger.plans.season_build import build_season
from courtledger.sources.tables import Table
from courtledger.sources.warehouse import DIMENSION_TABLES, FACT_TABLES
from tests.league import (
    SEASON,
    make_feed_row,
    day,
    make_box_feed_row,
    make_box_score_row,
    make_poll_row,
)
from tests.support import simulate_data_loss, metered, no_jobs, explain_plan, values

ZERO_COUNTS = {
    "box_scores": 0,
    "rejected_games": 0,
    "game_summary": 0,
    "shot_charts": 0,
}


def collect_tables(warehouse, table_names=FACT_TABLES):
    return {name: values(warehouse.read(name)) for name in table_names}


def test_rejected_game_is_reported_and_only_its_summary_is_loaded(
    landing, warehouse, caplog
):
    landing.add_game("G1", 1)
    landing.add_game("G2", 1, minutes="ab:cd")
    with caplog.at_level(logging.WARNING):
        insert_counts = loads.backfill(landing.feeds, warehouse, SEASON)
    assert insert_counts == {
        "box_scores": 2,
        "rejected_games": 1,
        "game_summary": 4,
        "shot_charts": 2,
    }
    assert values(warehouse.read("rejected_games"), "game_id", "example") == [
        ("G2", "ab:cd")
    ]
    assert "1 games were rejected" in caplog.text
    assert loads.backfill(landing.feeds, warehouse, SEASON) == ZERO_COUNTS


def test_out_of_order_daily_updates_match_backfill(spark, landing, warehouse, tmp_path):
    for day_number in (1, 2):
        landing.add_game(f"G{day_number}", day_number)
    daily_warehouse = Warehouse(spark, str(tmp_path / "by_day"))
    for day_number in (2, 1):
        insert_counts = loads.daily_update(
            landing.feeds, daily_warehouse, SEASON, date(2025, 11, day_number)
        )
        assert insert_counts["box_scores"] == 2
    loads.backfill(landing.feeds, warehouse, SEASON)
    assert collect_tables(daily_warehouse) == collect_tables(warehouse)


def test_daily_update_defaults_to_yesterday_and_is_noop_without_games(
    landing, warehouse
):
    landing.add_game("G1", 1)
    assert loads.daily_update(landing.feeds, warehouse, SEASON) == ZERO_COUNTS
    assert not Path(warehouse.root).exists()

    yesterday = {"game_date": date.today() - timedelta(days=1)}
    landing.add("scoreboard_feed", make_poll_row("G2", 1) | yesterday)
    landing.add("box_feed", make_box_feed_row("G2", 1, "AAA", 1) | yesterday)
    assert loads.daily_update(landing.feeds, warehouse, SEASON) == ZERO_COUNTS | {
        "box_scores": 1
    }


def test_partially_loaded_game_is_skipped_by_backfill_but_completed_by_corrections(
    landing, warehouse, box_scores
):
    warehouse.table("box_scores").append(
        box_scores([make_box_score_row("G1", 9, "AAA", 1, pts=1)] * 2)
    )
    landing.add_game("G1", 1)
    insert_counts = loads.backfill(landing.feeds, warehouse, SEASON)
    assert (insert_counts["box_scores"], insert_counts["shot_charts"]) == (0, 2)
    for _ in range(2):
        loads.apply_corrections(landing.feeds, warehouse, SEASON)
        assert values(warehouse.read("box_scores"), "player_id", "pts") == [
            (1, 20),
            (2, 10),
        ]


def test_rerun_completes_failed_backfill(landing, warehouse, monkeypatch):
    landing.add_game("G1", 1)
    original_commit = Table._commit

    def commit_only_box_scores(table, *args):
        if not table.path.endswith("box_scores"):
            raise OSError("stopped")
        original_commit(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "_commit", commit_only_box_scores)
        loads.backfill(landing.feeds, warehouse, SEASON)
    insert_counts = loads.backfill(landing.feeds, warehouse, SEASON)
    assert insert_counts == ZERO_COUNTS | {"game_summary": 2, "shot_charts": 2}
    assert [len(rows) for rows in collect_tables(warehouse).values()] == [2, 2, 2]


def test_load_fails_on_unreadable_table(landing, warehouse, tmp_path):
    landing.add_game("G1", 1)
    simulate_data_loss(warehouse.table("box_scores"), tmp_path / "gone")
    with pytest.raises(AnalysisException):
        loads.backfill(landing.feeds, warehouse, SEASON)
    assert warehouse.table("box_scores").version == 1


def test_build_season_includes_newly_loaded_games_and_is_idempotent(
    spark, landing, warehouse
):
    landing.add_game("G1", 1)
    landing.add(
        "profile_feed",
        make_feed_row(player_id=1, jersey="00"),
        make_feed_row(player_id=7),
    )
    build_season(landing.feeds, warehouse, SEASON)
    first_run_tables = collect_tables(warehouse, FACT_TABLES + DIMENSION_TABLES)
    assert values(spark.table("player_averages"), "player_id", "jersey") == [
        (1, "00"),
        (2, None),
    ]
    assert values(warehouse.read("players_without_profile")) == [(2,)]
    build_season(landing.feeds, warehouse, SEASON)
    assert collect_tables(warehouse, FACT_TABLES + DIMENSION_TABLES) == first_run_tables


def test_empty_snapshot_does_not_overwrite_table(landing, warehouse):
    landing.add(
        "rating_feed",
        make_feed_row(season="2025-26", season_type="Regular Season", team_id=1),
    )
    assert snapshots.refresh_team_ratings(landing.feeds, warehouse, SEASON) == 1
    other_season = replace(SEASON, label="1999-00")
    assert snapshots.refresh_team_ratings(landing.feeds, warehouse, other_season) == 0
    assert values(warehouse.read("team_advanced_season"), "team_id") == [(1,)]


def test_stored_averages_reflect_loads_and_corrections(landing, warehouse):
    def refresh_and_collect():
        refresh_averages(warehouse)
        return values(
            read_averages(warehouse), "player_id", "games_played", "games_added", "pts"
        )

    def load_game(game_id, *player_points):
        landing.add("scoreboard_feed", make_poll_row(game_id, 1))
        landing.add(
            "box_feed",
            *(
                make_box_feed_row(game_id, 1, None, player_id, points=pts)
                for player_id, pts in player_points
            ),
        )
        loads.backfill(landing.feeds, warehouse, SEASON, only=["box_feed"])

    load_game("G1", (1, 10), (None, 1))
    assert refresh_and_collect() == [(None, 1, 0, 1.0), (1, 1, 0, 10.0)]
    load_game("G2", (None, 2))
    load_game("G3", (None, None), (2, 5))
    assert refresh_and_collect() == [(None, 3, 2, 1.5), (1, 1, 0, 10.0), (2, 1, 1, 5.0)]
    assert refresh_averages(warehouse) == 0
    load_game("G1", (1, 30))
    loads.apply_corrections(landing.feeds, warehouse, SEASON)
    assert refresh_and_collect() == [(None, 3, 0, 1.5), (1, 1, 0, 30.0), (2, 1, 0, 5.0)]


def test_serving_table_is_refreshed_after_one_hour_ttl(
    spark, landing, warehouse, tmp_path
):
    cache = Warehouse(spark, str(tmp_path / "cache"))

    def collect_team_records(now):
        return values(
            serving.get_or_refresh_table(warehouse, cache, "team_records", now),
            "team",
            "built_second",
        )

    snapshots.refresh_team_info(landing.feeds, warehouse)
    assert collect_team_records(100) == []
    landing.add_game("G1", 1)
    loads.backfill(landing.feeds, warehouse, SEASON, only=["box_feed"])
    assert collect_team_records(3699) == []
    assert collect_team_records(3700) == [("AAA", 3700), ("BBB", 3700)]


def test_load_avoids_scanning_old_partitions_and_skips_games_stored_under_any_date(
    landing, warehouse, box_scores
):
    october_row = make_box_score_row("G2", 1, "AAA", 1) | {
        "game_date": date(2025, 10, 5)
    }
    warehouse.table("box_scores").append(box_scores([october_row]))
    for game_number in (1, 2, 3):
        landing.add_game(f"G{game_number}", min(game_number, 2))
    loads.daily_update(landing.feeds, warehouse, SEASON, date(2025, 11, 1))
    for file in Path(warehouse.root).glob(
        "box_scores/*/game_month=2025-10-01/*.parquet"
    ):
        # Corrupt the October partition so that any read of it fails.
        file.write_bytes(b"ruined")

    insert_counts = loads.daily_update(
        landing.feeds, warehouse, SEASON, date(2025, 11, 2)
    )
    november_df = warehouse.table("box_scores").read(SEASON)
    assert insert_counts["box_scores"] == 2 and set(values(november_df, "game_id")) == {
        ("G1",),
        ("G3",),
    }
    assert re.search(
        r"PartitionFilters: \[.*game_month", explain_plan(november_df, "formatted")
    )


@pytest.mark.parametrize("games", [3, 300])
def test_daily_update_scan_and_shuffle_scale_with_batch_size(
    spark, landing, warehouse, box_scores, games
):
    existing_rows = [
        make_box_score_row(f"G{i:05d}", 1, "AAA", 1) for i in range(30_000)
    ]
    warehouse.table("box_scores").append(box_scores(existing_rows))
    loads.stored_games(warehouse, "box_scores", warehouse.table("box_scores"))
    game_ids = [f"G{29_999 + i:05d}" for i in range(games)]
    landing.add("scoreboard_feed", *(make_poll_row(game_id, 2) for game_id in game_ids))
    landing.add(
        "box_feed", *(make_box_feed_row(game_id, 2, "AAA", 1) for game_id in game_ids)
    )
    with metered(spark) as metrics:
        insert_counts = loads.daily_update(landing.feeds, warehouse, SEASON, day(2))
    assert insert_counts["box_scores"] == games - 1
    assert metrics.rows_read < 1000 + 15 * games and metrics.rows_shuffled < 10 * games


def test_interrupted_repair_does_not_lose_or_duplicate_rows(
    warehouse, box_scores, monkeypatch
):
    rows = [
        *[make_box_score_row("G1", 1, "AAA", None)] * 3,
        make_box_score_row("G1", 2, "AAA", 1, pts=1),
        make_box_score_row("G1", 1, "AAA", 1, pts=2),
        make_box_score_row("G2", 3, "AAA", 1, fg_pct=math.nan),
        make_box_score_row("G2", 3, "AAA", 1),
        make_box_score_row("G3", 4, "AAA", 1),
    ]
    warehouse.table("box_scores").append(box_scores(rows))

    def fail_replace(*_args, **_kwargs):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "replace", fail_replace)
        repair.remove_duplicates(warehouse)
    warehouse.table("box_scores").append(box_scores(rows[:1]))
    assert repair.remove_duplicates(warehouse) == {"box_scores": 5, "shot_charts": 0}
    assert repair.remove_duplicates(warehouse) == {"box_scores": 0, "shot_charts": 0}
    warehouse.table("box_scores").append(box_scores(rows[:1]))
    repair.remove_duplicates(warehouse)
    assert values(
        repair.summarize_repair(warehouse, "box_scores").drop("table_name")
    ) == [
        ("G1", 2, 5, 1, date(2025, 11, 1)),
        ("G2", 1, 1, 0, date(2025, 11, 3)),
        ("G3", 1, 0, 0, date(2025, 11, 4)),
    ]


def test_live_catalog_reflects_appends_and_overwrites(
    spark, landing, warehouse, box_scores
):
    catalog = LiveCatalog(warehouse)

    def query_team_record():
        with no_jobs(spark):
            df = catalog.sql(
                """SELECT wins, (SELECT count(*) FROM BOX_SCORES) FROM team_records
                   WHERE team = :team AND NOT EXISTS (SELECT teamid FROM league_standings)""",
                {"team": "AAA"},
            )
        return values(df)

    assert query_team_record() == []
    for game_count in (1, 2):
        landing.add_game(f"G{game_count}", game_count)
        loads.backfill(landing.feeds, warehouse, SEASON, only=["box_feed"])
        assert query_team_record() == [(game_count, 2 * game_count)]
    warehouse.table("box_scores").replace(box_scores([]))
    assert query_team_record() == []
