"""Test that each stream matches its batch query on a full sample season split across files."""

from __future__ import annotations

import os
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from courtledger import DEFAULT_SEASON, Feeds, schemas
from courtledger.plans.loads import GAME_FEEDS
from courtledger.queries import sql
from courtledger.sources.feeds import stream_files
from courtledger.streaming import (
    game_status,
    player_form,
    release,
    shot_zones,
    team_records,
)
from tests.support import assert_same_rows, run_sql, sample_dir

FILE_COUNT = 3


def run_reference_sql(statement: str):
    return run_sql(sql.expand_subqueries(statement), sample_dir("sf0.01"))


@pytest.fixture
def land(spark, tmp_path):
    """Split sample tables into files by the hash of a column, or by arrival order if it is None."""

    def write_feeds(**hash_columns: str | None) -> Feeds:
        for name, column in hash_columns.items():
            table = pq.read_table(f"{sample_dir('sf0.01')}/{name}.parquet")
            if column:
                buckets = [
                    crc32(f"{name}{key}".encode()) % FILE_COUNT
                    for key in table[column].to_pylist()
                ]
            else:
                table = table.sort_by("arrival_no")
                buckets = [
                    row_index * FILE_COUNT // len(table)
                    for row_index in range(len(table))
                ]
            (tmp_path / f"{name}.parquet").mkdir()
            for file_index in range(FILE_COUNT):
                path = tmp_path / f"{name}.parquet" / f"{file_index}.parquet"
                pq.write_table(
                    table.filter([bucket == file_index for bucket in buckets]), path
                )
                os.utime(path, (file_index + 1,) * 2)
        return Feeds(spark, str(tmp_path))

    return write_feeds


def test_released_and_waiting_rows_preserve_all_columns(land, warehouse):
    feeds = land(**dict.fromkeys([*GAME_FEEDS, "scoreboard_feed"], "arrival_no"))
    release.start(feeds, warehouse, files_per_batch=1).awaitTermination()
    for feed, game_id_column in GAME_FEEDS.items():
        final_polls_sql = f"(SELECT gameid AS {game_id_column}, game_date FROM scoreboard_feed WHERE gamestatus = 3)"
        for read, join_type in ((release.released, "SEMI"), (release.waiting, "ANTI")):
            expected = run_reference_sql(
                f"SELECT DISTINCT arrival_no FROM {feed} NATURAL {join_type} JOIN {final_polls_sql}"
            )
            assert_same_rows(read(warehouse, feed).select("arrival_no"), expected)
            assert read(warehouse, feed).exceptAll(feeds.read(feed)).isEmpty()


def test_game_status(land, warehouse):
    polls_df = land(scoreboard_feed="arrival_no").stream("scoreboard_feed", 1)
    game_status.start(polls_df, warehouse).awaitTermination()
    expected_sql = """SELECT gameid AS game_id, max(gamestatus) AS status,
        count(DISTINCT arrival_no) AS polls,
        min(game_date) FILTER (gamestatus = 3) AS finished_date,
        min(landed_at) FILTER (gamestatus = 3) AS finished_at,
        finished_at::DATE - finished_date AS days_to_land
        FROM scoreboard_feed WHERE gameid IS NOT NULL GROUP BY gameid"""
    assert_same_rows(
        game_status.read_current(warehouse), run_reference_sql(expected_sql)
    )


def test_team_records_and_player_form(spark, land, warehouse):
    source_dir = f"{land(box_scores='pts').root}/box_scores.parquet"
    box_scores_df = stream_files(
        spark, source_dir, schemas.BOX_SCORES, files_per_batch=1
    )
    for job in (team_records, player_form):
        job.start(box_scores_df, warehouse).awaitTermination()

    records_df = team_records.current(warehouse)
    assert_same_rows(
        records_df,
        run_reference_sql("FROM {{team_records}}").select(records_df.columns),
    )
    expected_form_sql = """WITH box_scores AS (
            FROM main.box_scores WHERE player_name IS NOT NULL QUALIFY row_number() OVER (
                PARTITION BY player_name
                ORDER BY (game_date, game_id, player_id, team, pts, reb, ast) DESC
            ) <= 5
        ) SELECT player_name, round(avg(pts)::DECIMAL(38, 10), 1)::DOUBLE AS rolling_5_pts
        FROM box_scores GROUP BY player_name"""
    form_df = player_form.current(warehouse).select("player_name", "rolling_5_pts")
    assert_same_rows(form_df, run_reference_sql(expected_form_sql))


def test_shot_zones(land, warehouse):
    feeds = land(shot_feed=None, league_teams="team")
    shots_df = feeds.stream("shot_feed", 1)
    teams_df = feeds.read("league_teams")
    shot_zones.start(shots_df, teams_df, warehouse, DEFAULT_SEASON).awaitTermination()
    expected_sql = """SELECT team, shot_zone_basic, count(*) AS attempts,
        sum(shot_made_flag)::BIGINT AS makes
        FROM (
            FROM shot_feed JOIN league_teams USING (team_id)
            WHERE season = '2025-26' AND season_type = 'Regular Season'
            QUALIFY row_number() OVER (PARTITION BY game_id, player_id, loc_x, loc_y, period,
                minutes_remaining, seconds_remaining ORDER BY arrival_no) = 1
        ) GROUP BY ALL"""
    assert_same_rows(
        shot_zones.current(warehouse).drop("fg_pct"), run_reference_sql(expected_sql)
    )
