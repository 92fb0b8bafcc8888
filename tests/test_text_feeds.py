"""Test loading JSON feeds, including deliberately malformed records."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from courtledger import Feeds, schemas
from courtledger.operators.skew import ROWS_PER_TASK_CONF
from courtledger.plans import loads, staging
from courtledger.plans.season_build import build_season
from courtledger.session import settings
from courtledger.sources.tables import Table
from courtledger.sources.warehouse import FACT_TABLES
from tests.league import (
    ERROR_PAGE,
    SEASON,
    LandingFolder,
    make_feed_row,
    as_json,
    day,
    make_box_feed_row,
    make_poll_row,
)
from tests.support import assert_same_rows, frame, metered, explain_plan, values


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "landing", "json")


def test_daily_update_parses_only_new_files_and_prunes_partitions(landing, warehouse):
    landing.add_game("G1", 1)
    landing.add(
        "box_feed",
        *(make_box_feed_row("G1", 1, "AAA", player_id) for player_id in range(5000)),
    )
    for _ in range(2):
        loads.daily_update(landing.feeds, warehouse, SEASON, day(1))
    landing.add_game("G2", 2)
    with metered(warehouse.spark) as metrics:
        rows_added = loads.daily_update(landing.feeds, warehouse, SEASON, day(2))
    assert [rows_added[name] for name in FACT_TABLES] == [
        2,
        2,
        2,
    ] and metrics.rows_read < 500

    plan = explain_plan(
        staging.read_parsed_rows(warehouse, "box_feed", SEASON.on(day(2))), "formatted"
    )
    assert re.search(r"PartitionFilters: .*game_day.* >= 2025-11-02", plan)


def test_parsing_recovers_from_failure_and_tracks_file_changes(
    landing, warehouse, monkeypatch
):
    def parse_and_read() -> tuple[int, list]:
        file_count = staging.parse_new_files(
            landing.feeds, warehouse, "scoreboard_feed"
        )
        return file_count, values(
            staging.read_parsed_rows(warehouse, "scoreboard_feed"), "gameid"
        )

    first_file, second_file = (
        landing.add("scoreboard_feed", make_poll_row(game_id, 1))
        for game_id in ("G1", "G2")
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Table, "replace", None)
        parse_and_read()
    assert [parse_and_read(), parse_and_read()] == [
        (2, [("G1",), ("G2",)]),
        (0, [("G1",), ("G2",)]),
    ]
    first_file.write_text(as_json(make_poll_row("G3", 1)))
    assert parse_and_read() == (1, [("G2",), ("G3",)])
    second_file.unlink()
    assert parse_and_read() == (0, [("G3",)])


def test_skewed_feed_is_partitioned_by_day_with_bounded_shuffle_and_task_size(
    spark, warehouse, tmp_path
):
    # Every file contains a mix of days, and the data is skewed: half the rows belong to day 1.
    rows = [
        make_box_feed_row(f"G{n % 20}", 1 + n % 2 * (n % 20), "AAA", n)
        for n in range(40_000)
    ]
    source_df = frame(spark, schemas.BOX_FEED, rows)
    source_df.coalesce(2).write.json(f"{tmp_path}/box_feed.json")
    with settings(spark, {ROWS_PER_TASK_CONF: 4000}), metered(spark) as metrics:
        staging.parse_new_files(Feeds(spark, str(tmp_path)), warehouse, "box_feed")
    assert_same_rows(staging.read_parsed_rows(warehouse, "box_feed"), source_df)
    assert metrics.rows_shuffled < 200 and metrics.bytes_shuffled < 10 * len(rows)

    files = [*Path(warehouse.root).glob("parsed_*/*/*/*.parquet")]
    rows_by_task = Counter()
    for file in files:
        rows_by_task[file.name] += pq.read_metadata(file).num_rows
    assert len(files) == 5 + 10 and max(rows_by_task.values()) <= 5000


def test_row_packing_preserves_edge_cases_and_duplicates_and_drops_malformed_records(
    landing, warehouse
):
    edge_case_row = make_box_feed_row(
        "G1", 1, "AAA", 1, familyname="Žëñ", fieldgoalspercentage=float("nan")
    )
    teams = [{"teamtricode": "AAA"}, None, {}]
    valid_rows_by_feed = {
        "box_feed": [
            edge_case_row,
            edge_case_row,
            make_box_feed_row("G2", 2, "AAA", 2) | {"game_date": None},
        ],
        "summary_feed": [
            make_feed_row(other_stats=teams, line_score=[]),
            make_feed_row(game_date=day(1)),
        ],
        "profile_feed": [make_feed_row(player_id=1), make_feed_row(player_id=2)],
        "shot_feed": [],
    }
    for name, rows in valid_rows_by_feed.items():
        landing.add(
            name, *rows, *([] if name == "box_feed" else [ERROR_PAGE, ERROR_PAGE])
        )
    landing.add("box_feed", make_box_feed_row("G3", 1, "AAA", 3), ERROR_PAGE)
    with settings(warehouse.spark, {ROWS_PER_TASK_CONF: 1}):
        feeds = staging.stage_feeds(landing.feeds, warehouse, valid_rows_by_feed)
    for name, rows in valid_rows_by_feed.items():
        schema = landing.feeds.read(name).schema
        actual, expected = (
            sorted(df.toJSON().collect())
            for df in (feeds.read(name), frame(warehouse.spark, schema, rows))
        )
        assert actual == expected


def test_feed_can_be_single_file_or_partitioned_by_date(spark, warehouse, tmp_path):
    (tmp_path / "scoreboard_feed.json").write_text(as_json(make_poll_row("G1", 1)))
    box_feed_df = frame(spark, schemas.BOX_FEED, [make_box_feed_row("G1", 1, "AAA", 1)])
    box_feed_df.write.partitionBy("game_date").json(f"{tmp_path}/box_feed.json")
    rows_added = loads.backfill(
        Feeds(spark, str(tmp_path)), warehouse, SEASON, only=["box_feed"]
    )
    assert rows_added["box_scores"] == 1


def test_malformed_profile_does_not_fail_season_build(landing, warehouse):
    landing.add_game("G1", 1)
    landing.add(
        "profile_feed",
        as_json(make_feed_row(player_id=1))[:-1],
        make_feed_row(player_id=2),
    )
    assert (
        build_season(landing.feeds, warehouse, SEASON).rows_written["player_info"] == 1
    )
    assert values(warehouse.read("players_without_profile")) == [(1,)]
    assert warehouse.read("unreadable_profile_feed").count() == 1
