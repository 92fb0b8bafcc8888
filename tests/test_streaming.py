"""Test each stream across restarts, late-arriving rows and replays of an already applied batch."""

from __future__ import annotations

import random
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from courtledger import schemas
from courtledger.plans import loads
from courtledger.session import settings
from courtledger.sources.feeds import stream_files
from courtledger.sources.tables import Table
from courtledger.streaming import (
    batches,
    game_status,
    player_form,
    release,
    shot_zones,
    team_records,
)
from tests.league import (
    LANDED_AT,
    SEASON,
    LandingFolder,
    day,
    make_box_feed_row,
    make_shot_feed_row,
    make_box_score_row,
    make_poll_row,
    make_summary_row,
)
from tests.support import metered, values


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Make a stream fail after it commits to a table but before it checkpoints the batch."""

    @contextmanager
    def inject_failure(table_name: str):
        original_commit = Table._commit

        def commit_then_fail(table, *args):
            original_commit(table, *args)
            if table.path.endswith(table_name):
                raise OSError("stopped")

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_commit", commit_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped"):
                yield

    return inject_failure


def stream_box_scores(spark, landing):
    return stream_files(spark, f"{landing.root}/box_scores.parquet", schemas.BOX_SCORES)


def test_rows_are_released_exactly_once_by_matching_final_poll(
    landing, warehouse, crash_after_writing, monkeypatch
):
    def run_stream():
        release.start(landing.feeds, warehouse).awaitTermination()
        wait_times = values(
            release.compute_waiting_times(warehouse),
            "arrival_no",
            "state",
            "wait_seconds",
        )
        return [row[1:] for row in wait_times]

    def landed_at_plus(seconds: float):
        return LANDED_AT + timedelta(seconds=seconds)

    monkeypatch.setattr(batches, "_BATCHES_PER_TIDYING", 2)
    early_row = make_box_feed_row("G1", 1, "AAA", 1)
    waiting = ("waiting", None)
    unmatched_rows = make_box_feed_row("G1", 2, "AAA", 1), make_box_feed_row(
        None, 1, "AAA", 1
    )
    landing.add("box_feed", early_row, early_row, *unmatched_rows)
    landing.add(
        "scoreboard_feed", make_poll_row("G1", 1, status=2), make_poll_row(None, 1)
    )
    assert run_stream() == [waiting] * 3

    landing.add(
        "scoreboard_feed", make_poll_row("G1", 1, landed_at=landed_at_plus(90.9))
    )
    with crash_after_writing("final_polls"):
        run_stream()
    assert run_stream() == [("released", 90), waiting, waiting]

    landing.add("box_feed", early_row)
    landing.add(
        "shot_feed", make_shot_feed_row("G1", 1, 1, 1, landed_at=landed_at_plus(500))
    )
    landing.add(
        "scoreboard_feed",
        make_poll_row("G1", 1, landed_at=landed_at_plus(30)),
        make_poll_row("G1", 1, status=1),
    )
    with crash_after_writing("released_shot_feed"):
        run_stream()
    assert run_stream() == [("released", 30), waiting, waiting, ("released", 0)]
    assert warehouse.read("early_box_feed").count() == 2


def test_rows_are_buffered_and_released_without_being_shuffled(
    spark, landing, warehouse
):
    # Use long random names so that they would dominate the shuffle size if full rows were shuffled.
    rng = random.Random(1)
    names = [rng.randbytes(1000).hex() for _ in range(600)]
    shots = [
        make_shot_feed_row(f"G{n % 3}", 1, 1, n, player_name=name)
        for n, name in enumerate(names)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), metered(
        spark
    ) as metrics:
        for game_id, batch in (("G0", shots[:400]), ("G1", shots[300:])):
            landing.add("shot_feed", *batch, batch[-1])
            landing.add("shot_feed", batch[-2])
            landing.add("scoreboard_feed", make_poll_row(game_id, 1))
            release.start(landing.feeds, warehouse).awaitTermination()
    for read, game_numbers in ((release.released, (0, 1)), (release.waiting, (2,))):
        actual = values(read(warehouse, "shot_feed"), "player_id", "player_name")
        assert actual == [
            (n, name) for n, name in enumerate(names) if n % 3 in game_numbers
        ]
    assert metrics.bytes_shuffled < len(shots) * 2000 / 5


def test_malformed_record_is_quarantined_and_valid_copy_is_released(
    spark, warehouse, tmp_path
):
    landing = LandingFolder(spark, tmp_path / "json", "json")
    valid_shot = make_shot_feed_row("G1", 1, 1, 1, loc_x=5)
    # Deliberately give loc_x the wrong type.
    malformed_shot = valid_shot | {"loc_x": "five"}
    landing.add("scoreboard_feed", make_poll_row("G1", 1))
    for shot in (malformed_shot, valid_shot):
        landing.add("shot_feed", shot, shot)
        release.start(landing.feeds, warehouse).awaitTermination()
    assert values(release.released(warehouse, "shot_feed"), "loc_x") == [(5,)]
    assert warehouse.read("unreadable_shot_feed").count() == 1


def test_player_form_batch_reads_only_new_rows(spark, landing, warehouse):
    for first_player_id in (0, 1000):
        landing.add(
            "box_scores",
            *(
                make_box_score_row("G1", 1, "AAA", first_player_id + n)
                for n in range(1000)
            ),
        )
        with metered(spark) as metrics:
            player_form.start(
                stream_box_scores(spark, landing), warehouse
            ).awaitTermination()
        assert metrics.rows_read == 1000


def test_game_status(spark, landing, warehouse, crash_after_writing):
    def run_stream():
        game_status.start(
            landing.feeds.stream("scoreboard_feed"), warehouse
        ).awaitTermination()
        return values(game_status.read_current(warehouse).drop("finished_at"))

    final_poll = make_poll_row(
        "G1", 2, landed_at=datetime(2025, 11, 4, 23, 30, tzinfo=timezone.utc)
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        landing.add(
            "scoreboard_feed",
            final_poll,
            make_poll_row("G2", 2, status=None),
            make_poll_row(None, 2),
        )
        assert run_stream() == [("G1", 3, 1, day(2), 2), ("G2", None, 1, None, None)]
        landing.add("scoreboard_feed", final_poll, make_poll_row("G1", 1, status=2))
        with crash_after_writing(game_status.TABLE):
            run_stream()
        assert run_stream() == [("G1", 3, 2, day(2), 2), ("G2", None, 1, None, None)]


def test_late_box_score_changes_game_result(
    spark, landing, warehouse, crash_after_writing
):
    def run_stream():
        team_records.start(
            stream_box_scores(spark, landing), warehouse
        ).awaitTermination()
        return values(
            team_records.current(warehouse), "team", "wins", "losses", "avg_pts"
        )

    initial_rows = make_box_score_row("G1", 1, "AAA", 1, pts=10), make_box_score_row(
        "G1", 1, "BBB", 2, pts=8
    )
    landing.add(
        "box_scores", *initial_rows, make_box_score_row("G2", 2, "AAA", 1, pts=5)
    )
    assert run_stream() == [("AAA", 1, 0, 10.0), ("BBB", 0, 1, 8.0)]
    landing.add(
        "box_scores",
        make_box_score_row("G1", 1, "BBB", 3, pts=4),
        make_box_score_row("G2", 2, "CCC", 4),
    )
    with crash_after_writing(team_records.TABLE):
        run_stream()
    assert run_stream() == [
        ("AAA", 0, 2, 7.5),
        ("BBB", 1, 0, 12.0),
        ("CCC", 0, 1, None),
    ]
    landing.add("box_scores", make_box_score_row("G1", 1, "AAA", 5, pts=3))
    assert run_stream() == [
        ("AAA", 1, 1, 9.0),
        ("BBB", 0, 1, 12.0),
        ("CCC", 0, 1, None),
    ]
    assert list(Path(warehouse.root).glob("_streams/*/state/0/*/*.changelog"))


def test_player_form_orders_late_games_by_game_date(
    spark, landing, warehouse, crash_after_writing
):
    def run_stream():
        player_form.start(
            stream_box_scores(spark, landing), warehouse
        ).awaitTermination()
        form_df = player_form.current(warehouse)
        return values(
            form_df, "player_name", "line_count", "rolling_5_pts", "rolling_15_pts"
        )

    game_rows = [
        make_box_score_row(f"G{number}", number, "AAA", 1, pts=10)
        for number in range(2, 20)
    ]
    null_name_row = make_box_score_row("G2", 2, "BBB", 3, player_name=None)
    landing.add(
        "box_scores", *game_rows, make_box_score_row("G2", 2, "BBB", 2), null_name_row
    )
    assert run_stream() == [("P1", 18, 10.0, 10.0), ("P2", 1, None, None)]
    landing.add(
        "box_scores",
        make_box_score_row("G1", 1, "AAA", 1, pts=99),
        make_box_score_row("H8", 8, "BBB", 1, pts=40),
    )
    with crash_after_writing(player_form.TABLE):
        run_stream()
    assert run_stream() == [("P1", 20, 10.0, 12.0), ("P2", 1, None, None)]


def test_shot_zones_deduplicates_shots_keeping_first_arrival(
    landing, warehouse, crash_after_writing
):
    def run_stream():
        shots_df = landing.feeds.stream("shot_feed")
        teams_df = landing.feeds.read("league_teams")
        shot_zones.start(shots_df, teams_df, warehouse, SEASON).awaitTermination()
        return values(shot_zones.current(warehouse))

    missed_shot = make_shot_feed_row("G1", 1, 1, None, shot_made_flag=0)
    corrected_shot = make_shot_feed_row("G1", 1, 1, None)
    landing.add(
        "shot_feed", corrected_shot, missed_shot, make_shot_feed_row("G1", 1, 99, 9)
    )
    assert run_stream() == [("AAA", None, 1, 0, 0.0)]
    landing.add(
        "shot_feed",
        missed_shot,
        make_shot_feed_row("G1", 1, 2, None),
        make_shot_feed_row("G1", 1, 1, 5),
    )
    with crash_after_writing(shot_zones.TABLE):
        run_stream()
    landing.add(
        "shot_feed",
        make_shot_feed_row("G1", 1, 1, 5),
        make_shot_feed_row(None, 1, 1, 6),
    )
    assert run_stream() == [("AAA", None, 3, 2, 0.667)]
