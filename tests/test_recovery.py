"""Test that game and player profile loads recover from deliberately malformed raw responses."""

from __future__ import annotations

import json
import os
from datetime import datetime
from itertools import count
from pathlib import Path

import pytest

from courtledger.plans import profiles, recovery
from courtledger.sources.tables import Table
from tests.league import ERROR_PAGE, SEASON, make_box_score_row, make_poll_row
from tests.support import metered, values


def make_box_json(
    game_id: str, player_id: int, points: int = 10, minutes: str = "24:00", on: int = 1
) -> str:
    fields = {"game_date": f"2025-11-{on:02d}", "gameId": game_id, "teamTricode": "AAA"}
    return json.dumps(
        fields | {"personId": player_id, "minutes": minutes, "points": points}
    )


def list_commit_files(warehouse) -> set[Path]:
    return set(Path(warehouse.root).glob("*/commits/*.json"))


@pytest.fixture
def land(tmp_path):
    """Return a function that writes files to ``raw``, advancing the mtime one second per write."""
    mtimes = count(1)
    (tmp_path / "raw").mkdir()

    def write_file(name: str, *lines: str) -> None:
        (tmp_path / "raw" / name).write_text("\n".join(lines))
        os.utime(tmp_path / "raw" / name, (next(mtimes),) * 2)

    return write_file


@pytest.fixture
def load(landing, warehouse, tmp_path):
    landing.add("scoreboard_feed", *(make_poll_row(f"G{i}", 1) for i in range(1, 8)))
    raw_dir = str(tmp_path / "raw")
    return lambda: recovery.load_response_folder(
        raw_dir, landing.feeds, warehouse, SEASON
    )


def test_loads_only_first_valid_response_per_game(land, load, warehouse, box_scores):
    warehouse.table("box_scores").append(
        box_scores([make_box_score_row("G6", 9, "AAA", 1, pts=6)])
    )
    land(
        "cut off",
        make_box_json("G1", 1),
        make_box_json("G1", 2)[:-9],
        make_box_json("G2", 1, 2),
    )
    land("error [503]", make_box_json("G3", 1), ERROR_PAGE, make_box_json("G6", 1))
    land("minutes", make_box_json("G4", 1), make_box_json("G4", 2, minutes="17:"))
    land(
        "nobody played",
        make_box_json("G5", 1, minutes="DNP"),
        make_box_json("G5", 2, on=2),
    )
    assert load() == 1
    failed_df = recovery.failed_responses(warehouse)
    failed_df = failed_df.selectExpr(
        "substring_index(file_name, '/', -1)", "game_id", "reason", "held"
    )
    assert values(failed_df) == [
        ("cut%20off", "G1", "malformed", True),
        ("error%20%5B503%5D", None, "malformed", None),
        ("error%20%5B503%5D", "G3", "malformed", True),
        ("error%20%5B503%5D", "G6", "malformed", False),
        ("minutes", "G4", "malformed_minutes", True),
    ]

    land(
        "refetch",
        make_box_json("G1", 3, 1),
        make_box_json("G1", 3, 99),
        make_box_json("G5", 1, 5),
    )
    land(
        "again",
        make_box_json("G1", 4),
        make_box_json("G2", 4),
        make_box_json("G4", 1, 4),
    )
    assert load() == 3
    stored_rows = values(warehouse.read("box_scores"), "game_id", "pts")
    assert stored_rows == [("G1", 1), ("G2", 2), ("G4", 4), ("G5", 5), ("G6", 6)]
    assert values(recovery.get_game_load_status(warehouse)) == [
        ("G1", "recovered", 3, 1, datetime.fromtimestamp(5)),
        ("G2", "loaded", 2, 0, datetime.fromtimestamp(1)),
        ("G3", "held", 1, 1, None),
        ("G4", "recovered", 2, 1, datetime.fromtimestamp(6)),
        ("G5", "loaded", 2, 0, datetime.fromtimestamp(5)),
        ("G6", "stored", 1, 1, None),
    ]

    land("error [503]", make_box_json("G3", 1))
    assert load() == 1 and recovery.failed_responses(warehouse).filter("held").isEmpty()


def test_file_is_reread_only_after_its_game_completes(land, load, landing, warehouse):
    land("large", *(make_box_json("G1", player_id) for player_id in range(2000)))
    land("early", make_box_json("LATE", 1))
    assert [load(), load()] == [2000, 0]
    commits_before = list_commit_files(warehouse)
    assert load() == 0 and list_commit_files(warehouse) == commits_before

    landing.add("scoreboard_feed", make_poll_row("LATE", 1))
    with metered(warehouse.spark) as metrics:
        assert load() == 1
    assert metrics.rows_read < 200
    assert values(recovery.get_game_load_status(warehouse), "responses") == [(1,), (1,)]


@pytest.mark.parametrize("stops_at", ["box_responses", "box_scores"])
def test_retry_completes_interrupted_load(land, load, warehouse, monkeypatch, stops_at):
    original_commit = Table._commit

    def commit_or_fail(table, *args):
        if table.path.endswith(stops_at):
            raise OSError("stopped")
        original_commit(table, *args)

    land("first", make_box_json("G1", 1)[:-1])
    land("second", make_box_json("G1", 1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "_commit", commit_or_fail)
        load()
    assert load() == 1 and recovery.failed_responses(warehouse).count() == 1
    status_df = recovery.get_game_load_status(warehouse).drop("loaded_from")
    assert values(status_df) == [("G1", "recovered", 2, 1)]


def test_invalid_profile_is_reported_without_blocking_valid_profiles(
    land, warehouse, box_scores, tmp_path
):
    def make_profile_json(player_id: int, name: object) -> str:
        return json.dumps(
            {"player_id": player_id, "display_first_last": name, "jersey": "00"}
        )

    def load_profiles() -> int:
        raw_lines = profiles.read_profile_folder(warehouse.spark, f"{tmp_path}/raw")
        return profiles.load_profiles(raw_lines, warehouse)

    warehouse.table("box_scores").append(
        box_scores([make_box_score_row("G", 1, "A", n) for n in range(1, 7)])
    )
    land("player-1.json", make_profile_json(1, " Jo  É "))
    land("2-first.json", make_profile_json(2, "cut")[:-1])
    land("2-second.json", make_profile_json(2, ""), make_profile_json(2, "later"))
    land("3.json", ERROR_PAGE)
    land("4.json", make_profile_json(4, 4))
    land("5.json", make_profile_json(6, "somebody else"))
    for _ in range(2):
        assert load_profiles() == 2
        status_df = profiles.get_profile_load_status(warehouse)
        assert values(
            status_df, "player_id", "status", "rejected_lines", "player_name"
        ) == [
            (1, "loaded", 0, " Jo  É "),
            (2, "loaded", 1, ""),
            *((player_id, "failed", 1, None) for player_id in (3, 4, 5)),
            (6, "not_fetched", 0, None),
        ]
    reasons = values(warehouse.read("rejected_profiles"), "player_id", "reason")
    assert reasons == [
        (2, "malformed"),
        (3, "malformed"),
        (4, "bad_value"),
        (5, "missing_key"),
    ]
    assert values(warehouse.read("players_without_profile")) == [(3,), (4,), (5,), (6,)]

    land("player-1.json", ERROR_PAGE)
    land("2-second.json", ERROR_PAGE)
    assert load_profiles() == 0 and warehouse.read("player_info").count() == 2
