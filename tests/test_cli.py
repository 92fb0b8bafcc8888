from __future__ import annotations

import pytest

from courtledger import Warehouse
from courtledger.cli import main
from courtledger.plans.serving import SERVING_TABLES
from tests.league import make_feed_row, make_box_score_row, make_poll_row
from tests.support import sample_dir, values


def test_season_pipeline_end_to_end(spark, landing, warehouse, tmp_path, capsys):
    landing.add_game("G1", 1)
    landing.add(
        "box_scores",
        make_box_score_row("G0", 1, "AAA", 1, pts=30),
        make_box_score_row("G0", 1, "BBB", 2, pts=2),
    )
    landing.add("standings_feed", make_feed_row(season="2025-26", teamid=1))
    warehouse_args = ["--warehouse", warehouse.root]
    feed_args = ["--feeds", str(landing.root)]

    main(["adopt", "box_scores", f"{landing.root}/box_scores.parquet", *warehouse_args])
    main(["build-season", *feed_args, *warehouse_args])
    main(["refresh-standings", *feed_args, *warehouse_args])
    main(["publish", *warehouse_args, "--serving", f"{tmp_path}/serving"])
    main(
        [
            "sql",
            "SELECT team_name, wins FROM team_records WHERE team = 'AAA'",
            *warehouse_args,
        ]
    )

    assert "|Aces     |2   |" in capsys.readouterr().out
    main(["repair", *warehouse_args])
    main(["compact", "box_scores", *warehouse_args])
    main(
        [
            "player",
            "P1",
            "2",
            "nobody",
            *warehouse_args,
            "--output",
            f"{tmp_path}/pages",
        ]
    )
    section_counts_df = (
        spark.read.parquet(f"{tmp_path}/pages").groupBy("section").count()
    )
    # The stored and feed rows spell each name differently, so player ID 2 has two pages.
    assert values(section_counts_df) == [
        ("game_log", 6),
        ("opponents", 6),
        ("profile", 3),
        ("trend", 3),
    ]
    main(["refresh-players", *warehouse_args])
    main(
        [
            "player",
            "P1",
            "2",
            "nobody",
            *warehouse_args,
            "--output",
            f"{tmp_path}/served",
        ]
    )
    served_counts_df = (
        spark.read.parquet(f"{tmp_path}/served").groupBy("section").count()
    )
    assert values(served_counts_df) == values(section_counts_df)
    main(["shots", "1", *warehouse_args])
    assert "|1        |2025-11-01|" in capsys.readouterr().out
    serving = Warehouse(spark, f"{tmp_path}/serving")
    assert all(serving.table(name).exists for name in SERVING_TABLES)
    assert values(serving.read("team_records"), "team", "avg_pts") == [
        ("AAA", 25.0),
        ("BBB", 6.0),
    ]


def test_loads_raw_files_and_lists_held_back_games(
    landing, warehouse, tmp_path, capsys
):
    landing.add("scoreboard_feed", make_poll_row("G1", 1), make_poll_row("G2", 1))
    box_template = (
        '{"gameId": "%s", "game_date": "2025-11-01", "personId": 1, "minutes": "9:00"}'
    )
    # The last box-score line is intentionally truncated.
    file_contents = {
        "box": f"{box_template % 'G1'}\n{box_template % 'G2'}"[:-1],
        "people": '{"player_id": 1}',
    }
    for folder, text in file_contents.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "1.json").write_text(text)
    warehouse_args = ["--warehouse", warehouse.root]
    feed_args = ["--feeds", str(landing.root)]
    main(
        [
            "load-responses",
            *feed_args,
            *warehouse_args,
            "--box-files",
            f"{tmp_path}/box",
        ]
    )
    main(["load-profiles", f"{tmp_path}/people", *warehouse_args])
    main(["held-back", *warehouse_args])
    assert "|G2     |malformed|true|" in capsys.readouterr().out
    assert values(warehouse.read("player_info"), "player_id") == [(1,)]


def test_named_query_writes_to_new_output_directory(spark, tmp_path):
    main(
        [
            "query",
            "backfill_calendar",
            sample_dir("sf0.001"),
            "--output",
            f"{tmp_path}/days",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/days").count() == 174


def test_publish_fails_without_writing_when_warehouse_is_missing(spark, tmp_path):
    with pytest.raises(SystemExit, match="No games have been loaded"):
        main(
            [
                "publish",
                "--warehouse",
                f"{tmp_path}/typo",
                "--serving",
                f"{tmp_path}/serving",
            ]
        )
    assert not (tmp_path / "serving").exists()


def test_streams_single_file_feed(warehouse):
    main(
        [
            "stream-status",
            "--feeds",
            sample_dir("sf0.001"),
            "--warehouse",
            warehouse.root,
        ]
    )
    assert warehouse.read("game_status").count() > 0


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "nonsense", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err
