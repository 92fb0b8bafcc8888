from __future__ import annotations

import json

import pytest

from courtledger import Feeds, schemas
from courtledger.operators import cleaning, dimensions
from courtledger.plans import loads
from tests.league import SEASON, day, make_box_feed_row
from tests.support import assert_same_rows, frame, values


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_all_formats_preserve_leading_zeros_quotes_and_large_ids(
    spark, tmp_path, file_format
):
    rows = [
        make_box_feed_row(
            "0000000007", 1, None, 2**40, firstname='Jo "Ace", Jr.', points=None
        )
    ]
    df = frame(spark, schemas.BOX_FEED, rows)
    df.write.save(
        f"{tmp_path}/box_feed.{file_format}", file_format, header=True, escape='"'
    )
    assert_same_rows(Feeds(spark, str(tmp_path)).read("box_feed"), df)


def test_missing_feed_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="box_feed"):
        Feeds(spark, str(tmp_path)).read("box_feed")


@pytest.mark.parametrize(
    ("header", "cells", "expected"),
    [
        ("Unwanted,WinPCT,TeamID", "x,1,7", {"teamid": 7, "winpct": 1.0}),
        ("Points", "101.5", {"points": 101.5}),
    ],
)
def test_standings_select_known_columns_present_in_feed(
    spark, tmp_path, header, cells, expected
):
    (tmp_path / "standings_feed.csv").write_text(
        f"arrival_no,landed_at,season,{header}\n"
        + f"1,2025-12-01 00:00:00,2025-26,{cells}\n" * 2
    )
    standings_df = dimensions.get_latest_standings(
        Feeds(spark, str(tmp_path)).read_standings(), SEASON
    )
    assert [row.asDict() for row in standings_df.collect()] == [
        {**expected, "season": "2025-26"}
    ]


def test_summary_attendance_and_timeouts_are_optional(spark, tmp_path):
    response = {
        "arrival_no": 1,
        "game_id": "G1",
        "game_date": "2025-11-01",
        "other_stats": [{"teamtricode": "AAA"}],
        "game_header": [{"lead_changes": 4}],
        "line_score": [{"team_abbreviation": "AAA"}],
    }
    (tmp_path / "summary_feed.json").write_text(json.dumps(response))
    games_df = frame(
        spark,
        "game_id string, game_date date",
        [{"game_id": "G1", "game_date": day(1)}],
    )
    summaries_df = cleaning.build_summaries_with_context(
        Feeds(spark, str(tmp_path)).read("summary_feed"), games_df
    )
    assert values(summaries_df, "lead_changes", "attendance", "timeouts_remaining") == [
        (4, None, None)
    ]
