from __future__ import annotations

import math
from datetime import timedelta

import pytest

from courtledger import Season, schemas
from courtledger.operators import cleaning, dimensions, games
from tests.league import (
    LANDED_AT,
    SEASON,
    make_feed_row,
    day,
    make_box_feed_row,
    make_shot_feed_row,
    make_box_score_row,
    make_poll_row,
    make_summary_row,
)
from tests.support import frame, values


@pytest.fixture(scope="module")
def finished(spark):
    polls = frame(
        spark, schemas.SCOREBOARD_FEED, [make_poll_row("G1", 1), make_poll_row("G2", 2)]
    )
    return games.completed_games(polls, SEASON)


def test_completed_games_use_earliest_final_date_and_ignore_later_polls(spark):
    polls = [
        make_poll_row("G1", 3, gameet="later date"),
        make_poll_row("G1", 2, gameet="first"),
        make_poll_row("G1", 2, gameet="second"),
        make_poll_row("G1", 2, status=2),
        make_poll_row("G2", 2, status=None),
        make_poll_row(None, 2),
        {**make_poll_row("G3", 1), "game_date": SEASON.first_day - timedelta(days=1)},
    ]
    scoreboard = frame(spark, schemas.SCOREBOARD_FEED, polls)
    assert values(games.completed_games(scoreboard, SEASON)) == [
        ("G1", day(2), "first")
    ]
    assert values(games.build_calendar(scoreboard, Season("", day(1), day(3)))) == [
        (day(1), 0, 0, "skip"),
        (day(2), 2, 1, "load"),
        (day(3), 1, 1, "load"),
    ]
    assert values(games.build_calendar(scoreboard, Season("", day(3), day(1)))) == []


def test_box_scores_keep_first_played_row_and_reject_games_with_malformed_rows(
    spark, finished
):
    rows = [
        make_box_feed_row("G1", 1, "AAA", 1, minutes="0:02", points=1),
        make_box_feed_row(
            "G1", 1, "AAA", 1, minutes="0:03", points=2, fieldgoalspercentage=math.nan
        ),
        make_box_feed_row("G1", 1, "AAA", 1, points=3),
        make_box_feed_row("G1", 1, "AAA", None, points=4, firstname=None),
        make_box_feed_row("G1", 1, "AAA", None, points=5),
        make_box_feed_row("G1", 9, "AAA", 2, minutes="under:another date"),
        make_box_feed_row("G2", 2, "AAA", 1),
        make_box_feed_row("G2", 2, "AAA", 2, minutes="17:"),
    ]
    feed_df = frame(spark, schemas.BOX_FEED, rows)
    validated_df = cleaning.validate_games(finished, feed_df)
    cleaned_df = cleaning.clean_box_scores(feed_df, validated_df)
    assert values(cleaned_df, "game_id", "player_name", "min", "pts", "fg_pct") == [
        ("G1", None, 24.0, 4, None),
        ("G1", "P 1", 0.1, 2, None),
    ]
    assert values(cleaning.get_latest_box_scores(feed_df, validated_df), "pts") == [
        (3,)
    ]
    assert values(cleaning.rejected_games(validated_df)) == [
        ("G2", day(2), "malformed_minutes", "17:")
    ]


def test_shots_are_deduplicated_and_require_league_team_with_box_scores(
    spark, box_scores, team_info
):
    attempts = [
        make_shot_feed_row("G1", 1, 1, None, shot_made_flag=0),
        make_shot_feed_row("G1", 1, 1, None, shot_made_flag=1),
        make_shot_feed_row("G1", 1, 1, 5, season_type="Playoffs"),
        make_shot_feed_row("G1", 1, 2, 6),
        make_shot_feed_row("G1", 1, 99, 7),
    ]
    shots_df = cleaning.filter_league_shots(
        frame(spark, schemas.SHOT_FEED, attempts), team_info, SEASON
    )
    box_scores_df = box_scores(
        [make_box_score_row("G1", 1, "AAA", 1), make_box_score_row("G1", 1, "bbb", 2)]
    )
    assert values(
        cleaning.clean_shots(shots_df, box_scores_df), "team", "shot_made"
    ) == [("AAA", 0)]
    assert (
        cleaning.clean_shots(
            shots_df, box_scores_df, [*cleaning.SHOT_KEY, "shot_made_flag"]
        ).count()
        == 2
    )


def test_summaries_use_first_entry_first_header_and_last_timeouts(spark, finished):
    responses = [
        make_summary_row(
            "G1",
            1,
            other_stats=[
                None,
                *({"teamtricode": "AAA", "pointsinthepaint": n} for n in (None, 2)),
            ],
            game_header=[{"attendance": 100}, {"attendance": 200}],
            line_score=[
                {"team_abbreviation": "AAA", "team_timeouts_remaining": 1},
                {"team_abbreviation": "AAA", "team_timeouts_remaining": 3},
            ],
        ),
        make_summary_row("G1", 1),
        make_summary_row("G2", 2, game_header=[]),
    ]
    feed_df = frame(spark, schemas.SUMMARY_FEED, responses)
    cleaned_df = cleaning.clean_game_summaries(feed_df, finished).filter(
        "game_id = 'G1'"
    )
    assert values(cleaned_df, "team", "pts_paint") == [("AAA", None), ("BBB", 40)]
    context_df = cleaning.build_summaries_with_context(feed_df, finished)
    assert values(context_df, "pts_paint", "attendance", "timeouts_remaining") == [
        (None, 100, 3),
        (2, 100, 3),
    ]
    assert values(cleaning.find_games_without_header(feed_df, finished)) == [
        ("G2", day(2))
    ]


def test_ratings_use_only_latest_season_snapshot(spark):
    def make_rating_row(team_id, day_offset, pace, season_type="Regular Season"):
        fields = {"season": SEASON.label, "season_type": season_type, "pace": pace}
        return make_feed_row(
            team_id=team_id, landed_at=LANDED_AT + timedelta(day_offset), **fields
        )

    rows = [
        make_rating_row(3, 0, 90.0),
        make_rating_row(1, 1, math.nan),
        make_rating_row(1, 1, 99.0),
        make_rating_row(2, 1, 98.0),
        make_rating_row(2, 2, 80.0, "Playoffs"),
    ]
    ratings = dimensions.get_latest_team_ratings(
        frame(spark, schemas.RATING_FEED, rows), SEASON
    )
    assert values(ratings, "team_id", "pace") == [(1, None), (2, 98.0)]
