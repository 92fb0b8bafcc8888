from __future__ import annotations

import pytest

from courtledger import schemas
from courtledger.operators import players, shots, teams
from courtledger.pages import overview, player_pages, shot_charts, team_pages
from tests.league import day, make_box_score_row
from tests.support import frame, values


@pytest.fixture(scope="module")
def selections(spark):
    def make_selections(*overrides: dict):
        rows = [
            {
                "selection_id": i,
                "page_name": "Player Profile",
                "player_id": 1,
                **override,
            }
            for i, override in enumerate(overrides)
        ]
        return frame(spark, schemas.PAGE_SELECTIONS, rows)

    return make_selections


@pytest.fixture(scope="module")
def no_ratings(spark):
    return frame(spark, schemas.TEAM_ADVANCED_SEASON, [])


def make_stint_rows(
    num_games: int, team: str, player_id: int | None, **stats
) -> list[dict]:
    return [
        make_box_score_row(f"{team}{i}", i + 1, team, player_id, **stats)
        for i in range(num_games)
    ]


def test_primary_stint_is_longest_league_stint_per_name(box_scores, team_info):
    box_df = box_scores(
        make_stint_rows(5, "GUEST", 1, player_name="Twin")
        + make_stint_rows(3, "AAA", None, player_name="Twin")
        + make_stint_rows(3, "CCC", 2, player_name="Twin")
        + make_stint_rows(3, "BBB", 2, player_name="Twin")
        + make_stint_rows(2, "AAA", 1, player_name="Twin")
    )
    primary_stints = overview.select_primary_stints(
        players.aggregate_stints(box_df), team_info
    )
    assert values(primary_stints, "player_id", "team", "games_played") == [
        (2, "BBB", 3)
    ]


def test_leaderboard_breaks_ties_by_games_played_then_name(box_scores):
    box_df = box_scores(
        make_stint_rows(1, "AAA", 1, pts=50)
        + make_stint_rows(2, "AAA", 2, pts=20)
        + make_stint_rows(2, "AAA", 3, pts=20)
        + make_stint_rows(3, "AAA", 4, pts=20)
    )
    leaders = overview.top_players(
        overview.filter_qualified_players(
            players.aggregate_stints(box_df), min_games=2
        ),
        places=2,
    )
    assert values(leaders, "stat", "place", "player_name") == [
        ("pts", 1, "P4"),
        ("pts", 2, "P2"),
    ]


def test_profile_sections_can_come_from_different_stints(
    spark, box_scores, team_info, no_ratings
):
    box_df = box_scores(
        make_stint_rows(3, "AAA", 1, pts=10)
        + make_stint_rows(1, "BBB", 1, pts=40)
        + make_stint_rows(1, "CCC", 1, pts=2) * 10
    )
    empty_player_info = frame(spark, schemas.PLAYER_INFO, [])
    profiles = player_pages.build_profiles(
        box_df, empty_player_info, team_info, no_ratings
    )
    assert values(profiles, "team", "pts", "season_high_pts", "std_pts") == [
        ("AAA", 10.0, 40, 0.0)
    ]


def test_comparisons_require_two_to_four_distinct_names(
    box_scores, team_info, no_ratings, selections
):
    name_lists = [
        ["P1", "P1", None],
        ["P1", "nobody"],
        ["P1", "P2", "a", "b", "c"],
        None,
    ]
    selections_df = selections(
        *({"page_name": "Player Comparison", "selected_players": x} for x in name_lists)
    )
    box_df = box_scores(make_stint_rows(1, "AAA", 1) + make_stint_rows(1, "AAA", 2))
    comparisons = player_pages.build_comparisons(
        selections_df, box_df, team_info, no_ratings
    )
    assert values(comparisons, "selection_id", "player_name") == [(1, "P1")]


def test_game_log_pagination(box_scores, selections):
    box_df = box_scores(make_stint_rows(3, "AAA", 1))
    selections_df = selections(
        *({"gamelog_page": page} for page in (None, 1, 2, -1, 2**63 - 1))
    )
    pages = player_pages.paginate_game_logs(
        selections_df, box_df, teams.compute_game_results(box_df), page_size=2
    )
    assert values(
        pages, "selection_id", "total_pages", "game_no", "game_date", "opponent"
    ) == [
        (0, 2, 1, day(3), None),
        (0, 2, 2, day(2), None),
        (1, 2, 3, day(1), None),
    ]


def test_team_pair_filter_requires_two_different_teams(box_scores, team_info):
    scores = [("G1", "AAA", 9), ("G1", "BBB", 9), ("G2", "AAA", 5), ("G2", "CCC", 1)]
    box_df = box_scores(
        [make_box_score_row(game, 1, team, 1, pts=pts) for game, team, pts in scores]
    )
    results = teams.compute_game_results(box_df)
    pair = ("AAA", "BBB")
    assert values(team_pages.compute_head_to_head(results, team_info, pair)) == [
        (*pair, 1, 0, 1, 0.0)
    ]
    assert values(
        team_pages.head_to_head_games(box_df, team_info, pair), "game_id"
    ) == [("G1",)]
    comparisons = team_pages.compare_records(
        teams.compute_records(results, team_info), team_info, pair
    )
    assert values(comparisons, "team_a", "team_b") == [pair] * len(
        team_pages.RECORD_STATS
    )
    with pytest.raises(ValueError, match="different teams"):
        team_pages.compute_head_to_head(results, team_info, ("AAA", "AAA"))


def attempts(count: int, zone: str | None, made: int | None, **overrides) -> list[dict]:
    shot = {
        "player_id": 1,
        "game_date": day(1),
        "shot_zone_basic": zone,
        "shot_made": made,
    }
    return [shot | overrides] * count


def test_shot_filters(spark, selections):
    shots_df = frame(
        spark,
        schemas.SHOT_CHARTS,
        attempts(3, "Mid-Range", 1) + attempts(1, None, None),
    )
    selections_df = selections(
        {"selected_months": [], "shot_view": "made"},
        {
            "selected_months": ["Nov 2025", "Nov 2025"],
            "selected_zones": ["Mid-Range", None],
        },
        {"selected_months": ["nov 2025"]},
        {"selected_zones": [None]},
        {"shot_view": "Missed"},
        {"player_id": None},
    )
    shot_counts = (
        shot_charts.get_selected_shots(selections_df, shots_df)
        .groupBy("selection_id")
        .count()
    )
    assert values(shot_counts) == [(0, 4), (1, 3)]
    totals = values(
        shot_charts.summarize_selections(selections_df, shots_df),
        "selection_id",
        "attempts",
        "pct_made",
    )
    assert totals == [
        (0, 4, 75),
        (1, 3, 100),
        (2, 0, 0),
        (3, 0, 0),
        (4, 4, 75),
        (5, 0, 0),
    ]
    assert [
        shot_charts.get_player_shots(shots_df, player_id).count()
        for player_id in (1, 2)
    ] == [4, 0]


def test_zone_bar_width_truncates_and_fg_pct_rounds_half_to_even(spark, selections):
    rows = (
        attempts(100, "Mid-Range", 0)
        + attempts(29, "Backcourt", 1)
        + attempts(2, "Moon", None)
    )
    rows += attempts(1, "Left Corner 3", 1) + attempts(15, "Left Corner 3", 0)
    zones = shot_charts.compute_zone_breakdowns(
        selections({}), frame(spark, schemas.SHOT_CHARTS, rows)
    )
    assert values(zones, "place", "zone_label", "fg_pct", "bar_width") == [
        (1, "Mid", 0.0, 100),
        (2, "Back", 100.0, 28),
        (3, "LC3", 6.2, 16),
        (4, "Moon", None, 0),
    ]


def test_grid_cells_round_down_and_exclude_out_of_bounds_shots(spark):
    locations = [(-1, -47), (250, 19), (251, 0), (0, 423), (None, 0)]
    rows = [
        shot for x, y in locations for shot in attempts(1, None, 1, loc_x=x, loc_y=y)
    ]
    grid = shots.build_chart_grid(frame(spark, schemas.SHOT_CHARTS, rows))
    assert values(grid, "cell_x", "cell_y") == [(-1, -3), (12, 0)]
