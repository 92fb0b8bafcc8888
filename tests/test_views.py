"""Test the season views against hand-calculated results for nine box score rows.

Player 2 plays for both teams, G3 ends in a tie, and G4 has rows for only one team.
"""

from __future__ import annotations

from datetime import date

import pytest

from courtledger import Warehouse, schemas
from courtledger.operators import players
from courtledger.plans.views import (
    CREATED,
    FAILED,
    VIEW_NAMES,
    SeasonViews,
    register_views,
)
from courtledger.queries.catalog import QUERIES
from tests.support import frame, simulate_data_loss, sample_dir, values

DATES = {
    "G1": date(2025, 10, 30),
    "G2": date(2025, 11, 2),
    "G3": date(2025, 11, 4),
    "G4": date(2025, 11, 6),
}
COLUMNS = "game_id team player_id min pts reb ast stl blk tov fgm fga fg3m fg3a ftm fta".split()
LINES = [
    ("G1", "AAA", 1, 36.0, 25, 8, 4, 1, 1, 3, 10, 20, 2, 5, 3, 4),
    ("G1", "AAA", 2, 12.2, 4, 2, 1, 0, 0, 1, 2, 4, 0, 0, 0, 0),
    ("G1", "BBB", 3, 30.5, 20, 5, 6, 2, 0, 2, 8, 16, 1, 4, 3, 3),
    ("G2", "AAA", 1, 24.0, 3, 4, 2, 0, 1, 1, 1, 1, 1, 1, 0, 0),
    ("G2", "BBB", 3, 40.0, 18, 7, 5, 1, 1, 4, 7, 15, 2, 6, 2, 2),
    ("G2", "BBB", 2, 10.0, 2, 1, 0, 0, 0, 0, 1, 3, 0, 1, 0, 0),
    ("G3", "AAA", 1, 30.0, 14, 6, 3, 2, 1, 2, 6, 15, 0, 3, 2, 2),
    ("G3", "BBB", 3, 28.0, 14, 3, 4, 0, 0, 1, 5, 10, 2, 4, 2, 4),
    ("G4", "AAA", 2, 5.0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
]


@pytest.fixture(scope="module")
def stored(spark, box_scores, team_info, tmp_path_factory):
    rows = [dict(zip(COLUMNS, stat_line, strict=True)) for stat_line in LINES]
    for row in rows:
        row["game_date"] = DATES[row["game_id"]]
        row["player_name"] = f"P{row['player_id']}"
        row["fg_pct"] = round(row["fgm"] / row["fga"], 3) if row["fga"] else 0.0
    rating = {"team_id": 1, "possessions": 300, "def_rating": 110.0}
    ratings_df = frame(spark, schemas.TEAM_ADVANCED_SEASON, [rating])
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("season")))
    warehouse.table("box_scores").append(box_scores(rows))
    warehouse.table("team_info").append(team_info)
    warehouse.table("team_advanced_season").append(ratings_df)
    return warehouse


@pytest.fixture(scope="module")
def views(stored):
    return SeasonViews(stored)


def test_ties_count_as_losses_and_single_team_games_are_excluded(views):
    assert values(
        views.team_game_results(), "game_id", "team", "team_pts", "result"
    ) == [
        ("G1", "AAA", 29, "W"),
        ("G1", "BBB", 20, "L"),
        ("G2", "AAA", 3, "L"),
        ("G2", "BBB", 20, "W"),
        ("G3", "AAA", 14, "L"),
        ("G3", "BBB", 14, "L"),
    ]


def test_team_percentages_are_makes_over_attempts(views):
    columns = (
        "team_name",
        "wins",
        "losses",
        "win_pct",
        "avg_pts",
        "avg_point_diff",
        "fg_pct",
    )
    assert values(views.team_records(), *columns) == [
        ("Aces", 1, 2, 0.333, 15.3, -2.7, 0.475),
        ("Bees", 1, 2, 0.333, 18.0, 2.7, 0.477),
    ]


def test_team_monthly_stats(views):
    monthly_df = views.team_monthly_stats().filter("team = 'AAA'")
    assert values(
        monthly_df, "month", "wins", "losses", "avg_pts", "avg_pts_allowed"
    ) == [
        ("2025-10", 1, 0, 29.0, 20.0),
        ("2025-11", 0, 2, 8.5, 17.0),
    ]


def test_advanced_stats_use_rounded_averages(views):
    expected = {
        "games_played": 3,
        "fg_pct": 0.633,
        "ts_pct": 0.543,
        "efg_pct": 0.517,
        "ast_ratio": 0.168,
        "tov_ratio": 0.112,
        "three_pt_rate": 0.25,
        "ft_rate": 0.167,
        "pts_per_shot": 1.087,
        "usg_pct": 1.19,
        "ortg": 94.1,
        "drtg": 110.0,
        "bpm_approx": 18.92,
        "vorp_approx": 1.44,
        "ws_approx": 0.55,
    }
    advanced_df = views.player_advanced_stats()
    assert (
        advanced_df.filter("player_id = 1").select(*expected).first().asDict()
        == expected
    )
    assert values(advanced_df.filter("player_id = 3"), "usg_pct", "drtg") == [
        (None, None)
    ]


def test_consistency_requires_min_games(views):
    assert views.player_consistency().count() == 0
    consistency_df = players.compute_consistency(
        views.table("box_scores"), min_games=3
    ).filter("player_id = 1")
    assert values(consistency_df, "std_pts", "var_pts", "cv_pts") == [
        (11.0, 121.0, 0.786)
    ]


def test_rolling_averages_continue_across_team_changes(views):
    rolling_rows = views.player_rolling_averages().filter("player_id < 3").collect()
    assert [row.rolling_5_pts for row in rolling_rows] == [
        25.0,
        14.0,
        14.0,
        4.0,
        3.0,
        2.0,
    ]


def test_players_with_same_name_share_window_unless_partitioned_by_id(views):
    box_scores_df = (
        views.table("box_scores").filter("game_id = 'G1'").replace(["P2", "P3"], "P1")
    )

    def get_rolling_averages(partition_key):
        return values(
            players.compute_rolling_averages(box_scores_df, [2], partition_key),
            "player_id",
            "rolling_2_pts",
        )

    assert get_rolling_averages("player_name") == [(1, 25.0), (2, 14.5), (3, 12.0)]
    assert get_rolling_averages("player_id") == [(1, 25.0), (2, 4.0), (3, 20.0)]


def test_duplicate_rows_affect_averages_but_not_games_played(views):
    box_scores_df = views.table("box_scores").filter("player_id = 1")
    with_duplicates_df = box_scores_df.union(box_scores_df.filter("game_id = 'G1'"))
    assert values(
        players.aggregate_stints(with_duplicates_df), "games_played", "pts"
    ) == [(3, 16.8)]


def test_views_can_be_queried_by_name(spark, stored):
    assert register_views(stored) == dict.fromkeys(VIEW_NAMES, CREATED)
    result_df = spark.sql(
        "SELECT opponent, games_played FROM player_vs_opponent WHERE player_id = 2"
    )
    assert values(result_df) == [("AAA", 1), ("BBB", 1)]


def test_failed_view_is_unregistered_without_blocking_other_views(
    spark, stored, warehouse, tmp_path
):
    register_views(stored)
    simulate_data_loss(warehouse.table("game_summary"), tmp_path / "gone")
    statuses = register_views(warehouse)
    assert statuses == dict.fromkeys(VIEW_NAMES, CREATED) | {
        "team_advanced_stats": FAILED
    }
    assert not spark.catalog.tableExists("team_advanced_stats")


@pytest.mark.parametrize(
    ("name", "sort_key"),
    {
        "team_records": lambda row: -row.win_pct,
        "team_monthly_stats": lambda row: (row.team, row.month),
        "team_vs_team": lambda row: (row.team, row.opponent),
        "team_advanced_stats": lambda row: -row.avg_pts_paint,
        "team_attendance": lambda row: -row.avg_pts_paint,
        "player_vs_opponent": lambda row: (row.player_name or "", -(row.avg_pts or 0)),
        "player_rolling_averages": lambda row: (row.player_name or "", row.game_date),
        "team_shot_zones": lambda row: (row.team, -row.attempts),
        "team_shot_distribution": lambda row: row.team,
        "game_shot_zones": lambda row: (-row.game_date.toordinal(), row.team),
        "filter_shots": lambda row: (row.selection_id, row.game_date),
    }.items(),
)
def test_query_results_are_sorted(spark, name, sort_key):
    keys = [
        sort_key(row) for row in QUERIES[name](spark, sample_dir("sf0.001")).collect()
    ]
    assert len(keys) > 1 and keys == sorted(keys)
