from __future__ import annotations

import pytest

from courtledger import PlayerStore
from courtledger.operators.cleaning import LINE_KEY
from courtledger.operators.keys import KeyFilter
from courtledger.operators.teams import compute_game_results
from courtledger.pages.player_pages import game_logs
from courtledger.pages.shot_charts import get_player_shots
from courtledger.pages.whole_pages import serve_pages
from courtledger.plans import loads, snapshots
from courtledger.queries.dataset import Dataset
from tests.league import day
from tests.support import assert_same_rows, metered, sample_dir, values


@pytest.fixture(scope="module")
def season(spark):
    """Return a warehouse with the largest sample's fact tables and a refreshed player store."""
    dataset = Dataset(spark, sample_dir("sf0.1"))
    warehouse = dataset.sandbox("box_scores", "shot_charts")
    snapshots.refresh_team_info(dataset.feeds, warehouse)
    PlayerStore(warehouse).refresh()
    return warehouse


@pytest.fixture(scope="module")
def players(season):
    """Return player IDs in ascending order of shot count."""
    shot_counts = (
        season.read("shot_charts")
        .dropna(subset="player_id")
        .groupBy("player_id")
        .count()
    )
    return [player_id for _, player_id in values(shot_counts, "count", "player_id")]


def test_store_results_match_fact_table_queries(season, players):
    store = PlayerStore(season)
    box_scores = season.read("box_scores")
    player_ids = [*players[::500], players[-1], -1]
    expected_logs = game_logs(
        box_scores.filter(box_scores.player_id.isin(player_ids)),
        compute_game_results(box_scores),
    )
    assert (
        store.game_logs(player_ids).collect()
        == expected_logs.orderBy("player_id", "game_no").collect()
    )

    shots = get_player_shots(season.read("shot_charts"))
    assert_same_rows(
        store.shots(player_ids), shots.filter(shots.player_id.isin(player_ids))
    )
    sort_keys = [row[:2] for row in store.shots(player_ids).collect()]
    assert sort_keys == sorted(sort_keys)
    assert_same_rows(
        store.pages(player_ids).stacked(), serve_pages(season, player_ids).stacked()
    )


def test_single_player_lookup_reads_small_fraction_of_rows(spark, season, players):
    store = PlayerStore(season)
    player_id = players[len(players) // 2]
    box_row_count, shot_count = (
        season.read(name).count() for name in ("box_scores", "shot_charts")
    )
    lookups = [
        (lambda: store.shots(player_id), 0.01 * shot_count),
        (lambda: store.game_logs(player_id), 0.02 * box_row_count),
        (lambda: store.pages(player_id).stacked(), 0.05 * box_row_count),
    ]
    for lookup, max_rows_read in lookups:
        with metered(spark) as metrics:
            assert lookup().collect()
        assert metrics.rows_read < max_rows_read


def test_corrections_rewrite_only_affected_games_and_keep_lookups_selective(spark):
    warehouse = Dataset(spark, sample_dir("sf0.1")).sandbox("box_scores")
    store = PlayerStore(warehouse)
    fact_table = warehouse.table("box_scores")
    box_row_count = store.refresh()["lines_by_player"]

    january_df = (
        fact_table.read().filter("month(game_date) = 1").dropna(subset="player_id")
    )
    merged_count = fact_table.merge(
        january_df.withColumn("pts", january_df.pts + 1), LINE_KEY
    )
    assert (
        0.1 * box_row_count
        < merged_count
        <= store.refresh()["lines_by_player"]
        < 1.1 * merged_count
    )

    player_counts = values(
        january_df.groupBy("player_id").count(), "count", "player_id"
    )
    player_filter = KeyFilter.listing(
        "player_id", [player_counts[len(player_counts) // 2][1]]
    )
    with metered(spark) as metrics:
        assert store.lines(player_filter).collect()
    assert metrics.rows_read < 0.03 * box_row_count
    assert_same_rows(
        store.lines(player_filter).drop("opponents"),
        player_filter.among(fact_table.read()),
    )
