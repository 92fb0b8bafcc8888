"""Test that skew handling distributes hot keys across tasks without changing results."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from courtledger.functions.columns import aggregate_by_key
from courtledger.operators.players import FORM_STATS, compute_rolling_averages
from courtledger.operators.series import OrderedWindow
from courtledger.operators.skew import (
    ROWS_PER_TASK_CONF,
    find_hot_keys,
    lookup_join,
    sort_evenly,
)
from courtledger.pages import shot_charts
from courtledger.plans import loads
from courtledger.plans.views import register_views
from courtledger.queries import sql
from courtledger.queries.catalog import QUERIES
from courtledger.queries.dataset import Dataset
from courtledger.session import settings
from tests.league import SEASON, make_box_feed_row, make_poll_row
from tests.support import (
    assert_same_rows,
    frame,
    max_partition_rows,
    no_jobs,
    explain_plan,
    run_sql,
    sample_dir,
    values,
)

SCHEMA = "name string, day long, pts long"
SERIES = OrderedWindow(("name",), ("day", "pts"), descending=("day",))


@pytest.fixture(scope="module")
def rows():
    """Return rows for many short series and two hot keys: one null, one mostly duplicate rows."""
    rng = random.Random(5)
    names = ["hot"] * 60 + [None] * 150 + [f"n{i % 40}" for i in range(150)]
    records = [
        {"name": name, "day": rng.randrange(30), "pts": rng.choice([None, *range(9)])}
        for name in names
    ]
    records += [{"name": "hot", "day": 7, "pts": 30}] * 120
    rng.shuffle(records)
    return records


def group_by_series(rows) -> list[list[dict]]:
    by_name = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-row["day"], row["pts"] is None, row["pts"])
    ):
        by_name[row["name"]].append(row)
    return list(by_name.values())


def mean_pts(rows) -> float | None:
    points = [row["pts"] for row in rows if row["pts"] is not None]
    if not points:
        return None
    return float(
        (Decimal(sum(points)) / len(points)).quantize(Decimal("0.1"), ROUND_HALF_UP)
    )


@pytest.fixture(params=["whole", "split"])
def data_and_hot_keys(request, spark, rows):
    with settings(
        spark, {ROWS_PER_TASK_CONF: 40 if request.param == "split" else 1000}
    ):
        df = frame(spark, SCHEMA, rows)
        is_hot_key = find_hot_keys(df, "name")
        hot_names = (
            {row.name for row in df.filter(is_hot_key).collect()}
            if is_hot_key is not None
            else set()
        )
        assert hot_names == ({"hot", None} if request.param == "split" else set())
        yield df, is_hot_key


def test_row_numbers_match_python_reference(spark, rows, data_and_hot_keys):
    expected = [
        {**row, "position": position, "length": len(series)}
        for series in group_by_series(rows)
        for position, row in enumerate(series, start=1)
    ]
    assert_same_rows(
        SERIES.numbered(*data_and_hot_keys, "position", "length"),
        frame(spark, f"{SCHEMA}, position long, length long", expected),
    )


@pytest.mark.parametrize("size", [1, 4, 15])
def test_trailing_means_match_python_reference(spark, rows, data_and_hot_keys, size):
    expected = [
        {**row, "mean": mean_pts(series[max(end - size, 0) : end])}
        for series in group_by_series(rows)
        for end, row in enumerate(series, start=1)
    ]
    means = SERIES.trailing_means(
        *data_and_hot_keys, {"mean": ("pts", size)}, sort=True
    )
    assert_same_rows(means, frame(spark, f"{SCHEMA}, mean double", expected))
    sort_keys = [(row.name or "", -row.day) for row in means.collect()]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "name",
    [
        "player_rolling_averages",
        "player_scoring_trend",
        "player_game_log",
        "game_log_page",
        "player_opponent_splits",
        "head_to_head_games",
        "distinct_values",
    ],
)
def test_queries_match_reference_sql_when_hot_keys_are_split(spark, name):
    data_dir = sample_dir("sf0.001")
    with settings(spark, {ROWS_PER_TASK_CONF: 1, "spark.sql.shuffle.partitions": 150}):
        result = QUERIES[name](spark, data_dir)
        assert "_slice" in explain_plan(result)
        assert_same_rows(result, run_sql(sql.statement(name), data_dir))


@pytest.mark.parametrize("measure_skew", [True, False])
def test_rolling_averages_split_skewed_name_and_date_across_tasks(spark, measure_skew):
    box_df = spark.range(0, 30_000, 1, 6).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 1000)) AS player_name",
        "id % 1000 AS player_id",
        "'AAA' AS team",
        "date_add('2025-11-01', IF(id % 3 = 0, 0, int(id div 1000))) AS game_date",
        "IF(id % 2 = 0, 'one game', string(id)) AS game_id",
        *(
            f"nullif(pmod(xxhash64(id, '{stat}'), 40), 0) AS {stat}"
            for stat in FORM_STATS
        ),
    )
    baseline_df = compute_rolling_averages(box_df)
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": 60,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, {ROWS_PER_TASK_CONF: 400, **no_coalesce_conf}):
        split_df = compute_rolling_averages(box_df, measure_skew=measure_skew)
        assert max_partition_rows(split_df.filter("rolling_15_pts >= 0")) < 1500
        assert_same_rows(split_df, baseline_df)


def test_load_keeps_each_game_in_one_file_except_hot_keys(spark, landing, warehouse):
    rows_per_game = {"HOT": 200, **{f"G{i}": 10 for i in range(20)}}
    landing.add("scoreboard_feed", *(make_poll_row(game, 1) for game in rows_per_game))
    for points in (1, 2):
        keys = (
            (game, player)
            for game, row_count in rows_per_game.items()
            for player in range(row_count)
        )
        landing.add(
            "box_feed",
            *(
                make_box_feed_row(game, 1, "AAA", player, points=points)
                for game, player in keys
            ),
        )
    no_coalesce_conf = {
        ROWS_PER_TASK_CONF: 50,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, no_coalesce_conf):
        loads.backfill(landing.feeds, warehouse, SEASON, only=["box_feed"])

    stored_df = warehouse.read("box_scores").selectExpr(
        "*", "_metadata.file_path AS file"
    )
    game_totals = aggregate_by_key(
        stored_df, ["game_id"], {"pts": "sum(pts)", "files": "count(DISTINCT file)"}
    )
    assert dict(values(game_totals, "game_id", "pts")) == rows_per_game
    assert values(game_totals.filter("files > 1"), "game_id") == [("HOT",)]


def test_lookup_join_against_aggregate_splits_hot_key(spark):
    facts = spark.range(0, 90_000, 1, 9).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "hash(id) AS x"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 50,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup_join(facts, facts.groupBy("key").count(), ["key"], "inner")
        assert max_partition_rows(joined_df.filter("x <> count")) < 10_000


def test_sort_evenly_splits_duplicate_keys_across_partitions(spark):
    duplicates = spark.range(0, 80_000, 1, 8).selectExpr("CAST(id >= 0 AS INT) AS key")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert max_partition_rows(sort_evenly(duplicates, "key")) <= 20_000


def test_views_register_lazily_and_push_down_name_filter_under_skew(spark):
    data_dir = sample_dir("sf0.001")
    with settings(spark, {ROWS_PER_TASK_CONF: 4, "spark.sql.shuffle.partitions": 150}):
        with no_jobs(spark):
            register_views(Dataset(spark, data_dir))
        query_df = QUERIES["player_rolling_averages"](spark, data_dir)
    for df in (spark.table("player_rolling_averages"), query_df):
        plan = explain_plan(df.filter("player_name = 'x'"), "formatted")
        scans = re.findall("PushedFilters: .*", plan)
        assert scans and all("EqualTo(player_name,x)" in scan for scan in scans)
    assert_same_rows(spark.table("player_rolling_averages"), query_df)


def test_selected_shots_join_splits_skewed_player_across_tasks(spark, monkeypatch):
    dataset = Dataset(spark, sample_dir("sf0.01"))
    shots = dataset.read("shot_charts")
    top_shooter = (
        shots.dropna(subset="player_id")
        .groupBy("player_id")
        .count()
        .orderBy("count")
        .tail(1)[0]
    )
    skewed_id_expr = (
        f"IF(selection_id % 3 = 0, {top_shooter.player_id}, player_id) AS player_id"
    )
    selections = dataset.read("page_selections").selectExpr(
        "* EXCEPT (player_id)", skewed_id_expr
    )
    baseline_df = shot_charts.get_selected_shots(selections, shots)
    monkeypatch.setattr(shot_charts, "sort_evenly", lambda rows, *_sort_cols: rows)
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 100,
    }
    with settings(spark, {ROWS_PER_TASK_CONF: 100, **shuffle_join_conf}):
        split_df = shot_charts.get_selected_shots(selections, shots)
        assert max_partition_rows(split_df) < 0.08 * baseline_df.count()
        assert_same_rows(split_df, baseline_df)
