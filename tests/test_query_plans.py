"""Check physical plan properties that matter at scale but aren't visible in small results."""

from __future__ import annotations

import re

import pytest

from courtledger.queries import models, rehearsals
from courtledger.queries.catalog import QUERIES
from tests.support import explain_plan, sample_dir

READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ not in (rehearsals.__name__, models.__name__)
]


def explain_query(spark, name: str, mode: str = "simple") -> str:
    return explain_plan(QUERIES[name](spark, sample_dir("sf0.001")), mode)


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, name):
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoopJoin", explain_query(spark, name)
    )


def test_partial_deduplication_runs_before_shuffle(spark):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", explain_query(spark, "clean_shots")
    )


def test_date_and_status_filters_are_pushed_down_to_scoreboard_scan(spark):
    pushed_filters = re.search(
        "PushedFilters: .*", explain_query(spark, "completed_games", "formatted")
    )[0]
    assert (
        "GreaterThanOrEqual(game_date,2025-10-22)" in pushed_filters
        and "gamestatus,3" in pushed_filters
    )


def test_leaderboards_prune_unranked_stat_columns(spark):
    read_schemas = " ".join(
        re.findall("ReadSchema: .*", explain_query(spark, "top_players", "formatted"))
    )
    assert "fg3m" in read_schemas and "fta" not in read_schemas


def test_rolling_averages_and_sort_share_one_shuffle(spark):
    assert explain_query(spark, "player_rolling_averages").count("Exchange") == 1


def test_raw_json_lines_are_parsed_once(spark):
    assert explain_query(spark, "read_box_files").count("from_json") == 1
