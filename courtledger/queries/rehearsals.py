"""Dry runs that execute write jobs against a scratch warehouse and return the results."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from courtledger.functions.columns import aggregate_by_key
from courtledger.operators.audits import control_totals, growth_by_game
from courtledger.operators.skew import rows_per_task
from courtledger.pages.player_pages import filter_profile_selections
from courtledger.plans import (
    compaction,
    loads,
    quarantine,
    repair,
    running_averages,
    season_build,
    serving,
    snapshots,
    views,
)
from courtledger.plans.live_catalog import TABLE_NAMES, LiveCatalog
from courtledger.plans.player_store import PlayerStore
from courtledger.queries.dataset import Dataset
from courtledger.season import Season
from courtledger.session import run_concurrently
from courtledger.sources.scratch import create_small_dataframe
from courtledger.sources.warehouse import DIMENSION_TABLES, FACT_TABLES, Warehouse

# Default date for dry runs of the daily jobs.
GAME_DAY = date(2026, 4, 2)

_TOTALS_SCHEMA = "row_count long, control_total long"


def read_facts(
    warehouse: Warehouse, days: Season | None = None
) -> dict[str, DataFrame]:
    """Read fact table snapshots, optionally limited to ``days``. Later writes are not visible."""
    return {name: warehouse.table(name).read(days) for name in FACT_TABLES}


def summarize_loaded_games(
    before: Mapping[str, DataFrame],
    after: Mapping[str, DataFrame],
    change: str = "row_count - rows_before AS rows_added",
) -> DataFrame:
    """Return the row count, control total and change from a load, by fact table and game."""
    table_summaries = (
        growth_by_game(before[name], df).selectExpr(
            f"'{name}' AS table_name", "game_id", "row_count", change, "control_total"
        )
        for name, df in after.items()
    )
    return reduce(DataFrame.union, table_summaries)


def _collect_control_totals(
    spark: SparkSession, frames: Mapping[str, DataFrame]
) -> dict[str, dict[str, int]]:
    jobs = {name: control_totals(df).first for name, df in frames.items()}
    return {
        name: totals.asDict() for name, totals in run_concurrently(spark, jobs).items()
    }


def _load_twice(
    data: Dataset, warehouse: Warehouse, feed: str, table: str
) -> DataFrame:
    for _ in range(2):
        loads.backfill(data.feeds, warehouse, data.season, only=[feed])
    return warehouse.read(table)


def load_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load box scores for new games, rerun to demonstrate idempotency, and return the table."""
    data = Dataset(spark, data_dir)
    return _load_twice(data, data.sandbox("box_scores"), "box_feed", "box_scores")


def load_game_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of game summaries and return the table."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox()
    loads.backfill(data.feeds, warehouse, data.season, only=["summary_feed"])
    return warehouse.read("game_summary")


def load_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load shots for new games, rerun to demonstrate idempotency, and return the table."""
    data = Dataset(spark, data_dir)
    return _load_twice(data, data.sandbox("shot_charts"), "shot_feed", "shot_charts")


def backfill_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the season and return total and added row counts by fact table and game."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox("box_scores", "shot_charts")
    before = read_facts(warehouse)
    loads.backfill(data.feeds, warehouse, data.season)
    return summarize_loaded_games(before, read_facts(warehouse))


def daily_update(spark: SparkSession, data_dir: str, day: date = GAME_DAY) -> DataFrame:
    """Load one day and return its total and added row counts by fact table and game."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox("box_scores", "shot_charts")
    before = read_facts(warehouse, data.season.on(day))
    loads.daily_update(data.feeds, warehouse, data.season, day)
    return summarize_loaded_games(before, read_facts(warehouse, data.season.on(day)))


def resume_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a backfill after box scores and return per-game row counts before and after resuming."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox("box_scores", "shot_charts")
    loads.backfill(data.feeds, warehouse, data.season, only=["box_feed"])
    before_resume = read_facts(warehouse)
    loads.backfill(data.feeds, warehouse, data.season)
    games = summarize_loaded_games(
        before_resume, read_facts(warehouse), change="rows_before AS rows_at_stop"
    )
    return games.select(
        "table_name", "game_id", "rows_at_stop", "row_count", "control_total"
    )


def load_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed files and count rows per game in both fact tables and per quarantined file."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox("box_scores", "shot_charts")
    before = read_facts(warehouse)
    quarantine.load_lines(data.read("landed_lines"), data.feeds, warehouse, data.season)
    games = summarize_loaded_games(before, read_facts(warehouse)).withColumnRenamed(
        "game_id", "item"
    )
    quarantine_counts = warehouse.read("quarantine").groupBy("file_name").count()
    return games.union(
        quarantine_counts.selectExpr(
            "'quarantine'", "file_name", "count", "count", "0L"
        )
    )


def repair_fact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate box scores and shots, and return retained and removed row counts per game."""
    warehouse = Dataset(spark, data_dir).sandbox(*repair.DEDUP_KEYS)
    repair.remove_duplicates(warehouse)
    return reduce(
        DataFrame.union,
        (repair.summarize_repair(warehouse, name) for name in repair.DEDUP_KEYS),
    )


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all valid box-score rows without checking for duplicates, and return the table."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox("box_scores")
    loads.append_unchecked(data.feeds, warehouse, data.season)
    return warehouse.read("box_scores")


def upsert_box_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest box-score row for each game and player, and return the table."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox("box_scores")
    loads.apply_corrections(data.feeds, warehouse, data.season)
    return warehouse.read("box_scores")


def refresh_player_averages(
    spark: SparkSession, data_dir: str, day: date = GAME_DAY
) -> DataFrame:
    """Return the stored player averages after an incremental refresh from one daily load."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox("box_scores")
    running_averages.refresh_averages(warehouse)
    loads.daily_update(data.feeds, warehouse, data.season, day, only=["box_feed"])
    running_averages.refresh_averages(warehouse)
    return running_averages.read_averages(warehouse)


def compact_tables(spark: SparkSession, data_dir: str, batches: int = 10) -> DataFrame:
    """Load small batches, upsert corrections, and summarize games before and after compaction."""
    data = Dataset(spark, data_dir)
    staging, warehouse = (data.sandbox("box_scores", "shot_charts") for _ in range(2))
    rows_added = loads.backfill(data.feeds, staging, data.season)

    def load_in_batches(name: str) -> None:
        table = warehouse.table(name)
        # The backfill wrote rows clustered by game, and filtering preserves that clustering.
        new_games = staging.table(name).read_appended(table.version)
        num_partitions = rows_added[name] // (batches * rows_per_task(spark)) + 1
        for batch_index in range(batches):
            batch = new_games.filter(
                f"pmod(xxhash64(game_id), {batches:d}) = {batch_index}"
            )
            table.append(batch.coalesce(num_partitions), new_games=True)

    run_concurrently(
        spark, {name: partial(load_in_batches, name) for name in FACT_TABLES}
    )
    loads.apply_corrections(data.feeds, warehouse, data.season)
    before = read_facts(warehouse)
    compaction.compact_tables(warehouse)
    games = summarize_loaded_games(before, read_facts(warehouse), change="rows_before")
    return games.select(
        "table_name", "game_id", "rows_before", "row_count", "control_total"
    )


def serve_player_lookups(
    spark: SparkSession, data_dir: str, day: date = GAME_DAY
) -> DataFrame:
    """Summarize game log and shot lookups for requested players before and after a daily load."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox("box_scores", "shot_charts")
    store = PlayerStore(warehouse)
    requests = filter_profile_selections(data.read("page_selections"))
    requested_ids = requests.select("player_id").dropna().distinct()
    game_log_aggs = {
        "game_rows": "count(1)",
        "total_pts": "sum(pts)",
        "last_game_id": "min_by(game_id, game_no)",
        "last_opponent": "min_by(opponent, game_no)",
    }
    shot_aggs = {
        "shot_rows": "count(1)",
        "makes": "sum(shot_made)",
        "last_shot_date": "max(game_date)",
    }

    def refresh_and_summarize(stage: str) -> DataFrame:
        store.refresh()
        game_log_stats = aggregate_by_key(
            store.game_logs(requested_ids), ["player_id"], game_log_aggs
        )
        shot_stats = aggregate_by_key(
            store.shots(requested_ids), ["player_id"], shot_aggs
        )
        return (
            requested_ids.join(game_log_stats, "player_id", "left")
            .join(shot_stats, "player_id", "left")
            .fillna(0, ["game_rows", "total_pts", "shot_rows", "makes"])
            .selectExpr(f"'{stage}' AS stage", "*")
        )

    before = refresh_and_summarize("before")
    loads.daily_update(data.feeds, warehouse, data.season, day)
    return before.union(refresh_and_summarize("after"))


def player_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the player dimension with a profile and headshot per player in the box scores."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox("box_scores")
    snapshots.refresh_player_info(data.feeds, warehouse)
    return warehouse.read("player_info")


def team_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team dimension with logo URLs, after a second build overwrites the first."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox()
    for _ in range(2):
        snapshots.refresh_team_info(data.feeds, warehouse)
    return warehouse.read("team_info")


def team_advanced_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the team ratings table with the latest regular-season snapshot and return it."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox()
    snapshots.refresh_team_ratings(data.feeds, warehouse, data.season)
    return warehouse.read("team_advanced_season")


def refresh_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the standings table with selected columns of the latest snapshot and return it."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox()
    snapshots.refresh_standings(data.feeds, warehouse, data.season)
    return warehouse.read("league_standings")


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL views and return each view's status, row count and control total."""
    statuses = views.register_views(Dataset(spark, data_dir))
    created_views = (
        name for name, status in statuses.items() if status == views.CREATED
    )
    totals = _collect_control_totals(
        spark, {name: spark.table(name) for name in created_views}
    )
    rows = [
        {"view_name": name, "status": status, **totals.get(name, {})}
        for name, status in statuses.items()
    ]
    return create_small_dataframe(
        spark, rows, f"view_name string, status string, {_TOTALS_SCHEMA}"
    )


def live_catalog(spark: SparkSession, data_dir: str, day: date = GAME_DAY) -> DataFrame:
    """Return each catalog object's row count and control total before and after the daily jobs."""
    data = Dataset(spark, data_dir)
    feeds = data.feeds
    warehouse = data.sandbox("box_scores", "shot_charts")
    catalog = LiveCatalog(warehouse)
    kinds = dict.fromkeys(TABLE_NAMES, "table") | dict.fromkeys(
        views.VIEW_NAMES, "view"
    )

    def collect_catalog_totals(stage: str) -> list[dict[str, object]]:
        totals = _collect_control_totals(
            spark, {name: catalog.sql(f"SELECT * FROM {name}") for name in kinds}
        )
        return [
            {"stage": stage, "object_name": name, "kind": kind, **totals[name]}
            for name, kind in kinds.items()
        ]

    dimension_jobs = {
        "players": partial(snapshots.refresh_player_info, feeds, warehouse),
        "teams": partial(snapshots.refresh_team_info, feeds, warehouse),
        "ratings": partial(
            snapshots.refresh_team_ratings, feeds, warehouse, data.season
        ),
    }
    run_concurrently(spark, dimension_jobs)
    before = collect_catalog_totals("before")
    loads.daily_update(feeds, warehouse, data.season, day)
    snapshots.refresh_player_info(feeds, warehouse)
    snapshots.refresh_standings(feeds, warehouse, data.season)
    schema = f"stage string, object_name string, kind string, {_TOTALS_SCHEMA}"
    return create_small_dataframe(
        spark, before + collect_catalog_totals("after"), schema
    )


def build_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the season and return the row count and control total of every table and view."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox("box_scores", "shot_charts")
    build_result = season_build.build_season(
        data.feeds, warehouse, data.season, share_work=True
    )
    frames = {name: warehouse.read(name) for name in (*FACT_TABLES, *DIMENSION_TABLES)}
    frames |= {name: spark.table(name) for name in build_result.views}
    rows = [
        {
            "object_name": name,
            "kind": "view" if name in build_result.views else "table",
            **totals,
        }
        for name, totals in _collect_control_totals(spark, frames).items()
    ]
    return create_small_dataframe(
        spark, rows, f"object_name string, kind string, {_TOTALS_SCHEMA}"
    )


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's serving tables and return their row counts and control totals."""
    data = Dataset(spark, data_dir)
    serving_warehouse = data.sandbox()
    table_names = serving.publish_dashboard(data, serving_warehouse)
    totals = _collect_control_totals(
        spark, {name: serving_warehouse.read(name) for name in table_names}
    )
    rows = [{"table_name": name, **totals[name]} for name in table_names]
    return create_small_dataframe(spark, rows, f"table_name string, {_TOTALS_SCHEMA}")


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return league game results served before a load, 30 minutes later and after cache expiry."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox("box_scores")
    cache = data.sandbox()
    snapshots.refresh_team_info(data.feeds, warehouse)

    def get_results_at(request_second: int) -> DataFrame:
        return serving.get_or_refresh_table(
            warehouse, cache, "team_game_results", now=request_second
        ).selectExpr(
            f"{request_second}L AS request_second",
            "built_second",
            "game_id",
            "game_date",
            "team",
            "team_pts",
            "opponent",
            "opponent_pts",
            "result",
        )

    before_load = get_results_at(0)
    loads.backfill(data.feeds, warehouse, data.season, only=["box_feed"])
    return before_load.union(get_results_at(1800)).union(get_results_at(5400))
