"""Parse landed JSON and CSV files incrementally, so a daily load processes only that day's rows.

A text feed's valid rows are staged in ``parsed_<feed>``, partitioned by day. The manifest
``files_of_<feed>`` maps each file to the ``parse_no`` of the run that parsed it. Reads return only
rows matching the manifest, which excludes stale rows from modified or deleted files and rows from
interrupted runs.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from courtledger import schemas
from courtledger.functions.columns import add_columns
from courtledger.operators.gathering import cluster_by_key
from courtledger.operators.skew import lookup_join, rows_per_task
from courtledger.plans.screening import FILE_KEY, filter_valid_rows
from courtledger.season import Season
from courtledger.session import run_concurrently
from courtledger.sources.feeds import Feeds
from courtledger.sources.folders import collect_paths
from courtledger.sources.positions import POSITION_COLUMNS
from courtledger.sources.scratch import materialize_with_metrics, short_lived_path
from courtledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _cluster_by_day(df: DataFrame, max_rows: int) -> DataFrame:
    """Repartition by day to avoid small files, and drop ``POSITION_COLUMNS``.

    Inputs that fit in one task use a rebalance hint to avoid the cost of starting Python workers.
    """
    partition_cols = {"game_date"}.intersection(df.columns)
    if max_rows <= rows_per_task(df.sparkSession):
        return df.drop(*POSITION_COLUMNS).hint("rebalance", *partition_cols)
    return cluster_by_key(df, "unix_date(game_date)" if partition_cols else "int(NULL)")


def parse_new_files(feeds: Feeds, warehouse: Warehouse, name: str) -> int:
    """Parse a text feed's new or modified files and return the number of files parsed."""
    staging_table = warehouse.table(f"parsed_{name}")
    manifest = warehouse.table(f"files_of_{name}")
    listing = feeds.files(name).join(manifest.read(), [*FILE_KEY, "size"], "left")
    count_aggs = {"files": "count(1)", "new": "count_if(parse_no IS NULL)"}
    with short_lived_path(warehouse.spark, "parsed") as path:
        files, file_metrics = materialize_with_metrics(
            listing, count_aggs, f"{path}/files"
        )
        parse_no = staging_table.version + 1
        if file_metrics["new"]:
            raw_df = feeds.read_leniently(
                name, collect_paths(files.filter("parse_no IS NULL"))
            )
            lines, line_metrics = materialize_with_metrics(
                raw_df, {"lines": "count(1)"}, f"{path}/rows"
            )
            valid_df = _cluster_by_day(
                filter_valid_rows(
                    name, add_columns(lines, POSITION_COLUMNS), warehouse
                ),
                line_metrics["lines"],
            )
            count = staging_table.append(
                add_columns(valid_df, {"parse_no": f"{parse_no}L"})
            )
            log.info(
                "Parsed %d rows from %d files of %s", count, file_metrics["new"], name
            )
        if file_metrics["new"] or file_metrics["files"] != manifest.notes.get(
            "files", 0
        ):
            entries = files.fillna(parse_no, "parse_no").select(
                *schemas.PARSED_FILES.names
            )
            manifest.replace(entries, files=file_metrics["files"])
    return file_metrics["new"]


def read_parsed_rows(
    warehouse: Warehouse, name: str, date_range: Season | None = None
) -> DataFrame:
    """Read a text feed's staged rows that match its manifest, optionally within a date range."""
    df = warehouse.table(f"parsed_{name}").read(date_range)
    join_keys = ["file_name", "parse_no"]
    return lookup_join(
        df, warehouse.read(f"files_of_{name}"), join_keys, "left_semi"
    ).drop(*join_keys)


def stage_feeds(
    feeds: Feeds,
    warehouse: Warehouse,
    names: Iterable[str],
    date_range: Season | None = None,
) -> Feeds:
    """Stage the named text feeds and return a copy of ``feeds`` that reads the staged rows."""
    text_feeds = [name for name in names if feeds.is_text(name)]
    jobs = {
        name: partial(parse_new_files, feeds, warehouse, name) for name in text_feeds
    }
    run_concurrently(warehouse.spark, jobs)
    staged_dfs = {
        name: read_parsed_rows(warehouse, name, date_range) for name in text_feeds
    }
    return replace(feeds, given={**feeds.given, **staged_dfs})
