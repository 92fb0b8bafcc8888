"""Quarantine corrupt records and responses without failing the load.

A corrupt poll, summary, shot or profile record is rejected individually and written to
``unreadable_<feed>``. Dropping a single box-score line would permanently store the game with a
wrong score, so the whole *response* (the game's lines in one file) is rejected and recorded in
``failed_responses``. A corrupt line with no recoverable game ID fails every response in its file.
Other files are unaffected, so a valid refetch loads the game without removing the failed file.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from courtledger import schemas
from courtledger.functions.columns import aggregate_by_key
from courtledger.operators.skew import lookup_join
from courtledger.sources.tables import Table
from courtledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Include the landing time so that a file corrected in place is treated as new.
FILE_KEY = ["file_name", "landed_at"]


def extract_game_id_sql(line_col: str, field: str) -> str:
    """Build SQL to extract a corrupt JSON line's game ID, or null if it is missing or ambiguous."""
    pattern = rf"""r'"{field}"\s*:\s*"([^"\\]+)"'"""
    ids = f"array_distinct(regexp_extract_all({line_col}, {pattern}))"
    return f"transform(array({ids}), ids -> IF(size(ids) = 1, ids[0], NULL))[0]"


# A CSV line's game ID may be truncated, so trust it only if the next field is present.
_CORRUPT_LINE_GAME_ID_SQL = f"""
    CASE WHEN contains(unread, '"gameid"') THEN {extract_game_id_sql("unread", "gameid")}
         WHEN teamtricode IS NOT NULL AND game_date IS NOT NULL THEN gameid END
"""


def summarize_responses(lines: DataFrame) -> DataFrame:
    """Return one row per response with its failure reason, if any.

    ``lines`` must have the ``FILE_KEY`` columns, ``game_id`` and ``reason``. A file's corrupt lines
    with no game ID form an additional response with a null ``game_id``.
    """
    responses = aggregate_by_key(
        lines, [*FILE_KEY, "game_id"], {"own_reason": "min(reason)"}
    )
    unattributed_errors = lines.filter("game_id IS NULL AND reason IS NOT NULL")
    failed_files = aggregate_by_key(
        unattributed_errors, ["file_name"], {"file_reason": "min(reason)"}
    )
    return lookup_join(responses, failed_files, ["file_name"]).selectExpr(
        *FILE_KEY, "game_id", "coalesce(own_reason, file_reason) AS reason"
    )


def _append_missing_rows(table: Table, df: DataFrame, message: str) -> None:
    if count := table.append(df.exceptAll(table.read()) if table.exists else df):
        log.warning("%d %s; see %s", count, message, table.path)


def record_failures(warehouse: Warehouse, found: DataFrame) -> None:
    """Append the failures in ``found`` to ``failed_responses``, skipping those already recorded."""
    failed_responses = found.filter("reason IS NOT NULL").select(
        *schemas.FAILED_RESPONSES.names
    )
    _append_missing_rows(
        warehouse.table("failed_responses"),
        failed_responses,
        "box-score responses have failed",
    )


def filter_valid_rows(name: str, df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the valid rows of a feed read in permissive mode, and record the failures.

    ``df`` must be materialized first, as Spark only detects parse errors in the columns it reads.
    """
    corrupt_df = df.filter("unread IS NOT NULL")
    valid_df = df.filter("unread IS NULL")
    if not corrupt_df.isEmpty():
        corrupt_lines = corrupt_df.selectExpr("file_name", "unread AS line_text")
        _append_missing_rows(
            warehouse.table(f"unreadable_{name}"),
            corrupt_lines,
            f"lines of {name} can't be read",
        )
        if name == "box_feed":
            affected_files = corrupt_lines.select("file_name").distinct()
            affected_df = lookup_join(df, affected_files, ["file_name"], "left_semi")
            validated_df = affected_df.selectExpr(
                "file_name",
                "file_time AS landed_at",
                f"IF(unread IS NULL, gameid, {_CORRUPT_LINE_GAME_ID_SQL}) AS game_id",
                "IF(unread IS NULL, NULL, 'malformed') AS reason",
            )
            failed_responses = summarize_responses(validated_df).filter(
                "reason IS NOT NULL"
            )
            record_failures(warehouse, failed_responses)
            failed_keys = failed_responses.selectExpr("file_name", "game_id AS gameid")
            valid_df = lookup_join(
                valid_df, failed_keys, failed_keys.columns, "left_anti"
            )
    return valid_df.drop("unread", "file_time")
