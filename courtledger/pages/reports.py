"""Report text formatting for page datasets."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from courtledger.functions.columns import identifier, alias_expressions
from courtledger.functions.display import format_cell

# Standard box score headings for the game log columns.
GAME_LOG_HEADINGS = {
    "game_date": "Date",
    "team": "Team",
    "opponent": "Opp",
    "min": "MIN",
    "fgm": "FGM",
    "fga": "FGA",
    "fg_pct": "FG%",
    "fg3m": "3PM",
    "fg3a": "3PA",
    "fg3_pct": "3P%",
    "ftm": "FTM",
    "fta": "FTA",
    "ft_pct": "FT%",
    "pts": "PTS",
    "reb": "REB",
    "ast": "AST",
    "stl": "STL",
    "blk": "BLK",
    "tov": "TOV",
}


def format_as_report(
    df: DataFrame, headings: Mapping[str, str] | None = None, keep: Collection[str] = ()
) -> DataFrame:
    """Format all columns not in ``keep`` as display text, and rename those listed in ``headings``."""
    cell_exprs = {
        field.name: identifier(field.name) if field.name in keep else format_cell(field)
        for field in df.schema
    }
    return df.selectExpr(*alias_expressions(cell_exprs)).toDF(
        *((headings or {}).get(c, c) for c in cell_exprs)
    )
