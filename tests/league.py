"""Synthetic three-team league, with builders for feed rows and landing files."""

from __future__ import annotations

import json
import os
from datetime import date, datetime, timezone
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from courtledger import Feeds, Season, schemas
from tests.support import arrow_table

SEASON = Season("2025-26", date(2025, 11, 1), date(2025, 11, 30))
LANDED_AT = datetime(2025, 12, 1, tzinfo=timezone.utc)
ERROR_PAGE = "<html><h1>503 Service Unavailable</h1></html>"
TEAMS = [
    {
        "team": code,
        "team_id": id_,
        "team_name": name,
        "conference": "East",
        "division": "Coast",
    }
    for code, id_, name in [("AAA", 1, "Aces"), ("BBB", 2, "Bees"), ("CCC", 3, "Cubs")]
]

_SCHEMAS = {
    "scoreboard_feed": schemas.SCOREBOARD_FEED,
    "box_feed": schemas.BOX_FEED,
    "summary_feed": schemas.SUMMARY_FEED,
    "shot_feed": schemas.SHOT_FEED,
    "profile_feed": schemas.PROFILE_FEED,
    "rating_feed": schemas.RATING_FEED,
    "standings_feed": schemas.STANDINGS_FEED,
    "league_teams": schemas.LEAGUE_TEAMS,
    "box_scores": schemas.BOX_SCORES,
}
_arrival_counter = count(1)


def day(day_of_month: int) -> date:
    return date(2025, 11, day_of_month)


def make_feed_row(**fields) -> dict:
    """Build a feed row with a monotonically increasing ``arrival_no``."""
    return {"arrival_no": next(_arrival_counter), "landed_at": LANDED_AT, **fields}


def make_box_score_row(
    game: str, on: int, team: str | None, player: int | None, **stats
) -> dict:
    key = {"game_id": game, "game_date": day(on), "team": team, "player_id": player}
    return {**key, "player_name": f"P{player}", "min": 24.0, **stats}


def make_poll_row(game: str | None, on: int, status: int | None = 3, **fields) -> dict:
    return make_feed_row(gameid=game, game_date=day(on), gamestatus=status, **fields)


def make_box_feed_row(
    game: str, on: int, team: str | None, player: int | None, **fields
) -> dict:
    defaults = {
        "firstname": "P",
        "familyname": str(player),
        "minutes": "24:00",
        "points": 10,
    }
    key = {
        "gameid": game,
        "game_date": day(on),
        "teamtricode": team,
        "personid": player,
    }
    return make_feed_row(**key, **defaults | fields)


def make_shot_feed_row(
    game: str | None, on: int, team_id: int, player: int | None, **fields
) -> dict:
    defaults = {
        "season": SEASON.label,
        "season_type": "Regular Season",
        "shot_made_flag": 1,
    }
    key = {
        "game_id": game,
        "game_date": day(on),
        "team_id": team_id,
        "player_id": player,
    }
    return make_feed_row(**key, **defaults | fields)


def make_summary_row(game: str, on: int, **array_fields) -> dict:
    team_stats = [
        {"teamtricode": team, "pointsinthepaint": 40} for team in ("AAA", "BBB")
    ]
    return make_feed_row(
        game_id=game, game_date=day(on), **{"other_stats": team_stats} | array_fields
    )


def as_json(row: dict | str) -> str:
    """Serialize a row as a JSON line. Strings are returned unchanged."""
    return (
        row
        if isinstance(row, str)
        else json.dumps(row, default=lambda value: value.isoformat())
    )


class LandingFolder:
    """Test landing directory that gives each new file a later modification time."""

    def __init__(
        self, spark: SparkSession, root: Path, file_format: str = "parquet"
    ) -> None:
        self.root = root
        self.feeds = Feeds(spark, str(root))
        self._format = file_format
        self._files = count(1)
        for name in _SCHEMAS:
            (root / f"{name}.{file_format}").mkdir(parents=True)
        self.add("league_teams", *TEAMS)

    def add(self, name: str, *rows: dict | str) -> Path:
        file_number = next(self._files)
        path = self.root / f"{name}.{self._format}" / f"{file_number}.{self._format}"
        # Write to a temporary path and rename, so a running stream never reads a partial file.
        temp_path = self.root / "draft"
        if self._format == "json":
            temp_path.write_text("\n".join(map(as_json, rows)))
        else:
            pq.write_table(arrow_table(_SCHEMAS[name], list(rows)), temp_path)
        os.utime(temp_path, (file_number, file_number))
        return temp_path.rename(path)

    def add_game(self, game: str, on: int, minutes: str = "24:00") -> None:
        """Add a finished game in which player 1 (AAA) and player 2 (BBB) each take one shot."""
        self.add("scoreboard_feed", make_poll_row(game, on))
        winner_row = make_box_feed_row(game, on, "AAA", 1, points=20)
        self.add(
            "box_feed",
            winner_row,
            make_box_feed_row(game, on, "BBB", 2, minutes=minutes),
        )
        self.add("summary_feed", make_summary_row(game, on))
        self.add(
            "shot_feed",
            make_shot_feed_row(game, on, 1, 1),
            make_shot_feed_row(game, on, 2, 2),
        )
