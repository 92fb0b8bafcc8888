"""Explicit schemas for the feeds and the stored tables.

Types are never inferred: a game id is a string with leading zeros, and ids need 64 bits.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _make_fields(names: str, data_type: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name in names.split()]


def _string_fields(names: str) -> list[StructField]:
    return _make_fields(names, StringType())


def _long_fields(names: str) -> list[StructField]:
    return _make_fields(names, LongType())


def _double_fields(names: str) -> list[StructField]:
    return _make_fields(names, DoubleType())


def _struct_array_field(name: str, fields: list[StructField]) -> list[StructField]:
    return _make_fields(name, ArrayType(StructType(fields)))


_ARRIVAL_FIELDS = _long_fields("arrival_no") + _make_fields(
    "landed_at", TimestampType()
)
_GAME_DATE_FIELDS = _make_fields("game_date", DateType())
_GAME_FIELDS = _string_fields("game_id") + _GAME_DATE_FIELDS
_SHOT_ATTEMPT_FIELDS = (
    _GAME_FIELDS
    + _long_fields("player_id")
    + _string_fields("player_name")
    + _long_fields("team_id")
    + _string_fields("team_name")
    + _long_fields("period minutes_remaining seconds_remaining")
    + _string_fields(
        "event_type action_type shot_type shot_zone_basic shot_zone_area shot_zone_range"
    )
    + _long_fields("shot_distance loc_x loc_y")
)

# Schemas for a single line of a landed text file.

BOX_LINE = StructType(
    _GAME_DATE_FIELDS
    + _string_fields("gameid teamtricode")
    + _long_fields("personid")
    + _string_fields("firstname familyname minutes")
    + _long_fields("points reboundstotal assists steals blocks turnovers")
    + _long_fields("fieldgoalsmade fieldgoalsattempted")
    + _double_fields("fieldgoalspercentage")
    + _long_fields("threepointersmade threepointersattempted")
    + _double_fields("threepointerspercentage")
    + _long_fields("freethrowsmade freethrowsattempted")
    + _double_fields("freethrowspercentage")
)
SHOT_LINE = StructType(
    _SHOT_ATTEMPT_FIELDS
    + _long_fields("shot_made_flag")
    + _string_fields("season season_type")
)
PROFILE_LINE = StructType(
    _long_fields("player_id")
    + _string_fields(
        "display_first_last jersey position height weight country team_abbreviation team_name"
    )
)

# Feeds. arrival_no is the arrival sequence number; rows that share it are duplicates.

SCOREBOARD_FEED = StructType(
    _ARRIVAL_FIELDS
    + _GAME_DATE_FIELDS
    + _string_fields("gameid")
    + _long_fields("gamestatus")
    + _string_fields("gameet")
)
BOX_FEED = StructType(_ARRIVAL_FIELDS + BOX_LINE.fields)
SHOT_FEED = StructType(_ARRIVAL_FIELDS + SHOT_LINE.fields)
SUMMARY_FEED = StructType(
    _ARRIVAL_FIELDS
    + _GAME_FIELDS
    + _struct_array_field(
        "other_stats",
        _string_fields("teamtricode")
        + _long_fields(
            "pointsinthepaint pointssecondchance pointsfromturnovers pointsfastbreak"
        )
        + _long_fields("biggestlead biggestscoringrun leadchanges timestied")
        + _long_fields("benchpoints turnoversteam turnoverstotal reboundsteam"),
    )
    + _struct_array_field(
        "game_header", _long_fields("lead_changes times_tied attendance")
    )
    + _struct_array_field(
        "line_score",
        _string_fields("team_abbreviation") + _long_fields("team_timeouts_remaining"),
    )
)
PROFILE_FEED = StructType(_ARRIVAL_FIELDS + PROFILE_LINE.fields)
RATING_FEED = StructType(
    _ARRIVAL_FIELDS
    + _string_fields("season season_type")
    + _long_fields("team_id")
    + _string_fields("team_name")
    + _long_fields("gp w l")
    + _double_fields("w_pct off_rating def_rating net_rating ast_pct ast_to ast_ratio")
    + _double_fields(
        "oreb_pct dreb_pct reb_pct tm_tov_pct efg_pct ts_pct pace pace_per40"
    )
    + _long_fields("poss")
    + _double_fields("pie")
)
LANDED_LINES = StructType(_ARRIVAL_FIELDS + _string_fields("feed file_name line_text"))
LEAGUE_TEAMS = StructType(
    _string_fields("team")
    + _long_fields("team_id")
    + _string_fields("team_name conference division")
)
PAGE_SELECTIONS = StructType(
    _long_fields("selection_id")
    + _string_fields("page_name")
    + _long_fields("player_id gamelog_page")
    + _make_fields("selected_months selected_zones", ArrayType(StringType()))
    + _string_fields("shot_view")
    + _make_fields("selected_players", ArrayType(StringType()))
)

# The 38 standings columns to retain. The feed may contain any subset of them.
STANDINGS_COLUMNS = StructType(
    _long_fields("teamid")
    + _string_fields("teamcity teamname teamslug conference conferencerecord")
    + _long_fields("playoffrank")
    + _string_fields("clinchindicator division divisionrecord")
    + _long_fields("divisionrank")
    + _double_fields("winpct")
    + _long_fields("leaguerank")
    + _string_fields(
        "record home road l10 last10home last10road ot threeptsorless tenptsormore"
    )
    + _long_fields("longhomestreak longroadstreak longwinstreak longlossstreak")
    + _long_fields("currenthomestreak currentroadstreak currentstreak")
    + _double_fields("conferencegamesback divisiongamesback")
    + _long_fields("clinchedconferencetitle clincheddivisiontitle")
    + _long_fields("clinchedplayoffbirth eliminatedconference")
    + _double_fields("points opppoints diffpoints")
)
STANDINGS_FEED = StructType(
    _ARRIVAL_FIELDS + _string_fields("season") + STANDINGS_COLUMNS.fields
)

# Stored tables.

BOX_SCORES = StructType(
    _GAME_FIELDS
    + _string_fields("team")
    + _long_fields("player_id")
    + _string_fields("player_name")
    + _double_fields("min")
    + _long_fields("pts reb ast stl blk tov")
    + _long_fields("fgm fga")
    + _double_fields("fg_pct")
    + _long_fields("fg3m fg3a")
    + _double_fields("fg3_pct")
    + _long_fields("ftm fta")
    + _double_fields("ft_pct")
)
SHOT_CHARTS = StructType(
    _SHOT_ATTEMPT_FIELDS + _long_fields("shot_made") + _string_fields("team")
)
GAME_SUMMARY = StructType(
    _GAME_FIELDS
    + _string_fields("team")
    + _long_fields("pts_paint pts_second_chance pts_off_turnovers pts_fast_break")
    + _long_fields("largest_lead biggest_scoring_run lead_changes times_tied")
    + _long_fields("bench_points turnovers_team turnovers_total rebounds_team")
)
GAME_IDS = StructType(_string_fields("game_id"))
REJECTED_GAMES = StructType(_GAME_FIELDS + _string_fields("reason example"))
PLAYER_INFO = StructType(
    _long_fields("player_id")
    + _string_fields(
        "player_name jersey position height weight country team team_name headshot_url"
    )
)
TEAM_INFO = StructType(LEAGUE_TEAMS.fields + _string_fields("logo_url"))
TEAM_ADVANCED_SEASON = StructType(
    _long_fields("team_id")
    + _string_fields("team_name")
    + _long_fields("games_played wins losses")
    + _double_fields(
        "win_pct off_rating def_rating net_rating ast_pct ast_to ast_ratio"
    )
    + _double_fields("oreb_pct dreb_pct reb_pct tov_pct efg_pct ts_pct pace pace_per40")
    + _long_fields("possessions")
    + _double_fields("pie")
    + _string_fields("season")
)

# Tables written by the quarantine job.

_LINEAGE_FIELDS = _long_fields("arrival_no") + _string_fields("file_name")
NUMBERED_LINES = StructType(
    _LINEAGE_FIELDS + _string_fields("feed") + _long_fields("line_no text_hash")
)
BOX_RECORDS = StructType(_LINEAGE_FIELDS + BOX_LINE.fields)
SHOT_RECORDS = StructType(_LINEAGE_FIELDS + SHOT_LINE.fields)
QUARANTINE = StructType(
    _long_fields("arrival_no") + _string_fields("feed file_name reason line_text")
)
REJECTED_PROFILES = StructType(
    _long_fields("arrival_no player_id") + _string_fields("reason line_text")
)

# Tracking tables for landed files and the responses they contain.

FILES = StructType(
    _string_fields("file_name") + _make_fields("landed_at", TimestampType())
)
PARSED_FILES = StructType(FILES.fields + _long_fields("size parse_no"))
FAILED_RESPONSES = StructType(FILES.fields + _string_fields("game_id reason"))
BOX_RESPONSES = StructType(
    FAILED_RESPONSES.fields + _make_fields("dates", ArrayType(DateType()))
)
GAME_SOURCES = StructType(_string_fields("game_id") + FILES.fields)


def build_parsed_schema(feed_schema: StructType) -> StructType:
    """Extend a text feed's schema with the source file name and parse number."""
    return StructType(
        feed_schema.fields + _string_fields("file_name") + _long_fields("parse_no")
    )


def build_deferred_schema(feed_schema: StructType) -> StructType:
    """Build the schema for game feed rows a stream defers, with ``game_id`` and ``batch_time``."""
    fields = [
        StructField(f.name.replace("gameid", "game_id"), f.dataType)
        for f in feed_schema
    ]
    return StructType(fields + _long_fields("batch_time"))


# Tables maintained by streaming queries.

LANDED_SIDES = StructType(
    _GAME_FIELDS + _string_fields("team") + _long_fields("batch_time")
)
FINAL_POLLS = StructType(_GAME_FIELDS + _make_fields("finished_at", TimestampType()))
GAME_STATUS = StructType(
    _string_fields("game_id")
    + _long_fields("status polls")
    + _make_fields("finished_date", DateType())
    + _make_fields("finished_at", TimestampType())
    + _long_fields("days_to_land")
)
LIVE_SIDE_POINTS = StructType(
    _GAME_FIELDS + _string_fields("team") + _long_fields("pts batch_time")
)
LIVE_TEAM_RECORDS = StructType(
    _string_fields("team")
    + _long_fields("games_played wins scored scored_games allowed allowed_games losses")
    + _double_fields("win_pct avg_pts avg_pts_allowed avg_point_diff")
)
LIVE_PLAYER_FORM = StructType(
    _string_fields("player_name")
    + _long_fields("line_count")
    + _make_fields("last_game_date", DateType())
    + _double_fields("rolling_5_pts rolling_5_reb rolling_5_ast")
    + _double_fields("rolling_10_pts rolling_10_reb rolling_10_ast")
    + _double_fields("rolling_15_pts rolling_15_reb rolling_15_ast")
)
LIVE_SHOT_ZONES = StructType(
    _string_fields("team shot_zone_basic")
    + _long_fields("attempts makes")
    + _double_fields("fg_pct")
)
