"""Clean raw feed data into the three fact tables.

Each cleaning function takes the ``games`` to process as rows of ``game_id`` and ``game_date``. An
incremental load passes only new games, so rows of stored games are never sorted or written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger import schemas
from courtledger.functions.columns import aggregate_by_key, alias_expressions
from courtledger.functions.numbers import null_if_nan
from courtledger.functions.text import has_played, minutes_played, minutes_status
from courtledger.operators.games import GAME_KEY, filter_to_games
from courtledger.operators.ranking import DeduplicateFn, first_per_key
from courtledger.operators.skew import SemiJoinFn, matching
from courtledger.season import REGULAR_SEASON, Season

LINE_KEY = ("game_id", "player_id")
# The feed has no shot id, so a player's attempts from one location in one second are duplicates.
SHOT_KEY = (
    *LINE_KEY,
    "loc_x",
    "loc_y",
    "period",
    "minutes_remaining",
    "seconds_remaining",
)

# Maps each box_scores column to its source expression in the feed.
_BOX_COLUMNS = {
    "game_id": "gameid",
    "game_date": "game_date",
    "team": "teamtricode",
    "player_id": "personid",
    "player_name": "concat(firstname, ' ', familyname)",
    "min": minutes_played("minutes"),
    "pts": "points",
    "reb": "reboundstotal",
    "ast": "assists",
    "stl": "steals",
    "blk": "blocks",
    "tov": "turnovers",
    "fgm": "fieldgoalsmade",
    "fga": "fieldgoalsattempted",
    "fg_pct": null_if_nan("fieldgoalspercentage"),
    "fg3m": "threepointersmade",
    "fg3a": "threepointersattempted",
    "fg3_pct": null_if_nan("threepointerspercentage"),
    "ftm": "freethrowsmade",
    "fta": "freethrowsattempted",
    "ft_pct": null_if_nan("freethrowspercentage"),
}

# Maps each game_summary measure to its source field in the feed's team entry.
SUMMARY_MEASURES = {
    "pts_paint": "pointsinthepaint",
    "pts_second_chance": "pointssecondchance",
    "pts_off_turnovers": "pointsfromturnovers",
    "pts_fast_break": "pointsfastbreak",
    "largest_lead": "biggestlead",
    "biggest_scoring_run": "biggestscoringrun",
    "lead_changes": "leadchanges",
    "times_tied": "timestied",
    "bench_points": "benchpoints",
    "turnovers_team": "turnoversteam",
    "turnovers_total": "turnoverstotal",
    "rebounds_team": "reboundsteam",
}
# The subset of measures that the game-context layout also reads from the team entry.
CONTEXT_MEASURES = (
    "pts_paint",
    "pts_second_chance",
    "pts_off_turnovers",
    "pts_fast_break",
    "largest_lead",
)


def filter_regular_season(feed: DataFrame, season: Season) -> DataFrame:
    """Filter the feed to rows fetched for the regular season."""
    return feed.filter(
        (F.col("season") == season.label) & (F.col("season_type") == REGULAR_SEASON)
    )


def validate_games(games: DataFrame, box_feed: DataFrame) -> DataFrame:
    """Flag games that have malformed minutes with a rejection ``reason`` and an ``example``.

    One malformed line rejects the whole game. A partial write would mark the game as loaded, and
    no later load would backfill it.
    """
    malformed = aggregate_by_key(
        box_feed.filter(f"{minutes_status('minutes')} = 'malformed'"),
        ["gameid AS game_id", "game_date"],
        {"reason": "'malformed_minutes'", "example": "min(minutes)"},
    )
    return games.select(*GAME_KEY).join(malformed, GAME_KEY, "left")


def rejected_games(validated_games: DataFrame) -> DataFrame:
    """Return the games rejected by ``validate_games``."""
    return validated_games.filter("reason IS NOT NULL").selectExpr(
        *schemas.REJECTED_GAMES.names
    )


def get_valid_lines(
    box_feed: DataFrame, validated_games: DataFrame, match: SemiJoinFn = matching
) -> DataFrame:
    """Return all box-score lines of players who played in valid games, with ``arrival_no``."""
    lines = filter_to_games(
        box_feed, validated_games.filter("reason IS NULL"), "gameid", match
    )
    return lines.filter(has_played("minutes")).selectExpr(
        *alias_expressions(_BOX_COLUMNS), "arrival_no"
    )


def clean_box_scores(
    box_feed: DataFrame,
    validated_games: DataFrame,
    deduplicate: DeduplicateFn = first_per_key,
    match: SemiJoinFn = matching,
) -> DataFrame:
    """Deduplicate valid box-score lines, keeping the earliest per game and player."""
    lines = get_valid_lines(box_feed, validated_games, match)
    return deduplicate(lines, LINE_KEY, ["arrival_no"]).drop("arrival_no")


def get_latest_box_scores(
    box_feed: DataFrame,
    validated_games: DataFrame,
    deduplicate: DeduplicateFn = first_per_key,
    match: SemiJoinFn = matching,
) -> DataFrame:
    """Return the latest valid line per game and player, excluding null player ids."""
    lines = get_valid_lines(box_feed, validated_games, match).filter(
        "player_id IS NOT NULL"
    )
    return deduplicate(lines, LINE_KEY, ["arrival_no DESC"]).drop("arrival_no")


def get_valid_game_teams(box_feed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each game and ``team`` that ``clean_box_scores`` would keep, for every ingested date.

    Reads only the columns it needs. ``extra_columns`` must be constant within a game.
    """
    game_columns = [*GAME_KEY, *extra_columns]
    players = aggregate_by_key(
        box_feed.withColumnRenamed("gameid", "game_id"),
        [*game_columns, "personid"],
        {
            "team": f"min_by(teamtricode, arrival_no) FILTER (WHERE {has_played('minutes')})",
            "malformed": f"any({minutes_status('minutes')} = 'malformed')",
        },
    )
    games = aggregate_by_key(
        players,
        game_columns,
        {"teams": "collect_set(team)", "rejected": "any(malformed)"},
    )
    return games.filter("NOT rejected").selectExpr(
        *game_columns, "explode(teams) AS team"
    )


def _get_distinct_game_teams(box_scores: DataFrame) -> DataFrame:
    return box_scores.select(*GAME_KEY, "team").distinct()


def get_league_game_teams(box_scores: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the league teams in each game's box score, with the ids used by the shot feed."""
    return (
        _get_distinct_game_teams(box_scores)
        .join(F.broadcast(teams), "team")
        .select(*GAME_KEY, "team", "team_id")
    )


def filter_league_shots(
    shot_feed: DataFrame, teams: DataFrame, season: Season
) -> DataFrame:
    """Filter to regular-season shots by league teams and add the ``team`` code."""
    team_codes = F.broadcast(teams.select("team_id", "team"))
    return filter_regular_season(shot_feed, season).join(team_codes, "team_id")


def filter_shots_with_box_scores(
    shots: DataFrame, box_scores: DataFrame, match: SemiJoinFn = matching
) -> DataFrame:
    """Keep the shots from ``filter_league_shots`` whose team appears in the game's box score."""
    return match(shots, _get_distinct_game_teams(box_scores), [*GAME_KEY, "team"])


def clean_shots(
    shots: DataFrame,
    box_scores: DataFrame,
    key: Sequence[str] = SHOT_KEY,
    deduplicate: DeduplicateFn = first_per_key,
    match: SemiJoinFn = matching,
) -> DataFrame:
    """Deduplicate league shots whose team appears in the game's box score, keeping the earliest."""
    deduplicated = deduplicate(
        filter_shots_with_box_scores(shots, box_scores, match), key, ["arrival_no"]
    )
    return deduplicated.withColumnRenamed("shot_made_flag", "shot_made").selectExpr(
        *schemas.SHOT_CHARTS.names
    )


def _explode_team_entries(responses: DataFrame) -> DataFrame:
    entries = responses.selectExpr("*", "posexplode(other_stats) AS (entry_no, entry)")
    return entries.filter("entry IS NOT NULL").selectExpr(
        "*", "entry.teamtricode AS team"
    )


def _alias_entry_measures(names: Sequence[str]) -> list[str]:
    return alias_expressions(
        {name: f"entry.{SUMMARY_MEASURES[name]}" for name in names}
    )


def clean_game_summaries(summary_feed: DataFrame, games: DataFrame) -> DataFrame:
    """Deduplicate summaries, keeping the earliest per game and team."""
    entries = _explode_team_entries(filter_to_games(summary_feed, games)).selectExpr(
        *GAME_KEY,
        "team",
        *_alias_entry_measures(list(SUMMARY_MEASURES)),
        "arrival_no",
        "entry_no",
    )
    deduplicated = first_per_key(
        entries, ["game_id", "team"], ["arrival_no", "entry_no"]
    )
    return deduplicated.drop("arrival_no", "entry_no")


def _get_first_responses(summary_feed: DataFrame, games: DataFrame) -> DataFrame:
    responses = filter_to_games(summary_feed, games).selectExpr(
        "*", "(size(game_header) > 0) IS TRUE AS has_header"
    )
    return first_per_key(responses, ["game_id"])


def find_games_without_header(summary_feed: DataFrame, games: DataFrame) -> DataFrame:
    """Return games that lack context because their first summary response has no header."""
    return (
        _get_first_responses(summary_feed, games)
        .filter("NOT has_header")
        .select(*GAME_KEY)
    )


def build_summaries_with_context(
    summary_feed: DataFrame, games: DataFrame
) -> DataFrame:
    """Build team summaries from each game's first response, adding header fields and timeouts.

    Uses the first header and the team's last line-score entry. All three arrays are in the same
    row, so no join is needed.
    """
    responses = _get_first_responses(summary_feed, games).filter("has_header")
    team_line_scores = "filter(line_score, line -> line.team_abbreviation = team)"
    return _explode_team_entries(responses).selectExpr(
        *GAME_KEY,
        "team",
        *_alias_entry_measures(CONTEXT_MEASURES),
        "game_header[0].lead_changes AS lead_changes",
        "game_header[0].times_tied AS times_tied",
        "game_header[0].attendance AS attendance",
        f"try_element_at({team_line_scores}, -1).team_timeouts_remaining AS timeouts_remaining",
    )


def union_batches(batches: Mapping[str, DataFrame]) -> DataFrame:
    """Union the batches by column name, tagging each row with its batch's ``layout``."""
    tagged_dfs = (
        df.select(F.lit(layout).alias("layout"), "*") for layout, df in batches.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
