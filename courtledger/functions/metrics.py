"""Efficiency, usage and impact formulas.

Unprefixed stat columns are the player's published per-game averages, already rounded to one decimal
place, so every metric can be reproduced from the figures on the page. ``total_`` columns are season
totals.
"""

from __future__ import annotations

from courtledger.functions.numbers import ratio, round_half_up

# The share of free throws that end a possession.
FREE_THROW_WEIGHT = 0.44
GAME_MINUTES = 48
PLAYERS_ON_COURT = 5
SEASON_GAMES = 82
# How far replacement level is below zero, in points per 36 minutes.
REPLACEMENT_GAP = 2
# Net box-score contributions equivalent to one win.
CONTRIBUTIONS_PER_WIN = 30


def shooting_metrics() -> dict[str, str]:
    """Return expressions for seven shooting and ball-handling ratios."""
    shots = f"(fga + {FREE_THROW_WEIGHT}D * fta)"
    plays = f"{shots} + ast + tov"
    ratios = {
        "ts_pct": ratio("pts", f"2 * {shots}"),
        "efg_pct": ratio("fgm + 0.5D * fg3m", "fga"),
        "ast_ratio": ratio("ast", plays),
        "tov_ratio": ratio("tov", plays),
        "three_pt_rate": ratio("fg3a", "fga"),
        "ft_rate": ratio("fta", "fga"),
        "pts_per_shot": ratio("pts", shots),
    }
    return {name: round_half_up(value, 3) for name, value in ratios.items()}


def usage_metrics(game_minutes: int = GAME_MINUTES) -> dict[str, str]:
    """Return expressions for usage rate, points per 100 possessions used and team defensive rating.

    ``possessions`` is the team's season total, while the share of minutes is per game played. Usage
    therefore grows with the share of games played, and can exceed 1.
    """
    poss_used = f"(total_fga + {FREE_THROW_WEIGHT}D * total_fta + total_tov)"
    minute_share = ratio(
        "total_min", f"games_played * {game_minutes * PLAYERS_ON_COURT}"
    )
    return {
        "usg_pct": round_half_up(ratio(poss_used, f"possessions * {minute_share}"), 3),
        "ortg": round_half_up(
            ratio("pts", ratio(poss_used, "games_played")) + " * 100", 1
        ),
        "drtg": round_half_up("def_rating", 1),
    }


def impact_metrics(
    game_minutes: int = GAME_MINUTES, season_games: int = SEASON_GAMES
) -> dict[str, str]:
    """Return box-score estimates of plus-minus, value over replacement and win shares per game."""
    missed_shots = "(fga - fgm)"
    missed_free_throws = "(fta - ftm)"
    positive_terms = "pts + 0.7D * ast + 0.7D * reb + stl + blk"
    negative_terms = f"tov + 0.7D * {missed_shots} + 0.4D * {missed_free_throws}"
    per_36 = ratio(f"({positive_terms}) - ({negative_terms})", "min") + " * 36"
    workload = f"(total_min / {game_minutes}) * (games_played / {season_games})"
    contributions = (
        f"pts + reb + ast + stl + blk - (tov + {missed_shots} + {missed_free_throws})"
    )
    return {
        "bpm_approx": round_half_up(per_36, 2),
        "vorp_approx": round_half_up(f"({per_36} + {REPLACEMENT_GAP}) * {workload}", 2),
        "ws_approx": round_half_up(f"({contributions}) / {CONTRIBUTIONS_PER_WIN}", 2),
    }


def all_metrics() -> dict[str, str]:
    """Return expressions for all 13 metrics, using the default game and season lengths."""
    return shooting_metrics() | usage_metrics() | impact_metrics()
