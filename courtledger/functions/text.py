"""SQL expressions to parse and format playing time, win-loss records, months and zones."""

from __future__ import annotations

from courtledger.functions.numbers import round_to_tenth

# Minutes and seconds, each optionally signed and padded. Anything after a second colon is ignored.
_CLOCK_PATTERN = r"r'^ *[+-]?[0-9]{1,9} *: *[+-]?[0-9]{1,9} *(:|\z)'"
# Wins and losses. Anything after a second hyphen is ignored.
_RECORD_PATTERN = r"r'^ *[0-9]{1,9} *- *[0-9]{1,9} *(-|\z)'"

# The basic court zones and their short labels on charts.
ZONE_LABELS = {
    "Restricted Area": "RA",
    "In The Paint (Non-RA)": "Paint",
    "Mid-Range": "Mid",
    "Left Corner 3": "LC3",
    "Right Corner 3": "RC3",
    "Above the Break 3": "ATB3",
    "Backcourt": "Back",
}


def _split_part_as_int(text: str, separator: str, part_number: int) -> str:
    prefix = f"substring_index({text}, '{separator}', {part_number})"
    return f"CAST(substring_index({prefix}, '{separator}', -1) AS BIGINT)"


def _parse_exact_minutes(clock: str) -> str:
    minutes = f"{_split_part_as_int(clock, ':', 1)} + {_split_part_as_int(clock, ':', 2)} / 60D"
    return f"IF({clock} RLIKE {_CLOCK_PATTERN}, {minutes}, NULL)"


def minutes_status(clock: str) -> str:
    """Classify an ``MM:SS`` string as 'ok', 'malformed', or 'missing' (null or no colon)."""
    return (
        f"CASE WHEN {clock} RLIKE {_CLOCK_PATTERN} THEN 'ok' "
        f"WHEN contains({clock}, ':') THEN 'malformed' ELSE 'missing' END"
    )


def minutes_played(clock: str) -> str:
    """Parse ``MM:SS`` into minutes rounded to one decimal place, or null if it is invalid."""
    return round_to_tenth(_parse_exact_minutes(clock))


def has_played(clock: str) -> str:
    """Check whether ``minutes_played`` is above 0, which requires at least three seconds."""
    return f"{_parse_exact_minutes(clock)} >= 0.05D"


def parse_wins(record: str) -> str:
    """Extract the wins from a ``W-L`` record, or null if the record is invalid."""
    return f"IF({record} RLIKE {_RECORD_PATTERN}, {_split_part_as_int(record, '-', 1)}, NULL)"


def parse_losses(record: str) -> str:
    """Extract the losses from a ``W-L`` record, or null if the record is invalid."""
    return f"IF({record} RLIKE {_RECORD_PATTERN}, {_split_part_as_int(record, '-', 2)}, NULL)"


def format_record(wins: str, losses: str) -> str:
    """Format a win-loss record, such as ``50-32``."""
    return f"concat({wins}, '-', {losses})"


def month_start(day: str) -> str:
    """Truncate a date to the first of the month, which is cheaper to group by than a string."""
    return f"trunc({day}, 'MONTH')"


def month_key(day: str) -> str:
    """Format a date as a sortable month key, such as ``2025-10``."""
    return f"date_format({day}, 'yyyy-MM')"


def month_label(day: str) -> str:
    """Format a date as an English month label, such as ``Oct 2025``."""
    return f"date_format({day}, 'MMM yyyy')"


def zone_label(zone: str) -> str:
    """Map a zone to its short label. Unknown zones are returned unchanged."""
    cases = " ".join(
        f"WHEN '{name}' THEN '{label}'" for name, label in ZONE_LABELS.items()
    )
    return f"CASE {zone} {cases} ELSE {zone} END"
