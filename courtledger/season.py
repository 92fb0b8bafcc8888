"""The season and date range that a job covers."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

REGULAR_SEASON = "Regular Season"


@dataclass(frozen=True)
class Season:
    """A season label, as used in the feeds, and an inclusive date range."""

    label: str
    first_day: date
    last_day: date

    def on(self, day: date) -> Season:
        """Return a copy of this season restricted to a single day."""
        return replace(self, first_day=day, last_day=day)

    @property
    def day_count(self) -> int:
        """The number of days in the range; 0 if it ends before it begins."""
        return max((self.last_day - self.first_day).days + 1, 0)

    @property
    def months(self) -> list[date]:
        """The first day of each calendar month that overlaps the range."""
        first, last = (
            day.year * 12 + day.month - 1 for day in (self.first_day, self.last_day)
        )
        return [
            date(month // 12, month % 12 + 1, 1) for month in range(first, last + 1)
        ]


DEFAULT_SEASON = Season("2025-26", date(2025, 10, 22), date(2026, 4, 13))
