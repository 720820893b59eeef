"""Run timestamps and accounting periods.

Jobs take both as arguments and never read the system time themselves. A run therefore uses a
single run date even if it crosses midnight, and can be rerun later with the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from zoneinfo import ZoneInfo

from frostdock.rules import BUSINESS_ZONE


@dataclass(frozen=True)
class RunClock:
    """The timestamp of a run. Naive datetimes are interpreted in the business time zone."""

    moment: datetime

    @classmethod
    def now(cls) -> RunClock:
        return cls(datetime.now(ZoneInfo(BUSINESS_ZONE)))

    @classmethod
    def parse(cls, text: str) -> RunClock:
        return cls(datetime.fromisoformat(text))

    @property
    def wall_time(self) -> datetime:
        if self.moment.tzinfo is None:
            return self.moment
        return self.moment.astimezone(ZoneInfo(BUSINESS_ZONE)).replace(tzinfo=None)

    @property
    def today(self) -> date:
        return self.wall_time.date()


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month, formatted as ``2022-09``."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"month must be 1 to 12, not {self.month}")

    @classmethod
    def parse(cls, text: str) -> Month:
        year, month = text.rsplit("-", 1)
        return cls(int(year), int(month))

    @property
    def first_day(self) -> date:
        return date(self.year, self.month, 1)

    def following(self) -> Month:
        return Month(self.year + self.month // 12, self.month % 12 + 1)

    def preceding(self) -> Month:
        return (
            Month(self.year, self.month - 1)
            if self.month > 1
            else Month(self.year - 1, 12)
        )

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


@dataclass(frozen=True)
class Period:
    """An inclusive range of months from ``first`` to ``last``. An omitted end is unbounded."""

    first: Month | None = None
    last: Month | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(f"period {self} ends before it starts")

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        return cls(Month(year, month), Month(year, month))

    @classmethod
    def parse(cls, text: str) -> Period:
        """Read ``2022-07..2022-09``, ``2022-07..``, ``..2022-09`` or ``..``."""
        first, last = (
            Month.parse(bound) if bound else None for bound in text.split("..")
        )
        return cls(first, last)

    def whole_years(self) -> Period:
        """Return the period expanded to full calendar years."""
        return Period(
            self.first and Month(self.first.year, 1),
            self.last and Month(self.last.year, 12),
        )

    def calendar_months(self) -> list[int]:
        """Return the distinct month numbers (1 to 12) in the period."""
        if not (self.first and self.last):
            return list(range(1, 13))
        num_months = (
            12 * (self.last.year - self.first.year)
            + self.last.month
            - self.first.month
            + 1
        )
        return sorted(
            {(self.first.month + offset - 1) % 12 + 1 for offset in range(num_months)}
        )

    def split_before(self, months: Sequence[Month]) -> list[Period]:
        """Split into consecutive periods, starting a new one at each of ``months`` (ascending)."""
        end_months = [*(month.preceding() for month in months), self.last]
        return [
            Period(first, last)
            for first, last in zip([self.first, *months], end_months)
        ]

    def covers(self, other: Period) -> bool:
        covers_start = not self.first or bool(other.first and self.first <= other.first)
        covers_end = not self.last or bool(other.last and other.last <= self.last)
        return covers_start and covers_end

    def __contains__(self, month: Month) -> bool:
        return self.covers(Period(month, month))

    def __str__(self) -> str:
        return f"{self.first or ''}..{self.last or ''}"


ALL_TIME = Period()

# Defaults for the predefined queries: a fixed run timestamp and the last month closed by then.
DEFAULT_CLOCK = RunClock(
    datetime(2022, 10, 1, 9, tzinfo=ZoneInfo("America/Los_Angeles"))
)
DEFAULT_MONTH = Period.month(2022, 9)
