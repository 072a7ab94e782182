"""Date ranges used as the run windows of loads and refreshes."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

Day = date | str

_ONE_DAY = timedelta(days=1)


def as_date(day: Day | None) -> date:
    """Convert a date or ISO string to a date. ``None`` means today in UTC."""
    if day is None:
        return datetime.now(UTC).date()
    return date.fromisoformat(day) if isinstance(day, str) else day


def months_of(days: Iterable[date]) -> set[date]:
    """Return the distinct month start dates for the given days."""
    return {day.replace(day=1) for day in days}


@dataclass(frozen=True, order=True)
class DayRange:
    """A date range from ``start`` to ``end``, both inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(f"The range {self} ends before it starts")

    @classmethod
    def of(cls, start: Day | None = None, end: Day | None = None) -> DayRange:
        """Create a range from dates or ISO strings. Each bound defaults to today."""
        return cls(as_date(start), as_date(end))

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"

    def __contains__(self, day: date) -> bool:
        return self.start <= day <= self.end

    def isoformat(self) -> tuple[str, str]:
        """Return both bounds as ISO strings, as accepted by :meth:`of`."""
        return self.start.isoformat(), self.end.isoformat()

    def dates(self, granularity: str = "day") -> list[date]:
        """List every date in the range or, for ``"month"``, only the month start dates."""
        if granularity not in ("day", "month"):
            raise ValueError(
                f"Unknown granularity {granularity!r}; expected 'day' or 'month'"
            )
        days = map(
            date.fromordinal, range(self.start.toordinal(), self.end.toordinal() + 1)
        )
        return [day for day in days if granularity == "day" or day.day == 1]

    def whole_months(self) -> DayRange:
        """Return the range expanded to full calendar months."""
        _, last_day = monthrange(self.end.year, self.end.month)
        return DayRange(self.start.replace(day=1), self.end.replace(day=last_day))

    def batches(self, size: int) -> list[DayRange]:
        """Split the range into consecutive batches of ``size`` days. The last may be shorter."""
        if size < 1:
            raise ValueError("A batch needs at least one day")
        days = self.dates()
        return [
            DayRange(days[offset], days[min(offset + size, len(days)) - 1])
            for offset in range(0, len(days), size)
        ]

    def without(self, others: Iterable[DayRange]) -> list[DayRange]:
        """Return the subranges not covered by any of ``others``, oldest first."""
        gaps, start = [], self.start
        for other in sorted(others):
            if other.end < start or other.start > self.end:
                continue
            if other.start > start:
                gaps.append(DayRange(start, other.start - _ONE_DAY))
            if other.end >= self.end:
                return gaps
            start = other.end + _ONE_DAY
        return [*gaps, DayRange(start, self.end)]
