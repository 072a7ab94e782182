"""Progress tracking for resumable jobs: finished date ranges stored with the target table."""

from typing import Any

from forecourt.periods import DayRange
from forecourt.sources.tables import MonthlyTable

_PROGRESS_KEY = "finished_days"


def get_finished_ranges(table: MonthlyTable) -> list[DayRange]:
    """Return the date ranges recorded as finished, oldest first."""
    return [DayRange.of(start, end) for start, end in table.progress(_PROGRESS_KEY, [])]


def build_progress_update(table: MonthlyTable, date_range: DayRange) -> dict[str, Any]:
    """Build the progress metadata to commit with the write that finishes ``date_range``."""
    return {
        _PROGRESS_KEY: [
            finished.isoformat()
            for finished in sorted({*get_finished_ranges(table), date_range})
        ]
    }
