"""Run context: a timestamp and user, fixed once so they are consistent across all tables a run writes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime


@dataclass(frozen=True)
class Run:
    """A job's run timestamp and audit user. Audit records fall back to the session user if ``user`` is not set."""

    now: datetime
    user: str | None = None

    def __post_init__(self) -> None:
        if self.now.tzinfo is None:
            raise ValueError("A run's time needs a time zone")

    @classmethod
    def starting_now(cls, user: str | None = None) -> Run:
        return cls(datetime.now(UTC), user)

    @property
    def today(self) -> date:
        """The business date: the calendar date of ``now`` in its own time zone."""
        return self.now.date()


# Defaults for the named queries. Jobs and reports require an explicit run timestamp or date.
DEFAULT_RUN = Run(datetime(2025, 5, 31, 23, tzinfo=UTC), "etl")
DEFAULT_DAY = DEFAULT_RUN.today
DEFAULT_LOAD_START = date(2024, 1, 1)
