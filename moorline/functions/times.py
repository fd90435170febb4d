"""Exact time arithmetic on UTC timestamps stored as ``TIMESTAMP_NTZ``.

Durations are integer microseconds, so sums and threshold comparisons never depend on row order.
No expression uses the session time zone, so results are consistent across sessions.
"""

from collections.abc import Iterable
from datetime import date, timedelta

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(duration: timedelta) -> int:
    """Convert a ``timedelta`` to microseconds."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> str:
    """Convert a ``timedelta`` to a SQL interval that can be added to a timestamp."""
    return f"({_MICROSECOND} * {to_micros(duration)}L)"


def micros_between(start: str, end: str) -> str:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return f"((({end}) - ({start})) div {_MICROSECOND})"


def micros_to_seconds(micros: str) -> str:
    """Convert microseconds to fractional seconds."""
    return f"(({micros}) / 1e6)"


def micros_to_minutes(micros: str) -> str:
    """Convert microseconds to fractional minutes."""
    return f"({micros_to_seconds(micros)} / 60)"


def micros_to_hours(micros: str) -> str:
    """Convert microseconds to fractional hours."""
    return f"({micros_to_seconds(micros)} / 3600)"


def hours_between(start: str, end: str) -> str:
    """Return the fractional hours from ``start`` to ``end``."""
    return micros_to_hours(micros_between(start, end))


def hours_to_micros(hours: str) -> str:
    """Convert fractional hours to whole microseconds; the inverse of :func:`micros_to_hours`."""
    return f"rint(({hours}) * {HOUR})"


def epoch_micros(timestamp: str) -> str:
    """Return the microseconds since the Unix epoch."""
    return micros_between(_EPOCH, timestamp)


def period_number(timestamp: str, period_micros: int) -> str:
    """Return the index of the fixed-width period containing ``timestamp``; 0 starts at the epoch."""
    # Integer division truncates towards zero, so shift the origin before the earliest timestamp.
    offset_periods = 2**58 // period_micros
    shifted = f"{epoch_micros(timestamp)} + {offset_periods * period_micros}L"
    return f"(({shifted}) div {period_micros}L - {offset_periods}L)"


def period_start(period_index: str, period_micros: int) -> str:
    """Return the start timestamp of a period indexed by :func:`period_number`."""
    return f"({_EPOCH} + {_MICROSECOND} * (({period_index}) * {period_micros}L))"


def day_of(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"CAST({timestamp} AS DATE)"


def date_range(start: str, end: str) -> str:
    """Return an array of the dates from ``start`` to ``end``, inclusive."""
    epoch_days = f"sequence(unix_date({day_of(start)}), unix_date({day_of(end)}))"
    return f"transform({epoch_days}, day_number -> date_from_unix_date(day_number))"


def is_in_days(day: str, days: Iterable[date]) -> str:
    """Check whether the date ``day`` is in ``days``."""
    date_literals = ", ".join(f"DATE '{value}'" for value in sorted(days))
    return f"({day} IN ({date_literals}))" if date_literals else "false"
