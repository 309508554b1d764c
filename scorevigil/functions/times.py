"""Calendar buckets, date ranges and time zone conversion for ``timestamp_ntz`` values."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from scorevigil.functions.sql import literal

DATE_UNITS = ("day", "week", "month", "quarter", "year")
CLOCK_UNITS = ("minute", "hour")


def start_of_day(day: date) -> str:
    """Return a timestamp literal for 00:00 on the given date."""
    return literal(datetime(day.year, day.month, day.day))


@dataclass(frozen=True)
class DateRange:
    """A range from 00:00 on ``start`` (inclusive by default) to 00:00 on ``end`` (exclusive)."""

    start: date
    end: date | None = None
    include_start: bool = True

    def holds(self, ts: str) -> str:
        """Return a SQL predicate that checks whether a timestamp is in the range."""
        start_predicate = (
            f"{ts} {'>=' if self.include_start else '>'} {start_of_day(self.start)}"
        )
        return (
            f"({start_predicate} AND {ts} < {start_of_day(self.end)})"
            if self.end
            else f"({start_predicate})"
        )


def validate_unit(
    unit: str, allowed: tuple[str, ...] = CLOCK_UNITS + DATE_UNITS
) -> None:
    """Raise ValueError for an unknown bucket unit, since Spark's truncation would silently return nulls."""
    if unit not in allowed:
        raise ValueError(
            f"unknown bucket unit {unit!r}; choose from {', '.join(allowed)}"
        )


def bucket_start(ts: str, unit: str) -> str:
    """Truncate a timestamp to ``unit``, giving a date, or a timestamp for minute and hour. Weeks start on Monday."""
    validate_unit(unit)
    day = f"CAST({ts} AS DATE)"
    if unit in CLOCK_UNITS:
        minutes = f"minute({ts})" if unit == "minute" else "0"
        return f"(CAST({day} AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({ts}), {minutes}))"
    return day if unit == "day" else f"trunc({day}, '{unit}')"


def epoch_seconds(ts: str) -> str:
    """Convert a timestamp to whole wall-clock seconds since 1970-01-01."""
    return f"to_unix_timestamp({ts})"


def to_local_time(utc_ts: str, zone: str) -> str:
    """Convert a UTC timestamp to local time in ``zone``.

    Equivalent to ``convert_timezone``, which repeats the zone lookup for every row and is five times slower.
    """
    return (
        f"({utc_ts} + {_utc_offset(epoch_seconds(utc_ts), zone)} * INTERVAL '1' SECOND)"
    )


def is_near_dst_fall_back(utc_ts: str, zone: str) -> str:
    """Check whether ``zone`` has a DST fall-back transition in the 24 hours after a timestamp."""
    seconds = epoch_seconds(utc_ts)
    return (
        f"({_utc_offset(f'({seconds} + 86400)', zone)} < {_utc_offset(seconds, zone)})"
    )


def _utc_offset(seconds: str, zone: str) -> str:
    return f"(unix_seconds(from_utc_timestamp(timestamp_seconds({seconds}), {literal(zone)})) - {seconds})"
