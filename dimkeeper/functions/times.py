"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

MILLISECOND = 1_000
MINUTE = 60_000 * MILLISECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_div(dividend: str, divisor: int) -> str:
    """Perform exact integer division, rounding towards negative infinity."""
    return f"((({dividend}) - pmod({dividend}, {divisor})) DIV {divisor})"


def utc_day(instant: str) -> str:
    return f"date_from_unix_date(int({floor_div(f'unix_micros({instant})', DAY)}))"


def utc_hour_of_day(instant: str) -> str:
    return f"int(pmod(unix_micros({instant}), {DAY}) DIV {HOUR})"


def millis_between(start: str, end: str) -> str:
    """Compute the milliseconds from ``start`` to ``end``, rounding towards negative infinity."""
    return floor_div(f"unix_micros({end}) - unix_micros({start})", MILLISECOND)


def iso_text(instant: str) -> str:
    """Format a timestamp as an ISO-8601 UTC string, with only as many fractional digits as needed."""
    timestamp_ntz = f"timestampadd(MICROSECOND, unix_micros({instant}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return f"concat(replace(string({timestamp_ntz}), ' ', 'T'), 'Z')"
