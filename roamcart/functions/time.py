"""Timestamp parsing and calendar arithmetic.

All jobs run with the session time zone set to UTC (see `roamcart.session`), so
`to_date` and `date_trunc` give UTC calendar days and months.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(c: str | Column) -> Column:
    """Parse source text (`YYYY-MM-DD HH:MM:SS` or ISO-8601 with `Z`) as a UTC instant.

    The cast runs under ANSI mode, so text that is not a timestamp fails the
    run instead of silently becoming NULL.
    """
    return _col(c).cast("timestamp")


def calendar_day_diff(end: str | Column, start: str | Column) -> Column:
    """Whole calendar days between the UTC dates of two instants, as bigint.

    23:00 to 01:00 the next day is 1, unlike a 24-hour difference.
    """
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("bigint")


def month_start(c: str | Column) -> Column:
    """The instant truncated to the start of its UTC month."""
    return F.date_trunc("month", _col(c))


def trailing_window_value(value: str | Column, ts: str | Column, as_of, days: int) -> Column:
    """The value when `ts >= as_of - days`, else NULL (no upper bound)."""
    lower = instant_literal(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return F.when(_col(ts) >= lower, _col(value))


def to_instant(value) -> _dt.datetime:
    """Normalise a parameter (ISO text or datetime) to a naive UTC datetime."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    text = str(value).strip().replace("Z", "+00:00")
    parsed = _dt.datetime.fromisoformat(text)
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return parsed


def instant_literal(value) -> Column:
    """A timestamp literal for a UTC instant given as text or datetime."""
    return F.lit(to_instant(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def text_date_floor(value) -> str:
    """`YYYY-MM-DD` of the instant: a lower bound for any timestamp text of that day."""
    return to_instant(value).strftime("%Y-%m-%d")


def text_date_ceiling(value) -> str:
    """`YYYY-MM-DD` of the day after the instant: an upper bound for its text."""
    return (to_instant(value) + _dt.timedelta(days=1)).strftime("%Y-%m-%d")
