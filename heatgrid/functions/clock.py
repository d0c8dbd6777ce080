"""Job clock: every time-relative job takes an explicit ``as_of`` instant."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_instant(value) -> _dt.datetime | None:
    """Parse ``value`` (ISO text, naive UTC or aware datetime) to aware UTC."""
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        dt = value
    else:
        text = str(value).strip().replace(" ", "T")
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        dt = _dt.datetime.fromisoformat(text)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=_dt.timezone.utc)
    return dt.astimezone(_dt.timezone.utc)


def ts_lit(value) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    dt = to_instant(value)
    return F.lit(dt.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


def date_lit(value) -> Column:
    """The UTC calendar date of an instant as a date literal."""
    return F.lit(to_instant(value).date().isoformat()).cast("date")


def utc_date(col) -> Column:
    """UTC calendar date of a timestamp column (sessions run in UTC)."""
    return F.to_date(col)


def hour_of(col) -> Column:
    """Timestamp truncated to its hour."""
    return F.date_trunc("hour", col)


def minus(value, **delta) -> _dt.datetime:
    return to_instant(value) - _dt.timedelta(**delta)


def plus(value, **delta) -> _dt.datetime:
    return to_instant(value) + _dt.timedelta(**delta)


def iso_utc(col) -> Column:
    """ISO-8601 UTC text with a ``Z`` suffix, as JavaScript's toISOString."""
    return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
