"""Time arithmetic on timestamp columns, all in UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Reporting instant used when a job is not given ``as_of``.
DEFAULT_AS_OF = "2026-03-30 00:00:00"


def parse_as_of(as_of: str | dt.datetime | None) -> dt.datetime:
    """Normalise ``as_of`` to a naive UTC ``datetime``."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return as_of
    text = str(as_of).strip().replace("T", " ").replace("Z", "")
    parsed = dt.datetime.fromisoformat(text)
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


def as_of_column(as_of: str | dt.datetime | None) -> Column:
    """``as_of`` as a TIMESTAMP literal (a UTC instant)."""
    moment = parse_as_of(as_of)
    return F.lit(moment.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z").cast("timestamp")


def whole_units(unit: str, start: Column, end: Column) -> Column:
    """Whole ``unit``s from ``start`` to ``end``, truncated toward zero.

    Negative when ``end`` precedes ``start``; null when either is null.
    """
    return F.timestamp_diff(unit, start, end)


def report_time() -> Column:
    """The time a telemetry event is reported: now, in whole seconds."""
    return F.date_trunc("SECOND", F.current_timestamp())
