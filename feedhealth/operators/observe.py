"""Observer decorators for table functions: report telemetry, return the table unchanged.

Decorate a function that returns a DataFrame; each call reports telemetry
events for the result through an *emitter* and returns the result as is::

    @heartbeat(integration_point="siem-normalized")
    @volume(integration_point="siem-normalized", min_rows=100, asset_column="host")
    def security_events(spark):
        return spark.read.parquet(...)

Decorators stack and keep the function's name (the table name of the
events). Stacked observers are fused: the outermost one computes the
events of the whole stack from one profile, so the data is read once
however many observers there are. Reporting never raises: a failing
observer is logged and the table is still returned. ``observed`` applies
all four kinds at once.

Where the table is written next, its telemetry can come from that write, so
that observing it costs no scan at all::

    with observe.during_write():
        security_events(spark).write.parquet(path)

For a streaming DataFrame nothing can be counted when the table is
defined: volume and freshness report a heartbeat without interval,
completeness reports an event without counts, heartbeat ignores assets.
"""

from __future__ import annotations

import contextvars
import functools
import logging
from dataclasses import dataclass, field
from collections.abc import Callable
from contextlib import contextmanager
from functools import reduce
from typing import Protocol, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import report_time
from .profile import EventRequest, Profile
from .telemetry import event_fields, to_telemetry
from .written_profile import WrittenProfile

logger = logging.getLogger("feedhealth.observe")


class Emitter(Protocol):
    def emit(self, events: DataFrame) -> None: ...


class CollectingEmitter:
    """Keeps emitted event DataFrames (lazy) for inspection or a later union."""

    def __init__(self):
        self.batches: list[DataFrame] = []

    def emit(self, events: DataFrame) -> None:
        self.batches.append(events)

    def events(self) -> DataFrame | None:
        if not self.batches:
            return None
        return functools.reduce(lambda a, b: a.unionByName(b), self.batches)


class TableEmitter:
    """Appends events to a parquet telemetry table partitioned by UTC event date."""

    def __init__(self, path: str):
        self.path = path

    def emit(self, events: DataFrame) -> None:
        (events.withColumn("event_date", F.to_date("timestamp"))
         .write.mode("append").partitionBy("event_date").parquet(self.path))


class UnconfiguredEmitter:
    """Default before :func:`set_default_emitter`: warns once and discards the events."""

    def __init__(self):
        self.warned = False

    def emit(self, events: DataFrame) -> None:
        if not self.warned:
            logger.warning("no telemetry emitter configured; events are discarded")
            self.warned = True


_default: list[Emitter] = [UnconfiguredEmitter()]


def set_default_emitter(emitter: Emitter) -> None:
    _default[0] = emitter


def default_emitter() -> Emitter:
    return _default[0]


def _streaming_event(result: DataFrame, integration_point: str, kind: str, table_name: str,
                     interval_seconds: int | None = None) -> DataFrame:
    one = result.sparkSession.range(1).select(
        *event_fields(integration_point=integration_point, type=kind, timestamp=report_time(),
                      table_name=table_name,
                      interval_seconds=F.lit(interval_seconds).cast("int")))
    return to_telemetry(one)


@dataclass
class _Request:
    kind: str
    integration_point: str
    emitter: Emitter | None
    asset_column: str | None = None
    params: dict = field(default_factory=dict)


#: Requests of the observers wrapping the call in progress, per result DataFrame.
_pending: contextvars.ContextVar = contextvars.ContextVar("feedhealth_observe_pending", default=None)

#: Reports that wait for the writes of a ``during_write`` block.
_deferred: contextvars.ContextVar = contextvars.ContextVar("feedhealth_observe_deferred", default=None)


@contextmanager
def during_write():
    """Report the observers of tables defined and written in this block from those writes.

    Inside, observed table functions return a table that counts itself at its
    next action. Their events are reported when the block ends, unless it ends
    in an error. Observers of single assets need groups, which Spark can't
    count on the way; these profile the table as usual.
    """
    waiting: list[Callable[[], None]] = []
    token = _deferred.set(waiting)
    try:
        yield
    finally:
        _deferred.reset(token)
    for report in waiting:
        report()


def _streaming_events(result: DataFrame, req: _Request, name: str) -> DataFrame:
    if req.kind == "heartbeat":
        return _streaming_event(result, req.integration_point, "heartbeat", name,
                                req.params.get("interval_seconds"))
    if req.kind == "completeness":
        return _streaming_event(result, req.integration_point, "completeness", name)
    return _streaming_event(result, req.integration_point, "heartbeat", name)


def _events_for(result: DataFrame, name: str, requests: list[_Request]) -> DataFrame:
    """Events of all requests on one result."""
    if result.isStreaming:
        return reduce(DataFrame.unionByName, [_streaming_events(result, r, name) for r in requests])
    return reduce(DataFrame.unionByName, [profile.events(reqs) for profile, reqs in _profiles(result, name, requests)])


def _profiles(result: DataFrame, name: str, requests: list[_Request],
              kind: type[Profile] = Profile) -> list[tuple[Profile, list[EventRequest]]]:
    """As few profiles of one result as possible, each with the events to take from it.

    Requests share a profile per asset column; table-level requests join the
    first asset profile (its table row is derived from the per-asset rows),
    so stacked observers read the data once.
    """
    assets = [r.asset_column for r in requests if r.asset_column]
    default_asset = assets[0] if assets else None
    expected = []
    for r in requests:
        for c in r.params.get("expected_columns", ()):
            if c not in expected:
                expected.append(c)
    times = {r.params.get("event_time_column") for r in requests if r.params.get("event_time_column")}
    event_time = times.pop() if len(times) == 1 else None
    as_of = next((r.params["as_of"] for r in requests if r.params.get("as_of") is not None), None)
    missing = next((r.params["missing"] for r in requests
                    if r.params.get("missing", "skip") != "skip"), "skip")
    profiles: dict = {}
    for r in requests:
        asset = r.asset_column or default_asset
        own_time = r.params.get("event_time_column")
        key = (asset, own_time if own_time and own_time != event_time else event_time)
        if key not in profiles:
            profiles[key] = (kind(result, r.integration_point, name, asset_column=asset,
                                  expected_columns=expected, event_time_column=key[1], as_of=as_of,
                                  missing=missing), [])
        profiles[key][1].append(EventRequest(
            r.kind, per_asset=r.asset_column is not None, integration_point=r.integration_point,
            interval_seconds=r.params.get("interval_seconds"), min_rows=r.params.get("min_rows"),
            max_rows=r.params.get("max_rows"), exact=r.params.get("exact", False),
            columns=r.params.get("expected_columns"),
            max_delay_seconds=r.params.get("max_delay_seconds")))
    return list(profiles.values())


def _by_emitter(requests: list[_Request]) -> list[tuple[Emitter | None, list[_Request]]]:
    found: dict = {}
    for r in requests:
        found.setdefault(id(r.emitter), (r.emitter, []))[1].append(r)
    return list(found.values())


def _report(emitter: Emitter | None, name: str, events: Callable[[], DataFrame]) -> None:
    try:
        (emitter or default_emitter()).emit(events())
    except Exception:
        logger.warning("telemetry for %s failed", name, exc_info=True)


def _flush(result, name: str, requests: list[_Request]) -> None:
    for emitter, reqs in _by_emitter(requests):
        _report(emitter, name, lambda: _events_for(result, name, reqs))


def _counting(result: DataFrame, name: str, requests: list[_Request], waiting: list) -> DataFrame:
    """``result`` counting itself at its next action, for reports that wait until then."""
    watched = result
    for emitter, reqs in _by_emitter(requests):
        profiles = _profiles(result, name, reqs, WrittenProfile)
        for profile, _ in profiles:
            watched = profile.watch(watched)
        events = lambda profiles=profiles: reduce(DataFrame.unionByName, [p.events(wanted) for p, wanted in profiles])
        waiting.append(functools.partial(_report, emitter, name, events))
    return watched


def _observer(request: _Request):
    """Wrap a table function; the outermost observer of a stack reports for all of them."""
    def decorator(func):
        @functools.wraps(func)
        def wrapper(*args, **kwargs):
            pending = _pending.get()
            outermost = pending is None
            token = _pending.set([]) if outermost else None
            try:
                result = func(*args, **kwargs)
                _pending.get().append((result, func.__name__, request))
            finally:
                collected = _pending.get()
                if outermost:
                    _pending.reset(token)
            if outermost:
                groups: dict = {}
                for df, name, req in collected:
                    groups.setdefault((id(df), name), (df, name, []))[2].append(req)
                waiting = _deferred.get()
                for df, name, reqs in groups.values():
                    try:
                        if waiting is not None and df is result and not df.isStreaming:
                            result = _counting(df, name, [r for r in reqs if not r.asset_column], waiting)
                            reqs = [r for r in reqs if r.asset_column]
                        _flush(df, name, reqs)
                    except Exception:
                        logger.warning("telemetry for %s failed", name, exc_info=True)
            return result
        return wrapper
    return decorator


def heartbeat(*, integration_point: str, interval_seconds: int = 300,
              asset_column: str | None = None, emitter: Emitter | None = None):
    """One heartbeat for the table, or one per distinct asset (table if none)."""
    return _observer(_Request("heartbeat", integration_point, emitter, asset_column,
                              {"interval_seconds": interval_seconds}))


def volume(*, integration_point: str, min_rows: int = 0, max_rows: int | None = None,
           asset_column: str | None = None, emitter: Emitter | None = None):
    """Row count with its limits, for the table or per asset (no event without assets)."""
    return _observer(_Request("volume", integration_point, emitter, asset_column,
                              {"min_rows": min_rows, "max_rows": max_rows}))


def completeness(*, integration_point: str, expected_columns: Sequence[str] | None = None,
                 asset_column: str | None = None, exact: bool = False, missing: str = "skip",
                 emitter: Emitter | None = None):
    """Null counts of the expected columns and the total row count.

    Expected columns absent from the table are skipped (``missing="skip"``),
    counted as null in every row (``"all_null"``) or make reporting fail and
    be logged (``"error"``).
    """
    return _observer(_Request("completeness", integration_point, emitter, asset_column,
                              {"expected_columns": list(expected_columns or ()), "exact": exact,
                               "missing": missing}))


def freshness(*, integration_point: str, max_delay_seconds: int = 3600,
              asset_column: str | None = None, event_time_column: str | None = None,
              as_of=None, emitter: Emitter | None = None):
    """Delay limit, newest event time and its lag, for the table or per asset."""
    return _observer(_Request("freshness", integration_point, emitter, asset_column,
                              {"max_delay_seconds": max_delay_seconds,
                               "event_time_column": event_time_column, "as_of": as_of}))


def observed(*, integration_point: str, asset_column: str | None = None,
             interval_seconds: int = 300, min_rows: int = 0, max_rows: int | None = None,
             expected_columns: Sequence[str] = (), max_delay_seconds: int = 3600,
             event_time_column: str | None = None, as_of=None, emitter: Emitter | None = None):
    """All four event kinds, per asset when ``asset_column`` is given, in one pass."""
    def decorator(func):
        wrapped = func
        kinds = [freshness(integration_point=integration_point, max_delay_seconds=max_delay_seconds,
                           asset_column=asset_column, event_time_column=event_time_column,
                           as_of=as_of, emitter=emitter),
                 volume(integration_point=integration_point, min_rows=min_rows, max_rows=max_rows,
                        asset_column=asset_column, emitter=emitter),
                 heartbeat(integration_point=integration_point, interval_seconds=interval_seconds,
                           asset_column=asset_column, emitter=emitter)]
        if expected_columns:
            kinds.insert(0, completeness(integration_point=integration_point,
                                         expected_columns=expected_columns,
                                         asset_column=asset_column, emitter=emitter))
        for kind in kinds:
            wrapped = kind(wrapped)
        return wrapped
    return decorator
