"""Silences per host: gaps longer than a timeout between consecutive events.

Two views of the same rule:

* :func:`silence_gaps` is exact over any set of events (batch or landed
  stream), whatever order they arrived in; it reduces each host's events
  to first and last times per timeout-wide bucket before pairing, so its
  ordering work grows with hosts x buckets, not with events.
* :class:`SilenceTimer` is a stateful stream processor for early warning:
  per host it keeps the newest event time and an event-time timer at
  ``newest + timeout``. When the watermark passes the timer it emits an
  ``open`` silence; the next event closes it (a ``closed`` row). Events
  older than the newest time of their host are left to the exact view.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.sequence import with_previous

SILENCE_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("silent_from", T.TimestampType()),
    T.StructField("silent_until", T.TimestampType()),
    T.StructField("silent_seconds", T.LongType()),
    T.StructField("status", T.StringType()),
])


def normalized_events(events: DataFrame) -> DataFrame:
    """(host, timestamp) with host trimmed and lower-cased; null host or time left out."""
    return (events.filter(F.col("host").isNotNull() & F.col("timestamp").isNotNull())
            .select(F.lower(F.trim("host")).alias("host"), "timestamp"))


def silence_gaps(events: DataFrame, timeout_seconds: int = 3600) -> DataFrame:
    """Every pair of consecutive distinct event times of a host more than the timeout apart.

    Events are first reduced to the first and last time per host and
    timeout-wide bucket (a partial aggregation, so a host with a third of the
    events shrinks to one row per bucket before any shuffle): two times in
    one bucket are less than the timeout apart, so a silence can only run
    from the last time of a non-empty bucket to the first time of the host's
    next non-empty bucket. Those bucket rows are then paired in time order.
    """
    width = timeout_seconds * 1_000_000
    rows = normalized_events(events)
    bucket = F.floor(F.unix_micros("timestamp") / F.lit(width)).cast("bigint")
    spans = rows.groupBy("host", bucket.alias("_b")).agg(F.min("timestamp").alias("first"),
                                                          F.max("timestamp").alias("last"))
    seq = with_previous(spans.select("host", "first", "last"), ["host"], "first", ["last"])
    gap = F.unix_micros("first") - F.unix_micros("prev_last")
    out = seq.filter(F.col("prev_last").isNotNull() & (gap > F.lit(width)))
    return out.select("host", F.col("prev_last").alias("silent_from"),
                      F.col("first").alias("silent_until"),
                      F.timestamp_diff("SECOND", F.col("prev_last"), F.col("first"))
                      .alias("silent_seconds"))


try:
    from pyspark.sql.streaming.stateful_processor import StatefulProcessor
except ImportError:
    StatefulProcessor = object


def _micros(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


def _ts(micros: int) -> pd.Timestamp:
    return pd.Timestamp(micros * 1000, unit="ns")


class SilenceTimer(StatefulProcessor):
    """Per-host newest event time with an event-time timer at newest + timeout."""

    def __init__(self, timeout_seconds: int = 3600):
        self.timeout = timeout_seconds * 1_000_000

    def init(self, handle) -> None:
        self.handle = handle
        self.newest = handle.getValueState("newest", T.StructType([T.StructField("us", T.LongType())]))

    def _rows(self, host, rows):
        frame = pd.DataFrame(rows, columns=["host", "silent_from", "silent_until",
                                            "silent_seconds", "status"])
        if not rows:
            return frame
        frame["host"] = host
        return frame

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        host = key[0]
        times = sorted({_micros(t) for frame in rows for t in frame["timestamp"] if t is not None})
        last = self.newest.get()[0] if self.newest.exists() else None
        out = []
        for t in times:
            if last is not None and t <= last:
                continue
            if last is not None and t - last > self.timeout:
                out.append((host, _ts(last), _ts(t), (t - last) // 1_000_000, "closed"))
            last = t
        if last is not None:
            for timer in self.handle.listTimers():
                self.handle.deleteTimer(timer)
            self.newest.update((last,))
            self.handle.registerTimer((last + self.timeout) // 1000)
        yield self._rows(host, out)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        host = key[0]
        out = []
        if self.newest.exists():
            last = self.newest.get()[0]
            out.append((host, _ts(last), None, None, "open"))
        yield self._rows(host, out)

    def close(self) -> None:
        return None


def _bucket_spans(timeout_seconds: int):
    """Per input partition: first and last time per (host, timeout-wide bucket)."""
    width = timeout_seconds * 1_000_000_000

    def spans(frames):
        for frame in frames:
            if frame.empty:
                yield frame[["host", "timestamp"]]
                continue
            stamps = pd.to_datetime(frame["timestamp"])
            keys = [frame["host"], stamps.astype("int64") // width]
            grouped = stamps.groupby(keys)
            first, last = grouped.min(), grouped.max()
            hosts = first.index.get_level_values(0)
            yield pd.DataFrame({"host": list(hosts) * 2,
                                "timestamp": list(first.values) + list(last.values)})
    return spans


def silence_timers(events: DataFrame, timeout_seconds: int = 3600, watermark: str = "10 minutes") -> DataFrame:
    """Streaming early warning: open and closed silences per host from a stream of events.

    Each partition of a micro-batch is first reduced to the first and last
    time per (host, timeout-wide bucket) with an Arrow-batched, stateless
    ``mapInPandas``; no silence fits inside one bucket, so the processor sees
    the same gaps while a busy host sends a few rows per bucket to its state.
    """
    reduced = normalized_events(events).mapInPandas(_bucket_spans(timeout_seconds),
                                                    "host string, timestamp timestamp")
    rows = reduced.withWatermark("timestamp", watermark)
    return rows.groupBy("host").transformWithStateInPandas(
        statefulProcessor=SilenceTimer(timeout_seconds), outputStructType=SILENCE_SCHEMA,
        outputMode="Append", timeMode="EventTime")
