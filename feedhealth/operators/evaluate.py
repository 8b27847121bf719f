"""Evaluating telemetry into breaches and alerts.

Every rule is a filter or a small aggregation over the telemetry table.
Subjects are (integration_point, table_name). Ordering work per subject
(silence gaps, alert islands) goes through :func:`with_previous`, which
splits each subject's history into time buckets so one noisy subject does
not end up in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import as_of_column, whole_units
from .sequence import with_previous

SUBJECT = ["integration_point", "table_name"]
DEFAULT_INTERVAL = 300
DEFAULT_MAX_NULL_RATE = 0.05


def _micros_between(a: Column, b: Column) -> Column:
    return F.unix_micros(b) - F.unix_micros(a)


def heartbeat_times(telemetry: DataFrame) -> DataFrame:
    """Distinct heartbeat times per subject with the largest interval reported at that time."""
    hb = telemetry.filter((F.col("type") == "heartbeat") & F.col("timestamp").isNotNull())
    return hb.groupBy(*SUBJECT, "timestamp").agg(F.max("interval_seconds").alias("interval_seconds"))


def silence_history(telemetry: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Gaps between consecutive heartbeats of a subject longer than its interval."""
    seq = with_previous(heartbeat_times(telemetry), SUBJECT, "timestamp", ["interval_seconds"],
                        bucket_seconds=bucket_seconds)
    interval = F.coalesce(F.col("prev_interval_seconds"), F.lit(DEFAULT_INTERVAL)).cast("int")
    gaps = seq.filter(F.col("prev_timestamp").isNotNull()
                      & (_micros_between(F.col("prev_timestamp"), F.col("timestamp"))
                         > interval.cast("bigint") * 1_000_000))
    return gaps.select(*SUBJECT, F.col("prev_timestamp").alias("gap_start"),
                       F.col("timestamp").alias("gap_end"),
                       whole_units("SECOND", F.col("prev_timestamp"), F.col("timestamp"))
                       .alias("gap_seconds"),
                       interval.alias("interval_seconds"))


def silence_current(telemetry: DataFrame, as_of=None) -> DataFrame:
    """Subjects whose last heartbeat before as_of is older than their interval.

    Built on :func:`heartbeat_times` (one row per subject and heartbeat time),
    the same aggregation the gap history uses, so the two share one shuffle.
    """
    now = as_of_column(as_of)
    times = heartbeat_times(telemetry).filter(F.col("timestamp") <= now)
    last = times.groupBy(*SUBJECT).agg(F.max(F.struct("timestamp", "interval_seconds")).alias("_last"))
    interval = F.coalesce(F.col("_last.interval_seconds"), F.lit(DEFAULT_INTERVAL)).cast("int")
    silent = whole_units("SECOND", F.col("_last.timestamp"), now)
    out = last.select(*SUBJECT, F.col("_last.timestamp").alias("last_heartbeat"),
                      interval.alias("interval_seconds"), silent.alias("silent_seconds"))
    return out.filter(F.col("silent_seconds") > F.col("interval_seconds"))


def _volume_breach() -> Column:
    return (F.when(F.col("min_rows").isNotNull() & (F.col("row_count") < F.col("min_rows")), "low")
            .when(F.col("max_rows").isNotNull() & (F.col("row_count") > F.col("max_rows")), "high"))


def volume_breaches(telemetry: DataFrame) -> DataFrame:
    """Volume below its minimum (breach 'low', a silence) or above its maximum ('high')."""
    vol = telemetry.filter((F.col("type") == "volume") & F.col("row_count").isNotNull())
    flagged = vol.withColumn("breach", _volume_breach()).filter(F.col("breach").isNotNull())
    keys = [*SUBJECT, "timestamp", "batch_id", "row_count", "breach"]
    out = flagged.groupBy(*keys).agg(F.max("min_rows").alias("min_rows"),
                                     F.max("max_rows").alias("max_rows"))
    alert_type = F.when(F.col("breach") == "low", "silence").otherwise("degradation")
    return out.select(*SUBJECT, "timestamp", "batch_id", "row_count", "min_rows", "max_rows",
                      "breach", alert_type.alias("alert_type"))


def _null_rate_rows(telemetry: DataFrame) -> DataFrame:
    return telemetry.filter((F.col("type") == "completeness") & F.col("null_counts").isNotNull()
                            & (F.col("total_rows") > 0))


def null_rate_breaches(telemetry: DataFrame, max_null_rate: float = DEFAULT_MAX_NULL_RATE) -> DataFrame:
    """Columns whose null rate in a completeness event exceeds ``max_null_rate``."""
    rows = _null_rate_rows(telemetry).select(
        *SUBJECT, "timestamp", "total_rows", F.explode("null_counts").alias("column_name", "null_count"))
    rate = F.col("null_count").cast("double") / F.col("total_rows").cast("double")
    flagged = rows.withColumn("null_rate", rate).filter(F.col("null_rate") > F.lit(max_null_rate))
    return flagged.select(*SUBJECT, "timestamp", "column_name", "null_count", "total_rows",
                          "null_rate", F.lit("degradation").alias("alert_type")).distinct()


def _freshness_lag() -> Column:
    return F.coalesce(F.col("lag_seconds"),
                      whole_units("SECOND", F.col("latest_event_time"), F.col("timestamp")))


def freshness_breaches(telemetry: DataFrame) -> DataFrame:
    """Freshness events whose newest data is older than the allowed delay."""
    rows = telemetry.filter((F.col("type") == "freshness") & F.col("max_delay_seconds").isNotNull())
    lag = _freshness_lag()
    flagged = rows.withColumn("_lag", lag).filter(
        F.col("_lag").isNotNull() & (F.col("_lag") > F.col("max_delay_seconds")))
    return flagged.select(*SUBJECT, "timestamp", "max_delay_seconds",
                          F.col("_lag").alias("lag_seconds"),
                          F.lit("degradation").alias("alert_type")).distinct()


def rule_rows(telemetry: DataFrame, max_null_rate: float) -> DataFrame:
    """(subject, rule, timestamp, breach) for every evaluated row of the run-based rules.

    One projection of the telemetry yields the rows of all four rules (an
    array of per-rule structs, exploded), so the table is read once.
    """
    kind = F.col("type")
    rc, lo, hi = F.col("row_count"), F.col("min_rows"), F.col("max_rows")
    is_volume = (kind == "volume") & rc.isNotNull()
    is_nulls = (kind == "completeness") & F.col("null_counts").isNotNull() & (F.col("total_rows") > 0)
    lag = _freshness_lag()
    is_fresh = (kind == "freshness") & F.col("max_delay_seconds").isNotNull() & lag.isNotNull()
    # The largest null count decides whether any column's rate is over the limit.
    rate_breach = (F.array_max(F.map_values("null_counts")).cast("double")
                   / F.col("total_rows").cast("double")) > F.lit(max_null_rate)

    def rule(name, cond, breach):
        return F.when(cond, F.struct(F.lit(name).alias("rule"),
                                     F.coalesce(breach, F.lit(False)).alias("breach")))

    rules = F.array(
        rule("volume_low", is_volume, lo.isNotNull() & (rc < lo)),
        rule("volume_high", is_volume, hi.isNotNull() & (rc > hi)),
        rule("null_rate", is_nulls, rate_breach),
        rule("freshness", is_fresh, lag > F.col("max_delay_seconds")))
    rows = (telemetry.filter(F.col("timestamp").isNotNull()
                             & kind.isin("volume", "completeness", "freshness"))
            .select(*SUBJECT, "timestamp", F.explode(rules).alias("_r"))
            .filter(F.col("_r").isNotNull()).select(*SUBJECT, "timestamp", "_r.*"))
    return rows.groupBy(*SUBJECT, "rule", "timestamp").agg(F.bool_or("breach").alias("breach"))


def _islands(rows: DataFrame, bucket_seconds: int) -> DataFrame:
    """Maximal runs of breaching rows: start at the first, resolve at the next non-breaching row.

    Run starts (breach after no breach) and ends (no breach after breach)
    alternate in time, so the row before an end, among starts and ends, is
    its start; a run is still open when the last of them is a start. Both
    steps are bucketed or aggregated, never one task per subject.
    """
    keys = [*SUBJECT, "rule"]
    seq = with_previous(rows, keys, "timestamp", ["breach"], bucket_seconds=bucket_seconds)
    prev = F.coalesce(F.col("prev_breach"), F.lit(False))
    edges = seq.filter(F.col("breach") != prev).select(*keys, "timestamp", F.col("breach").alias("is_start"))
    paired = with_previous(edges, keys, "timestamp", ["is_start"], bucket_seconds=bucket_seconds)
    closed = paired.filter(~F.col("is_start")).select(
        *keys, F.col("prev_timestamp").alias("started_at"), F.col("timestamp").alias("resolved_at"))
    last = edges.groupBy(*keys).agg(F.max(F.struct("timestamp", "is_start")).alias("_last"))
    still_open = last.filter(F.col("_last.is_start")).select(
        *keys, F.col("_last.timestamp").alias("started_at"),
        F.lit(None).cast("timestamp").alias("resolved_at"))
    return closed.unionByName(still_open)


def alert_lifecycle(telemetry: DataFrame, as_of=None, max_null_rate: float = DEFAULT_MAX_NULL_RATE,
                    bucket_seconds: int = 3600) -> DataFrame:
    """Alerts with start, end and status per subject and rule, from telemetry up to ``as_of``.

    Rules: ``silence`` (heartbeat gaps and current silences), ``volume_low``,
    ``volume_high``, ``null_rate`` and ``freshness``.
    """
    upto = telemetry.filter(F.col("timestamp") <= as_of_column(as_of))
    return lifecycle_of_points(rule_rows(upto, max_null_rate), upto, as_of, bucket_seconds)


def lifecycle_of_points(rows: DataFrame, heartbeats: DataFrame, as_of=None, bucket_seconds: int = 3600) -> DataFrame:
    """The alerts of evaluated ``rows`` (subject, rule, timestamp, breach) and ``heartbeats``, none later than ``as_of``."""
    runs = _islands(rows, bucket_seconds)
    gaps = silence_history(heartbeats, bucket_seconds).select(
        *SUBJECT, F.lit("silence").alias("rule"),
        (F.col("gap_start") + F.make_dt_interval(secs=F.col("interval_seconds"))).alias("started_at"),
        F.col("gap_end").alias("resolved_at"))
    current = silence_current(heartbeats, as_of).select(
        *SUBJECT, F.lit("silence").alias("rule"),
        (F.col("last_heartbeat") + F.make_dt_interval(secs=F.col("interval_seconds"))).alias("started_at"),
        F.lit(None).cast("timestamp").alias("resolved_at"))
    alerts = reduce(DataFrame.unionByName, [runs, gaps, current])
    alert_type = F.when(F.col("rule").isin("silence", "volume_low"), "silence").otherwise("degradation")
    status = F.when(F.col("resolved_at").isNull(), "active").otherwise("resolved")
    return alerts.select(*SUBJECT, "rule", alert_type.alias("alert_type"), status.alias("status"),
                         "started_at", "resolved_at")


def lifecycle_to_alerts(lifecycle: DataFrame, tenant_id: str = "default") -> DataFrame:
    """Shape evaluated alerts like the alerts resource, with a stable id per (subject, rule, start)."""
    key = F.to_json(F.struct(*SUBJECT, "rule", F.unix_micros("started_at").alias("started_at")))
    severity = F.when(F.col("rule") == "silence", "high").otherwise("medium")
    return lifecycle.select(
        F.sha2(key, 256).substr(1, 32).alias("id"),
        F.concat(F.lit("fp-"), F.col("integration_point")).alias("flow_pulse_id"),
        F.col("table_name").alias("asset_id"), "status", "alert_type", severity.alias("severity"),
        "started_at", "resolved_at", F.lit(tenant_id).alias("tenant_id"),
        F.col("table_name").alias("asset_identifier"), F.col("rule").alias("pulse_label"),
        F.col("integration_point").alias("flow_name"),
        F.lit(None).cast("string").alias("asset_group_name"))
