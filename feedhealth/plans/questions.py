"""Visibility questions an analyst asks, each as a small aggregate query.

Time windows are relative to ``as_of`` and are plain range filters on
``started_at``, so they reach the parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import as_of_column, whole_units
from ..operators.metrics import FEED_HEALTH
from ..schemas import ALERT_COLUMNS
from ..tables import read_table


def _alerts(spark, tables_dir, *cols):
    df = read_table(spark, tables_dir, "alerts")
    return df.select(*cols) if cols else df


def ask_silent_last_24h(spark, tables_dir, as_of=None) -> DataFrame:
    """Feeds that went silent in the 24 hours up to ``as_of``: silence alerts per flow."""
    now = as_of_column(as_of)
    alerts = _alerts(spark, tables_dir, "alert_type", "started_at", "flow_name")
    recent = alerts.filter((F.col("alert_type") == "silence")
                           & (F.col("started_at") >= now - F.expr("INTERVAL 24 HOURS"))
                           & (F.col("started_at") <= now))
    return recent.groupBy("flow_name").agg(
        F.count(F.lit(1)).alias("silence_alerts"),
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"))


def ask_coverage_pct(spark, tables_dir) -> DataFrame:
    """Current coverage: percentage of covered flows that are enabled."""
    coverage = read_table(spark, tables_dir, "coverage").select("flow_enabled")
    return FEED_HEALTH.bind(coverage).query([], ["coverage_pct"])


def ask_longest_gap_month(spark, tables_dir, as_of=None) -> DataFrame:
    """Longest visibility gap (hours) among alerts started this month, up to ``as_of``."""
    now = as_of_column(as_of)
    alerts = _alerts(spark, tables_dir, "started_at", "resolved_at")
    month = alerts.filter((F.col("started_at") >= F.date_trunc("MONTH", now))
                          & (F.col("started_at") <= now))
    return month.agg(
        F.max(whole_units("HOUR", F.col("started_at"),
                          F.coalesce(F.col("resolved_at"), now))).alias("longest_gap_hours"),
        F.count(F.lit(1)).alias("alerts_in_month"))


def ask_active_by_severity(spark, tables_dir) -> DataFrame:
    """Number of active alerts per severity."""
    alerts = _alerts(spark, tables_dir, "status", "severity")
    return (alerts.filter(F.col("status") == "active")
            .groupBy("severity").agg(F.count(F.lit(1)).alias("active_alerts")))


def ask_mttd_week(spark, tables_dir, as_of=None) -> DataFrame:
    """Mean minutes from start to resolution for alerts started this week (Monday UTC)."""
    now = as_of_column(as_of)
    alerts = _alerts(spark, tables_dir, "started_at", "resolved_at")
    week = alerts.filter((F.col("started_at") >= F.date_trunc("WEEK", now))
                         & (F.col("started_at") <= now))
    minutes = whole_units("MINUTE", F.col("started_at"), F.col("resolved_at"))
    return week.agg(F.avg(minutes).alias("mttd_minutes"),
                    F.count(minutes).alias("resolved_alerts"))


def ask_top_blind_spot_groups(spark, tables_dir, as_of=None, k: int = 10) -> DataFrame:
    """The ``k`` asset groups with the most blind-spot hours.

    The per-group aggregate is shuffled once; the top-k is taken per
    partition and merged (no global sort of the groups).
    """
    now = as_of_column(as_of)
    alerts = _alerts(spark, tables_dir, "asset_group_name", "started_at", "resolved_at")
    hours = whole_units("HOUR", F.col("started_at"), F.coalesce(F.col("resolved_at"), now))
    per_group = alerts.groupBy("asset_group_name").agg(
        F.sum(hours).alias("blind_spot_hours"), F.count(F.lit(1)).alias("alerts"))
    order = [F.col("blind_spot_hours").desc_nulls_last(), F.col("asset_group_name").asc_nulls_last()]
    top = per_group.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "asset_group_name", "blind_spot_hours", "alerts")


def ask_silent_trend_30d(spark, tables_dir, as_of=None, days: int = 30) -> DataFrame:
    """Silence alerts started per UTC day over the ``days`` days ending on as_of's day, zero-filled."""
    now = as_of_column(as_of)
    alerts = _alerts(spark, tables_dir, "alert_type", "started_at")
    first_day = F.date_sub(F.to_date(now), days - 1)
    counts = (alerts.filter((F.col("alert_type") == "silence") & (F.col("started_at") <= now)
                            & (F.col("started_at") >= first_day.cast("timestamp")))
              .groupBy(F.to_date("started_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("silence_alerts")))
    calendar = spark.range(1).select(
        F.explode(F.sequence(first_day, F.to_date(now))).alias("day"))
    return (calendar.join(counts, "day", "left")
            .select("day", F.coalesce("silence_alerts", F.lit(0)).cast("bigint").alias("silence_alerts")))


def ask_disabled_flows(spark, tables_dir) -> DataFrame:
    """Covered flows whose enabled flag is false (unknown is not disabled)."""
    coverage = read_table(spark, tables_dir, "coverage")
    return (coverage.filter(F.col("flow_enabled") == F.lit(False))
            .select("flow_id", "flow_name", "asset_group_name", "total_assets"))


def ask_healthy_flow_pct(spark, tables_dir) -> DataFrame:
    """Share of covered flows that are healthy (enabled), with the counts."""
    coverage = read_table(spark, tables_dir, "coverage").select("flow_enabled")
    out = FEED_HEALTH.bind(coverage).query([], ["healthy_flows", "total_flows", "coverage_pct"])
    return out.withColumnRenamed("coverage_pct", "healthy_pct")


def ask_open_high_alerts(spark, tables_dir, as_of=None) -> DataFrame:
    """Unresolved high and critical alerts with the hours they have been open."""
    now = as_of_column(as_of)
    alerts = _alerts(spark, tables_dir, *ALERT_COLUMNS)
    open_high = (alerts.filter((F.col("status") == "active")
                               & F.col("severity").isin("high", "critical"))
                 .dropDuplicates())
    return open_high.select(
        "id", "severity", "alert_type", "flow_name", "asset_group_name", "asset_identifier",
        "started_at", whole_units("HOUR", F.col("started_at"), now).alias("open_hours"))


_AS_OF = "TIMESTAMPTZ '2026-03-30 00:00:00+00'"

ASK_SILENT_LAST_24H_SQL = f"""
SELECT flow_name, count(*) AS silence_alerts,
  min(started_at) AT TIME ZONE 'UTC' AS first_started_at,
  max(started_at) AT TIME ZONE 'UTC' AS last_started_at
FROM alerts
WHERE alert_type = 'silence' AND started_at >= {_AS_OF} - INTERVAL 24 HOUR AND started_at <= {_AS_OF}
GROUP BY flow_name"""
ASK_COVERAGE_PCT_SQL = """
SELECT CAST(count(*) FILTER (WHERE flow_enabled) AS DOUBLE) * 100 / nullif(count(*), 0) AS coverage_pct
FROM coverage"""
ASK_LONGEST_GAP_MONTH_SQL = f"""
SELECT max(date_sub('hour', started_at, coalesce(resolved_at, {_AS_OF}))) AS longest_gap_hours,
  count(*) AS alerts_in_month
FROM alerts
WHERE started_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND started_at <= {_AS_OF}"""
ASK_ACTIVE_BY_SEVERITY_SQL = """
SELECT severity, count(*) AS active_alerts FROM alerts WHERE status = 'active' GROUP BY severity"""
ASK_MTTD_WEEK_SQL = f"""
SELECT avg(date_sub('minute', started_at, resolved_at)) AS mttd_minutes,
  count(resolved_at) AS resolved_alerts
FROM alerts
WHERE started_at >= TIMESTAMPTZ '2026-03-30 00:00:00+00' AND started_at <= {_AS_OF}"""
ASK_TOP_BLIND_SPOT_GROUPS_SQL = f"""
WITH g AS (
  SELECT asset_group_name,
    CAST(sum(date_sub('hour', started_at, coalesce(resolved_at, {_AS_OF}))) AS BIGINT) AS blind_spot_hours,
    count(*) AS alerts
  FROM alerts GROUP BY asset_group_name)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY blind_spot_hours DESC NULLS LAST,
                                 asset_group_name ASC NULLS LAST) AS INTEGER) AS rank,
         asset_group_name, blind_spot_hours, alerts
  FROM g) WHERE rank <= 10"""
ASK_SILENT_TREND_30D_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS day
  FROM generate_series(TIMESTAMP '2026-03-01', TIMESTAMP '2026-03-30', INTERVAL 1 DAY) AS t(d)),
c AS (
  SELECT CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n
  FROM alerts WHERE alert_type = 'silence' AND started_at <= {_AS_OF} GROUP BY 1)
SELECT days.day, coalesce(c.n, 0) AS silence_alerts FROM days LEFT JOIN c ON days.day = c.day"""
ASK_DISABLED_FLOWS_SQL = """
SELECT flow_id, flow_name, asset_group_name, total_assets FROM coverage WHERE flow_enabled = false"""
ASK_HEALTHY_FLOW_PCT_SQL = """
SELECT count(*) FILTER (WHERE flow_enabled) AS healthy_flows, count(*) AS total_flows,
  CAST(count(*) FILTER (WHERE flow_enabled) AS DOUBLE) * 100 / nullif(count(*), 0) AS healthy_pct
FROM coverage"""
ASK_OPEN_HIGH_ALERTS_SQL = f"""
SELECT id, severity, alert_type, flow_name, asset_group_name, asset_identifier,
  started_at AT TIME ZONE 'UTC' AS started_at,
  date_sub('hour', started_at, {_AS_OF}) AS open_hours
FROM (SELECT DISTINCT * FROM alerts WHERE status = 'active' AND severity IN ('high', 'critical'))"""
