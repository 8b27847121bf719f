"""Alert visibility metrics: the alert metric view queried by one dimension.

All measures are computed in one hash aggregation per query; the only
shuffle is of pre-aggregated rows keyed by the dimension.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..operators.metrics import ALERT_MEASURES, ALERT_VISIBILITY
from ..tables import read_table

ALERT_SOURCE_COLUMNS = ["status", "alert_type", "severity", "started_at", "resolved_at",
                        "asset_group_name", "flow_name"]


def alert_view(spark: SparkSession, tables_dir: str, as_of=None):
    alerts = read_table(spark, tables_dir, "alerts").select(*ALERT_SOURCE_COLUMNS)
    return ALERT_VISIBILITY.bind(alerts, as_of)


def alert_metrics_by_severity(spark, tables_dir, as_of=None):
    """Active, silent, degraded, total and resolved alerts, MTTD, blind-spot and longest-gap hours per severity."""
    return alert_view(spark, tables_dir, as_of).query(["severity"], ALERT_MEASURES)


def alert_metrics_by_type(spark, tables_dir, as_of=None):
    """Alert visibility metrics per alert type (silence, degradation)."""
    return alert_view(spark, tables_dir, as_of).query(["alert_type"], ALERT_MEASURES)


def alert_metrics_by_group(spark, tables_dir, as_of=None):
    """Alert visibility metrics per asset group."""
    return alert_view(spark, tables_dir, as_of).query(["asset_group_name"], ALERT_MEASURES)


def alert_metrics_by_flow(spark, tables_dir, as_of=None):
    """Alert visibility metrics per data flow."""
    return alert_view(spark, tables_dir, as_of).query(["flow_name"], ALERT_MEASURES)


def alert_metrics_by_day(spark, tables_dir, as_of=None):
    """Alert visibility metrics per UTC day the alert started."""
    return alert_view(spark, tables_dir, as_of).query(["alert_day"], ALERT_MEASURES)


def alert_metrics_by_week(spark, tables_dir, as_of=None):
    """Alert visibility metrics per week (Monday 00:00 UTC) the alert started."""
    return alert_view(spark, tables_dir, as_of).query(["alert_week"], ALERT_MEASURES)


def alert_metrics_rollup(spark, tables_dir, as_of=None):
    """Metrics for every (severity, alert type) pair, each subtotal and the grand total.

    One cube aggregation: Spark expands each row into the four grouping sets
    map-side and aggregates them in a single shuffle. ``level`` is 1 when
    severity is rolled up plus 2 when alert type is rolled up.
    """
    return alert_view(spark, tables_dir, as_of).query(
        ["severity", "alert_type"], ALERT_MEASURES, grouping="cube", level_name="level")


def active_by_severity_ordered(spark, tables_dir, as_of=None):
    """Active alerts and silent feeds per severity, most active first."""
    return alert_view(spark, tables_dir, as_of).query(
        ["severity"], ["active_alerts", "silent_feeds"], order_by=[("active_alerts", True)])


def weekly_blind_spot_trend(spark, tables_dir, as_of=None):
    """Blind-spot hours and active alerts per week the alerts started, in week order."""
    return alert_view(spark, tables_dir, as_of).query(
        ["alert_week"], ["blind_spot_hours", "active_alerts"], order_by=[("alert_week", False)])


_AS_OF_SQL = "TIMESTAMPTZ '2026-03-30 00:00:00+00'"
_HOURS_SQL = f"date_sub('hour', started_at, coalesce(resolved_at, {_AS_OF_SQL}))"
_MEASURES_SQL = f"""
  count(*) FILTER (WHERE status = 'active') AS active_alerts,
  count(*) FILTER (WHERE status = 'active' AND alert_type = 'silence') AS silent_feeds,
  count(*) FILTER (WHERE status = 'active' AND alert_type = 'degradation') AS degraded_feeds,
  count(*) AS total_alerts,
  count(*) FILTER (WHERE status = 'resolved') AS resolved_alerts,
  avg(date_sub('minute', started_at, resolved_at)) AS mttd_minutes,
  CAST(sum({_HOURS_SQL}) AS BIGINT) AS blind_spot_hours,
  max({_HOURS_SQL}) AS max_gap_hours"""

ALERT_METRICS_BY_SEVERITY_SQL = f"SELECT severity, {_MEASURES_SQL} FROM alerts GROUP BY severity"
ALERT_METRICS_BY_TYPE_SQL = f"SELECT alert_type, {_MEASURES_SQL} FROM alerts GROUP BY alert_type"
ALERT_METRICS_BY_GROUP_SQL = (
    f"SELECT asset_group_name, {_MEASURES_SQL} FROM alerts GROUP BY asset_group_name")
ALERT_METRICS_BY_FLOW_SQL = f"SELECT flow_name, {_MEASURES_SQL} FROM alerts GROUP BY flow_name"
ALERT_METRICS_BY_DAY_SQL = (
    f"SELECT date_trunc('day', started_at AT TIME ZONE 'UTC') AS alert_day, {_MEASURES_SQL} "
    "FROM alerts GROUP BY 1")
ALERT_METRICS_BY_WEEK_SQL = (
    f"SELECT date_trunc('week', started_at AT TIME ZONE 'UTC') AS alert_week, {_MEASURES_SQL} "
    "FROM alerts GROUP BY 1")
ALERT_METRICS_ROLLUP_SQL = (
    "SELECT severity, alert_type, CAST(GROUPING(severity) + 2 * GROUPING(alert_type) AS INTEGER) "
    f"AS level, {_MEASURES_SQL} FROM alerts GROUP BY CUBE (severity, alert_type)")
ACTIVE_BY_SEVERITY_ORDERED_SQL = """
SELECT severity,
  count(*) FILTER (WHERE status = 'active') AS active_alerts,
  count(*) FILTER (WHERE status = 'active' AND alert_type = 'silence') AS silent_feeds
FROM alerts GROUP BY severity ORDER BY active_alerts DESC"""
WEEKLY_BLIND_SPOT_TREND_SQL = f"""
SELECT date_trunc('week', started_at AT TIME ZONE 'UTC') AS alert_week,
  CAST(sum({_HOURS_SQL}) AS BIGINT) AS blind_spot_hours,
  count(*) FILTER (WHERE status = 'active') AS active_alerts
FROM alerts GROUP BY 1 ORDER BY 1"""
