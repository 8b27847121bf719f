"""Evaluation jobs over the telemetry table: breaches, silences and the alert lifecycle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import as_of_column, parse_as_of
from ..operators import evaluate as ev
from ..operators.alert_changes import AlertChanges
from ..operators.upsert import AlertStateLog, EvaluatedAlertLog
from ..session import work_path
from ..tables import read_table, table_path


def _telemetry(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "telemetry")


def eval_silence_current(spark, tables_dir, as_of=None) -> DataFrame:
    """Subjects with no heartbeat within their interval before as_of."""
    return ev.silence_current(_telemetry(spark, tables_dir), as_of)


def eval_silence_history(spark, tables_dir) -> DataFrame:
    """Every past gap between consecutive heartbeats longer than the subject's interval."""
    return ev.silence_history(_telemetry(spark, tables_dir))


def eval_volume_breach(spark, tables_dir) -> DataFrame:
    """Volume events below their minimum or above their maximum."""
    return ev.volume_breaches(_telemetry(spark, tables_dir))


def eval_null_rate(spark, tables_dir, max_null_rate: float = ev.DEFAULT_MAX_NULL_RATE) -> DataFrame:
    """Completeness events with a column whose null rate exceeds the threshold."""
    return ev.null_rate_breaches(_telemetry(spark, tables_dir), max_null_rate)


def eval_freshness_breach(spark, tables_dir) -> DataFrame:
    """Freshness events whose newest event is older than the allowed delay."""
    return ev.freshness_breaches(_telemetry(spark, tables_dir))


def eval_alert_lifecycle(spark, tables_dir, as_of=None, alerts_log: str | None = None) -> DataFrame:
    """Alerts (start, end, status) per subject and rule from telemetry up to as_of.

    The lifecycle is computed once and stored; from it the alerts are
    written in the alerts schema to the alert-state log
    at ``alerts_log`` as the batch of this ``as_of``; an alert keeps its id
    across evaluations, so re-evaluating later turns an active alert into a
    resolved one in the log's current view (:func:`current_evaluated_alerts`).
    """
    lifecycle = ev.alert_lifecycle(_telemetry(spark, tables_dir), as_of)
    stored_path = work_path(spark, "alert_lifecycle")
    lifecycle.write.parquet(stored_path)
    stored = spark.read.parquet(stored_path)
    log = AlertStateLog(spark, alerts_log or work_path(spark, "evaluated_alerts"))
    log.append(ev.lifecycle_to_alerts(stored), int(parse_as_of(as_of).timestamp()))
    return stored


def current_evaluated_alerts(spark, alerts_log: str) -> DataFrame:
    """One row per evaluated alert id, its latest state across all evaluations."""
    return AlertStateLog(spark, alerts_log).current()


def alert_change_notifications(spark, tables_dir, as_of=None, root: str | None = None, weeks: int = 1) -> DataFrame:
    """Alerts opened and resolved, with the night whose evaluation first told so.

    The log under ``root`` carries its state from run to run. Here it catches
    up in one run over everything older than ``weeks`` weeks and one run for
    each week since, each reading only the telemetry of its own time.
    """
    log = AlertChanges(spark, root or work_path(spark, "alert_changes"))
    telemetry = _telemetry(spark, tables_dir)
    since = None
    for week in range(weeks, -1, -1):
        night = parse_as_of(as_of).replace(hour=0, minute=0, second=0, microsecond=0) - dt.timedelta(weeks=week)
        new = telemetry.where(F.col("timestamp") <= as_of_column(night))
        log.evaluate(new if since is None else new.where(F.col("timestamp") > as_of_column(since)), night)
        since = night
    return log.current()


def evaluated_alerts_current(spark, tables_dir, as_of=None, root: str | None = None, earlier_hours=(24, 6)) -> DataFrame:
    """Current state of all alerts evaluated from telemetry, over successive evaluations.

    Telemetry is evaluated ``earlier_hours`` before ``as_of`` and at ``as_of``, as a
    scheduler would; each evaluation adds its changes to the log under ``root``,
    which is then compacted. The current alerts are also written as
    ``<root>/alerts.parquet``, so every alert metric runs on ``root``.
    """
    root = (root or work_path(spark, "evaluated_alerts")).rstrip("/")
    telemetry = _telemetry(spark, tables_dir)
    log = EvaluatedAlertLog(spark, f"{root}/alert_log")
    until = parse_as_of(as_of)
    for hours in (*sorted(earlier_hours, reverse=True), 0):
        log.record(ev.lifecycle_to_alerts(ev.alert_lifecycle(telemetry, until - dt.timedelta(hours=hours))))
    log.compact()
    log.current().write.mode("overwrite").parquet(table_path(root, "alerts"))
    return read_table(spark, root, "alerts").select(
        "id", "flow_name", "asset_identifier", F.col("pulse_label").alias("rule"), "alert_type", "severity", "status",
        "started_at", "resolved_at", "pulse_label")


_AS_OF = "TIMESTAMPTZ '2026-03-30 00:00:00+00'"
_SAME = ("a.integration_point IS NOT DISTINCT FROM b.integration_point "
         "AND a.table_name IS NOT DISTINCT FROM b.table_name")

_HEARTBEAT_GAPS = """
hb AS (SELECT integration_point, table_name, "timestamp" AS ts, max(interval_seconds) AS iv
       FROM {src} WHERE type = 'heartbeat' AND "timestamp" IS NOT NULL GROUP BY 1, 2, 3),
seq AS (SELECT *, lag(ts) OVER w AS prev_ts, lag(iv) OVER w AS prev_iv FROM hb
        WINDOW w AS (PARTITION BY integration_point, table_name ORDER BY ts)),
gaps AS (SELECT integration_point, table_name, prev_ts AS gap_start, ts AS gap_end,
                date_sub('second', prev_ts, ts) AS gap_seconds,
                CAST(coalesce(prev_iv, 300) AS INTEGER) AS interval_seconds
         FROM seq
         WHERE prev_ts IS NOT NULL
           AND epoch_us(ts) - epoch_us(prev_ts) > CAST(coalesce(prev_iv, 300) AS BIGINT) * 1000000)"""

_CURRENT_SILENCE = f"""
cur_hb AS (SELECT * FROM {{src}} WHERE type = 'heartbeat' AND "timestamp" <= {_AS_OF}),
cur_last AS (SELECT integration_point, table_name, max("timestamp") AS last FROM cur_hb GROUP BY 1, 2),
cur AS (SELECT a.integration_point, a.table_name, a.last,
               CAST(coalesce(max(b.interval_seconds), 300) AS INTEGER) AS iv
        FROM cur_last a JOIN cur_hb b ON {_SAME} AND b."timestamp" = a.last
        GROUP BY 1, 2, 3),
silent AS (SELECT integration_point, table_name, last AS last_heartbeat, iv AS interval_seconds,
                  date_sub('second', last, {_AS_OF}) AS silent_seconds
           FROM cur WHERE date_sub('second', last, {_AS_OF}) > iv)"""

EVAL_SILENCE_HISTORY_SQL = ("WITH " + _HEARTBEAT_GAPS.format(src="telemetry") + """
SELECT integration_point, table_name, gap_start AT TIME ZONE 'UTC' AS gap_start,
  gap_end AT TIME ZONE 'UTC' AS gap_end, gap_seconds, interval_seconds FROM gaps""")

EVAL_SILENCE_CURRENT_SQL = ("WITH " + _CURRENT_SILENCE.format(src="telemetry") + """
SELECT integration_point, table_name, last_heartbeat AT TIME ZONE 'UTC' AS last_heartbeat,
  interval_seconds, silent_seconds FROM silent""")

EVAL_VOLUME_BREACH_SQL = """
WITH v AS (
  SELECT *, CASE WHEN min_rows IS NOT NULL AND row_count < min_rows THEN 'low'
                 WHEN max_rows IS NOT NULL AND row_count > max_rows THEN 'high' END AS breach
  FROM telemetry WHERE type = 'volume' AND row_count IS NOT NULL)
SELECT integration_point, table_name, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", batch_id,
  row_count, max(min_rows) AS min_rows, max(max_rows) AS max_rows, breach,
  CASE WHEN breach = 'low' THEN 'silence' ELSE 'degradation' END AS alert_type
FROM v WHERE breach IS NOT NULL
GROUP BY integration_point, table_name, "timestamp", batch_id, row_count, breach"""

EVAL_NULL_RATE_SQL = """
WITH c AS (
  SELECT integration_point, table_name, "timestamp", total_rows,
         unnest(map_keys(null_counts)) AS column_name, unnest(map_values(null_counts)) AS null_count
  FROM telemetry
  WHERE type = 'completeness' AND null_counts IS NOT NULL AND total_rows > 0)
SELECT DISTINCT integration_point, table_name, "timestamp" AT TIME ZONE 'UTC' AS "timestamp",
  column_name, null_count, total_rows, CAST(null_count AS DOUBLE) / CAST(total_rows AS DOUBLE) AS null_rate,
  'degradation' AS alert_type
FROM c WHERE CAST(null_count AS DOUBLE) / CAST(total_rows AS DOUBLE) > 0.05"""

EVAL_FRESHNESS_BREACH_SQL = """
WITH f AS (
  SELECT *, coalesce(lag_seconds, date_sub('second', latest_event_time, "timestamp")) AS lag
  FROM telemetry WHERE type = 'freshness' AND max_delay_seconds IS NOT NULL)
SELECT DISTINCT integration_point, table_name, "timestamp" AT TIME ZONE 'UTC' AS "timestamp",
  max_delay_seconds, lag AS lag_seconds, 'degradation' AS alert_type
FROM f WHERE lag IS NOT NULL AND lag > max_delay_seconds"""

EVAL_ALERT_LIFECYCLE_SQL = f"""
WITH t AS (SELECT * FROM telemetry WHERE "timestamp" <= {_AS_OF}),
vol AS (SELECT * FROM t WHERE type = 'volume' AND row_count IS NOT NULL),
fresh AS (SELECT *, coalesce(lag_seconds, date_sub('second', latest_event_time, "timestamp")) AS lag
          FROM t WHERE type = 'freshness' AND max_delay_seconds IS NOT NULL),
r AS (
  SELECT integration_point, table_name, 'volume_low' AS rule, "timestamp" AS ts,
         coalesce(min_rows IS NOT NULL AND row_count < min_rows, false) AS breach FROM vol
  UNION ALL
  SELECT integration_point, table_name, 'volume_high', "timestamp",
         coalesce(max_rows IS NOT NULL AND row_count > max_rows, false) FROM vol
  UNION ALL
  SELECT integration_point, table_name, 'null_rate', "timestamp",
         EXISTS (SELECT 1 FROM unnest(map_values(null_counts)) AS u(v)
                 WHERE CAST(v AS DOUBLE) / CAST(total_rows AS DOUBLE) > 0.05)
  FROM t WHERE type = 'completeness' AND null_counts IS NOT NULL AND total_rows > 0
  UNION ALL
  SELECT integration_point, table_name, 'freshness', "timestamp", lag > max_delay_seconds
  FROM fresh WHERE lag IS NOT NULL),
r2 AS (SELECT integration_point, table_name, rule, ts, bool_or(breach) AS breach
       FROM r WHERE ts IS NOT NULL GROUP BY 1, 2, 3, 4),
s AS (SELECT *, coalesce(lag(breach) OVER (PARTITION BY integration_point, table_name, rule ORDER BY ts),
                         false) AS prev FROM r2),
starts AS (SELECT integration_point, table_name, rule, ts AS started_at,
                  row_number() OVER (PARTITION BY integration_point, table_name, rule ORDER BY ts) AS k
           FROM s WHERE breach AND NOT prev),
ends AS (SELECT integration_point, table_name, rule, ts AS resolved_at,
                row_number() OVER (PARTITION BY integration_point, table_name, rule ORDER BY ts) AS k
         FROM s WHERE NOT breach AND prev),
runs AS (SELECT a.integration_point, a.table_name, a.rule, a.started_at, b.resolved_at
         FROM starts a LEFT JOIN ends b ON {_SAME} AND a.rule = b.rule AND a.k = b.k),
{_HEARTBEAT_GAPS.format(src="t")},
{_CURRENT_SILENCE.format(src="t")},
alerts AS (
  SELECT * FROM runs
  UNION ALL
  SELECT integration_point, table_name, 'silence', gap_start + interval_seconds * INTERVAL 1 SECOND, gap_end
  FROM gaps
  UNION ALL
  SELECT integration_point, table_name, 'silence',
         last_heartbeat + interval_seconds * INTERVAL 1 SECOND, NULL
  FROM silent)
SELECT integration_point, table_name, rule,
  CASE WHEN rule IN ('silence', 'volume_low') THEN 'silence' ELSE 'degradation' END AS alert_type,
  CASE WHEN resolved_at IS NULL THEN 'active' ELSE 'resolved' END AS status,
  started_at AT TIME ZONE 'UTC' AS started_at, resolved_at AT TIME ZONE 'UTC' AS resolved_at
FROM alerts"""
