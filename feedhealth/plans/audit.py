"""Audits of the monitoring itself: its gaps, its delay, and the limits that feeds need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import as_of_column
from ..operators import crossref
from ..operators.sequence import with_previous
from ..tables import read_table


def monitoring_gap_audit(spark, tables_dir, as_of=None) -> DataFrame:
    """Flows that are enabled but uncovered, unobserved or silent without an alert, or disabled but sending.

    One row per flow and finding. Events, telemetry, alerts and coverage are first
    reduced to one row per flow, so the joins are small whatever a feed sends.
    """
    now = as_of_column(as_of)
    since = now - F.expr("INTERVAL 24 HOURS")
    flows = read_table(spark, tables_dir, "flows").select("id", "name", "enabled")
    sending = (read_table(spark, tables_dir, "security_events").where(F.col("timestamp") <= now)
               .groupBy(F.col("feed").alias("name")).agg(F.max("timestamp").alias("last_event_at")))
    observed = (read_table(spark, tables_dir, "telemetry")
                .where((F.col("timestamp") > since) & (F.col("timestamp") <= now))
                .select(F.col("integration_point").alias("name"), F.lit(True).alias("observed")).distinct())
    alerts = read_table(spark, tables_dir, "alerts")
    alerted = (alerts.where((F.col("alert_type") == "silence") & (F.col("status") == "active")
                            & (F.col("started_at") <= now))
               .join(alerts.where(F.col("status") == "resolved").select("id"), "id", "left_anti")
               .select(F.col("flow_name").alias("name"), F.lit(True).alias("alerted")).distinct())
    covered = (read_table(spark, tables_dir, "coverage").groupBy(F.col("flow_id").alias("id"))
               .agg(F.lit(True).alias("covered"), F.collect_set("flow_enabled").alias("said")))

    recent = F.coalesce(F.col("last_event_at") > since, F.lit(False))
    on, off = F.col("enabled"), ~F.col("enabled")
    findings = F.array_compact(F.array(
        F.when(on & F.col("covered").isNull(), "not_covered"),
        F.when(on & F.col("observed").isNull(), "no_telemetry"),
        F.when(on & ~recent & F.col("alerted").isNull(), "silent_without_alert"),
        F.when(off & recent, "disabled_but_sending"),
        F.when(F.array_contains("said", off), "coverage_disagrees")))
    return (flows.join(sending, "name", "left").join(observed, "name", "left").join(alerted, "name", "left")
            .join(covered, "id", "left")
            .select(F.col("id").alias("flow_id"), F.col("name").alias("flow_name"),
                    F.explode(findings).alias("finding"), "last_event_at"))


def silence_detection_delay(spark, tables_dir) -> DataFrame:
    """True time to detect: how long each silence alert's host had been quiet when the alert started."""
    return crossref.silence_delays(read_table(spark, tables_dir, "alerts"),
                                   read_table(spark, tables_dir, "security_events"))


def _seconds_up(start: Column, end: Column) -> Column:
    """Seconds between two times, rounded up to whole ones."""
    return F.ceil((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("bigint")


def feed_limit_baselines(spark, tables_dir) -> DataFrame:
    """Limits for each feed's observers, from its own history.

    Rows an hour (hours without rows count as 0) give ``min_rows`` and
    ``max_rows``, the times between arrivals ``interval_seconds`` and the delays of
    events ``max_delay_seconds``: the 1% point for the minimum, the 99% point for
    the others. Points are read from a table of how often each value occurs, which
    stays small however many rows a feed has.
    """
    events = read_table(spark, tables_dir, "security_events").select("feed", "timestamp", "ingested_at")
    hourly = (events.groupBy("feed", F.floor(F.unix_seconds("ingested_at") / 3600).alias("hour"))
              .agg(F.count(F.lit(1)).alias("value")))
    hours = hourly.groupBy("feed").agg((F.max("hour") - F.min("hour") + 1).alias("hours"),
                                       F.count(F.lit(1)).alias("busy"))
    arrivals = with_previous(events.select("feed", "ingested_at").distinct(), ["feed"], "ingested_at",
                             bucket_seconds=3600).where(F.col("prev_ingested_at").isNotNull())
    late = events.where(F.col("timestamp").isNotNull())

    def occurrences(rows: DataFrame, measure: str, value: Column) -> DataFrame:
        return (rows.groupBy("feed", value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
                .select("feed", F.lit(measure).alias("measure"), "value", "n"))

    quiet = hours.where("hours > busy").select("feed", F.lit("rows").alias("measure"),
                                               F.lit(0).cast("bigint").alias("value"), (F.col("hours") - F.col("busy")).alias("n"))
    values = (occurrences(hourly, "rows", F.col("value")).unionByName(quiet)
              .unionByName(occurrences(arrivals, "interval", _seconds_up(F.col("prev_ingested_at"), F.col("ingested_at"))))
              .unionByName(occurrences(late, "delay", F.greatest(F.lit(0).cast("bigint"),
                                                                 _seconds_up(F.col("timestamp"), F.col("ingested_at"))))))
    measure = Window.partitionBy("feed", "measure")
    ranked = values.select("feed", "measure", "value", F.sum("n").over(measure.orderBy("value")).alias("upto"),
                           F.sum("n").over(measure).alias("total"))

    def point(name: str, percent: int) -> Column:
        reached = (F.col("measure") == name) & (F.col("upto") * 100 >= F.col("total") * percent)
        return F.min(F.when(reached, F.col("value")))

    points = ranked.groupBy("feed").agg(
        point("interval", 99).alias("interval_seconds"), point("rows", 1).alias("min_rows"),
        point("rows", 99).alias("max_rows"), point("delay", 99).alias("max_delay_seconds"))
    return hours.join(points, "feed").select("feed", "hours", "interval_seconds", "min_rows", "max_rows",
                                             "max_delay_seconds")


_AS_OF = "TIMESTAMPTZ '2026-03-30 00:00:00+00'"

MONITORING_GAP_AUDIT_SQL = f"""
WITH sent AS (SELECT feed, max("timestamp") AS last_at FROM security_events
              WHERE "timestamp" <= {_AS_OF} GROUP BY 1),
f AS (SELECT flows.*, last_at, coalesce(last_at > {_AS_OF} - INTERVAL 24 HOUR, false) AS recent
      FROM flows LEFT JOIN sent ON feed = name),
found AS (
  SELECT *, 'not_covered' AS finding FROM f WHERE enabled AND id NOT IN (SELECT flow_id FROM coverage)
  UNION ALL
  SELECT *, 'no_telemetry' FROM f WHERE enabled AND name NOT IN (
    SELECT integration_point FROM telemetry
    WHERE "timestamp" > {_AS_OF} - INTERVAL 24 HOUR AND "timestamp" <= {_AS_OF})
  UNION ALL
  SELECT *, 'silent_without_alert' FROM f WHERE enabled AND NOT recent AND NOT EXISTS (
    SELECT 1 FROM alerts a WHERE a.flow_name = f.name AND alert_type = 'silence' AND status = 'active'
      AND started_at <= {_AS_OF} AND a.id NOT IN (SELECT id FROM alerts WHERE status = 'resolved'))
  UNION ALL
  SELECT *, 'disabled_but_sending' FROM f WHERE NOT enabled AND recent
  UNION ALL
  SELECT *, 'coverage_disagrees' FROM f WHERE EXISTS (
    SELECT 1 FROM coverage c WHERE c.flow_id = f.id AND c.flow_enabled <> f.enabled))
SELECT id AS flow_id, name AS flow_name, finding, last_at AT TIME ZONE 'UTC' AS last_event_at FROM found"""

SILENCE_DETECTION_DELAY_SQL = """
WITH a AS (SELECT id, asset_identifier, min(started_at) AS started_at FROM alerts
           WHERE alert_type = 'silence' GROUP BY 1, 2),
e AS (SELECT DISTINCT lower(trim(host)) AS host, "timestamp" AS ts FROM security_events
      WHERE host IS NOT NULL AND "timestamp" IS NOT NULL),
m AS (SELECT a.*, max(ts) FILTER (WHERE ts <= started_at) AS last_at, min(ts) FILTER (WHERE ts > started_at) AS next_at
      FROM a LEFT JOIN e ON host = lower(trim(asset_identifier)) GROUP BY ALL)
SELECT id, asset_identifier, started_at AT TIME ZONE 'UTC' AS started_at, last_at AT TIME ZONE 'UTC' AS last_event_at,
  date_sub('second', last_at, started_at) AS detection_seconds, next_at AT TIME ZONE 'UTC' AS heard_again_at
FROM m"""

FEED_LIMIT_BASELINES_SQL = """
WITH busy AS (SELECT feed, epoch_us(ingested_at) // 3600000000 AS hour, count(*) AS n FROM security_events GROUP BY 1, 2),
spans AS (SELECT feed, min(hour) AS lo, max(hour) AS hi FROM busy GROUP BY 1),
grid AS (SELECT feed, unnest(range(lo, hi + 1)) AS hour FROM spans),
arrivals AS (SELECT feed, epoch_us(ingested_at) AS ts, lag(epoch_us(ingested_at)) OVER (PARTITION BY feed ORDER BY ingested_at) AS prev
             FROM (SELECT DISTINCT feed, ingested_at FROM security_events)),
vals AS (
  SELECT feed, 'rows' AS kind, coalesce(n, 0) AS v FROM grid LEFT JOIN busy USING (feed, hour)
  UNION ALL
  SELECT feed, 'interval', (ts - prev + 999999) // 1000000 FROM arrivals WHERE prev IS NOT NULL
  UNION ALL
  SELECT feed, 'delay', greatest(0, (epoch_us(ingested_at) - epoch_us("timestamp") + 999999) // 1000000)
  FROM security_events WHERE "timestamp" IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY feed, kind ORDER BY v) AS k, count(*) OVER (PARTITION BY feed, kind) AS n FROM vals)
SELECT feed, count(*) FILTER (WHERE kind = 'rows') AS hours,
  CAST(min(v) FILTER (WHERE kind = 'interval' AND k * 100 >= n * 99) AS BIGINT) AS interval_seconds,
  CAST(min(v) FILTER (WHERE kind = 'rows' AND k * 100 >= n) AS BIGINT) AS min_rows,
  CAST(min(v) FILTER (WHERE kind = 'rows' AND k * 100 >= n * 99) AS BIGINT) AS max_rows,
  CAST(min(v) FILTER (WHERE kind = 'delay' AND k * 100 >= n * 99) AS BIGINT) AS max_delay_seconds
FROM r GROUP BY 1"""
