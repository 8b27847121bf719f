"""Feed-health views that combine coverage, alerts and raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.crossref import host_key
from ..tables import read_table


def flow_blind_asset_share(spark, tables_dir) -> DataFrame:
    """Per covered flow: active alerts, distinct assets with an active alert, and their share.

    Alerts are aggregated per flow name before they meet the coverage table,
    so the join sees one row per flow on each side.
    """
    alerts = read_table(spark, tables_dir, "alerts").select("status", "flow_name", "asset_identifier")
    per_flow = (alerts.filter((F.col("status") == "active") & F.col("flow_name").isNotNull())
                .groupBy("flow_name").agg(F.count(F.lit(1)).alias("active_alerts"),
                                          F.count_distinct("asset_identifier").alias("blind_assets")))
    coverage = read_table(spark, tables_dir, "coverage").select(
        "flow_id", "flow_name", "asset_group_name", "total_assets")
    joined = coverage.join(per_flow, "flow_name", "left")
    blind = F.coalesce(F.col("blind_assets"), F.lit(0))
    pct = F.when(F.col("total_assets") > 0, blind.cast("double") * 100 / F.col("total_assets"))
    return joined.select("flow_id", "flow_name", "asset_group_name", "total_assets",
                         F.coalesce(F.col("active_alerts"), F.lit(0)).alias("active_alerts"),
                         blind.alias("blind_assets"), pct.alias("blind_pct"))


def host_daily_volume_drop(spark, tables_dir, min_drop_pct: float = 80.0, days: int = 7) -> DataFrame:
    """Host-days whose event count fell at least ``min_drop_pct`` below the host's trailing average.

    The baseline is the host's events over the ``days`` calendar days before
    (days without events count as zero) divided by ``days``. Days on which a
    host sent nothing are reported with zero events, up to the last day on which
    any event arrived. Windows run over one row per host and day, so a busy host
    is one small partition.
    """
    table = read_table(spark, tables_dir, "security_events")
    last_day = table.agg(F.to_date(F.max("ingested_at")).alias("last_day"))
    events = table.select("host", "timestamp")
    daily = (events.filter(F.col("host").isNotNull() & F.col("timestamp").isNotNull())
             .groupBy(host_key("host").alias("host"), F.to_date("timestamp").alias("day"))
             .agg(F.count(F.lit(1)).alias("events")))
    silent = (daily.select("host", F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))).alias("day"))
              .distinct().join(F.broadcast(last_day), F.col("day") <= F.col("last_day"))
              .select("host", "day", F.lit(0).cast("long").alias("events")))
    daily = daily.unionByName(silent).groupBy("host", "day").agg(F.sum("events").alias("events"))
    day_number = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    trailing = Window.partitionBy("host").orderBy("_n").rangeBetween(-days, -1)
    with_base = (daily.withColumn("_n", day_number)
                 .withColumn("baseline", F.coalesce(F.sum("events").over(trailing), F.lit(0))
                             .cast("double") / days))
    drop = (1 - F.col("events").cast("double") / F.col("baseline")) * 100
    return (with_base.filter(F.col("baseline") > 0).withColumn("drop_pct", drop)
            .filter(F.col("drop_pct") >= min_drop_pct)
            .select("host", "day", "events", "baseline", "drop_pct"))


FLOW_BLIND_ASSET_SHARE_SQL = """
WITH f AS (
  SELECT flow_name, count(*) AS active_alerts, count(DISTINCT asset_identifier) AS blind_assets
  FROM alerts WHERE status = 'active' AND flow_name IS NOT NULL GROUP BY flow_name)
SELECT c.flow_id, c.flow_name, c.asset_group_name, c.total_assets,
  coalesce(f.active_alerts, 0) AS active_alerts, coalesce(f.blind_assets, 0) AS blind_assets,
  CASE WHEN c.total_assets > 0 THEN CAST(coalesce(f.blind_assets, 0) AS DOUBLE) * 100 / c.total_assets END
    AS blind_pct
FROM coverage c LEFT JOIN f ON c.flow_name = f.flow_name"""

HOST_DAILY_VOLUME_DROP_SQL = """
WITH d AS (
  SELECT lower(trim(host)) AS host, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events
  FROM security_events WHERE host IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2),
a AS (
  SELECT host, day, CAST(sum(events) AS BIGINT) AS events FROM (
    SELECT * FROM d
    UNION ALL
    SELECT DISTINCT host, day + CAST(n AS INTEGER), 0 FROM d, range(1, 8) AS r(n)
    WHERE day + CAST(n AS INTEGER) <= (SELECT CAST(max(ingested_at) AT TIME ZONE 'UTC' AS DATE) FROM security_events))
  GROUP BY host, day),
b AS (
  SELECT *, CAST(coalesce(sum(events) OVER (PARTITION BY host ORDER BY day
                 RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS DOUBLE) / 7
    AS baseline
  FROM a)
SELECT host, day, events, baseline, (1 - CAST(events AS DOUBLE) / baseline) * 100 AS drop_pct
FROM b WHERE baseline > 0 AND (1 - CAST(events AS DOUBLE) / baseline) * 100 >= 80"""


def telemetry_subject_health(spark, tables_dir, as_of=None, max_null_rate: float = 0.05) -> DataFrame:
    """Current state of every (integration point, subject) from its latest telemetry up to as_of.

    One aggregation per subject keeps the latest event of each type (the
    greatest (timestamp, values) struct, so ties resolve the same way on any
    run); flags follow the evaluation rules: silent (last heartbeat older than
    its interval, or volume below its minimum), degraded (volume above its
    maximum, a null rate above the limit, or stale data), else healthy.
    """
    from ..functions.time import as_of_column, whole_units

    now = as_of_column(as_of)
    tel = read_table(spark, tables_dir, "telemetry").filter(F.col("timestamp") <= now)
    kind = F.col("type")
    lag = F.coalesce(F.col("lag_seconds"),
                     whole_units("SECOND", F.col("latest_event_time"), F.col("timestamp")))
    rate = (F.array_max(F.map_values("null_counts")).cast("double")
            / F.col("total_rows").cast("double"))
    per = tel.groupBy("integration_point", "table_name").agg(
        F.max("timestamp").alias("last_seen"),
        F.max(F.when(kind == "heartbeat", F.struct("timestamp", "interval_seconds"))).alias("hb"),
        F.max(F.when((kind == "volume") & F.col("row_count").isNotNull(),
                     F.struct("timestamp", "row_count", "min_rows", "max_rows"))).alias("vol"),
        F.max(F.when((kind == "completeness") & F.col("null_counts").isNotNull()
                     & (F.col("total_rows") > 0), F.struct("timestamp", rate.alias("rate")))).alias("nul"),
        F.max(F.when((kind == "freshness") & F.col("max_delay_seconds").isNotNull() & lag.isNotNull(),
                     F.struct("timestamp", lag.alias("lag"), "max_delay_seconds"))).alias("fre"))
    interval = F.coalesce(F.col("hb.interval_seconds"), F.lit(300))
    silent = whole_units("SECOND", F.col("hb.timestamp"), now) > interval
    volume_breach = (F.when(F.col("vol.row_count") < F.col("vol.min_rows"), "low")
                     .when(F.col("vol.row_count") > F.col("vol.max_rows"), "high"))
    high_nulls = F.col("nul.rate") > F.lit(max_null_rate)
    stale = F.col("fre.lag") > F.col("fre.max_delay_seconds")
    status = (F.when(F.coalesce(silent, F.lit(False)) | (volume_breach == "low"), "silent")
              .when((volume_breach == "high") | F.coalesce(high_nulls, F.lit(False))
                    | F.coalesce(stale, F.lit(False)), "degraded")
              .otherwise("healthy"))
    return per.select(
        "integration_point", "table_name", "last_seen", F.col("hb.timestamp").alias("last_heartbeat"),
        silent.alias("silent"), F.col("vol.row_count").alias("last_row_count"),
        volume_breach.alias("volume_breach"), F.col("nul.rate").alias("max_null_rate"),
        F.col("fre.lag").alias("lag_seconds"), stale.alias("stale"), status.alias("status"))


_LATEST = """
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY integration_point, table_name
                                             ORDER BY "timestamp" DESC, {order}) AS rn
                 FROM t WHERE {cond}) WHERE rn = 1"""

TELEMETRY_SUBJECT_HEALTH_SQL = """
WITH t AS (
  SELECT *, coalesce(lag_seconds, date_sub('second', latest_event_time, "timestamp")) AS lag,
    CAST(list_max(map_values(null_counts)) AS DOUBLE) / CAST(total_rows AS DOUBLE) AS rate
  FROM telemetry WHERE "timestamp" <= TIMESTAMPTZ '2026-03-30 00:00:00+00'),
s AS (SELECT integration_point, table_name, max("timestamp") AS last_seen FROM t GROUP BY 1, 2),
hb AS (""" + _LATEST.format(order="interval_seconds DESC NULLS LAST", cond="type = 'heartbeat'") + """),
vol AS (""" + _LATEST.format(order="row_count DESC NULLS LAST, min_rows DESC NULLS LAST, max_rows DESC NULLS LAST",
                             cond="type = 'volume' AND row_count IS NOT NULL") + """),
nul AS (""" + _LATEST.format(order="rate DESC NULLS LAST",
                             cond="type = 'completeness' AND null_counts IS NOT NULL AND total_rows > 0") + """),
fre AS (""" + _LATEST.format(order="lag DESC NULLS LAST, max_delay_seconds DESC NULLS LAST",
                             cond="type = 'freshness' AND max_delay_seconds IS NOT NULL AND lag IS NOT NULL") + """),
j AS (
  SELECT s.*, hb."timestamp" AS last_heartbeat,
    date_sub('second', hb."timestamp", TIMESTAMPTZ '2026-03-30 00:00:00+00') > coalesce(hb.interval_seconds, 300)
      AS silent,
    vol.row_count AS last_row_count,
    CASE WHEN vol.row_count < vol.min_rows THEN 'low' WHEN vol.row_count > vol.max_rows THEN 'high' END
      AS volume_breach,
    nul.rate AS max_null_rate, fre.lag AS lag_seconds, fre.lag > fre.max_delay_seconds AS stale
  FROM s
  LEFT JOIN hb ON s.integration_point = hb.integration_point AND s.table_name = hb.table_name
  LEFT JOIN vol ON s.integration_point = vol.integration_point AND s.table_name = vol.table_name
  LEFT JOIN nul ON s.integration_point = nul.integration_point AND s.table_name = nul.table_name
  LEFT JOIN fre ON s.integration_point = fre.integration_point AND s.table_name = fre.table_name)
SELECT integration_point, table_name, last_seen AT TIME ZONE 'UTC' AS last_seen,
  last_heartbeat AT TIME ZONE 'UTC' AS last_heartbeat, silent, last_row_count, volume_breach,
  max_null_rate, lag_seconds, stale,
  CASE WHEN coalesce(silent, false) OR volume_breach = 'low' THEN 'silent'
       WHEN volume_breach = 'high' OR coalesce(max_null_rate > 0.05, false) OR coalesce(stale, false)
       THEN 'degraded' ELSE 'healthy' END AS status
FROM j"""


def alert_reopen_by_flow(spark, tables_dir, window_minutes: int = 60) -> DataFrame:
    """Per flow: alerts, and those that re-open within ``window_minutes`` of the previous resolution.

    Alerts are keyed by asset (trimmed, lower-cased) and alert type; repeated
    states of one start collapse to one alert (latest resolution, largest
    flow name). An alert re-opens when it starts at or after the previous
    alert of its key resolved and at most ``window_minutes`` later: the
    flapping that makes an alert feed noisy. Ordering per key uses hourly
    buckets, so one flapping asset is not one task.
    """
    from ..operators.sequence import with_previous

    alerts = read_table(spark, tables_dir, "alerts").select(
        "asset_identifier", "alert_type", "started_at", "resolved_at", "flow_name")
    keyed = (alerts.filter(F.col("asset_identifier").isNotNull() & F.col("alert_type").isNotNull()
                           & F.col("started_at").isNotNull())
             .groupBy(host_key("asset_identifier").alias("asset"), "alert_type", "started_at")
             .agg(F.max("resolved_at").alias("resolved_at"), F.max("flow_name").alias("flow_name")))
    seq = with_previous(keyed, ["asset", "alert_type"], "started_at", ["resolved_at"],
                        bucket_seconds=3600)
    after = F.unix_micros("started_at") - F.unix_micros("prev_resolved_at")
    reopened = (F.col("prev_resolved_at").isNotNull() & (after >= 0)
                & (after <= F.lit(window_minutes * 60 * 1_000_000)))
    per_flow = seq.groupBy("flow_name").agg(F.count(F.lit(1)).alias("alerts"),
                                            F.count_if(reopened).alias("reopened"))
    return per_flow.withColumn("reopen_pct",
                               F.col("reopened").cast("double") * 100 / F.col("alerts"))


ALERT_REOPEN_BY_FLOW_SQL = """
WITH k AS (
  SELECT lower(trim(asset_identifier)) AS asset, alert_type, started_at,
    max(resolved_at) AS resolved_at, max(flow_name) AS flow_name
  FROM alerts
  WHERE asset_identifier IS NOT NULL AND alert_type IS NOT NULL AND started_at IS NOT NULL
  GROUP BY 1, 2, 3),
s AS (SELECT *, lag(resolved_at) OVER (PARTITION BY asset, alert_type ORDER BY started_at) AS prev FROM k)
SELECT flow_name, count(*) AS alerts,
  count(*) FILTER (WHERE prev IS NOT NULL AND epoch_us(started_at) - epoch_us(prev) >= 0
                   AND epoch_us(started_at) - epoch_us(prev) <= 3600000000) AS reopened,
  CAST(count(*) FILTER (WHERE prev IS NOT NULL AND epoch_us(started_at) - epoch_us(prev) >= 0
                        AND epoch_us(started_at) - epoch_us(prev) <= 3600000000) AS DOUBLE) * 100
    / count(*) AS reopen_pct
FROM s GROUP BY flow_name"""


DAY_MICROS = 86_400_000_000


def flow_blind_time_daily(spark, tables_dir, as_of=None) -> DataFrame:
    """Per flow and UTC day: how long its assets were blind, with overlapping alerts counted once.

    An alert's rows are one gap, from its earliest start to its latest end, or
    to as_of while it is open. Gaps are cut at midnight first, so the overlaps
    of an asset are settled within one day, and a long gap is spread over tasks.
    """
    from ..functions.time import as_of_column

    now = F.unix_micros(as_of_column(as_of))
    gaps = (read_table(spark, tables_dir, "alerts").filter(F.col("flow_name").isNotNull())
            .groupBy("flow_name", "asset_identifier", "id")
            .agg(F.unix_micros(F.min("started_at")).alias("s"),
                 F.least(F.coalesce(F.unix_micros(F.max("resolved_at")), now), now).alias("e"))
            .filter(F.col("e") > F.col("s")))
    day = lambda micros: F.floor(micros / DAY_MICROS)
    cut = (gaps.withColumn("d", F.explode(F.sequence(day(F.col("s")), day(F.col("e") - 1))))
           .withColumns({"s": F.greatest("s", F.col("d") * DAY_MICROS), "e": F.least("e", (F.col("d") + 1) * DAY_MICROS)}))
    earlier = (Window.partitionBy("flow_name", "asset_identifier", "d").orderBy("s", "e", "id")
               .rowsBetween(Window.unboundedPreceding, -1))
    seen = F.greatest("s", F.coalesce(F.max("e").over(earlier), F.col("s")))
    per_asset = (cut.withColumn("fresh", F.greatest(F.lit(0), F.col("e") - seen))
                 .groupBy("flow_name", "asset_identifier", "d")
                 .agg(F.sum("fresh").alias("blind"), F.count(F.lit(1)).alias("alerts")))
    return (per_asset.groupBy("flow_name", F.date_from_unix_date(F.col("d").cast("int")).alias("day"))
            .agg(F.count(F.lit(1)).alias("blind_assets"),
                 F.floor(F.sum("blind") / 1_000_000).alias("blind_seconds"), F.sum("alerts").alias("alerts")))


FLOW_BLIND_TIME_DAILY_SQL = """
WITH a AS (SELECT epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00') AS now),
g AS (
  SELECT flow_name, asset_identifier, id, epoch_us(min(started_at)) AS s,
    least(coalesce(epoch_us(max(resolved_at)), any_value(now)), any_value(now)) AS e
  FROM alerts, a WHERE flow_name IS NOT NULL GROUP BY flow_name, asset_identifier, id),
p AS (
  SELECT flow_name, asset_identifier, id, d, greatest(s, d * 86400000000) AS s, least(e, (d + 1) * 86400000000) AS e
  FROM (SELECT *, unnest(range(s // 86400000000, (e - 1) // 86400000000 + 1)) AS d FROM g WHERE e > s)),
m AS (
  SELECT *, max(e) OVER (PARTITION BY flow_name, asset_identifier, d ORDER BY s, e, id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM p)
SELECT flow_name, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, count(DISTINCT asset_identifier) AS blind_assets,
  CAST(sum(greatest(0, e - greatest(s, coalesce(earlier, s)))) // 1000000 AS BIGINT) AS blind_seconds,
  count(*) AS alerts
FROM m GROUP BY flow_name, d"""
