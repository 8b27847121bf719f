"""Streaming jobs over the security events and telemetry, run to completion.

Each job streams a table with Structured Streaming (file source with a
fixed schema, ``availableNow`` trigger, checkpoint in the shared checkpoint
folder), writes replay-safe outputs and returns what the stream stored.
Restarting a job with the same checkpoint and output paths resumes where it
stopped; a replayed micro-batch overwrites its own partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import logging

from ..functions.time import as_of_column, report_time
from ..operators import evaluate as ev
from ..operators.clean_events import CLEAN_COLUMNS, cleaned, merge_deliveries
from ..operators.maintained import MaintainedMetrics
from ..operators.metrics import ALERT_MEASURES, ALERT_VISIBILITY
from ..operators.open_alerts import LabelledEvents, together
from ..operators.profile import Profile
from ..operators.staleness import fresh_spans, stale_alerts
from ..operators.telemetry import to_telemetry
from ..schemas import SECURITY_EVENTS_SCHEMA, TELEMETRY_SCHEMA, resource_schema
from ..session import ensure_utc, ship_package, work_path
from ..streaming.files import file_stream
from ..streaming.report import report_and_append, report_batch, streaming_sink
from ..streaming.sinks import BatchTable, TelemetryTable
from ..tables import table_path

logger = logging.getLogger("feedhealth.streams")

RAW_POINT = "siem-raw-events"
RAW_EXPECTED = ["host", "timestamp", "event_type"]
REPORT_COLUMNS = ["integration_point", "type", "timestamp", "table_name", "batch_id", "row_count",
                  "min_rows", "max_rows", "null_counts", "total_rows", "max_delay_seconds"]
EVENT_COLUMNS = [f.name for f in SECURITY_EVENTS_SCHEMA.fields]


def _events_stream(spark, tables_dir, source: str | None = None, max_files_per_trigger=None):
    """The security events as a stream: the table's file, or a landing folder ``source``."""
    ensure_utc(spark)
    return file_stream(spark, source or table_path(tables_dir, "security_events"),
                       SECURITY_EVENTS_SCHEMA, max_files_per_trigger=max_files_per_trigger)


def _not_ahead(stream: DataFrame, tolerance: str = "10 MINUTES") -> DataFrame:
    """Events whose time isn't past their arrival by more than the tolerance.

    One event dated far ahead would push a watermark past every event after it.
    Live outputs leave such events out; the stored results include them.
    """
    limit = F.col("ingested_at") + F.expr(f"INTERVAL {tolerance}")
    return stream.where(F.coalesce(F.col("timestamp") <= limit, F.lit(True)))


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _raw_report_params(asset_column=None):
    return dict(integration_point=RAW_POINT, asset_column=asset_column, min_rows=10, max_rows=None,
                expected_columns=RAW_EXPECTED, max_delay_seconds=600)


def stream_report_table(spark, tables_dir, root: str | None = None, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Table-level heartbeat, volume, completeness and freshness per micro-batch of the event stream."""
    root = root or work_path(spark, "stream_report_table")
    sink = TelemetryTable(f"{root}/telemetry", stream=RAW_POINT)
    _run(_events_stream(spark, tables_dir, source, max_files_per_trigger), streaming_sink(sink, **_raw_report_params()),
         f"{root}/checkpoint")
    return sink.events(spark).select(*REPORT_COLUMNS)


def stream_report_asset(spark, tables_dir, root: str | None = None, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-host telemetry events per micro-batch of the event stream."""
    root = root or work_path(spark, "stream_report_asset")
    sink = TelemetryTable(f"{root}/telemetry", stream=RAW_POINT)
    _run(_events_stream(spark, tables_dir, source, max_files_per_trigger), streaming_sink(sink, **_raw_report_params("host")),
         f"{root}/checkpoint")
    return sink.events(spark).select(*REPORT_COLUMNS)


def stream_report_and_append(spark, tables_dir, root: str | None = None, source: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Report per-host telemetry of each micro-batch, then append the batch to a bronze table."""
    root = root or work_path(spark, "stream_report_and_append")
    sink = TelemetryTable(f"{root}/telemetry", stream=RAW_POINT)
    bronze = BatchTable(f"{root}/bronze", stream=RAW_POINT)
    _run(_events_stream(spark, tables_dir, source, max_files_per_trigger), report_and_append(sink, bronze, **_raw_report_params("host")),
         f"{root}/checkpoint")
    return bronze.read(spark).select(*EVENT_COLUMNS, F.col("sink_batch").alias("batch_id"))


def telemetry_stream_sink(spark, tables_dir, root: str | None = None) -> DataFrame:
    """Stream telemetry events into the date-partitioned telemetry table, replay-safe."""
    ensure_utc(spark)
    root = root or work_path(spark, "telemetry_stream_sink")
    sink = TelemetryTable(f"{root}/telemetry", stream="telemetry")
    stream = file_stream(spark, table_path(tables_dir, "telemetry"), TELEMETRY_SCHEMA)
    _run(stream, lambda df, batch_id: sink.write(df, batch_id), f"{root}/checkpoint")
    return sink.events(spark)


def window_counts(batch_df: DataFrame, minutes: int = 5) -> DataFrame:
    """Rows per (host, tumbling event-time window) within one batch; null host or time left out."""
    rows = batch_df.filter(F.col("host").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy("host", F.window("timestamp", f"{minutes} minutes").start.alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("events"))


def stream_windowed_volume(spark, tables_dir, root: str | None = None, source: str | None = None,
                           max_files_per_trigger: int | None = None, minutes: int = 5,
                           watermark: str = "10 minutes") -> DataFrame:
    """Events per host in tumbling five-minute event-time windows, late rows included.

    Two streams over the same events:

    * the stored window counts: each micro-batch contributes its partial
      counts per window (keyed by batch id) and a window's count is the sum
      of its partial counts, so a late row, however late, adds to its window
      in the batch that delivers it (this is the returned result);
    * window telemetry: a watermarked aggregation that emits one volume
      event per (host, window) when the watermark closes the window, with
      state bounded by the watermark delay
      (:func:`feedhealth.streaming.windows.windowed_volume_events`), written
      to the telemetry table.
    """
    from ..streaming.windows import windowed_volume_events

    root = root or work_path(spark, "stream_windowed_volume")
    deltas = BatchTable(f"{root}/window_deltas", stream="security_events")
    telemetry = TelemetryTable(f"{root}/telemetry", stream="security_events_windows")
    counts = (_events_stream(spark, tables_dir, source, max_files_per_trigger).writeStream
              .foreachBatch(lambda df, batch_id: deltas.write(window_counts(df, minutes), batch_id))
              .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    windows = (windowed_volume_events(_not_ahead(_events_stream(spark, tables_dir, source, max_files_per_trigger)),
                                      RAW_POINT, minutes=minutes, watermark=watermark)
               .writeStream.outputMode("append")
               .foreachBatch(lambda df, batch_id: telemetry.write(df, batch_id))
               .option("checkpointLocation", f"{root}/checkpoint_windows").trigger(availableNow=True)
               .start())
    counts.awaitTermination()
    windows.awaitTermination()
    stored = deltas.read(spark, schema="host string, window_start timestamp, events bigint")
    totals = stored.groupBy("host", "window_start").agg(F.sum("events").cast("bigint").alias("events"))
    return totals.select("host", "window_start",
                         (F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_end"),
                         "events")


def _heartbeat_events(batch_df: DataFrame, batch_id: int, integration_point: str, table_name: str,
                      observers: int = 1) -> DataFrame:
    spark = batch_df.sparkSession
    one = spark.range(observers).select(
        F.lit(integration_point).alias("integration_point"), F.lit("heartbeat").alias("type"),
        report_time().alias("timestamp"), F.lit(table_name).alias("table_name"),
        F.lit(int(batch_id)).cast("bigint").alias("batch_id"))
    return to_telemetry(one)


def security_events_bronze(spark, tables_dir, root: str | None = None, fmt: str = "parquet",
                           source: str | None = None) -> DataFrame:
    """Land raw security events from a folder into the bronze table, with heartbeat telemetry.

    Both observers of the bronze table (heartbeat every 300 s, volume of at
    least 100 rows) see a stream, so each reports a heartbeat per micro-batch
    without interval or count. Rows failing the schema are kept with null
    fields; their number is reported as the ``bronze_schema`` observed metric.
    """
    ensure_utc(spark)
    root = root or work_path(spark, "security_events_bronze")
    sink = TelemetryTable(f"{root}/telemetry", stream=RAW_POINT)
    bronze = BatchTable(f"{root}/bronze", stream=RAW_POINT)
    schema = SECURITY_EVENTS_SCHEMA
    if fmt in ("json", "csv"):
        schema = schema.add("_corrupt_record", "string")
    stream = file_stream(spark, source or table_path(tables_dir, "security_events"), schema, fmt=fmt)
    bad = (F.col("_corrupt_record").isNotNull() if "_corrupt_record" in stream.columns else F.lit(False))
    stream = stream.observe("bronze_schema", F.count_if(bad).alias("rejected_rows"),
                            F.count(F.lit(1)).alias("rows"))

    def handler(batch_df, batch_id):
        bronze.write(batch_df.select(*EVENT_COLUMNS), batch_id)
        try:
            sink.write(_heartbeat_events(batch_df, batch_id, RAW_POINT, "bronze_security_events", 2),
                       batch_id)
        except Exception:
            logger.warning("bronze telemetry for batch %s failed", batch_id, exc_info=True)

    _run(stream, handler, f"{root}/checkpoint")
    return bronze.read(spark).select(*EVENT_COLUMNS)


SILVER_COLUMNS = ["event_id", "timestamp", "source_ip", "dest_ip", "event_type", "severity"]
SILVER_EXPECTED = ["event_id", "timestamp", "source_ip", "event_type"]


def security_events_silver(spark, tables_dir, root: str | None = None, source: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Project bronze events to six normalised columns as a stream, with telemetry.

    Per micro-batch, completeness of the four expected columns is counted
    and the freshness observer, seeing a stream, reports a heartbeat.
    """
    root = root or work_path(spark, "security_events_silver")
    sink = TelemetryTable(f"{root}/telemetry", stream="siem-normalized")
    silver = BatchTable(f"{root}/silver", stream="siem-normalized")
    stream = _events_stream(spark, tables_dir, source, max_files_per_trigger).select(*SILVER_COLUMNS)

    def handler(batch_df, batch_id):
        silver.write(batch_df, batch_id)
        try:
            prof = Profile(batch_df, "siem-normalized", "silver_security_events",
                           expected_columns=SILVER_EXPECTED)
            events = prof.completeness().withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
            beat = _heartbeat_events(batch_df, batch_id, "siem-normalized", "silver_security_events")
            sink.write(events.unionByName(beat), batch_id)
        except Exception:
            logger.warning("silver telemetry for batch %s failed", batch_id, exc_info=True)

    _run(stream, handler, f"{root}/checkpoint")
    return silver.read(spark).select(*SILVER_COLUMNS)


def host_hours(events: DataFrame) -> DataFrame:
    """Per host and hour of event time: first and last event, events, and events without a type."""
    rows = events.where(F.col("host").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy("host", F.date_trunc("HOUR", "timestamp").alias("hour")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type").isNull()).alias("untyped"))


def host_hour_telemetry(hours: DataFrame) -> DataFrame:
    """Telemetry of host-hours, dated by the events: two heartbeats, volume and completeness.

    No silence of an hour or more fits between an hour's first and last event, so
    these two heartbeats show every such silence.
    """
    def event(kind, at, **fields):
        known = {"interval_seconds": "int", "row_count": "bigint", "null_counts": "map<string,bigint>", "total_rows": "bigint"}
        return F.struct(F.lit(kind).alias("type"), F.col(at).alias("timestamp"),
                        *[fields.get(n, F.lit(None)).cast(t).alias(n) for n, t in known.items()])

    reports = F.array(event("heartbeat", "first", interval_seconds=F.lit(3600)),
                      event("heartbeat", "last", interval_seconds=F.lit(3600)),
                      event("volume", "last", row_count=F.col("events")),
                      event("completeness", "last", total_rows=F.col("events"),
                            null_counts=F.create_map(F.lit("event_type"), F.col("untyped"))))
    return to_telemetry(hours.select(F.lit(RAW_POINT).alias("integration_point"), F.col("host").alias("table_name"),
                                     F.explode(reports).alias("_r")).select("integration_point", "table_name", "_r.*"))


def events_to_alert_metrics(spark, tables_dir, root: str | None = None, source: str | None = None,
                            max_files_per_trigger: int | None = None, as_of=None) -> DataFrame:
    """End to end: stream events into per-host telemetry, evaluate alerts, report metrics.

    Each micro-batch stores its figures per host and hour of event time. Added up,
    they are the telemetry from which alerts are evaluated at ``as_of``, so neither
    the size of the batches nor the time of the run changes the result.
    """
    root = root or work_path(spark, "events_to_alert_metrics")
    stored = BatchTable(f"{root}/host_hours", stream=RAW_POINT)
    _run(_events_stream(spark, tables_dir, source, max_files_per_trigger),
         lambda batch, batch_id: stored.write(host_hours(batch), batch_id), f"{root}/checkpoint")
    parts = stored.read(spark, schema="host string, hour timestamp, first timestamp, last timestamp, events bigint, untyped bigint")
    hours = parts.groupBy("host", "hour").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                              F.sum("events").alias("events"), F.sum("untyped").alias("untyped"))
    telemetry = TelemetryTable(f"{root}/telemetry", stream=RAW_POINT)
    telemetry.write(host_hour_telemetry(hours), 0)
    alerts = ev.lifecycle_to_alerts(ev.alert_lifecycle(telemetry.events(spark), as_of))
    return ALERT_VISIBILITY.bind(alerts, as_of).query(["severity", "alert_type"], ALERT_MEASURES)


def security_events_deduplicated(spark, tables_dir, root: str | None = None, source: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One clean row per event from a stream that delivers events more than once.

    Each micro-batch is cleaned and merged by event id, and the merged batches are
    merged again into the clean table, so a repeat counts however late it comes and
    no state is kept between batches.
    """
    root = root or work_path(spark, "security_events_deduplicated")
    merged = BatchTable(f"{root}/deliveries", stream="security_events")
    _run(_events_stream(spark, tables_dir, source, max_files_per_trigger),
         lambda batch, batch_id: merged.write(merge_deliveries(cleaned(batch)), batch_id), f"{root}/checkpoint")
    clean = merge_deliveries(merged.read(spark, schema=cleaned(spark.createDataFrame([], SECURITY_EVENTS_SCHEMA)).schema))
    clean.select("event_id", *CLEAN_COLUMNS, "first_ingested_at", "deliveries").write.mode("overwrite").parquet(
        f"{root}/security_events_clean")
    return spark.read.parquet(f"{root}/security_events_clean")


def stream_freshness_alerts(spark, tables_dir, root: str | None = None, source: str | None = None,
                            max_files_per_trigger: int | None = None, max_delay_seconds: int = 3600,
                            as_of=None) -> DataFrame:
    """Stale-data alerts per feed, raised and resolved by the event times of the stream.

    Each micro-batch reports every feed's newest event and its lag as telemetry, and
    stores the spans in which its events keep feeds fresh. The alerts are the gaps
    between all spans stored so far: an active alert resolves once its feed recovers.
    """
    root = root or work_path(spark, "stream_freshness_alerts")
    telemetry = TelemetryTable(f"{root}/telemetry", stream=RAW_POINT)
    spans = BatchTable(f"{root}/fresh_spans", stream="security_events")
    arrived = _events_stream(spark, tables_dir, source, max_files_per_trigger).where(
        F.col("ingested_at") <= as_of_column(as_of))

    def handler(batch: DataFrame, batch_id: int) -> None:
        report_batch(batch, batch_id, telemetry, integration_point=RAW_POINT, asset_column="feed",
                     event_time_column="timestamp", max_delay_seconds=max_delay_seconds)
        spans.write(fresh_spans(batch, max_delay_seconds), batch_id)

    _run(arrived, handler, f"{root}/checkpoint")
    stored = spans.read(spark, schema="feed string, first_arrival timestamp, first_newest timestamp, "
                                      "fresh_from timestamp, fresh_until timestamp")
    return stale_alerts(stored, max_delay_seconds, as_of)


STREAM_WINDOWED_VOLUME_SQL = """
SELECT host, make_timestamp((epoch_us("timestamp") // 300000000) * 300000000) AS window_start,
  make_timestamp((epoch_us("timestamp") // 300000000) * 300000000 + 300000000) AS window_end,
  count(*) AS events
FROM security_events WHERE host IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2, 3"""

SECURITY_EVENTS_BRONZE_SQL = """
SELECT event_id, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", host, source_ip, dest_ip, event_type,
  severity, message, feed, ingested_at AT TIME ZONE 'UTC' AS ingested_at
FROM security_events"""

SECURITY_EVENTS_SILVER_SQL = """
SELECT event_id, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", source_ip, dest_ip, event_type, severity
FROM security_events"""

TELEMETRY_STREAM_SINK_SQL = """
SELECT integration_point, type, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", table_name,
  interval_seconds, batch_id, row_count, min_rows, max_rows, null_counts, total_rows,
  max_delay_seconds, latest_event_time AT TIME ZONE 'UTC' AS latest_event_time, lag_seconds,
  CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM telemetry"""


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def alert_metrics_maintained(spark, tables_dir, as_of=None, root: str | None = None, source: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert metrics per flow and severity, kept up to date while alert states stream in."""
    ensure_utc(spark)
    root = root or work_path(spark, "alert_metrics_maintained")
    metrics = MaintainedMetrics(spark, root, as_of)
    _run(file_stream(spark, source or table_path(tables_dir, "alerts"), resource_schema("alerts"),
                     max_files_per_trigger=max_files_per_trigger), metrics.update, f"{root}/checkpoint")
    return metrics.current()


def events_with_alert_state(spark, tables_dir, root: str | None = None, events: str | None = None,
                            alerts: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream events and alerts together and label each event with the alerts open on its host at its time."""
    ensure_utc(spark)
    root = root or work_path(spark, "events_with_alert_state")
    labelled = LabelledEvents(spark, root)
    alert_stream = file_stream(spark, alerts or table_path(tables_dir, "alerts"), resource_schema("alerts"),
                               max_files_per_trigger=max_files_per_trigger)
    _run(together(_events_stream(spark, tables_dir, events, max_files_per_trigger), alert_stream), labelled.update,
         f"{root}/checkpoint")
    return labelled.current()


def stream_heartbeat_timeout(spark, tables_dir, root: str | None = None, source: str | None = None,
                             max_files_per_trigger: int | None = None, timeout_seconds: int = 3600,
                             watermark: str = "10 minutes") -> DataFrame:
    """Silences longer than the timeout between consecutive events of each host.

    The event stream runs through a stateful processor with event-time timers
    (early warnings: an open silence when a host's timer fires, closed on its
    next event). The final result is the exact pairing of consecutive
    distinct event times over everything the stream consumed (its source
    files), which does not depend on arrival order.
    """
    from ..streaming.timeouts import silence_gaps, silence_timers

    root = root or work_path(spark, "stream_heartbeat_timeout")
    ship_package(spark)
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    spark.conf.set(provider, ROCKSDB)
    stream = _not_ahead(_events_stream(spark, tables_dir, source, max_files_per_trigger))
    live = BatchTable(f"{root}/live_silences", stream="security_events")
    timers = (silence_timers(stream, timeout_seconds, watermark).writeStream
              .foreachBatch(lambda df, batch_id: live.write(df, batch_id))
              .option("checkpointLocation", f"{root}/checkpoint_timers").trigger(availableNow=True).start())
    try:
        timers.awaitTermination()
    finally:
        spark.conf.set(provider, before) if before else spark.conf.unset(provider)
    consumed = spark.read.schema(SECURITY_EVENTS_SCHEMA).parquet(
        source or table_path(tables_dir, "security_events"))
    return silence_gaps(consumed, timeout_seconds)


def live_silences(spark, root: str) -> DataFrame:
    """Open and closed silences the stateful stream of :func:`stream_heartbeat_timeout` emitted."""
    from ..streaming.timeouts import SILENCE_SCHEMA
    return BatchTable(f"{root}/live_silences").read(spark, schema=SILENCE_SCHEMA)


STREAM_HEARTBEAT_TIMEOUT_SQL = """
WITH t AS (SELECT DISTINCT lower(trim(host)) AS host, "timestamp" AS ts FROM security_events
           WHERE host IS NOT NULL AND "timestamp" IS NOT NULL),
s AS (SELECT host, ts, lag(ts) OVER (PARTITION BY host ORDER BY ts) AS prev FROM t)
SELECT host, prev AT TIME ZONE 'UTC' AS silent_from, ts AT TIME ZONE 'UTC' AS silent_until,
  date_sub('second', prev, ts) AS silent_seconds
FROM s WHERE prev IS NOT NULL AND epoch_us(ts) - epoch_us(prev) > 3600000000"""

STREAM_FRESHNESS_ALERTS_SQL = """
WITH a AS (SELECT feed, ingested_at AS arrived, max("timestamp") AS newest FROM security_events
           WHERE "timestamp" <= ingested_at AND ingested_at <= TIMESTAMPTZ '2026-03-30 00:00:00+00' GROUP BY 1, 2),
r AS (SELECT feed, arrived, max(newest) OVER (PARTITION BY feed ORDER BY arrived) AS newest FROM a),
g AS (SELECT *, count(*) FILTER (WHERE arrived - newest <= INTERVAL 1 HOUR) OVER (PARTITION BY feed ORDER BY arrived) AS k
      FROM r),
p AS (SELECT feed, k, min(arrived) AS arrived, arg_min(newest, arrived) AS newest FROM g GROUP BY 1, 2),
s AS (SELECT *, CASE WHEN k = 0 THEN arrived ELSE newest + INTERVAL 1 HOUR END AS started_at,
        lead(arrived) OVER (PARTITION BY feed ORDER BY k) AS resolved_at FROM p)
SELECT feed, started_at AT TIME ZONE 'UTC' AS started_at, resolved_at AT TIME ZONE 'UTC' AS resolved_at,
  CASE WHEN resolved_at IS NULL THEN 'active' ELSE 'resolved' END AS status, 'degradation' AS alert_type,
  newest AT TIME ZONE 'UTC' AS newest_event_at
FROM s
WHERE coalesce(resolved_at, TIMESTAMPTZ '2026-03-30 00:00:00+00') > started_at OR (k = 0 AND resolved_at IS NULL)"""

SECURITY_EVENTS_DEDUPLICATED_SQL = r"""
WITH ip AS (SELECT *, trim(source_ip) AS s, trim(dest_ip) AS d,
    '^((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.|$)){4}$' AS v4, '^[0-9a-fA-F:]*:[0-9a-fA-F:]*$' AS v6 FROM security_events),
c AS (SELECT event_id, "timestamp" AS ts, nullif(lower(trim(host)), '') AS host,
    CASE WHEN regexp_matches(s, v4) AND s NOT LIKE '%.' OR regexp_matches(s, v6) THEN s END AS source_ip,
    CASE WHEN regexp_matches(d, v4) AND d NOT LIKE '%.' OR regexp_matches(d, v6) THEN d END AS dest_ip,
    nullif(lower(trim(event_type)), '') AS event_type, nullif(lower(trim(severity)), '') AS severity, feed, ingested_at,
    min(ingested_at) OVER (PARTITION BY event_id) AS first_at, count(*) OVER (PARTITION BY event_id) AS deliveries FROM ip)
SELECT event_id, min(ts) AT TIME ZONE 'UTC' AS "timestamp", min(host) AS host, min(source_ip) AS source_ip,
  min(dest_ip) AS dest_ip, min(event_type) AS event_type, min(severity) AS severity, min(feed) AS feed,
  first_at AT TIME ZONE 'UTC' AS first_ingested_at, deliveries
FROM c WHERE ingested_at = first_at GROUP BY event_id, first_at, deliveries"""

ALERT_METRICS_MAINTAINED_SQL = """
WITH c AS (
  SELECT * FROM alerts WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY coalesce(status = 'resolved', false) DESC,
    resolved_at DESC NULLS LAST, started_at DESC NULLS LAST, status NULLS LAST, flow_name NULLS LAST,
    severity NULLS LAST, alert_type NULLS LAST) = 1),
g AS (SELECT *, date_sub('hour', started_at, coalesce(resolved_at, TIMESTAMPTZ '2026-03-30 00:00:00+00')) AS gap FROM c)
SELECT flow_name, severity, count_if(status = 'active')::BIGINT AS active_alerts,
  count_if(status = 'active' AND alert_type = 'silence')::BIGINT AS silent_feeds,
  count_if(status = 'active' AND alert_type = 'degradation')::BIGINT AS degraded_feeds,
  count(*) AS total_alerts, count_if(status = 'resolved')::BIGINT AS resolved_alerts,
  avg(date_sub('minute', started_at, resolved_at)) AS mttd_minutes,
  sum(gap)::BIGINT AS blind_spot_hours, max(gap) AS max_gap_hours
FROM g GROUP BY flow_name, severity"""

EVENTS_WITH_ALERT_STATE_SQL = """
WITH a AS (SELECT id, lower(trim(asset_identifier)) AS host, min(started_at) AS s, max(resolved_at) AS e,
             bool_or(coalesce(alert_type = 'silence', false)) AS silent
           FROM alerts WHERE asset_identifier IS NOT NULL GROUP BY id, asset_identifier),
n AS (SELECT *, row_number() OVER () AS k FROM security_events),
j AS (SELECT n.k, count(*) AS open_alerts, count_if(silent)::BIGINT AS open_silences, min(s) AS open_since
      FROM n JOIN a ON lower(trim(n.host)) = a.host AND a.s <= n."timestamp" AND (a.e IS NULL OR n."timestamp" < a.e)
      GROUP BY n.k)
SELECT event_id, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", n.host, feed, ingested_at AT TIME ZONE 'UTC' AS ingested_at,
  coalesce(open_alerts, 0) AS open_alerts, coalesce(open_silences, 0) AS open_silences,
  open_since AT TIME ZONE 'UTC' AS open_since
FROM n LEFT JOIN j USING (k)"""
