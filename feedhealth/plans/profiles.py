"""Telemetry profiles of the security events table.

The observed table is ``security_events`` reported under integration point
``siem-normalized``; hosts are its assets, ``timestamp`` its event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators import observe
from ..operators.profile import Profile
from ..schemas import TELEMETRY_SCHEMA
from ..session import work_path
from ..tables import read_table

INTEGRATION_POINT = "siem-normalized"
TABLE = "security_events"
EXPECTED = ("event_id", "timestamp", "source_ip", "event_type")


WRITE_COLUMNS = ["integration_point", "type", "table_name", "interval_seconds", "row_count", "min_rows", "max_rows",
                 "null_counts", "total_rows", "max_delay_seconds", "latest_event_time", "lag_seconds"]


def events_profile(spark, tables_dir, as_of=None, asset_column="host") -> Profile:
    events = read_table(spark, tables_dir, TABLE)
    return Profile(events, INTEGRATION_POINT, TABLE, asset_column=asset_column,
                   expected_columns=EXPECTED, event_time_column="timestamp", as_of=as_of)


def _pick(df: DataFrame, *cols) -> DataFrame:
    return df.select(*cols)


def profile_heartbeat_table(spark, tables_dir) -> DataFrame:
    """The table-level heartbeat event of the observed table."""
    ev = events_profile(spark, tables_dir, asset_column=None).heartbeat(300)
    return _pick(ev, "integration_point", "type", "table_name", "interval_seconds", "timestamp")


def profile_heartbeat_asset(spark, tables_dir) -> DataFrame:
    """One heartbeat per distinct host (the table's heartbeat when there is none)."""
    ev = events_profile(spark, tables_dir).heartbeat(300, per_asset=True)
    return _pick(ev, "integration_point", "type", "table_name", "interval_seconds", "timestamp")


def profile_volume_table(spark, tables_dir, min_rows=100, max_rows=None) -> DataFrame:
    """Row count of the table with its configured limits."""
    ev = events_profile(spark, tables_dir, asset_column=None).volume(min_rows, max_rows)
    return _pick(ev, "integration_point", "type", "table_name", "row_count", "min_rows", "max_rows")


def profile_volume_asset(spark, tables_dir, min_rows=100, max_rows=None) -> DataFrame:
    """Row count per host; rows without a host are counted nowhere."""
    ev = events_profile(spark, tables_dir).volume(min_rows, max_rows, per_asset=True)
    return _pick(ev, "integration_point", "type", "table_name", "row_count", "min_rows", "max_rows")


_COMPLETENESS = ("integration_point", "type", "table_name", "null_counts", "total_rows")


def profile_completeness_table(spark, tables_dir) -> DataFrame:
    """Null counts of the expected columns and the total row count."""
    ev = events_profile(spark, tables_dir, asset_column=None).completeness()
    return _pick(ev, *_COMPLETENESS)


def profile_completeness_asset_shared(spark, tables_dir) -> DataFrame:
    """Per-host events carrying the whole table's null counts and total."""
    ev = events_profile(spark, tables_dir).completeness(per_asset=True, exact=False)
    return _pick(ev, *_COMPLETENESS)


def profile_completeness_asset_exact(spark, tables_dir) -> DataFrame:
    """Per-host events with null counts and totals within the host's own rows."""
    ev = events_profile(spark, tables_dir).completeness(per_asset=True, exact=True)
    return _pick(ev, *_COMPLETENESS)


_FRESHNESS = ("integration_point", "type", "table_name", "max_delay_seconds",
              "latest_event_time", "lag_seconds")


def profile_freshness_table(spark, tables_dir, as_of=None) -> DataFrame:
    """Delay limit, newest event time and its lag behind as_of for the table."""
    ev = events_profile(spark, tables_dir, as_of, asset_column=None).freshness(3600)
    return _pick(ev, *_FRESHNESS)


def profile_freshness_asset(spark, tables_dir, as_of=None) -> DataFrame:
    """Newest event time and lag per host."""
    ev = events_profile(spark, tables_dir, as_of).freshness(3600, per_asset=True)
    return _pick(ev, *_FRESHNESS)


def profile_fused(spark, tables_dir, as_of=None) -> DataFrame:
    """The table and every host profiled in one pass: rows, null counts, assets, freshness."""
    return events_profile(spark, tables_dir, as_of).fused()


OBSERVED_COLUMNS = ("integration_point", "type", "table_name", "interval_seconds", "row_count",
                    "min_rows", "max_rows", "null_counts", "total_rows", "max_delay_seconds",
                    "latest_event_time", "lag_seconds")


def observed_table_telemetry(spark, tables_dir, as_of=None, telemetry_path: str | None = None) -> DataFrame:
    """Run the security-events table function under stacked observers and return their events.

    The table function's own result is returned unchanged by the decorators;
    the events they emit (heartbeat, per-host volume, completeness and
    freshness, computed in one pass) are appended to the telemetry table at
    ``telemetry_path``, and this job returns them from there.
    """
    path = telemetry_path or work_path(spark, "telemetry")
    sink = observe.TableEmitter(path)

    @observe.heartbeat(integration_point=INTEGRATION_POINT, interval_seconds=300, emitter=sink)
    @observe.volume(integration_point=INTEGRATION_POINT, min_rows=100, asset_column="host",
                    emitter=sink)
    @observe.completeness(integration_point=INTEGRATION_POINT, expected_columns=list(EXPECTED),
                          emitter=sink)
    @observe.freshness(integration_point=INTEGRATION_POINT, max_delay_seconds=3600,
                       event_time_column="timestamp", as_of=as_of, emitter=sink)
    def security_events():
        return read_table(spark, tables_dir, TABLE)

    security_events()
    return spark.read.parquet(path).select(*OBSERVED_COLUMNS)


def observed_table_write(spark, tables_dir, as_of=None, table_path: str | None = None,
                         telemetry_path: str | None = None) -> DataFrame:
    """Write the normalised events and return the telemetry that the write itself gave.

    The events are read once, for the table at ``table_path`` and its four
    telemetry events together. These are appended at ``telemetry_path``.
    """
    table_path = table_path or work_path(spark, "siem_normalized")
    telemetry_path = telemetry_path or work_path(spark, "telemetry")

    @observe.observed(integration_point=INTEGRATION_POINT, interval_seconds=300, min_rows=100,
                      expected_columns=EXPECTED, max_delay_seconds=600, event_time_column="timestamp",
                      as_of=as_of, emitter=observe.TableEmitter(telemetry_path))
    def siem_normalized():
        return read_table(spark, tables_dir, TABLE).select(
            "event_id", "timestamp", "source_ip", "dest_ip", "event_type", "severity")

    with observe.during_write():
        siem_normalized().write.parquet(table_path)
    return spark.read.schema(TELEMETRY_SCHEMA).parquet(telemetry_path).select(*WRITE_COLUMNS)


_AS_OF = "TIMESTAMPTZ '2026-03-30 00:00:00+00'"
_NULLS = ("MAP(['event_id', 'timestamp', 'source_ip', 'event_type'], ["
          "count(*) FILTER (WHERE event_id IS NULL), count(*) FILTER (WHERE \"timestamp\" IS NULL), "
          "count(*) FILTER (WHERE source_ip IS NULL), count(*) FILTER (WHERE event_type IS NULL)])")
_HEAD = "'siem-normalized' AS integration_point"

PROFILE_VOLUME_TABLE_SQL = f"""
SELECT {_HEAD}, 'volume' AS type, 'security_events' AS table_name, count(*) AS row_count,
  CAST(100 AS BIGINT) AS min_rows, CAST(NULL AS BIGINT) AS max_rows
FROM security_events"""
PROFILE_VOLUME_ASSET_SQL = f"""
SELECT {_HEAD}, 'volume' AS type, host AS table_name, count(*) AS row_count,
  CAST(100 AS BIGINT) AS min_rows, CAST(NULL AS BIGINT) AS max_rows
FROM security_events WHERE host IS NOT NULL GROUP BY host"""
PROFILE_COMPLETENESS_TABLE_SQL = f"""
SELECT {_HEAD}, 'completeness' AS type, 'security_events' AS table_name,
  {_NULLS} AS null_counts, count(*) AS total_rows
FROM security_events"""
PROFILE_COMPLETENESS_ASSET_SHARED_SQL = f"""
WITH t AS (SELECT {_NULLS} AS null_counts, count(*) AS total_rows FROM security_events),
h AS (SELECT DISTINCT host FROM security_events WHERE host IS NOT NULL)
SELECT {_HEAD}, 'completeness' AS type, h.host AS table_name, t.null_counts, t.total_rows
FROM h CROSS JOIN t
UNION ALL
SELECT {_HEAD}, 'completeness', 'security_events', null_counts, total_rows
FROM t WHERE NOT EXISTS (SELECT 1 FROM h)"""
PROFILE_COMPLETENESS_ASSET_EXACT_SQL = f"""
SELECT {_HEAD}, 'completeness' AS type, host AS table_name, {_NULLS} AS null_counts,
  count(*) AS total_rows
FROM security_events WHERE host IS NOT NULL GROUP BY host"""
PROFILE_FRESHNESS_TABLE_SQL = f"""
SELECT {_HEAD}, 'freshness' AS type, 'security_events' AS table_name,
  CAST(3600 AS INTEGER) AS max_delay_seconds,
  max("timestamp") AT TIME ZONE 'UTC' AS latest_event_time,
  date_sub('second', max("timestamp"), {_AS_OF}) AS lag_seconds
FROM security_events"""
PROFILE_FRESHNESS_ASSET_SQL = f"""
WITH h AS (
  SELECT host, max("timestamp") AS latest FROM security_events WHERE host IS NOT NULL GROUP BY host)
SELECT {_HEAD}, 'freshness' AS type, host AS table_name, CAST(3600 AS INTEGER) AS max_delay_seconds,
  latest AT TIME ZONE 'UTC' AS latest_event_time, date_sub('second', latest, {_AS_OF}) AS lag_seconds
FROM h
UNION ALL
SELECT {_HEAD}, 'freshness', 'security_events', CAST(3600 AS INTEGER),
  max("timestamp") AT TIME ZONE 'UTC', date_sub('second', max("timestamp"), {_AS_OF})
FROM security_events HAVING count(host) = 0"""
PROFILE_FUSED_SQL = f"""
SELECT 'security_events' AS subject, 'table' AS scope, count(*) AS row_count,
  {_NULLS} AS null_counts, max("timestamp") AT TIME ZONE 'UTC' AS latest_event_time,
  date_sub('second', max("timestamp"), {_AS_OF}) AS lag_seconds, count(DISTINCT host) AS assets
FROM security_events
UNION ALL
SELECT host, 'asset', count(*), {_NULLS}, max("timestamp") AT TIME ZONE 'UTC',
  date_sub('second', max("timestamp"), {_AS_OF}), CAST(1 AS BIGINT)
FROM security_events WHERE host IS NOT NULL GROUP BY host"""
OBSERVED_TABLE_TELEMETRY_SQL = f"""
SELECT {_HEAD}, 'heartbeat' AS type, 'security_events' AS table_name,
  CAST(300 AS INTEGER) AS interval_seconds, CAST(NULL AS BIGINT) AS row_count,
  CAST(NULL AS BIGINT) AS min_rows, CAST(NULL AS BIGINT) AS max_rows,
  CAST(NULL AS MAP(VARCHAR, BIGINT)) AS null_counts, CAST(NULL AS BIGINT) AS total_rows,
  CAST(NULL AS INTEGER) AS max_delay_seconds, CAST(NULL AS TIMESTAMP) AS latest_event_time,
  CAST(NULL AS BIGINT) AS lag_seconds
UNION ALL
SELECT {_HEAD}, 'volume', host, NULL, count(*), 100, NULL, NULL, NULL, NULL, NULL, NULL
FROM security_events WHERE host IS NOT NULL GROUP BY host
UNION ALL
SELECT {_HEAD}, 'completeness', 'security_events', NULL, NULL, NULL, NULL, {_NULLS}, count(*),
  NULL, NULL, NULL
FROM security_events
UNION ALL
SELECT {_HEAD}, 'freshness', 'security_events', NULL, NULL, NULL, NULL, NULL, NULL, 3600,
  max("timestamp") AT TIME ZONE 'UTC', date_sub('second', max("timestamp"), {_AS_OF})
FROM security_events"""

OBSERVED_TABLE_WRITE_SQL = f"""
WITH t AS (SELECT count(*) AS n, max("timestamp") AS latest, {_NULLS} AS nulls FROM security_events)
SELECT {_HEAD}, k.type, 'siem_normalized' AS table_name,
  CASE k.type WHEN 'heartbeat' THEN 300 END AS interval_seconds,
  CASE k.type WHEN 'volume' THEN n END AS row_count,
  CASE k.type WHEN 'volume' THEN CAST(100 AS BIGINT) END AS min_rows, CAST(NULL AS BIGINT) AS max_rows,
  CASE k.type WHEN 'completeness' THEN nulls END AS null_counts,
  CASE k.type WHEN 'completeness' THEN n END AS total_rows,
  CASE k.type WHEN 'freshness' THEN 600 END AS max_delay_seconds,
  CASE k.type WHEN 'freshness' THEN latest AT TIME ZONE 'UTC' END AS latest_event_time,
  CASE k.type WHEN 'freshness' THEN date_sub('second', latest, {_AS_OF}) END AS lag_seconds
FROM t, (VALUES ('heartbeat'), ('volume'), ('completeness'), ('freshness')) AS k(type)"""
