"""Jobs over the raw security events: coverage gaps, blind spots, host estimates, hourly gold."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators import crossref, observe
from ..session import work_path
from ..tables import read_table


def gap_event_crossref(spark, tables_dir, as_of=None) -> DataFrame:
    """Each alert's gap with the events its asset still produced during it."""
    return crossref.gap_events(read_table(spark, tables_dir, "alerts"),
                               read_table(spark, tables_dir, "security_events"), as_of)


def silent_registered_assets(spark, tables_dir, as_of=None, window_hours: int = 24) -> DataFrame:
    """Registered hosts that sent no security event in the window before as_of."""
    return crossref.silent_registered_assets(
        read_table(spark, tables_dir, "entities"), read_table(spark, tables_dir, "observations"),
        read_table(spark, tables_dir, "security_events"), as_of, window_hours)


def approx_hosts_per_feed(spark, tables_dir, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct hosts per feed and UTC day, with exact event counts."""
    return crossref.approx_hosts_per_feed(read_table(spark, tables_dir, "security_events"), rsd)


def gold_events_hourly(spark, tables_dir, output_path: str | None = None, emitter=None,
                       silver: DataFrame | None = None) -> DataFrame:
    """Gold table: events per event type and UTC hour, observed for freshness (limit 7200 s).

    Reads the silver events when given, else the security events table.
    """
    path = output_path or work_path(spark, "gold_events_hourly")
    emitter = emitter or observe.TableEmitter(f"{path}_telemetry")

    @observe.freshness(integration_point="siem-gold-hourly", max_delay_seconds=7200,
                       event_time_column="hour", emitter=emitter)
    def gold_events_hourly_table():
        events = silver if silver is not None else read_table(spark, tables_dir, "security_events")
        counts = crossref.events_per_type_hour(events)
        counts.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    return gold_events_hourly_table()


_AS_OF = "TIMESTAMPTZ '2026-03-30 00:00:00+00'"

GAP_EVENT_CROSSREF_SQL = f"""
WITH g AS (SELECT DISTINCT *, coalesce(resolved_at, {_AS_OF}) AS gap_end FROM alerts),
e AS (SELECT lower(trim(host)) AS k, "timestamp" AS ts, event_id FROM security_events
      WHERE host IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT g.id, g.status, g.asset_identifier, g.started_at AT TIME ZONE 'UTC' AS started_at,
  g.gap_end AT TIME ZONE 'UTC' AS gap_end, count(e.ts) AS events_in_gap,
  count(DISTINCT e.event_id) AS distinct_event_ids, min(e.ts) AT TIME ZONE 'UTC' AS first_event_at,
  max(e.ts) AT TIME ZONE 'UTC' AS last_event_at
FROM g LEFT JOIN e ON e.k = lower(trim(g.asset_identifier)) AND e.ts >= g.started_at AND e.ts < g.gap_end
GROUP BY g.id, g.flow_pulse_id, g.asset_id, g.status, g.alert_type, g.severity, g.started_at,
  g.resolved_at, g.tenant_id, g.asset_identifier, g.pulse_label, g.flow_name, g.asset_group_name,
  g.gap_end"""

SILENT_REGISTERED_ASSETS_SQL = f"""
WITH h AS (
  SELECT id, external_id FROM entities
  WHERE external_id IS NOT NULL
    AND observation_type_id IN (SELECT id FROM observations WHERE slug IN ('host', 'workstation'))),
l AS (SELECT lower(trim(host)) AS k, max("timestamp") AS last_seen FROM security_events
      WHERE host IS NOT NULL AND "timestamp" <= {_AS_OF} GROUP BY 1)
SELECT h.id, h.external_id, l.last_seen AT TIME ZONE 'UTC' AS last_seen
FROM h LEFT JOIN l ON lower(trim(h.external_id)) = l.k
WHERE l.last_seen IS NULL OR l.last_seen < {_AS_OF} - INTERVAL 24 HOUR"""

GOLD_EVENTS_HOURLY_SQL = """
SELECT event_type, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour, count(*) AS count
FROM security_events GROUP BY 1, 2"""
