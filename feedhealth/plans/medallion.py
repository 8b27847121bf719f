"""The two medallion flows end to end: security events, and alert enrichment.

Each layer is written as a table and observed; the next layer reads the
table the previous one wrote, as a stream where the layer is a stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..operators import observe
from ..session import work_path
from ..streaming.sinks import TelemetryTable
from ..tables import read_table
from . import enrichment, events, streams


@dataclass
class Layers:
    bronze: DataFrame
    silver: DataFrame
    gold: DataFrame
    telemetry: DataFrame


def security_events_flow(spark, tables_dir, root: str | None = None, landing: str | None = None,
                         fmt: str = "parquet") -> Layers:
    """Landing folder -> bronze (stream) -> silver (stream over bronze) -> gold (hourly counts)."""
    root = root or work_path(spark, "security_events_flow")
    bronze = streams.security_events_bronze(spark, tables_dir, root=f"{root}/bronze", fmt=fmt,
                                            source=landing)
    bronze_files = f"{root}/bronze/bronze"
    silver = streams.security_events_silver(spark, tables_dir, root=f"{root}/silver", source=bronze_files)
    sink = observe.TableEmitter(f"{root}/gold/telemetry")
    gold = events.gold_events_hourly(spark, tables_dir, output_path=f"{root}/gold/table", emitter=sink,
                                     silver=silver)
    telemetry = (TelemetryTable(f"{root}/bronze/telemetry").events(spark)
                 .unionByName(TelemetryTable(f"{root}/silver/telemetry").events(spark)))
    return Layers(bronze, silver, gold, telemetry)


def alert_enrichment_flow(spark, tables_dir, root: str | None = None, bronze_source=None) -> Layers:
    """Alerts -> bronze (observed: heartbeat, volume) -> silver (enriched) -> gold (root causes).

    ``bronze_source`` is a function returning the raw alerts (for example a
    read through the ``monitoring_api`` source); by default the alerts table.
    """
    root = root or work_path(spark, "alert_enrichment_flow")
    sink = observe.TableEmitter(f"{root}/telemetry")
    bronze_path = f"{root}/bronze"

    @observe.heartbeat(integration_point="alerts-ingest", interval_seconds=600, emitter=sink)
    @observe.volume(integration_point="alerts-ingest", min_rows=0, emitter=sink)
    def bronze_alerts():
        raw = bronze_source() if bronze_source else read_table(spark, tables_dir, "alerts")
        raw.write.mode("overwrite").parquet(bronze_path)
        return spark.read.parquet(bronze_path)

    bronze = bronze_alerts()
    silver = enrichment.enrich_alerts_silver(spark, tables_dir, output_path=f"{root}/silver",
                                             emitter=sink, bronze=bronze)
    gold = enrichment.gold_root_cause_summary(spark, tables_dir, silver=silver)
    return Layers(bronze, silver, gold, spark.read.parquet(f"{root}/telemetry"))
