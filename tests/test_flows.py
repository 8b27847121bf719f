import datetime as dt
import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedhealth.operators import observe
from feedhealth.operators.metrics import MetricViewSpec
from feedhealth.plans import medallion, streams
from tests.compare import assert_same


def test_security_events_flow(spark, sf001, tmp_path):
    layers = medallion.security_events_flow(spark, sf001, root=str(tmp_path))
    assert_same(layers.bronze, sf001, streams.SECURITY_EVENTS_BRONZE_SQL)
    assert_same(layers.silver, sf001, streams.SECURITY_EVENTS_SILVER_SQL)
    total = layers.gold.agg(F.sum("count")).first()[0]
    assert total == pq.read_metadata(os.path.join(sf001, "security_events.parquet")).num_rows
    kinds = {(r.integration_point, r.type) for r in layers.telemetry.collect()}
    assert ("siem-raw-events", "heartbeat") in kinds and ("siem-normalized", "completeness") in kinds


def test_alert_enrichment_flow(spark, sf001, tmp_path):
    layers = medallion.alert_enrichment_flow(spark, sf001, root=str(tmp_path))
    assert layers.silver.count() == layers.bronze.count()
    assert layers.gold.agg(F.sum("alert_count")).first()[0] == layers.bronze.filter(
        F.col("status") == "active").count()
    kinds = sorted({(r.integration_point, r.type) for r in layers.telemetry.collect()})
    assert kinds == [("alerts-enriched", "freshness"), ("alerts-ingest", "heartbeat"),
                     ("alerts-ingest", "volume")]


def test_json_landing_keeps_bad_rows(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up raw events for the test; the second line is deliberately malformed.
    lines = [json.dumps({"event_id": "e1", "timestamp": "2026-03-05T10:00:00Z", "host": "h1",
                         "feed": "f", "ingested_at": "2026-03-05T10:00:01Z"}),
             '{"event_id": "e2", "timestamp": "not a time", "host": ',
             json.dumps({"event_id": "e3", "host": "h2", "feed": "f",
                         "ingested_at": "2026-03-05T10:00:02Z"})]
    (landing / "batch.json").write_text("\n".join(lines) + "\n")
    out = streams.security_events_bronze(spark, sf001, root=str(tmp_path / "run"), fmt="json",
                                         source=str(landing) + "/")
    rows = {r.event_id: r for r in out.collect()}
    assert len(rows) == 3 and None in rows
    assert rows["e1"].timestamp == dt.datetime(2026, 3, 5, 10) and rows["e3"].timestamp is None


def test_metric_view_from_spec(spark, sf001):
    spec = MetricViewSpec.from_dict({
        "version": "0.1", "source": "alerts",
        "dimensions": [{"name": "severity", "expr": "severity"}],
        "measures": [{"name": "total", "expr": "count(1)", "comment": "all alerts"},
                     {"name": "gap", "expr": "max(timestamp_diff(HOUR, started_at, as_of))"}]})
    out = spec.bind(spark.read.parquet(f"{sf001}/alerts.parquet")).query(["severity"], ["total"])
    assert out.agg(F.sum("total")).first()[0] == spark.read.parquet(f"{sf001}/alerts.parquet").count()
    assert spec.comments == {"total": "all alerts"}


def test_table_emitter_partitions_by_date(spark, tmp_path):
    sink = observe.TableEmitter(str(tmp_path / "telemetry"))

    @observe.volume(integration_point="ip", emitter=sink)
    def some_table():
        return spark.range(4)

    some_table()
    some_table()
    stored = spark.read.parquet(str(tmp_path / "telemetry"))
    assert stored.count() == 2 and "event_date" in stored.columns


def test_gold_hourly_persists_its_freshness_event(spark, sf001, tmp_path):
    from feedhealth.plans import events
    events.gold_events_hourly(spark, sf001, output_path=str(tmp_path / "gold"))
    stored = spark.read.parquet(str(tmp_path / "gold_telemetry")).collect()
    assert [(r.integration_point, r.type, r.max_delay_seconds) for r in stored] == [
        ("siem-gold-hourly", "freshness", 7200)]


def test_unconfigured_emitter_keeps_nothing(spark):
    emitter = observe.UnconfiguredEmitter()

    @observe.volume(integration_point="ip", emitter=emitter)
    def some_table():
        return spark.range(2)

    assert some_table().count() == 2 and emitter.warned
