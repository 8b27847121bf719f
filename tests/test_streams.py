import collections
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedhealth.plans import streams as st
from feedhealth.streaming.report import batch_events
from feedhealth.streaming.sinks import BatchTable, TelemetryTable
from tests.compare import assert_same, duckdb_rows


@pytest.fixture(scope="module")
def landing(tmp_path_factory, sf001):
    """The sf0.01 security events split into four files, for four micro-batches."""
    folder = tmp_path_factory.mktemp("landing")
    table = pq.read_table(os.path.join(sf001, "security_events.parquet"))
    step = (table.num_rows + 3) // 4
    for i in range(4):
        pq.write_table(table.slice(i * step, step), folder / f"part-{i}.parquet")
    return str(folder)


CASES = [
    (st.stream_windowed_volume, st.STREAM_WINDOWED_VOLUME_SQL),
    (st.security_events_bronze, st.SECURITY_EVENTS_BRONZE_SQL),
    (st.security_events_silver, st.SECURITY_EVENTS_SILVER_SQL),
    (st.telemetry_stream_sink, st.TELEMETRY_STREAM_SINK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir, root=str(tmp_path)), tables_dir, sql)


def test_windowed_volume_multi_batch(spark, sf001, landing, tmp_path):
    out = st.stream_windowed_volume(spark, sf001, root=str(tmp_path), source=landing,
                                    max_files_per_trigger=1)
    assert_same(out, sf001, st.STREAM_WINDOWED_VOLUME_SQL)


def test_report_table_laws(spark, sf001, landing, tmp_path):
    out = st.stream_report_table(spark, sf001, root=str(tmp_path), source=landing,
                                 max_files_per_trigger=1).collect()
    per_batch = collections.Counter(r.batch_id for r in out)
    assert len(per_batch) == 4 and set(per_batch.values()) == {4}
    _, [(rows, host_nulls)] = duckdb_rows(
        sf001, "SELECT count(*), count(*) FILTER (WHERE host IS NULL) FROM security_events")
    assert sum(r.row_count for r in out if r.type == "volume") == rows
    assert sum(r.null_counts["host"] for r in out if r.type == "completeness") == host_nulls
    assert all(r.table_name == "siem-raw-events" for r in out)


def test_report_asset_laws(spark, sf001, landing, tmp_path):
    out = st.stream_report_asset(spark, sf001, root=str(tmp_path), source=landing,
                                 max_files_per_trigger=1).collect()
    _, hosts = duckdb_rows(sf001, "SELECT host, count(*) FROM security_events "
                                  "WHERE host IS NOT NULL GROUP BY host")
    got = collections.Counter()
    for r in out:
        if r.type == "volume":
            got[r.table_name] += r.row_count
    assert dict(got) == dict(hosts)
    keys = [(r.batch_id, r.table_name, r.type) for r in out]
    assert len(keys) == len(set(keys))
    for batch in {r.batch_id for r in out}:
        vols = [r.row_count for r in out if r.batch_id == batch and r.type == "volume"]
        totals = {r.total_rows for r in out if r.batch_id == batch and r.type == "completeness"}
        assert totals == {sum(vols)}


def test_report_and_append_keeps_every_row(spark, sf001, landing, tmp_path):
    out = st.stream_report_and_append(spark, sf001, root=str(tmp_path), source=landing,
                                      max_files_per_trigger=1)
    assert sorted(out.select("batch_id").distinct().toPandas().batch_id) == [0, 1, 2, 3]
    assert_same(out.drop("batch_id"), sf001, st.SECURITY_EVENTS_BRONZE_SQL)
    telemetry = TelemetryTable(str(tmp_path / "telemetry")).events(spark)
    assert telemetry.filter(F.col("type") == "volume").agg(F.sum("row_count")).first()[0] > 0


def test_replayed_batch_is_idempotent(spark, sf001, tmp_path):
    events = spark.read.parquet(f"{sf001}/security_events.parquet")
    sink = TelemetryTable(str(tmp_path / "t"), stream="s")
    table = BatchTable(str(tmp_path / "b"), stream="s")
    for _ in range(2):
        sink.write(batch_events(events, 7, integration_point="ip", expected_columns=["host"]), 7)
        table.write(events, 7)
    assert sink.events(spark).count() == 3
    assert table.read(spark).count() == events.count()


def test_empty_batch_reports_zero(spark):
    empty = spark.createDataFrame([], "host string, v int")
    rows = {r.type: r for r in batch_events(empty, 3, integration_point="ip", asset_column="host",
                                            expected_columns=["v"]).collect()}
    assert rows["volume"].row_count == 0 and rows["heartbeat"].batch_id == 3
    assert rows["volume"].table_name == "ip"


def test_events_to_alert_metrics_runs(spark, sf001, tmp_path):
    out = st.events_to_alert_metrics(spark, sf001, root=str(tmp_path)).collect()
    assert sum(r.total_alerts for r in out) >= 1
    assert {r.alert_type for r in out} <= {"silence", "degradation"}


def test_failing_batch_never_raises(spark, tmp_path):
    from feedhealth.streaming.report import report_batch, streaming_sink
    broken = spark.range(3).select(F.raise_error(F.lit("source unavailable")).alias("host"))
    sink = TelemetryTable(str(tmp_path / "t"), stream="s")
    assert report_batch(broken, 1, sink, integration_point="ip", asset_column="host") is False
    streaming_sink(sink, integration_point="ip")(broken, 2)


def test_bronze_restart_resumes_without_loss_or_repeats(spark, sf001, landing, tmp_path):
    import shutil
    folder = tmp_path / "landing"
    folder.mkdir()
    parts = sorted(os.listdir(landing))
    for name in parts[:2]:
        shutil.copy(os.path.join(landing, name), folder / name)
    root = str(tmp_path / "run")
    first = st.security_events_bronze(spark, sf001, root=root, source=str(folder) + "/").count()
    again = st.security_events_bronze(spark, sf001, root=root, source=str(folder) + "/").count()
    assert again == first
    for name in parts[2:]:
        shutil.copy(os.path.join(landing, name), folder / name)
    out = st.security_events_bronze(spark, sf001, root=root, source=str(folder) + "/")
    assert_same(out, sf001, st.SECURITY_EVENTS_BRONZE_SQL)


def test_batch_report_reads_the_batch_once(spark, sf001):
    events = spark.read.parquet(f"{sf001}/security_events.parquet")
    out = batch_events(events, 1, integration_point="ip", asset_column="host", min_rows=10,
                       expected_columns=["host", "timestamp"], max_delay_seconds=600)
    out.collect()
    final = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 1


def test_telemetry_date_range_prunes_partitions(spark, sf001, tmp_path):
    import datetime as dt
    out = st.telemetry_stream_sink(spark, sf001, root=str(tmp_path))
    sink = TelemetryTable(str(tmp_path / "telemetry"), stream="telemetry")
    day = dt.date(2026, 3, 10)
    recent = sink.events(spark, since=day, until=day)
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert recent.count() == out.filter(F.col("event_date") == F.lit(day)).count() > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_single_batch_report_matches_sql(spark, request, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    out = st.stream_report_table(spark, tables_dir, root=str(tmp_path)).drop("timestamp")
    nulls = ("MAP(['host', 'timestamp', 'event_type'], [count(*) FILTER (WHERE host IS NULL), "
             'count(*) FILTER (WHERE "timestamp" IS NULL), count(*) FILTER (WHERE event_type IS NULL)])')
    head = "'siem-raw-events' AS integration_point"
    sql = f"""
        SELECT {head}, 'heartbeat' AS type, 'siem-raw-events' AS table_name, CAST(0 AS BIGINT) AS batch_id,
          CAST(NULL AS BIGINT) AS row_count, CAST(NULL AS BIGINT) AS min_rows, CAST(NULL AS BIGINT) AS max_rows,
          CAST(NULL AS MAP(VARCHAR, BIGINT)) AS null_counts, CAST(NULL AS BIGINT) AS total_rows,
          CAST(NULL AS INTEGER) AS max_delay_seconds
        UNION ALL SELECT {head}, 'volume', 'siem-raw-events', 0, count(*), 10, NULL, NULL, NULL, NULL
          FROM security_events
        UNION ALL SELECT {head}, 'completeness', 'siem-raw-events', 0, NULL, NULL, NULL, {nulls}, count(*), NULL
          FROM security_events
        UNION ALL SELECT {head}, 'freshness', 'siem-raw-events', 0, NULL, NULL, NULL, NULL, NULL, 600"""
    assert_same(out, tables_dir, sql)


@pytest.mark.parametrize("job", ["stream_report_table", "stream_windowed_volume", "security_events_bronze"])
def test_streams_read_tables_of_several_files(spark, sf0001, job, tmp_path):
    events = spark.read.parquet(f"{sf0001}/security_events.parquet")
    events.repartition(4).write.parquet(str(tmp_path / "security_events.parquet"))
    run = getattr(st, job)
    total = {"stream_report_table": "sum(row_count)"}.get(job, "count(*)")
    one, four = (run(spark, d).selectExpr(total).first()[0] for d in (sf0001, str(tmp_path)))
    assert one == four and four
