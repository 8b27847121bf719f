import pytest
from pyspark.sql import functions as F

from feedhealth.operators import observe
from feedhealth.operators.profile import Profile
from feedhealth.plans import profiles as p
from tests.compare import assert_same

CASES = [
    (p.profile_volume_table, p.PROFILE_VOLUME_TABLE_SQL),
    (p.profile_volume_asset, p.PROFILE_VOLUME_ASSET_SQL),
    (p.profile_completeness_table, p.PROFILE_COMPLETENESS_TABLE_SQL),
    (p.profile_completeness_asset_shared, p.PROFILE_COMPLETENESS_ASSET_SHARED_SQL),
    (p.profile_completeness_asset_exact, p.PROFILE_COMPLETENESS_ASSET_EXACT_SQL),
    (p.profile_freshness_table, p.PROFILE_FRESHNESS_TABLE_SQL),
    (p.profile_freshness_asset, p.PROFILE_FRESHNESS_ASSET_SQL),
    (p.profile_fused, p.PROFILE_FUSED_SQL),
    (p.observed_table_telemetry, p.OBSERVED_TABLE_TELEMETRY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_heartbeats(spark, sf001):
    table = p.profile_heartbeat_table(spark, sf001).collect()
    assert len(table) == 1 and table[0].table_name == "security_events"
    assert table[0].interval_seconds == 300 and table[0].timestamp is not None
    hosts = p.profile_heartbeat_asset(spark, sf001)
    events = spark.read.parquet(f"{sf001}/security_events.parquet")
    want = {r.host for r in events.select("host").distinct().collect() if r.host is not None}
    assert {r.table_name for r in hosts.collect()} == want


def _mock_frame(spark):
    # Made-up rows for the test: three hosts with 40, 35 and 25 rows, and three without a host.
    rows = [("h1", "a")] * 40 + [("h2", None)] * 35 + [("h3", "c")] * 25 + [(None, None)] * 3
    return spark.createDataFrame(rows, "host string, message string")


def test_asset_scope_laws(spark):
    df = _mock_frame(spark)
    prof = Profile(df, "ip", "t", asset_column="host", expected_columns=["message", "missing"])
    vol = {r.table_name: r.row_count for r in prof.volume(per_asset=True).collect()}
    assert vol == {"h1": 40, "h2": 35, "h3": 25}
    exact = {r.table_name: (r.null_counts, r.total_rows)
             for r in prof.completeness(per_asset=True, exact=True).collect()}
    assert exact["h2"] == ({"message": 35}, 35) and exact["h1"] == ({"message": 0}, 40)
    shared = {r.table_name: (r.null_counts, r.total_rows)
              for r in prof.completeness(per_asset=True).collect()}
    assert len(shared) == 3 and all(v == ({"message": 38}, 103) for v in shared.values())
    fused = {(r.scope, r.subject): r for r in prof.fused().collect()}
    assert fused[("table", "t")].assets == 3 and fused[("table", "t")].row_count == 103


def test_no_asset_fallbacks(spark):
    df = spark.createDataFrame([(None, 1)] * 5, "host string, v int")
    prof = Profile(df, "ip", "t", asset_column="host", expected_columns=["v"])
    assert [r.table_name for r in prof.heartbeat(per_asset=True).collect()] == ["t"]
    assert prof.volume(per_asset=True).count() == 0
    assert [r.table_name for r in prof.completeness(per_asset=True).collect()] == ["t"]


def test_empty_table_still_reports(spark):
    df = spark.createDataFrame([], "host string, v int")
    prof = Profile(df, "ip", "t", expected_columns=["v"])
    rows = prof.volume().collect()
    assert len(rows) == 1 and rows[0].row_count == 0
    assert prof.heartbeat().count() == 1


def test_observer_returns_table_and_swallows_errors(spark):
    sink = observe.CollectingEmitter()

    @observe.volume(integration_point="ip", emitter=sink)
    def my_table():
        return spark.range(7)

    out = my_table()
    assert my_table.__name__ == "my_table" and out.count() == 7
    assert sink.events().collect()[0].table_name == "my_table"

    class Broken:
        def emit(self, events):
            raise RuntimeError("sink down")

    @observe.heartbeat(integration_point="ip", emitter=Broken())
    def other():
        return spark.range(3)

    assert other().count() == 3


def test_streaming_frames_downgrade(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "in"))
    sink = observe.CollectingEmitter()

    @observe.volume(integration_point="ip", emitter=sink)
    @observe.completeness(integration_point="ip", expected_columns=["id"], emitter=sink)
    def stream_table():
        return spark.readStream.schema("id long").parquet(str(tmp_path / "in"))

    assert stream_table().isStreaming
    kinds = sorted((r.type, r.interval_seconds, r.total_rows) for r in sink.events().collect())
    assert kinds == [("completeness", None, None), ("heartbeat", None, None)]


def test_fused_is_one_scan(spark, sf001):
    df = p.profile_fused(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 1 and "ReusedExchange" in final


def test_fused_equals_separate(spark, sf001):
    fused = {r.subject: r for r in p.profile_fused(spark, sf001).filter(F.col("scope") == "asset").collect()}
    vol = {r.table_name: r.row_count for r in p.profile_volume_asset(spark, sf001).collect()}
    assert vol == {k: v.row_count for k, v in fused.items()}


def test_stacked_observers_read_once(spark, sf001):
    sink = observe.CollectingEmitter()

    @observe.heartbeat(integration_point="ip", emitter=sink)
    @observe.volume(integration_point="ip", min_rows=100, asset_column="host", emitter=sink)
    @observe.completeness(integration_point="ip", expected_columns=list(p.EXPECTED), emitter=sink)
    @observe.freshness(integration_point="ip", event_time_column="timestamp", emitter=sink)
    def security_events():
        return spark.read.parquet(f"{sf001}/security_events.parquet")

    security_events()
    df = sink.events()
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 1


def test_nested_table_functions_report_separately(spark):
    sink = observe.CollectingEmitter()

    @observe.volume(integration_point="ip", emitter=sink)
    def inner():
        return spark.range(5)

    @observe.volume(integration_point="ip", emitter=sink)
    @observe.heartbeat(integration_point="ip", emitter=sink)
    def outer():
        return inner().union(spark.range(2))

    outer()
    rows = sorted((r.table_name, r.type, r.row_count) for r in sink.events().collect())
    assert rows == [("inner", "volume", 5), ("outer", "heartbeat", None), ("outer", "volume", 7)]


def test_missing_expected_columns(spark):
    df = spark.createDataFrame([("h1", None), ("h2", "x")], "host string, message string")
    skip = Profile(df, "ip", "t", expected_columns=["message", "absent"]).completeness().first()
    assert skip.null_counts == {"message": 1}
    all_null = Profile(df, "ip", "t", expected_columns=["message", "absent"],
                       missing="all_null").completeness().first()
    assert all_null.null_counts == {"message": 1, "absent": 2}
    with pytest.raises(ValueError, match="absent"):
        Profile(df, "ip", "t", expected_columns=["absent"], missing="error")


def test_names_with_dots_and_spaces(spark):
    # Made-up rows with awkward column names, for the test.
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 3)], "`asset.name` string, `row value` int")
    prof = Profile(df, "ip", "t", asset_column="asset.name", expected_columns=["row value"])
    rows = {r.table_name: (r.null_counts, r.total_rows)
            for r in prof.completeness(per_asset=True, exact=True).collect()}
    assert rows == {"a": ({"row value": 1}, 2)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_heartbeats_match_sql_apart_from_report_time(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same(p.profile_heartbeat_asset(spark, tables_dir).drop("timestamp"), tables_dir, """
        WITH h AS (SELECT DISTINCT host FROM security_events WHERE host IS NOT NULL)
        SELECT 'siem-normalized' AS integration_point, 'heartbeat' AS type, host AS table_name,
          CAST(300 AS INTEGER) AS interval_seconds FROM h
        UNION ALL SELECT 'siem-normalized', 'heartbeat', 'security_events', 300
        WHERE NOT EXISTS (SELECT 1 FROM h)""")
    assert_same(p.profile_heartbeat_table(spark, tables_dir).drop("timestamp"), tables_dir, """
        SELECT 'siem-normalized' AS integration_point, 'heartbeat' AS type,
          'security_events' AS table_name, CAST(300 AS INTEGER) AS interval_seconds""")
