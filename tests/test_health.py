import pytest

from feedhealth.plans import health
from tests.compare import assert_same

CASES = [
    (health.flow_blind_asset_share, health.FLOW_BLIND_ASSET_SHARE_SQL),
    (health.host_daily_volume_drop, health.HOST_DAILY_VOLUME_DROP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_volume_drop_finds_a_quiet_day(spark, tmp_path):
    import datetime as dt
    # Made-up events for the test: a host with 10 events a day, then 1, and one that falls silent.
    rows = []
    for day in range(8):
        n = 10 if day < 7 else 1
        rows += [(f"e{day}-{i}", dt.datetime(2026, 3, 1 + day, 12, i), "Host-A ") for i in range(n)]
        rows += [(f"s{day}-{i}", dt.datetime(2026, 3, 1 + day, 13, i), "host-b") for i in range(10) if day < 7]
    df = spark.createDataFrame(rows, "event_id string, timestamp timestamp, host string").selectExpr(
        "*", "timestamp AS ingested_at")
    df.write.parquet(str(tmp_path / "security_events.parquet"))
    out = health.host_daily_volume_drop(spark, str(tmp_path)).collect()
    assert sorted((r.host, r.day.day, r.events, r.baseline) for r in out) == [("host-a", 8, 1, 10.0), ("host-b", 8, 0, 10.0)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_subject_health_matches_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same(health.telemetry_subject_health(spark, tables_dir), tables_dir,
                health.TELEMETRY_SUBJECT_HEALTH_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_alert_reopen_matches_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same(health.alert_reopen_by_flow(spark, tables_dir), tables_dir,
                health.ALERT_REOPEN_BY_FLOW_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_blind_time_matches_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    out = health.flow_blind_time_daily(spark, tables_dir)
    assert_same(out, tables_dir, health.FLOW_BLIND_TIME_DAILY_SQL)
    assert out.where("blind_seconds > 86400 * blind_assets").count() == 0
