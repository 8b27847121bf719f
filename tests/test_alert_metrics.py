import pytest

from feedhealth.plans import alert_metrics as am
from feedhealth.plans import feed_health as fh
from feedhealth.plans import questions as q
from tests.compare import assert_same

CASES = [
    (am.alert_metrics_by_severity, am.ALERT_METRICS_BY_SEVERITY_SQL),
    (am.alert_metrics_by_type, am.ALERT_METRICS_BY_TYPE_SQL),
    (am.alert_metrics_by_group, am.ALERT_METRICS_BY_GROUP_SQL),
    (am.alert_metrics_by_flow, am.ALERT_METRICS_BY_FLOW_SQL),
    (am.alert_metrics_by_day, am.ALERT_METRICS_BY_DAY_SQL),
    (am.alert_metrics_by_week, am.ALERT_METRICS_BY_WEEK_SQL),
    (am.alert_metrics_rollup, am.ALERT_METRICS_ROLLUP_SQL),
    (am.active_by_severity_ordered, am.ACTIVE_BY_SEVERITY_ORDERED_SQL),
    (am.weekly_blind_spot_trend, am.WEEKLY_BLIND_SPOT_TREND_SQL),
    (fh.feed_health_by_flow_group, fh.FEED_HEALTH_BY_FLOW_GROUP_SQL),
    (fh.feed_health_by_enabled, fh.FEED_HEALTH_BY_ENABLED_SQL),
    (fh.feed_health_total, fh.FEED_HEALTH_TOTAL_SQL),
    (q.ask_silent_last_24h, q.ASK_SILENT_LAST_24H_SQL),
    (q.ask_coverage_pct, q.ASK_COVERAGE_PCT_SQL),
    (q.ask_longest_gap_month, q.ASK_LONGEST_GAP_MONTH_SQL),
    (q.ask_active_by_severity, q.ASK_ACTIVE_BY_SEVERITY_SQL),
    (q.ask_mttd_week, q.ASK_MTTD_WEEK_SQL),
    (q.ask_top_blind_spot_groups, q.ASK_TOP_BLIND_SPOT_GROUPS_SQL),
    (q.ask_silent_trend_30d, q.ASK_SILENT_TREND_30D_SQL),
    (q.ask_disabled_flows, q.ASK_DISABLED_FLOWS_SQL),
    (q.ask_healthy_flow_pct, q.ASK_HEALTHY_FLOW_PCT_SQL),
    (q.ask_open_high_alerts, q.ASK_OPEN_HIGH_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_active_ordered_descending(spark, sf001):
    rows = am.active_by_severity_ordered(spark, sf001).collect()
    counts = [r.active_alerts for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_weekly_trend_in_week_order(spark, sf001):
    weeks = [r.alert_week for r in am.weekly_blind_spot_trend(spark, sf001).collect()]
    assert weeks == sorted(weeks, key=lambda w: (w is not None, w))


def test_rollup_levels_add_up(spark, sf001):
    rows = am.alert_metrics_rollup(spark, sf001).collect()
    total = [r for r in rows if r.level == 3]
    assert len(total) == 1
    for level in (1, 2):
        assert sum(r.total_alerts for r in rows if r.level == level) == total[0].total_alerts


def test_trend_has_every_day(spark, sf001):
    rows = q.ask_silent_trend_30d(spark, sf001).collect()
    assert len(rows) == 30 and len({r.day for r in rows}) == 30


OTHER_AS_OF = "2026-03-15 12:00:00"
AS_OF_CASES = [
    (am.alert_metrics_by_severity, am.ALERT_METRICS_BY_SEVERITY_SQL),
    (am.alert_metrics_rollup, am.ALERT_METRICS_ROLLUP_SQL),
    (am.weekly_blind_spot_trend, am.WEEKLY_BLIND_SPOT_TREND_SQL),
    (q.ask_silent_last_24h, q.ASK_SILENT_LAST_24H_SQL),
    (q.ask_top_blind_spot_groups, q.ASK_TOP_BLIND_SPOT_GROUPS_SQL),
    (q.ask_open_high_alerts, q.ASK_OPEN_HIGH_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", AS_OF_CASES, ids=[c[0].__name__ for c in AS_OF_CASES])
def test_other_as_of(spark, sf001, job, sql):
    shifted = sql.replace("2026-03-30 00:00:00+00", OTHER_AS_OF + "+00")
    assert shifted != sql
    assert_same(job(spark, sf001, as_of=OTHER_AS_OF), sf001, shifted)
