import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedhealth.functions import enrich as E
from feedhealth.plans import enrichment as p
from tests.compare import assert_same

CASES = [
    (p.dash_active_kpis, p.DASH_ACTIVE_KPIS_SQL),
    (p.dash_root_cause_share, p.DASH_ROOT_CAUSE_SHARE_SQL),
    (p.dash_cause_by_severity, p.DASH_CAUSE_BY_SEVERITY_SQL),
    (p.dash_cause_timeline, p.DASH_CAUSE_TIMELINE_SQL),
    (p.dash_top_groups, p.DASH_TOP_GROUPS_SQL),
    (p.dash_insight_detail, p.DASH_INSIGHT_DETAIL_SQL),
    (p.gold_root_cause_summary, p.GOLD_ROOT_CAUSE_SUMMARY_SQL),
    (p.active_alerts_classified, p.ACTIVE_ALERTS_CLASSIFIED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_context_summary(spark, sf001):
    row = p.alert_context_summary(spark, sf001).collect()[0]
    lines = row.context.split("\n")
    assert lines[0].startswith("Total active alerts: ")
    assert [line.split(":")[0] for line in lines] == [
        "Total active alerts", "High severity", "Medium severity", "Low severity",
        "Affected asset groups", "Affected flows", "Oldest unresolved alert", "Alert types"]
    assert len(row.executive_summary.split()) <= 50


def test_risk_prompt(spark, sf001):
    row = p.risk_assessment_prompt(spark, sf001).collect()[0]
    assert row.context.startswith("Current visibility status:\n- Active silence alerts: ")
    assert row.prompt.endswith(row.context) and "critical/high/medium/low" in row.prompt
    assert row.risk_assessment.startswith("Risk level: ")


def test_gold_executive(spark, sf001):
    row = p.gold_executive_summary(spark, sf001).collect()[0]
    assert [line.split(":")[0] for line in row.context.split("\n")] == [
        "Total active alerts", "By cause", "By severity", "Affected groups"]


def test_extracted_fields(spark, sf001):
    out = p.alerts_extracted(spark, sf001)
    assert out.schema["extracted"].dataType.fieldNames() == list(E.DETAIL_FIELDS)
    first = out.first()
    assert first.alert_text.startswith("Alert ID ")


def test_enriched_table_written(spark, sf001, tmp_path):
    out = p.alerts_enriched_table(spark, sf001, output_path=str(tmp_path / "enriched"))
    assert out.filter(F.col("status") != "active").count() == 0
    assert out.columns[-2:] == ["probable_cause", "ai_insights"]
    first = out.count()
    again = p.alerts_enriched_table(spark, sf001, output_path=str(tmp_path / "enriched"))
    assert again.count() == first


def _lines(text):
    return dict(line.split(": ", 1) if ": " in line else (line, "") for line in text.split("\n"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_context_values_match_sql(spark, request, folder):
    from tests.compare import duckdb_rows
    tables_dir = request.getfixturevalue(folder)
    got = _lines(p.alert_context_summary(spark, tables_dir).first().context)
    _, [(total, high, medium, low, oldest)] = duckdb_rows(tables_dir, """
        SELECT count(*), count(*) FILTER (WHERE severity = 'high'),
          count(*) FILTER (WHERE severity = 'medium'), count(*) FILTER (WHERE severity = 'low'),
          min(started_at) AT TIME ZONE 'UTC' FROM alerts WHERE status = 'active'""")
    assert (got["Total active alerts"], got["High severity"], got["Medium severity"],
            got["Low severity"]) == (str(total), str(high), str(medium), str(low))
    assert got["Oldest unresolved alert"].startswith(oldest.strftime("%Y-%m-%d %H:%M:%S"))
    for label, column in [("Affected asset groups", "asset_group_name"), ("Affected flows", "flow_name"),
                          ("Alert types", "alert_type")]:
        _, rows = duckdb_rows(tables_dir, f"SELECT DISTINCT {column} FROM alerts "
                                          f"WHERE status = 'active' AND {column} IS NOT NULL")
        assert set(filter(None, got[label].split(", "))) == {r[0] for r in rows}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_risk_context_values_match_sql(spark, request, folder):
    from tests.compare import duckdb_rows
    tables_dir = request.getfixturevalue(folder)
    got = _lines(p.risk_assessment_prompt(spark, tables_dir).first().context)
    _, [(silence, degradation, high, gap)] = duckdb_rows(tables_dir, """
        SELECT count(*) FILTER (WHERE status = 'active' AND alert_type = 'silence'),
          count(*) FILTER (WHERE status = 'active' AND alert_type = 'degradation'),
          count(*) FILTER (WHERE status = 'active' AND severity = 'high'),
          max(date_sub('hour', started_at, coalesce(resolved_at, TIMESTAMPTZ '2026-03-30 00:00:00+00')))
        FROM alerts""")
    assert got["- Active silence alerts"] == str(silence)
    assert got["- Active degradation alerts"] == str(degradation)
    assert got["- High severity count"] == str(high)
    assert got["- Longest gap"] == f"{gap} hours"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_detailed_text_matches_sql(spark, request, folder):
    from tests.compare import duckdb_rows
    tables_dir = request.getfixturevalue(folder)
    got = sorted((r.id, r.alert_text) for r in p.alerts_extracted(spark, tables_dir).collect())
    _, want = duckdb_rows(tables_dir, """
        SELECT id, 'Alert ID ' || id || ': Security feed "' || flow_name || '" for asset group "'
          || asset_group_name || '" has been in "' || status || '" state since '
          || CAST(started_at AT TIME ZONE 'UTC' AS VARCHAR)
          || CASE WHEN resolved_at IS NOT NULL
                  THEN ', resolved at ' || CAST(resolved_at AT TIME ZONE 'UTC' AS VARCHAR)
                  ELSE ', still unresolved' END
          || '. Severity: ' || severity || '. Alert type: ' || alert_type || '.'
        FROM alerts WHERE status = 'active'""")
    assert got == sorted(want, key=lambda r: (r[0] is None, r))
