import datetime as dt
import time

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from feedhealth.functions.enrich import ModelExtractor
from feedhealth.operators.evaluate import alert_lifecycle, lifecycle_to_alerts
from feedhealth.operators.upsert import EvaluatedAlertLog
from feedhealth.plans import alert_metrics, enrichment, evaluation
from feedhealth.tables import read_table
from tests.compare import duckdb_rows, norm, spark_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_worklist_covers_every_open_alert_once(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    tasks = enrichment.remediation_worklist(spark, tables_dir)
    totals = tasks.agg(F.sum("alerts"), F.sum("blind_spot_hours"), F.min("oldest_started_at")).first()
    _, want = duckdb_rows(tables_dir, """
        WITH o AS (SELECT id, min(started_at) AS s FROM alerts GROUP BY 1
                   HAVING bool_or(status = 'active') AND NOT bool_or(status = 'resolved'))
        SELECT count(*), sum(date_sub('hour', s, TIMESTAMPTZ '2026-03-30 00:00:00+00')), min(s) FROM o""")
    assert tuple(norm(v) for v in totals) == tuple(norm(v) for v in want[0])


def _made_up_answers(texts, fields):
    """Answers of a model made up for the test: every other one lacks a field, and one field is a number."""
    return [{"affected_component": "collector", "recommended_action": 7} if i % 2 else {"affected_component": "collector"}
            for i, _ in enumerate(texts)]


def test_faulty_model_fields_become_null_and_are_counted(spark, sf0001):
    faults = Observation("extraction")
    rows = enrichment.remediation_worklist(spark, sf0001, extractor=ModelExtractor(_made_up_answers), faults=faults).collect()
    assert {r.affected_component for r in rows} <= {"collector", None}
    assert all(r.recommended_action is None for r in rows)
    assert faults.get["faulty_fields"] == sum(r.alerts for r in rows if r.affected_component)


def test_evaluated_alerts_do_not_depend_on_earlier_evaluations(spark, sf0001, tmp_path):
    out = evaluation.evaluated_alerts_current(spark, sf0001, root=str(tmp_path / "a"))
    want = spark_rows(lifecycle_to_alerts(alert_lifecycle(read_table(spark, sf0001, "telemetry"))).select(out.columns[0], "status", "resolved_at"))
    assert sorted(map(str, want)) == sorted(map(str, spark_rows(out.select("id", "status", "resolved_at"))))
    once = evaluation.evaluated_alerts_current(spark, sf0001, root=str(tmp_path / "b"), earlier_hours=())
    assert sorted(map(str, spark_rows(out))) == sorted(map(str, spark_rows(once)))
    assert out.select("id").distinct().count() == out.count()
    assert alert_metrics.alert_metrics_by_severity(spark, str(tmp_path / "a")).count() > 0


def test_withdrawn_alerts_leave_the_log(spark, sf0001, tmp_path):
    alerts = lifecycle_to_alerts(alert_lifecycle(read_table(spark, sf0001, "telemetry"))).limit(5).cache()
    log = EvaluatedAlertLog(spark, str(tmp_path / "log"))
    log.record(alerts)
    gone = alerts.first().id
    log.record(alerts.where(F.col("id") != gone))
    log.compact()
    assert log.current().count() == 4 and log.current().where(F.col("id") == gone).count() == 0
    log.record(alerts.limit(0))
    log.compact()
    log.record(alerts.limit(0))
    assert log.current().count() == 0
    log.record(alerts)
    assert log.current().count() == 5
