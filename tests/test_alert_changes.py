"""Nightly changes of alerts against an evaluation of all telemetry at every night."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedhealth.functions.time import as_of_column
from feedhealth.operators.alert_changes import AlertChanges
from feedhealth.operators.evaluate import alert_lifecycle

NIGHTS = [dt.datetime(2026, 3, d) for d in range(9, 14)]
COLUMNS = ["integration_point", "table_name", "rule", "alert_type", "started_at"]


@pytest.fixture(scope="module")
def telemetry(spark, odd, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("telemetry") / "rows")
    spark.read.parquet(f"{odd}/telemetry.parquet").where(
        F.col("timestamp") < as_of_column(NIGHTS[-1] + dt.timedelta(hours=5))).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def expected(telemetry):
    found = {}
    for night in NIGHTS:
        for row in alert_lifecycle(telemetry, night).collect():
            key = tuple(row[c] for c in COLUMNS)
            found.setdefault((*key, "opened"), (night, None))
            if row.status == "resolved":
                found.setdefault((*key, "resolved"), (night, row.resolved_at))
    return sorted(((*key, *value) for key, value in found.items()), key=str)


def rows(log):
    got = log.current().select(*COLUMNS, "change", "evaluated_at", "resolved_at").collect()
    return sorted((tuple(r) for r in got), key=str)


def test_runs_on_new_telemetry_equal_full_evaluations(spark, telemetry, expected, tmp_path):
    assert len(expected) > 50
    log = AlertChanges(spark, str(tmp_path))
    log.evaluate(telemetry.where(F.col("timestamp") <= as_of_column(NIGHTS[1])), NIGHTS[1])
    log.evaluate(telemetry.where(F.col("timestamp") > as_of_column(NIGHTS[1])), NIGHTS[3])  # holds later rows too
    log.evaluate(telemetry.limit(0), NIGHTS[4])
    assert rows(log) == expected


def test_late_and_repeated_telemetry_corrects_its_subjects(spark, telemetry, expected, tmp_path):
    log = AlertChanges(spark, str(tmp_path))
    late = F.pmod(F.xxhash64("timestamp"), F.lit(7)) == 0
    log.evaluate(telemetry.where(~late), NIGHTS[3])
    log.evaluate(telemetry.where(late), NIGHTS[4])
    assert rows(log) == expected
    log.evaluate(telemetry.where("table_name < 'm'"), NIGHTS[4])
    assert rows(log) == expected
