import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from feedhealth.operators.upsert import AlertStateLog, merge_alert_states

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$")


def _typed(value, type_name):
    if type_name == "STRING":
        if isinstance(value, str):
            return value
        if isinstance(value, (dict, list)):
            return ("json", json.dumps(value, sort_keys=True))
        return None
    if type_name == "TIMESTAMP":
        if isinstance(value, str) and ISO.match(value):
            t = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
            if t.tzinfo is not None:
                t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
            return t
        return None
    if type_name == "INT":
        return value if isinstance(value, int) and not isinstance(value, bool) else None
    if type_name == "BOOLEAN":
        return value if isinstance(value, bool) else None
    raise AssertionError(type_name)


def _spark_rows(df, resource):
    json_cols = {"traits", "stages"} if resource in ("entities", "coverage") else set()
    rows = []
    for r in df.collect():
        vals = []
        for name, v in zip(df.columns, r):
            if isinstance(v, str) and name not in ("id",) and v[:1] in "[{":
                try:
                    v = ("json", json.dumps(json.loads(v), sort_keys=True))
                except ValueError:
                    pass
            elif name in json_cols and v is not None and v[:1] in "[{":
                v = ("json", json.dumps(json.loads(v), sort_keys=True))
            vals.append(v)
        rows.append(tuple(vals))
    return rows


def _string_json(row):
    return tuple(v if not (isinstance(v, str) and v[:1] in "[{") else
                 ("json", json.dumps(json.loads(v), sort_keys=True)) for v in row)


def _pages_frame(spark, rows):
    schema = ("response_id bigint, fetch_id bigint, resource string, page int, "
              "fetched_at timestamp, status_code int, body string")
    t = dt.datetime(2026, 3, 1)
    full = [(i, f, r, p, t + dt.timedelta(seconds=i), s, b) for i, (f, r, p, s, b) in enumerate(rows)]
    return spark.createDataFrame(full, schema)


def test_alert_merge_order_independent_and_idempotent(spark, sf001, tmp_path):
    alerts = spark.read.parquet(f"{sf001}/alerts.parquet")
    once = sorted(merge_alert_states(alerts).collect(), key=lambda r: r.id)
    a, b = alerts.randomSplit([0.5, 0.5], seed=7)
    log = AlertStateLog(spark, str(tmp_path / "log"))
    log.append(b, 1)
    log.append(a, 2)
    log.append(b, 1)
    assert sorted(log.current().collect(), key=lambda r: r.id) == once
    assert log.log().count() == alerts.count()
