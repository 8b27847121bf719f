import datetime as dt

import pytest
from feedhealth.operators.sequence import with_previous
from feedhealth.plans import evaluation as e
from tests.compare import assert_same

CASES = [
    (e.eval_silence_current, e.EVAL_SILENCE_CURRENT_SQL),
    (e.eval_silence_history, e.EVAL_SILENCE_HISTORY_SQL),
    (e.eval_volume_breach, e.EVAL_VOLUME_BREACH_SQL),
    (e.eval_null_rate, e.EVAL_NULL_RATE_SQL),
    (e.eval_freshness_breach, e.EVAL_FRESHNESS_BREACH_SQL),
    (e.eval_alert_lifecycle, e.EVAL_ALERT_LIFECYCLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_with_previous_matches_plain_lag(spark):
    base = dt.datetime(2026, 3, 1)
    rows = [("a" if i % 3 else "b", base + dt.timedelta(minutes=37 * i), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v int")
    got = {(r.k, r.ts): (r.prev_ts, r.prev_v) for r in
           with_previous(df, ["k"], "ts", ["v"], bucket_seconds=3600).collect()}
    want = {}
    for key in ("a", "b"):
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        prev = (None, None)
        for r in seq:
            want[(key, r[1])] = prev
            prev = (r[1], r[2])
    assert got == want
