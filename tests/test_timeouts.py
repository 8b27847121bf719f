import os

import pyarrow.parquet as pq
import pytest

from feedhealth.plans import streams as st
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_final_silences_match_sql(spark, request, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    out = st.stream_heartbeat_timeout(spark, tables_dir, root=str(tmp_path))
    assert_same(out, tables_dir, st.STREAM_HEARTBEAT_TIMEOUT_SQL)


def test_live_timers_agree_on_ordered_input(spark, sf001, tmp_path):
    table = pq.read_table(os.path.join(sf001, "security_events.parquet")).sort_by("timestamp")
    landing = tmp_path / "landing"
    landing.mkdir()
    step = table.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(table.slice(i * step, step), landing / f"p{i}.parquet")
    root = str(tmp_path / "run")
    final = st.stream_heartbeat_timeout(spark, sf001, root=root, source=str(landing),
                                        max_files_per_trigger=1)
    exact = {(r.host, r.silent_from, r.silent_until) for r in final.collect()}
    live = st.live_silences(spark, root).collect()
    closed = {(r.host, r.silent_from, r.silent_until) for r in live if r.status == "closed"}
    assert closed and closed <= exact
    opened = {(r.host, r.silent_from) for r in live if r.status == "open"}
    assert opened


def test_gap_boundaries(spark):
    import datetime as dt

    from feedhealth.streaming.timeouts import silence_gaps
    t0 = dt.datetime(2026, 3, 1, 0, 59, 59)
    hour = dt.timedelta(hours=1)
    # Made-up events for the test: exactly one timeout apart, then one microsecond more,
    # then a gap spanning several empty buckets, plus a repeat and a blank-padded host name.
    times = [t0, t0 + hour, t0 + 2 * hour + dt.timedelta(microseconds=1),
             t0 + 2 * hour + dt.timedelta(microseconds=1), t0 + 7 * hour]
    rows = [("h1" if i != 3 else " H1 ", t) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "host string, timestamp timestamp")
    got = sorted((r.silent_from, r.silent_until, r.silent_seconds) for r in silence_gaps(df).collect())
    assert got == [(t0 + hour, times[2], 3600),
                   (times[2], t0 + 7 * hour, 17999)]
