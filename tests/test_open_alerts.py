"""Events labelled with open alerts against SQL over the whole tables, however both arrive."""

import pytest
from pyspark.sql import functions as F

from feedhealth.operators.open_alerts import LabelledEvents, together
from feedhealth.plans import streams

from .compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_labels_equal_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(streams.events_with_alert_state(spark, tables), tables, streams.EVENTS_WITH_ALERT_STATE_SQL)


def test_late_alerts_correct_events_already_written(spark, odd, tmp_path):
    labelled = LabelledEvents(spark, str(tmp_path))
    part = lambda table, k: spark.read.parquet(f"{odd}/{table}.parquet").where(F.pmod(F.xxhash64(F.struct("*")), F.lit(3)) == k)
    none = spark.read.parquet(f"{odd}/alerts.parquet").limit(0)
    labelled.update(together(part("security_events", 0), none), 0)
    labelled.update(together(part("security_events", 1), part("alerts", 0)), 1)
    labelled.update(together(part("security_events", 1).limit(0), part("alerts", 1)), 2)
    for _ in range(2):  # the last batch is replayed
        labelled.update(together(part("security_events", 2), part("alerts", 2)), 3)
    assert_same(labelled.current(), odd, streams.EVENTS_WITH_ALERT_STATE_SQL)
