import datetime as dt
import ipaddress

import pytest
from pyspark.sql import functions as F

from feedhealth.operators.clean_events import clean_address
from feedhealth.plans import streams
from tests.compare import assert_same

CASES = [
    (streams.security_events_deduplicated, streams.SECURITY_EVENTS_DEDUPLICATED_SQL),
    (streams.stream_freshness_alerts, streams.STREAM_FRESHNESS_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_addresses_are_those_the_standard_library_accepts(spark):
    texts = ["10.0.0.1", "255.255.255.255", "256.1.1.1", "01.2.3.4", "1.2.3", "1.2.3.4.5", "::", "::1", "1::", "fe80::1:2",
             "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8:9", "1:2:3:4:5:6:7", "1:2:3:4:5:6:7::", "1:2:3:4::5:6:7:8", "1::2::3",
             "::ffff:1.2.3.4", "::1.2.3.400", "12345::", "g::", ":1", "1:", ":::", "", " 1.2.3.4\n", "1:2:3:4:5:6:1.2.3.4"]

    def valid(text):
        try:
            return bool(ipaddress.ip_address(text))
        except ValueError:
            return False
    rows = spark.createDataFrame([(t,) for t in texts], "ip string").select("ip", clean_address("ip").alias("kept")).collect()
    assert {r.ip: r.kept is not None for r in rows} == {t: valid(t) for t in texts}
