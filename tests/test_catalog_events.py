import json
import datetime as dt
import time

import pytest
from pyspark.sql import functions as F
from feedhealth.plans import events
from tests.compare import duckdb_rows


def test_approx_hosts_within_error(spark, sf001):
    got = {(r.feed, r.day): (r.approx_hosts, r.events)
           for r in events.approx_hosts_per_feed(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, """
        SELECT feed, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE), count(DISTINCT lower(trim(host))),
               count(*) FROM security_events WHERE host IS NOT NULL AND "timestamp" IS NOT NULL
        GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for feed, day, hosts, n in exact:
        approx, count = got[(feed, day)]
        assert count == n
        assert abs(approx - hosts) <= 0.08 * hosts


# Made-up catalog snapshots for the test.
def _inventory(spark, rows):
    return spark.createDataFrame(rows, "snapshot_time timestamp, catalog string, schema_name string, "
                                       "name string, kind string, owner string, fingerprint string, "
                                       "upstream array<string>")
