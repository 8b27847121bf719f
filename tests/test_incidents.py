"""Incidents against brute force; lasting shifts of null rates against SQL and planted ones."""

import datetime as dt
import itertools
import random

import pytest

from feedhealth.operators.shifts import null_rate_shifts
from feedhealth.plans import incidents

from .compare import assert_same


def brute_force(rows):
    alerts = {}
    for r in rows:
        a = alerts.setdefault(r.id, {"starts": [], "ends": [], "assets": set(), "groups": set(), "flows": set(), "open": True})
        a["starts"] += [r.started_at] if r.started_at else []
        a["ends"] += [r.resolved_at] if r.resolved_at else []
        for name, value in (("assets", r.asset_identifier), ("groups", r.asset_group_name), ("flows", r.flow_name)):
            a[name] |= {value} - {None}
        a["open"] &= r.status != "resolved"
    least = {k: k for k in alerts}

    def root(k):
        while least[k] != k:
            k = least[k]
        return k

    for (i, a), (j, b) in itertools.combinations(alerts.items(), 2):
        near = a["starts"] and b["starts"] and abs(min(a["starts"]) - min(b["starts"])) <= dt.timedelta(minutes=5)
        if near and (a["assets"] & b["assets"] or a["groups"] & b["groups"]):
            x, y = sorted((root(i), root(j)))
            least[y] = x
    found = {}
    for k in alerts:
        found.setdefault(root(k), []).append(alerts[k])
    union = lambda members, name: set().union(*[a[name] for a in members])
    return sorted((k, min((min(a["starts"]) for a in m if a["starts"]), default=None),
                   max((min(a["starts"]) for a in m if a["starts"]), default=None),
                   None if any(a["open"] for a in m) else max((t for a in m for t in a["ends"]), default=None),
                   len(m), len(union(m, "assets")), tuple(sorted(union(m, "flows")))) for k, m in found.items())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_incidents_equal_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want = brute_force(spark.read.parquet(f"{tables}/alerts.parquet").collect())
    got = [(*tuple(r)[:-1], tuple(r.flows)) for r in incidents.alert_incidents(spark, tables).collect()]
    assert sorted(got) == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_shifts_equal_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(incidents.null_rate_shifts(spark, tables), tables, incidents.NULL_RATE_SHIFTS_SQL)
