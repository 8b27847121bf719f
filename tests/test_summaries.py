"""Answers from stored summaries against exact ones, within the errors that the sketches promise."""

import datetime as dt
import math

import pytest

from feedhealth.operators import summaries
from feedhealth.plans.summaries import detection_time_percentiles, feed_host_turnover


def hosts_by_week(spark, tables):
    found, events = {}, {}
    for r in spark.read.parquet(f"{tables}/security_events.parquet").select("feed", "host", "timestamp").collect():
        if r.host is not None and r.timestamp is not None:
            key = r.feed, r.timestamp.date() - dt.timedelta(days=r.timestamp.weekday())
            found.setdefault(key, set()).add(r.host.strip(" ").lower())
            events[key] = events.get(key, 0) + 1
    return found, events


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_turnover_is_near_the_exact_counts(spark, request, folder):
    tables = request.getfixturevalue(folder)
    hosts, events = hosts_by_week(spark, tables)
    week = dt.timedelta(days=7)
    got = {(r.feed, r.week): r for r in feed_host_turnover(spark, tables).collect()}
    assert set(got) == set(hosts) | {(feed, w + week) for feed, w in hosts}
    for key, r in got.items():
        now, past = hosts.get(key, set()), hosts.get((key[0], key[1] - week), set())
        near = 0.08 * len(now | past)
        assert r.events == events.get(key, 0) and abs(r.hosts - len(now)) <= near
        assert abs(r.new_hosts - len(now - past)) <= near and abs(r.lost_hosts - len(past - now)) <= near


def test_parts_of_the_events_answer_like_the_whole(spark, sf001, tmp_path):
    events = spark.read.parquet(f"{sf001}/security_events.parquet")
    for part in ("hour(timestamp) < 9", "hour(timestamp) >= 9"):
        summaries.hosts_by_hour(events.where(part)).write.mode("append").parquet(str(tmp_path / "hosts"))
    stored = spark.read.parquet(str(tmp_path / "hosts"))
    assert sorted(tuple(r) for r in summaries.host_turnover(stored).collect()) == sorted(
        tuple(r) for r in feed_host_turnover(spark, sf001).collect())
    one, other = [r.feed for r in events.groupBy("feed").count().orderBy("count").tail(2)]
    exact = events.where(f"feed = '{one}'").selectExpr("lower(trim(host)) h").intersect(
        events.where(f"feed = '{other}' and host is not null").selectExpr("lower(trim(host)) h")).count()
    assert summaries.hosts_shared(stored, one, other).first()[0] == pytest.approx(exact, rel=0.1)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_percentiles_are_within_two_percent_in_rank(spark, request, folder):
    tables = request.getfixturevalue(folder)
    groups = {}
    for r in spark.read.parquet(f"{tables}/alerts.parquet").where("resolved_at is not null").collect():
        minutes = math.trunc((r.resolved_at - r.started_at).total_seconds() / 60) if r.started_at else None
        day = r.started_at and r.started_at.date()
        values = {"severity": r.severity, "alert_type": r.alert_type, "asset_group_name": r.asset_group_name,
                  "flow_name": r.flow_name, "alert_day": day and str(day),
                  "alert_week": day and str(day - dt.timedelta(days=day.weekday())), "all": None}
        for key in values.items():
            groups.setdefault(key, []).append(minutes)
    got = {(r.dimension, r.value): r for r in detection_time_percentiles(spark, tables).collect()}
    assert set(got) == set(groups)
    for key, minutes in groups.items():
        known = sorted(m for m in minutes if m is not None)
        point = lambda p: known[max(0, min(len(known), math.ceil(len(known) * p / 100 - 1e-9)) - 1)]
        assert got[key].resolved == len(minutes)
        assert point(48) <= got[key].p50_minutes <= point(52) and point(93) <= got[key].p95_minutes <= point(97)


def test_nothing_resolved_gives_no_rows(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/alerts.parquet").limit(0).write.parquet(str(tmp_path / "alerts.parquet"))
    assert detection_time_percentiles(spark, str(tmp_path)).count() == 0
