"""Grouping alerts that share a host or group and start close together into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import stored
from .sequence import place_among, with_previous


def _bursts(alerts: DataFrame, apart_seconds: int) -> DataFrame:
    """Each alert with the bursts it is in: alerts of one host or group, each soon after the one before it.

    Starts are compared with the start before, per key and hour, so a key with
    many alerts makes neither pairs nor one large task.
    """
    keyed = alerts.select("id", "started_at", F.explode(F.array_union(
        F.transform("assets", lambda a: F.concat(F.lit("asset "), a)),
        F.transform("groups", lambda g: F.concat(F.lit("group "), g)))).alias("key")).where("started_at is not null")
    times = with_previous(keyed.select("key", "started_at").distinct(), ["key"], "started_at", bucket_seconds=3600)
    since = F.unix_micros("started_at") - F.unix_micros("prev_started_at")
    firsts = times.where(F.col("prev_started_at").isNull() | (since > apart_seconds * 1_000_000)).select("key", "started_at")
    # A burst's own first alert counts as after its start, hence the microsecond.
    points = keyed.select("id", "key", (F.col("started_at") + F.expr("INTERVAL 1 MICROSECOND")).alias("started_at"))
    return place_among(points, firsts, "key", "started_at").select(
        "id", F.xxhash64("key", "last_before").alias("burst_a"), F.xxhash64(F.lit("burst"), "key", "last_before").alias("burst_b"))


def _connected(members: DataFrame) -> DataFrame:
    """The smallest alert id that every alert is connected with: ``id``, ``incident_id``.

    In each round a burst learns the smallest id that its alerts know. They
    learn it from there, and so does the alert whose id they knew before. Then
    each alert takes over what the alert it knows has learnt. Groups so merge
    with neighbours as a whole, and rounds grow with the logarithm of the
    distance. Each is stored.
    """
    burst = ["burst_a", "burst_b"]
    found = members.select("id").distinct().withColumn("incident_id", F.col("id"))
    while True:
        knowing = members.join(found, "id")
        least = knowing.groupBy(*burst).agg(F.min("incident_id").alias("least"))
        told = knowing.join(least, burst).select(F.explode(F.array("id", "incident_id")).alias("id"), "least")
        heard = stored(told.groupBy("id").agg(F.min("least").alias("incident_id")), "incident_round")
        further = heard.select(F.col("id").alias("incident_id"), F.col("incident_id").alias("further"))
        after = stored(heard.join(further, "incident_id").select("id", F.col("further").alias("incident_id")), "incident_round")
        if after.join(found.withColumnRenamed("incident_id", "before"), "id").where("incident_id != before").isEmpty():
            return after
        found = after


def incidents(alerts: DataFrame, apart_seconds: int = 300) -> DataFrame:
    """One row per incident: its start, last start and end, and how many alerts, hosts and flows it has.

    Rows of one id are one alert, which starts at its earliest start and is open
    if none of them is resolved. Alerts are linked if they share a host or an
    asset group and start at most ``apart_seconds`` apart; links are followed.
    Alerts without a start, host or group are incidents of their own.
    """
    one = stored(alerts.where("id is not null").groupBy("id").agg(
        F.min("started_at").alias("started_at"), F.max("resolved_at").alias("resolved_at"),
        F.collect_set("asset_identifier").alias("assets"), F.collect_set("asset_group_name").alias("groups"),
        F.collect_set("flow_name").alias("flows"), (F.count_if(F.col("status") == "resolved") == 0).alias("open")), "alerts_by_id")
    linked = _connected(stored(_bursts(one, apart_seconds).distinct(), "alert_bursts"))
    placed = one.join(linked, "id", "left").withColumn("incident_id", F.coalesce("incident_id", "id"))
    whole = placed.groupBy("incident_id").agg(
        F.min("started_at").alias("started_at"), F.max("started_at").alias("last_started_at"),
        F.when(~F.bool_or("open"), F.max("resolved_at")).alias("resolved_at"), F.count(F.lit(1)).alias("alerts"))
    # Hosts and flows are counted by groups of their own: an incident may hold a third of all alerts.
    assets = (placed.select("incident_id", F.explode("assets").alias("a")).distinct()
              .groupBy("incident_id").agg(F.count("a").alias("assets")))
    flows = placed.select("incident_id", F.explode("flows").alias("f")).groupBy("incident_id").agg(
        F.sort_array(F.collect_set("f")).alias("flows"))
    return whole.join(assets, "incident_id", "left").join(flows, "incident_id", "left").select(
        *whole.columns, F.coalesce("assets", F.lit(0)).alias("assets"),
        F.coalesce("flows", F.array().cast("array<string>")).alias("flows"))
