"""The asset registry over time, and one entry for assets that were registered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .crossref import host_key
from .joins import join_null_safe
from .sequence import as_of

EVENT = ["event_id", "timestamp", "host", "feed", "ingested_at"]
_FOUND = ["asset_id", "tenant_id", "valid_from"]


def asset_versions(entities: DataFrame) -> DataFrame:
    """Every version of every asset with the time it holds: ``valid_from`` up to ``valid_to`` (null: still).

    A version holds from its last update, or its creation, until the next one
    of the same id. Rows without id, host or time are left out.
    """
    versions = (entities.withColumn("valid_from", F.coalesce("updated_at", "created_at"))
                .where("id is not null and external_id is not null and valid_from is not null")
                .select("id", "external_id", "tenant_id", "valid_from").distinct())
    times = versions.select("id", "valid_from").distinct().withColumn(
        "valid_to", F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from")))
    return versions.join(times, ["id", "valid_from"])


def host_timeline(versions: DataFrame) -> DataFrame:
    """For each host the asset that stands for it from ``since`` on, until the host's next row; null if none does.

    Of several assets that hold, the latest version counts, then the smallest
    id and tenant. The versions of one host are compared in one row; events
    never meet versions directly.
    """
    order = lambda v: F.struct(-F.unix_micros(v["valid_from"]), v["id"], v["tenant_id"].isNull(), v["tenant_id"])
    version = F.struct("id", "tenant_id", "valid_from", "valid_to")
    hosts = versions.groupBy(host_key("external_id").alias("key")).agg(
        F.sort_array(F.collect_list(F.struct(order({c: F.col(c) for c in ("id", "tenant_id", "valid_from")}).alias("order"),
                                             version.alias("v")))).alias("sorted"))

    def best(at: Column) -> Column:
        holds = lambda s: (s["v"]["valid_from"] <= at) & (s["v"]["valid_to"].isNull() | (s["v"]["valid_to"] > at))
        return F.get(F.filter("sorted", holds), F.lit(0))["v"]

    changes = F.array_compact(F.array_distinct(F.concat(F.col("sorted.v.valid_from"), F.col("sorted.v.valid_to"))))
    rows = hosts.select("key", F.explode(F.transform(changes, lambda at: F.struct(at.alias("since"), best(at).alias("v")))).alias("r"))
    return rows.select("key", "r.since", F.col("r.v.id").alias("asset_id"), F.col("r.v.tenant_id").alias("tenant_id"),
                       F.col("r.v.valid_from").alias("valid_from"))


def with_asset(events: DataFrame, timeline: DataFrame) -> DataFrame:
    """Events with the asset and tenant valid at their time, null where there is none; repeated events stay."""
    placeable = F.col("host").isNotNull() & F.col("timestamp").isNotNull()
    points = events.where(placeable).select(*EVENT, host_key("host").alias("key"))
    found = as_of(points, timeline, "key", "timestamp").select(*EVENT, *_FOUND)
    return found.unionByName(events.where(~placeable).select(*EVENT), allowMissingColumns=True)


def relabelled(labelled: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Events labelled by the timeline ``before``, corrected to ``after``; only hosts whose timeline changed are placed anew."""
    changed = before.exceptAll(after).unionByName(after.exceptAll(before)).select("key").distinct()
    keyed = labelled.withColumn("key", host_key("host"))
    again = keyed.join(changed, "key", "left_semi").drop("key", *_FOUND)
    return keyed.join(changed, "key", "left_anti").drop("key").unionByName(with_asset(again, after))


def merged_assets(entities: DataFrame) -> DataFrame:
    """One row per asset: the surviving row's ``asset_id``, ``tenant_id``, ``external_id``, and ``merged_ids``.

    Rows of one tenant whose hosts are equal but for case and spaces are one
    asset. The earliest survives, then the smallest id. Rows without a host are
    assets of their own.
    """
    name = F.coalesce(F.concat(F.lit("host "), host_key("external_id")), F.concat(F.lit("id "), F.col("id")))
    first = F.min_by(F.struct("id", "external_id"), F.struct(F.col("created_at").isNull(), "created_at", "id"))
    grouped = entities.where("id is not null").groupBy("tenant_id", name.alias("name")).agg(
        first.alias("_first"), F.collect_set("id").alias("_ids"))
    return grouped.select(F.col("_first.id").alias("asset_id"), "tenant_id", F.col("_first.external_id").alias("external_id"),
                          F.sort_array(F.array_remove("_ids", F.col("_first.id"))).alias("merged_ids"))


def to_merged_assets(alerts: DataFrame, merged: DataFrame) -> DataFrame:
    """Alerts pointing to the surviving asset; those of unknown assets are unchanged."""
    moved = merged.select(F.col("asset_id").alias("_asset"), F.explode("merged_ids").alias("asset_id"))
    return join_null_safe(alerts, moved, ["asset_id"], "left").withColumn("asset_id", F.coalesce("_asset", "asset_id")).select(
        alerts.columns)
