"""Stale periods of feeds, from when events happened and when they arrived.

An event that happened at ``t`` and arrived at ``a`` keeps its feed fresh from
``a`` until ``t`` plus the allowed delay. A feed is stale wherever no event keeps
it fresh, so the stale periods are the gaps between the merged fresh spans. Spans
merge in any order and grouping, which is why late and repeated rows do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import as_of_column


def merged_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Spans ``fresh_from``..``fresh_until`` of the same keys joined where they meet or overlap."""
    group = Window.partitionBy(*keys)
    ordered = group.orderBy("fresh_from", "fresh_until")
    reach = F.max("fresh_until").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = (reach.isNull() | (F.col("fresh_from") > reach)).cast("int")
    numbered = (spans.withColumn("_apart", apart)
                .withColumn("_span", F.sum("_apart").over(ordered.rowsBetween(Window.unboundedPreceding, 0))))
    return numbered.groupBy(*keys, "_span").agg(F.min("fresh_from").alias("fresh_from"),
                                                F.max("fresh_until").alias("fresh_until")).drop("_span")


def fresh_spans(events: DataFrame, max_delay_seconds: int) -> DataFrame:
    """Merged fresh spans per feed and hour of arrival, each with the feed's first arrival in it.

    ``first_arrival`` and ``first_newest`` tell when the hour's first event arrived and
    the newest event time then. An hour without any fresh span keeps one row for them.
    """
    delay = F.make_dt_interval(secs=F.lit(max_delay_seconds))
    counted = events.where(F.col("timestamp") <= F.col("ingested_at"))
    arrivals = (counted.groupBy("feed", F.col("ingested_at").alias("fresh_from")).agg(F.max("timestamp").alias("_newest"))
                .withColumn("fresh_until", F.col("_newest") + delay)
                .withColumn("hour", F.date_trunc("HOUR", "fresh_from")))
    firsts = arrivals.groupBy("feed", "hour").agg(F.min(F.struct("fresh_from", "_newest")).alias("_first"))
    spans = merged_spans(arrivals.where("fresh_until >= fresh_from").drop("_newest"), ["feed", "hour"])
    return firsts.join(spans, ["feed", "hour"], "left").select(
        "feed", F.col("_first.fresh_from").alias("first_arrival"), F.col("_first._newest").alias("first_newest"),
        "fresh_from", "fresh_until")


def stale_alerts(spans: DataFrame, max_delay_seconds: int, as_of=None) -> DataFrame:
    """One alert per unbroken stale period, from each feed's first arrival until ``as_of``."""
    now = as_of_column(as_of)
    delay = F.make_dt_interval(secs=F.lit(max_delay_seconds))
    first = spans.groupBy("feed").agg(F.min("first_arrival").alias("at")).join(
        spans.select("feed", F.col("first_arrival").alias("at"), "first_newest"), ["feed", "at"]).groupBy("feed", "at").agg(
        F.max("first_newest").alias("newest"))
    # The moment before the first arrival ends an empty span, so that a feed stale from then on has a gap too.
    start = first.select("feed", F.lit(None).cast("timestamp").alias("fresh_from"), F.col("at").alias("fresh_until"), "newest")
    known = merged_spans(spans.where("fresh_from is not null").select("feed", "fresh_from", "fresh_until"), ["feed"])
    rows = start.unionByName(known.withColumn("newest", F.col("fresh_until") - delay))
    following = F.lead("fresh_from").over(Window.partitionBy("feed").orderBy(F.col("fresh_from").asc_nulls_first()))
    never_fresh = F.col("fresh_from").isNull() & F.col("resolved_at").isNull()
    gaps = rows.withColumn("resolved_at", following).where(
        never_fresh | (F.coalesce("resolved_at", now) > F.col("fresh_until")))
    return gaps.select("feed", F.col("fresh_until").alias("started_at"), "resolved_at",
                       F.when(F.col("resolved_at").isNull(), "active").otherwise("resolved").alias("status"),
                       F.lit("degradation").alias("alert_type"), F.col("newest").alias("newest_event_at"))
