"""Stored summaries that answer for other periods and dimensions without the rows they came from.

Hosts are kept as theta sketches, which unite, intersect and subtract;
detection times as KLL sketches, which merge and give any percentile. Both
stay small however many rows they stand for. Summaries of parts of the input
are simply added to the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import whole_units
from .crossref import host_key

#: Theta sketches keep 2**13 hashes: a standard error of 1.1% of the hosts united.
HOST_PRECISION = 13
#: KLL sketches of this size are right to about half a percent in rank.
TIME_PRECISION = 800


def hosts_by_hour(events: DataFrame) -> DataFrame:
    """Per feed and hour the events and a sketch of the hosts; events without host or time are left out."""
    return (events.where("host is not null and timestamp is not null")
            .groupBy("feed", F.date_trunc("HOUR", "timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"), F.theta_sketch_agg(host_key("host"), HOST_PRECISION).alias("hosts")))


def hosts_by(summaries: DataFrame, *keys: Column | str) -> DataFrame:
    """The hourly summaries united by any keys, such as months; still sketches."""
    return summaries.groupBy(*keys).agg(F.sum("events").alias("events"), F.theta_union_agg("hosts", HOST_PRECISION).alias("hosts"))


def hosts_shared(summaries: DataFrame, feed: str, other: str) -> DataFrame:
    """About how many hosts two feeds both saw: one row, ``hosts``."""
    sketch = lambda name: F.theta_union_agg(F.when(F.col("feed") == name, F.col("hosts")), HOST_PRECISION)
    return summaries.agg(F.theta_sketch_estimate(F.theta_intersection(sketch(feed), sketch(other))).alias("hosts"))


def host_turnover(summaries: DataFrame) -> DataFrame:
    """Hosts per feed and week, those new since the week before, and those lost since.

    A feed without events in a week still has a row if it had any the week before.
    """
    weeks = hosts_by(summaries, "feed", F.to_date(F.date_trunc("WEEK", "hour")).alias("week"))
    sides = weeks.select("feed", F.inline(F.array(
        F.struct("week", "events", F.col("hosts").alias("now"), F.lit(None).cast("binary").alias("past")),
        F.struct(F.date_add("week", 7).alias("week"), F.lit(0).cast("long").alias("events"),
                 F.lit(None).cast("binary").alias("now"), F.col("hosts").alias("past")))))
    both = sides.groupBy("feed", "week").agg(F.sum("events").alias("events"), F.max("now").alias("now"), F.max("past").alias("past"))

    def only(one: str, other: str) -> Column:
        rest = F.when(F.col(other).isNull(), F.col(one)).otherwise(F.theta_difference(one, other))
        return F.coalesce(F.theta_sketch_estimate(rest), F.lit(0)).cast("long")

    return both.select("feed", "week", "events", F.coalesce(F.theta_sketch_estimate("now"), F.lit(0)).cast("long").alias("hosts"),
                       only("now", "past").alias("new_hosts"), only("past", "now").alias("lost_hosts"))


#: Alert dimensions of the detection times.
DIMENSIONS = ("severity", "alert_type", "asset_group_name", "flow_name", "alert_day")


def detection_times(alerts: DataFrame) -> DataFrame:
    """Per combination of the dimensions a sketch of the minutes from start to resolution."""
    minutes = whole_units("MINUTE", F.col("started_at"), F.col("resolved_at"))
    return (alerts.where("resolved_at is not null").withColumn("alert_day", F.to_date("started_at"))
            .groupBy(*DIMENSIONS).agg(F.count(F.lit(1)).alias("resolved"),
                                      F.kll_sketch_agg_bigint(minutes, TIME_PRECISION).alias("minutes")))


def percentiles(summaries: DataFrame, keys: Sequence[Column | str], ranks: dict[str, float]) -> DataFrame:
    """The stored detection times by any keys: ``resolved`` and a column for each of the named ``ranks``."""
    merged = summaries.groupBy(*keys).agg(F.sum("resolved").alias("resolved"),
                                          F.kll_merge_agg_bigint("minutes", TIME_PRECISION).alias("_minutes"))
    return merged.select(*[c for c in merged.columns if c != "_minutes"], *[
        F.when(F.kll_sketch_get_n_bigint("_minutes") > 0, F.kll_sketch_get_quantile_bigint("_minutes", F.lit(rank))).alias(name)
        for name, rank in ranks.items()])


def percentiles_by_dimension(summaries: DataFrame) -> DataFrame:
    """Median and 95% point for every value of every dimension, for weeks and for all alerts."""
    text = {d: F.col(d).cast("string") for d in DIMENSIONS}
    text["alert_week"] = F.to_date(F.date_trunc("WEEK", "alert_day")).cast("string")
    text["all"] = F.lit(None).cast("string")
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), v.alias("value")) for d, v in text.items()])
    return percentiles(summaries.select("resolved", "minutes", F.inline(values)), ["dimension", "value"],
                       {"p50_minutes": 0.5, "p95_minutes": 0.95})
