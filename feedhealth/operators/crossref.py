"""Cross-referencing alerts and registered assets with the raw security events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import as_of_column, whole_units
from ..schemas import ALERT_COLUMNS
from .sequence import place_among


def host_key(col: str) -> Column:
    """Host names compared case- and space-insensitively."""
    return F.lower(F.trim(F.col(col)))


def row_key(columns) -> Column:
    """A deterministic 128-bit identity of a whole row: two differently seeded 64-bit hashes.

    Cheap to compute and to group by; a collision among even 10^12 distinct
    rows has a probability below 10^-14.
    """
    cols = [F.col(c) for c in columns]
    cols.append(F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in cols]))  # which values are null
    return F.struct(F.xxhash64(*cols).alias("h1"), F.xxhash64(F.lit("row-key"), *cols).alias("h2"))


def gap_events(alerts: DataFrame, events: DataFrame, as_of=None) -> DataFrame:
    """Per distinct alert row: events its asset produced in [started_at, coalesce(resolved_at, as_of)).

    Counts come from running totals per host, read at the two ends of each gap,
    so the work grows with alerts plus events, not with the pairs of them.

    An event id sent again at another time counts once in a gap that holds both
    copies. Of all such (earlier, later) pairs of neighbouring copies, those
    inside a gap are: pairs whose later copy precedes its end, less pairs whose
    earlier copy precedes its start, plus pairs that span the whole gap.
    """
    now = as_of_column(as_of)
    gaps = (alerts.select(*ALERT_COLUMNS).distinct()
            .withColumn("gap_end", F.coalesce(F.col("resolved_at"), now))
            .withColumn("_gap", row_key(ALERT_COLUMNS)))
    spans = (gaps.where((F.col("gap_end") > F.col("started_at")) & F.col("asset_identifier").isNotNull())
             .select("_gap", host_key("asset_identifier").alias("_key"), "started_at", "gap_end"))

    copies = Window.partitionBy("_key", "event_id").orderBy("_at")
    ids = (events.where(F.col("host").isNotNull() & F.col("timestamp").isNotNull())
           .select(host_key("host").alias("_key"), "event_id", F.col("timestamp").alias("_at"))
           .repartition("_key", "event_id")
           .groupBy("_key", "event_id", "_at").agg(F.count(F.lit(1)).alias("events"))
           .withColumn("_named", F.col("event_id").isNotNull())
           .withColumn("_again", F.when(F.col("_named"), F.lead("_at").over(copies)))
           .withColumn("_repeats", F.when(F.col("_named"), F.lag("_at").over(copies)).isNotNull()))
    times = ids.groupBy("_key", "_at").agg(
        F.sum("events").alias("events"), F.count("event_id").alias("ids"),
        F.count_if("_repeats").alias("later_copies"), F.count("_again").alias("earlier_copies"))

    ends = spans.select("_gap", "_key", F.explode(F.array(
        F.struct(F.col("started_at").alias("_at"), F.lit(-1).alias("_sign")),
        F.struct(F.col("gap_end").alias("_at"), F.lit(1).alias("_sign")))).alias("_end")).select(
        "_gap", "_key", "_end.*")
    placed = place_among(ends, times, "_key", "_at", ["events", "ids", "later_copies", "earlier_copies"])
    at_start, at_end = F.col("_sign") == -1, F.col("_sign") == 1
    counts = placed.groupBy("_gap").agg(
        F.sum(F.col("_sign") * F.col("events")).alias("events_in_gap"),
        F.sum(F.col("_sign") * F.col("ids") - F.when(at_end, F.col("later_copies"))
              .otherwise(-F.col("earlier_copies"))).alias("_ids"),
        F.max(F.when(at_start, F.col("first_from"))).alias("first_event_at"),
        F.max(F.when(at_end, F.col("last_before"))).alias("last_event_at"))

    day = F.to_date("started_at").alias("_day")
    spanning = (ids.where(F.col("_again").isNotNull())
                .select("_key", "_at", "_again", F.explode(F.sequence(F.to_date("_at"), F.to_date("_again"))).alias("_day"))
                .join(spans.select("*", day), ["_key", "_day"])
                .where((F.col("_at") < F.col("started_at")) & (F.col("_again") >= F.col("gap_end")))
                .groupBy("_gap").agg(F.count(F.lit(1)).alias("_spanning")))
    heard = F.coalesce(F.col("events_in_gap"), F.lit(0)) > 0
    return gaps.join(counts, "_gap", "left").join(spanning, "_gap", "left").select(
        "id", "status", "asset_identifier", "started_at", "gap_end",
        F.coalesce("events_in_gap", F.lit(0)).alias("events_in_gap"),
        F.when(heard, F.col("_ids") - F.coalesce("_spanning", F.lit(0))).otherwise(0).alias("distinct_event_ids"),
        F.when(heard, F.col("first_event_at")).alias("first_event_at"),
        F.when(heard, F.col("last_event_at")).alias("last_event_at"))


def silence_delays(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """How long each silence alert's host had been quiet when it started, and when it was heard again."""
    silences = (alerts.where(F.col("alert_type") == "silence").groupBy("id", "asset_identifier")
                .agg(F.min("started_at").alias("started_at")))
    # An event at the very start counts as before it, hence the microsecond.
    points = silences.select("id", "asset_identifier", "started_at", host_key("asset_identifier").alias("_key"),
                             (F.col("started_at") + F.expr("INTERVAL 1 MICROSECOND")).alias("_at"))
    times = (events.where(F.col("host").isNotNull() & F.col("timestamp").isNotNull())
             .select(host_key("host").alias("_key"), F.col("timestamp").alias("_at")).distinct())
    return place_among(points, times, "_key", "_at").select(
        "id", "asset_identifier", "started_at", F.col("last_before").alias("last_event_at"),
        whole_units("SECOND", F.col("last_before"), F.col("started_at")).alias("detection_seconds"),
        F.col("first_from").alias("heard_again_at"))


def silent_registered_assets(entities: DataFrame, observations: DataFrame, events: DataFrame,
                             as_of=None, window_hours: int = 24,
                             slugs=("host", "workstation")) -> DataFrame:
    """Registered hosts with no event in the ``window_hours`` before as_of (blind spots)."""
    now = as_of_column(as_of)
    types = observations.filter(F.col("slug").isin(*slugs)).select(
        F.col("id").alias("observation_type_id")).distinct()
    hosts = (entities.join(types, "observation_type_id", "left_semi")
             .filter(F.col("external_id").isNotNull())
             .select("id", "external_id", host_key("external_id").alias("_key")))
    last = (events.filter(F.col("host").isNotNull() & (F.col("timestamp") <= now))
            .groupBy(host_key("host").alias("_key")).agg(F.max("timestamp").alias("last_seen")))
    joined = hosts.join(last, "_key", "left")
    cutoff = now - F.make_dt_interval(hours=F.lit(window_hours))
    return (joined.filter(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff))
            .select("id", "external_id", "last_seen"))


def approx_hosts_per_feed(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Distinct hosts per feed and UTC day estimated with HyperLogLog++, plus exact event counts."""
    rows = events.filter(F.col("host").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy("feed", F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct(host_key("host"), rsd).alias("approx_hosts"),
        F.count(F.lit(1)).alias("events"))


def events_per_type_hour(events: DataFrame) -> DataFrame:
    """Events per event type (as is) and UTC hour of event time."""
    return events.groupBy("event_type", F.date_trunc("HOUR", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("count"))
