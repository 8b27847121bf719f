"""Security events labelled with the alerts open on their host at that time, kept right while both arrive."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .crossref import host_key
from .sequence import as_of, place_among

EVENT = ["event_id", "timestamp", "host", "feed", "ingested_at"]
EVENT_SCHEMA = "event_id string, timestamp timestamp, host string, feed string, ingested_at timestamp"
ALERT = ["id", "asset_identifier", "alert_type", "started_at", "resolved_at"]
ALERT_SCHEMA = "id string, asset_identifier string, alert_type string, started_at timestamp, resolved_at timestamp"
LABELS = ["open_alerts", "open_silences", "open_since"]
LABELLED_SCHEMA = f"{EVENT_SCHEMA}, open_alerts long, open_silences long, open_since timestamp"
#: Folders that hosts are dealt over; an update opens those of its hosts.
SLOTS = 16
_NEVER = "TIMESTAMP '9999-01-01 00:00:00'"


def open_timeline(alerts: DataFrame) -> DataFrame:
    """What is open on each host from ``since`` on, until the host's next row.

    An alert is open from its earliest start up to its latest end, or for ever
    without one. The earliest open start at a time is that of the first alert
    which ends later, among those that outlast all alerts before them. Running
    figures are taken per host and day first, so no task holds a host.
    """
    end = F.coalesce(F.max("resolved_at"), F.expr(_NEVER))
    spans = (alerts.where("asset_identifier is not null").groupBy("id", "asset_identifier").agg(
        F.min("started_at").alias("start"), end.alias("end"), F.max((F.col("alert_type") == "silence").cast("long")).alias("silence"))
        .where(F.col("end") > F.col("start")).select(host_key("asset_identifier").alias("key"), "start", "end",
                                                    F.coalesce("silence", F.lit(0)).alias("silence")))
    steps = spans.select("key", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("open"), F.col("silence").alias("silent")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("open"), (-F.col("silence")).alias("silent"))))
    ).groupBy("key", "at").agg(F.sum("open").alias("open_alerts"), F.sum("silent").alias("open_silences"))

    by_start = spans.groupBy("key", "start").agg(F.max("end").alias("end")).withColumn("day", F.to_date("start"))
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    days = by_start.groupBy("key", "day").agg(F.max("end").alias("longest")).select(
        "key", "day", F.max("longest").over(earlier("key").orderBy("day")).alias("days_before"))
    outlasting = (by_start.withColumn("same_day", F.max("end").over(earlier("key", "day").orderBy("start")))
                  .join(days, ["key", "day"])
                  .where(F.coalesce(F.col("end") > F.greatest("same_day", "days_before"), F.lit(True))).select("key", "end", "start"))

    # What happens at a row's own time counts, hence the microsecond.
    points = steps.select("key", F.col("at").alias("since"), (F.col("at") + F.expr("INTERVAL 1 MICROSECOND")).alias("at"))
    counted = place_among(points, steps, "key", "at", LABELS[:2]).select("key", "since", *LABELS[:2])
    next_end = place_among(points, outlasting.select("key", F.col("end").alias("at")), "key", "at").select(
        "key", "since", F.col("first_from").alias("end"))
    return counted.join(next_end, ["key", "since"]).join(outlasting, ["key", "end"], "left").select(
        "key", "since", *LABELS[:2], F.when(F.col("start") <= F.col("since"), F.col("start")).alias("open_since"))


def with_open_alerts(events: DataFrame, alerts: DataFrame) -> DataFrame:
    """Events with the number of alerts and silences open on their host, and the earliest start of these."""
    placeable = F.col("host").isNotNull() & F.col("timestamp").isNotNull()
    points = events.where(placeable).select(*EVENT, host_key("host").alias("key"))
    found = as_of(points, open_timeline(alerts), "key", "timestamp").select(*EVENT, *LABELS)
    return found.unionByName(events.where(~placeable).select(*EVENT), allowMissingColumns=True).fillna(0, LABELS[:2])


def together(events: DataFrame, alerts: DataFrame) -> DataFrame:
    """Two streams as one, so that each micro-batch sees all before it, of either kind."""
    return events.select(*EVENT, F.lit(False).alias("is_alert")).unionByName(
        alerts.select(*ALERT, F.lit(True).alias("is_alert")), allowMissingColumns=True)


class LabelledEvents:
    """Alerts and labelled events below ``root``, written per micro-batch of both streams together.

    A batch labels its own events. Its alerts also bear on events written
    before: all events of their hosts are labelled again, and count instead of
    their older rows. The stream itself keeps no state, and a replayed batch
    overwrites what its first attempt wrote.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _stored(self, name: str, schema: str) -> DataFrame:
        schema = f"{schema}, sink_batch int, slot int"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _write(self, name: str, rows: DataFrame, host: str, batch_id: int) -> DataFrame:
        slot = F.pmod(F.xxhash64(host_key(host)), F.lit(SLOTS)).cast("int")
        path = f"{self.root}/{name}/sink_batch={batch_id}"
        rows.withColumn("slot", slot).write.mode("overwrite").partitionBy("slot").parquet(path)
        return self.spark.read.schema(rows.schema.add("slot", "integer")).parquet(path)

    def _current(self, batch_id: int) -> DataFrame:
        """The labelled events after all batches before this one."""
        again = (self._stored("alerts", ALERT_SCHEMA).where(F.col("sink_batch") < batch_id)
                 .groupBy("slot", host_key("asset_identifier").alias("key")).agg(F.max("sink_batch").alias("since")))
        rows = self._stored("events", LABELLED_SCHEMA).where(F.col("sink_batch") < batch_id).withColumn("key", host_key("host"))
        return rows.join(again, ["slot", "key"], "left").where("since is null or sink_batch >= since")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch of ``together``."""
        alerts = self._write("alerts", batch.where("is_alert").select(*ALERT), "asset_identifier", batch_id)
        hosts = alerts.select("slot", host_key("asset_identifier").alias("key")).distinct()
        slots = F.broadcast(hosts.select("slot").distinct())
        earlier = self._current(batch_id).join(slots, "slot", "left_semi").join(hosts, ["slot", "key"], "left_semi")
        events = batch.where("not is_alert").select(*EVENT).unionByName(earlier.select(*EVENT))
        known = self._stored("alerts", ALERT_SCHEMA).where(F.col("sink_batch") <= batch_id)
        self._write("events", with_open_alerts(events, known), "host", batch_id)

    def current(self) -> DataFrame:
        """Every event once, labelled by all alerts so far."""
        return self._current(1 << 30).select(*EVENT, *LABELS)
