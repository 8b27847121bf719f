"""Alerts evaluated night by night, each run reading only telemetry that is new.

Telemetry is reduced to points: one row per subject, rule and time, breaching or
not, and one per heartbeat. What the next run needs of all earlier points is
small: the start of every breach that is still open, and each subject's last
heartbeat. With these in front, the new points give the same alerts as the
whole history would.

Only subjects with late telemetry are evaluated from their stored points again,
and what was reported about them is replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import as_of_column, parse_as_of
from .evaluate import DEFAULT_MAX_NULL_RATE, SUBJECT, heartbeat_times, lifecycle_of_points, rule_rows
from .joins import join_null_safe

POINT = "integration_point string, table_name string, rule string, timestamp timestamp, breach boolean, interval_seconds int"
CHANGE = ("integration_point string, table_name string, rule string, alert_type string, started_at timestamp, "
          "change string, evaluated_at timestamp, resolved_at timestamp")
#: Before any telemetry.
EARLIEST = dt.datetime(1000, 1, 1)
_ALERT = [*SUBJECT, "rule", "alert_type", "started_at"]


def points(telemetry: DataFrame, max_null_rate: float = DEFAULT_MAX_NULL_RATE) -> DataFrame:
    """Telemetry reduced to what the rules look at; heartbeats have the rule ``silence``."""
    beats = heartbeat_times(telemetry).select(*SUBJECT, F.lit("silence").alias("rule"), "timestamp",
                                              F.lit(None).cast("boolean").alias("breach"), "interval_seconds")
    return rule_rows(telemetry, max_null_rate).withColumn("interval_seconds", F.lit(None).cast("int")).unionByName(beats)


def _night(time: Column) -> Column:
    """The first UTC midnight at a time or after it."""
    day = F.date_trunc("DAY", time)
    return F.when(day == time, day).otherwise(day + F.expr("INTERVAL 1 DAY"))


def changes(alerts: DataFrame) -> DataFrame:
    """When the nightly evaluations first give each alert, and when they first give it as resolved.

    A silence counts as one when a whole second more than the interval has
    passed, or as soon as it is over.
    """
    late = F.col("started_at") + F.expr("INTERVAL 1 SECOND")
    seen = F.when(F.col("rule") == "silence", F.least("resolved_at", late)).otherwise(F.col("started_at"))
    opened = F.struct(F.lit("opened").alias("change"), _night(seen).alias("evaluated_at"),
                      F.lit(None).cast("timestamp").alias("resolved_at"))
    resolved = F.when(F.col("resolved_at").isNotNull(), F.struct(
        F.lit("resolved").alias("change"), _night(F.col("resolved_at")).alias("evaluated_at"), "resolved_at"))
    return (alerts.select(*_ALERT, F.explode(F.array(opened, resolved)).alias("_c")).where("_c is not null")
            .select(*_ALERT, "_c.*"))


class AlertChanges:
    """The stored points, carried state and reported changes below one folder.

    Every run adds files of its own and rewrites none. It counts once its
    carried state is written, which comes last, so a run that broke off or is
    repeated leaves the result as it is. The state holds one row with the rule
    ``evaluated``, whose time is the last night of the run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _stored(self, name: str, schema: str) -> DataFrame:
        from pyspark.errors import AnalysisException
        schema = f"{schema}, run string"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _add(self, name: str, rows: DataFrame, run: str) -> None:
        rows.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{self.path}/{name}")

    def _runs(self) -> DataFrame:
        return self._stored("carried", POINT).where("rule = 'evaluated'")

    def evaluate(self, telemetry: DataFrame, as_of=None) -> None:
        """Evaluate every night since the last run, up to ``as_of``, with the telemetry that came in since then.

        Telemetry later than the last of these nights is kept for the next run.
        """
        previous, night = self._runs().agg(
            F.max("run"), F.date_format(F.max_by("timestamp", "run"), "yyyy-MM-dd HH:mm:ss")).first()
        last = parse_as_of(night) if night else EARLIEST
        until = max(last, parse_as_of(as_of).replace(hour=0, minute=0, second=0, microsecond=0))
        run = dt.datetime.now(dt.timezone.utc).isoformat()
        self._add("points", points(telemetry), run)

        stored = self._stored("points", POINT).where(F.col("timestamp") <= as_of_column(until))
        before = F.col("timestamp") <= as_of_column(last)
        late = stored.where(before & (F.col("run") == run)).select(*SUBJECT).distinct()
        carried = self._stored("carried", POINT).where((F.col("run") == F.lit(previous)) & (F.col("rule") != "evaluated"))
        seen = carried.unionByName(stored.where(~before))
        if not late.isEmpty():
            self._add("replaced", late, run)
            seen = join_null_safe(seen, late, SUBJECT, "left_anti").unionByName(
                join_null_safe(stored, late, SUBJECT, "left_semi"))
        merged = seen.groupBy(*SUBJECT, "rule", "timestamp").agg(
            F.bool_or("breach").alias("breach"), F.max("interval_seconds").alias("interval_seconds"))
        beats = merged.where("rule = 'silence'").withColumn("type", F.lit("heartbeat"))
        alerts = lifecycle_of_points(merged.where("rule != 'silence'").drop("interval_seconds"), beats, until).persist()
        try:
            again = late.withColumn("_again", F.lit(True))
            found = join_null_safe(changes(alerts), again, SUBJECT, "left")
            self._add("changes", found.where((F.col("evaluated_at") > as_of_column(last)) | F.col("_again")).drop("_again"), run)
            breaches = alerts.where("resolved_at is null and rule != 'silence'").select(
                *SUBJECT, "rule", F.col("started_at").alias("timestamp"), F.lit(True).alias("breach"),
                F.lit(None).cast("int").alias("interval_seconds"))
            newest = F.max(F.struct("timestamp", "breach", "interval_seconds")).alias("_newest")
            last_beats = beats.groupBy(*SUBJECT, "rule").agg(newest).select(*SUBJECT, "rule", "_newest.*")
            mark = self.spark.createDataFrame([(None, None, "evaluated", None, None, None)], POINT).withColumn(
                "timestamp", as_of_column(until))
            self._add("carried", breaches.unionByName(last_beats).unionByName(mark), run)
        finally:
            alerts.unpersist()

    def current(self) -> DataFrame:
        """All changes, as evaluations of the whole telemetry at every night would give them."""
        ended = self._runs().select("run")
        replaced = (self._stored("replaced", "integration_point string, table_name string").join(ended, "run", "left_semi")
                    .groupBy(*SUBJECT).agg(F.max("run").alias("_since")))
        kept = join_null_safe(self._stored("changes", CHANGE).join(ended, "run", "left_semi"), replaced, SUBJECT, "left")
        return kept.where("_since is null or run >= _since").drop("run", "_since").distinct()
