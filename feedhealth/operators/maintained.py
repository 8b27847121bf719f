"""Alert metrics kept up to date from arriving alert states, without counting all alerts again.

Each id counts once, in its current state. When that changes, its old state is
taken back and the new one added. Sums and counts allow that directly. For the
longest gap, alerts are counted per length of their gap, so that the next
longest is known when the longest goes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import as_of_column, whole_units
from ..streaming.sinks import BatchTable

GROUP = ["flow_name", "severity"]
STATE = ["id", "status", "alert_type", *GROUP, "started_at", "resolved_at"]
STATE_SCHEMA = ", ".join(f"{c} {'timestamp' if c.endswith('_at') else 'string'}" for c in STATE)
_CELL = [*GROUP, "status", "alert_type", "gap_hours"]
CELL_SCHEMA = ("flow_name string, severity string, status string, alert_type string, gap_hours long, "
               "alerts long, minutes long, timed long")
#: Folders that the current states are dealt over by id; an update opens those of its ids.
SLOTS = 16


def _rank() -> Column:
    """Of an id's states the one with the least rank is current: resolved, then latest, then smallest text."""
    latest = lambda c: F.struct(F.col(c).isNull(), -F.unix_micros(c))
    least = lambda c: F.struct(F.col(c).isNull(), F.col(c))
    return F.struct(~F.coalesce(F.col("status") == "resolved", F.lit(False)), latest("resolved_at"), latest("started_at"),
                    *[least(c) for c in ("status", "flow_name", "severity", "alert_type")])


def current_states(states: DataFrame) -> DataFrame:
    """One row per id."""
    return states.groupBy("id").agg(F.min_by(F.struct(*STATE[1:]), _rank()).alias("_s")).select("id", "_s.*")


class MaintainedMetrics:
    """Current alert states, their counts and the metrics, each written per micro-batch below ``root``.

    A batch builds on the one before it and overwrites only what an earlier
    attempt at itself left, so a replay changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, as_of=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.now = as_of_column(as_of)
        self.cells = BatchTable(f"{self.root}/cells", "alerts")
        self.metrics = BatchTable(f"{self.root}/metrics", "alerts")

    def _known(self, batch_id: int) -> DataFrame:
        """The states stored before this batch."""
        schema = f"{STATE_SCHEMA}, sink_batch int, slot int"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/states").where(F.col("sink_batch") < batch_id)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _counted(self, states: DataFrame, sign: int) -> DataFrame:
        gap = whole_units("HOUR", F.col("started_at"), F.coalesce("resolved_at", self.now))
        minutes = whole_units("MINUTE", F.col("started_at"), F.col("resolved_at"))
        return states.withColumn("gap_hours", gap).groupBy(*_CELL).agg(
            (sign * F.count(F.lit(1))).alias("alerts"), (sign * F.coalesce(F.sum(minutes), F.lit(0))).alias("minutes"),
            (sign * F.count(minutes)).alias("timed"))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch of alert states."""
        slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS)).cast("int")
        new = current_states(batch.where("id is not null").select(*STATE)).withColumn("slot", slot)
        touched = self._known(batch_id).join(F.broadcast(new.select("slot").distinct()), "slot", "left_semi")
        old = current_states(touched.join(new.select("id"), "id", "left_semi").select(*STATE))
        both = (new.drop("slot").withColumn("_new", F.lit(True)).unionByName(old.withColumn("_new", F.lit(False)))
                .groupBy("id").agg(F.min_by(F.struct(*STATE[1:], "_new"), F.struct(_rank(), "_new")).alias("_s"))
                .select("id", "_s.*"))
        path = f"{self.root}/states/sink_batch={batch_id}"
        (both.where("_new").drop("_new").withColumn("slot", slot).repartition("slot")
         .write.mode("overwrite").partitionBy("slot").parquet(path))

        changed = self.spark.read.schema(STATE_SCHEMA).parquet(path)
        replaced = old.join(changed.select("id"), "id", "left_semi")
        before = self.cells.read(self.spark, f"{CELL_SCHEMA}, sink_batch int").where(F.col("sink_batch") == batch_id - 1)
        cells = (before.drop("stream", "sink_batch").unionByName(self._counted(changed, 1)).unionByName(self._counted(replaced, -1))
                 .groupBy(*_CELL).agg(*[F.sum(c).alias(c) for c in ("alerts", "minutes", "timed")]).where("alerts > 0"))
        self.cells.write(cells, batch_id)
        stored = self.spark.read.schema(CELL_SCHEMA).parquet(self.cells.batch_path(batch_id))
        self.metrics.write(self._measured(stored), batch_id)

    @staticmethod
    def _measured(cells: DataFrame) -> DataFrame:
        count = lambda condition: F.sum(F.when(F.expr(condition), F.col("alerts")).otherwise(0))
        return cells.groupBy(*GROUP).agg(
            count("status = 'active'").alias("active_alerts"),
            count("status = 'active' and alert_type = 'silence'").alias("silent_feeds"),
            count("status = 'active' and alert_type = 'degradation'").alias("degraded_feeds"),
            F.sum("alerts").alias("total_alerts"), count("status = 'resolved'").alias("resolved_alerts"),
            F.try_divide(F.sum("minutes").cast("double"), F.sum("timed")).alias("mttd_minutes"),
            F.sum(F.col("gap_hours") * F.col("alerts")).alias("blind_spot_hours"), F.max("gap_hours").alias("max_gap_hours"))

    def current(self) -> DataFrame:
        """The metrics after the newest micro-batch."""
        rows = self.spark.read.option("basePath", self.metrics.path).parquet(self.metrics.path)
        return rows.where(F.col("sink_batch") == rows.agg(F.max("sink_batch")).scalar()).drop("stream", "sink_batch")
