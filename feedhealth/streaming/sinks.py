"""Replay-safe table sinks for micro-batches.

A micro-batch can run twice (a restart replays the last batch). These sinks
write each batch into its own directory ``stream=<name>/sink_batch=<id>``
(partitioned by date inside it where asked) and overwrite that directory,
so a replay replaces everything the first attempt wrote, even when its rows
carry other dates (a report time, say), and the table never holds a batch
twice. Writes that fail raise, so Structured Streaming retries the batch
instead of dropping it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TELEMETRY_COLUMNS, TELEMETRY_SCHEMA


class BatchTable:
    """A parquet table whose rows are written per (stream, batch id)."""

    def __init__(self, path: str, stream: str = "default", partition_by_date: str | None = None):
        self.path = path
        self.stream = stream
        self.partition_by_date = partition_by_date

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path.rstrip('/')}/stream={self.stream}/sink_batch={int(batch_id)}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        writer = df
        if self.partition_by_date:
            writer = df.withColumn("event_date", F.to_date(F.col(self.partition_by_date)))
            writer = writer.write.mode("overwrite").partitionBy("event_date")
        else:
            writer = writer.write.mode("overwrite")
        writer.parquet(self.batch_path(batch_id))

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        """The stored rows; an empty frame of ``schema`` before the first batch."""
        from pyspark.errors import AnalysisException
        try:
            return spark.read.option("basePath", self.path).parquet(self.path)
        except AnalysisException:
            if schema is None:
                raise
            return spark.createDataFrame([], schema)


class TelemetryTable(BatchTable):
    """The telemetry table: events partitioned by UTC event date, keyed by sink batch."""

    def __init__(self, path: str, stream: str = "telemetry"):
        super().__init__(path, stream, partition_by_date="timestamp")

    def write(self, events: DataFrame, batch_id: int) -> None:
        super().write(events.select(*TELEMETRY_COLUMNS), batch_id)

    def events(self, spark: SparkSession, since=None, until=None) -> DataFrame:
        """Stored events, optionally of UTC dates ``since`` .. ``until`` (inclusive).

        The date bounds filter the ``event_date`` partition column, so only
        those dates' folders are read.
        """
        empty = spark.createDataFrame([], TELEMETRY_SCHEMA).withColumn("event_date", F.to_date("timestamp"))
        df = self.read(spark, schema=empty.schema)
        if since is not None:
            df = df.filter(F.col("event_date") >= F.lit(str(since)).cast("date"))
        if until is not None:
            df = df.filter(F.col("event_date") <= F.lit(str(until)).cast("date"))
        return df.select(*TELEMETRY_COLUMNS, F.col("event_date").cast("date").alias("event_date"))
