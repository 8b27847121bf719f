"""Jobs that use the monitoring API source and sink, and the incremental alert stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.crossref import row_key
from ..schemas import ALERT_COLUMNS, TELEMETRY_SCHEMA, resource_schema
from ..session import ensure_utc, local_path, ship_package, work_path
from ..sources.api import MonitoringApiSource
from ..sources.transport import ARCHIVE_BLOCK
from ..streaming.files import file_stream
from ..streaming.sinks import BatchTable
from ..tables import read_table, table_path


def register_sources(spark) -> None:
    """Register the data sources; the API reader narrows requests by pushed filters, which
    Spark allows only with ``spark.sql.python.filterPushdown.enabled``."""
    ship_package(spark)
    if spark.conf.get("spark.sql.python.filterPushdown.enabled", "false") != "true":
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(MonitoringApiSource)


def archive_responses(api_pages: DataFrame, root: str) -> str:
    """Store recorded API responses as an archive the ``archive`` transport can replay."""
    folders = ["resource", "fetch_id", "block"]
    (api_pages.select("resource", "fetch_id", F.floor(F.col("page") / ARCHIVE_BLOCK).alias("block"),
                      "response_id", "page", "status_code", "body")
     .repartition(*folders).write.mode("overwrite").partitionBy(*folders).json(root))
    return root


def pull_alerts_source(spark, tables_dir, resource: str = "alerts", archive: str | None = None) -> DataFrame:
    """Read a resource through the API source, here replaying the recorded responses of every pull.

    The reader plans page-range partitions from page 1, retries recorded
    429/5xx answers like live ones and stops a pull at an empty or
    unreadable page.
    """
    ensure_utc(spark)
    register_sources(spark)
    root = archive or archive_responses(read_table(spark, tables_dir, "api_pages"),
                                        work_path(spark, "api_archive"))
    return (spark.read.format("monitoring_api").option("transport", "archive")
            .option("archive_path", local_path(root)).option("fetch_id", "all")
            .option("resource", resource).option("backoff_seconds", "0")
            .option("invalid_page", "stop").load())


_POSTED = T.StructType([T.StructField("events", T.ArrayType(T.StructType([
    T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampType) else f.dataType)
    for f in TELEMETRY_SCHEMA.fields])))])


def telemetry_http_push(spark, tables_dir, outbox: str | None = None, batch_size: int = 50) -> DataFrame:
    """Stream the telemetry table to the API sink in posts of ``batch_size`` events.

    Posts go to an outbox folder here; the result lists every posted event
    with the size of the post that carried it.
    """
    ensure_utc(spark)
    register_sources(spark)
    root = outbox or work_path(spark, "telemetry_outbox")
    stream = file_stream(spark, table_path(tables_dir, "telemetry"), TELEMETRY_SCHEMA)
    query = (stream.writeStream.format("monitoring_api").option("transport", "outbox")
             .option("outbox_path", local_path(f"{root}/posts")).option("batch_size", str(batch_size))
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    posts = spark.read.schema(_POSTED).json(f"{root}/posts")
    events = posts.select(F.size("events").alias("post_size"), F.explode("events").alias("e"))
    cols = [F.col(f"e.{f.name}").cast(f.dataType).alias(f.name) for f in TELEMETRY_SCHEMA.fields]
    return events.select(*cols, "post_size")


def alerts_stream_read(spark, tables_dir, root: str | None = None, source: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the alerts table as a stream and land every distinct alert state once.

    Spark's checkpoint keeps which files were read, so a restarted stream takes
    only new ones. Of each micro-batch, the rows that differ in any column from
    all landed before are appended in the order of ``started_at``. A later state
    of an alert is thus landed however long after its start it arrives.
    """
    ensure_utc(spark)
    stream = file_stream(spark, source or table_path(tables_dir, "alerts"), resource_schema("alerts"),
                         max_files_per_trigger=max_files_per_trigger)
    return land_alert_stream(stream, root or work_path(spark, "alerts_stream_read"))


def pull_alerts_stream(spark, options: dict, root: str | None = None) -> DataFrame:
    """Read alerts from the monitoring API as a stream and land every distinct state once.

    ``options`` are those of the ``monitoring_api`` source. The checkpoint under
    ``root`` keeps the position in ``started_at``; the next run goes on from there.
    Unless ``lookback_seconds`` says how long an alert stays open at most, every
    range looks back to the first alert, so that no later state is missed.
    """
    ensure_utc(spark)
    register_sources(spark)
    options = {"lookback_seconds": "all", **options, "resource": "alerts"}
    stream = spark.readStream.format("monitoring_api").options(**options).load()
    return land_alert_stream(stream, root or work_path(spark, "pull_alerts_stream"))


def land_alert_stream(stream: DataFrame, root: str) -> DataFrame:
    """Append to the landed alerts under ``root`` those rows of a stream that differ from all before."""
    spark = stream.sparkSession
    landed = BatchTable(f"{root}/landed", stream="alerts")
    schema = resource_schema("alerts").add("sink_batch", T.IntegerType())

    def land(batch: DataFrame, batch_id: int) -> None:
        before = landed.read(spark, schema=schema).where(F.col("sink_batch") != batch_id)
        new = (batch.distinct().withColumn("_state", row_key(ALERT_COLUMNS))
               .join(before.select(row_key(ALERT_COLUMNS).alias("_state")), "_state", "left_anti"))
        landed.write(new.select(*ALERT_COLUMNS).sortWithinPartitions("started_at"), batch_id)

    (stream.writeStream.foreachBatch(land).option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return landed.read(spark, schema=resource_schema("alerts")).select(*ALERT_COLUMNS)


ALERTS_STREAM_READ_SQL = """
SELECT DISTINCT id, flow_pulse_id, asset_id, status, alert_type, severity,
  started_at AT TIME ZONE 'UTC' AS started_at, resolved_at AT TIME ZONE 'UTC' AS resolved_at,
  tenant_id, asset_identifier, pulse_label, flow_name, asset_group_name
FROM alerts"""
