"""Windowed telemetry on a stream: volume per asset and tumbling event-time window.

``windowed_volume_events`` is a stateful streaming aggregation with a
watermark: each window's count stays in state until the watermark passes
the window's end, then one volume event is emitted (append mode) and the
state is dropped, so state is bounded by the watermark delay. Rows later
than the watermark are not counted here; the batch-keyed window store of
``stream_windowed_volume`` keeps exact counts including them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.profile import column
from ..operators.telemetry import to_telemetry


def windowed_volume_events(events: DataFrame, integration_point: str, asset_column: str = "host",
                           event_time_column: str = "timestamp", minutes: int = 5,
                           watermark: str = "10 minutes", min_rows: int | None = None,
                           max_rows: int | None = None) -> DataFrame:
    """Volume telemetry per (asset, window), emitted when the window closes."""
    rows = (events.filter(column(asset_column).isNotNull() & column(event_time_column).isNotNull())
            .withWatermark(event_time_column, watermark))
    counts = rows.groupBy(F.window(column(event_time_column), f"{minutes} minutes").alias("w"),
                          column(asset_column).cast("string").alias("asset")).count()
    return to_telemetry(counts.select(
        F.lit(integration_point).alias("integration_point"), F.lit("volume").alias("type"),
        F.col("w.end").alias("timestamp"), F.col("asset").alias("table_name"),
        F.col("count").alias("row_count"), F.lit(min_rows).cast("bigint").alias("min_rows"),
        F.lit(max_rows).cast("bigint").alias("max_rows")))
