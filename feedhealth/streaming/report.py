"""Per micro-batch telemetry: heartbeat, volume, completeness and freshness events.

``batch_events`` turns one micro-batch into its events with a single
aggregation (grouped by asset when one is given) and a fan-out of each
subject row into its events; the batch is scanned once whatever the
number of expected columns. ``streaming_sink`` returns a ``foreachBatch``
handler that writes those events to a telemetry table keyed by batch id, so
a replayed batch overwrites its events instead of adding them again.
"""

from __future__ import annotations

import logging
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import report_time, whole_units
from ..operators.profile import column, null_count_map, present_columns
from ..operators.telemetry import to_telemetry
from .sinks import TelemetryTable

logger = logging.getLogger("feedhealth.streaming")


def _event_structs(subject: Column, batch_id: int, row_count: Column, min_rows, max_rows,
                   nulls: Column | None, total_rows: Column | None, max_delay_seconds,
                   latest: Column, as_array: bool = False) -> Column:
    def event(kind, **fields):
        values = {"type": F.lit(kind), "table_name": subject,
                  "batch_id": F.lit(int(batch_id)).cast("bigint"),
                  "row_count": F.lit(None).cast("bigint"), "min_rows": F.lit(None).cast("bigint"),
                  "max_rows": F.lit(None).cast("bigint"),
                  "null_counts": F.lit(None).cast("map<string,bigint>"),
                  "total_rows": F.lit(None).cast("bigint"),
                  "max_delay_seconds": F.lit(None).cast("int"),
                  "latest_event_time": F.lit(None).cast("timestamp"), "lag_seconds": F.lit(None).cast("bigint")}
        values.update(fields)
        return F.struct(*[v.alias(k) for k, v in values.items()])

    events = [event("heartbeat"),
              event("volume", row_count=row_count.cast("bigint"),
                    min_rows=F.lit(min_rows).cast("bigint"), max_rows=F.lit(max_rows).cast("bigint"))]
    if nulls is not None:
        events.append(event("completeness", null_counts=nulls, total_rows=total_rows.cast("bigint")))
    if max_delay_seconds is not None:
        events.append(event("freshness", max_delay_seconds=F.lit(max_delay_seconds).cast("int"),
                            latest_event_time=latest, lag_seconds=whole_units("SECOND", latest, report_time())))
    return F.array(*events) if as_array else F.explode(F.array(*events))


def batch_events(batch_df: DataFrame, batch_id: int, *, integration_point: str,
                 asset_column: str | None = None, min_rows: int = 0, max_rows: int | None = None,
                 expected_columns: Sequence[str] | None = None,
                 max_delay_seconds: int | None = None, event_time_column: str | None = None) -> DataFrame:
    """Telemetry events of one micro-batch, per subject: heartbeat, volume, completeness, freshness.

    With an event-time column, freshness carries each subject's newest event time
    and its lag behind the report, so stale data can be told from the telemetry.

    Without an asset column the subject is the integration point. With one,
    each distinct non-null asset gets events with its own row count; its
    completeness carries the whole batch's null counts and, as total, the
    rows of all non-null assets. A batch without any asset reports at table
    level. An empty batch still reports heartbeat and a volume of 0.
    """
    cols = present_columns(batch_df, expected_columns or ())
    want_nulls = bool(expected_columns)
    null_aggs = [F.count_if(column(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)]
    sum_nulls = [F.coalesce(F.sum(f"_null_{i}"), F.lit(0)).alias(f"_null_{i}") for i in range(len(cols))]
    nulls = null_count_map(cols, [F.col(f"_null_{i}") for i in range(len(cols))]) if want_nulls else None
    base = batch_df.select(*[column(c) for c in batch_df.columns if c in set(cols) | {asset_column, event_time_column}])
    newest = F.max(column(event_time_column) if event_time_column else F.lit(None).cast("timestamp")).alias("_latest")

    if not asset_column:
        totals = base.agg(F.count(F.lit(1)).alias("_rows"), newest, *null_aggs)
        ev = totals.select(_event_structs(F.lit(integration_point), batch_id, F.col("_rows"), min_rows,
                                          max_rows, nulls, F.col("_rows"), max_delay_seconds, F.col("_latest")).alias("e"))
    else:
        asset = column(asset_column).cast("string")
        per = base.groupBy(asset.alias("_asset")).agg(F.count(F.lit(1)).alias("_rows"), newest, *null_aggs)
        totals = per.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("_all_rows"),
            F.coalesce(F.sum(F.when(F.col("_asset").isNotNull(), F.col("_rows"))), F.lit(0))
            .alias("_asset_total"),
            F.count("_asset").alias("_assets"), F.max("_latest").alias("_newest"), *sum_nulls)
        null_cols = [f"_null_{i}" for i in range(len(cols))]
        shared = totals.select("_all_rows", "_asset_total", "_assets", "_newest",
                               *[F.col(c).alias(f"_t{c}") for c in null_cols])
        # One union of the totals row and every per-asset row (the null asset
        # included, skipped when events are unpacked). Each row carries its own
        # null counts, which the table row's events use, so both branches keep
        # the same per-asset aggregation and the micro-batch is read once.
        # ``totals`` is a global aggregate, exactly one row, safe to broadcast.
        common = ["_all_rows", "_asset_total", "_assets", "_newest", *[f"_t{c}" for c in null_cols]]
        rows = shared.select(F.lit(True).alias("_table"), F.lit(None).cast("string").alias("_asset"),
                             F.col("_all_rows").alias("_rows"), F.col("_newest").alias("_latest"),
                             *[F.col(f"_t{c}").alias(c) for c in null_cols], *common).unionByName(
            per.join(F.broadcast(shared), how="cross")
            .select(F.lit(False).alias("_table"), "_asset", "_rows", "_latest", *null_cols, *common))
        own_nulls = null_count_map(cols, [F.col(c) for c in null_cols]) if want_nulls else None
        batch_nulls = null_count_map(cols, [F.col(f"_t{c}") for c in null_cols]) if want_nulls else None
        asset_ev = _event_structs(F.col("_asset"), batch_id, F.col("_rows"), min_rows, max_rows,
                                  batch_nulls, F.col("_asset_total"), max_delay_seconds, F.col("_latest"), as_array=True)
        table_ev = _event_structs(F.lit(integration_point), batch_id, F.col("_all_rows"), min_rows,
                                  max_rows, own_nulls, F.col("_all_rows"), max_delay_seconds,
                                  F.col("_newest"), as_array=True)
        chosen = (F.when(~F.col("_table") & F.col("_asset").isNotNull(), asset_ev)
                  .when(F.col("_table") & (F.col("_assets") == 0), table_ev))
        ev = rows.select(F.explode(chosen).alias("e"))
    out = ev.select(F.lit(integration_point).alias("integration_point"),
                    report_time().alias("timestamp"), "e.*")
    return to_telemetry(out.select("integration_point", "timestamp", "type", "table_name", "batch_id",
                                   "row_count", "min_rows", "max_rows", "null_counts", "total_rows",
                                   "max_delay_seconds", "latest_event_time", "lag_seconds"))


def report_batch(batch_df: DataFrame, batch_id: int, sink: TelemetryTable, **params) -> bool:
    """Write the batch's events; reporting errors are logged and never raised."""
    try:
        sink.write(batch_events(batch_df, batch_id, **params), batch_id)
        return True
    except Exception:
        logger.warning("telemetry for batch %s failed", batch_id, exc_info=True)
        return False


def streaming_sink(sink: TelemetryTable, **params) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that reports each micro-batch into ``sink``."""
    def handler(batch_df: DataFrame, batch_id: int) -> None:
        report_batch(batch_df, batch_id, sink, **params)
    return handler


def report_and_append(sink: TelemetryTable, target, **params) -> Callable[[DataFrame, int], None]:
    """Handler that reports the batch and then appends it to ``target`` (a BatchTable).

    The batch is persisted once and serves both outputs; both writes are
    keyed by batch id, so a replay is idempotent.
    """
    from pyspark import StorageLevel

    def handler(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            report_batch(batch_df, batch_id, sink, **params)
            target.write(batch_df, batch_id)
        finally:
            batch_df.unpersist()
    return handler
