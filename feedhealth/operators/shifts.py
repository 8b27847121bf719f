"""Lasting shifts in null rates, found without a fixed threshold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["integration_point", "table_name", "column_name"]


def hourly_null_rates(telemetry: DataFrame) -> DataFrame:
    """The null rate of every reported column per hour; repeated events count once."""
    events = telemetry.where("type = 'completeness' and total_rows > 0 and timestamp is not null").withColumn(
        "null_counts", F.sort_array(F.map_entries("null_counts"))).distinct()
    return (events.select("integration_point", "table_name", "timestamp", "total_rows", F.inline("null_counts"))
            .withColumnsRenamed({"key": "column_name", "value": "nulls"}).where("nulls is not null")
            .groupBy(*SERIES, F.date_trunc("HOUR", "timestamp").alias("hour"))
            .agg((F.sum("nulls").cast("double") / F.sum("total_rows").cast("double")).alias("rate")))


def _mean(rates: Column) -> Column:
    return F.aggregate(rates, F.lit(0.0), lambda total, r: total + r, lambda total: total / F.size(rates))


def null_rate_shifts(telemetry: DataFrame, before: int = 24, after: int = 12, outliers: int = 2) -> DataFrame:
    """Hours at which a column's null rate rose and stayed up, with the mean rates around them.

    An hour counts as raised if, ``outliers`` exceptions aside, all of the
    ``after`` rates from it on exceed all of the ``before`` rates up to it. The
    middle of successive raised hours is the shift. Hours without events are
    skipped. Single peaks and slow noise give no shift.
    """
    series = Window.partitionBy(*SERIES).orderBy("hour")
    rates = (hourly_null_rates(telemetry)
             .withColumn("past", F.collect_list("rate").over(series.rowsBetween(-before, -1)))
             .withColumn("next", F.collect_list("rate").over(series.rowsBetween(0, after - 1)))
             .withColumn("place", F.row_number().over(series)))
    lasting = F.element_at(F.sort_array("next"), outliers + 1) > F.element_at(F.sort_array("past", asc=False), outliers + 1)
    full = (F.size("past") == before) & (F.size("next") == after)
    raised = rates.where(F.when(full, lasting)).withColumn("run", F.col("place") - F.row_number().over(series))
    runs = raised.groupBy(*SERIES, "run").agg(F.sort_array(F.collect_list(F.struct("hour", "past", "next"))).alias("hours"))
    middle = F.element_at("hours", F.floor((F.size("hours") + 1) / 2).cast("int"))
    return runs.select(*SERIES, middle.alias("m")).select(
        *SERIES, F.col("m.hour").alias("shifted_at"), _mean(F.col("m.past")).alias("rate_before"),
        _mean(F.col("m.next")).alias("rate_after"))
