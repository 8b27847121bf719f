"""Jobs that answer from stored summaries: host turnover and detection times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators import summaries
from ..session import work_path
from ..tables import read_table


def feed_host_turnover(spark, tables_dir, path: str | None = None) -> DataFrame:
    """Hosts that each feed gained and lost from week to week.

    The events' hourly summaries are added to those stored at ``path``, and the answer comes from there.
    """
    path = path or work_path(spark, "feed_hosts")
    summaries.hosts_by_hour(read_table(spark, tables_dir, "security_events")).write.mode("append").parquet(path)
    return summaries.host_turnover(spark.read.parquet(path))


def detection_time_percentiles(spark, tables_dir, path: str | None = None) -> DataFrame:
    """Typical and slow detection times by every alert dimension, from summaries stored at ``path``."""
    path = path or work_path(spark, "detection_times")
    summaries.detection_times(read_table(spark, tables_dir, "alerts")).write.mode("append").parquet(path)
    return summaries.percentiles_by_dimension(spark.read.parquet(path))
