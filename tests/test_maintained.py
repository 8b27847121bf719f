"""Maintained alert metrics against a full recount, for several orders of arrival."""

import pytest
from pyspark.sql import functions as F

from feedhealth.operators.maintained import MaintainedMetrics
from feedhealth.plans import streams

from .compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_metrics_equal_a_full_recount(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(streams.alert_metrics_maintained(spark, tables), tables, streams.ALERT_METRICS_MAINTAINED_SQL)


@pytest.mark.parametrize("split", ["resolved_at", "id", "flow_name"])
def test_any_split_and_replay_give_the_same(spark, odd, tmp_path, split):
    alerts = spark.read.parquet(f"{odd}/alerts.parquet")
    moved = alerts.withColumns({"flow_name": F.lit("moved"), "status": F.lit("resolved"),  # a later state in another group
                                "resolved_at": F.timestamp_seconds(F.lit(1774000000))}).where("id < '4'")
    states = alerts.unionByName(moved)
    states.write.parquet(str(tmp_path / "alerts.parquet"))
    metrics = MaintainedMetrics(spark, str(tmp_path / "m"))
    parts = states.withColumn("part", F.pmod(F.xxhash64(split), F.lit(4)))
    for k in range(4):
        metrics.update(parts.where(F.col("part") == k), k)
        if k == 2:
            metrics.update(parts.where(F.col("part") == k), k)
    assert_same(metrics.current(), str(tmp_path), streams.ALERT_METRICS_MAINTAINED_SQL)
