"""Telemetry that comes from the write of the observed table."""

import pytest
from pyspark.sql import functions as F

from feedhealth.operators import observe, written_profile
from feedhealth.plans import profiles

from .compare import assert_same


def test_telemetry_of_a_written_table_equals_its_counts(spark, sf001, odd, tmp_path):
    for k, folder in enumerate((sf001, odd)):
        table = str(tmp_path / f"table{k}")
        got = profiles.observed_table_write(spark, folder, table_path=table)
        assert_same(got, folder, profiles.OBSERVED_TABLE_WRITE_SQL)
        stored = spark.read.parquet(table)
        source = spark.read.parquet(f"{folder}/security_events.parquet").select(stored.columns)
        assert stored.exceptAll(source).count() == source.exceptAll(stored).count() == 0


def test_source_is_read_once_for_table_and_telemetry(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    sink = observe.CollectingEmitter()

    @observe.observed(integration_point="ip", expected_columns=["b"], emitter=sink)
    def table():
        return spark.range(100).withColumn("b", F.when(F.col("id") > 9, 1)).mapInArrow(counted, "id long, b int")

    with observe.during_write():
        table().write.parquet(str(tmp_path / "t"))
    events = {r.type: r for r in sink.events().collect()}
    assert reads.value == 100
    assert events["volume"].row_count == 100 and events["completeness"].null_counts == {"b": 10}
    assert events["freshness"].latest_event_time is None and events["heartbeat"].interval_seconds == 300


def test_empty_table_reports_all_events(spark, tmp_path):
    empty = spark.createDataFrame([], "event_id string, timestamp timestamp, host string, source_ip string, dest_ip string, "
                                      "event_type string, severity string")
    empty.write.parquet(str(tmp_path / "security_events.parquet"))
    rows = {r.type: r for r in profiles.observed_table_write(spark, str(tmp_path)).collect()}
    assert len(rows) == 4 and rows["volume"].row_count == rows["completeness"].total_rows == 0
    assert set(rows["completeness"].null_counts.values()) == {0} and rows["freshness"].lag_seconds is None


def test_asset_observers_still_report_and_failures_stay_quiet(spark, tmp_path, monkeypatch):
    sink = observe.CollectingEmitter()

    @observe.volume(integration_point="ip", emitter=sink)
    @observe.volume(integration_point="ip", asset_column="id", emitter=sink)
    def table():
        return spark.range(3)

    with observe.during_write():
        table().write.parquet(str(tmp_path / "t"))
    assert sorted((r.table_name, r.row_count) for r in sink.events().collect()) == [
        ("0", 1), ("1", 1), ("2", 1), ("table", 3)]

    monkeypatch.setattr(written_profile, "PATIENCE_SECONDS", 1)
    with observe.during_write():
        table()  # never written: logged, not raised
    with pytest.raises(ZeroDivisionError), observe.during_write():
        table()
        raise ZeroDivisionError
