import json
import os
import tracemalloc

import pyarrow.parquet as pq
import pytest

from feedhealth.plans import api_jobs
from feedhealth.sources.transport import ArchiveTransport
from tests.compare import assert_same


def test_missing_url_or_token_fails(spark):
    api_jobs.register_sources(spark)
    with pytest.raises(Exception, match="url"):
        spark.read.format("monitoring_api").option("resource", "alerts").load().collect()


@pytest.mark.parametrize("blocks", [True, False])
def test_archive_is_not_held_in_memory(spark, tmp_path, blocks):
    # Made-up answers of 10 KB; every seventh page fails once first.
    pages = spark.range(1, 1001).selectExpr(
        "'alerts' AS resource", "0 AS fetch_id", "explode(IF(id % 7 = 1, array(503, 200), array(200))) AS status_code", "id AS page").selectExpr(
        "*", "page * 2 + IF(status_code = 200, 1, 0) AS response_id", "IF(status_code = 200, repeat(CAST(page AS string), 10000 DIV length(page)), NULL) AS body")
    root = str(tmp_path / "archive")
    if blocks:
        api_jobs.archive_responses(pages, root)
    else:
        pages.coalesce(1).write.partitionBy("resource", "fetch_id").json(root)
    transport = ArchiveTransport(root, 0)
    tracemalloc.start()
    statuses = []
    for page in (1, 2, 99, 100, 750, 1000, 1):
        statuses.append(transport.get("alerts", {"page": page}).status_code)
        assert transport.get("alerts", {"page": page}).body.startswith(str(page))
    assert statuses == [503 if page % 7 == 1 else 200 for page in (1, 2, 99, 100, 750, 1000)] + [200]  # page 1 failed before
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4_000_000


def test_push_posts_every_event_in_batches(spark, sf001, tmp_path):
    out = api_jobs.telemetry_http_push(spark, sf001, outbox=str(tmp_path / "outbox"))
    rows = out.collect()
    assert len(rows) == pq.read_metadata(os.path.join(sf001, "telemetry.parquet")).num_rows
    assert max(r.post_size for r in rows) <= 50


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_alerts_stream_lands_distinct_states(spark, request, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    out = api_jobs.alerts_stream_read(spark, tables_dir, root=str(tmp_path))
    assert_same(out, tables_dir, api_jobs.ALERTS_STREAM_READ_SQL)


def test_alerts_stream_resumes_and_reads_late_rows(spark, sf001, tmp_path):
    table = pq.read_table(os.path.join(sf001, "alerts.parquet")).sort_by("started_at")
    landing = tmp_path / "landing"
    landing.mkdir()
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), landing / "a.parquet")
    root = str(tmp_path / "run")
    first = api_jobs.alerts_stream_read(spark, sf001, root=root, source=str(landing)).count()
    pq.write_table(table.slice(half), landing / "b.parquet")
    pq.write_table(table.slice(half - 3, 3), landing / "c.parquet")
    out = api_jobs.alerts_stream_read(spark, sf001, root=root, source=str(landing))
    assert first <= out.count()
    assert_same(out, sf001, api_jobs.ALERTS_STREAM_READ_SQL)


def test_alert_states_that_arrive_weeks_later_are_landed(spark, sf001, tmp_path):
    alerts = spark.read.parquet(f"{sf001}/alerts.parquet")
    landing, root = str(tmp_path / "alerts.parquet"), str(tmp_path / "run")
    alerts.where("status = 'active'").repartition(3).write.parquet(landing)
    api_jobs.alerts_stream_read(spark, sf001, root=root, source=landing)
    alerts.where("status != 'active'").unionByName(alerts.limit(20)).repartition(3).write.mode("append").parquet(landing)
    out = api_jobs.alerts_stream_read(spark, sf001, root=root, source=landing, max_files_per_trigger=1)
    assert_same(out, sf001, api_jobs.ALERTS_STREAM_READ_SQL)


@pytest.mark.parametrize("size", [1, 3, 10])
def test_an_unreadable_page_ends_the_pull_however_pages_are_split(spark, size, tmp_path):
    # Made-up responses for the test: the third of five pages is cut off.
    rows = [(p, 1, "alerts", p, 200, '{"data": [{"id": "a' if p == 3 else f'{{"data": [{{"id": "a{p}"}}], "total_pages": 5}}')
            for p in range(1, 6)]
    pages = spark.createDataFrame(
        rows, "response_id bigint, fetch_id bigint, resource string, page int, status_code int, body string")
    api_jobs.register_sources(spark)
    read = (spark.read.format("monitoring_api").option("transport", "archive").option("resource", "alerts")
            .option("archive_path", api_jobs.archive_responses(pages, str(tmp_path / "archive")))
            .option("backoff_seconds", "0").option("invalid_page", "stop").option("pages_per_partition", str(size)).load())
    assert sorted(r.id for r in read.collect()) == ["a1", "a2"]


def test_pull_stream_reads_alerts_by_time_range(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from feedhealth.streaming.sinks import BatchTable
    api_jobs.register_sources(spark)
    archive = api_jobs.archive_responses(spark.read.parquet(f"{sf001}/api_pages.parquet"),
                                         str(tmp_path / "archive"))
    batch = api_jobs.pull_alerts_source(spark, sf001, archive=archive)
    landed = BatchTable(str(tmp_path / "landed"), stream="alerts")
    stream = (spark.readStream.format("monitoring_api").option("transport", "archive")
              .option("archive_path", archive).option("fetch_id", "all").option("resource", "alerts")
              .option("backoff_seconds", "0").option("invalid_page", "stop").load())
    query = (stream.writeStream.foreachBatch(lambda df, i: landed.write(df, i))
             .option("checkpointLocation", str(tmp_path / "ckpt")).start())
    query.processAllAvailable()
    query.stop()
    got = landed.read(spark).drop("stream", "sink_batch")
    want = batch.filter(F.col("started_at").isNotNull())
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_archive_window_filter_shapes():
    from feedhealth.sources.transport import _window
    # Made-up recorded pages for the test.
    items = [{"id": "a", "started_at": "2026-03-01T00:00:00Z"}, {"id": "b", "started_at": "2026-03-02T00:00:00Z"},
             {"id": "c"}]
    after, before = "2026-03-01T00:00:00Z", "2026-03-02T00:00:00Z"
    assert [i["id"] for i in json.loads(_window(json.dumps(items), after, before))] == ["b"]
    page = json.loads(_window(json.dumps({"data": items, "total_pages": 1}), None, after))
    assert [i["id"] for i in page["data"]] == ["a"] and page["total_pages"] == 1
    assert _window('{"data": [', after, before) == '{"data": ['
