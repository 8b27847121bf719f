"""WARC archives of web pages: written and read as Spark jobs, with one merged capture index.

Pages with a payload that was archived before become revisit records. Reading
an archive file yields its captures, sorted by URL key and time: a run. Runs
are cut at common boundaries, and each range of the index merges its parts of
all runs with a loser tree, which gives the capture history of every URL in
global order. The index names the file of each capture and its place there.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package, work_path
from ..tables import read_table
from .text import written

CRLF = "\r\n"
#: Fields of a capture in index order: the first three are its place in the history.
CAPTURE = ("url_key string, captured string, page_id long, url string, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long, file string, start long")


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _one_line(text: Column) -> Column:
    """A header value: control characters, which would end the header, become %-codes."""
    value = F.coalesce(text, F.lit("about:blank"))
    for code in (13, 10, 0):
        value = F.replace(value, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    return value


def write_archive(pages: DataFrame, path: str, least_revisit_bytes: int = 0, file_bytes: int = 128 << 20) -> None:
    """Write a WARC record for every row of ``pages`` (page_id, url, html) as gzipped files in folder ``path``.

    Of the pages with equal payloads of at least ``least_revisit_bytes`` bytes,
    the one with the largest id keeps the payload; the others revisit it. A
    null payload is empty, a null URL becomes ``about:blank``. A column
    ``captured`` (timestamp) is used if present; otherwise the capture time is
    the page id in seconds. Rows without an id are numbered -1. Files hold as
    many records as make ``file_bytes`` bytes of average payloads.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    page_id = F.coalesce("page_id", F.lit(-1)).cast("long")
    moment = F.col("captured") if "captured" in pages.columns else F.timestamp_seconds(page_id)
    records = pages.select(page_id.alias("page_id"), payload_digest(html).alias("digest"), F.col("url"),
                           F.coalesce("html", F.lit("")).alias("html"),
                           F.date_format(moment, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured"))
    prints = pages.select(page_id.alias("page_id"), payload_digest(html).alias("digest"), F.octet_length(html).alias("size"))
    latest = (prints.where(F.col("size") >= least_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("response")))
    marks = written(prints.join(latest, "digest", "left").distinct(), "payload_digests")

    average = marks.agg(F.avg(F.col("size") + 500)).first()[0] or file_bytes  # 500: headers
    revisit = F.coalesce(F.col("response") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("size"), F.lit(CRLF * 2))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    urn = lambda number: F.concat(F.lit("<urn:page:"), number, F.lit(">"))
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{CRLF}WARC-Record-ID: "), urn(F.col("page_id")), F.lit(f"{CRLF}WARC-Date: "), F.col("captured"),
        F.lit(f"{CRLF}WARC-Target-URI: "), _one_line(F.col("url")),
        F.lit(f"{CRLF}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"{CRLF}WARC-Refers-To: "), urn(F.col("response")),
                                 F.lit(f"{CRLF}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))
        .otherwise(""),
        F.lit(f"{CRLF}Content-Type: application/http;msgtype=response{CRLF}Content-Length: "), F.octet_length(block),
        F.lit(CRLF * 2), block)
    (records.join(marks.hint("merge"), ["page_id", "digest"]).select(record.alias("value")).write.option("lineSep", CRLF * 2)
     .option("compression", "gzip").option("maxRecordsPerFile", max(1, int(file_bytes / average))).text(path))


def url_key(url: str) -> str:
    """Sort key of a URL: the host's labels reversed, then the path; without scheme, ``www``, port and fragment."""
    found = re.match(r"[a-z][a-z0-9+.-]*://([^/?#]*)([^#]*)", url, re.I)
    if not found:
        return url
    host = found[1].lower().rpartition("@")[2].partition(":")[0].removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")" + (found[2] or "/").lower()


def parse_records(content: BinaryIO, file: str | None = None) -> Iterator[dict]:
    """The captures of one unpacked archive file, read record by record.

    ``start`` is the place of a record in the unpacked file. Payloads that don't
    match their digest raise an error.
    """
    start = content.tell()
    while content.readline():  # the version
        fields = {}
        while line := content.readline().decode("utf-8", "replace").removesuffix(CRLF):
            name, value = line.split(": ", 1)
            fields[name] = value
        opening, _, payload = content.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")
        content.read(4)
        size = int(re.search(rb"Content-Length: (\d+)", opening)[1])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if fields["WARC-Type"] == "response" and (
                len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
            raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
        refers = fields.get("WARC-Refers-To")
        yield {"url_key": url_key(fields["WARC-Target-URI"]), "captured": fields["WARC-Date"],
               "page_id": int(fields["WARC-Record-ID"][10:-1]), "url": fields["WARC-Target-URI"], "payload_bytes": size,
               "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": int(refers[10:-1]) if refers else None,
               "file": file, "start": start}
        start = content.tell()


def _place(capture: dict) -> tuple:
    return capture["url_key"], capture["captured"], capture["page_id"]


def merge_runs(runs: list[Iterable[dict]]) -> Iterator[dict]:
    """Merge sorted runs of captures with a loser tree.

    Each inner node keeps the run that lost there; a new capture plays only
    the matches between its leaf and the root. Equal captures keep run order.
    """
    streams = [iter(r) for r in runs]
    heads = [next(s, None) for s in streams]
    size = len(heads)
    wins = lambda a, b: heads[b] is None or heads[a] is not None and (_place(heads[a]), a) < (_place(heads[b]), b)
    losers = [0] * size
    winner = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winner[2 * node], winner[2 * node + 1]
        winner[node], losers[node] = (a, b) if wins(a, b) else (b, a)
    best = winner[1] if size > 1 else 0
    while size and heads[best] is not None:
        yield heads[best]
        heads[best] = next(streams[best], None)
        node = (best + size) // 2
        while node:
            if wins(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def capture_index(spark: SparkSession, path: str, captures_per_range: int = 20_000) -> DataFrame:
    """The captures of all archive files in ``path``, ordered by URL key, time and page id.

    ``position`` is the range of the index, and ``place`` the place within it.
    Ranges hold about ``captures_per_range`` captures, also where one URL has
    more than that. ``file`` and ``start`` tell where the record is: the archive
    file, and the byte at which the record starts once the file is unpacked.
    """
    ship_package(spark)
    names = [f.split()[0] for f in CAPTURE.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                with gzip.open(pa.BufferReader(content.as_buffer())) as unpacked:
                    captures = sorted(parse_records(unpacked, run), key=_place)
                columns = {n: [c[n] for c in captures] for n in names}
                yield pa.RecordBatch.from_pydict(
                    {"turn": list(range(len(captures))), **columns}, schema=pa.schema([("turn", pa.int64())] + [
                        (f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in CAPTURE.split(", ")]))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    runs = written(files.mapInArrow(read, f"turn long, {CAPTURE}"), "capture_runs")
    ranges = max(1, -(-runs.count() // captures_per_range))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        table = pa.Table.from_batches(parts).sort_by([("file", "ascending"), ("turn", "ascending")])
        run = np.array(table.column("file").combine_chunks().dictionary_encode().indices)
        cuts = [0, *(np.flatnonzero(run[1:] != run[:-1]) + 1).tolist(), len(table)]
        merged = list(merge_runs([table.slice(a, b - a).to_pylist() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]))
        yield pa.RecordBatch.from_pydict({
            "position": pa.array([c["position"] for c in merged], pa.int32()), "place": pa.array(range(len(merged)), pa.int64()),
            **{n: pa.array([c[n] for c in merged], table.schema.field(n).type) for n in names}})

    return (runs.repartitionByRange(ranges, "url_key", "captured", "page_id").withColumn("position", F.spark_partition_id())
            .mapInArrow(merge, f"position int, place long, {CAPTURE}"))


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and list every capture of the merged index."""
    path = work_path(spark, "web_archive")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    return capture_index(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "position", "place")
