"""Long passages that occur more than once, found through a family of suffix arrays and removed.

Every string of ``LENGTH`` bytes holds ``LENGTH - SHARED + 1`` strings of
``SHARED`` bytes. The one with the least fingerprint is its anchor, so equal
long strings have equal anchors at equal places, and only the suffixes that
begin at anchors are indexed, about one in a hundred bytes. A suffix array
sorts them by the fingerprint of their first ``SHARED`` bytes.

Documents come in batches. A new batch's array is merge-scanned against the
arrays of earlier batches, which are kept in levels: two levels that are
equally large merge before the next batch comes. There are as many levels as the logarithm of the
number of batches, and a suffix is rewritten as often at most.

Where suffixes meet, the passages around their anchors are compared: as a whole
first, then, where they differ, in shorter and shorter parts, down to single
strings of ``LENGTH`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..tables import read_table
from .text import slices, written

#: Bytes of a repeated passage.
LENGTH = 400
#: Bytes by which suffixes are sorted.
SHARED = 200
#: Batches that a whole table is added in.
BATCHES = 4
#: Strings in a part, each time that differing passages are split.
PARTS = (16, 1)
#: Bytes whose fingerprints are held in memory at a time.
CHUNK = 1 << 20
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


@lru_cache
def _powers(family: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for every byte value, and the powers of the family's base and of its inverse."""
    codes = np.random.default_rng(family).integers(1, 1 << 63, 256, dtype=np.uint64)
    base = _BASES[family]
    up, down = (np.full(CHUNK + LENGTH, x, np.uint64) for x in (base, pow(base, -1, 1 << 64)))
    up[0] = down[0] = 1
    return codes, np.multiply.accumulate(up), np.multiply.accumulate(down)


class Fingerprints:
    """Fingerprints of any strings within ``data``, of at most ``CHUNK + LENGTH`` bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = []
        for family in range(2):
            codes, up, _ = _powers(family)
            total = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(codes[data] * up[:len(data)], out=total[1:])
            self.sums.append(total)

    def of(self, start: np.ndarray, end: np.ndarray, family: int = 0) -> np.ndarray:
        total = self.sums[family]
        value = (total[end] - total[start]) * _powers(family)[2][start]
        value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(29))


def anchored_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Successive long strings with the same anchor, for texts at ``starts`` to ``ends`` of ``data``.

    For each run: where its first and its last string begin, where its anchor
    does, the anchor's fingerprint, and two of the whole passage it covers.
    """
    long = ends - starts >= LENGTH
    first, beyond = starts[long], ends[long] - LENGTH + 1
    width = LENGTH - SHARED + 1
    for origin in range(0, len(data) - LENGTH + 1, CHUNK):
        part = data[origin:origin + CHUNK + LENGTH - 1]
        windows = len(part) - LENGTH + 1
        mark = np.zeros(windows + 1, np.int32)
        inside = (beyond > origin) & (first < origin + windows)
        np.add.at(mark, np.maximum(first[inside] - origin, 0), 1)
        np.add.at(mark, np.minimum(beyond[inside] - origin, windows), -1)
        places = np.flatnonzero(np.cumsum(mark[:-1]))
        if not len(places):
            continue
        prints = Fingerprints(part)
        at = np.arange(len(part) - SHARED + 1)
        least = (prints.of(at, at + SHARED) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        span = 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[:windows], least[width - span:width - span + windows])[places]
        anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        breaks = np.flatnonzero(np.diff(anchor)) + 1
        lo, hi = places[np.r_[0, breaks]], places[np.r_[breaks - 1, len(places) - 1]]
        anchor = anchor[np.r_[0, breaks]]
        yield (lo + origin, hi + origin, anchor + origin, prints.of(anchor, anchor + SHARED),
               prints.of(lo, hi + LENGTH), prints.of(lo, hi + LENGTH, 1))


def _runs_schema(docs: DataFrame) -> str:
    kind = docs.schema["id"].dataType.simpleString()
    return f"id {kind}, version long, first long, last long, anchor long, beginning long, whole_a long, whole_b long"


_RUN = ["id", "version", "first", "last", "anchor", "beginning", "whole_a", "whole_b"]


def suffixes(docs: DataFrame) -> DataFrame:
    """The anchored suffixes of ``docs`` (``id``, ``version``, ``text``)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            texts = [t.as_py() or b"" for t in batch.column(2)]
            ends = np.cumsum([len(t) for t in texts])
            starts = ends - [len(t) for t in texts]
            for lo, hi, anchor, *prints in anchored_runs(np.frombuffer(b"".join(texts), np.uint8), starts, ends):
                owner = np.searchsorted(starts, lo, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner)), batch.column(1).take(pa.array(owner)),
                     pa.array(lo - starts[owner], pa.int64()), pa.array(hi - starts[owner], pa.int64()),
                     pa.array(anchor - starts[owner], pa.int64()), *[pa.array(p.view(np.int64)) for p in prints]], names=_RUN)

    return docs.select("id", "version", F.col("text").cast("binary")).mapInArrow(find, _runs_schema(docs))


class SuffixLevels:
    """Suffix arrays of the batches added so far, in levels that each hold a power of two of them."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, batch: DataFrame) -> DataFrame:
        """Add a batch of suffixes; returns the beginnings that it shares within itself or with earlier batches."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, one), (_, other) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, written(one.unionByName(other).distinct().sortWithinPartitions("beginning"), "suffix_array")))
        array = written(batch.groupBy("beginning").agg((F.count("*") > 1).alias("again"))
                        .sortWithinPartitions("beginning"), "suffix_array")
        matches = array.where("again").select("beginning")
        new = array.select("beginning")
        for _, level in self.levels:
            matches = matches.unionByName(new.join(level.hint("merge"), "beginning"))
        self.levels.append((1, new))
        return written(matches.distinct(), "suffix_matches")


def _parts(texts: DataFrame, step: int) -> DataFrame:
    """The ``runs`` of ``texts`` in parts of ``step`` strings, counted from the anchor.

    What all strings of a part have in common is its ``beginning``, however
    much of the part lies within the run.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 100):
            for k in range(len(batch)):
                data = np.frombuffer(batch.column(2)[k].as_py(), np.uint8)
                runs = np.array([[r["first"], r["last"], r["anchor"]] for r in batch.column(3)[k].as_py()])
                runs = runs[np.argsort(runs[:, 0])]
                sizes = runs[:, 1] - runs[:, 0] + 1
                places = np.arange(sizes.sum()) + np.repeat(runs[:, 0] - np.cumsum(sizes) + sizes, sizes)
                anchor = np.repeat(runs[:, 2], sizes)
                part = (anchor - places) // step
                new = np.r_[True, (np.diff(anchor) != 0) | (np.diff(part) != 0) | (np.diff(places // CHUNK) != 0)]
                lo, hi = places[new], places[np.r_[np.flatnonzero(new)[1:] - 1, len(places) - 1]]
                anchor, core = anchor[new], (anchor - part * step)[new]
                for own in np.split(np.arange(len(lo)), np.flatnonzero(np.diff(lo // CHUNK)) + 1):
                    start = lo[own[0]]
                    prints = Fingerprints(data[start:hi[own[-1]] + LENGTH])
                    a, b, common = lo[own] - start, hi[own] - start + LENGTH, core[own] - start
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([batch.column(0)[k].as_py()] * len(own), batch.schema.types[0]),
                         pa.array(np.full(len(own), batch.column(1)[k].as_py())),
                         *[pa.array(x[own], pa.int64()) for x in (lo, hi, anchor)],
                         *[pa.array(x.view(np.int64)) for x in (prints.of(common, common + LENGTH - step + 1),
                                                                prints.of(a, b), prints.of(a, b, 1))]], names=_RUN)

    return texts.select("id", "version", "text", "runs").mapInArrow(split, _runs_schema(texts))


def _with_runs(docs: DataFrame, runs: DataFrame, how: str = "inner") -> DataFrame:
    """``docs`` with the list of their ``runs``."""
    lists = runs.groupBy("id", "version").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("runs"))
    same = docs.id.eqNullSafe(lists.id) & (docs.version == lists.version)
    return docs.join(lists.hint("merge"), same, how).select(docs.id, docs.version, docs.text.cast("binary").alias("text"), "runs")


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Where strings of ``LENGTH`` bytes begin that also begin elsewhere: ``id``, ``version``, ``first`` to ``last``."""
    runs = written(suffixes(docs).withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(BATCHES))), "suffixes")
    family = SuffixLevels()
    shared = family.add(runs.where("batch = 0"))
    for k in range(1, BATCHES):
        shared = shared.unionByName(family.add(runs.where(F.col("batch") == k)))
    shared = shared.distinct()

    found = None
    for step in (*PARTS, None):
        # Written apart, so that the joins read a frequent passage's rows in several tasks.
        met = written(runs.select(*_RUN).join(written(shared, "suffix_matches").hint("merge"), "beginning"), "met_suffixes")
        whole = ["beginning", "whole_a", "whole_b"]
        classes = written(met.groupBy(*whole).agg(
            F.count("*").alias("n"), F.min(F.struct("id", "version", "first", "last", "anchor")).alias("one")), "passages")
        repeated = met.join(classes.where("n > 1").select(*whole).hint("merge"), whole, "left_semi").select(*_RUN[:5])
        found = repeated if found is None else found.unionByName(repeated)
        if step:
            varied = classes.groupBy("beginning").agg(F.count("*").alias("n")).where("n > 1").select("beginning")
            compared = written(classes.join(varied.hint("merge"), "beginning").select("one.*"), "compared_passages")
            texts = _with_runs(docs, compared)
            if step != PARTS[-1]:  # the next, shorter parts lie in the same texts
                texts = written(texts, "compared_texts")
                docs = texts.drop("runs")
            runs = written(_parts(texts, step), "suffixes")
            shared = runs.groupBy("beginning").agg(F.count("*").alias("n")).where("n > 1").select("beginning")
    return found


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row ``id``, ``n_bytes``, ``spans`` (``start`` to ``end``, in bytes) removed, and ``kept`` bytes.

    A byte goes if a string of ``LENGTH`` bytes around it begins at another
    place too, in any document or the same one. All such strings go, the first
    one included. What is left may begin or end within a character. Null texts
    count as empty; rows that repeat an id are texts of their own.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            rows = []
            for key, text, runs in zip(*[batch.column(k).to_pylist() for k in range(3)], strict=True):
                spans = []
                for run in sorted(runs or [], key=lambda r: r["first"]):
                    if spans and run["first"] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], run["last"] + LENGTH)
                    else:
                        spans.append({"start": run["first"], "end": run["last"] + LENGTH})
                borders = [0, *[x for s in spans for x in (s["start"], s["end"])], len(text)]
                kept = b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True))
                rows.append((key, len(text), spans, kept))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds(batch), strict=True)],
                                             names=["id", "n_bytes", "spans", "kept"])

    def kinds(batch: pa.RecordBatch) -> list[pa.DataType]:
        return [batch.schema.types[0], pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]

    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return _with_runs(texts, repeated_strings(texts), "left").select("id", "text", "runs").mapInArrow(
        cut, f"id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated text, and the digest of the rest."""
    found = without_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
