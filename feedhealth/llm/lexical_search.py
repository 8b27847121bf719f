"""Ranked search for many short texts at once, by one scan of all documents.

The terms of all items go into an Aho-Corasick automaton, each between two
blanks, so that it finds whole terms only. Every document is read once and its
term frequencies come from the automaton; there is no index of the documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package
from ..tables import read_table
from .text import written

#: Items whose terms share an automaton; more items take further scans.
BLOCK = 500
#: Documents scored at a time.
ROWS = 1000
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain(text: str | None) -> bytes:
    """A text with A-Z lower-cased and a blank for every character that is in no term."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN)


def terms(text: str | None) -> list[str]:
    return [t.decode() for t in plain(text).split()]


def term_counts(docs: DataFrame, vocabulary: list[str], id_column: str, text_column: str) -> DataFrame:
    """``id``, ``length`` (all terms of the text), and the positions in ``vocabulary`` found with their ``counts``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for k, term in enumerate(vocabulary):
            automaton.add_word(f" {term} ", k)
        automaton.make_automaton()
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                lengths, found = [], []
                for text in part.column(1):
                    words = plain(text.as_py()).split()
                    lengths.append(len(words))
                    guarded = f" {b' '.join(words).decode()} "
                    found.append(Counter(map(itemgetter(1), automaton.iter(guarded))))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(lengths, pa.int64()), pa.array([list(c) for c in found], pa.list_(pa.int32())),
                    pa.array([list(c.values()) for c in found], pa.list_(pa.int64()))],
                    names=["id", "length", "terms", "counts"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(scan, f"id {kind}, length long, terms array<int>, counts array<long>")


def _best(scanned: DataFrame, weights: np.ndarray, wanted: list[Counter], documents: int, length: int, most: int) -> DataFrame:
    """The ``most`` best documents of each item within every task: ``item``, ``id``, ``score``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # All sums stay below 2**53, so products of doubles are exact.
        asked = np.zeros((len(weights), len(wanted)))
        for k, item in enumerate(wanted):
            asked[list(item), k] = weights[list(item)] * np.array(list(item.values()), np.int64)
        scores = np.zeros((len(wanted), 0), np.int64)
        ids = np.zeros((len(wanted), 0), np.int64)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                sizes = part.column(2).value_lengths().to_numpy()
                owner = np.repeat(np.arange(len(part)), sizes)
                tf = part.column(3).flatten().to_numpy()
                m = 75 + 25 * part.column(1).to_numpy() * documents // length
                saturated = np.zeros((len(part), len(weights)))
                saturated[owner, part.column(2).flatten().to_numpy()] = 1_000_000_000 * tf // (1000 * tf + 12 * m[owner])
                new = (saturated @ asked).astype(np.int64).T
                scores = np.concatenate([scores, new], axis=1)
                ids = np.concatenate([ids, np.broadcast_to(part.column(0).to_numpy(), new.shape)], axis=1)
                order = np.lexsort((ids, -scores))[:, :most]
                scores, ids = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
        item, place = np.nonzero(scores > 0)
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(ids[item, place], pa.int64()),
                                          pa.array(scores[item, place], pa.int64())], names=["item", "id", "score"])

    return scanned.where("id is not null and size(terms) > 0").mapInArrow(score, "item int, id long, score long")


def search(docs: DataFrame, items: DataFrame, most: int = 20, id_column: str = "doc_id", text_column: str = "text",
           item_column: str = "item_id", query_column: str = "text") -> DataFrame:
    """The ``most`` best documents of every item: the item's id, ``rank``, ``id``, ``score``.

    Terms are runs of letters, digits and all characters beyond ASCII. Each
    term of an item, repeats included, adds its weight (rare terms weigh more)
    times a share that grows with its frequency in the document and falls with
    the document's length. Equal scores rank by ascending id.

    Items are taken in blocks of ``BLOCK``, each against all documents, so
    memory doesn't grow with their number. Documents need integer ids; those
    without an id count in the statistics but aren't listed. Null texts have no
    terms. Repeated rows of an item count once; items of one id with different
    texts are ranked apart.
    """
    ship_package(docs.sparkSession)
    spark = docs.sparkSession
    kind = items.schema[item_column].dataType.simpleString()
    rows = items.select(F.col(item_column).alias("item"), F.col(query_column).alias("query")).distinct().toLocalIterator()
    asked = ((row.item, found) for row in rows if (found := Counter(terms(row.query))))
    result = spark.createDataFrame([], f"item {kind}, rank int, id long, score long")
    while block := list(islice(asked, BLOCK)):
        vocabulary = sorted(set().union(*[found for _, found in block]))
        scanned = written(term_counts(docs, vocabulary, id_column, text_column), "term_counts")
        documents, length = scanned.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
        if not length:
            break
        weights = np.zeros(len(vocabulary), np.int64)
        for term, n in scanned.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
        place = {term: k for k, term in enumerate(vocabulary)}
        wanted = [Counter({place[term]: n for term, n in found.items()}) for _, found in block]
        best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
        ranked = (_best(scanned, weights, wanted, documents, length, most).withColumn("rank", F.row_number().over(best))
                  .where(F.col("rank") <= most).withColumnRenamed("item", "k"))
        names = spark.createDataFrame([(k, item) for k, (item, _) in enumerate(block)], f"k int, item {kind}")
        result = result.unionByName(ranked.join(F.broadcast(names), "k").select("item", "rank", "id", "score"))
    return result.withColumnRenamed("item", item_column)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item, to see what of the benchmark the corpus holds."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).withColumnRenamed(
        "id", "doc_id")
