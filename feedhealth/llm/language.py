"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log-probabilities, languages by hash buckets. It is
counted on Spark, broadcast (its size is fixed by the bucket count), and
applied to Arrow batches with numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..tables import read_table

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
#: Characters hashed at a time; bounds memory whatever the length of a text.
BLOCK = 1 << 20
LETTER = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probability: np.ndarray  # buckets x languages
    log_prior: np.ndarray


def hashed_ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (text position, bucket) for every character n-gram of the texts.

    Texts are lower-cased; runs of anything but letters count as word ends.
    Texts are joined with spaces between them, so that n-grams don't span two.
    """
    ends = np.cumsum([len(t) + 2 for t in texts])
    flat = "".join(f" {t} " for t in texts)
    for start in range(0, len(flat), BLOCK):
        part = flat[start:start + BLOCK + max(ORDERS) - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
        size = min(BLOCK, len(codes))
        owner = np.searchsorted(ends, np.arange(start, start + size), side="right").astype(np.int32)
        for order in ORDERS:
            usable = min(size, len(codes) - order + 1)
            if usable <= 0:
                continue
            value = np.full(usable, order, dtype=np.uint64)
            for k in range(order):
                value = (value ^ codes[k:k + usable]) * np.uint64(0x9E3779B97F4A7C15)
                value ^= value >> np.uint64(29)
            yield owner[:usable], (value >> np.uint64(20)).astype(np.int64) & (BUCKETS - 1)


def _letters(text: str | None) -> str:
    return re.sub(r"[\W\d_]+", " ", text.lower()) if text else ""


def fit(docs: DataFrame, text_column: str = "text", language_column: str = "lang", id_column: str = "doc_id",
        most_documents: int = 20_000, smoothing: float = 0.1) -> LanguageModel:
    """Learn from the documents that name their language.

    ``most_documents`` bounds the training sample (in expectation): beyond it,
    documents are taken by a hash of their id. Rows without a text or a
    language teach nothing. With nothing to learn from, every text is ``und``.
    """
    labelled = docs.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language"))
    share = min(1.0, most_documents / max(1, labelled.select("language").count()))
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column("language").to_pylist(), dtype=object)
            texts = [_letters(t) for t in batch.column("text").to_pylist()]
            for name in set(names):
                counts = totals.setdefault(name, np.zeros(BUCKETS + 1))
                own = [t for t, n in zip(texts, names, strict=True) if n == name]
                counts[BUCKETS] += len(own)
                for _, buckets in hashed_ngrams(own):
                    counts[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
        for name, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict(
                {"language": [name] * len(used), "bucket": used, "n": counts[used].astype(np.int64)})

    ship_package(docs.sparkSession)
    counted = (labelled.select("text", "language").mapInArrow(count, "language string, bucket long, n long")
               .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["language"].unique())
    matrix = np.zeros((BUCKETS + 1, len(languages)))
    matrix[counted["bucket"], np.searchsorted(languages, counted["language"])] = counted["n"]
    grams, documents = matrix[:BUCKETS] + smoothing, matrix[BUCKETS]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)), np.log(documents / max(1, documents.sum())))


def predict(docs: DataFrame, model: LanguageModel, text_column: str = "text", lang_pred: str = "lang_pred",
            score: str = "score") -> DataFrame:
    """``docs`` with the most probable language and its posterior probability.

    A null text, a text without a letter and any text under an empty model get
    ``und`` with score 0. Ties go to the first language by name.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def classify(texts):
        import pandas as pd

        model = shared.value
        cleaned = [_letters(t) for t in texts]
        totals = np.tile(model.log_prior, (len(cleaned), 1))
        for owner, buckets in hashed_ngrams(cleaned):
            first = owner[0] if len(owner) else 0
            for k in range(len(model.languages)):
                sums = np.bincount(owner - first, weights=model.log_probability[buckets, k])
                totals[first:first + len(sums), k] += sums
        known = np.array([bool(LETTER.search(t)) for t in cleaned]) & bool(model.languages)
        if not model.languages:
            return pd.DataFrame({"language": ["und"] * len(cleaned), "score": 0.0})
        best = totals.argmax(axis=1)
        posterior = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        return pd.DataFrame({"language": np.where(known, np.array(model.languages, dtype=object)[best], "und"),
                             "score": np.where(known, posterior, 0.0)})

    return docs.withColumn("_found", classify(F.col(text_column))).withColumns(
        {lang_pred: F.col("_found.language"), score: F.col("_found.score")}).drop("_found")


def held_out(id_column: str = "doc_id") -> Column:
    """The quarter of the documents that the report's model doesn't learn from."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language and its probability for every document, with the held-out quarter marked."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs.where(~held_out()))
    return predict(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
