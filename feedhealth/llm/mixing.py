"""Mixing documents to target weights by domain, with soft membership.

A multinomial naive Bayes classifier, fitted to a table of labels, predicts the
probability of every domain for every document. Nonnegative rates are then
found by projected gradient descent such that the expected tokens of each
domain meet their target: the least squares of the domains' misses, each
relative to the domain's size. A document's rate is how often it should occur.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..tables import read_table
from .text import batch_words, slices, written

logger = logging.getLogger("feedhealth.llm")
BUCKETS = 1 << 16
#: Wanted shares of the mixed tokens.
WEIGHTS = {"clean": 0.97, "junk": 0.02, "toxic": 0.01}


def label_domain() -> Column:
    """The domain of a row of quality and toxicity labels; null where a label is missing."""
    return F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk").when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), "clean")


def _features(word: str) -> tuple[str, str]:
    """A word's letters, and the marks around them with a note of capitals."""
    letters = re.sub(r"[\W_]+", "", word)
    marks = re.sub(r"\w+", "w", word)
    return letters.lower(), ("W" if len(letters) > 2 and letters.isupper() else "") + marks


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all word features of a batch, and the text of each; two for each word."""
    words, owner = batch_words(texts)
    coded = words.dictionary_encode()
    pairs = np.array([_features(w) for w in coded.dictionary.to_pylist()], dtype=object).reshape(-1, 2)
    hashed = np.column_stack([pd.util.hash_array(pairs[:, k], hash_key=f"feature{k:09d}", categorize=False) for k in (0, 1)])
    buckets = (hashed % np.uint64(BUCKETS)).astype(np.int64)[coded.indices.to_numpy()]
    return buckets.reshape(-1), np.repeat(owner, 2)


def fit_domains(docs: DataFrame, labels: DataFrame, domains: Sequence[str], id_column: str = "doc_id", text_column: str = "text",
                most_documents: int = 10_000) -> np.ndarray:
    """Log-weights of the ``domains`` by bucket, with their log-priors in the last row.

    ``labels`` has the id and ``domain``; other domains are not learnt. ``most_documents`` bounds the labelled
    sample in expectation; beyond it, documents are taken by a hash of their id.
    """
    labels = labels.where(F.col("domain").isin(*domains) & F.col(id_column).isNotNull()).select(id_column, "domain")
    share = min(1.0, most_documents / max(1, labels.count()))
    sample = labels.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((BUCKETS + 1, len(domains)))
        for batch in slices(batches):
            domain = np.array([domains.index(d) for d in batch.column(1).to_pylist()], np.int64)
            buckets, owner = hashed_features(batch.column(0))
            np.add.at(totals, (buckets, domain[owner]), 1)
            totals[BUCKETS] += np.bincount(domain, minlength=len(domains))
        rows, columns = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(columns), pa.array(totals[rows, columns])],
                                         names=["bucket", "domain", "n"])

    found = (docs.select(id_column, text_column).join(F.broadcast(sample), id_column).select(text_column, "domain")
             .mapInArrow(count, "bucket long, domain long, n double").groupBy("bucket", "domain").agg(F.sum("n").alias("n"))
             .toPandas())
    counts = np.zeros((BUCKETS + 1, len(domains)))
    counts[found["bucket"], found["domain"]] = found["n"]
    words, documents = counts[:BUCKETS] + 0.05, counts[BUCKETS] + 1
    return np.vstack([np.log(words / words.sum(axis=0)), np.log(documents / documents.sum())])


def memberships(docs: DataFrame, model: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_tokens`` (words) and ``posterior`` (by domain) of every document.

    Texts without a word have no tokens and the prior probabilities.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches):
            rows = len(batch)
            buckets, owner = hashed_features(batch.column(1))
            logs = np.column_stack([np.bincount(owner, model[buckets, k], minlength=rows) for k in range(model.shape[1])]) + model[-1]
            chance = np.exp(logs - logs.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.bincount(owner, minlength=rows) // 2),
                pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * model.shape[1]), pa.array(chance.reshape(-1)))],
                names=["id", "n_tokens", "posterior"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(predict, f"id {kind}, n_tokens long, posterior array<double>")


def _rates(posterior: np.ndarray, steps: np.ndarray, whole: int | None = None) -> np.ndarray:
    """Rates after the given gradient steps: each moves a rate by the steps of its domains, then to its least value.

    That is one for documents whose likeliest domain is number ``whole``, and zero for all others.
    """
    rates = np.ones(len(posterior))
    least = np.zeros(len(posterior)) if whole is None else (posterior.argmax(axis=1) == whole).astype(float)
    for step in steps:
        rates = np.maximum(least, rates - posterior @ step)
    return rates


def fit_rates(members: DataFrame, weights: Mapping[str, float], whole: str | None = None, tolerance: float = 0.002,
              most_steps: int = 60) -> np.ndarray:
    """Gradient steps (steps x domains) that lead from equal rates to the target weights.

    The target total is the most that the scarcest wanted domain can supply
    without repeating documents. With ``whole``, that domain alone sets the
    total and keeps all its documents; the weights of the others are upper
    limits, so a domain below its limit stays as it is. A pass sums the expected
    tokens by domain on Spark; a document's rate follows from its posterior and
    the steps so far, so only a few numbers are exchanged. The step size of one
    suits any data, because posteriors add up to one.
    """
    spark = members.sparkSession
    domains = list(weights)
    kept = None if whole is None else domains.index(whole)
    wanted = np.array([weights[d] for d in domains], float)

    def expected(steps: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(domains))
            for batch in batches:
                posterior = batch.column(1).flatten().to_numpy().reshape(-1, len(domains))
                total += (batch.column(0).to_numpy() * _rates(posterior, steps, kept)) @ posterior
            yield pa.RecordBatch.from_arrays([pa.array(range(len(domains))), pa.array(total)], names=["domain", "n"])

        found = members.select("n_tokens", "posterior").mapInArrow(add, "domain long, n double").groupBy("domain").agg(
            F.sum("n")).collect()
        return np.array([n for _, n in sorted(map(tuple, found))] or [0.0] * len(domains))

    ship_package(spark)
    steps = np.zeros((0, len(domains)))
    held = expected(steps)
    size = np.maximum(held, 1e-6 * max(1.0, held.sum()))
    if whole is None:
        supply = [h / w for h, w in zip(held, wanted / wanted.sum(), strict=True) if w > 0 and h > 0]
        target = min(supply, default=0.0) * wanted / wanted.sum()
    else:
        target = np.minimum(held, held[kept] * wanted / weights[whole])
    now = held
    for _ in range(most_steps):
        if np.abs(now - target).max() <= tolerance * max(1.0, target.sum()):
            break
        steps = np.vstack([steps, (now - target) / size])
        before, now = now, expected(steps)
        if whole is not None and np.abs(now - before).max() <= 0.01 * tolerance * target.sum():
            break  # what is left over the limits belongs to documents that stay
    else:
        missed = np.abs(now - target) / max(1.0, target.sum())
        logger.warning("after %d passes, shares of the mix still miss their targets by: %s", most_steps,
                       ", ".join(f"{d} {m:.2%}" for d, m in zip(domains, missed, strict=True)))
    return steps


def with_rates(members: DataFrame, steps: np.ndarray, whole: int | None = None) -> DataFrame:
    """``members`` with ``rate`` and ``copies``, a whole number whose expectation is the rate."""
    @F.pandas_udf("double")
    def rate(posterior: pd.Series) -> pd.Series:
        return pd.Series(_rates(np.array(posterior.tolist(), float).reshape(-1, steps.shape[1]), steps, whole))

    luck = F.pmod(F.xxhash64("id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return members.withColumn("rate", rate("posterior")).withColumn("copies", F.floor(F.col("rate") + luck).cast("int"))


def mix(docs: DataFrame, labels: DataFrame, weights: Mapping[str, float] = WEIGHTS, whole: str | None = None,
        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_tokens``, ``posterior``, ``rate`` and ``copies`` of every document under the target weights.

    ``posterior`` has the domains of ``weights`` in their order, then the others of ``labels`` by name. These
    get no tokens. Domains are taken to be few.

    The scarcest domain's supply sets the total; a wanted domain without any
    tokens is left out. With ``whole``, no document of that domain is rated
    below one, and the other weights are upper limits. Null texts have no tokens. Rows that repeat an id are
    rated alike.
    """
    ship_package(docs.sparkSession)
    others = {r.domain for r in labels.where("domain is not null").select("domain").distinct().collect()} - set(weights)
    weights = {**weights, **dict.fromkeys(sorted(others), 0.0)}
    domains = list(weights)
    model = fit_domains(docs, labels, domains, id_column, text_column)
    members = written(memberships(docs, model, id_column, text_column), "memberships")
    return with_rates(members, fit_rates(members, weights, whole), None if whole is None else domains.index(whole))


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain probabilities, rate and copies of every document, for weights that favour clean text."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", label_domain().alias("domain"))
    mixed = mix(read_table(spark, tables_dir, "documents"), labels)
    return mixed.select(F.col("id").alias("doc_id"), "n_tokens",
                        *[F.get("posterior", F.lit(k)).alias(f"p_{d}") for k, d in enumerate(WEIGHTS)], "rate", "copies")
