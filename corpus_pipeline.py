"""From raw documents to token ids: the stages of a training-corpus build.

Run all of them with ``run(spark, tables_dir)``, where the folder holds
``documents.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhealth.llm import exact_duplicates, language, mixing, near_duplicates, sentencepiece_codec
from feedhealth.llm.text import written
from feedhealth.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a known language; texts without letters and undecided ones go."""
    found = language.predict(docs, language.fit(docs), lang_pred="_language", score="_score")
    return found.where("_language != 'und' and _score >= 0.5").select(docs.columns)


def exact_copies_removed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text, whatever its white space."""
    return exact_duplicates.drop_exact_duplicates(docs)


def near_copies_removed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 0.8 or more."""
    return near_duplicates.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents sampled at their mixing rates, each once at most.

    All clean documents stay; junk and toxic text is thinned out where it
    exceeds its share.
    """
    labels = read_table(spark, tables_dir, "labels").select("doc_id", mixing.label_domain().alias("domain"))
    rates = mixing.mix(docs, labels, whole="clean").where("copies > 0").select(F.col("id").alias("doc_id"))
    return docs.join(rates.distinct().hint("merge"), "doc_id", "left_semi").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document, with the check that they decode to its text."""
    return sentencepiece_codec.encoded_documents(docs, sentencepiece_codec.default_model())


STAGES = [("language", known_language), ("exact duplicates", exact_copies_removed),
          ("near duplicates", near_copies_removed), ("mixing", mixed), ("encoding", encoded)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the documents of ``tables_dir``, each written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
