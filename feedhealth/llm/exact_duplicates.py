"""Exact deduplication: equal texts by content hash, confirmed byte by byte.

Texts are compared after each run of white space has become one space.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .text import WHITE_SPACE, written


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def duplicate_members(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Every document that shares its text with another: ``id``, ``keep_id``, ``group_size``.

    Documents are grouped by a 128-bit hash; the smallest id stays. Each
    member's text is then compared with the text that stays, and groups that
    hold different texts under one hash are formed anew by whole text. Only
    ids and hashes of all documents are shuffled for the grouping, and no task
    holds a group: a group's rows are joined with its one kept row.

    Null texts count as empty; rows without an id are never duplicates; rows
    that repeat an id with the same text stay or go together.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), normalised(F.col(text_column)).alias("content"))
    hashes = texts.select("id", digest(F.col("content")).alias("hash"))
    # Written apart, so that the join below reads a hot group's rows in several tasks.
    groups = written(hashes.groupBy("hash").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
                     .where("group_size > 1"), "duplicate_groups")
    members = written(hashes.join(groups.hint("merge"), "hash"), "duplicate_members")
    # The list of members grows with the corpus, so it is never broadcast.
    member_texts = written(texts.join(members.hint("merge"), "id"), "duplicate_texts")

    kept = written(member_texts.where("id = keep_id").select("keep_id", "hash", F.col("content").alias("kept_content"))
                   .dropDuplicates(["keep_id", "hash"]), "kept_texts")
    mixed = written(member_texts.join(kept, ["keep_id", "hash"])
                    .where("content != kept_content").select("hash").distinct(), "mixed_hashes")
    result = members.select("id", "keep_id", "group_size")
    if mixed.count() == 0:
        return result
    apart = member_texts.join(mixed, "hash").select("id", "content")
    regrouped = apart.groupBy("content").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    return (members.join(mixed, "hash", "left_anti").select("id", "keep_id", "group_size")
            .unionByName(apart.join(regrouped, "content").select("id", "keep_id", "group_size")))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the smallest id of each text only; columns unchanged."""
    dropped = duplicate_members(docs, id_column, text_column).where("id != keep_id").select(F.col("id").alias(id_column))
    return docs.join(dropped.hint("merge"), id_column, "left_anti").select(docs.columns)


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: which document stays in its place, and how many share its text."""
    docs = read_table(spark, tables_dir, "documents")
    members = duplicate_members(docs).withColumnRenamed("id", "doc_id")
    digests = docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    return digests.join(members.dropDuplicates(["doc_id", "keep_id"]).hint("merge"), "doc_id", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"), "text_sha256")
