"""One clean row per security event, however often and in whatever order it was delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLEAN_COLUMNS = ["timestamp", "host", "source_ip", "dest_ip", "event_type", "severity", "feed"]

#: A decimal number from 0 to 255 without leading zeros.
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_GROUPS = r"[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})*"


def clean_text(name: str) -> Column:
    """Lower-cased text without surrounding spaces; null when nothing is left."""
    return F.nullif(F.lower(F.trim(F.col(name))), F.lit(""))


def clean_address(name: str) -> Column:
    """An IPv4 or IPv6 address without surrounding spaces; null for anything else."""
    text = F.trim(F.col(name))
    # An IPv4 address may stand for the last two of the eight groups.
    six = F.regexp_replace(text, rf":{_IPV4}\z", ":0:0")
    groups = F.size(F.regexp_extract_all(six, F.lit(r"[0-9A-Fa-f]+"), F.lit(0)))
    whole = six.rlike(rf"^{_GROUPS}\z") & (groups == 8)
    shortened = six.rlike(rf"^(?:{_GROUPS})?::(?:{_GROUPS})?\z") & (groups <= 7)
    return F.when(text.rlike(rf"^{_IPV4}\z") | whole | shortened, text)


def cleaned(events: DataFrame) -> DataFrame:
    """Every delivery with its cleaned values, counted as one."""
    return events.select(
        "event_id", "timestamp", clean_text("host").alias("host"), clean_address("source_ip").alias("source_ip"),
        clean_address("dest_ip").alias("dest_ip"), clean_text("event_type").alias("event_type"),
        clean_text("severity").alias("severity"), "feed", F.col("ingested_at").alias("first_ingested_at"),
        F.lit(1).cast("bigint").alias("deliveries"))


def merge_deliveries(rows: DataFrame) -> DataFrame:
    """One row per event id: the values that arrived first, and all deliveries added up.

    Of values that arrived at the same moment, each column keeps the smallest.
    Merging merged rows again gives the same result, in any order and grouping.
    """
    moments = rows.groupBy("event_id", "first_ingested_at").agg(
        *[F.min(c).alias(c) for c in CLEAN_COLUMNS], F.sum("deliveries").alias("deliveries"))
    first = moments.groupBy("event_id").agg(
        F.min_by(F.struct(*CLEAN_COLUMNS, "first_ingested_at"), "first_ingested_at").alias("_first"),
        F.sum("deliveries").alias("deliveries"))
    return first.select("event_id", "_first.*", "deliveries")
