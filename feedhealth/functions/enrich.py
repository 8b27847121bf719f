"""Alert text, root-cause classification, field extraction and summaries as columns.

The built-in classifier and extractor are rule-based and run as native
Spark expressions (no Python per row). A language model can be injected
instead: :class:`ModelClassifier`, :class:`ModelExtractor` and :class:`ModelText` wrap a Python
callable that takes a whole batch of texts, and run it through an
Arrow-batched pandas UDF, so calls are batched per partition.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Root-cause categories an alert is classified into.
CAUSE_LABELS = (
    "network_outage",
    "credential_rotation",
    "source_decommission",
    "pipeline_failure",
    "rate_limiting",
    "maintenance_window",
)

#: Fields extracted from an alert description for the enriched alerts table.
INSIGHT_FIELDS = ("affected_component", "recommended_action")

#: Fields extracted from a detailed alert description.
DETAIL_FIELDS = ("affected_component", "impact_duration_hours", "detection_gap", "recommended_action")


def _text(part) -> Column:
    if isinstance(part, Column):
        return part
    return F.lit(part)


def concat_text(*parts) -> Column:
    """Concatenate text parts; null when any part is null."""
    return F.concat(*[_text(p) for p in parts])


def ts_text(col: str) -> Column:
    """Timestamp as UTC text ``yyyy-MM-dd HH:mm:ss`` plus a trimmed fraction."""
    return F.col(col).cast("string")


def silence_description() -> Column:
    """'Security feed "<flow>" for asset group "<group>" went silent at <start>. ...'"""
    return concat_text('Security feed "', F.col("flow_name"), '" for asset group "',
                       F.col("asset_group_name"), '" went silent at ', ts_text("started_at"),
                       ". Alert type: ", F.col("alert_type"), ". Severity: ", F.col("severity"), ".")


def short_description() -> Column:
    """'Alert: "<flow>" for "<group>" since <start>. Type: <type>. Severity: <severity>.'"""
    return concat_text('Alert: "', F.col("flow_name"), '" for "', F.col("asset_group_name"),
                       '" since ', ts_text("started_at"), ". Type: ", F.col("alert_type"),
                       ". Severity: ", F.col("severity"), ".")


def alert_text() -> Column:
    """Text of a landed alert in the enrichment flow."""
    return concat_text('Security feed "', F.col("flow_name"), '" for asset group "',
                       F.col("asset_group_name"), '" alert since ', ts_text("started_at"),
                       ". Type: ", F.col("alert_type"), ". Severity: ", F.col("severity"), ".")


def detailed_description() -> Column:
    """Alert id, flow, group, status, start, resolution (or still unresolved), severity, type."""
    resolution = F.when(F.col("resolved_at").isNotNull(),
                        F.concat(F.lit(", resolved at "), ts_text("resolved_at"))
                        ).otherwise(F.lit(", still unresolved"))
    return concat_text("Alert ID ", F.col("id"), ': Security feed "', F.col("flow_name"),
                       '" for asset group "', F.col("asset_group_name"), '" has been in "',
                       F.col("status"), '" state since ', ts_text("started_at"), resolution,
                       ". Severity: ", F.col("severity"), ". Alert type: ", F.col("alert_type"), ".")


@dataclass(frozen=True)
class KeywordClassifier:
    """First rule whose keyword occurs in the lower-cased text wins; else ``default``.

    Null text gives a null label. The same rules compile to a Spark column
    and to a SQL ``CASE`` expression.
    """

    rules: tuple[tuple[tuple[str, ...], str], ...]
    default: str

    def __call__(self, text: Column) -> Column:
        low = F.lower(text)
        out = None
        for keywords, label in self.rules:
            cond = None
            for k in keywords:
                c = low.contains(k)
                cond = c if cond is None else (cond | c)
            out = F.when(cond, label) if out is None else out.when(cond, label)
        out = out.otherwise(self.default)
        return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(out)

    def sql(self, text: str) -> str:
        arms = []
        for keywords, label in self.rules:
            cond = " OR ".join(f"contains(lower({text}), '{k}')" for k in keywords)
            arms.append(f"WHEN {cond} THEN '{label}'")
        return (f"CASE WHEN {text} IS NULL THEN NULL " + " ".join(arms)
                + f" ELSE '{self.default}' END")


#: Built-in root-cause rules, checked in order.
DEFAULT_CLASSIFIER = KeywordClassifier(
    rules=(
        (("(legacy)", "decommission"), "source_decommission"),
        (("iam", "identity", "domain controller", "credential"), "credential_rotation"),
        (("maintenance", "backup", "lab devices", "build agents"), "maintenance_window"),
        (("proxy", "mail", "rate"), "rate_limiting"),
        (("vpn", "router", "firewall", "fw-", "dns"), "network_outage"),
    ),
    default="pipeline_failure",
)


def _first_quoted(text: Column) -> Column:
    return F.nullif(F.regexp_extract(text, r'"([^"]*)"', 1), F.lit(""))


def recommended_action(text: Column) -> Column:
    low = F.lower(text)
    return (F.when(low.contains("silence") | low.contains("went silent"),
                   F.lit("Check collector connectivity and credentials, then replay the gap"))
            .when(low.contains("degradation"),
                  F.lit("Inspect the pipeline for dropped or malformed records"))
            .otherwise(F.lit(None).cast("string")))


def _hours_between_quoted_times(text: Column) -> Column:
    start = F.regexp_extract(text, r"since (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?)", 1)
    end = F.regexp_extract(text, r"resolved at (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?)", 1)
    hours = F.timestamp_diff("HOUR", F.try_to_timestamp(F.nullif(start, F.lit(""))),
                             F.try_to_timestamp(F.nullif(end, F.lit(""))))
    return hours.cast("string")


@dataclass(frozen=True)
class RuleExtractor:
    """Extract named fields from alert text with regular expressions."""

    fields: Sequence[str] = INSIGHT_FIELDS

    def __call__(self, text: Column) -> Column:
        builders: dict[str, Callable[[Column], Column]] = {
            "affected_component": _first_quoted,
            "recommended_action": recommended_action,
            "impact_duration_hours": _hours_between_quoted_times,
            "detection_gap": lambda t: F.when(F.lower(t).contains("still unresolved"), F.lit("open"))
            .when(F.lower(t).contains("resolved at"), F.lit("closed")),
        }
        parts = [builders[f](text).cast("string").alias(f) for f in self.fields]
        return F.when(text.isNull(), F.lit(None).cast(self.schema())).otherwise(F.struct(*parts))

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f, T.StringType()) for f in self.fields])


def first_words(text: Column, max_words: int) -> Column:
    """The first ``max_words`` words of the text (whitespace separated)."""
    words = F.filter(F.split(F.trim(text), r"\s+"), lambda w: w != "")
    return F.array_join(F.slice(words, 1, max_words), " ")


def _ship() -> None:
    from pyspark.sql import SparkSession

    from ..session import ship_package
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)


@dataclass(frozen=True)
class ModelClassifier:
    """Classify with an injected model: ``predict(texts, labels) -> labels``.

    Runs as an Arrow-batched pandas UDF; each call gets a whole batch of
    texts. Answers outside ``labels`` become null.
    """

    predict: Callable[[list, Sequence[str]], list]
    labels: Sequence[str] = CAUSE_LABELS

    def __call__(self, text: Column) -> Column:
        _ship()
        predict, labels = self.predict, tuple(self.labels)

        @F.pandas_udf(T.StringType())
        def classify(texts: pd.Series) -> pd.Series:
            mask = texts.notna()
            out = pd.Series([None] * len(texts), index=texts.index, dtype=object)
            if mask.any():
                answers = list(predict(texts[mask].tolist(), labels))
                out[mask] = [a if a in labels else None for a in answers]
            return out

        return classify(text)


@dataclass(frozen=True)
class ModelText:
    """Generate text with an injected model: ``complete(prompts) -> texts`` per batch."""

    complete: Callable[[list], list]

    def __call__(self, prompt: Column) -> Column:
        _ship()
        complete = self.complete

        @F.pandas_udf(T.StringType())
        def generate(prompts: pd.Series) -> pd.Series:
            mask = prompts.notna()
            out = pd.Series([None] * len(prompts), index=prompts.index, dtype=object)
            if mask.any():
                out[mask] = list(complete(prompts[mask].tolist()))
            return out

        return generate(prompt)


@dataclass(frozen=True)
class ModelExtractor:
    """Extract several fields with an injected model: ``extract(texts, fields) -> dicts``.

    Runs as an Arrow-batched pandas UDF. A field that an answer lacks, or gives as
    anything but text, becomes null and adds to ``faulty_fields`` of that text.
    """

    extract: Callable[[list, Sequence[str]], list]
    fields: Sequence[str] = INSIGHT_FIELDS

    def schema(self) -> T.StructType:
        return T.StructType([*[T.StructField(f, T.StringType()) for f in self.fields],
                             T.StructField("faulty_fields", T.IntegerType())])

    def __call__(self, text: Column) -> Column:
        _ship()
        extract, fields = self.extract, tuple(self.fields)

        @F.pandas_udf(self.schema())
        def fill(texts: pd.Series) -> pd.DataFrame:
            known = texts.notna()
            answers = iter(extract(texts[known].tolist(), fields) if known.any() else [])
            rows = []
            for has_text in known:
                answer = next(answers) if has_text else {}
                answer = answer if isinstance(answer, dict) else {}
                values = [answer.get(f) if isinstance(answer.get(f), str) else None for f in fields]
                rows.append([*values, sum(v is None and (f not in answer or answer[f] is not None)
                                          for f, v in zip(fields, values)) if has_text else 0])
            return pd.DataFrame(rows, columns=[*fields, "faulty_fields"])

        return fill(text)
