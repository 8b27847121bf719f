"""Alert enrichment flow and the dashboards and gold tables built on it.

Bronze alerts are enriched with a probable root cause and extracted
insights (silver); dashboards and gold tables aggregate the active ones.
Classifier, extractor, summariser and assessor are injectable; the defaults
are rule-based Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import enrich as E
from ..functions.time import as_of_column, whole_units
from ..operators import enrichment as en
from ..operators import observe
from ..schemas import ALERT_COLUMNS
from ..session import work_path
from ..tables import read_table


def _alerts(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "alerts").select(*ALERT_COLUMNS)


def enriched_active_alerts(spark, tables_dir, classifier=None, extractor=None) -> DataFrame:
    """Active alerts with probable cause and insights, not yet written."""
    return en.enrich_active_alerts(_alerts(spark, tables_dir), classifier, extractor)


def alerts_enriched_table(spark, tables_dir, output_path: str | None = None,
                          classifier=None, extractor=None) -> DataFrame:
    """Enrich every active alert and replace the enriched alerts table; returns the table."""
    path = output_path or work_path(spark, "alerts_enriched")
    enriched_active_alerts(spark, tables_dir, classifier, extractor).write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


def enrich_alerts_silver(spark, tables_dir, output_path: str | None = None, classifier=None,
                         extractor=None, emitter=None, bronze: DataFrame | None = None) -> DataFrame:
    """Silver step: every landed alert with alert_text, probable cause and insights.

    The silver table is written (replaced) and observed for freshness under
    integration point ``alerts-enriched`` (limit 3600 s).
    """
    path = output_path or work_path(spark, "silver_alerts_enriched")
    emitter = emitter or observe.TableEmitter(f"{path}_telemetry")

    @observe.freshness(integration_point="alerts-enriched", max_delay_seconds=3600,
                       event_time_column="started_at", emitter=emitter)
    def silver_alerts_enriched():
        alerts = bronze.select(*ALERT_COLUMNS) if bronze is not None else _alerts(spark, tables_dir)
        out = en.enrich_all_alerts(alerts, classifier, extractor)
        out.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    return silver_alerts_enriched()


def active_alerts_classified(spark, tables_dir, classifier=None) -> DataFrame:
    """Active alerts newest first with a probable root cause."""
    classify = classifier or E.DEFAULT_CLASSIFIER
    act = en.active(_alerts(spark, tables_dir))
    return (act.select("id", "flow_name", "asset_group_name", "severity", "started_at",
                       classify(E.silence_description()).alias("probable_cause"))
            .orderBy(F.col("started_at").desc()))


def alerts_extracted(spark, tables_dir, extractor=None) -> DataFrame:
    """Active alerts with component, impact, detection gap and action extracted from their text."""
    extract = extractor or E.RuleExtractor(E.DETAIL_FIELDS)
    act = en.active(_alerts(spark, tables_dir))
    text = E.detailed_description()
    return (act.select("id", "flow_name", text.alias("alert_text"), "severity", "started_at")
            .select("id", "flow_name", "alert_text", extract(F.col("alert_text")).alias("extracted"),
                    "severity", "started_at")
            .orderBy(F.col("severity").desc(), F.col("started_at").asc())
            .drop("severity", "started_at"))


def remediation_worklist(spark, tables_dir, as_of=None, extractor=None, faults=None) -> DataFrame:
    """All open alerts as tasks: one per affected component and recommended action."""
    return en.remediation_worklist(_alerts(spark, tables_dir), as_of, extractor, faults)


def alert_context_summary(spark, tables_dir, summarizer=None) -> DataFrame:
    """Eight-line context over active alerts and an executive summary of at most 50 words."""
    ctx = en.alert_context(_alerts(spark, tables_dir))
    summary = summarizer(F.col("context")) if summarizer else E.first_words(F.col("context"), 50)
    return ctx.select("context", summary.alias("executive_summary"))


def risk_assessment_prompt(spark, tables_dir, as_of=None, model=None) -> DataFrame:
    """Risk prompt from alert statistics and the assessment returned for it."""
    ctx = en.risk_context(_alerts(spark, tables_dir), as_of)
    prompt = F.concat(F.lit(en.RISK_INSTRUCTION), F.col("context"))
    assessment = model(prompt) if model else en.baseline_risk_assessment()
    return ctx.select("context", prompt.alias("prompt"), assessment.alias("risk_assessment"))


# -- dashboards over the enriched table ---------------------------------------------

def dash_active_kpis(spark, tables_dir, as_of=None, enriched: DataFrame | None = None) -> DataFrame:
    """KPI cards: active alerts, high and medium, affected groups and flows, blind-spot hours."""
    now = as_of_column(as_of)
    df = en.active(enriched if enriched is not None else enriched_active_alerts(spark, tables_dir))
    hours = whole_units("HOUR", F.col("started_at"), now)
    return df.agg(F.count(F.lit(1)).alias("active_alerts"),
                  F.count_if(F.col("severity") == "high").alias("high_severity"),
                  F.count_if(F.col("severity") == "medium").alias("medium_severity"),
                  F.count_distinct("asset_group_name").alias("affected_groups"),
                  F.count_distinct("flow_name").alias("affected_flows"),
                  F.sum(hours).alias("total_blind_spot_hours"),
                  F.max(hours).alias("max_gap_hours"))


def dash_root_cause_share(spark, tables_dir, enriched: DataFrame | None = None) -> DataFrame:
    """Active alerts per probable cause with its share in percent (one decimal, half up)."""
    df = en.active(enriched if enriched is not None else enriched_active_alerts(spark, tables_dir))
    per_cause = df.groupBy("probable_cause").agg(F.count(F.lit(1)).alias("alert_count"))
    # The grouped result has one row per cause (a handful), so the total over
    # all of it is cheap even in a single partition.
    total = F.sum("alert_count").over(Window.partitionBy())
    tenths = F.expr("(alert_count * 2000 + total) div (2 * total)")
    return (per_cause.withColumn("total", total)
            .select("probable_cause", "alert_count", (tenths / F.lit(10.0)).alias("pct"))
            .orderBy(F.col("alert_count").desc()))


def dash_cause_by_severity(spark, tables_dir, enriched: DataFrame | None = None) -> DataFrame:
    """Active alerts per probable cause and severity."""
    df = en.active(enriched if enriched is not None else enriched_active_alerts(spark, tables_dir))
    return (df.groupBy("probable_cause", "severity").agg(F.count(F.lit(1)).alias("alert_count"))
            .orderBy("probable_cause", "severity"))


def dash_cause_timeline(spark, tables_dir, enriched: DataFrame | None = None) -> DataFrame:
    """Enriched alerts per UTC day started and probable cause."""
    df = enriched if enriched is not None else enriched_active_alerts(spark, tables_dir)
    return (df.groupBy(F.date_trunc("DAY", "started_at").alias("alert_day"), "probable_cause")
            .agg(F.count(F.lit(1)).alias("alert_count")).orderBy("alert_day"))


def dash_top_groups(spark, tables_dir, as_of=None, enriched: DataFrame | None = None) -> DataFrame:
    """Affected asset groups: active and high alerts, blind-spot hours and root causes."""
    now = as_of_column(as_of)
    df = en.active(enriched if enriched is not None else enriched_active_alerts(spark, tables_dir))
    return (df.groupBy("asset_group_name").agg(
        F.count(F.lit(1)).alias("active_alerts"),
        F.count_if(F.col("severity") == "high").alias("high_severity"),
        F.sum(whole_units("HOUR", F.col("started_at"), now)).alias("blind_spot_hours"),
        F.array_join(F.array_sort(F.collect_set("probable_cause")), ", ").alias("root_causes"))
        .orderBy(F.col("active_alerts").desc()))


def dash_insight_detail(spark, tables_dir, as_of=None, enriched: DataFrame | None = None) -> DataFrame:
    """Active enriched alerts with insights and gap hours, high first, then medium, then the rest."""
    now = as_of_column(as_of)
    df = en.active(enriched if enriched is not None else enriched_active_alerts(spark, tables_dir))
    rank = F.when(F.col("severity") == "high", 1).when(F.col("severity") == "medium", 2).otherwise(3)
    return (df.select("id", "flow_name", "asset_group_name", "severity", "alert_type", "started_at",
                      "probable_cause",
                      F.col("ai_insights.affected_component").alias("affected_component"),
                      F.col("ai_insights.recommended_action").alias("recommended_action"),
                      whole_units("HOUR", F.col("started_at"), now).alias("gap_hours"),
                      rank.alias("_rank"))
            .orderBy("_rank", "started_at").drop("_rank"))


def _write_gold(spark, df: DataFrame, path: str | None, name: str) -> DataFrame:
    target = path or work_path(spark, name)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def gold_root_cause_summary(spark, tables_dir, silver: DataFrame | None = None,
                            output_path: str | None = None) -> DataFrame:
    """Gold table: active silver alerts per cause, severity and group with count, first and last start."""
    df = silver if silver is not None else en.enrich_all_alerts(_alerts(spark, tables_dir))
    out = (en.active(df).groupBy("probable_cause", "severity", "asset_group_name")
           .agg(F.count(F.lit(1)).alias("alert_count"),
                F.min("started_at").alias("earliest_alert"),
                F.max("started_at").alias("latest_alert")))
    return _write_gold(spark, out, output_path, "gold_root_cause_summary")


def gold_executive_summary(spark, tables_dir, silver: DataFrame | None = None,
                           summarizer=None, output_path: str | None = None) -> DataFrame:
    """Gold table, refreshed per run: a context text over active silver alerts and its summary."""
    df = silver if silver is not None else en.enrich_all_alerts(_alerts(spark, tables_dir))
    ctx = en.executive_context(df)
    summary = summarizer(F.col("context")) if summarizer else E.first_words(F.col("context"), 50)
    return _write_gold(spark, ctx.select("context", summary.alias("executive_summary")),
                       output_path, "gold_executive_summary")


def _cause_sql(text: str) -> str:
    return E.DEFAULT_CLASSIFIER.sql(text)


_SILENCE_TEXT_SQL = (
    "('Security feed \"' || flow_name || '\" for asset group \"' || asset_group_name || "
    "'\" went silent at ' || CAST(started_at AT TIME ZONE 'UTC' AS VARCHAR) || '. Alert type: ' || "
    "alert_type || '. Severity: ' || severity || '.')")
_SHORT_TEXT_SQL = (
    "('Alert: \"' || flow_name || '\" for \"' || asset_group_name || '\" since ' || "
    "CAST(started_at AT TIME ZONE 'UTC' AS VARCHAR) || '. Type: ' || alert_type || "
    "'. Severity: ' || severity || '.')")
_ALERT_TEXT_SQL = (
    "('Security feed \"' || flow_name || '\" for asset group \"' || asset_group_name || "
    "'\" alert since ' || CAST(started_at AT TIME ZONE 'UTC' AS VARCHAR) || '. Type: ' || "
    "alert_type || '. Severity: ' || severity || '.')")
_AS_OF = "TIMESTAMPTZ '2026-03-30 00:00:00+00'"
_ENRICHED = f"""
WITH e AS (
  SELECT *, {_cause_sql(_SILENCE_TEXT_SQL)} AS probable_cause,
    CASE WHEN {_SHORT_TEXT_SQL} IS NULL THEN NULL
         ELSE nullif(regexp_extract({_SHORT_TEXT_SQL}, '"([^"]*)"', 1), '') END AS affected_component,
    CASE WHEN {_SHORT_TEXT_SQL} IS NULL THEN NULL
         WHEN contains(lower({_SHORT_TEXT_SQL}), 'silence')
           OR contains(lower({_SHORT_TEXT_SQL}), 'went silent')
         THEN 'Check collector connectivity and credentials, then replay the gap'
         WHEN contains(lower({_SHORT_TEXT_SQL}), 'degradation')
         THEN 'Inspect the pipeline for dropped or malformed records' END AS recommended_action
  FROM alerts WHERE status = 'active')"""

DASH_ACTIVE_KPIS_SQL = _ENRICHED + f"""
SELECT count(*) AS active_alerts, count(*) FILTER (WHERE severity = 'high') AS high_severity,
  count(*) FILTER (WHERE severity = 'medium') AS medium_severity,
  count(DISTINCT asset_group_name) AS affected_groups, count(DISTINCT flow_name) AS affected_flows,
  CAST(sum(date_sub('hour', started_at, {_AS_OF})) AS BIGINT) AS total_blind_spot_hours,
  max(date_sub('hour', started_at, {_AS_OF})) AS max_gap_hours
FROM e"""
DASH_ROOT_CAUSE_SHARE_SQL = _ENRICHED + """,
c AS (SELECT probable_cause, count(*) AS alert_count FROM e GROUP BY probable_cause)
SELECT probable_cause, alert_count,
  ((alert_count * 2000 + sum(alert_count) OVER ()) // (2 * sum(alert_count) OVER ())) / 10.0 AS pct
FROM c ORDER BY alert_count DESC"""
DASH_CAUSE_BY_SEVERITY_SQL = _ENRICHED + """
SELECT probable_cause, severity, count(*) AS alert_count FROM e
GROUP BY probable_cause, severity ORDER BY probable_cause, severity"""
DASH_CAUSE_TIMELINE_SQL = _ENRICHED + """
SELECT date_trunc('day', started_at AT TIME ZONE 'UTC') AS alert_day, probable_cause,
  count(*) AS alert_count FROM e GROUP BY 1, 2 ORDER BY 1"""
DASH_TOP_GROUPS_SQL = _ENRICHED + f"""
SELECT asset_group_name, count(*) AS active_alerts,
  count(*) FILTER (WHERE severity = 'high') AS high_severity,
  CAST(sum(date_sub('hour', started_at, {_AS_OF})) AS BIGINT) AS blind_spot_hours,
  coalesce(string_agg(DISTINCT probable_cause, ', ' ORDER BY probable_cause), '') AS root_causes
FROM e GROUP BY asset_group_name ORDER BY active_alerts DESC"""
DASH_INSIGHT_DETAIL_SQL = _ENRICHED + f"""
SELECT id, flow_name, asset_group_name, severity, alert_type,
  started_at AT TIME ZONE 'UTC' AS started_at, probable_cause, affected_component,
  recommended_action, date_sub('hour', started_at, {_AS_OF}) AS gap_hours
FROM e"""
GOLD_ROOT_CAUSE_SUMMARY_SQL = f"""
SELECT {_cause_sql(_ALERT_TEXT_SQL)} AS probable_cause, severity, asset_group_name,
  count(*) AS alert_count, min(started_at) AT TIME ZONE 'UTC' AS earliest_alert,
  max(started_at) AT TIME ZONE 'UTC' AS latest_alert
FROM alerts WHERE status = 'active' GROUP BY 1, 2, 3"""
ACTIVE_ALERTS_CLASSIFIED_SQL = f"""
SELECT id, flow_name, asset_group_name, severity, started_at AT TIME ZONE 'UTC' AS started_at,
  {_cause_sql(_SILENCE_TEXT_SQL)} AS probable_cause
FROM alerts WHERE status = 'active' ORDER BY started_at DESC"""
