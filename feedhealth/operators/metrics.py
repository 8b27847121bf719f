"""Metric views: named dimensions and measures over one source table.

A metric view is a spec of SQL expressions, the way a semantic layer would
declare it: dimensions are grouping expressions, measures are aggregate
expressions. A query picks dimensions and measures and the view compiles it
to one ``groupBy(...).agg(...)`` (or ``cube``/``rollup``), so Spark runs a
partial aggregation on every partition before the shuffle and a skewed key
costs no more than a few pre-aggregated rows.

``as_of`` is added to the source as a literal column, so measures can refer
to the reporting instant by name (``coalesce(resolved_at, as_of)``).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import as_of_column


@dataclass(frozen=True)
class MetricViewSpec:
    """Declarative metric view: dimensions and measures as SQL expressions."""

    name: str
    dimensions: dict[str, str]
    measures: dict[str, str]
    comments: dict[str, str] = field(default_factory=dict)

    version: str = "0.1"

    @classmethod
    def from_dict(cls, spec: dict) -> "MetricViewSpec":
        """Build a spec from a mapping shaped like a metric-view YAML document:
        ``{version, source, dimensions: [{name, expr, comment}], measures: [...]}``."""
        def named(items):
            return {item["name"]: item["expr"] for item in items or ()}
        comments = {item["name"]: item["comment"] for key in ("dimensions", "measures")
                    for item in spec.get(key) or () if item.get("comment")}
        return cls(name=str(spec.get("name") or spec.get("source") or "metric_view"),
                   dimensions=named(spec.get("dimensions")), measures=named(spec.get("measures")),
                   comments=comments, version=str(spec.get("version", "0.1")))

    @classmethod
    def from_yaml(cls, text: str) -> "MetricViewSpec":
        """Parse a metric-view YAML document (needs PyYAML)."""
        import yaml
        return cls.from_dict(yaml.safe_load(text))

    def bind(self, source: DataFrame, as_of=None) -> "MetricView":
        return MetricView(self, source.withColumn("as_of", as_of_column(as_of)))


@dataclass(frozen=True)
class MetricView:
    spec: MetricViewSpec
    source: DataFrame

    def _dimension(self, name: str) -> Column:
        try:
            return F.expr(self.spec.dimensions[name]).alias(name)
        except KeyError:
            raise ValueError(f"{self.spec.name} has no dimension '{name}'") from None

    def _measure(self, name: str) -> Column:
        try:
            return F.expr(self.spec.measures[name]).alias(name)
        except KeyError:
            raise ValueError(f"{self.spec.name} has no measure '{name}'") from None

    def query(self, dimensions: Sequence[str] = (), measures: Iterable[str] | None = None,
              where: str | Column | None = None,
              order_by: Sequence[tuple[str, bool]] = (),
              grouping: str = "group", level_name: str | None = None) -> DataFrame:
        """Aggregate the chosen measures by the chosen dimensions.

        ``grouping`` is ``group`` (plain GROUP BY), ``cube`` or ``rollup``.
        For cube and rollup, ``level_name`` adds a column whose bit ``i`` is
        set when dimension ``i`` is rolled up (so the grand total has all bits).
        ``order_by`` holds ``(column, descending)`` pairs.
        """
        src = self.source
        if where is not None:
            src = src.filter(where)
        measure_names = list(self.spec.measures) if measures is None else list(measures)
        dims = [self._dimension(d) for d in dimensions]
        aggs = [self._measure(m) for m in measure_names]
        if grouping == "group":
            out = src.groupBy(*dims).agg(*aggs)
        else:
            names = list(dimensions)
            projected = src.select(*dims, *[F.col(c) for c in src.columns if c not in names])
            grouped = projected.cube(*names) if grouping == "cube" else projected.rollup(*names)
            extra = []
            if level_name:
                level = F.lit(0)
                for i, d in enumerate(names):
                    level = level + F.grouping(d) * F.lit(1 << i)
                extra.append(level.cast("int").alias(level_name))
            out = grouped.agg(*aggs, *extra)
            out = out.select(*names, *([level_name] if level_name else []), *measure_names)
        if order_by:
            out = out.orderBy(*[F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_first()
                                for c, desc in order_by])
        return out


#: Alert visibility: alerts by severity, type, group, flow, day and week.
ALERT_VISIBILITY = MetricViewSpec(
    name="alert_visibility",
    dimensions={
        "severity": "severity",
        "alert_type": "alert_type",
        "asset_group_name": "asset_group_name",
        "flow_name": "flow_name",
        "alert_day": "date_trunc('DAY', started_at)",
        "alert_week": "date_trunc('WEEK', started_at)",
    },
    measures={
        "active_alerts": "count_if(status = 'active')",
        "silent_feeds": "count_if(status = 'active' AND alert_type = 'silence')",
        "degraded_feeds": "count_if(status = 'active' AND alert_type = 'degradation')",
        "total_alerts": "count(1)",
        "resolved_alerts": "count_if(status = 'resolved')",
        "mttd_minutes": "avg(timestampdiff(MINUTE, started_at, resolved_at))",
        "blind_spot_hours": "sum(timestampdiff(HOUR, started_at, coalesce(resolved_at, as_of)))",
        "max_gap_hours": "max(timestampdiff(HOUR, started_at, coalesce(resolved_at, as_of)))",
    },
    comments={
        "mttd_minutes": "Mean time to detect: start to resolution, open alerts excluded.",
        "blind_spot_hours": "Hours without visibility, open alerts counted up to as_of.",
        "max_gap_hours": "Longest single gap in hours.",
    },
)

#: Feed health over the coverage table.
FEED_HEALTH = MetricViewSpec(
    name="feed_health",
    dimensions={
        "flow_name": "flow_name",
        "asset_group_name": "asset_group_name",
        "flow_enabled_label": "CASE WHEN flow_enabled THEN 'Enabled' ELSE 'Disabled' END",
    },
    measures={
        "total_assets": "sum(total_assets)",
        "healthy_flows": "count_if(flow_enabled)",
        "disabled_flows": "count_if(NOT flow_enabled)",
        "total_flows": "count(1)",
        "coverage_pct": "CAST(count_if(flow_enabled) AS DOUBLE) * 100 / nullif(count(1), 0)",
    },
    comments={
        "flow_enabled_label": "Unknown (null) enablement is shown as Disabled but counted in neither.",
    },
)

ALERT_MEASURES = list(ALERT_VISIBILITY.measures)
FEED_MEASURES = list(FEED_HEALTH.measures)
