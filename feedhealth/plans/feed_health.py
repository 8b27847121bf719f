"""Feed health: the coverage metric view by flow and group, by enabled label, and overall."""

from __future__ import annotations

from ..operators.metrics import FEED_HEALTH, FEED_MEASURES
from ..tables import read_table


def feed_view(spark, tables_dir):
    coverage = read_table(spark, tables_dir, "coverage").select(
        "flow_id", "flow_name", "flow_enabled", "asset_group_name", "total_assets")
    return FEED_HEALTH.bind(coverage)


def feed_health_by_flow_group(spark, tables_dir):
    """Total assets and enabled share per (flow, asset group)."""
    return feed_view(spark, tables_dir).query(["flow_name", "asset_group_name"], FEED_MEASURES)


def feed_health_by_enabled(spark, tables_dir):
    """Assets, healthy, disabled and total flows and coverage per Enabled/Disabled label."""
    return feed_view(spark, tables_dir).query(["flow_enabled_label"], FEED_MEASURES)


def feed_health_total(spark, tables_dir):
    """One row of overall feed health across all covered flows."""
    return feed_view(spark, tables_dir).query([], FEED_MEASURES)


_FEED_MEASURES_SQL = """
  CAST(sum(total_assets) AS BIGINT) AS total_assets,
  count(*) FILTER (WHERE flow_enabled) AS healthy_flows,
  count(*) FILTER (WHERE NOT flow_enabled) AS disabled_flows,
  count(*) AS total_flows,
  CAST(count(*) FILTER (WHERE flow_enabled) AS DOUBLE) * 100 / nullif(count(*), 0) AS coverage_pct"""

FEED_HEALTH_BY_FLOW_GROUP_SQL = (
    f"SELECT flow_name, asset_group_name, {_FEED_MEASURES_SQL} FROM coverage "
    "GROUP BY flow_name, asset_group_name")
FEED_HEALTH_BY_ENABLED_SQL = (
    "SELECT CASE WHEN flow_enabled THEN 'Enabled' ELSE 'Disabled' END AS flow_enabled_label, "
    f"{_FEED_MEASURES_SQL} FROM coverage GROUP BY 1")
FEED_HEALTH_TOTAL_SQL = f"SELECT {_FEED_MEASURES_SQL} FROM coverage"
