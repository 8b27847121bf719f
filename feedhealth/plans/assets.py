"""Jobs over the asset registry: merged duplicates, and events with the asset valid at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import assets
from ..schemas import ENTITY_COLUMNS
from ..session import work_path
from ..sources.pages import resource_rows
from ..tables import read_table, stored


def events_with_asset_as_of(spark, tables_dir, root: str | None = None) -> DataFrame:
    """Every security event with the registered asset and tenant of its own time.

    Events are first labelled by the registry. The asset updates of the landed
    API responses, which become known later, then correct the events that they
    affect. The history of every asset is written to ``<root>/asset_versions``.
    """
    root = (root or work_path(spark, "asset_history")).rstrip("/")
    events = read_table(spark, tables_dir, "security_events")
    registry = read_table(spark, tables_dir, "entities").select(*ENTITY_COLUMNS)
    before = stored(assets.host_timeline(assets.asset_versions(registry)), "host_timeline")
    labelled = stored(assets.with_asset(events, before), "events_with_asset")

    updates = resource_rows(read_table(spark, tables_dir, "api_pages"), "entities").select(*ENTITY_COLUMNS)
    assets.asset_versions(registry.unionByName(updates)).write.parquet(f"{root}/asset_versions")
    after = stored(assets.host_timeline(spark.read.parquet(f"{root}/asset_versions")), "host_timeline")
    return assets.relabelled(labelled, before, after)


def asset_registry_merge(spark, tables_dir, root: str | None = None) -> DataFrame:
    """One row per asset with its alerts; writes the merged registry and the alerts that point to it below ``root``."""
    root = (root or work_path(spark, "merged_assets")).rstrip("/")
    assets.merged_assets(read_table(spark, tables_dir, "entities")).write.parquet(f"{root}/assets")
    merged = spark.read.parquet(f"{root}/assets")
    assets.to_merged_assets(read_table(spark, tables_dir, "alerts"), merged).write.parquet(f"{root}/alerts")
    counts = (spark.read.parquet(f"{root}/alerts").select("asset_id", "id").distinct()
              .groupBy("asset_id").agg(F.count("id").alias("alerts")))
    return merged.join(counts, "asset_id", "left").select(*merged.columns, F.coalesce("alerts", F.lit(0)).alias("alerts"))


ASSET_REGISTRY_MERGE_SQL = """
WITH e AS (SELECT *, coalesce('host ' || lower(trim(external_id)), 'id ' || id) AS name FROM entities WHERE id IS NOT NULL),
f AS (SELECT *, first_value(id) OVER w AS asset_id, first_value(external_id) OVER w AS host
      FROM e WINDOW w AS (PARTITION BY tenant_id, name ORDER BY created_at NULLS LAST, id)),
g AS (SELECT asset_id, tenant_id, host AS external_id,
        coalesce(list_sort(list(DISTINCT id) FILTER (WHERE id != asset_id)), []) AS merged_ids
      FROM f GROUP BY asset_id, tenant_id, host)
SELECT g.*, (SELECT count(DISTINCT a.id) FROM alerts a
             WHERE a.asset_id = g.asset_id OR list_contains(g.merged_ids, a.asset_id)) AS alerts
FROM g"""
