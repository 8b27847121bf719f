"""Keyed merges: current alert state per id, and the asset registry per entity id.

Alert states merge with an order-independent rule (a maximum over a
priority struct), so merging batches in any order, or a batch twice, gives
the same table. :class:`AlertStateLog` stores each merged batch under its
batch id (a replay overwrites that batch) and derives the current state
with one aggregation by id; no table is rewritten in place.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import ALERT_COLUMNS, ENTITY_COLUMNS, resource_schema


def _alert_priority():
    """Resolved first, then latest resolved_at (nulls last), latest started_at, then the row."""
    return F.struct(
        F.coalesce(F.col("status") == "resolved", F.lit(False)).alias("_resolved"),
        F.col("resolved_at").isNotNull().alias("_has_end"),
        F.col("resolved_at").alias("_end"),
        F.col("started_at").alias("_start"),
        *[F.col(c) for c in ALERT_COLUMNS])


def merge_alert_states(*frames: DataFrame) -> DataFrame:
    """One row per alert id from any number of alert-state frames."""
    rows = reduce(DataFrame.unionByName, [f.select(*ALERT_COLUMNS) for f in frames])
    best = rows.groupBy("id").agg(F.max(_alert_priority()).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in ALERT_COLUMNS])


class AlertStateLog:
    """Append-only log of alert-state batches with a merged current view.

    ``append`` writes a batch under ``batch_id=<n>`` with dynamic partition
    overwrite, so re-running a batch replaces it. ``current`` merges the
    whole log by id.
    """

    def __init__(self, spark, path: str):
        self.spark = spark
        self.path = path

    def append(self, batch: DataFrame, batch_id: int) -> None:
        (batch.select(*ALERT_COLUMNS).withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path))

    def log(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def current(self) -> DataFrame:
        return merge_alert_states(self.log())


class EvaluatedAlertLog:
    """Alert states of successive evaluations, of which only the changes are stored.

    ``record`` compares an evaluation's alerts with the current ones and appends
    those that are new or changed, and as withdrawn those that the evaluation no
    longer finds (late telemetry disproved or moved them). ``compact`` stores the
    current alerts as a new base, and readers open nothing older than the newest
    base. Files of earlier entries stay for the table's own retention to remove.
    """

    def __init__(self, spark, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _entries(self) -> DataFrame:
        from pyspark.errors import AnalysisException
        schema = resource_schema("alerts").add("withdrawn", "boolean").add("kind", "string").add("entry", "long")
        try:
            return self.spark.read.schema(schema).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _write(self, kind: str, rows: DataFrame) -> None:
        # Numbered by folder, not by rows: an evaluation without changes leaves an empty entry.
        taken = [int(n) for f in self._entries().inputFiles() for n in re.findall(r"/entry=(\d+)/", f)]
        number = max(taken, default=-1) + 1
        rows.write.mode("overwrite").parquet(f"{self.path}/kind={kind}/entry={number}")

    def current(self) -> DataFrame:
        """One row per alert that the newest evaluation found, in its state then."""
        entries = self._entries()
        base = F.coalesce(entries.where("kind = 'base'").agg(F.max("entry")).scalar(), F.lit(0))
        newest = (entries.where(F.col("entry") >= base).groupBy("id")
                  .agg(F.max_by(F.struct(*ALERT_COLUMNS, "withdrawn"), "entry").alias("_state")))
        return newest.where("not _state.withdrawn").select("_state.*").drop("withdrawn")

    def record(self, alerts: DataFrame) -> None:
        """Append what differs between ``alerts``, one row per id, and the current alerts."""
        def state(name):
            return F.struct(*ALERT_COLUMNS).alias(name)
        both = (alerts.select("id", state("_new")).join(self.current().select("id", state("_old")), "id", "full_outer")
                .where(~F.col("_new").eqNullSafe(F.col("_old"))))
        self._write("changes", both.select(F.coalesce("_new", "_old").alias("_state"),
                                           F.col("_new").isNull().alias("withdrawn")).select("_state.*", "withdrawn"))

    def compact(self) -> None:
        """Store the current alerts as the new base of the log."""
        self._write("base", self.current().withColumn("withdrawn", F.lit(False)))


def merge_registry(registry: DataFrame, items: DataFrame) -> DataFrame:
    """Merge entity items (with fetch_id and page) into the registry keyed by id.

    The newest item of an id wins among items (updated_at, then fetch_id,
    then page); it replaces the registry row when its updated_at is later or
    the registry's is null. Rows with a null id are dropped.
    """
    best = (items.filter(F.col("id").isNotNull())
            .groupBy("id").agg(F.max(F.struct(
                F.col("updated_at").alias("_u"), F.col("fetch_id").alias("_f"),
                F.col("page").alias("_p"), *[F.col(c) for c in ENTITY_COLUMNS])).alias("_item")))
    reg = registry.filter(F.col("id").isNotNull()).select(
        "id", F.struct(*[F.col(c) for c in ENTITY_COLUMNS]).alias("_reg"))
    both = reg.join(best, "id", "full_outer")
    take_item = (F.col("_reg").isNull()
                 | (F.col("_item").isNotNull()
                    & (F.col("_reg.updated_at").isNull()
                       | (F.col("_item.updated_at") > F.col("_reg.updated_at")))))
    return both.select(*[F.when(take_item, F.col(f"_item.{c}")).otherwise(F.col(f"_reg.{c}")).alias(c)
                         for c in ENTITY_COLUMNS])


def read_latest(spark, root: str) -> DataFrame | None:
    """The newest version of a versioned table (folders ``version=<n>``), or None if none exists.

    The version filter is a scalar subquery on the partition column, so only
    the newest version's files are read.
    """
    from pyspark.errors import AnalysisException
    try:
        table = spark.read.parquet(root)
    except AnalysisException:
        return None
    newest = table.agg(F.max("version")).scalar()
    return table.filter(F.col("version") == newest).drop("version")


def write_version(spark, root: str, df: DataFrame) -> str:
    """Write ``df`` as the next version of a versioned table and return its path."""
    from pyspark.errors import AnalysisException
    try:
        current = spark.read.parquet(root).agg(F.max("version")).first()[0]
    except AnalysisException:
        current = None
    target = f"{root.rstrip('/')}/version={0 if current is None else int(current) + 1}"
    df.write.mode("errorifexists").parquet(target)
    return target


def upsert_registry(spark, root: str, items: DataFrame, initial: DataFrame | None = None,
                    columns: Sequence[str] = ENTITY_COLUMNS) -> DataFrame:
    """Merge items into the latest registry version, write the next version and return it."""
    registry = read_latest(spark, root)
    if registry is None:
        registry = initial if initial is not None else spark.createDataFrame(
            [], items.select(*columns).schema)
    target = write_version(spark, root, merge_registry(registry, items))
    return spark.read.parquet(target)
