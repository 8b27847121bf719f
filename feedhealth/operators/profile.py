"""Profiling a DataFrame into telemetry: rows, null counts, assets, newest event time.

A :class:`Profile` aggregates the input once per asset (``groupBy(asset)``,
with partial aggregation before the shuffle, so a hot asset costs one
pre-aggregated row per partition) and derives the table-level row from the
per-asset rows. Every event kind (heartbeat, volume, completeness,
freshness), in table or asset scope, is a projection of those two results;
Spark reuses the per-asset exchange when several are combined, so the input
is scanned once however many events are requested.

Nothing is collected to the driver: events stay DataFrames until written.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import as_of_column, report_time, whole_units
from ..schemas import TELEMETRY_SCHEMA
from .telemetry import event_fields, to_telemetry

TYPES = {f.name: f.dataType for f in TELEMETRY_SCHEMA.fields}

_MAP_TYPE = T.MapType(T.StringType(), T.LongType())


def column(name: str) -> Column:
    """A top-level column by its exact name (dots and spaces are part of the name)."""
    return F.col("`" + name.replace("`", "``") + "`")


def present_columns(df: DataFrame, expected: Sequence[str]) -> list[str]:
    """Expected columns that exist in ``df``; absent ones are skipped."""
    names = set(df.columns)
    return [c for c in expected if c in names]


def null_count_map(names: Sequence[str], counts: Sequence[Column]) -> Column:
    """MAP<column, null count>; null when no expected column is present."""
    if not names:
        return F.lit(None).cast(_MAP_TYPE)
    return F.map_from_arrays(F.array(*[F.lit(n) for n in names]),
                             F.array(*[c.cast("bigint") for c in counts]))


@dataclass
class Profile:
    """One-pass profile of ``df`` for a table and, optionally, each asset.

    ``asset_column`` values are compared as text, exactly (case and spaces
    distinguish); rows whose asset is null belong to no asset but count for
    the table. Expected columns missing from ``df`` are skipped
    (``missing="skip"``), rejected (``"error"``) or counted as null in every
    row (``"all_null"``).
    """

    df: DataFrame
    integration_point: str
    table_name: str
    asset_column: str | None = None
    expected_columns: Sequence[str] = ()
    event_time_column: str | None = None
    as_of: object = None
    missing: str = "skip"
    _cols: list[str] = field(init=False, default_factory=list)

    def __post_init__(self):
        present = present_columns(self.df, self.expected_columns)
        absent = [c for c in self.expected_columns if c not in set(present)]
        if absent and self.missing == "error":
            raise ValueError(f"expected columns missing from {self.table_name}: {', '.join(absent)}")
        self._absent = set(absent) if self.missing == "all_null" else set()
        self._cols = [c for c in self.expected_columns if c in set(present) | self._absent]
        if self.event_time_column and self.event_time_column not in self.df.columns:
            self.event_time_column = None
        self._now = as_of_column(self.as_of)

    # -- aggregations ---------------------------------------------------
    def _base_aggs(self) -> list[Column]:
        aggs = [F.count(F.lit(1)).alias("row_count")]
        aggs += [(F.count(F.lit(1)) if c in self._absent else F.count_if(column(c).isNull()))
                 .alias(f"_null_{i}") for i, c in enumerate(self._cols)]
        if self.event_time_column:
            aggs.append(F.max(column(self.event_time_column)).alias("latest_event_time"))
        else:
            aggs.append(F.lit(None).cast("timestamp").alias("latest_event_time"))
        return aggs

    def per_asset(self) -> DataFrame:
        """Rows, null counts and newest time per asset value (the null asset included)."""
        if not self.asset_column:
            raise ValueError("profile has no asset column")
        keep = {self.asset_column, *self._cols}
        if self.event_time_column:
            keep.add(self.event_time_column)
        src = self.df.select(*[column(c) for c in self.df.columns if c in keep])
        asset = column(self.asset_column).cast("string")
        return src.groupBy(asset.alias("asset")).agg(*self._base_aggs())

    def table(self) -> DataFrame:
        """Exactly one row for the whole input (also when it is empty)."""
        if self.asset_column:
            per = self.per_asset()
            aggs = [F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("row_count")]
            aggs += [F.coalesce(F.sum(f"_null_{i}"), F.lit(0)).cast("bigint").alias(f"_null_{i}")
                     for i in range(len(self._cols))]
            aggs += [F.max("latest_event_time").alias("latest_event_time"),
                     F.count("asset").alias("assets")]
            return per.agg(*aggs)
        keep = set(self._cols)
        if self.event_time_column:
            keep.add(self.event_time_column)
        src = self.df.select(*[column(c) for c in self.df.columns if c in keep]) if keep else self.df.select()
        return src.agg(*self._base_aggs()).withColumn("assets", F.lit(None).cast("bigint"))

    def _nulls(self, columns: Sequence[str] | None = None, prefix: str = "") -> Column:
        """Null counts of ``columns`` (default: all expected columns present)."""
        wanted = self._cols if columns is None else [c for c in self._cols if c in set(columns)]
        index = {c: i for i, c in enumerate(self._cols)}
        return null_count_map(wanted, [F.col(f"{prefix}_null_{index[c]}") for c in wanted])

    def _lag(self) -> Column:
        return whole_units("SECOND", F.col("latest_event_time"), self._now)

    # -- fused ----------------------------------------------------------
    def fused(self) -> DataFrame:
        """Table row plus one row per non-null asset: the whole profile in one result."""
        rows = self.subjects()
        keep = (F.col("_scope") == "table") | F.col("_subject").isNotNull()
        row = F.struct(F.col("_subject").alias("subject"), F.col("_scope").alias("scope"),
                       F.col("row_count").cast("bigint").alias("row_count"),
                       self._nulls().alias("null_counts"), F.col("latest_event_time"),
                       self._lag().alias("lag_seconds"), F.col("assets").cast("bigint").alias("assets"))
        return rows.select(F.inline(F.filter(F.array(F.when(keep, row)), lambda r: r.isNotNull())))

    # -- events ---------------------------------------------------------
    def subjects(self, with_totals: bool = False) -> DataFrame:
        """The table row and every asset row, each with all aggregate columns.

        ``_scope`` is 'table' or 'asset'; ``assets`` counts the non-null assets
        (1 on asset rows). The row of the null asset is kept (its subject is
        null): dropping it here would let Catalyst push the filter below the
        aggregation, and the two branches would no longer share one exchange.
        Consumers skip it when they unpack events. With ``with_totals`` every
        row also carries the table's figures as ``_t_*``.
        """
        base = ["row_count", *[f"_null_{i}" for i in range(len(self._cols))], "latest_event_time"]
        table = self.table()
        totals = [F.col(c).alias(f"_t_{c}") for c in base] if with_totals else []
        rows = table.select(F.lit("table").alias("_scope"), F.lit(self.table_name).alias("_subject"),
                            *base, F.col("assets").cast("bigint").alias("assets"), *totals)
        if not self.asset_column:
            return rows
        assets = self.per_asset().select(F.lit("asset").alias("_scope"), F.col("asset").alias("_subject"),
                                         *base, F.lit(1).cast("bigint").alias("assets"))
        if with_totals:
            # ``table`` is a global aggregate: exactly one row, safe to broadcast.
            assets = assets.join(F.broadcast(table.select(*totals)), how="cross")
        return rows.unionByName(assets)

    def events(self, requests: Sequence["EventRequest"]) -> DataFrame:
        """Telemetry events for several requests from one plan (one pass over the input)."""
        requests = list(requests)
        if all(r.kind == "heartbeat" and not (r.per_asset and self.asset_column) for r in requests):
            return self._table_heartbeats(requests)
        shared = any(r.kind == "completeness" and r.per_asset and not r.exact for r in requests)
        rows = self.subjects(with_totals=shared and self.asset_column is not None)
        is_table = F.col("_scope") == "table"
        is_asset = (F.col("_scope") == "asset") & F.col("_subject").isNotNull()
        no_assets = is_table & (F.coalesce(F.col("assets"), F.lit(0)) == 0)
        events = []
        for r in requests:
            per = r.per_asset and self.asset_column is not None
            values = {f.name: F.lit(None).cast(f.dataType) for f in TELEMETRY_SCHEMA.fields
                      if f.name != "timestamp"}
            values.update(integration_point=F.lit(r.integration_point or self.integration_point),
                          type=F.lit(r.kind), table_name=F.col("_subject"))
            if r.kind == "heartbeat":
                values["interval_seconds"] = F.lit(r.interval_seconds).cast("int")
                cond = (is_asset | no_assets) if per else is_table
            elif r.kind == "volume":
                values.update(row_count=F.col("row_count").cast("bigint"),
                              min_rows=F.lit(r.min_rows).cast("bigint"),
                              max_rows=F.lit(r.max_rows).cast("bigint"))
                cond = is_asset if per else is_table
            elif r.kind == "completeness":
                if per and not r.exact:
                    values.update(null_counts=self._nulls(r.columns, prefix="_t_"),
                                  total_rows=F.col("_t_row_count").cast("bigint"))
                    cond = is_asset | no_assets
                else:
                    values.update(null_counts=self._nulls(r.columns),
                                  total_rows=F.col("row_count").cast("bigint"))
                    cond = is_asset if per else is_table
            elif r.kind == "freshness":
                values.update(max_delay_seconds=F.lit(r.max_delay_seconds).cast("int"),
                              latest_event_time=F.col("latest_event_time"),
                              lag_seconds=self._lag())
                cond = (is_asset | no_assets) if per else is_table
            else:
                raise ValueError(f"unknown event kind '{r.kind}'")
            typed = [v.cast(TYPES[k]).alias(k) for k, v in values.items()]
            events.append(F.when(cond, F.struct(*typed)))
        kept = F.filter(F.array(*events), lambda e: e.isNotNull())
        out = rows.select(F.explode(kept).alias("e")).select("e.*")
        return to_telemetry(out.withColumn("timestamp", report_time()))

    def _table_heartbeats(self, requests) -> DataFrame:
        """Table heartbeats need no data: one row on an empty slice, planned without a scan."""
        one = self.df.limit(0).agg(F.count(F.lit(1)).alias("_n"))
        parts = [one.select(*self._head("heartbeat", F.lit(self.table_name)),
                            F.lit(r.interval_seconds).cast("int").alias("interval_seconds"))
                 .withColumn("integration_point", F.lit(r.integration_point or self.integration_point))
                 for r in requests]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return to_telemetry(out)

    def _head(self, kind: str, subject: Column) -> list[Column]:
        return event_fields(integration_point=self.integration_point, type=kind,
                            timestamp=report_time(), table_name=subject)

    def heartbeat(self, interval_seconds: int | None = 300, per_asset: bool = False) -> DataFrame:
        """Heartbeats: one for the table, or one per asset (the table's when there is none)."""
        return self.events([EventRequest("heartbeat", per_asset, interval_seconds=interval_seconds)])

    def volume(self, min_rows: int | None = 0, max_rows: int | None = None,
               per_asset: bool = False) -> DataFrame:
        """Row count with its limits, for the table or per asset (nothing without assets)."""
        return self.events([EventRequest("volume", per_asset, min_rows=min_rows, max_rows=max_rows)])

    def completeness(self, per_asset: bool = False, exact: bool = False,
                     columns: Sequence[str] | None = None) -> DataFrame:
        """Null counts (of ``columns``, default all expected) and total rows.

        In asset scope, ``exact=False`` gives each asset the whole table's
        counts (how per-asset completeness has always been reported);
        ``exact=True`` counts within each asset's own rows.
        """
        return self.events([EventRequest("completeness", per_asset, exact=exact, columns=columns)])

    def freshness(self, max_delay_seconds: int | None = 3600, per_asset: bool = False) -> DataFrame:
        """Delay limit, newest event time and lag, for the table or per asset."""
        return self.events([EventRequest("freshness", per_asset, max_delay_seconds=max_delay_seconds)])


@dataclass
class EventRequest:
    """One telemetry event kind to report, in table or asset scope."""

    kind: str
    per_asset: bool = False
    integration_point: str | None = None
    interval_seconds: int | None = 300
    min_rows: int | None = 0
    max_rows: int | None = None
    exact: bool = False
    columns: Sequence[str] | None = None
    max_delay_seconds: int | None = 3600
