"""Telemetry events as DataFrames in the flat telemetry schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import TELEMETRY_SCHEMA


def to_telemetry(df: DataFrame) -> DataFrame:
    """Select the telemetry columns in order; missing ones become typed nulls."""
    cols = []
    for field in TELEMETRY_SCHEMA.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def event_fields(**values) -> list[Column]:
    """Literal or column values for named telemetry fields."""
    out = []
    for name, value in values.items():
        col = value if isinstance(value, Column) else F.lit(value)
        out.append(col.alias(name))
    return out
