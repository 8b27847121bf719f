"""Previous row per key in time order, without one task per key.

A window ``lag`` partitioned by subject puts all of a subject's rows in one
task; a subject holding a third of the data would then stall the job. Here
rows are windowed per (key, time bucket) instead, and the first row of each
bucket takes its predecessor from the last row of the previous non-empty
bucket of the same key, found on a per-bucket summary (one row per key and
bucket). The result equals a plain ``lag`` over the key.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import join_null_safe


def with_previous(df: DataFrame, keys: Sequence[str], order_col: str,
                  values: Sequence[str] = (), bucket_seconds: int = 86400,
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<order_col>`` and ``prev_<value>`` from the previous row of the same key.

    ``order_col`` must be non-null and unique within a key (collapse ties
    first). The first row of a key gets nulls.
    """
    keys = list(keys)
    carried = [order_col, *values]
    bucket = F.floor(F.unix_micros(F.col(order_col)) / F.lit(bucket_seconds * 1_000_000))
    d = df.withColumn("_bucket", bucket.cast("bigint"))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    d = d.withColumn("_prev", F.lag(F.struct(*carried)).over(in_bucket))
    last = (df.withColumn("_bucket", bucket.cast("bigint"))
            .groupBy(*keys, "_bucket").agg(F.max(F.struct(*carried)).alias("_last")))
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    carry = last.select(*keys, "_bucket", F.lag("_last").over(by_bucket).alias("_carry"))
    joined = join_null_safe(d, carry, keys + ["_bucket"], how="left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    out = joined.select(*[F.col(c) for c in df.columns],
                        *[prev.getField(c).alias(prefix + c) for c in carried])
    return out


def place_among(points: DataFrame, times: DataFrame, key: str, at: str, sums: Sequence[str] = (),
                bucket_seconds: int = 3600) -> DataFrame:
    """Place each point among its key's times, however many of either a key has.

    Adds to every point the ``sums`` over the times before it, and the nearest
    times ``last_before`` (earlier than the point) and ``first_from`` (at the
    point or later), null where there are none. Points and times are sorted
    together per key and time bucket; what lies in other buckets comes from one
    summary row per bucket. ``key`` and ``at`` must be non-null.
    """
    payload = [c for c in points.columns if c not in (key, at)]
    p = points.select(key, at, F.struct(*payload).alias("_point"), F.lit(False).alias("_is_time"))
    t = times.select(key, at, F.lit(True).alias("_is_time"), F.col(at).alias("_time"), *sums)
    bucket = F.floor(F.unix_micros(at) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")
    rows = p.unionByName(t, allowMissingColumns=True).withColumn("_bucket", bucket)

    near = Window.partitionBy(key, "_bucket")
    upto = near.orderBy(at, "_is_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onward = near.orderBy(F.col(at).desc(), F.col("_is_time").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = rows.select(key, at, "_bucket", "_is_time", "_point", F.max("_time").over(upto).alias("_last"),
                         F.min("_time").over(onward).alias("_first"),
                         *[F.sum(s).over(upto).alias(f"_near_{s}") for s in sums]).where(~F.col("_is_time"))

    per_bucket = rows.groupBy(key, "_bucket").agg(F.max("_time").alias("_max"), F.min("_time").alias("_min"),
                                                  *[F.sum(s).alias(s) for s in sums])
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(key).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    far = per_bucket.select(key, "_bucket", F.max("_max").over(earlier).alias("_far_last"),
                            F.min("_min").over(later).alias("_far_first"),
                            *[F.sum(s).over(earlier).alias(f"_far_{s}") for s in sums])
    return placed.join(far, [key, "_bucket"]).select(
        key, at, *[F.col(f"_point.{c}").alias(c) for c in payload],
        F.coalesce("_last", "_far_last").alias("last_before"),
        F.coalesce("_first", "_far_first").alias("first_from"),
        *[(F.coalesce(f"_near_{s}", F.lit(0)) + F.coalesce(f"_far_{s}", F.lit(0))).alias(s) for s in sums])


def as_of(points: DataFrame, timeline: DataFrame, key: str, at: str, since: str = "since") -> DataFrame:
    """``points`` with the other columns of their key's last ``timeline`` row at or before ``at``, null if there is none.

    A timeline has one row per key and time. Keys and times must be non-null.
    """
    # Rows at the very time of a point count too, hence the microsecond.
    later = points.withColumn("_at", F.col(at) + F.expr("INTERVAL 1 MICROSECOND"))
    placed = place_among(later, timeline.select(key, F.col(since).alias("_at")), key, "_at")
    found = placed.withColumnRenamed("last_before", since).join(timeline, [key, since], "left")
    return found.select(*points.columns, *[c for c in timeline.columns if c not in (key, since)])
