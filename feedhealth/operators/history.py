"""A long history cut into time ranges that are small enough to load one by one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import as_of_column

SECOND = 1_000_000
#: Halvings that any span of years allows before its ranges are a second long.
DEPTH = 40


def _middle(start: Column, end: Column) -> Column:
    """The midpoint of a range, rounded down to a whole second."""
    return F.floor((start + end) / (2 * SECOND)).cast("long") * SECOND


def _halved(start: Column, end: Column) -> Column:
    middle = _middle(start, end)
    return F.array(F.struct(start.alias("start"), middle.alias("end")), F.struct(middle.alias("start"), end.alias("end")))


def _ranges_around(moment: Column, end: Column) -> Column:
    """The whole history, its half with ``moment``, that half's half and so on, down to one second."""
    def narrower(found: Column, _: Column) -> Column:
        last = F.element_at(found, -1)
        middle = _middle(last["start"], last["end"])
        half = F.struct(F.when(moment < middle, last["start"]).otherwise(middle).alias("start"),
                        F.when(moment < middle, middle).otherwise(last["end"]).alias("end"))
        return F.when(last["end"] - last["start"] > SECOND, F.concat(found, F.array(half))).otherwise(found)

    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), end.alias("end")))
    return F.aggregate(F.sequence(F.lit(1), F.lit(DEPTH)), whole, narrower)


def _sliced(rows: DataFrame, time_column: str, as_of, most: int) -> tuple[DataFrame, DataFrame]:
    """The ranges with their number of rows, and for every second with rows the range it is in."""
    end = F.unix_micros(as_of_column(as_of))
    moment = F.unix_micros(time_column)
    seconds = (rows.where((moment >= 0) & (moment < end)).groupBy((F.floor(moment / SECOND)).alias("second"))
               .agg(F.count(F.lit(1)).alias("n")))
    placed = seconds.select("second", "n", F.inline(_ranges_around(F.col("second") * SECOND, end)))
    counted = placed.groupBy("start", "end").agg(F.sum("n").alias("n"))
    large = (F.col("n") > most) & (F.col("end") - F.col("start") > SECOND)
    root = rows.sparkSession.range(1).select(F.lit(0).cast("long").alias("start"), end.alias("end"))
    halves = counted.where(large).select(F.inline(_halved(F.col("start"), F.col("end"))))
    ranges = (root.unionByName(halves).join(counted, ["start", "end"], "left")
              .withColumn("n", F.coalesce("n", F.lit(0))).where(~large))
    return ranges, placed.select("second", "start", "end").join(ranges, ["start", "end"]).select("second", "start")


def history_ranges(rows: DataFrame, time_column: str = "started_at", as_of=None, most: int = 500) -> DataFrame:
    """Ranges from 1970 up to ``as_of`` with at most ``most`` rows each: ``range_start``, ``range_end``, ``rows``.

    A range with more is halved, unless it is a second long. The ranges cover
    the history without gaps or overlaps; empty ones are listed too. Rows are
    counted per second first, so the work after that doesn't grow with them.
    """
    ranges, _ = _sliced(rows, time_column, as_of, most)
    return ranges.select(F.timestamp_micros("start").alias("range_start"), F.timestamp_micros("end").alias("range_end"),
                         F.col("n").alias("rows"))


def load_history(rows: DataFrame, path: str, time_column: str = "started_at", as_of=None, most: int = 500,
                 only: Column | None = None) -> None:
    """Load the history into one table at ``path``, each range into a folder of its own.

    Ranges are loaded by different tasks. Loading a range again (``only`` is a
    condition on ``range_start``) replaces its folder and no other.
    """
    _, places = _sliced(rows, time_column, as_of, most)
    second = F.floor(F.unix_micros(time_column) / SECOND)
    placed = (rows.withColumn("_second", second).join(places.withColumnRenamed("second", "_second"), "_second")
              .withColumn("range_start", F.timestamp_micros("start")).drop("_second", "start"))
    wanted = placed if only is None else placed.where(only)
    (wanted.repartition("range_start").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("range_start").parquet(path))
