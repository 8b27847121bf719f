"""A table's profile taken while the table is written."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from .profile import Profile, column

#: How long the figures may take to arrive; after a write they are there at once.
PATIENCE_SECONDS = 30


class WrittenProfile(Profile):
    """A profile whose figures come from the table's next action instead of a scan of its own.

    Rows are counted in the tasks that write them, each partition once, also
    when a task is repeated. There are figures of the whole table only.
    """

    def watch(self, df: DataFrame) -> DataFrame:
        """``df``, counting itself at its next action."""
        self._observation = Observation()
        time = F.unix_micros(F.max(column(self.event_time_column))) if self.event_time_column else F.max(F.lit(None).cast("long"))
        nulls = [F.count_if(F.lit(True) if c in self._absent else column(c).isNull()).alias(f"_null_{k}")
                 for k, c in enumerate(self._cols)]
        return df.observe(self._observation, F.count(F.lit(1)).alias("row_count"), *nulls, time.alias("latest"))

    def figures(self) -> dict:
        """The figures of that action; raises ``TimeoutError`` if there was none."""
        found: list[dict] = []
        waiting = threading.Thread(target=lambda: found.append(self._observation.get), daemon=True)
        waiting.start()
        waiting.join(PATIENCE_SECONDS)
        if not found:
            raise TimeoutError(f"{self.table_name} was not written")
        return found[0]

    def table(self) -> DataFrame:
        # A plan that Spark finds to be empty carries no observation: no rows, no nulls, no time.
        figures = self.figures()
        number = lambda name: F.lit(figures.get(name) or 0).cast("long").alias(name)
        return self.df.sparkSession.range(1).select(
            number("row_count"), *[number(f"_null_{k}") for k in range(len(self._cols))],
            F.timestamp_micros(F.lit(figures.get("latest")).cast("long")).alias("latest_event_time"),
            F.lit(None).cast("long").alias("assets"))
