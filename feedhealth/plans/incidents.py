"""Jobs that find what alerts and telemetry have in common over time: incidents and lasting shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators import incidents as grouping
from ..operators.shifts import null_rate_shifts as shifts
from ..tables import read_table


def alert_incidents(spark, tables_dir, apart_seconds: int = 300) -> DataFrame:
    """Alerts of one broken collector or host as one incident each."""
    return grouping.incidents(read_table(spark, tables_dir, "alerts"), apart_seconds)


def null_rate_shifts(spark, tables_dir) -> DataFrame:
    """When a column's null rate rose for good, measured against its own past."""
    return shifts(read_table(spark, tables_dir, "telemetry"))


NULL_RATE_SHIFTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM telemetry WHERE type = 'completeness' AND total_rows > 0 AND "timestamp" IS NOT NULL),
e AS (SELECT integration_point, table_name, "timestamp", total_rows,
        unnest(map_keys(null_counts)) AS column_name, unnest(map_values(null_counts)) AS n FROM c),
h AS (SELECT integration_point, table_name, column_name, date_trunc('hour', "timestamp") AS h,
        sum(n)::DOUBLE / sum(total_rows)::DOUBLE AS rate
      FROM e WHERE n IS NOT NULL GROUP BY ALL),
w AS (SELECT *, list(rate) OVER (s ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS past,
        list(rate) OVER (s ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING) AS next, row_number() OVER s AS k
      FROM h WINDOW s AS (PARTITION BY integration_point, table_name, column_name ORDER BY h)),
r AS (SELECT *, k - row_number() OVER (PARTITION BY integration_point, table_name, column_name ORDER BY h) AS run
      FROM w WHERE len(past) = 24 AND len(next) = 12 AND list_sort(next)[3] > list_reverse_sort(past)[3]),
m AS (SELECT *, row_number() OVER (PARTITION BY integration_point, table_name, column_name, run ORDER BY h) AS place,
        count(*) OVER (PARTITION BY integration_point, table_name, column_name, run) AS hours FROM r)
SELECT integration_point, table_name, column_name, h AT TIME ZONE 'UTC' AS shifted_at,
  list_avg(past) AS rate_before, list_avg(next) AS rate_after
FROM m WHERE place = (hours + 1) // 2"""
