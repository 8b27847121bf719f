"""Reading the monitoring tables from a folder of parquet tables or from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .session import ensure_utc, work_path


#: Marks a catalog database where jobs take a folder of tables.
CATALOG = "catalog:"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    ``catalog:<database>`` as the folder reads the catalog table ``<database>.<name>``.

    Column pruning and filter pushdown reach the parquet scan because callers
    only select and filter on the returned DataFrame.
    """
    ensure_utc(spark)
    if tables_dir.startswith(CATALOG):
        return spark.table(f"{tables_dir[len(CATALOG):]}.{name}")
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, which cuts its lineage."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_catalog_table(spark: SparkSession, table: str, rows: DataFrame, folder: str) -> None:
    """Make ``rows`` the content of a catalog table, all at once for its readers.

    The rows are written to ``folder``, a new one for every version, and only then
    does the table point there.
    """
    rows.write.mode("errorifexists").parquet(folder)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{folder}'")
