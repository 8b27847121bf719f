"""File streams over a landing folder, read with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is a single file, asked of the file system that holds it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(target) and system.getFileStatus(target).isFile()


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = 1 << 30, **options) -> DataFrame:
    """Stream the files of a table's or landing folder (or one file) with an explicit schema.

    A single file is streamed from its folder through a glob filter. Each
    micro-batch takes ``max_files_per_trigger`` files if given, else files of
    about ``max_bytes_per_trigger``. JSON and CSV landings keep malformed records: the failing
    fields become null and the raw record lands in ``_corrupt_record``.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    folder = path
    if is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if fmt in ("json", "csv"):
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(folder)
