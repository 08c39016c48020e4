"""Parquet tables stored one file (or folder) per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: str | StructType | None = None) -> DataFrame:
    """Read table ``name``; Spark fails with ``PATH_NOT_FOUND`` when it is missing.

    With ``schema`` (a DDL string or ``StructType``) no inference pass is run and
    a table whose stored types differ fails at the scan.  Filters and
    projections applied later reach the Parquet scan, so only the columns and
    row groups a report needs are read.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_table_stream(
    spark: SparkSession, path: str, schema: str | StructType, *, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder or glob) as a streaming DataFrame.

    A streaming file source needs its schema upfront.  Files are taken in the
    order they appear; ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)
