"""Load the catalog tables from a folder that holds one Parquet table per name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None
) -> DataFrame:
    """Read one table, binding columns by name.

    With ``columns`` the result holds exactly those columns in that order, so
    the Parquet scan reads nothing else (the plan's ``ReadSchema`` shows it).
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a stream of its files, with a declared schema.

    A table stored as a folder of part files is watched as a folder, so new
    files become new micro-batches. A table stored as one local file is
    matched through a one-file glob, which the file stream source accepts.
    """
    path = table_path(tables_dir, name)
    if os.path.isfile(path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
