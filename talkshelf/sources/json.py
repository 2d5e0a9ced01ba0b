"""JSON readers and writers: detail records as JSON arrays, documents as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files that each hold one JSON array of records, one row per record.

    The declared schema binds fields by name; fields missing from a record
    read as null and undeclared fields are ignored.
    """
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists", keep_nulls: bool = True) -> None:
    """Write one JSON object per line; line breaks inside values are escaped."""
    df.write.mode(mode).option("ignoreNullFields", "false" if keep_nulls else "true").json(path)


def read_json_lines_text(spark: SparkSession, path: str) -> DataFrame:
    """The raw lines of JSON Lines files, one ``value`` string per document."""
    return spark.read.text(path)
