"""The three CSV dialects of the catalog exports, and the cue CSV writer.

* quoted: header, a doubled quote ``""`` inside a quoted field is a literal
  quote. Used for talks, details and images.
* plain: header with Spark's default backslash escape. Used for tags and
  watch-next edges, which were exported that way.
* multiline: quoted, and a quoted field may span lines. Used for cues.

Every column is read as a string by header name; no schema is inferred and
none is bound by position. Empty fields read as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_quoted(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Header CSV where a doubled quote is a literal quote."""
    opts = {"header": "true", "escape": '"', **_KEEP_SPACES, **options}
    return spark.read.options(**opts).csv(path)


def read_csv_plain(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Header CSV with the default backslash escape."""
    opts = {"header": "true", **_KEEP_SPACES, **options}
    return spark.read.options(**opts).csv(path)


def read_csv_multiline(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Quoted header CSV whose quoted fields may hold line breaks.

    A multi-line file cannot be split, so each file is one task: write such
    tables as many part files (``write_csv`` does) to keep reads parallel.
    """
    return read_csv_quoted(spark, path, multiLine="true", **options)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", **options: str) -> None:
    """Write header CSV part files that ``read_csv_multiline`` reads back unchanged.

    Quotes are doubled, surrounding spaces are kept and no index column is
    added. Null is written as an empty field and the empty string as ``""``;
    both read back as null.
    """
    opts = {"header": "true", "escape": '"', **_KEEP_SPACES, **options}
    df.write.mode(mode).options(**opts).csv(path)
