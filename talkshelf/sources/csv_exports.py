"""CSV exports in many files, whose columns may come in another order in each."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def first_lines(spark: SparkSession, path: str) -> dict[str, str]:
    """The first line of every file at ``path``, read through the file system that holds it."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    found = {}
    for file in spark.read.text(path).inputFiles():
        location = jvm.org.apache.hadoop.fs.Path(unquote(file))
        stream = location.getFileSystem(conf).open(location)
        try:
            found[unquote(file)] = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or ""
        finally:
            stream.close()
    return found


def read_csv_export(spark: SparkSession, path: str, reader: Callable[..., DataFrame], columns: list[str]) -> DataFrame:
    """All rows of an export, with ``columns`` found by the header of each file.

    Spark takes the header of one file for all. So files are grouped by
    their first line, of which an export has few, and each group is read on its
    own. Values may hold line breaks, so a file is one task: large exports
    should come in many files. Empty files have no rows.
    """
    files = defaultdict(list)
    for file, header in first_lines(spark, path).items():
        files[header].append(file)
    parts = [reader(spark, group, multiLine="true").select(*columns) for header, group in sorted(files.items()) if header]
    if not parts:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
    return reduce(DataFrame.unionByName, parts)
