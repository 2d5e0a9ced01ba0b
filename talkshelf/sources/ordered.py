"""Rows kept in order of ``_id``, so that any page of them is found without passing over earlier ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from talkshelf.sources.shelf import Shelf

_RANGES = StructType([StructField("_id", StringType()), StructField("folder", StringType()), StructField("n_rows", LongType())])


def write_ordered(shelf: Shelf, name: str, rows: DataFrame, ranges: int = 64) -> None:
    """Store ``rows``, each with an ``_id`` of its own or null, in ranges of ``_id``, nulls first.

    What is kept under ``name`` is the folder of each range and its number of
    rows. It is written last, so readers see all rows or the ones before.
    ``rows`` is read twice, the first time for the bounds of the ranges.
    """
    path = f"{shelf.root}/{name}/ranges/{uuid.uuid4().hex}"
    ranged = rows.repartitionByRange(ranges, F.col("_id").asc_nulls_first()).withColumn("_range", F.spark_partition_id())
    ranged.write.partitionBy("_range").parquet(path)
    counted = rows.sparkSession.read.schema("_range int").option("basePath", path).parquet(path).groupBy("_range").count()
    folder = F.concat(F.lit(f"{path}/_range="), F.col("_range").cast("string"))
    shelf.write(name, counted.select(F.lpad(F.col("_range").cast("string"), 10, "0").alias("_id"), folder.alias("folder"), F.col("count").alias("n_rows")))


def read_page(shelf: Shelf, name: str, schema: StructType, page: int = 1, per_page: int = 10) -> DataFrame:
    """One page of the rows stored under ``name``, read from the ranges that hold it alone.

    Only the row counts, one for each range, reach the driver.
    """
    if page < 1 or per_page < 1:
        raise ValueError("page and per_page must be positive")
    first, before, skipped, folders = per_page * (page - 1), 0, 0, []
    for held in shelf.read(name, _RANGES).orderBy("_id").collect():
        if before + held.n_rows <= first:
            skipped = before + held.n_rows
        elif before < first + per_page:
            folders.append(held.folder)
        before += held.n_rows
    if not folders:
        return shelf.spark.createDataFrame([], schema)
    rows = shelf.spark.read.schema(schema).parquet(*folders)
    return rows.orderBy(F.col("_id").asc_nulls_first()).offset(first - skipped).limit(per_page)
