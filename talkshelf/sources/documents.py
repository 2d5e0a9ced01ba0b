"""Document collections: nested rows stored under a key, read back by schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from talkshelf.operators.dedup import unique_by_key


def write_documents(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    mode: str = "errorifexists",
    key: str = "_id",
    unique_by: list[str] | None = None,
    clustered: bool = False,
    **options: str,
) -> None:
    """Store rows as a collection keyed by ``key``.

    Without ``unique_by`` every row is stored, repeats included; files are
    sorted by key so row-group statistics let a point lookup skip most of
    them, and no shuffle is added (a hot key cannot pile up in one task).
    With ``unique_by`` the collection keeps one document per key, the first
    by those columns. A collection with one document per key (``unique_by``,
    or ``clustered`` for rows that are already unique) is hash-partitioned
    by key, so each key lives in exactly one file, sorted within it. Hash
    rather than range partitioning: range bounds need a sampling pass that
    would compute every document twice.

    ``format`` is any Spark data source: ``parquet`` (default), ``json`` for
    JSON Lines, or a document-database connector the user supplies with its
    ``options``.
    """
    if unique_by is not None:
        df = unique_by_key(df, key, unique_by)
    if unique_by is not None or clustered:
        df = df.repartition(key)
    df = df.sortWithinPartitions(F.col(key).asc_nulls_first())
    df.write.format(format).mode(mode).options(**options).save(path)


def read_documents(
    spark: SparkSession, path: str, schema: StructType | None = None, format: str = "parquet"
) -> DataFrame:
    """Read a stored collection, optionally through a declared (partial) schema.

    A partial schema reads only the declared fields, the way the lookup
    handlers declare just the key, title, link and one array.
    """
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
