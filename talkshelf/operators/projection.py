"""Projections and filters of the document builds and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_key_present(df: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose key is not null; an empty or blank key counts as present."""
    return df.where(F.col(key).isNotNull())


def promote_key(df: DataFrame, key: str = "id", name: str = "_id") -> DataFrame:
    """Rename the key to ``_id`` and put it first, keeping every other column."""
    return df.select(F.col(key).alias(name), *[c for c in df.columns if c != key])


def find_by_id(docs: DataFrame, talk_id: str, key: str = "_id") -> DataFrame:
    """Documents whose key equals ``talk_id`` exactly; pushed into the scan as a filter."""
    return docs.where(F.col(key) == F.lit(str(talk_id)))
