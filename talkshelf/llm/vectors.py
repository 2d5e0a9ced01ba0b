"""Checks and conversions shared by the operators on embedding tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector is not null, all its components are finite, and one is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable(vectors: DataFrame, id_column: str, vector_column: str, **others: Column) -> DataFrame:
    """Columns ``id`` and ``vector``, and ``others``, of the rows that can be compared.

    Vectors that ``is_usable`` rejects are left out, and so are null ids and
    vectors of another length than most.
    """
    more = [column.alias(name) for name, column in others.items()]
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), *more)
    rows = rows.where(F.col("id").isNotNull() & is_usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return rows.where(F.size("vector") == (lengths[0]["n"] if lengths else 0))


def matrix(column: pd.Series) -> np.ndarray:
    """A column of equally long vectors as a matrix in double precision."""
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.empty((0, 0))


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, without overflow or underflow on the way."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))
