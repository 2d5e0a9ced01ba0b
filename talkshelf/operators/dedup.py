"""Choosing one row per key without windows.

Every choice here is a ``min``/``max`` over a struct, which Spark computes
with a partial aggregate before the shuffle: each task keeps one candidate
per key, so a key holding a large share of the rows never lands in one task
as a whole group (a ranking window would sort that group in one task).
Struct comparison is field by field with nulls first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_by_key(df: DataFrame, key: str, order_by: list[str | Column]) -> DataFrame:
    """One row per ``key`` (null keys form one group): the first row by ``order_by``.

    Columns keep their order. Callers list enough columns in ``order_by`` to
    make the choice deterministic.
    """
    others = [c for c in df.columns if c != key]
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    chosen = F.min_by(F.struct(*others), order).alias("_row")
    return df.groupBy(key).agg(chosen).select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def first_per_slug(details: DataFrame) -> DataFrame:
    """The detail record the harvester uses for each slug, with the slug's record count.

    Several talk ids can share a slug (re-uploads); the record with the
    smallest id as text is chosen, then the smallest ``interalId`` with
    nulls last. A null slug counts as one slug. Returns
    ``(slug, id, interalId, n_records)``.
    """
    pick = F.min(F.struct("id", F.col("interalId").isNull().alias("no_internal"), "interalId"))
    return (
        details.groupBy("slug")
        .agg(pick.alias("_c"), F.count(F.lit(1)).alias("n_records"))
        .select("slug", F.col("_c.id").alias("id"), F.col("_c.interalId").alias("interalId"), "n_records")
    )


def latest_per_key(df: DataFrame, key: str, newest: str, tie_break: str) -> DataFrame:
    """One row per ``key``: greatest ``newest``, then greatest ``tie_break``. Columns unchanged."""
    others = [c for c in df.columns if c not in (key, newest, tie_break)]
    best = F.max(F.struct(newest, tie_break, *others)).alias("_row")
    return df.groupBy(key).agg(best).select(key, "_row.*").select(*df.columns)


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``, for tables whose rows with an equal key are copies.

    Redelivered events repeat the whole row, so any row of a key will do.
    Spark groups by the key and keeps the first value of every other column,
    with a partial step before the shuffle that collapses copies within each
    task, so even a key with a huge number of copies sends one row per task.
    The other columns become results of that aggregate, so later filters on
    them stay above it instead of being copied into the earlier stages.
    """
    return df.dropDuplicates([key])
