"""Helpers that every corpus operator shares: stored steps and gapless numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talkshelf.sources.storage import run_folder

#: Rows up to which a summary table may be copied to every executor.
BROADCAST_ROWS = 200_000


def stored(rows: DataFrame, step: str) -> DataFrame:
    """Write ``rows`` to a fresh shared folder and read them back.

    Later steps then start from files that outlive any executor, and the work
    above them runs once.
    """
    path = run_folder(rows.sparkSession, step)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _own_names(docs: DataFrame, needed: Sequence[str]) -> list[str]:
    return [c if c in needed else f"_own_{i}" for i, c in enumerate(docs.columns)]


def set_aside(docs: DataFrame, *needed: str) -> DataFrame:
    """``docs`` with reserved names for all columns but ``needed``.

    An operator can then add its columns, whatever else the table holds;
    ``taken_back`` gives the columns their names again.
    """
    return docs.toDF(*_own_names(docs, needed))


def taken_back(rows: DataFrame, docs: DataFrame, *needed: str) -> DataFrame:
    """Rows made from ``set_aside(docs, *needed)``, with the columns of ``docs`` alone."""
    return rows.select(*_own_names(docs, needed)).toDF(*docs.columns)


def small_side(summary: DataFrame, step: str) -> DataFrame:
    """Store a summary table; mark it for broadcast only if it is known to be small."""
    summary = stored(summary, step)
    return F.broadcast(summary) if summary.count() <= BROADCAST_ROWS else summary


def numbered(rows: DataFrame, name: str, order: Sequence[str], group: Sequence[str] = (), buckets: int = 1024) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``name``.

    The rows of a group are dealt over ``buckets`` by a hash of the ``order``
    columns, numbered inside each bucket in ``order`` and shifted by
    the size of the buckets before. So no task holds a whole group, and the
    same rows get the same numbers in every run. Column ``name``_total holds
    the number of rows in the group. ``group`` columns must not be null. The
    bucket sizes are dealt out by bucket again before the join, which would
    otherwise gather the rows by group.
    """
    total = f"{name}_total"
    keys = [*group, "_bucket"]
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    whole = Window.partitionBy(*group)
    sizes = (
        dealt.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(total, F.sum("_rows").over(whole))
        .withColumn("_before", F.sum("_rows").over(whole.orderBy("_bucket")) - F.col("_rows"))
        .drop("_rows")
        .repartition(*keys)
    )
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return dealt.withColumn("_place", place).join(sizes, keys).withColumn(name, F.col("_before") + F.col("_place") - 1).drop("_bucket", "_before", "_place")


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]"), "")), F.lit(0)).cast("long")


def unit_hash(seed: str, *columns: Column) -> Column:
    """A number in [0, 1) that depends on the seed and the columns only."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 53)) / F.lit(float(1 << 53))
