"""Shuffle a table reproducibly into shards whose every slot can be computed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkshelf.llm.tables import numbered

ROUNDS = 6


def permuted(number: Column, rows: Column, seed: int) -> Column:
    """Where row ``number`` of ``rows`` stands after the shuffle: a permutation of 0 to rows - 1.

    A Feistel network permutes a grid of ``left`` times ``right`` cells, the
    smallest near-square that holds all rows. A number that lands outside the
    table goes through the network again until it is inside (cycle walking).
    Fewer than sqrt(rows) cells lie outside, so a walk of 64 steps ends for
    every table of up to 4,096 rows, and for larger ones but for a chance
    below rows ** -32; a walk that did not end would stop the job.
    """
    left = F.ceil(F.sqrt(rows)).cast("long")
    right = F.ceil(rows / left).cast("long")

    def turned(state: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        key = F.xxhash64(F.lit(seed), turn, F.when(even, state["r"]).otherwise(state["l"]))
        return F.struct(
            F.when(even, F.pmod(state["l"] + F.pmod(key, left), left)).otherwise(state["l"]).alias("l"),
            F.when(even, state["r"]).otherwise(F.pmod(state["r"] + F.pmod(key, right), right)).alias("r"),
        )

    def network(x: Column) -> Column:
        state = F.struct(((x - x % right) / right).cast("long").alias("l"), (x % right).alias("r"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), state, turned, lambda end: end["l"] * right + end["r"])

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(64)), network(number), lambda x, _: F.when(x < rows, x).otherwise(network(x)))
    return F.when(walked < rows, walked).otherwise(F.raise_error(F.lit("the shuffle did not end")).cast("long"))


def sharded(rows: DataFrame, order: Sequence[str], shards: int = 16, seed: int = 7) -> DataFrame:
    """Deal ``rows`` over shards 0 to ``shards`` - 1 in shuffled order.

    Adds ``shard`` and ``slot``, the row's place in its shard, counted from 0
    without gaps; columns of these names are replaced. Shard sizes differ by
    one row at most. The result depends only on the rows and the seed, if
    ``order`` tells the rows apart; rows that are equal in it may swap. Nulls
    in ``order`` are ordinary values, and an empty table stays empty.
    """
    placed = numbered(rows.drop("shard", "slot"), "_row", order)
    at = placed.withColumn("_at", permuted(F.col("_row"), F.col("_row_total"), seed))
    return (
        at.withColumn("shard", (F.col("_at") % shards).cast("int"))
        .withColumn("slot", ((F.col("_at") - F.col("_at") % shards) / shards).cast("long"))
        .drop("_at", "_row", "_row_total")
    )
