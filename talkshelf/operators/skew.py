"""Joins whose output for one key is too large for one task.

A key can hold a large share of one side (one very long talk holds a tenth
of all cues) and also appear many times on the other (a tenth of all
lookups ask for that talk). A plain equi-join produces the whole
``rows x rows`` output of that key in one task, and adaptive execution
cannot help: it splits partitions that are large in *input* bytes, while
here the blow-up is in the output.

``spread_join`` measures, per key, the output it will produce and spreads
the keys whose output exceeds ``rows_per_task``: their rows on the larger
side are dealt over ``n`` salt values by row position, and their rows on
the smaller side are copied once per salt, so each salt yields about
``rows_per_task`` rows in its own task. Every row is still joined exactly
once; only where the work runs changes.

The table of spread keys is the ``max_hot_keys`` keys with the largest
output, so its size is bounded and it can be broadcast; keys past that bound
join as usual.

Both salted sides are hash-partitioned by ``(key, salt)`` into the
session's shuffle partition count. An explicit repartition is one adaptive
execution leaves alone: its partition coalescing looks only at input bytes,
and would otherwise merge the small inputs of a hot key back into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_TASK = 50_000
DEFAULT_MAX_HOT_KEYS = 10_000
# Salts per key: many small salts hash evenly over the shuffle partitions;
# past this many, more salts add copies without adding parallelism.
MAX_SALTS = 10_000
# Copies of a few row: this many, or so many that a key's copies number this
# many times its many rows. Then what is copied grows with the rows, and not
# with the output, which can grow with their square.
COPIES = 64
COPIES_PER_ROW = 4
# Array items that one task of ``hand_out`` gives out. Writers can hold a whole
# task's rows before they first look at their memory.
ITEMS_PER_TASK = 1_000_000
# Array items, and rows, that ``hand_out`` sends to every machine at most.
SHARED_ITEMS = 1_000_000
SHARED_ROWS = 1_000


def hot_keys(
    many: DataFrame,
    few: DataFrame | None,
    key: str,
    rows_per_task: int,
    max_hot_keys: int,
    few_weight: Column | None = None,
) -> DataFrame:
    """``(key, _n_salts)`` for the keys whose join output needs several tasks.

    The output of a key is its ``many`` rows times its ``few`` rows, each
    ``few`` row counted ``few_weight`` times when given (for example the
    size of an array that every joined row carries on). A key without ``few``
    rows counts as one, since a left join keeps its rows. Equally hot keys are
    ranked by key, so both sides of a join get the same list.
    """
    m = many.groupBy(key).agg(F.count(F.lit(1)).alias("_m"))
    if few is None:
        sized = m.withColumn("_f", F.lit(1))
    else:
        weight = F.lit(1) if few_weight is None else F.greatest(F.coalesce(few_weight, F.lit(1)), F.lit(1))
        sized = m.join(few.groupBy(key).agg(F.sum(weight).alias("_f")), key, "left").withColumn("_f", F.coalesce("_f", F.lit(1)))
    n = F.ceil((F.col("_m") * F.col("_f")) / F.lit(rows_per_task))
    if few_weight is not None:
        # Heavy few rows: one task copies them once per salt while each salt
        # produces _m / n heavy results; about sqrt(_m) salts balances both.
        n = F.least(n, F.ceil(F.sqrt(F.col("_m"))))
    else:
        n = F.least(n, F.greatest(F.lit(COPIES), F.ceil(F.lit(COPIES_PER_ROW) * F.col("_m") / F.col("_f"))))
    return (
        sized.select(key, F.least(n, F.col("_m"), F.lit(MAX_SALTS)).cast("int").alias("_n_salts"))
        .where(F.col("_n_salts") > 1)
        .orderBy(F.col("_n_salts").desc(), key)
        .limit(max_hot_keys)
    )


def spread_join(
    many: DataFrame,
    few: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    few_weight: Column | None = None,
    many_keys: DataFrame | None = None,
    few_unique: bool = False,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """Equi-join of ``many`` and ``few`` on ``key`` with hot keys spread over tasks.

    ``many`` is the side with more rows per hot key; ``how`` is ``inner`` or
    ``left`` (every ``many`` row kept). Each ``many`` row gets one salt and
    meets every ``few`` row of its key exactly once. A recomputed task must
    deal the same rows to the same salts, so the salt is either the row's
    position in its input (the default: stable when ``many`` is read straight
    from storage, and it spreads even identical rows) or, with ``salt_by``, a
    hash of those columns (stable after a shuffle too, where row order within
    a task can change between attempts). Returns ``key``, the
    other columns of ``many``, then those of ``few``.

    ``many_keys`` is an optional cheaper table with a ``key`` column whose
    rows per key stand in for those of ``many`` when sizing the salts (for
    example the raw edge table for enriched edges), so ``many`` is not
    computed twice. ``few_unique`` says ``few`` holds about one row per key,
    so salts are sized from ``many`` alone. The sizing only decides where
    work runs, never the result.
    """
    if how not in ("inner", "left"):
        raise ValueError("spread_join keeps every many row once: use inner or left")
    sizing = many if many_keys is None else many_keys.select(key)
    hot = F.broadcast(hot_keys(sizing, None if few_unique else few, key, rows_per_task, max_hot_keys, few_weight))
    deal = F.monotonically_increasing_id() if salt_by is None else F.xxhash64(*salt_by)
    salted_many = many.join(hot, key, "left").select(
        *many.columns,
        F.when(F.col("_n_salts").isNull(), F.lit(0))
        .otherwise(F.pmod(deal, F.col("_n_salts")))
        .cast("int")
        .alias("_salt"),
    )
    copies = F.when(F.col("_n_salts").isNull(), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.col("_n_salts") - 1)
    )
    salted_few = few.join(hot, key, "left").select(*few.columns, F.explode(copies).alias("_salt"))
    parts = int(many.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_many = salted_many.repartition(parts, key, "_salt")
    salted_few = salted_few.repartition(parts, key, "_salt")
    others = [c for c in few.columns if c != key]
    return salted_many.join(salted_few, [key, "_salt"], how).select(
        key, *[c for c in many.columns if c != key], *others
    )


def hand_out(
    many: DataFrame,
    few: DataFrame,
    key: str,
    size: str,
    salt_by: list[str],
    items_per_task: int = ITEMS_PER_TASK,
    shared_items: int = SHARED_ITEMS,
) -> DataFrame:
    """Left join that gives each short ``many`` row the ``few`` row of its key, which can be very long.

    ``size`` is the column of ``few`` with the number of items a row carries.
    Keys that give out more than ``items_per_task`` items are counted first.
    Their ``many`` rows are dealt evenly over as many tasks as that takes, and
    each machine gets one copy of their ``few`` rows. So neither the memory of
    a task nor the data moved grows with the number of copies given out. The
    rows sent to every machine hold ``shared_items`` items at most; all other
    keys go through ``spread_join``. Returns ``key``, the other columns of
    ``many``, then those of ``few`` without ``size``.
    """
    columns = [key, *[c for c in many.columns if c != key], *[c for c in few.columns if c not in (key, size)]]
    copies = many.groupBy(key).agg(F.count(F.lit(1)).alias("_m"))
    given = few.select(key, size).join(copies, key).withColumn("_given", F.col("_m") * F.col(size))
    shared, items, tasks = set(), 0, 0
    for row in given.where(F.col("_given") > items_per_task).orderBy(F.desc("_given"), key).limit(SHARED_ROWS).collect():
        if items + row[size] <= shared_items:
            shared.add(row[key])
            items += row[size]
            tasks += -(-row["_given"] // items_per_task)
    is_shared = F.coalesce(F.col(key).isin(*shared), F.lit(False))
    others, rest = (many.where(~is_shared), few.where(~is_shared)) if shared else (many, few)
    joined = spread_join(others, rest, key, how="left", few_weight=F.col(size), salt_by=salt_by).select(*columns)
    if not shared:
        return joined
    dealt = many.where(is_shared).repartition(tasks)
    return joined.unionByName(dealt.join(F.broadcast(few.where(is_shared)), key).select(*columns))
