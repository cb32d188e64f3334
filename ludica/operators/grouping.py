"""Group-wise selection operators: first row per key, argmax per key, top-k.

All of them aggregate partially before the shuffle, so a key holding a large
share of the rows never lands whole in one task:

* ``keep_first`` and ``argmax_per_group`` are ``min`` over a struct, a plain
  partial/final hash aggregate;
* ``top_k_per_group`` is ``row_number() <= k``, which Spark plans as a
  partial ``WindowGroupLimit`` before the exchange, so each map task ships at
  most ``k`` rows per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each key, the whole row with the smallest ``order`` tuple.

    ``order`` must make rows unique within a key (e.g. a line number);
    unlike ``dropDuplicates`` the kept row is deterministic.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("_row")
    return (df.groupBy(*keys).agg(F.min(packed).alias("_row"))
              .select(*keys, *[F.col("_row")[c].alias(c) for c in list(order) + rest])
              .select(*df.columns))


def argmax_per_group(df: DataFrame, keys: Sequence[str], best: Sequence[Column],
                     carry: Sequence[str]) -> DataFrame:
    """One row per key: the ``carry`` values of the row with the smallest ``best`` tuple.

    Build ``best`` so that the wanted row sorts first, e.g.
    ``[-minutes, user_id]`` for "most minutes, then smallest user".
    """
    names = [f"_b{i}" for i in range(len(best))]
    packed = F.struct(*[b.alias(n) for b, n in zip(best, names)],
                      *[F.col(c) for c in carry])
    return (df.groupBy(*keys).agg(F.min(packed).alias("_best"))
              .select(*keys, *[F.col("_best")[c].alias(c) for c in carry]))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked ``1..k`` within each key by ``order`` (which must be total)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k)
              .withColumn(rank_col, F.col(rank_col).cast("int")))


def with_distinct_count(groups: DataFrame, rows: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """``groups``, one row per ``keys``, with the number of distinct non-null values that ``column`` has in ``rows``.

    Several distinct counts in one aggregation make Spark copy every row once per count before the shuffle.
    Here each is an aggregation of its own, which shuffles a value once per group.
    """
    values = rows.select(*keys, column).distinct().groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(F.count(column).alias(name))
    same = reduce(and_, [groups[k].eqNullSafe(values[f"_k_{k}"]) for k in keys])
    return groups.join(values, same, "left").select(*groups.columns, F.coalesce(name, F.lit(0)).alias(name))


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row from 1 in a global total ``order`` without a one-task window.

    The frame is range-partitioned and sorted by ``order`` and checkpointed,
    which fixes its partitioning; per-partition offsets come from one count
    per partition (a table as long as the number of partitions, not of rows,
    so broadcasting it is safe), and each row's rank is its offset plus its
    position in the partition.
    """
    from ludica.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    # The input is materialised first so that the sampling pass of the range
    # partitioner and the sort itself do not each recompute its lineage.  A
    # unique tie-breaker makes every sort key distinct, so a value shared by
    # a large share of the rows is still split across range partitions.
    stored = df.checkpoint(eager=True).withColumn("_tie", F.monotonically_increasing_id())
    ordered = stored.orderBy(*order, F.col("_tie")).drop("_tie").checkpoint(eager=True)
    with_pos = ordered.withColumn("_pid", F.spark_partition_id()) \
                      .withColumn("_mono", F.monotonically_increasing_id())
    counts = with_pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                          F.min("_mono").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (with_pos.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid")
                    .withColumn(rank_col, (F.col("_off") + F.col("_mono") - F.col("_first") + 1))
                    .drop("_pid", "_mono", "_off", "_first"))
