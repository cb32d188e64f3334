"""Joining rows with facts about their group, where one group may hold much of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is large if it has more than this share of all grouped rows, so there are fewer large groups than this.
LARGE = 10_000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, facts: list[str]) -> DataFrame:
    """``rows`` with the columns ``facts`` of their group, null where ``groups`` lacks it.

    ``groups`` has a row per text ``key``, with the number of its ``members``.  Large groups are
    fewer than ``LARGE`` and reach the rows by broadcast; their rows, and those with a null key, are
    then dealt out evenly in the join with all other groups.
    """
    total = groups.agg(F.sum("members")).first()[0] or 0
    is_large = F.col("members") * LARGE > total
    large = groups.where(is_large).select(F.col(key).alias("_large"), *(F.col(f).alias(f"_large_{f}") for f in facts))
    small = groups.where(~is_large).select(F.col(key).alias("_small"), *(F.col(f).alias(f"_small_{f}") for f in facts))
    found = rows.join(F.broadcast(large), rows[key] == large["_large"], "left")
    # A large group's rows need no partner any more: spread them by keys that no group has.
    spread = F.concat(F.lit("\0"), F.xxhash64(F.spark_partition_id(), *rows.columns))
    found = found.withColumn("_open", F.when(F.col("_large").isNull() & F.col(key).isNotNull(), F.col(key)).otherwise(spread))
    return found.join(small, F.col("_open") == F.col("_small"), "left").select(
        *rows.columns, *(F.coalesce(f"_large_{f}", f"_small_{f}").alias(f) for f in facts))
