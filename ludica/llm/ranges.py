"""Consecutive ranges of ids that hold a limited number of rows and bytes each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_BYTES = 1 << 24


def range_number(df: DataFrame, id_col: str, text_col: str, rows_per_range: int, bytes_per_range: int = RANGE_BYTES) -> Column:
    """A column that numbers ranges of an integer id in ascending order; a null id is in range -1.

    Rows are counted in the order of their ids, so gaps and clusters do no harm.
    A range ends after ``rows_per_range`` rows, or sooner where texts are long.
    Only a single text, or rows of one id, can exceed both limits.
    """
    share = F.greatest(F.lit(1 / rows_per_range), F.coalesce(F.octet_length(text_col), F.lit(0)) / bytes_per_range)
    sized = df.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), share.alias("share")) \
        .repartitionByRange("id").withColumn("part", F.spark_partition_id())
    # With the row itself, so that one that would overfill a range opens the next.
    so_far = F.sum("share").over(Window.partitionBy("part").orderBy("id").rowsBetween(Window.unboundedPreceding, 0))
    lows = sized.select("id", "part", F.ceil(so_far - 1e-6).alias("step")).groupBy("part", "step").agg(F.min("id").alias("low"))
    bounds = sorted({row.low for row in lows.select("low").collect()})
    if not bounds:
        return F.lit(-1).cast("long")
    table = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    jumps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(bounds).bit_length()))])
    # Binary search for the number of bounds up to the id.
    number = F.aggregate(jumps, F.lit(0), lambda at, jump: F.when(
        F.try_element_at(table, at + jump) <= F.col(id_col), at + jump).otherwise(at))
    return F.when(F.col(id_col).isNull(), -1).otherwise(number).cast("long")
