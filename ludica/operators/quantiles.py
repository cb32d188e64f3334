"""Exact quantiles and box-plot statistics without sorting the values.

A quantile lies between two order statistics.  Each is found by counting: the values of a group are
counted in equal steps of their range, the step that holds the wanted rank is divided again, and so on
until it holds a single value.  Every pass is one partial aggregation, whose result is as long as the
steps of the ranges still open, not as the values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludica.session import checkpoint_root

STEPS = 4096
#: Ranges that are sent to every task; more of them meet the values in a shuffled join.
BROADCAST_RANGES = 50_000


def _step(value: Column, low: Column, high: Column, steps: int) -> Column:
    """The step of the range from ``low`` to ``high`` that ``value`` is in; the two ends are never in the same one."""
    inside = F.least(F.greatest(F.floor((value - low) / (high - low) * steps), F.lit(0)), F.lit(steps - 1))
    return F.when(value == low, 0).when(value == high, steps - 1).otherwise(F.coalesce(inside, F.lit(0))).cast("int")


def _narrow(values: DataFrame, ranges: DataFrame, keys: list[str], steps: int) -> DataFrame:
    """The steps of ``ranges`` that hold a wanted rank, as ranges between their smallest and largest value."""
    open_ = ranges.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_n", "_low", "_high", "_below", "_ranks")
    within = F.col("_v").between(F.col("_low"), F.col("_high"))
    for k in keys:  # null is a group of its own
        within = within & values[k].eqNullSafe(open_[f"_k_{k}"])
    counted = (values.join(open_, within).groupBy(*keys, "_n", "_low", "_below", "_ranks", _step(F.col("_v"), F.col("_low"), F.col("_high"), steps).alias("_step"))
                     .agg(F.count(F.lit(1)).alias("_size"), F.min("_v").alias("_least"), F.max("_v").alias("_most")))
    so_far = F.sum("_size").over(Window.partitionBy(*keys, "_low").orderBy("_step")) - F.col("_size") + F.col("_below")
    placed = counted.withColumn("_first", so_far)
    ranks = F.filter("_ranks", lambda rank: (rank >= F.col("_first")) & (rank < F.col("_first") + F.col("_size")))
    return placed.withColumn("_found", ranks).where(F.size("_found") > 0).select(
        *keys, "_n", F.col("_least").alias("_low"), F.col("_most").alias("_high"), F.col("_first").alias("_below"), F.col("_found").alias("_ranks"))


def grouped_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                      probs: dict[str, float], steps: int = STEPS) -> DataFrame:
    """Linear-interpolation quantiles of non-null ``value`` per group.

    For probability ``p`` over ``n`` sorted values ``x_0..x_{n-1}``:
    position ``h = p·(n−1)``; result ``x_⌊h⌋ + (h − ⌊h⌋)·(x_⌈h⌉ − x_⌊h⌋)``.
    Returns one row per group with ``n`` and one column per entry of ``probs``.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("grouped_quantiles needs at least one key; add a constant column for one group")
    checkpoint_root(df.sparkSession)
    # Written once: every pass reads it.
    values = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull()).checkpoint(eager=True)
    pos = {name: F.lit(p) * (F.col("_n") - 1) for name, p in probs.items()}
    wanted = F.array_distinct(F.array(*[end(h) for h in pos.values() for end in (F.floor, F.ceil)]))
    ranges = (values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_low"), F.max("_v").alias("_high"))
                    .select(*keys, "_n", "_low", "_high", F.lit(0).cast("long").alias("_below"), wanted.alias("_ranks")).checkpoint(eager=True))
    while left := ranges.where("_low < _high").count():
        open_ = ranges.where("_low < _high")
        narrowed = _narrow(values, F.broadcast(open_) if left <= BROADCAST_RANGES else open_, keys, steps)
        ranges = ranges.where("_low = _high").unionByName(narrowed).checkpoint(eager=True)

    found = ranges.select(*keys, "_n", F.col("_low").alias("_v"), F.explode("_ranks").alias("_i"))
    aggs = []
    for name, h in pos.items():
        lo = F.max(F.when(F.col("_i") == F.floor(h), F.col("_v")))
        hi = F.max(F.when(F.col("_i") == F.ceil(h), F.col("_v")))
        aggs.append((lo + F.first(h - F.floor(h)) * (hi - lo)).alias(name))
    return found.groupBy(*keys, "_n").agg(*aggs).select(*keys, F.col("_n").alias("n"), *probs)


def box_stats(df: DataFrame, value: str, label: str | None = None) -> DataFrame:
    """Box-plot numbers of non-null ``value`` (see :func:`box_stats_columns`)."""
    out = box_stats_columns(df, [value])
    return out.drop("column") if label is None else out.withColumn("column", F.lit(label)) \
        .select("column", *[c for c in out.columns if c != "column"])


def box_stats_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Box-plot numbers of several columns in one pass, one row per column.

    Quartiles interpolate linearly; whiskers are the furthest values within
    1.5·IQR of the box, and never inside it (``whisker_lo <= q1``,
    ``whisker_hi >= q3``); outliers are the values beyond 1.5·IQR.  The
    columns are stacked into (column, value) rows so that each pass serves all.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("_v")) for c in columns]))
        .alias("_x")).select("_x.*").where(F.col("_v").isNotNull())
    # Materialised once: the quantile and whisker passes both read it.
    checkpoint_root(df.sparkSession)
    stacked = stacked.checkpoint(eager=True)
    q = grouped_quantiles(stacked, ["column"], "_v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    bounds = q.select("column", "n", "q1", "median", "q3",
                      (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    # One row per column: broadcasting the bounds is safe.
    stats = (stacked.join(F.broadcast(bounds.select("column", "_lo", "_hi")), "column")
                    .groupBy("column")
                    .agg(F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("_wlo"),
                         F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("_whi"),
                         F.count_if((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi")))
                          .alias("n_outliers")))
    return bounds.join(stats, "column").select(
        "column", F.col("n").cast("bigint").alias("n"), "q1", "median", "q3",
        F.least(F.col("_wlo"), F.col("q1")).alias("whisker_lo"),
        F.greatest(F.col("_whi"), F.col("q3")).alias("whisker_hi"),
        F.col("n_outliers").cast("bigint").alias("n_outliers"))
