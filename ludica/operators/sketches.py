"""Bounded-memory summaries: heavy hitters, distinct counts and quantiles.

* ``heavy_hitters`` keeps a Misra-Gries summary of at most ``counters``
  keys per partition (in Arrow batches, via ``mapInPandas``); summaries are
  mergeable, so the per-partition ones are summed by key in a normal
  aggregation.  Every estimate undercounts its key by at most
  ``N / (counters + 1)`` where N is the number of rows.
* distinct counts use HyperLogLog sketches (``hll_sketch_agg``);
* quantiles use Greenwald-Khanna (``percentile_approx``), whose rank error
  is at most ``1 / accuracy`` of the group size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _reduce(keys: np.ndarray, counts: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray]:
    """Misra-Gries reduction: keep at most m keys, subtracting the (m+1)-th count."""
    if len(keys) <= m:
        return keys, counts
    cut = np.partition(counts, len(counts) - m - 1)[len(counts) - m - 1]
    keep = counts > cut
    return keys[keep], counts[keep] - cut


def _summaries(key: str, m: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = np.array([], dtype=np.int64)
        counts = np.array([], dtype=np.int64)
        for pdf in batches:
            vc = pdf[key].dropna().astype(np.int64).value_counts()
            merged = pd.concat([pd.Series(counts, index=keys), vc]).groupby(level=0).sum()
            keys, counts = _reduce(merged.index.to_numpy(np.int64), merged.to_numpy(np.int64), m)
        yield pd.DataFrame({key: keys, "_count": counts})

    return summarize


def heavy_hitters(df: DataFrame, key: str, k: int = 10, counters: int = 2000) -> DataFrame:
    """The k most frequent non-null integer ``key`` values with estimated counts.

    Returns ``rank, <key>, estimate`` ranked by estimate descending, then key
    ascending.  Each estimate lies within ``N / (counters + 1)`` below the
    exact count.
    """
    summaries = df.select(key).mapInPandas(_summaries(key, counters), f"{key} long, _count long")
    merged = summaries.groupBy(key).agg(F.sum("_count").alias("estimate"))
    order: list[Column] = [F.col("estimate").desc(), F.col(key).asc()]
    top = merged.orderBy(*order).limit(k)
    # k rows after the limit, so an unpartitioned window is cheap here.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      key, F.col("estimate").cast("bigint").alias("estimate"))


def approx_distinct(col: str, rsd: float = 0.01) -> Column:
    """HyperLogLog estimate of distinct non-null values, relative standard deviation ``rsd``.

    The sketch of a group with few values is a short list, so many small groups need little memory.
    """
    registers = max(4, math.ceil(2 * math.log2(1.04 / rsd)))
    hashed = F.when(F.col(col).isNotNull(), F.xxhash64(col))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, registers)).cast("double")


def approx_median(col: str, accuracy: int = 10000) -> Column:
    """A value whose rank is within ``n / accuracy`` of the median rank."""
    return F.percentile_approx(col, 0.5, accuracy).cast("double")
