"""Embedding columns as whole-number vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    entry = vector.cast("array<double>")
    return F.coalesce(~F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))), F.lit(False))


def whole(vector: Column, scale: int) -> Column:
    """Every entry times ``scale``, rounded down."""
    return F.transform(vector.cast("array<double>"), lambda c: F.floor(c * scale).cast("long"))


def of_one_length(rows: DataFrame, column: str = "x") -> tuple[DataFrame, int]:
    """The rows whose vector has the most common length (the longer one on a tie), and that length; 0 if there are none."""
    lengths = rows.groupBy(F.size(column).alias("length")).count().where("length > 0")
    first = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length = first["length"] if first else 0
    return rows.where((F.size(column) == length) & (F.size(column) > 0)), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """A column of vectors of one length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, length)
