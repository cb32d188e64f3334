"""Tables that a job writes for itself in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ludica.session import checkpoint_root


def shared_path(spark, name: str) -> str:
    """A new path below ``spark.checkpoint.dir``, which every executor reaches."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The written table cuts the lineage: a lost executor costs no recomputation,
    and several readers share one computation.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
