"""Exact deduplication of a growing folder of documents by a stateful stream.

The stream keeps one entry per distinct text for ever: digest, number of rows,
and id and place (file and row) of the row that stays.  The entries live in
RocksDB state on disk.  Hits are then compared in full, so that texts with the
same digest are not taken for equal.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.llm.columns import fold_case
from ludica.llm.storage import stored

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Else each of many small state partitions reserves megabytes of disk in advance.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def _state_on_disk(spark: SparkSession):
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _normal(text: Column) -> Column:
    return fold_case(F.coalesce(text, F.lit("")))


def update(spark: SparkSession, path: str, work: str, id_col: str = "doc_id", text_col: str = "text",
           digest: Callable[[Column], Column] = _digest) -> tuple[DataFrame, DataFrame]:
    """Take in all files at ``path`` that ``work`` hasn't seen; earlier ones are kept in its state.

    Returns all rows seen (id, place, digest) and, by digest, the number of rows
    and the row that stays.  ``work`` is a folder on shared storage that belongs
    to this stream; after a stop, a call with the same folder goes on from there.
    """
    schema = spark.read.parquet(path).schema
    # Streams take a folder or a pattern; this pattern matches the path alone, file or folder.
    rows = spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]").select(
        F.col(id_col).alias("id"), F.struct("_metadata.file_path", "_metadata.row_index").alias("place"),
        digest(_normal(F.col(text_col))).alias("digest"))
    seen_path, state_path = f"{work}/seen", f"{work}/groups"
    with _state_on_disk(spark):
        rows.writeStream.format("parquet").option("path", seen_path).option("checkpointLocation", f"{work}/seen-progress") \
            .trigger(availableNow=True).start().awaitTermination()
        seen = spark.readStream.schema(rows.schema).parquet(seen_path)
        groups = seen.groupBy("digest").agg(F.count("*").alias("size"), F.max(F.struct("id", "place")).alias("keeper"))
        groups.writeStream.outputMode("update").option("checkpointLocation", f"{work}/groups-progress") \
            .foreachBatch(lambda batch, number: batch.write.mode("overwrite").parquet(f"{state_path}/batch={number}")) \
            .trigger(availableNow=True).start().awaitTermination()
    latest = spark.read.schema(f"{groups._jdf.schema().toDDL()}, batch long").parquet(state_path) \
        .groupBy("digest").agg(F.max_by(F.struct("size", "keeper"), "batch").alias("last")).select("digest", "last.*")
    return spark.read.schema(rows.schema).parquet(seen_path), latest


def deduplicate(spark: SparkSession, path: str, work: str, id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] = _digest) -> DataFrame:
    """One row per row at ``path``: id, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Texts are equal when identical after A-Z is lower-cased; null equals the empty
    text.  The row with the largest id stays, among repeated ids the one in the
    last place; a null id is the smallest.
    """
    seen, groups = update(spark, path, work, id_col, text_col, digest)
    repeated = groups.where("size > 1").select("digest", F.col("keeper.place").alias("keeper_place"))
    texts = spark.read.parquet(path).select(F.struct("_metadata.file_path", "_metadata.row_index").alias("place"),
                                            F.col(id_col).alias("id"), _normal(F.col(text_col)).alias("text"))
    hits = stored(texts.withColumn("digest", digest(F.col("text"))).join(repeated, "digest"), "equal-digests")
    first = hits.where("place = keeper_place").select("digest", F.col("text").alias("keeper_text"))
    differ = hits.join(first, "digest").where("text != keeper_text").select("digest").distinct()

    found = seen.join(groups, "digest").select("id", "place", "digest", "keeper", F.col("size").alias("group_size"))
    if not differ.isEmpty():
        # Different texts share a digest: group these by the texts themselves.
        mixed = hits.join(differ, "digest", "left_semi").select("id", "place", "digest", "text")
        apart = mixed.groupBy("text").agg(F.count("*").alias("group_size"), F.max(F.struct("id", "place")).alias("keeper"))
        found = found.join(differ, "digest", "left_anti").unionByName(
            mixed.join(apart, "text").select("id", "place", "digest", "keeper", "group_size"))
    return found.select(F.col("id").alias(id_col), F.col("keeper.id").alias("keep_id"), "group_size",
                        (F.col("place") == F.col("keeper.place")).alias("kept"), "digest")
