"""Players grouped by taste: k-means over the shares of their time that genres get."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludica.session import fresh_dir
from ludica.sources.staging import write_table

TRIES = 20


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def _cluster(points: DataFrame, k: int) -> DataFrame:
    """``points`` with their ``cluster``; all ``k`` clusters have members."""
    vectors = points.withColumn("vector", array_to_vector("point"))
    for seed in range(TRIES):
        # Points are distinct, so k random ones are k different first centres; the other start is better but may find fewer.
        start = "k-means||" if seed < TRIES // 2 else "random"
        model = KMeans(k=k, seed=seed, initMode=start, maxIter=300, tol=1e-8, featuresCol="vector", weightCol="users",
                       predictionCol="cluster").fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(vectors).drop("vector")
    raise RuntimeError(f"no division into {k} segments found; ask for fewer")


def player_segments(affinity: DataFrame, k: int = 8) -> DataFrame:
    """Per user: ``segment``, from 1 for the largest, and ``distance`` from the segment's mean taste.

    ``affinity`` has user_id, genre and share; a genre without a row counts 0.  Users of equal taste share a segment.
    With at most ``k`` different tastes, each is a segment of its own.  A taste has a number for each genre,
    so the genres are expected to be hundreds, not millions.
    """
    affinity = _stored(affinity.select("user_id", "genre", "share"), "affinity")
    genres = F.array(*(F.lit(row.genre) for row in affinity.select("genre").distinct().orderBy("genre").collect())).cast("array<string>")
    shares = F.map_from_entries(F.collect_list(F.struct("genre", "share")))
    users = affinity.groupBy("user_id").agg(shares.alias("shares")).select(
        "user_id", F.transform(genres, lambda genre: F.coalesce(F.try_element_at("shares", genre), F.lit(0.0))).alias("point"))
    users = _stored(users, "tastes")
    points = _stored(users.groupBy("point").agg(F.count(F.lit(1)).alias("users")), "distinct-tastes")
    if len(points.limit(k + 1).collect()) > k:
        points = _stored(_cluster(points, k), "clusters")
    else:
        points = points.withColumn("cluster", F.row_number().over(Window.orderBy("point")))

    # One row per cluster and genre: the mean over users, and then one row per cluster.
    total = points.groupBy("cluster").agg(F.sum("users").alias("members"))
    means = (points.select("cluster", "users", F.posexplode("point").alias("place", "share"))
                   .groupBy("cluster", "place").agg((F.sum(F.col("share") * F.col("users")) / F.sum("users")).alias("mean"))
                   .groupBy("cluster").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "mean"))), lambda m: m["mean"]).alias("centre")))
    segments = total.join(means, "cluster").select(
        "cluster", "centre", F.row_number().over(Window.orderBy(F.desc("members"), "cluster")).alias("segment"))
    apart = F.aggregate(F.zip_with("point", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, part: total + part)
    # At most k rows are broadcast.
    placed = points.join(F.broadcast(segments), "cluster").select("point", "segment", F.sqrt(apart).alias("distance"))
    return users.join(placed, "point").select("user_id", "segment", "distance")
