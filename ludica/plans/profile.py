"""Playtime profiling: per-game means, their logs, histograms, box plots, classes.

These are the numbers behind the exploration charts (histograms of mean
playtime, raw and on a log scale, and box plots with and without the games
whose mean reaches 2000 minutes).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.operators.quantiles import box_stats_columns
from ludica.session import checkpoint_root

TRIM_BELOW = 2000
PROFILE_COLUMNS = ["avg_playtime", "log_avg_playtime", "log_avg_trimmed"]


def playtime_profile(playtime: DataFrame, below: float = TRIM_BELOW) -> DataFrame:
    """Per game: mean minutes, its natural log, and the log masked at mean >= ``below``."""
    per_game = playtime.groupBy("item_id").agg(F.avg("playtime").alias("avg_playtime"))
    log_avg = F.when(F.col("avg_playtime") > 0, F.ln("avg_playtime"))
    return per_game.select(
        "item_id", "avg_playtime", log_avg.alias("log_avg_playtime"),
        F.when(F.col("avg_playtime") < below, log_avg).alias("log_avg_trimmed"))


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width bin counts of non-null ``column`` between its min and max.

    Bin k holds [lo, hi); the last bin also holds the maximum.  A constant
    column is widened by 0.5 on both sides.  Always ``bins`` rows, empty bins
    counting 0.  Only the one-row min/max aggregate is handed back to the tasks.
    """
    vals = df.select(F.col(column).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    rng = vals.agg(F.min("_v").alias("_mn"), F.max("_v").alias("_mx"))
    rng = rng.where(F.col("_mn").isNotNull()).select(
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"))
    rng = rng.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    # The range is one row: its two numbers reach every task as scalar subqueries.
    lo, w = rng.select("_lo").scalar(), rng.select("_w").scalar()
    # The quotient may be off by one next to an edge; the edges that are returned decide.
    b = F.floor((F.col("_v") - lo) / w).cast("int") + 1
    b = b + F.when(F.col("_v") >= lo + b * w, 1).when(F.col("_v") < lo + (b - 1) * w, -1).otherwise(0)
    counts = (vals.select(F.least(F.greatest(b, F.lit(1)), F.lit(bins)).alias("bin"))
                  .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    spine = rng.select("_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (spine.join(counts, "bin", "left")
                 .select(F.lit(column).alias("column"), F.col("bin").cast("int").alias("bin"),
                         (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lo"),
                         (F.col("_lo") + F.col("bin") * F.col("_w")).alias("hi"),
                         F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def playtime_histograms(profile: DataFrame, bins: int = 10) -> DataFrame:
    """Ten-bin histograms of the three profile columns, stacked."""
    return reduce(DataFrame.unionByName, [histogram(profile, c, bins) for c in PROFILE_COLUMNS])


def playtime_box_stats(profile: DataFrame) -> DataFrame:
    """Box-plot numbers for the log mean playtime, with and without the long games."""
    return box_stats_columns(profile, ["log_avg_playtime", "log_avg_trimmed"])


def playtime_clusters(profile: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """Playtime-length classes: k-means on the log mean playtime of each game.

    Classes are numbered 0..k-1 by increasing centre, so 0 is the shortest.
    Uses Spark ML's distributed k-means; only the k centres reach the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    # Stored: the training reads it in every pass, and the classes are joined to it.
    checkpoint_root(profile.sparkSession)
    data = profile.where(F.col("log_avg_playtime").isNotNull()).select("item_id", "avg_playtime", "log_avg_playtime").checkpoint(eager=True)
    vec = VectorAssembler(inputCols=["log_avg_playtime"], outputCol="features").transform(data)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="_c").fit(vec)
    centres = sorted((float(c[0]), i) for i, c in enumerate(model.clusterCenters()))
    lookup = profile.sparkSession.createDataFrame(
        [(i, rank, c) for rank, (c, i) in enumerate(centres)], "_c int, cluster int, centre double")
    return (model.transform(vec).join(F.broadcast(lookup), "_c")
                 .select("item_id", "avg_playtime", "log_avg_playtime", "cluster",
                         F.exp("centre").alias("centre_minutes")))
