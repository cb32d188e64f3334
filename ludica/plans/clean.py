"""Cleaning: short plays and facts about games absent from the catalogue.

Membership tests are semi and anti joins on ``item_id``.  Adaptive execution
broadcasts the game key set when its measured size is small and otherwise
runs a sort-merge join whose skewed partitions (a few very popular games)
it splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_MINUTES = 60


def _known(games: DataFrame) -> DataFrame:
    return games.select("item_id").where(F.col("item_id").isNotNull())


def clean_playtime(playtime: DataFrame, games: DataFrame, min_minutes: int = MIN_MINUTES) -> DataFrame:
    """Plays of at least ``min_minutes`` (or unknown minutes) of catalogued games."""
    long_enough = (F.col("playtime") >= min_minutes) | F.col("playtime").isNull()
    return playtime.where(long_enough).join(_known(games), "item_id", "left_semi") \
                   .select("user_id", "item_id", "playtime")


def clean_reviews(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Reviews of catalogued games; repeated rows stay repeated."""
    return reviews.join(_known(games), "item_id", "left_semi").select(*reviews.columns)


def orphan_fact_rows(playtime: DataFrame, reviews: DataFrame, games: DataFrame,
                     min_minutes: int = MIN_MINUTES) -> DataFrame:
    """Rows cleaning removes, by table and reason (always three rows).

    A short play of an unknown game counts once, as ``short_play``.
    """
    known = _known(games).withColumn("_known", F.lit(True))
    plays = (playtime.select("item_id", "playtime")
                     .join(known, "item_id", "left")
                     .select(F.when(F.col("playtime") < min_minutes, "short_play")
                              .when(F.col("_known").isNull(), "unknown_game")
                              .alias("reason"))
                     .where(F.col("reason").isNotNull())
                     .groupBy("reason").count())
    revs = (reviews.select("item_id").join(known, "item_id", "left")
                   .where(F.col("_known").isNull())
                   .groupBy().count()
                   .select(F.lit("unknown_game").alias("reason"), "count"))
    spark = playtime.sparkSession
    frame = spark.createDataFrame([("playtime", "short_play"), ("playtime", "unknown_game"),
                                   ("reviews", "unknown_game")], "table string, reason string")
    found = plays.select(F.lit("playtime").alias("table"), "reason", "count") \
                 .unionByName(revs.select(F.lit("reviews").alias("table"), "reason", "count"))
    return (frame.join(found, ["table", "reason"], "left")
                 .select("table", "reason", F.coalesce("count", F.lit(0)).cast("bigint").alias("n_rows")))
