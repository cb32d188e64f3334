"""User libraries: latest crawl per user and the questions asked of it.

A user may be crawled many times (one account holds a large share of all
records), and some records arrive late with an older ``crawled_at``.  The
latest crawl per user is found with a per-user ``max`` aggregate (partial
aggregation collapses the hot account on the map side) joined back on
``(user_id, crawled_at)``, a key that is not skewed.  A window partitioned by
user would instead ship every record of the hot account to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.functions import minutes_to_hours, parse_int_id, safe_ratio
from ludica.operators.grouping import rank_all


def latest_records(libraries: DataFrame) -> DataFrame:
    """The library records carrying each user's greatest ``crawled_at``."""
    latest = libraries.groupBy("user_id").agg(F.max("crawled_at").alias("crawled_at"))
    return libraries.join(latest, ["user_id", "crawled_at"], "left_semi")


def snapshot_entries(records: DataFrame) -> DataFrame:
    """Distinct (user, game, minutes, two-week minutes) entries of the given records."""
    e = records.select("user_id", "crawled_at", F.explode("items").alias("e"))
    return (e.select("user_id",
                     parse_int_id(F.col("e.item_id")).alias("item_id"),
                     F.col("e.playtime_forever").alias("playtime_forever"),
                     F.col("e.playtime_2weeks").alias("playtime_2weeks"),
                     "crawled_at")
             .where(F.col("item_id").isNotNull())
             .distinct())


def latest_library_snapshot(libraries: DataFrame) -> DataFrame:
    """Each user's entries from their most recent crawl (all records sharing that time).

    The latest records are hash-partitioned by user before the explode: one
    crawl of one library is bounded by the store's catalogue, so no partition
    is overloaded, and every per-user question asked of the snapshot
    (libraries, recommendations) then runs without a further shuffle.
    """
    return snapshot_entries(latest_records(libraries).repartition("user_id"))


def library_count_mismatch(libraries: DataFrame) -> DataFrame:
    """Records whose announced ``items_count`` differs from the listed entries."""
    n = F.coalesce(F.size("items"), F.lit(0)).cast("int")
    return (libraries.select("user_id", "crawled_at", "items_count", n.alias("n_items"))
                     .where(~F.col("items_count").eqNullSafe(F.col("n_items")))
                     .withColumn("diff", (F.col("items_count") - F.col("n_items")).cast("int")))


def owned_never_played(snapshot: DataFrame, games: DataFrame) -> DataFrame:
    """Per known game: current owners, owners who never played it, and their share."""
    per_owner = (snapshot.join(games.select("item_id"), "item_id", "left_semi")
                         .groupBy("item_id", "user_id")
                         .agg(F.count_if(F.col("playtime_forever") > 0).alias("_played")))
    # Never played: no entry of the owner for the game has minutes above 0;
    # entries with unknown minutes do not count as play on their own.
    unplayed = F.col("_played") == 0
    agg = per_owner.groupBy("item_id").agg(F.count(F.lit(1)).alias("owners"),
                                           F.count_if(unplayed).alias("unplayed"))
    return agg.select("item_id", F.col("owners").cast("bigint"), F.col("unplayed").cast("bigint"),
                      safe_ratio("unplayed", "owners").alias("unplayed_share"))


def user_library_stats(snapshot: DataFrame) -> DataFrame:
    """Per user of the snapshot: games owned, games played, minutes and whole hours."""
    per_game = snapshot.groupBy("user_id", "item_id").agg(
        F.max("playtime_forever").alias("_max"))
    agg = per_game.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("owned"),
        F.count_if(F.col("_max") > 0).alias("played"),
        F.coalesce(F.sum("_max"), F.lit(0)).cast("bigint").alias("minutes"))
    return agg.select("user_id", F.col("owned").cast("bigint"), F.col("played").cast("bigint"),
                      "minutes", minutes_to_hours("minutes").alias("hours"))


def recent_activity_by_game(snapshot: DataFrame, games: DataFrame) -> DataFrame:
    """Known games played in the last two weeks: players and minutes, ranked."""
    recent = (snapshot.where(F.col("playtime_2weeks") > 0)
                      .join(games.select("item_id"), "item_id", "left_semi")
                      .groupBy("item_id", "user_id")
                      .agg(F.max("playtime_2weeks").alias("_m")))
    agg = recent.groupBy("item_id").agg(F.count(F.lit(1)).cast("bigint").alias("players"),
                                        F.sum("_m").cast("bigint").alias("minutes_2weeks"))
    ranked = rank_all(agg, [F.col("minutes_2weeks").desc(), F.col("item_id").asc()])
    return (ranked.join(games.select("item_id", "item_name"), "item_id", "left")
                  .select(F.col("rank").cast("int").alias("rank"), "item_id", "item_name", "players", "minutes_2weeks"))
