"""Game tables that grow by deliveries of newly crawled records.

Every delivery has a name and its own partition in each table, which applying
it again replaces, so nothing is counted twice.  Beside its rows, a delivery keeps sums
per game; the recommender features of all games come from these sums, without
reading old plays and reviews again.

Tables below a store's folder: ``games``, ``game_genres``, ``playtime``,
``reviews``, ``games_aux``, and ``sums``, ``labels`` and ``erased`` for the work itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludica import schemas
from ludica.functions import cap_value, safe_ratio
from ludica.plans import clean, extract, sentiment
from ludica.plans.features import PLAYTIME_CAP
from ludica.sources.staging import exists, write_table

SUMS = T.StructType([T.StructField("item_id", T.LongType()),
                     *(T.StructField(c, T.LongType()) for c in ("positive", "negative", "minutes", "plays"))])
_SCHEMAS = {"playtime": schemas.PLAYTIME, "reviews": schemas.REVIEWS, "sums": SUMS}


class GameStore:
    """The game tables in one folder, which all executors reach."""

    def __init__(self, spark: SparkSession, path: str, scorer: sentiment.ScorerFactory, scorer_version: str | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        self.scorer, self.scorer_version = scorer, scorer_version

    def set_catalog(self, catalog: DataFrame) -> None:
        """Store the games and their genres, replacing earlier ones; deliveries are cleaned against them."""
        first = extract.first_listings(catalog)
        write_table(extract.games_from_listings(first), f"{self.path}/games", schemas.GAMES)
        write_table(extract.genres_from_listings(first), f"{self.path}/game_genres", schemas.GAME_GENRES)

    def read(self, table: str) -> DataFrame:
        """A stored table; those that grow also have the ``delivery`` of each row."""
        path = f"{self.path}/{table}"
        if table not in _SCHEMAS:
            return self.spark.read.parquet(path)
        schema = T.StructType([*_SCHEMAS[table].fields, T.StructField("delivery", T.StringType())])
        return self.spark.read.schema(schema).parquet(path) if exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _replace(self, rows: DataFrame, table: str, delivery: str) -> DataFrame:
        write_table(rows, f"{self.path}/{table}/delivery={delivery}", _SCHEMAS[table])
        return self.read(table).where(F.col("delivery") == delivery)

    def apply(self, delivery: str, reviews: DataFrame, libraries: DataFrame) -> DataFrame:
        """Merge crawled records into the tables and bring the features up to date; returns :meth:`changes`.

        ``delivery`` is a name of letters, digits, ``-`` and ``_``.  Plays that another delivery holds are not
        stored again; reviews count each time.  Texts that the scorer has labelled before are not scored again.  After a
        stop at any point, applying the delivery again completes it.
        """
        if not delivery.replace("-", "").replace("_", "").isalnum():
            raise ValueError(f"not a name for a delivery: {delivery!r}")
        games = self.read("games")
        reviews, libraries = self._without_erased(reviews), self._without_erased(libraries)
        plays = clean.clean_playtime(extract.extract_playtime(libraries), games).alias("new")
        others = self.read("playtime").where(F.col("delivery") != delivery).alias("old")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in ("user_id", "item_id", "playtime")]
        plays = self._replace(plays.join(others, same, "left_anti"), "playtime", delivery)
        labelled = sentiment.label_from_store(extract.extract_reviews(reviews), self.scorer, f"{self.path}/labels", self.scorer_version)
        judged = self._replace(clean.clean_reviews(labelled, games), "reviews", delivery)
        self._replace(self._sums(judged, plays), "sums", delivery)
        write_table(self._features(self.read("sums")), f"{self.path}/games_aux", schemas.GAMES_AUX)
        return self.changes(delivery)

    @staticmethod
    def _sums(reviews: DataFrame, plays: DataFrame) -> DataFrame:
        """What the features need of each game, in numbers that add up over deliveries."""
        counted = reviews.select("item_id", (F.col("sentiment") == 2).cast("long").alias("positive"), (F.col("sentiment") == 0).cast("long").alias("negative"),
                                 F.lit(0).alias("minutes"), F.lit(0).alias("plays"))
        played = plays.select("item_id", F.lit(0).alias("positive"), F.lit(0).alias("negative"), cap_value("playtime", PLAYTIME_CAP).alias("minutes"), F.lit(1).alias("plays"))
        return counted.unionByName(played).groupBy("item_id").agg(*(F.sum(c).alias(c) for c in SUMS.fieldNames()[1:]))

    @staticmethod
    def _features(sums: DataFrame) -> DataFrame:
        """The features of ``plans.features.build_games_aux`` from the sums of some deliveries."""
        total = sums.groupBy("item_id").agg(*(F.sum(c).alias(c) for c in SUMS.fieldNames()[1:]))
        total = total.withColumn("_a", F.log10(safe_ratio("minutes", "plays")))
        top = total.agg(F.max("_a")).scalar()
        return total.where("positive + negative > 0 and plays > 0").select(
            "item_id", safe_ratio("positive", F.col("positive") + F.col("negative")).alias("overall_review_sentiment"),
            F.try_divide(F.col("_a"), top).alias("norm_average_playtime"))

    def changes(self, delivery: str) -> DataFrame:
        """Every game with features: the two as they are, and as all deliveries but this one give them.

        Columns: item_id, sentiment_before, sentiment_after, playtime_before, playtime_after.
        """
        sums = self.read("sums")
        before = self._features(sums.where(F.col("delivery") != delivery)).toDF("item_id", "sentiment_before", "playtime_before")
        return self._features(sums).toDF("item_id", "sentiment_after", "playtime_after").join(before, "item_id", "left").select(
            "item_id", "sentiment_before", "sentiment_after", "playtime_before", "playtime_after")

    def erase_users(self, user_ids: DataFrame) -> DataFrame:
        """Remove the plays and reviews of users for good and bring the features up to date; returns ``games_aux``.

        ``user_ids`` has a column ``user_id``, compared as exact text; unknown ids change nothing.  Digests of the ids
        are kept, so that later deliveries leave these users out.  After a stop, erasing again completes it.
        """
        digests = user_ids.select(F.sha2("user_id", 256).alias("digest")).where("digest is not null").distinct()
        digests.join(self._erased(), "digest", "left_anti").write.mode("append").parquet(f"{self.path}/erased")
        for table in ("playtime", "reviews"):
            self._rewrite(self._without_erased(self.read(table)), table)
        reviews, plays = self.read("reviews"), self.read("playtime")
        deliveries = [r.delivery for r in self.read("sums").select("delivery").distinct().collect()]  # one for each delivery made
        for delivery in deliveries:
            of = F.col("delivery") == delivery
            self._replace(self._sums(reviews.where(of), plays.where(of)), "sums", delivery)
        write_table(self._features(self.read("sums")), f"{self.path}/games_aux", schemas.GAMES_AUX)
        return self.read("games_aux")

    def _erased(self) -> DataFrame:
        path = f"{self.path}/erased"
        return self.spark.read.schema("digest string").parquet(path) if exists(self.spark, path) else self.spark.createDataFrame([], "digest string")

    def _without_erased(self, rows: DataFrame) -> DataFrame:
        erased = self._erased()
        return rows.join(erased, F.sha2(rows["user_id"], 256) == erased["digest"], "left_anti")

    def _rewrite(self, rows: DataFrame, table: str) -> None:
        """Replace the partitions of ``table`` by ``rows``, which are read from it: Spark moves the new files in when all are written."""
        before, left = ({r.delivery for r in df.select("delivery").distinct().collect()} for df in (self.read(table), rows))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(f"{self.path}/{table}")
        for delivery in before - left:  # no row is left that could replace these
            self._replace(self.spark.createDataFrame([], _SCHEMAS[table]), table, delivery)
