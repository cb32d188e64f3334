"""The bundle of game tables every query reads, built lazily from the dumps.

``GameTables.from_dumps`` wires the whole lineage (extract -> label -> clean
-> features) as lazy DataFrames: nothing runs until a query's result is
computed, and each query only pulls in the branches it needs.
``GameTables.from_warehouse`` reads the same tables stored by the batch
build, so queries can run on precomputed labels and features instead.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ludica.plans import clean, extract, features, library, sentiment
from ludica.sources import dumps
from ludica.sources.staging import exists


@dataclass
class GameTables:
    spark: SparkSession
    root: str | None = None
    scorer: sentiment.ScorerFactory = sentiment.letter_count_scorer
    stored: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_dumps(cls, spark: SparkSession, root: str,
                   scorer: sentiment.ScorerFactory = sentiment.letter_count_scorer) -> "GameTables":
        return cls(spark, root, scorer)

    @classmethod
    def from_warehouse(cls, spark: SparkSession, path: str) -> "GameTables":
        """The tables that the batch build stored at ``path``, with those of its stages that answer more questions."""
        names = ["games", "game_genres", "playtime", "reviews", "games_aux"]
        stored = {n: spark.read.parquet(os.path.join(path, n)) for n in names}
        for name, stage in (("raw_playtime", "playtime_raw"), ("flat_reviews", "reviews_flat"), ("labelled_reviews", "reviews_labelled")):
            if exists(spark, os.path.join(path, "stages", stage)):
                stored[name] = spark.read.parquet(os.path.join(path, "stages", stage))
        return cls(spark, None, sentiment.letter_count_scorer, stored)

    # raw dumps -----------------------------------------------------------
    def _root(self) -> str:
        if self.root is None:
            raise ValueError("this question needs the raw dumps, and only stored tables were given")
        return self.root

    @cached_property
    def catalog(self) -> DataFrame:
        return dumps.read_catalog(self.spark, self._root())

    @cached_property
    def user_reviews(self) -> DataFrame:
        return dumps.read_reviews(self.spark, self._root())

    @cached_property
    def user_libraries(self) -> DataFrame:
        return dumps.read_libraries(self.spark, self._root())

    @cached_property
    def library_snapshot(self) -> DataFrame:
        """Each user's entries from their most recent crawl."""
        fields = ("item_id", "playtime_forever", "playtime_2weeks")
        return library.latest_library_snapshot(dumps.read_libraries(self.spark, self._root(), fields))

    # extracted tables ----------------------------------------------------
    @cached_property
    def first_listings(self) -> DataFrame:
        return extract.first_listings(self.catalog)

    @cached_property
    def games(self) -> DataFrame:
        if "games" in self.stored:
            return self.stored["games"]
        return extract.games_from_listings(self.first_listings)

    @cached_property
    def game_genres(self) -> DataFrame:
        if "game_genres" in self.stored:
            return self.stored["game_genres"]
        return extract.genres_from_listings(self.first_listings)

    @cached_property
    def raw_playtime(self) -> DataFrame:
        if "raw_playtime" in self.stored:
            return self.stored["raw_playtime"]
        return extract.extract_playtime(dumps.read_libraries(self.spark, self._root(), dumps.PLAY_FIELDS))

    @cached_property
    def flat_reviews(self) -> DataFrame:
        if "flat_reviews" in self.stored:
            return self.stored["flat_reviews"]
        return extract.extract_reviews(dumps.read_reviews(self.spark, self._root(), dumps.REVIEW_FIELDS))

    @cached_property
    def labelled_reviews(self) -> DataFrame:
        if "labelled_reviews" in self.stored:
            return self.stored["labelled_reviews"]
        return sentiment.label_sentiment(self.flat_reviews, self.scorer)

    # cleaned tables ------------------------------------------------------
    @cached_property
    def playtime(self) -> DataFrame:
        if "playtime" in self.stored:
            return self.stored["playtime"]
        return clean.clean_playtime(self.raw_playtime, self.games)

    @cached_property
    def reviews(self) -> DataFrame:
        if "reviews" in self.stored:
            return self.stored["reviews"]
        return clean.clean_reviews(self.labelled_reviews, self.games)

    # features ------------------------------------------------------------
    @cached_property
    def games_aux(self) -> DataFrame:
        if "games_aux" in self.stored:
            return self.stored["games_aux"]
        return features.build_games_aux(self.reviews, self.playtime)

    @cached_property
    def item_features(self) -> DataFrame:
        return features.item_features(self.game_genres, self.games_aux)
