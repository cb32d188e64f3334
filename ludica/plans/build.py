"""Batch build: raw dumps -> stored game tables -> stored service answers.

Every stage writes its own folder under the warehouse path with
``overwrite``; Spark's commit protocol only marks a folder complete
(``_SUCCESS``) once all of its files are in place.  On a rerun with
``resume=True`` a stage is reused only if it is complete and newer than
every input it was built from (make-style), and is redone otherwise, so a
stop at any point never leaves a stage appended twice and changed dumps
are never mixed with stale stages.  Later stages
read the stored tables of earlier ones, which also cuts the lineage that a
lost executor would otherwise have to recompute; the labelled reviews in
particular are scored once and then only read.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica import schemas
from ludica.plans import analytics, clean, extract, features, recommend, recover, sentiment
from ludica.plans.quality import check_foreign_key, check_primary_key
from ludica.plans.tables import GameTables
from ludica.sources import dumps
from ludica.sources.staging import changed_at, exists, write_table

FINAL_TABLES = ["games", "game_genres", "playtime", "reviews", "games_aux"]


class KeyViolation(ValueError):
    """A primary or foreign key check failed; nothing was stored."""


def _fresh(spark: SparkSession, path: str, inputs: list[str]) -> bool:
    done = changed_at(spark, os.path.join(path, "_SUCCESS"))
    if done is None:
        return False
    stamps = [changed_at(spark, i) for i in inputs]
    return all(t is not None and t <= done for t in stamps)


def _stage(spark: SparkSession, path: str, build: Callable[[], DataFrame], schema, resume: bool,
           inputs: list[str]) -> DataFrame:
    if not (resume and _fresh(spark, path, inputs)):
        write_table(build(), path, schema)
    return spark.read.parquet(path)


def check_games_keys(games: DataFrame, game_genres: DataFrame) -> None:
    """Raise :class:`KeyViolation` on a null or repeated games.item_id or an unknown genre game."""
    bad_pk = check_primary_key(games, ["item_id"]).limit(1).count()
    if bad_pk:
        raise KeyViolation("games.item_id must be non-null and unique")
    bad_fk = check_foreign_key(game_genres, games, "item_id").limit(1).count()
    if bad_fk:
        raise KeyViolation("game_genres.item_id must exist in games")


def _counts(spark: SparkSession, base: str, names: list[str]) -> DataFrame:
    parts = [spark.read.parquet(os.path.join(base, n)).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(n).alias("table"), F.col("n_rows").cast("bigint")) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_warehouse(spark: SparkSession, root: str, path: str,
                   scorer: sentiment.ScorerFactory = sentiment.letter_count_scorer) -> DataFrame:
    """Store games, game_genres, playtime and reviews (labelled, uncleaned) as typed tables.

    The games keys are checked before anything is written; a violation
    raises and stores nothing.  A rerun replaces the tables.
    """
    t = GameTables.from_dumps(spark, root, scorer)
    games, genres = t.games, t.game_genres
    check_games_keys(games, genres)
    write_table(games, os.path.join(path, "games"), schemas.GAMES)
    write_table(genres, os.path.join(path, "game_genres"), schemas.GAME_GENRES)
    write_table(t.raw_playtime, os.path.join(path, "playtime"), schemas.PLAYTIME)
    write_table(t.labelled_reviews, os.path.join(path, "reviews"), schemas.REVIEWS)
    return _counts(spark, path, ["games", "game_genres", "playtime", "reviews"])


def _record_scorer(spark: SparkSession, path: str, name: str) -> str:
    """Store the scorer's name at ``path``, unless it is there: whatever depends on the file is then redone."""
    if not (exists(spark, os.path.join(path, "_SUCCESS")) and [r.name for r in spark.read.parquet(path).collect()] == [name]):
        write_table(spark.range(1).select(F.lit(name).alias("name")), path)
    return path


def build_from(spark: SparkSession, source: dumps.Dumps, path: str, scorer: sentiment.ScorerFactory,
               resume: bool = True, scorer_version: str | None = None, complete: bool = False) -> None:
    """Build the five final tables from ``source`` into ``path``.

    Stages: listings, playtime_raw, reviews_flat -> games, game_genres ->
    reviews_labelled -> playtime (clean) -> reviews (clean) -> games_aux.  Labels
    are kept for each scorer and text (:func:`ludica.plans.sentiment.label_from_store`).
    With ``complete``, games that the catalogue lacks are added to ``games``, in this build and in all later ones
    at ``path``.
    """
    def p(name: str) -> str:
        return os.path.join(path, "stages", name) if name not in FINAL_TABLES else os.path.join(path, name)

    files = source.files
    listings = _stage(spark, p("listings"), lambda: extract.first_listings(source.catalog), None, resume,
                      [files[dumps.CATALOG]])
    raw_play = _stage(spark, p("playtime_raw"), lambda: extract.extract_playtime(source.libraries),
                      schemas.PLAYTIME, resume, [files[dumps.LIBRARIES]])
    flat = _stage(spark, p("reviews_flat"), lambda: extract.extract_reviews(source.reviews),
                  schemas.FLAT_REVIEWS, resume, [files[dumps.REVIEWS]])
    catalogued, origins = extract.games_from_listings(listings), [p("listings")]
    if complete or exists(spark, os.path.join(p("missing_games"), "_SUCCESS")):
        missing = _stage(spark, p("missing_games"), lambda: recover.missing_games(source.game_names, raw_play, flat, catalogued), None,
                         resume, [p("listings"), p("playtime_raw"), p("reviews_flat")])
        catalogued, origins = recover.complete_games(catalogued, missing), [*origins, p("missing_games")]
    games = _stage(spark, p("games"), lambda: catalogued, schemas.GAMES, resume, origins)
    genres = _stage(spark, p("game_genres"), lambda: extract.genres_from_listings(listings),
                    schemas.GAME_GENRES, resume, [p("listings")])
    check_games_keys(games, genres)
    version = scorer_version or sentiment.scorer_key(scorer)
    named = _record_scorer(spark, p("scorer"), version)
    labelled = _stage(spark, p("reviews_labelled"),
                      lambda: sentiment.label_from_store(flat, scorer, p("labels"), version),
                      schemas.REVIEWS, resume, [p("reviews_flat"), named])
    plays = _stage(spark, p("playtime"), lambda: clean.clean_playtime(raw_play, games),
                   schemas.PLAYTIME, resume, [p("playtime_raw"), p("games")])
    reviews = _stage(spark, p("reviews"), lambda: clean.clean_reviews(labelled, games),
                     schemas.REVIEWS, resume, [p("reviews_labelled"), p("games")])

    def games_aux() -> DataFrame:
        aux = features.build_games_aux(reviews, plays)
        if check_foreign_key(aux, games, "item_id").limit(1).count():
            raise KeyViolation("games_aux.item_id must exist in games")
        return aux

    _stage(spark, p("games_aux"), games_aux, schemas.GAMES_AUX, resume, [p("playtime"), p("reviews")])


def build_game_tables(spark: SparkSession, root: str, path: str,
                      scorer: sentiment.ScorerFactory = sentiment.letter_count_scorer,
                      resume: bool = True, scorer_version: str | None = None) -> DataFrame:
    """Run the whole build from the Parquet dumps below ``root`` and report the rows of the five final tables."""
    build_from(spark, dumps.stored_dumps(spark, root), path, scorer, resume, scorer_version)
    return _counts(spark, path, FINAL_TABLES)


def recover_missing_games(spark: SparkSession, root: str, path: str,
                          scorer: sentiment.ScorerFactory = sentiment.letter_count_scorer,
                          scorer_version: str | None = None) -> DataFrame:
    """Complete the game tables at ``path`` by the games that the catalogue lacks, and list these.

    Plays and reviews are cleaned again against the completed table.  A rerun lists the same games and adds none twice.
    """
    build_from(spark, dumps.stored_dumps(spark, root), path, scorer, True, scorer_version, complete=True)
    return spark.read.parquet(os.path.join(path, "stages", "missing_games"))


def build_from_raw_files(spark: SparkSession, catalog: str, reviews: str, libraries: str, path: str,
                         scorer: sentiment.ScorerFactory, resume: bool = True,
                         scorer_version: str | None = None) -> DataFrame:
    """Build the game tables from the crawler's line files; every game with its genres and recommender features.

    ``catalog`` holds JSON lines, ``reviews`` and ``libraries`` hold Python literals.  The first line of a game id
    counts.  Genres are sorted, and an empty list where a game has none; the two features are null where
    the game lacks either.
    """
    build_from(spark, dumps.raw_dumps(spark, catalog, reviews, libraries), path, scorer, resume, scorer_version)
    games, genres, aux = (spark.read.parquet(os.path.join(path, n)) for n in ("games", "game_genres", "games_aux"))
    return (games.join(features.genre_sets(genres), "item_id", "left").join(aux, "item_id", "left")
                 .select("item_id", "item_name", "year_release",
                         F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
                         "overall_review_sentiment", "norm_average_playtime"))


def answer_tables(t: GameTables) -> dict[str, DataFrame]:
    """Every service answer, for all keys, with default parameters."""
    return {
        "top_year_for_genre": analytics.top_year_for_genre(t),
        "top_user_for_genre": analytics.top_user_for_genre(t),
        "user_hours_by_year_map": analytics.user_hours_by_year_map(t),
        "most_recommended": analytics.most_recommended(t),
        "least_recommended": analytics.least_recommended(t),
        "sentiment_by_year": analytics.sentiment_by_year(t),
        "similar_items": recommend.similar_items(t.item_features, t.games),
    }


def publish_answer_tables(spark: SparkSession, warehouse: str, path: str) -> DataFrame:
    """Compute every answer table from the stored game tables and store it under ``path``."""
    t = GameTables.from_warehouse(spark, warehouse)
    answers = answer_tables(t)
    for name, df in answers.items():
        write_table(df, os.path.join(path, name))
    return _counts(spark, path, list(answers))
