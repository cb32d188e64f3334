"""Extraction: raw dumps -> flat typed tables (games, genres, plays, reviews).

None of these steps moves data to the driver.  ``games`` and ``game_genres``
share one aggregation that picks the first catalogue line per game id;
``playtime`` is one explode plus a distinct; ``flat_reviews`` is a pure
map-side flatten with no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.functions import parse_int_id, release_year, review_year
from ludica.operators.grouping import keep_first

_CATALOG_FIELDS = ["id", "app_name", "release_date", "genres"]


def catalog_listings(catalog: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Catalogue lines that describe a game: not all-null and with an integer id."""
    not_empty = (F.col("id").isNotNull() | F.col("app_name").isNotNull()
                 | F.col("release_date").isNotNull() | F.col("genres").isNotNull())
    return (catalog.select("line_no", *_CATALOG_FIELDS, *more)
                   .where(not_empty)
                   .withColumn("item_id", parse_int_id("id"))
                   .where(F.col("item_id").isNotNull()))


def first_listings(catalog: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """For each integer game id, its catalogue line with the lowest ``line_no``.

    Columns: item_id, line_no, app_name, release_date, genres and those named in ``more``.
    """
    listings = catalog_listings(catalog, more).select("item_id", "line_no", "app_name",
                                                      "release_date", "genres", *more)
    return keep_first(listings, ["item_id"], ["line_no"])


def games_from_listings(first: DataFrame) -> DataFrame:
    """``games``: item_id, item_name, year_release (0 when unknown)."""
    return first.select(
        F.col("item_id").cast("bigint").alias("item_id"),
        F.col("app_name").alias("item_name"),
        release_year("release_date").alias("year_release"),
    )


def genres_from_listings(first: DataFrame) -> DataFrame:
    """``game_genres``: distinct (item_id, genre) of each kept line, text exactly as listed."""
    return (first.select("item_id", F.explode(F.array_distinct("genres")).alias("genre"))
                 .where(F.col("genre").isNotNull()))


def extract_games(catalog: DataFrame) -> DataFrame:
    return games_from_listings(first_listings(catalog))


def extract_game_genres(catalog: DataFrame) -> DataFrame:
    return genres_from_listings(first_listings(catalog))


def extract_playtime(libraries: DataFrame) -> DataFrame:
    """Distinct (user_id, item_id, playtime) over every library entry.

    Entries with a null or non-integer item_id give no row; repeated records,
    repeated crawls with unchanged minutes and repeated entries collapse.
    """
    entries = libraries.select("user_id", F.explode("items").alias("e"))
    return (entries.select("user_id",
                           parse_int_id(F.col("e.item_id")).alias("item_id"),
                           F.col("e.playtime_forever").alias("playtime"))
                   .where(F.col("item_id").isNotNull())
                   .distinct())


def extract_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review element: user_id, item_id, recommend, review, year_review.

    Repeated records and repeated reviews are kept; a non-integer item_id
    becomes null; the text is copied unchanged.
    """
    flat = reviews.select("user_id", F.explode("reviews").alias("r"))
    return flat.select(
        "user_id",
        parse_int_id(F.col("r.item_id")).alias("item_id"),
        F.col("r.recommend").alias("recommend"),
        F.col("r.review").alias("review"),
        review_year(F.col("r.posted")).alias("year_review"),
    )
