"""Per-game recommender features and the genre-indicator views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.functions import cap_value, safe_ratio

PLAYTIME_CAP = 12000


def review_sentiment_ratio(reviews: DataFrame) -> DataFrame:
    """positive / (positive + negative) per game; neutral-only games get no row.

    One pass over the reviews with two conditional counts (no self-join).
    """
    counts = (reviews.where(F.col("sentiment").isin(0, 2))
                     .groupBy("item_id")
                     .agg(F.count_if(F.col("sentiment") == 2).alias("positive"),
                          F.count_if(F.col("sentiment") == 0).alias("negative")))
    return counts.select("item_id",
                         safe_ratio("positive", F.col("positive") + F.col("negative"))
                         .alias("overall_review_sentiment"))


def normalized_playtime(playtime: DataFrame, cap: int = PLAYTIME_CAP) -> DataFrame:
    """log10 of the mean capped playtime per game, divided by its largest value.

    The global maximum is a scalar subquery (a partial/final aggregate whose
    one value is handed to every task), not an unpartitioned window, which
    would pull every game into one task.
    """
    per_game = (playtime.groupBy("item_id")
                        .agg(F.log10(F.avg(cap_value("playtime", cap))).alias("_a")))
    top = per_game.agg(F.max("_a")).scalar()
    return per_game.select("item_id", F.try_divide(F.col("_a"), top).alias("norm_average_playtime"))


def build_games_aux(reviews: DataFrame, playtime: DataFrame, cap: int = PLAYTIME_CAP) -> DataFrame:
    """Games having both features: sentiment ratio and normalised playtime."""
    return (review_sentiment_ratio(reviews)
            .join(normalized_playtime(playtime, cap), "item_id", "inner")
            .select("item_id", "overall_review_sentiment", "norm_average_playtime"))


def genre_sets(game_genres: DataFrame) -> DataFrame:
    """item_id -> sorted array of its distinct genres (binary string order)."""
    return (game_genres.where(F.col("genre").isNotNull())
                       .groupBy("item_id")
                       .agg(F.sort_array(F.collect_set("genre")).alias("genres")))


def item_features(game_genres: DataFrame, games_aux: DataFrame) -> DataFrame:
    """One vector per game with genres: genre set plus zero-filled sentiment and playtime."""
    aux = games_aux.select("item_id",
                           F.col("overall_review_sentiment").alias("sentiment"),
                           F.col("norm_average_playtime").alias("playtime"))
    return (genre_sets(game_genres).join(aux, "item_id", "left")
                                   .select("item_id", "genres",
                                           F.coalesce("sentiment", F.lit(0.0)).alias("sentiment"),
                                           F.coalesce("playtime", F.lit(0.0)).alias("playtime")))


def genre_indicator_matrix(game_genres: DataFrame) -> DataFrame:
    """Dense one-hot matrix: (item_id, genre, has_genre) for every game and every genre.

    The output is dense by definition (games x vocabulary).  The vocabulary
    reaches every task as one sorted array (a scalar subquery); each game's rows
    are then generated next to its own genre set, with no join and no shuffle of
    the product.
    """
    genres = game_genres.where(F.col("genre").isNotNull())
    vocabulary = genres.agg(F.sort_array(F.collect_set("genre"))).scalar()
    return (genre_sets(game_genres)
            .select("item_id", "genres", F.explode(vocabulary).alias("genre"))
            .select("item_id", "genre", F.array_contains("genres", F.col("genre")).alias("has_genre")))
