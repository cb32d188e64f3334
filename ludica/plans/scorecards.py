"""Answers that set reviews, plays and the catalogue against each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludica.functions import parse_int_id, safe_ratio
from ludica.operators.grouping import top_k_per_group


def _positive_share(positive: str, negative: str) -> Column:
    return safe_ratio(positive, F.col(positive) + F.col(negative))


def developer_scorecard(listings: DataFrame, playtime: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per developer: games, games played, players, minutes, reviews and their positive share.

    ``listings`` has each game's first catalogue line with its ``developer``; null is a developer too.  Plays
    and reviews are summed up per game first, so only distinct players are counted per developer.
    """
    plays = playtime.groupBy("item_id").agg(F.lit(1).alias("games_played"), F.coalesce(F.sum("playtime"), F.lit(0)).alias("minutes"))
    judged = reviews.groupBy("item_id").agg(F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("sentiment") == 2).alias("positive"),
                                            F.count_if(F.col("sentiment") == 0).alias("negative"))
    makers = listings.select("item_id", "developer")
    sums = ["games", "games_played", "players", "minutes", "reviews", "positive", "negative"]
    per_game = makers.join(plays, "item_id", "left").join(judged, "item_id", "left") \
                     .withColumns({"games": F.lit(1), "players": F.lit(0)}).select("developer", *sums)
    players = (playtime.join(makers, "item_id").select("developer", "user_id").distinct()
                       .select("developer", *(F.lit(int(c == "players")).alias(c) for c in sums)))
    total = per_game.unionByName(players).groupBy("developer").agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in sums))
    return total.select("developer", *sums[:5], _positive_share("positive", "negative").alias("positive_share"))


def player_review_sentiment(reviews: DataFrame, playtime: DataFrame, games: DataFrame) -> DataFrame:
    """Per game: the positive share of all reviews, and of those whose author played the game."""
    players = playtime.select("user_id", "item_id", F.lit(True).alias("_player")).distinct()
    marked = reviews.select("user_id", "item_id", "sentiment").join(players, ["user_id", "item_id"], "left")
    player, positive, negative = F.col("_player").isNotNull(), F.col("sentiment") == 2, F.col("sentiment") == 0
    found = marked.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(player).alias("player_reviews"),
        F.count_if(positive).alias("_p"), F.count_if(negative).alias("_n"),
        F.count_if(player & positive).alias("_pp"), F.count_if(player & negative).alias("_pn"))
    return found.join(games.select("item_id", "item_name"), "item_id", "left").select(
        "item_id", "item_name", "reviews", "player_reviews", _positive_share("_p", "_n").alias("positive_share"),
        _positive_share("_pp", "_pn").alias("player_positive_share"))


def weekly_play_growth(libraries: DataFrame, games: DataFrame) -> DataFrame:
    """Per week (its Monday, UTC) and game: players who added minutes since their earlier crawls, and the minutes.

    A gain is what a crawl shows beyond the most minutes of all the user's earlier crawls of the game; the earliest
    crawl has none.  Crawls of one user and game are few distinct times, also for an account crawled very often,
    as equal minutes are dropped first: only the first time at which a number of minutes is seen can bring a gain.
    """
    entries = libraries.select("user_id", "crawled_at", F.explode("items").alias("e")).select(
        "user_id", parse_int_id(F.col("e.item_id")).alias("item_id"), F.col("e.playtime_forever").alias("minutes"), "crawled_at")
    seen = (entries.where("item_id is not null and minutes is not null").join(games.select("item_id"), "item_id", "left_semi")
                   .groupBy("user_id", "item_id", "minutes").agg(F.min("crawled_at").alias("crawled_at"))
                   .groupBy("user_id", "item_id", "crawled_at").agg(F.max("minutes").alias("minutes")))
    # Sorted by time, each struct holds the most minutes so far and the gains.
    steps = F.array_sort(F.collect_list(F.struct("crawled_at", "minutes")))
    start = F.struct(F.get("steps", F.lit(0))["minutes"].alias("most"), F.array().cast("array<struct<week:date,minutes:bigint>>").alias("gains"))

    def add(state: Column, step: Column) -> Column:
        gain = F.array(F.struct(F.trunc(step["crawled_at"].cast("date"), "week").alias("week"),
                                (step["minutes"] - state["most"]).cast("bigint").alias("minutes")))
        more = step["minutes"] > state["most"]
        return F.struct(F.greatest(state["most"], step["minutes"]).alias("most"),
                        F.when(more, F.concat(state["gains"], gain)).otherwise(state["gains"]).alias("gains"))

    gains = (seen.groupBy("user_id", "item_id").agg(steps.alias("steps"))
                 .select("user_id", "item_id", F.explode(F.aggregate("steps", start, add)["gains"]).alias("g"))
                 .groupBy("user_id", "item_id", F.col("g.week").alias("week")).agg(F.sum("g.minutes").alias("minutes")))
    found = gains.groupBy("week", "item_id").agg(F.count(F.lit(1)).alias("players"), F.sum("minutes").alias("minutes"))
    return found.join(games.select("item_id", "item_name"), "item_id", "left").select("week", "item_id", "item_name", "players", "minutes")


def game_review_keywords(flat_reviews: DataFrame, games: DataFrame, k: int = 10) -> DataFrame:
    """For every game, up to ``k`` words that its reviewers use more than those of other games.

    A word's score is n * ln((n / N) / (m / M)): n of the game's N reviewers use it, and m of M over all games.
    Words are runs of letters in lower case.  Reviewers count once however often they repeat a word.
    """
    known = flat_reviews.join(games.select("item_id"), "item_id", "left_semi").select("item_id", "user_id", "review")
    authors = known.select("item_id", "user_id").distinct().groupBy("item_id").agg(F.count(F.lit(1)).alias("N"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("review"), F.lit(r"(\p{L}+)")))
    used = (known.select("item_id", "user_id", F.explode(words).alias("word")).distinct()
                 .groupBy("item_id", "word").agg(F.count(F.lit(1)).alias("reviewers")))
    everywhere = used.groupBy("word").agg(F.sum("reviewers").alias("m"))
    total = authors.agg(F.sum("N")).scalar()
    n = F.col("reviewers").cast("double")
    score = n * F.log((n / F.col("N")) / (F.col("m") / total))
    scored = used.join(everywhere, "word").join(authors, "item_id").select("item_id", "word", "reviewers", score.alias("score"))
    ranked = top_k_per_group(scored.where(F.round("score", 9) > 0), ["item_id"], [F.round("score", 9).desc(), F.col("word").asc()], k)
    return ranked.select("item_id", "rank", "word", "reviewers", "score")
