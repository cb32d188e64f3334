"""Analytical queries over the game tables, answered for every key in one job.

Every service question of the original application answered one genre or
one year per request.  Here the parameter is optional: without it a query
returns the answer for all keys, ready to be stored for serving.

Plan shape used throughout:

* facts are aggregated per game (or per user and game) *before* they are
  joined to the genre list, so the genre fan-out multiplies aggregated rows,
  not raw plays;
* per-key winners are ``min(struct(...))`` aggregates and per-key top-k is
  ``row_number() <= k`` (planned with a partial group limit), so a hot key
  never sends all of its rows to one task;
* conditional counts share one scan (``count_if``) instead of one query per
  class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludica.functions import minutes_to_hours, safe_ratio
from ludica.operators.grouping import argmax_per_group, rank_all, top_k_per_group, with_distinct_count
from ludica.operators.quantiles import grouped_quantiles
from ludica.plans.features import genre_sets
from ludica.plans.tables import GameTables


def _minutes_per_user_game(t: GameTables) -> DataFrame:
    """Sum of non-null minutes per (user_id, item_id) of the cleaned plays."""
    return t.playtime.groupBy("user_id", "item_id").agg(F.sum("playtime").alias("minutes"))


def _genres(t: GameTables, genre: str | None = None) -> DataFrame:
    g = t.game_genres.select("item_id", "genre")
    return g.where(F.col("genre") == genre) if genre is not None else g


def _names(t: GameTables) -> DataFrame:
    return t.games.select("item_id", "item_name")


# --- playtime by genre ------------------------------------------------------

def top_year_for_genre(t: GameTables, genre: str | None = None) -> DataFrame:
    """Per genre, the release year with the most minutes played (ties: smallest year)."""
    per_game = t.playtime.groupBy("item_id").agg(F.sum("playtime").alias("minutes"))
    per_genre_year = (per_game.join(t.games.select("item_id", "year_release"), "item_id")
                              .join(_genres(t, genre), "item_id")
                              .groupBy("genre", "year_release")
                              .agg(F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint").alias("minutes")))
    return argmax_per_group(per_genre_year, ["genre"],
                            [-F.col("minutes"), F.col("year_release")],
                            ["year_release", "minutes"])


def _user_genre_minutes(t: GameTables, genre: str | None = None) -> DataFrame:
    return (_minutes_per_user_game(t).join(_genres(t, genre), "item_id")
                                     .groupBy("genre", "user_id")
                                     .agg(F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint")
                                          .alias("minutes")))


def top_user_for_genre(t: GameTables, genre: str | None = None) -> DataFrame:
    """Per genre, the user with the most minutes (ties: smallest user_id), in whole hours."""
    best = argmax_per_group(_user_genre_minutes(t, genre), ["genre"],
                            [-F.col("minutes"), F.col("user_id")], ["user_id", "minutes"])
    return best.select("genre", "user_id", minutes_to_hours("minutes").alias("hours"))


def _minutes_by_user(t: GameTables, facts: DataFrame) -> DataFrame:
    """Minutes per user and game with the ``facts`` of the game, a row per item_id.

    The rows of a user lie together, so whatever is summed per user from here on needs no further shuffle.
    Lists of genres should become rows only after this.  A user has at most one row per game.
    """
    return _minutes_per_user_game(t).join(facts, "item_id").drop("item_id").repartition("user_id")


def _top_users_with_years(t: GameTables, genre: str | None, breakdown_genre: str | None) -> DataFrame:
    """Per genre its top user and ``_years``, that user's minutes per release year, from one pass over the plays.

    Each (genre, user) row carries its short list of per-year minutes (one entry per
    release year), so picking the top user also picks that user's years and
    no second pass or self-join is needed.  Only a different breakdown genre
    joins back to the per-user lists.
    """
    genres = t.game_genres.select("item_id", "genre")
    if genre is not None:
        genres = genres.where(F.col("genre").isin([genre] + ([breakdown_genre] if breakdown_genre else [])))
    releases = genre_sets(genres).join(t.games.select("item_id", "year_release"), "item_id")
    per_year = (_minutes_by_user(t, releases)
                .select("user_id", "year_release", "minutes", F.explode("genres").alias("genre"))
                .groupBy("genre", "user_id", "year_release")
                .agg(F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint").alias("minutes")))
    per_user = per_year.groupBy("genre", "user_id").agg(
        F.sum("minutes").alias("minutes"),
        F.collect_list(F.struct("year_release", "minutes")).alias("_years"))
    totals = per_user if genre is None else per_user.where(F.col("genre") == genre)
    top = argmax_per_group(totals, ["genre"], [-F.col("minutes"), F.col("user_id")], ["user_id", "_years"])
    if breakdown_genre is None:
        return top
    other = per_user.where(F.col("genre") == breakdown_genre).select("user_id", "_years")
    return top.select("genre", "user_id").join(other, "user_id")


def top_user_hours_by_year(t: GameTables, genre: str | None = None,
                           breakdown_genre: str | None = None) -> DataFrame:
    """Whole hours of each genre's top user per release year, newest year first.

    Hours are floored per year, so the years may sum to less than the genre
    total.  ``breakdown_genre`` replaces the genre whose games are summed.
    """
    years = (_top_users_with_years(t, genre, breakdown_genre).select("genre", "user_id", F.explode("_years").alias("_y"))
             .select("genre", "user_id", "_y.year_release", minutes_to_hours("_y.minutes").alias("hours")))
    # A genre's rows are its distinct release years: few, so a per-genre window is small.
    rank = F.row_number().over(Window.partitionBy("genre").orderBy(F.col("year_release").desc()))
    return years.select("genre", "user_id", "year_release", rank.cast("int").alias("rank"), "hours")


def user_hours_by_year_map(t: GameTables, genre: str | None = None) -> DataFrame:
    """The per-year hours of each genre's top user as one ``map<int,bigint>`` per genre."""
    hours = F.transform("_years", lambda y: F.struct(y["year_release"], minutes_to_hours(y["minutes"])))
    return _top_users_with_years(t, genre, None).select(
        "genre", "user_id", F.map_from_entries(F.sort_array(hours)).cast("map<int,bigint>").alias("hours_by_year"))


# --- recommendation counts by year ---------------------------------------------

def _ranked_by_year(t: GameTables, condition, year: int | None, k: int) -> DataFrame:
    r = t.reviews.where(condition)
    if year is not None:
        r = r.where(F.col("year_review") == year)
    counts = r.groupBy("year_review", "item_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    top = top_k_per_group(counts, ["year_review"],
                          [F.col("n_reviews").desc(), F.col("item_id").asc()], k)
    return (top.join(_names(t), "item_id", "left")
               .select("year_review", "rank", "item_id", "item_name", "n_reviews"))


def most_recommended(t: GameTables, year: int | None = None, k: int = 3) -> DataFrame:
    """Per review year, the k games with most recommending, non-negative reviews."""
    cond = (F.col("recommend") == F.lit(True)) & F.col("sentiment").isin(1, 2)
    return _ranked_by_year(t, cond, year, k)


def least_recommended(t: GameTables, year: int | None = None, k: int = 3) -> DataFrame:
    """Per review year, the k games with most non-recommending, negative reviews."""
    cond = (F.col("recommend") == F.lit(False)) & (F.col("sentiment") == 0)
    return _ranked_by_year(t, cond, year, k)


# --- sentiment counts -------------------------------------------------------------

def _class_counts(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count_if(F.col("sentiment") == 2).alias("positive"),
        F.count_if(F.col("sentiment") == 1).alias("neutral"),
        F.count_if(F.col("sentiment") == 0).alias("negative"))


def _sum_counts(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c)
                                   for c in ("positive", "neutral", "negative")])


def sentiment_by_year(t: GameTables, year: int | None = None) -> DataFrame:
    """Review counts per class for games released in each year (0 = unknown)."""
    per_game = _class_counts(t.reviews, ["item_id"])
    games = t.games.select("item_id", "year_release")
    if year is not None:
        games = games.where(F.col("year_release") == year)
    return _sum_counts(per_game.join(games, "item_id"), ["year_release"])


def sentiment_by_review_year(t: GameTables) -> DataFrame:
    """Review counts per class for each posting year."""
    return _class_counts(t.reviews, ["year_review"]).select(
        F.col("year_review"), *[F.col(c).cast("bigint").alias(c)
                                for c in ("positive", "neutral", "negative")])


def genre_sentiment(t: GameTables) -> DataFrame:
    """Review counts per class and the positive share, per genre."""
    per_game = _class_counts(t.reviews, ["item_id"])
    sums = _sum_counts(per_game.join(_genres(t), "item_id"), ["genre"])
    return sums.select("genre", "positive", "neutral", "negative",
                       safe_ratio("positive", F.col("positive") + F.col("negative"))
                       .alias("positive_share"))


def sentiment_recommend_crosstab(labelled_reviews: DataFrame) -> DataFrame:
    """Rows per (recommend, sentiment) and their share within the recommend value."""
    counts = labelled_reviews.groupBy("recommend", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    # At most 3 x 3 aggregated rows, so this window is tiny.
    total = F.sum("n").over(Window.partitionBy("recommend"))
    return counts.select("recommend", "sentiment", F.col("n").cast("bigint").alias("n"),
                         (F.col("n") / total).cast("double").alias("share"))


# --- playtime summaries ---------------------------------------------------------

def hours_by_release_year(t: GameTables) -> DataFrame:
    """Minutes, whole hours, players and games played per release year."""
    years = t.games.select("item_id", "year_release")
    per_game = t.playtime.groupBy("item_id").agg(F.sum("playtime").alias("_sum"))
    agg = per_game.join(years, "item_id").groupBy("year_release").agg(
        F.coalesce(F.sum("_sum"), F.lit(0)).cast("bigint").alias("minutes"),
        F.count(F.lit(1)).alias("games"))
    agg = with_distinct_count(agg, t.playtime.join(years, "item_id"), ["year_release"], "user_id", "players")
    return agg.select("year_release", "minutes", minutes_to_hours("minutes").alias("hours"),
                      "players", "games")


def user_total_hours(t: GameTables) -> DataFrame:
    """Minutes, whole hours and distinct games per user over the cleaned plays."""
    per_pair = _minutes_per_user_game(t)
    agg = per_pair.groupBy("user_id").agg(
        F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint").alias("minutes"),
        F.count(F.lit(1)).alias("games"))
    return agg.select("user_id", "minutes", minutes_to_hours("minutes").alias("hours"),
                      F.col("games").cast("bigint").alias("games"))


def game_playtime_ranking(t: GameTables) -> DataFrame:
    """All played known games ranked by mean minutes per play (null means first)."""
    per_game = t.playtime.groupBy("item_id").agg(
        F.avg("playtime").alias("avg_playtime"), F.count(F.lit(1)).alias("plays"))
    ranked = rank_all(per_game, [F.col("avg_playtime").desc_nulls_first(), F.col("item_id").asc()])
    return (ranked.join(_names(t), "item_id", "left")
                  .select(F.col("rank").cast("int").alias("rank"), "item_id", "item_name", "avg_playtime",
                          F.col("plays").cast("bigint").alias("plays")))


def genre_playtime_summary(t: GameTables) -> DataFrame:
    """Per genre: games, games played, players, minutes, hours, mean minutes per play."""
    per_game = t.playtime.groupBy("item_id").agg(
        F.sum("playtime").alias("_sum"), F.count("playtime").alias("_cnt"))
    played = (per_game.join(_genres(t), "item_id")
                      .groupBy("genre")
                      .agg(F.count(F.lit(1)).alias("games_played"),
                           F.coalesce(F.sum("_sum"), F.lit(0)).cast("bigint").alias("minutes"),
                           F.try_divide(F.sum("_sum").cast("double"), F.sum("_cnt"))
                            .alias("avg_minutes")))
    players = _minutes_by_user(t, genre_sets(t.game_genres)).select("user_id", F.explode("genres").alias("genre"))
    played = with_distinct_count(played, players, ["genre"], "user_id", "players")
    games = _genres(t).groupBy("genre").agg(F.countDistinct("item_id").alias("games"))
    out = games.join(played, "genre", "left")
    return out.select("genre", F.col("games").cast("bigint").alias("games"),
                      F.coalesce("games_played", F.lit(0)).cast("bigint").alias("games_played"),
                      F.coalesce("players", F.lit(0)).cast("bigint").alias("players"),
                      F.coalesce("minutes", F.lit(0)).cast("bigint").alias("minutes"),
                      minutes_to_hours(F.coalesce("minutes", F.lit(0))).alias("hours"),
                      "avg_minutes")


def games_per_release_year(t: GameTables) -> DataFrame:
    """Catalogued games per release year, and how many have reviews and plays."""
    reviewed = t.reviews.select("item_id").distinct().withColumn("_rev", F.lit(True))
    played = t.playtime.select("item_id").distinct().withColumn("_play", F.lit(True))
    g = (t.games.select("item_id", "year_release")
              .join(reviewed, "item_id", "left")
              .join(played, "item_id", "left"))
    return g.groupBy("year_release").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("_rev").isNotNull()).alias("reviewed"),
        F.count_if(F.col("_play").isNotNull()).alias("played"))


def review_volume_by_year(t: GameTables) -> DataFrame:
    """Reviews, reviewers, games and recommendation share per review year."""
    per_game = t.reviews.groupBy("year_review", "item_id").agg(
        F.count(F.lit(1)).alias("_reviews"), F.count_if("recommend").alias("_recommended"), F.count("recommend").alias("_flagged"))
    years = per_game.groupBy("year_review").agg(
        F.sum("_reviews").alias("reviews"), F.count("item_id").alias("games"), F.sum("_recommended").alias("recommended"),
        safe_ratio(F.sum("_recommended"), F.sum("_flagged")).alias("recommend_share"))
    return with_distinct_count(years, t.reviews, ["year_review"], "user_id", "reviewers").select(
        "year_review", "reviews", "reviewers", "games", "recommended", "recommend_share")


def recommend_rate_by_game(t: GameTables) -> DataFrame:
    """Per reviewed game: reviews, recommending and not, and the recommend share."""
    agg = t.reviews.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("recommend") == F.lit(True)).alias("recommended"),
        F.count_if(F.col("recommend") == F.lit(False)).alias("not_recommended"))
    return (agg.join(_names(t), "item_id", "left")
               .select("item_id", "item_name", "reviews", "recommended", "not_recommended",
                       safe_ratio("recommended", F.col("recommended") + F.col("not_recommended"))
                       .alias("recommend_share")))


def top_games_by_players_per_genre(t: GameTables, k: int = 10) -> DataFrame:
    """Per genre, the k games with the most distinct players."""
    players = (t.playtime.select("item_id", "user_id").distinct()
                .groupBy("item_id").agg(F.count(F.lit(1)).alias("players")))
    top = top_k_per_group(players.join(_genres(t), "item_id"), ["genre"],
                          [F.col("players").desc(), F.col("item_id").asc()], k)
    return (top.join(_names(t), "item_id", "left")
               .select("genre", "rank", "item_id", "item_name",
                       F.col("players").cast("bigint").alias("players")))


def genre_cooccurrence(t: GameTables) -> DataFrame:
    """Games listing both genres, per unordered genre pair (genre_a < genre_b).

    Games are first grouped by their genre set, so pairs are generated once
    per distinct set (weighted by its game count), not once per game.
    """
    sets = (t.game_genres.groupBy("item_id")
              .agg(F.sort_array(F.collect_set("genre")).alias("genres"))
              .groupBy("genres").agg(F.count(F.lit(1)).alias("n")))
    pairs = sets.select(
        "n",
        F.explode(F.flatten(F.transform(
            "genres", lambda a, i: F.transform(
                F.slice("genres", i + 2, F.size("genres")),
                lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))).alias("p"))
    return (pairs.groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
                 .agg(F.sum("n").cast("bigint").alias("games")))


def _minutes_per_user_and_genre(t: GameTables) -> DataFrame:
    """Minutes per (user_id, genre); under the null genre, those of all the user's games with a genre, each counted once."""
    counted = F.explode(F.concat("genres", F.array(F.lit(None).cast("string"))))
    return (_minutes_by_user(t, genre_sets(t.game_genres))
            .select("user_id", "minutes", counted.alias("genre"))
            .groupBy("user_id", "genre").agg(F.sum("minutes").alias("minutes")))


def user_top_genre(t: GameTables) -> DataFrame:
    """Each user's genre with the most minutes (ties: smallest genre) and its share."""
    by_genre = _minutes_per_user_and_genre(t)
    candidate = F.when(F.col("genre").isNotNull() & (F.col("minutes") > 0), F.struct((-F.col("minutes")).alias("less"), "genre", "minutes"))
    best = by_genre.groupBy("user_id").agg(F.min(candidate).alias("_best"),
                                           F.max(F.when(F.col("genre").isNull(), F.col("minutes"))).alias("_total"))
    return best.where("_best is not null").select("user_id", "_best.genre", "_best.minutes", safe_ratio("_best.minutes", "_total").alias("share"))


def top_reviewers(t: GameTables, k: int = 10) -> DataFrame:
    """The k users with most reviews of known games (ties: smallest user_id)."""
    per_user = (t.reviews.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("_n"))
                 .groupBy("user_id").agg(F.sum("_n").cast("bigint").alias("reviews"),
                                         F.count(F.lit(1)).cast("bigint").alias("games")))
    order = [F.col("reviews").desc(), F.col("user_id").asc()]
    top = per_user.orderBy(*order).limit(k)
    # k rows after the limit, so an unpartitioned window is cheap here.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "user_id", "reviews", "games")


def recommend_vs_playtime(t: GameTables) -> DataFrame:
    """Per recommend value: reviews, reviews with play, mean and median minutes played."""
    longest = t.playtime.groupBy("user_id", "item_id").agg(F.max("playtime").alias("minutes"))
    joined = t.reviews.select("user_id", "item_id", "recommend").join(
        longest, ["user_id", "item_id"], "left")
    counts = joined.groupBy("recommend").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("minutes").alias("with_play"),
        F.avg("minutes").alias("avg_minutes"))
    med = grouped_quantiles(joined, ["recommend"], "minutes", {"median_minutes": 0.5})
    med = med.select(F.col("recommend").alias("_rec"), "median_minutes")
    out = counts.join(med, counts["recommend"].eqNullSafe(med["_rec"]), "left")
    return out.select("recommend", "reviews", "with_play", "avg_minutes", "median_minutes")


def games_without_activity(t: GameTables) -> DataFrame:
    """Catalogued games nobody owns (any minutes) and nobody reviewed, before cleaning."""
    # Distinct first: the rows of a popular game are then never gathered in one task.
    owned = t.raw_playtime.select("item_id").where(F.col("item_id").isNotNull()).distinct()
    reviewed = t.flat_reviews.select("item_id").where(F.col("item_id").isNotNull()).distinct()
    return (t.games.join(owned, "item_id", "left_anti")
                   .join(reviewed, "item_id", "left_anti")
                   .select("item_id", "item_name", "year_release"))


def repeated_reviews(flat_reviews: DataFrame) -> DataFrame:
    """(user, game) pairs reviewed more than once, with the number of differing copies."""
    return (flat_reviews.groupBy("user_id", "item_id")
                        .agg(F.count(F.lit(1)).alias("n_rows"),
                             F.countDistinct(F.struct("recommend", "review", "year_review"))
                              .alias("n_distinct"))
                        .where(F.col("n_rows") >= 2))


# approximate answers ------------------------------------------------------------

def approx_distinct_players_per_game(t: GameTables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct players per played known game."""
    from ludica.operators.sketches import approx_distinct

    return t.playtime.groupBy("item_id").agg(approx_distinct("user_id", rsd).alias("players_est"))


def approx_playtime_median_by_genre(t: GameTables, accuracy: int = 10000) -> DataFrame:
    """Per genre: exact play count and an approximate median of minutes per play."""
    from ludica.operators.sketches import approx_median

    plays = t.playtime.where(F.col("playtime").isNotNull()).select("item_id", "playtime")
    return (plays.join(_genres(t), "item_id")
                 .groupBy("genre")
                 .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                      approx_median("playtime", accuracy).alias("median_est")))


def approx_top_reviewed_games(t: GameTables, k: int = 10, counters: int = 2000) -> DataFrame:
    """The most-reviewed known games from a bounded-memory heavy-hitter summary."""
    from ludica.operators.sketches import heavy_hitters

    top = heavy_hitters(t.reviews.select("item_id"), "item_id", k, counters)
    return top.select("rank", "item_id", F.col("estimate").alias("reviews_est"))


def genre_release_trend(t: GameTables) -> DataFrame:
    """Per genre and release year: catalogued games, games played, players, minutes and hours.

    Shows whether a genre's newer releases are played as much as its older
    ones.  Plays are summed per game before the genre fan-out.
    """
    releases = t.game_genres.join(t.games.select("item_id", "year_release"), "item_id")
    listed = releases.groupBy("genre", "year_release").agg(F.count(F.lit(1)).alias("games"))
    played = (t.playtime.groupBy("item_id").agg(F.sum("playtime").alias("_sum"))
              .join(releases, "item_id")
              .groupBy("genre", "year_release")
              .agg(F.count(F.lit(1)).alias("games_played"),
                   F.coalesce(F.sum("_sum"), F.lit(0)).cast("bigint").alias("minutes")))
    sets = genre_sets(t.game_genres).join(t.games.select("item_id", "year_release"), "item_id")
    players = _minutes_by_user(t, sets).select("user_id", "year_release", F.explode("genres").alias("genre"))
    played = with_distinct_count(played, players, ["genre", "year_release"], "user_id", "players")
    out = listed.join(played, ["genre", "year_release"], "left")
    minutes = F.coalesce("minutes", F.lit(0)).cast("bigint")
    return out.select("genre", "year_release", F.col("games").cast("bigint").alias("games"),
                      F.coalesce("games_played", F.lit(0)).cast("bigint").alias("games_played"),
                      F.coalesce("players", F.lit(0)).cast("bigint").alias("players"),
                      minutes.alias("minutes"), minutes_to_hours(minutes).alias("hours"))


def user_genre_affinity(t: GameTables) -> DataFrame:
    """Per user and genre: minutes played, and their share of the user's minutes on games with a genre.

    A play counts in full for every genre of its game, so a user's shares may
    sum to more than 1.  Each game also counts once under a null genre, which
    gives the user's total in the same aggregation.
    """
    summed = _minutes_per_user_and_genre(t)
    # A user's rows are the genres they play: few, so a per-user window is small.
    total = F.max(F.when(F.col("genre").isNull(), F.col("minutes"))).over(Window.partitionBy("user_id"))
    return (summed.withColumn("_total", total).where("genre is not null and minutes > 0")
                  .select("user_id", "genre", "minutes", (F.col("minutes") / F.col("_total")).alias("share")))
