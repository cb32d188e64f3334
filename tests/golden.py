"""A small invented warehouse with hand-checked answers (all rows made up for the tests)."""

from pyspark.sql import functions as F

from ludica.plans import clean
from ludica.plans.tables import GameTables

GAMES = [(1, "Alpha", 2010), (2, "Beta", 2010), (3, "Gamma", 2012), (4, "Delta", 0),
         (5, "Epsilon", 2012), (6, "Zeta", 2014), (7, "Eta", 2014), (8, "Theta", 2014),
         (9, "Iota", 2015), (10, "Kappa", 2015)]
GENRES = [(1, "Action"), (1, "Indie"), (2, "Action"), (2, "Indie"), (3, "Action"), (4, "Indie"),
          (4, "RPG"), (5, "Action"), (5, "RPG"), (6, "Action"), (7, "Action"), (8, "Action"),
          (8, "RPG"), (8, "Racing"), (10, "Puzzle")]
PLAYTIME = [("ana", 1, 600), ("ana", 3, 119), ("ana", 5, 60), ("bo", 1, 59), ("bo", 2, 20000),
            ("bo", 2, 100), ("cy", 3, 61), ("cy", 4, 170), ("cy", 5, 90), ("di", 4, 299),
            ("di", 6, 0), ("di", 9, 12000), ("di", 99, 500)]
REVIEWS = [("ana", 1, True, 2013, 2), ("bo", 1, True, 2013, 2), ("cy", 1, True, 2013, 1),
           ("di", 1, False, 2013, 0), ("ana", 2, True, 2013, 2), ("ana", 2, True, 2013, 2),
           ("bo", 2, False, 2014, 0), ("cy", 2, False, 2014, 0), ("cy", 3, True, 2013, 1),
           ("bo", 4, True, 2013, 0), ("cy", 5, False, 2014, 2), ("di", 6, True, 2013, 2),
           ("di", 99, True, 2013, 2)]


def golden_tables(spark) -> GameTables:
    games = spark.createDataFrame(GAMES, "item_id bigint, item_name string, year_release int")
    genres = spark.createDataFrame(GENRES, "item_id bigint, genre string")
    plays = spark.createDataFrame(PLAYTIME, "user_id string, item_id bigint, playtime int")
    reviews = spark.createDataFrame(
        REVIEWS, "user_id string, item_id bigint, recommend boolean, year_review int, sentiment int")
    stored = {"games": games, "game_genres": genres,
              "playtime": clean.clean_playtime(plays, games),
              "reviews": clean.clean_reviews(reviews, games)}
    t = GameTables(spark, None, stored=stored)
    t.__dict__["raw_playtime"] = plays
    return t


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def rounded(x, n=6):
    return None if x is None else round(x, n)


__all__ = ["golden_tables", "as_dict", "rounded", "F"]
