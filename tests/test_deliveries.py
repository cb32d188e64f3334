"""Deliveries add up to a full build, also when repeated or with users erased."""

import os

import pytest
from pyspark.sql import functions as F

from ludica.plans import sentiment
from ludica.plans.deliveries import GameStore
from ludica.plans.features import build_games_aux
from ludica.plans.tables import GameTables
from tests.oracle import rows_of_spark

TABLES = ["games", "game_genres", "playtime", "reviews", "games_aux"]


@pytest.fixture(params=["odd"])
def tables(spark, data_dir, request):
    return GameTables.from_dumps(spark, os.path.join(data_dir, request.param))


def stored(store):
    return {name: rows_of_spark(store.read(name).drop("delivery")) for name in TABLES}


def built(tables, keep="true"):
    reviews, plays = tables.reviews.where(keep), tables.playtime.where(keep)
    return {name: rows_of_spark(df) for name, df in zip(TABLES, (
        tables.games, tables.game_genres, plays, reviews, build_games_aux(reviews, plays)), strict=True)}


def test_deliveries_equal_one_build_and_erased_users_stay_away(tables, spark, scratch):
    store = GameStore(spark, scratch, sentiment.letter_count_scorer)
    store.set_catalog(tables.catalog)
    parts = [F.col("crawled_at") < "2016-11-01", (F.col("crawled_at") >= "2016-11-01") & (F.col("crawled_at") < "2016-12-15"), F.col("crawled_at") >= "2016-12-15"]
    for n, part in enumerate(parts):
        changes = store.apply(f"part-{n}", tables.user_reviews.where(part), tables.user_libraries.where(part))
    want = built(tables)
    assert stored(store) == want
    first = rows_of_spark(changes)
    assert rows_of_spark(store.apply("part-2", tables.user_reviews.where(parts[2]), tables.user_libraries.where(parts[2]))) == first
    store.apply("part-0", tables.user_reviews.where(parts[0]), tables.user_libraries.where(parts[0]))
    assert stored(store) == want

    users = want["reviews"] + want["playtime"]
    gone = sorted({row[0] for row in users if row[0][-1] in "27"})
    for some in (gone[::2], [*gone[1::2], "nobody"], []):
        store.erase_users(spark.createDataFrame([(u,) for u in some], "user_id string"))
    left = built(tables, ~F.col("user_id").isin(gone))
    assert len(gone) > 5 and stored(store) == left
    store.apply("again", tables.user_reviews.where(F.col("user_id").isin(gone)), tables.user_libraries.where(F.col("user_id").isin(gone)))
    assert stored(store) == left


def test_a_delivery_may_lose_all_its_rows(tables, spark, scratch):
    store = GameStore(spark, scratch, sentiment.letter_count_scorer)
    store.set_catalog(tables.catalog)
    store.apply("all", tables.user_reviews, tables.user_libraries)
    store.erase_users(tables.user_reviews.select("user_id").union(tables.user_libraries.select("user_id")))
    assert store.read("playtime").isEmpty() and store.read("reviews").isEmpty() and store.read("games_aux").isEmpty()
    with pytest.raises(ValueError):
        store.apply("../x", tables.user_reviews, tables.user_libraries)
