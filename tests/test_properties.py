"""Properties on the sf0.001 tables: one key equals the all-keys answer filtered,
cleaning is idempotent, features stay in range, results ignore partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from ludica.plans import analytics, clean
from ludica.plans.tables import GameTables
from tests.oracle import rows_of_spark


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return GameTables.from_dumps(spark, os.path.join(data_dir, "sf0.001"))


def test_single_genre_equals_filtered_all(t):
    genres = [r.genre for r in analytics.top_year_for_genre(t).select("genre").limit(3).collect()]
    for g in genres:
        for fn in (analytics.top_year_for_genre, analytics.top_user_for_genre,
                   analytics.top_user_hours_by_year, analytics.user_hours_by_year_map):
            one = rows_of_spark(fn(t, g))
            everything = rows_of_spark(fn(t).where(F.col("genre") == g))
            assert one == everything, fn.__name__


def test_single_year_equals_filtered_all(t):
    years = [r.year_review for r in t.reviews.select("year_review").distinct().limit(3).collect()]
    for y in years:
        for fn in (analytics.most_recommended, analytics.least_recommended):
            assert rows_of_spark(fn(t, y)) == rows_of_spark(fn(t).where(F.col("year_review") == y))
    for y in [r.year_release for r in t.games.select("year_release").distinct().limit(3).collect()]:
        assert rows_of_spark(analytics.sentiment_by_year(t, y)) == rows_of_spark(
            analytics.sentiment_by_year(t).where(F.col("year_release") == y))


def test_cleaning_is_idempotent(t):
    once = clean.clean_playtime(t.raw_playtime, t.games)
    assert rows_of_spark(clean.clean_playtime(once, t.games)) == rows_of_spark(once)
    reviews = clean.clean_reviews(t.labelled_reviews, t.games)
    assert rows_of_spark(clean.clean_reviews(reviews, t.games)) == rows_of_spark(reviews)


def test_features_in_range(t):
    row = t.games_aux.agg(F.min("overall_review_sentiment"), F.max("overall_review_sentiment"),
                          F.min("norm_average_playtime"), F.max("norm_average_playtime")).first()
    assert 0 <= row[0] <= row[1] <= 1 and 0 < row[2] <= row[3] <= 1


def test_results_ignore_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    answers = []
    for partitions in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        t = GameTables.from_dumps(spark, root)
        answers.append([rows_of_spark(analytics.top_user_for_genre(t)),
                        rows_of_spark(analytics.most_recommended(t)),
                        rows_of_spark(analytics.game_playtime_ranking(t))])
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert answers[0] == answers[1]
