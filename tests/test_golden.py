"""Hand-checked answers on the invented warehouse in ``golden.py``."""

import pytest

from ludica.operators.quantiles import box_stats
from ludica.plans import analytics, profile, sentiment
from tests.golden import golden_tables, rounded


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


def test_cleaning_counts(t):
    assert t.playtime.count() == 10
    assert t.reviews.count() == 12


def test_games_aux(t):
    got = {r.item_id: (rounded(r.overall_review_sentiment), rounded(r.norm_average_playtime))
           for r in t.games_aux.collect()}
    assert got == {1: (0.666667, 0.681056), 2: (0.5, 0.927087), 4: (0.0, 0.581034),
                   5: (1.0, 0.459666)}


def test_top_year_for_genre(t):
    rows = {r.genre: (r.year_release, r.minutes) for r in analytics.top_year_for_genre(t).collect()}
    assert rows["Action"] == (2010, 20700)
    assert rows["RPG"] == (0, 469)
    assert "Puzzle" not in rows and "action" not in rows
    assert analytics.top_year_for_genre(t, "action").count() == 0
    assert analytics.top_year_for_genre(t, "RPG").collect()[0].minutes == 469


def test_top_user_for_genre(t):
    rows = {r.genre: (r.user_id, r.hours) for r in analytics.top_user_for_genre(t).collect()}
    assert rows["Action"] == ("bo", 335)
    assert rows["RPG"] == ("di", 4)


def test_top_user_hours_by_year(t):
    rows = analytics.top_user_hours_by_year(t, "RPG").collect()
    assert [(r.user_id, r.year_release, r.rank, r.hours) for r in rows] == [("di", 0, 1, 4)]
    assert analytics.top_user_hours_by_year(t, "RPG", breakdown_genre="Action").count() == 0
    maps = {r.genre: r.hours_by_year for r in analytics.user_hours_by_year_map(t).collect()}
    assert maps["RPG"] == {0: 4}


def test_most_and_least_recommended(t):
    top = analytics.most_recommended(t, 2013).collect()
    assert [(r.rank, r.item_name, r.n_reviews) for r in top] == [
        (1, "Alpha", 3), (2, "Beta", 2), (3, "Gamma", 1)]
    low = analytics.least_recommended(t, 2014).collect()
    assert [(r.rank, r.item_name, r.n_reviews) for r in low] == [(1, "Beta", 2)]


def test_sentiment_by_year(t):
    rows = {r.year_release: (r.positive, r.neutral, r.negative)
            for r in analytics.sentiment_by_year(t).collect()}
    assert rows[2010] == (4, 1, 3)
    assert rows[2012] == (1, 1, 0)
    assert [tuple(r)[1:] for r in analytics.sentiment_by_year(t, 2012).collect()] == [(1, 1, 0)]


def test_user_genre_affinity(t):
    rows = {(r.user_id, r.genre): (r.minutes, rounded(r.share)) for r in analytics.user_genre_affinity(t).collect()}
    assert {k: v for k, v in rows.items() if k[0] in ("ana", "di")} == {
        ("ana", "Action"): (779, 1.0), ("ana", "Indie"): (600, rounded(600 / 779)),
        ("ana", "RPG"): (60, rounded(60 / 779)), ("di", "Indie"): (299, 1.0), ("di", "RPG"): (299, 1.0)}


def test_review_length_profile(spark):
    # made-up reviews; the scorer here calls every text positive
    reviews = spark.createDataFrame([(None,), ("",), (" ",), ("é" * 140,), ("漢" * 141,), ("x" * 1000,)], "review string")
    got = {(r.sentiment, r.length_class): tuple(r)[2:] for r in sentiment.review_length_profile(
        reviews, lambda: lambda texts: [[0.0, 0.0, 1.0]] * len(texts)).collect()}
    assert len(got) == 9 and got[0, "long"] == (0, None, 0, 0)
    assert got[1, "empty"] == (2, 1.0, 0, 0) and got[1, "short"] == (0, 0.0, 0, 0)
    assert got[2, "short"] == (2, 0.5, 141, 141) and got[2, "long"] == (2, 0.5, 1141, 280)


def test_histograms(t):
    prof = profile.playtime_profile(t.playtime)
    hist = profile.playtime_histograms(prof).collect()
    by_col = {}
    for r in sorted(hist, key=lambda r: (r.column, r.bin)):
        by_col.setdefault(r.column, []).append(r.n)
    assert by_col["avg_playtime"] == [4, 0, 0, 0, 0, 0, 0, 0, 1, 1]
    assert by_col["log_avg_playtime"] == [2, 0, 1, 0, 1, 0, 0, 0, 0, 2]
    assert by_col["log_avg_trimmed"] == [2, 0, 0, 0, 0, 1, 0, 0, 0, 1]


def test_box_stats(spark, t):
    prof = profile.playtime_profile(t.playtime)
    row = box_stats(prof, "log_avg_playtime").collect()[0]
    assert [rounded(x) for x in (row.q1, row.median, row.q3, row.whisker_lo, row.whisker_hi)] == [
        4.739221, 5.927193, 8.510728, 4.317488, 9.392662]
    assert row.n_outliers == 0
    small = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    row = box_stats(small, "v").collect()[0]
    assert (row.q1, row.median, row.q3, row.whisker_lo, row.whisker_hi, row.n_outliers, row.n) == (
        1.75, 2.5, 4.75, 1.0, 4.75, 1, 4)
