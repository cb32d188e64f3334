"""Approximate jobs stay within their stated error of the exact answers."""

import os

from pyspark.sql import functions as F

from ludica.operators.sketches import approx_distinct
from ludica.plans import analytics
from ludica.plans.tables import GameTables


def _tables(spark):
    return GameTables.from_dumps(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_distinct_players_within_five_percent(spark):
    t = _tables(spark)
    est = analytics.approx_distinct_players_per_game(t)
    exact = t.playtime.groupBy("item_id").agg(F.countDistinct("user_id").alias("exact"))
    rows = est.join(exact, "item_id", "full").collect()
    assert rows and all(r.players_est is not None and r.exact is not None for r in rows)
    assert all(abs(r.players_est - r.exact) <= 0.05 * r.exact for r in rows)


def test_genre_median_rank_error(spark):
    t = _tables(spark)
    est = {r.genre: (r.n, r.median_est) for r in analytics.approx_playtime_median_by_genre(t).collect()}
    plays = t.playtime.where("playtime is not null").join(t.game_genres, "item_id")
    values = {}
    for r in plays.select("genre", "playtime").collect():
        values.setdefault(r.genre, []).append(r.playtime)
    assert set(est) == set(values)
    for genre, vals in values.items():
        vals.sort()
        n, m = est[genre]
        assert n == len(vals)
        ranks = [i for i, v in enumerate(vals) if v == m]
        assert ranks and min(abs(i + 1 - n / 2) for i in ranks) <= 0.01 * n + 1


def test_top_reviewed_within_count_error(spark):
    t = _tables(spark)
    got = analytics.approx_top_reviewed_games(t).collect()
    counts = {r.item_id: r["count"] for r in t.reviews.groupBy("item_id").count().collect()}
    n = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[9]
    assert [r.rank for r in got] == list(range(1, 11))
    for r in got:
        assert abs(r.reviews_est - counts[r.item_id]) <= 0.001 * n
        assert counts[r.item_id] >= kth - 0.002 * n
    returned = {r.item_id for r in got}
    assert all(g in returned for g, c in counts.items() if c > kth + 0.002 * n)


def test_small_groups_have_small_sketches(spark):
    users = spark.range(5050).selectExpr("int(floor((1 + sqrt(1 + 8 * id)) / 2)) AS game", "string(id) AS user_id")
    counted = users.groupBy("game").agg(approx_distinct("user_id").alias("players"), F.count("user_id").alias("exact"))
    assert all(round(r.players) == r.exact for r in counted.collect())
    # An aggregation over objects: the other kind sets aside the largest sketch for every group.
    assert "ObjectHashAggregate" in counted._jdf.queryExecution().executedPlan().toString()
