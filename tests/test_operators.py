"""Operators against plain-Python answers on small made-up frames."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludica.operators import quantiles
from ludica.operators.grouping import argmax_per_group, keep_first, rank_all, top_k_per_group, with_distinct_count
from ludica.operators.quantiles import grouped_quantiles
from ludica.plans.profile import histogram


def test_rank_all_matches_sorted_order(spark):
    rnd = random.Random(1)
    rows = [(i, rnd.choice([None, 1.0, 2.5, 2.5, 7.0, -3.0])) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, v double").repartition(7)
    got = {r.id: r.rank for r in rank_all(df, [F.col("v").desc_nulls_first(), F.col("id")]).collect()}
    want = sorted(rows, key=lambda r: (r[1] is not None, -(r[1] or 0), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(want)}


def test_grouped_quantiles_match_numpy(spark):
    rnd = random.Random(2)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([None, rnd.random() * 100])) for _ in range(400)]
    rows += [("single", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: (r.n, r.q1, r.med) for r in grouped_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5}).collect()}
    for g in ("a", "b", None, "single"):
        vals = [v for k, v in rows if k == g and v is not None]
        n, q1, med = got[g]
        assert n == len(vals)
        assert q1 == pytest.approx(float(np.quantile(vals, 0.25)))
        assert med == pytest.approx(float(np.quantile(vals, 0.5)))


@pytest.mark.parametrize(("steps", "broadcast"), [(2, 50_000), (4096, 0)])
def test_grouped_quantiles_of_uneven_values(spark, monkeypatch, steps, broadcast):
    monkeypatch.setattr(quantiles, "BROADCAST_RANGES", broadcast)
    groups = {"far": [-1.7e308, 0.0, 1.7e308, 1.6e308], "small": [0.0, 5e-324, 1e-323, 1.0], "ties": [3.0] * 50 + [4.0] * 50 + [9.0], "spread": [10.0 ** n for n in range(-8, 9)]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double").repartition(3)
    ends = {"low": 0.0, "quarter": 0.25, "three_quarters": 0.75, "high": 1.0}
    got = {r.g: r for r in grouped_quantiles(df, ["g"], "v", ends, steps).collect()}
    for g, values in groups.items():
        assert got[g].n == len(values)
        for name, p in ends.items():
            place = p * (len(values) - 1)
            a, b = sorted(values)[int(place)], sorted(values)[-int(-place // 1)]
            assert got[g][name] == pytest.approx(a + (place % 1) * (b - a), rel=1e-12, abs=0)


def test_distinct_counts_beside_other_sums(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 3), (None, None), ("b", None)], "g string, v int")
    groups = rows.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    assert {tuple(r) for r in with_distinct_count(groups, rows, ["g"], "v", "values").collect()} == {("a", 3, 2), (None, 2, 1), ("b", 1, 0)}


def test_keep_first_and_argmax(spark):
    rows = [("k", 3, "c"), ("k", 1, "a"), ("k", 2, "b"), ("j", 9, "z")]
    df = spark.createDataFrame(rows, "key string, pos int, val string").repartition(3)
    assert sorted(tuple(r) for r in keep_first(df, ["key"], ["pos"]).collect()) == [
        ("j", 9, "z"), ("k", 1, "a")]
    best = argmax_per_group(df, ["key"], [-F.col("pos"), F.col("val")], ["val"])
    assert sorted(tuple(r) for r in best.collect()) == [("j", "z"), ("k", "c")]


def test_top_k_ties_and_short_groups(spark):
    rows = [("g", 5, 3), ("g", 5, 1), ("g", 4, 2), ("g", 1, 9), ("h", 1, 1)]
    df = spark.createDataFrame(rows, "g string, n int, id int")
    got = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("id").asc()], 3).collect()
    assert sorted((r.g, r.rank, r.id) for r in got) == [("g", 1, 1), ("g", 2, 3), ("g", 3, 2), ("h", 1, 1)]


def test_histogram_constant_and_edges(spark):
    df = spark.createDataFrame([(2.0,), (2.0,), (None,)], "v double")
    rows = sorted(histogram(df, "v").collect(), key=lambda r: r.bin)
    assert [r.n for r in rows] == [0, 0, 0, 0, 0, 2, 0, 0, 0, 0]
    assert rows[0].lo == 1.5 and rows[-1].hi == pytest.approx(2.5)
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,)], "v double")
    assert [r.n for r in sorted(histogram(df, "v").collect(), key=lambda r: r.bin)] == [1, 1, 0, 0, 0, 0, 0, 0, 0, 1]
