"""Array expressions: softmax, argmax and the set form of the cosine."""

import math

import pytest
from pyspark.sql import functions as F

from ludica.functions import argmax_label, set_cosine, softmax


def test_softmax_and_argmax(spark):
    rows = [([1.0, 2.0, 3.0],), ([5.0, 5.0, 1.0],), ([1.0, float("nan"), 0.0],), (None,), ([],)]
    df = spark.createDataFrame(rows, "s array<double>")
    got = df.select(softmax("s").alias("p"), argmax_label("s").alias("a")).collect()
    e = [math.exp(x - 3) for x in (1, 2, 3)]
    assert got[0].p == pytest.approx([x / sum(e) for x in e]) and got[0].a == 2
    assert got[1].a == 0
    assert got[2].p is None and got[2].a is None
    assert got[3].p is None and got[4].a is None


def test_set_cosine_equals_dense_cosine(spark):
    rows = [(["A", "B"], 0.5, 0.2, ["B", "C", "D"], 1.0, 0.0), (["A"], 0.0, 0.0, ["A"], 0.0, 0.0)]
    df = spark.createDataFrame(rows, "ga array<string>, sa double, pa double, gb array<string>, sb double, pb double")
    got = [r[0] for r in df.select(set_cosine("ga", "sa", "pa", "gb", "sb", "pb")).collect()]
    a = [1, 1, 0, 0, 0.5, 0.2]
    b = [0, 1, 1, 1, 1.0, 0.0]
    dense = sum(x * y for x, y in zip(a, b)) / (math.sqrt(sum(x * x for x in a)) * math.sqrt(sum(y * y for y in b)))
    assert got[0] == pytest.approx(dense)
    assert got[1] == pytest.approx(1.0)
