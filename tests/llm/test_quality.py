"""Quality grades on rows made up for the tests: held-out texts, odd rows and missing ratings."""

import random

import numpy as np
from pyspark.sql import functions as F

from ludica.llm import quality


def graded_texts(count, seed):
    """Random words; grade 0 adds a few inflected insults, grade 1 cries every word, grade 2 is plain."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(2, 7))) for _ in range(300)]
    rows = []
    for number in range(count):
        words, grade = draw.choices(vocabulary, k=draw.randint(30, 200)), number % 3
        if grade == 0:
            for _ in range(len(words) // 15):
                words[draw.randrange(len(words))] = "scoundrel" + "".join(draw.choices("aeiou", k=3))
        rows.append((number, " ".join(f"{w.upper()}!!" for w in words) if grade == 1 else " ".join(words), grade))
    return rows


def test_held_out_texts_get_their_grade(spark, documents):
    rows = graded_texts(1500, 3)
    ratings = spark.createDataFrame([(n, g) for n, _, g in rows if n < 1200], "doc_id long, grade int")
    docs = documents([(n, text) for n, text, _ in rows])
    model = quality.train(docs, ratings)
    assert model.grades == [0, 1, 2] and model.thresholds[0] < model.thresholds[1]
    found = docs.where("doc_id >= 1200").select("doc_id", quality.predict(F.col("text"), model, 2).alias("p")).collect()
    right = [round(r.p.expected) == r.doc_id % 3 and (r.p.reaches >= 0.5) == (r.doc_id % 3 == 2) for r in found]
    assert len(right) == 300 and np.mean(right) > 0.95


def test_odd_texts_have_a_defined_grade(spark, documents):
    rows = graded_texts(90, 4)
    model = quality.train(documents([(n, t) for n, t, _ in rows]),
                          spark.createDataFrame([(n, g) for n, _, g in rows] + [(1000, None)], "doc_id long, grade int"))
    texts = [None, "", " \n\t", "!", "x" * 50000, "ab " * 300000, rows[2][1], rows[2][1]]
    found = [r.p for r in documents(texts).orderBy("doc_id").select(quality.predict(F.col("text"), model, 2).alias("p")).collect()]
    assert [tuple(p) for p in found[:3]] == [(0.0, 0.0)] * 3
    assert all(0 <= p.expected <= 2 and 0 <= p.reaches <= 1 for p in found)
    assert found[6] == found[7]


def test_without_two_grades_all_texts_get_the_same(spark, documents):
    docs = documents(["one", "two"])
    for rows, grade in (([], 0.0), ([(0, 4)], 4.0)):
        model = quality.train(docs, spark.createDataFrame(rows, "doc_id long, grade int"))
        assert {r.p.expected for r in docs.select(quality.predict(F.col("text"), model, 1).alias("p")).collect()} == {grade}
    assert documents([]).select(quality.predict(F.col("text"), model, 1).alias("p")).count() == 0


def test_the_lowest_of_several_ratings_counts(spark):
    labels = spark.createDataFrame(
        [(1, 1, 0), (1, 1, 1), (2, 0, 0), (3, 1, None), (4, None, None), (None, 1, 0), (5, None, 1)],
        "doc_id long, quality int, toxic int")
    assert {tuple(r) for r in quality.grade_labels(labels).collect()} == {(1, 0), (2, 1), (3, 2), (5, 0)}
