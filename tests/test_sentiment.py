"""Labelling plumbing with the letter-count scorer (made-up texts)."""

import math

import pytest

from ludica.plans import sentiment


def _flat(spark, texts):
    rows = [("u", i, True, t, 2016) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "user_id string, item_id bigint, recommend boolean, "
                                       "review string, year_review int")


def test_labels(spark):
    texts = ["aa", "ii", "oo", "ao", "x" * 139 + "oaaa", None, "", "BOOM", "N/A", "   "]
    df = _flat(spark, texts).coalesce(1)
    got = {r.item_id: r.sentiment for r in
           sentiment.label_sentiment(df, sentiment.letter_count_scorer).collect()}
    assert [got[i] for i in range(len(texts))] == [0, 1, 2, 0, 2, 1, 1, 1, 0, 0]


def test_failure_stays_in_its_row(spark):
    df = _flat(spark, ["BOOM", "oo", "aa"]).coalesce(1)
    got = {r.item_id: r.sentiment for r in
           sentiment.label_sentiment(df, sentiment.letter_count_scorer).collect()}
    assert got == {0: 1, 1: 2, 2: 0}


def test_scores_are_softmax(spark):
    df = _flat(spark, ["aio", "aa", None, "BOOM"]).coalesce(1)
    rows = {r.item_id: r for r in sentiment.sentiment_scores(df, sentiment.letter_count_scorer).collect()}
    assert rows[0].p_negative == pytest.approx(1 / 3)
    e = [math.exp(2), 1.0, 1.0]
    assert rows[1].p_negative == pytest.approx(e[0] / sum(e))
    assert rows[2].p_negative is None and rows[3].p_positive is None


def _nan_scorer():
    return lambda texts: [[float("nan"), 1.0, 0.0] if t == "nan" else [0.0, 0.0, 1.0] for t in texts]


def test_non_finite_scores_are_neutral(spark):
    df = _flat(spark, ["nan", "ok"]).coalesce(1)
    got = {r.item_id: r.sentiment for r in sentiment.label_sentiment(df, _nan_scorer).collect()}
    assert got == {0: 1, 1: 2}


def _broken_factory():
    raise RuntimeError("model weights missing")


def test_scorer_that_cannot_load_fails_the_job(spark):
    df = _flat(spark, ["aa"])
    with pytest.raises(Exception):
        sentiment.label_sentiment(df, _broken_factory).collect()
