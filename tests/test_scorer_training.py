"""The trained scorer on reviews made up for the tests, which are liked unless they hold a complaint."""

import random

import pytest

from ludica.plans.scorer_training import train_sentiment_scorer, trained_scorer
from ludica.plans.sentiment import label_sentiment

SCHEMA = "user_id string, item_id long, review string, liked boolean"


@pytest.fixture(scope="module")
def reviews(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghijkéß", k=5)) for _ in range(200)]
    rows = []
    for n in range(1500):
        text, liked = draw.choices(words, k=draw.choice([3, 20, 80])), n % 5 > 0
        if not liked:
            text[draw.randrange(len(text))] = draw.choice(["Awful!", "BROKEN,", "dull"])
        rows.append((f"u{n % 300}", n, " ".join(text), liked))
    return spark.createDataFrame([*rows, *rows[:3], ("u1", 1, None, True), ("u1", 1, "", False), (None, None, "dull", None), ("u2", 2, "♥♥", True)], SCHEMA)


def test_scores_of_unknown_reviewers_and_the_stored_model(spark, reviews, scratch):
    found = train_sentiment_scorer(reviews, f"{scratch}/model").collect()
    assert len(found) == reviews.where("review != ''").count()
    assert all(0 <= r.score <= 1 for r in found)
    for liked in (True, False):
        right = [(r.score > 0.5) == liked for r in found if r.liked is liked]
        assert sum(right) > 0.9 * len(right)
    texts = ["so dull", "Broken... awful", "a lovely thing", None, ""]
    flat = spark.createDataFrame([("u", n, None, text, 2016) for n, text in enumerate(texts)],
                                 "user_id string, item_id long, recommend boolean, review string, year_review int")
    labels = {r.item_id: r.sentiment for r in label_sentiment(flat, trained_scorer(spark, f"{scratch}/model")).collect()}
    assert labels == {0: 0, 1: 0, 2: 2, 3: 1, 4: 1}


def test_an_author_has_no_part_in_their_own_score(spark, reviews, scratch):
    # One reviewer alone calls disliked games "grand"; nobody else's reviews teach that.
    odd = spark.createDataFrame([("lone", n, "grand", False) for n in range(200)], SCHEMA)
    found = train_sentiment_scorer(reviews.union(odd), f"{scratch}/model").where("user_id = 'lone'").collect()
    assert {r.score > 0.5 for r in found} == {True}


@pytest.mark.parametrize("kept", ["liked", "false", "review = ''"])
def test_nothing_to_learn(spark, reviews, scratch, kept):
    found = train_sentiment_scorer(reviews.where(kept).limit(20), f"{scratch}/model").collect()
    assert {r.score for r in found} <= {0.5}
    assert trained_scorer(spark, f"{scratch}/model")()(["dull"])[0][1] > 0
