"""A sentiment scorer trained on the store's own reviews and their thumbs-up flags.

Logistic regression on which words a review has.  The flags are mostly positive, so
both kinds of review get equal weight in total.  A model is a table of words and weights; the row without a word
holds the constant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.plans.sentiment import Scorer, ScorerFactory
from ludica.session import fresh_dir
from ludica.sources.staging import write_table

#: Most frequent words that a model knows; the rest say nothing about a review.
VOCABULARY = 1 << 17
#: Log-odds below which a review is neutral: a chance of 40 to 60 %.
UNSURE = 0.405
FOLDS = 3


def distinct_words(text: Column) -> Column:
    """The distinct runs of letters of a text in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), F.lit(1)))


def _fit(rows: DataFrame, vocabulary: int, penalty: float):
    """The two steps of a model for ``rows`` of words and liked, or None if there is nothing to learn from."""
    counts = {r.liked: r.n for r in rows.where(F.size("words") > 0).groupBy("liked").agg(F.count(F.lit(1)).alias("n")).collect()}
    if set(counts) != {True, False}:
        return None
    words = CountVectorizer(vocabSize=vocabulary, binary=True, inputCol="words", outputCol="features").fit(rows)
    share = F.when(F.col("liked"), 0.5 / counts[True]).otherwise(0.5 / counts[False]) * sum(counts.values())
    # The absolute penalty leaves the words that tell the two kinds apart and takes the rest out.
    odds = LogisticRegression(labelCol="label", weightCol="share", elasticNetParam=1.0, regParam=penalty, maxIter=100).fit(
        words.transform(rows).select("features", F.col("liked").cast("double").alias("label"), share.alias("share")))
    return words, odds


def _score(rows: DataFrame, model) -> DataFrame:
    if model is None:
        return rows.withColumn("score", F.lit(0.5))
    words, odds = model
    found = odds.setFeaturesCol("features").setProbabilityCol("_chances").setRawPredictionCol("").setPredictionCol("").transform(words.transform(rows))
    return found.withColumn("score", vector_to_array("_chances")[1]).drop("features", "_chances")


def train_sentiment_scorer(reviews: DataFrame, path: str, vocabulary: int = VOCABULARY, penalty: float = 0.002) -> DataFrame:
    """Store a model trained on all ``reviews`` at ``path``; return the reviews with scores from models that don't know their author.

    ``reviews`` has user_id, item_id, review and the flag ``liked``.  Null and empty reviews are left out.  Users are
    split into three parts, and each part is scored by a model of the other two, so ``score`` (0 to 1, high for liked)
    shows how the model does on new reviewers.  A null flag is scored but not learned from.  Where only one flag occurs,
    nothing can be learned: scores are 0.5, and the stored model finds every text neutral.
    """
    spark = reviews.sparkSession
    work = fresh_dir(spark, "review-words")
    write_table(reviews.where("review != ''").select("user_id", "item_id", "review", "liked", distinct_words(F.col("review")).alias("words"),
                                                     F.pmod(F.xxhash64("user_id"), F.lit(FOLDS)).alias("fold")), work)
    rows = spark.read.parquet(work)
    known = rows.where("liked is not null").select("words", "liked", "fold")

    model = _fit(known, vocabulary, penalty)
    weights = [(None, 0.0)]
    if model is not None:
        words, odds = model
        vector = odds.coefficients.toArray()
        weights = [(None, float(odds.intercept)), *((words.vocabulary[n], float(vector[n])) for n in vector.nonzero()[0])]
    write_table(spark.createDataFrame(weights, "word string, weight double").coalesce(1), path)

    scored = None
    for fold in range(FOLDS):
        part = _score(rows.where(F.col("fold") == fold), _fit(known.where(F.col("fold") != fold), vocabulary, penalty))
        scored = part if scored is None else scored.unionByName(part)
    return scored.select("user_id", "item_id", "review", "liked", "score")


def trained_scorer(spark: SparkSession, path: str) -> ScorerFactory:
    """The model stored at ``path`` as a scorer for :func:`ludica.plans.sentiment.label_sentiment`.

    Its words, at most the vocabulary, travel with the factory, so executors read no files.
    """
    weights = {row.word: row.weight for row in spark.read.parquet(path).collect()}

    def factory() -> Scorer:
        def score(texts: Sequence[str]) -> list[list[float]]:
            found = []
            for text in texts:
                words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
                odds = weights[None] + sum(weights.get(word, 0.0) for word in set(words))
                found.append([-odds, UNSURE, odds])
            return found

        return score

    return factory
