"""Review sentiment: distributed inference with a caller-supplied scorer.

A *scorer factory* is a picklable zero-argument callable returning a scorer;
a scorer maps a list of texts to an ``(n, 3)`` array of scores for negative,
neutral and positive.  The factory runs on the executors, once per Python
worker (the loaded scorer is cached in the worker process), so a model is
loaded once per worker rather than per row.  A factory that raises fails the
job.  Texts reach Python already truncated by the JVM, in Arrow batches.

Scoring a batch that raises is retried row by row, so one bad review does
not turn its whole batch neutral; a row that still fails gets null scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludica.functions import truncate_text
from ludica.operators.hot_groups import join_groups
from ludica.sources.staging import exists

Scorer = Callable[[Sequence[str]], Sequence[Sequence[float]]]
ScorerFactory = Callable[[], Scorer]

NEUTRAL = 1
MAX_CHARS = 140
BATCH_SIZE = 256

def _worker_cache() -> dict:
    """A dict that lives as long as the Python worker process.

    Task code arrives pickled by value, so module globals are fresh per
    task; the cache is therefore kept in a module registered in
    ``sys.modules`` of the worker.
    """
    import sys
    import types

    holder = sys.modules.get("_ludica_worker_cache")
    if holder is None:
        holder = types.ModuleType("_ludica_worker_cache")
        holder.scorers = {}
        sys.modules["_ludica_worker_cache"] = holder
    return holder.scorers


def scorer_key(factory: ScorerFactory) -> str:
    """Names a scorer by the pickled form of its factory, so equal factories have one name."""
    import hashlib

    from pyspark import cloudpickle

    return hashlib.sha1(cloudpickle.dumps(factory)).hexdigest()


def _scorer_for(factory: ScorerFactory) -> Scorer:
    # Each task receives its own unpickled copy of the factory; equal ones share
    # one scorer for the life of the Python worker.
    cache = _worker_cache()
    key = scorer_key(factory)
    scorer = cache.get(key)
    if scorer is None:
        scorer = factory()
        cache[key] = scorer
    return scorer


def _clean_row(row) -> list[float] | None:
    try:
        values = [float(v) for v in row]
    except (TypeError, ValueError):
        return None
    if len(values) != 3 or not all(math.isfinite(v) for v in values):
        return None
    return values


def _score_texts(scorer: Scorer, texts: list[str]) -> list[list[float] | None]:
    try:
        rows = list(scorer(texts))
        if len(rows) != len(texts):
            raise ValueError("scorer returned a wrong number of rows")
        return [_clean_row(r) for r in rows]
    except Exception:
        out = []
        for text in texts:
            try:
                out.append(_clean_row(list(scorer([text]))[0]))
            except Exception:
                out.append(None)
        return out


def score_column(text: Column, factory: ScorerFactory, max_chars: int = MAX_CHARS,
                 batch_size: int = BATCH_SIZE) -> Column:
    """``array<double>`` scores of the first ``max_chars`` code points of ``text``.

    Null or empty text is not sent to the scorer and scores null.  Each Arrow
    batch is handed to the scorer in slices of at most ``batch_size`` texts,
    the model's own batch size, which bounds its memory per call.
    """

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def _score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = _scorer_for(factory)
        for texts in batches:
            result: list = [None] * len(texts)
            idx = [i for i, t in enumerate(texts) if isinstance(t, str) and t != ""]
            for start in range(0, len(idx), batch_size):
                part = idx[start:start + batch_size]
                scored = _score_texts(scorer, [texts.iat[i] for i in part])
                for i, s in zip(part, scored):
                    result[i] = s
            yield pd.Series(result, dtype=object)

    return _score(truncate_text(text, max_chars))


def _label(scores: Column) -> Column:
    """Position of the highest of three finite scores, lowest on ties; 1 if unscored."""
    s0, s1, s2 = scores[0], scores[1], scores[2]
    return (F.when(scores.isNull(), F.lit(NEUTRAL))
             .when((s0 >= s1) & (s0 >= s2), F.lit(0))
             .when(s1 >= s2, F.lit(1))
             .otherwise(F.lit(2)).cast("int"))


def _softmax3(scores: Column) -> list[Column]:
    """Softmax of three finite scores (all null if unscored), shifted by the maximum."""
    top = F.greatest(scores[0], scores[1], scores[2])
    exps = [F.exp(scores[i] - top) for i in range(3)]
    total = exps[0] + exps[1] + exps[2]
    return [e / total for e in exps]


def label_sentiment(flat_reviews: DataFrame, factory: ScorerFactory,
                    max_chars: int = MAX_CHARS) -> DataFrame:
    """Replace ``review`` by ``sentiment`` (0 negative, 1 neutral, 2 positive).

    The label is the position of the highest score, the lowest on ties; a
    null or empty review, a failed row or a non-finite score gives 1.
    """
    scores = score_column(F.col("review"), factory, max_chars)
    return (flat_reviews.withColumn("_scores", scores)
                        .select("user_id", "item_id", "recommend", "year_review",
                                _label(F.col("_scores")).alias("sentiment")))


def label_from_store(flat_reviews: DataFrame, factory: ScorerFactory, store: str, version: str | None = None,
                     max_chars: int = MAX_CHARS) -> DataFrame:
    """:func:`label_sentiment`, with every text scored once and its label kept in the folder ``store``.

    Labels belong to a scorer and to the part of the text that it sees, of which only a digest is kept.  Texts
    that the scorer has labelled before are looked up, others are scored and added; another scorer labels all texts anew.  A scorer is known by
    ``version``, by default :func:`scorer_key`: pass a version where its model may change under the same name.
    A stopped run leaves whole files or none, so the next one scores what is missing.
    """
    spark = flat_reviews.sparkSession
    path = f"{store.rstrip('/')}/{version or scorer_key(factory)}"
    text = F.when(F.col("review") != "", truncate_text(F.col("review"), max_chars))
    rows = flat_reviews.withColumn("_text", text).withColumn("_digest", F.sha2("_text", 256))
    texts = rows.where("_text is not null").groupBy("_digest").agg(F.count(F.lit(1)).alias("members"), F.first("_text").alias("_text"))

    def known() -> DataFrame:
        return spark.read.schema("digest string, sentiment int").parquet(path)

    new = texts.select(F.col("_digest").alias("digest"), "_text")
    if exists(spark, path):
        new = new.join(known(), "digest", "left_anti")
    scored = new.withColumn("_scores", score_column(F.col("_text"), factory, max_chars))
    scored.select("digest", _label(F.col("_scores")).alias("sentiment")).write.mode("append").parquet(path)
    labels = texts.join(known(), F.col("_digest") == F.col("digest")).select("_digest", "members", "sentiment")
    return join_groups(rows.drop("review", "_text"), labels, "_digest", ["sentiment"]).select(
        "user_id", "item_id", "recommend", "year_review", F.coalesce("sentiment", F.lit(NEUTRAL)).alias("sentiment"))


def review_length_profile(flat_reviews: DataFrame, factory: ScorerFactory,
                          max_chars: int = MAX_CHARS) -> DataFrame:
    """Per sentiment and length class: reviews, their share of the sentiment, and characters written and scored.

    ``short`` reviews reach the scorer whole, ``long`` ones only with their
    first ``max_chars`` code points; ``empty`` includes null.  All nine rows
    are always there.
    """
    size = F.coalesce(F.length("review"), F.lit(0))
    kind = F.when(size == 0, "empty").when(size <= max_chars, "short").otherwise("long")
    found = (flat_reviews.select(size.alias("size"), kind.alias("length_class"),
                                 score_column(F.col("review"), factory, max_chars).alias("_scores"))
             .groupBy(_label(F.col("_scores")).alias("sentiment"), "length_class")
             .agg(F.count(F.lit(1)).alias("reviews"), F.sum("size").alias("chars"),
                  F.sum(F.least("size", F.lit(max_chars))).alias("chars_scored")))
    classes = F.explode(F.array(*map(F.lit, ("empty", "short", "long"))))
    every = (flat_reviews.sparkSession.range(3).select(F.col("id").cast("int").alias("sentiment"),
                                                       classes.alias("length_class")))
    full = every.join(found, ["sentiment", "length_class"], "left").fillna(0)
    total = F.sum("reviews").over(Window.partitionBy("sentiment"))
    share = F.when(total > 0, F.col("reviews") / total)
    return full.select("sentiment", "length_class", "reviews", share.alias("share"), "chars", "chars_scored")


def sentiment_scores(flat_reviews: DataFrame, factory: ScorerFactory,
                     max_chars: int = MAX_CHARS) -> DataFrame:
    """Class probabilities (softmax of the scores) of every review, null when unscored."""
    scored = flat_reviews.withColumn("_scores", score_column(F.col("review"), factory, max_chars))
    p = _softmax3(F.col("_scores"))
    return scored.select("user_id", "item_id", "year_review", p[0].alias("p_negative"),
                         p[1].alias("p_neutral"), p[2].alias("p_positive"))


class LetterCountScorer:
    """Deterministic stand-in scorer for checking the labelling plumbing.

    Its three scores are the counts of the lower-case letters ``a``, ``i`` and
    ``o`` in the text, and it raises on the exact text ``BOOM``.  It says
    nothing about sentiment; it lets the pipeline run without model weights.
    """

    def __call__(self, texts: Sequence[str]) -> list[list[float]]:
        out = []
        for t in texts:
            if t == "BOOM":
                raise ValueError("scorer failure")
            out.append([float(t.count("a")), float(t.count("i")), float(t.count("o"))])
        return out


def letter_count_scorer() -> Scorer:
    """Factory of :class:`LetterCountScorer`."""
    return LetterCountScorer()


def onnx_scorer_factory(model_path: str, tokenizer_path: str) -> ScorerFactory:
    """Factory for a three-class sequence classifier exported to ONNX.

    ``model_path`` and ``tokenizer_path`` must be readable from every
    executor (a shared folder or files shipped with ``--files``).  The model
    is expected to take ``input_ids`` and ``attention_mask`` and return logits
    of shape ``(n, 3)``.
    """

    def factory() -> Scorer:
        import numpy as np
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.enable_padding()
        session = onnxruntime.InferenceSession(model_path)

        def score(texts: Sequence[str]):
            enc = tokenizer.encode_batch(list(texts))
            ids = np.array([e.ids for e in enc], dtype=np.int64)
            mask = np.array([e.attention_mask for e in enc], dtype=np.int64)
            return session.run(None, {"input_ids": ids, "attention_mask": mask})[0]

        return score

    return factory
