"""Text quality by ordinal regression on graded ratings.

One weight per hashed token gives every text a single score.  Ordered
thresholds cut the scale of scores into grades (cumulative logistic links), so
the same weights give the expected grade and the chance of reaching any grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludica.llm.arrays import mix, slices, utf8

_BLANK, _WORD, _MARK = 0, 1, 2
_KINDS = np.full(256, _MARK, np.uint8)
_KINDS[[0x20, *range(0x09, 0x0E)]] = _BLANK
_KINDS[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = _WORD
_KINDS[128:] = _WORD
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A"):ord("Z") + 1] += np.uint64(32)

#: Beginnings of longer tokens, in bytes, that count as tokens too, so that inflected words share weights.
STEMS = (4, 6, 8)
#: Stand for a token that repeats the one before it, and for one written in capitals.
_REPEATED, _CAPITALS = np.uint64(1), np.uint64(2)


@dataclass(frozen=True)
class GradeModel:
    """``thresholds[k]`` separates ``grades[k]`` from ``grades[k + 1]``."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray


def _features(data: np.ndarray, offsets: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, slot and value of every token kind in a text; a text's squared values sum to one.

    Tokens are runs of letters and digits and runs of other marks, A-Z folded,
    and the beginnings of the longer ones.
    """
    kinds = _KINDS[data]
    heads = np.ones(len(data), bool)
    heads[1:] = kinds[1:] != kinds[:-1]
    heads[offsets[:-1][np.diff(offsets) > 0]] = True
    runs = np.flatnonzero(heads)
    if not len(runs):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    sizes = np.diff(np.append(runs, len(data)))
    place = (np.arange(len(data)) - np.repeat(runs, sizes)).astype(np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix(place << np.uint64(8) | _LOWER[data]), out=sums[1:])
    hashes = mix(sums[runs + sizes] - sums[runs])
    capitals = np.add.reduceat((data >= ord("A")) & (data <= ord("Z")), runs, dtype=np.int64)
    shown = kinds[runs] != _BLANK
    hashes, loud = hashes[shown], ((capitals == sizes) & (sizes > 1))[shown]
    text = np.searchsorted(offsets, runs[shown], "right") - 1

    again = np.zeros(len(hashes), bool)
    for back in (1, 2):  # "so so" and "so, so,"
        again[back:] |= (hashes[back:] == hashes[:-back]) & (text[back:] == text[:-back])
    runs, sizes = runs[shown], sizes[shown]
    longer = [sizes > size for size in STEMS]
    stems = [mix(~(sums[runs[some] + size] - sums[runs[some]])) for size, some in zip(STEMS, longer)]
    hashes = np.concatenate([hashes, np.full(again.sum(), _REPEATED), np.full(loud.sum(), _CAPITALS), *stems])
    text = np.concatenate([text, text[again], text[loud], *(text[some] for some in longer)])
    keys, times = np.unique(text * slots + (hashes % np.uint64(slots)).astype(np.int64), return_counts=True)
    text, slot = keys // slots, keys % slots
    return text, slot, np.sqrt(times / np.bincount(text, times, len(offsets) - 1)[text])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


def _fit(text: np.ndarray, slot: np.ndarray, value: np.ndarray, grade: np.ndarray, levels: int, slots: int,
         penalty: float, steps: int, rate: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of least penalised negative log-likelihood, by gradient steps of adapted size."""
    rows = np.arange(len(grade))
    share = np.cumsum(np.bincount(grade, minlength=levels))[:-1] / len(grade)
    bounds = np.log(share / (1 - share))
    # first threshold, then logarithms of the gaps: thresholds stay in order
    solved = np.concatenate([np.zeros(slots), bounds[:1], np.log(np.maximum(np.diff(bounds), 1e-3))])
    mean, spread = np.zeros_like(solved), np.zeros_like(solved)
    for step in range(1, steps + 1):
        weights, gaps = solved[:slots], np.exp(solved[slots + 1:])
        bounds = solved[slots] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(text, value * weights[slot], len(grade))
        below = np.zeros((len(grade), levels + 1))
        below[:, 1:-1], below[:, -1] = _sigmoid(bounds - score[:, None]), 1
        upper, lower = below[rows, grade + 1], below[rows, grade]
        likely = np.maximum(upper - lower, 1e-12)
        by_bound = np.bincount(grade, -upper * (1 - upper) / likely, levels)[:-1] \
            + np.bincount(grade, lower * (1 - lower) / likely, levels)[1:]
        tails = np.cumsum(by_bound[::-1])[::-1]
        slope = np.concatenate([np.bincount(slot, value * (1 - upper - lower)[text], slots) + penalty * weights,
                                tails[:1], tails[1:] * gaps]) / len(grade)
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        solved = solved - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return solved[:slots], solved[slots] + np.concatenate([[0.0], np.cumsum(np.exp(solved[slots + 1:]))])


def grade_labels(labels: DataFrame) -> DataFrame:
    """``doc_id, grade`` from flags: 0 toxic, 1 neither toxic nor good, 2 good.

    Rows without an id or without either flag give no grade.  Of several
    ratings of one document the lowest counts.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade")).where("doc_id is not null and grade is not null") \
                 .groupBy("doc_id").agg(F.min("grade").alias("grade"))


def train(docs: DataFrame, ratings: DataFrame, sample_chars: int = 30_000_000, slots: int = 1 << 17,
          penalty: float = 0.01, steps: int = 200, rate: float = 0.3) -> GradeModel:
    """Fit on documents (``doc_id``, ``text``) with a whole-number ``grade`` in ``ratings`` (a row per ``doc_id``).

    At most about ``sample_chars`` characters of whole rated texts are read,
    chosen by the hash of the id; they reach the Spark driver as hashed token
    counts.  Null texts and grades are ignored.  With fewer than two grades every text gets
    the one there is, or 0.
    """
    docs = docs.select("doc_id", "text").where("text is not null")
    ratings = ratings.select("doc_id", F.col("grade").cast("int").alias("grade")).where("grade is not null")
    total = docs.select("doc_id", F.length("text").alias("size")).join(ratings, "doc_id").agg(F.sum("size")).first()[0]
    odds = min(1.0, sample_chars / max(total or 0, 1))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < odds * (1 << 30)).join(ratings, "doc_id")

    def extract(batches):
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for first, last in slices(offsets):
                part = offsets[first:last + 1]
                text, slot, value = _features(data[part[0]:part[-1]], part - part[0], slots)
                cuts = np.searchsorted(text, np.arange(last - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["grade"].slice(first, last - first),
                     pa.ListArray.from_arrays(cuts, slot.astype(np.int32)),
                     pa.ListArray.from_arrays(cuts, value.astype(np.float32))], ["grade", "slots", "shares"])

    found = drawn.select("text", "grade").mapInArrow(extract, "grade int, slots array<int>, shares array<float>").toArrow()
    grades, grade = np.unique(found["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return GradeModel([int(g) for g in grades] or [0], np.zeros(slots), np.zeros(0))
    text = np.repeat(np.arange(len(grade)), found["slots"].combine_chunks().value_lengths().to_numpy())
    slot = found["slots"].combine_chunks().flatten().to_numpy()
    value = found["shares"].combine_chunks().flatten().to_numpy()
    return GradeModel([int(g) for g in grades],
                      *_fit(text, slot, value, grade, len(grades), slots, penalty, steps, rate))


def predict(text: Column, model: GradeModel, least: int) -> Column:
    """``struct<expected double, reaches double>``: mean grade, and the chance of grade ``least`` or better.

    A text without a token, or null, has the lowest grade and no chance.
    """
    grades = np.array(model.grades, float)
    good = grades >= least

    @F.arrow_udf("expected double, reaches double")
    def rate(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        chances = np.zeros((len(texts), len(grades)))
        chances[:, 0] = 1
        filled = np.zeros(len(texts), bool)
        for first, last in slices(offsets):
            part = offsets[first:last + 1]
            owner, slot, value = _features(data[part[0]:part[-1]], part - part[0], len(model.weights))
            score = np.bincount(owner, value * model.weights[slot], last - first)
            below = _sigmoid(model.thresholds - score[:, None])
            found = np.diff(below, axis=1, prepend=0, append=1)
            filled[first + owner] = True
            chances[first:last] = np.where(filled[first:last, None], found, chances[first:last])
        return pa.StructArray.from_arrays(
            [pa.array(chances @ grades), pa.array(np.where(filled, chances @ good, 0.0))], ["expected", "reaches"])

    return rate(text)
