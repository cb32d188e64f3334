"""Language identification with bit-sliced Bloom filters of byte n-grams.

One table of slots serves every language: bit ``l`` of a slot belongs to the
filter of language ``l``, so a lookup returns all languages that hold an
n-gram at once.  A text goes to the language that holds most of its n-grams,
after taking off the share that the filter reports by chance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludica.llm.arrays import mix, slices, utf8

UNDETERMINED = "und"
GRAM = 4
PLANE = 64  # languages in one table of slots
#: Bytes of text to decide on at a time: their n-grams and slots take some forty times as much memory.
PIECE = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LOWER[[0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0x20


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters of all languages; ``slots`` has a row for each 64 languages."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray  # per language, how often an unknown n-gram is reported


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All 4-byte n-grams, each text padded with a blank on either side, and counts per text."""
    sizes = np.diff(offsets) + 2
    begins = np.cumsum(sizes) - sizes
    padded = np.full(int(sizes.sum()) + GRAM, 0x20, np.uint8)
    padded[np.arange(len(data)) + np.repeat(begins + 1 - offsets[:-1], sizes - 2)] = _LOWER[data]
    wide = padded.astype(np.uint32)
    grams = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    return grams[:int(sizes.sum())], begins


def _slots(grams: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    keys = mix(grams.astype(np.uint64) + np.uint64(1))
    mask = np.uint64(size - 1)
    return (keys & mask).astype(np.int64), (keys >> np.uint64(32) & mask).astype(np.int64)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          texts_per_language: int = 4000, least_share: float = 2e-5, rival: float = 0.4,
          slot_bits: int = 18) -> LanguageFilters:
    """Fit filters on labelled texts; rows without text or label are ignored.

    At most about ``texts_per_language`` texts of each language are read, chosen
    by the hash of the text.  An n-gram enters a language's filter when it makes
    up ``least_share`` of that language's n-grams and is at least ``rival`` times
    as frequent there as in any other language.  ``least_share`` also bounds what
    reaches the Spark driver: 1 / least_share n-grams for each language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
                   .where("text is not null and lang is not null")
    sizes = rows.groupBy("lang").count().orderBy("lang").collect()
    languages = [r.lang for r in sizes]
    if not languages:
        return LanguageFilters([], np.zeros((0, 1 << slot_bits), np.uint64), np.zeros(0))
    odds = F.create_map(*[F.lit(x) for r in sizes
                          for x in (r.lang, min(1.0, texts_per_language / r["count"]))])
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < odds[F.col("lang")] * (1 << 30))

    def count(batches):
        for batch in batches:
            data, offsets = utf8(batch["text"])
            labels = np.array(batch["lang"].to_pylist(), dtype=object)
            for first, last in slices(offsets):
                part = offsets[first:last + 1]
                grams, begins = _grams(data[part[0]:part[-1]], part - part[0])
                owner = np.repeat(labels[first:last], np.diff(np.append(begins, len(grams))))
                for lang in dict.fromkeys(labels[first:last]):
                    found, times = np.unique(grams[owner == lang], return_counts=True)
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang] * len(found), pa.string()),
                        "gram": found.astype(np.int64), "times": times.astype(np.int64)})

    counts = drawn.mapInArrow(count, "lang string, gram long, times long") \
                  .groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    totals = counts.groupBy("lang").agg(F.sum("times").alias("total"))
    frequent = counts.join(totals, "lang").withColumn("share", F.col("times") / F.col("total")) \
                     .where(F.col("share") >= least_share).select("lang", "gram", "share").toPandas()

    best = frequent.groupby("gram")["share"].transform("max")
    chosen = frequent[frequent["share"] >= rival * best]
    slots = np.zeros((-(-len(languages) // PLANE), 1 << slot_bits), np.uint64)
    chance = np.zeros(len(languages))
    for number, lang in enumerate(languages):
        plane, bit = slots[number // PLANE], np.uint64(1 << number % PLANE)
        grams = chosen.loc[chosen["lang"] == lang, "gram"].to_numpy(np.uint32)
        for places in _slots(grams, slots.shape[1]):
            plane[places] |= bit
        chance[number] = np.mean((plane & bit) != 0) ** 2
    return LanguageFilters(languages, slots, chance)


def _decide(filters: LanguageFilters, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    grams, begins = _grams(data, offsets)
    one, two = _slots(grams, filters.slots.shape[1])
    totals = np.diff(np.append(begins, len(grams)))
    held = np.zeros((len(filters.languages), len(begins)))
    for number, by_chance in enumerate(filters.chance):
        if number % PLANE == 0:
            plane = filters.slots[number // PLANE]
            known = plane[one] & plane[two]
        hits = np.add.reduceat(known >> np.uint64(number % PLANE) & np.uint64(1), begins)
        held[number] = np.maximum(hits - totals * by_chance, 0) / max(1 - by_chance, 1e-9)
    best = held.argmax(axis=0)
    return best, held.max(axis=0) / np.maximum(held.sum(axis=0), 1e-9)


def _decide_in_pieces(filters: LanguageFilters, data: np.ndarray, offsets: np.ndarray, size: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The result of ``_decide``, found for about ``size`` bytes at a time."""
    lang, score = np.zeros(len(offsets) - 1, np.int64), np.zeros(len(offsets) - 1)
    for first, last in slices(offsets, size):
        part = offsets[first:last + 1]
        if last < len(lang):  # the last n-grams reach into the next text
            part = np.append(part, min(part[-1] + 2, offsets[last + 1]))
        best, share = _decide(filters, data[part[0]:part[-1]], part - part[0])
        lang[first:last], score[first:last] = best[:last - first], share[:last - first]
    return lang, score


def predict(text: Column, filters: LanguageFilters) -> Column:
    """``struct<lang string, score double>`` for a text column.

    ``und`` with score 0 for null, for texts without a letter, and when no
    language was learned.  The score is the winner's share of all languages'
    corrected counts; ties go to the language that sorts first.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        lettered = pa.compute.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
        data, offsets = utf8(texts)
        names = np.array([*filters.languages, UNDETERMINED], dtype=object)
        lang, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        for first, last in slices(offsets) if filters.languages else ():
            part = offsets[first:last + 1]
            lang[first:last], score[first:last] = _decide_in_pieces(filters, data[part[0]:part[-1]], part - part[0])
        lang[~lettered], score[~lettered] = len(names) - 1, 0
        return pa.StructArray.from_arrays([pa.array(names[lang], pa.string()), pa.array(score)], fields=list(kind))

    return identify(text)
