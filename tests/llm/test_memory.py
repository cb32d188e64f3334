"""Texts are worked on piece by piece: the result is the same, in little memory."""

import tracemalloc

import numpy as np
import pyarrow as pa

from ludica.llm import jaccard, language


def _made_up(texts: int, longest: int):
    draw = np.random.default_rng(5)
    offsets = np.concatenate([[0], np.cumsum(draw.integers(0, longest, texts))])
    data = draw.integers(ord("a"), ord("f"), offsets[-1]).astype(np.uint8)
    slots = draw.integers(0, 8, (1, 1 << 12)).astype(np.uint64)
    return language.LanguageFilters(["de", "en", "fr"], slots, np.full(3, 0.25)), data, offsets


def test_pieces_change_no_result():
    made_up = _made_up(300, 12)
    whole = language._decide(*made_up)
    for size in (1, 7, 100, 1 << 20):
        for got, want in zip(language._decide_in_pieces(*made_up, size), whole, strict=True):
            assert np.array_equal(got, want)


def test_two_megabytes_of_text_need_little_memory():
    made_up = _made_up(2000, 2000)
    tracemalloc.start()
    language._decide_in_pieces(*made_up)
    assert tracemalloc.get_traced_memory()[1] < 40e6
    tracemalloc.stop()


def test_word_sets_of_two_megabytes_need_little_memory():
    texts = pa.array([" ".join(f"w{n * 7 % 977}" for n in range(first, first + 200)) for first in range(2000)])
    jaccard._sets(texts.slice(0, 10), 5)
    tracemalloc.start()
    keys, _ = jaccard._sets(texts, 5)
    assert tracemalloc.get_traced_memory()[1] - 2 * keys.nbytes < 40e6
    tracemalloc.stop()
