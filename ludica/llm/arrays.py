"""Arrow text columns as NumPy arrays, and hashes of their words.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  These six never occur inside a longer UTF-8
character, so splitting bytes equals splitting text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the key."""
    keys = keys ^ (keys >> np.uint64(30))
    keys = keys * np.uint64(0xBF58476D1CE4E5B9)
    keys = keys ^ (keys >> np.uint64(27))
    keys = keys * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def _codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_CODES = {fold: _codes(fold) for fold in (False, True)}


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base modulo 2**64, and of its inverse."""
    both = []
    for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts on end, and where each begins; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, ends, data = texts.buffers()
    if not len(texts) or ends is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes; a longer text stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


class Words:
    """The words of some texts: byte spans, hashes and each text's share of them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold_case: bool = False):
        inside = ~_SPACE[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        filled = np.flatnonzero(np.diff(offsets))
        heads, tails = offsets[filled], offsets[filled + 1] - 1
        opens[heads], closes[tails] = inside[heads], inside[tails]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        #: words first[i] to first[i + 1] belong to text i
        self.first = np.searchsorted(self.starts, offsets)
        size = 1 << max(len(data), 1).bit_length()
        powers, inverse = _powers(size)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[fold_case][data] * powers[:len(data)], out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows of ``size`` words inside one text: hash, text and first word of each."""
        room = np.maximum(self.counts() - size + 1, 0)
        text = np.repeat(np.arange(len(room)), room)
        begin = np.arange(room.sum()) - np.repeat(np.cumsum(room) - room, room) + self.first[text]
        return self.rolling(size)[begin], text, begin

    def rolling(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from every word on, regardless of texts."""
        total = max(len(self.hashes) - size + 1, 0)
        keys = np.full(total, size, np.uint64)
        for shift in range(size):
            keys = keys * _STEP + self.hashes[shift:shift + total]
        return mix(keys)
