"""Byte-level BPE encoding by walking a trie of a batch's distinct words.

BPE splits text into words and encodes each alone.  The encoding of a prefix
is fixed by its last token: the token before it is the last token of the
shorter prefix.  So every trie node needs only one token, found from those of
the nodes above it, and words that share a prefix share the work for it.  All
nodes at one depth are worked out together, as arrays.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from ludica.llm.arrays import slices, utf8

#: How byte-level BPE splits text into words.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
ENDLESS = 1 << 40
BATCH_BYTES = 1 << 23


def _byte_letters() -> dict[str, int]:
    """The vocabulary file writes each byte as a printable letter: itself, or one from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class Ragged:
    """Rows of different length on end."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values, self.sizes = values, sizes
        self.begins = np.cumsum(sizes) - sizes

    def take(self, rows: np.ndarray) -> Ragged:
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.begins[rows] - ends + sizes, sizes)
        return Ragged(self.values[places], sizes)

    def join(self, counts: np.ndarray) -> Ragged:
        """Rows of rows: the first counts[0] rows become one, and so on."""
        edges = np.append(0, np.cumsum(self.sizes))[np.append(0, np.cumsum(counts))]
        return Ragged(self.values, np.diff(edges))

    def binary(self) -> pa.Array:
        """Each row as its bytes, in little-endian order."""
        data = np.ascontiguousarray(self.values)
        ends = np.append(0, np.cumsum(self.sizes)) * data.itemsize
        return pa.Array.from_buffers(pa.large_binary(), len(self.sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])


class Vocabulary:
    """Tokens and merges of a byte-level BPE file of the tokenizers library, given its text."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        letters = _byte_letters()
        written = parsed["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.ids = {bytes(letters[c] for c in token): number for token, number in written.items()
                    if token not in self.special}
        tokens = {number: token for token, number in self.ids.items()}
        tokens |= {number: text.encode() for text, number in self.special.items()}
        listed = [tokens.get(number, b"") for number in range(max(tokens) + 1)]
        self.tokens = Ragged(np.frombuffer(b"".join(listed), np.uint8), np.array([len(t) for t in listed]))
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in parsed["model"]["merges"]]
        pairs = np.array([written[left] << 32 | written[right] for left, right in merges], np.int64)
        self.ranks = np.argsort(pairs)
        self.pairs = pairs[self.ranks]
        # When each token was built, and its two parts; bytes were there before any merge.
        self.built = np.full(len(listed), -1, np.int64)
        built = np.array([written[left + right] for left, right in merges], np.int64)
        self.built[built[::-1]] = np.arange(len(merges))[::-1]
        self.left, self.right = pairs[self.built] >> 32, pairs[self.built] & 0xFFFFFFFF

    def adjacent(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether BPE leaves each ``left`` next to its ``right``.

        Goes back in time from the finished tokens, undoing at each step the later
        merge of the two that touch the border.  If the tokens then at the border
        could have merged before that step, BPE would have merged them.
        """
        fits, before = np.ones(len(left), bool), np.full(len(left), ENDLESS)
        rows = np.arange(len(left))
        while len(rows):
            pairs = left << 32 | right
            places = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            merged = (self.pairs[places] == pairs) & (self.ranks[places] < before)
            fits[rows[merged]] = False
            left_built, right_built = self.built[left], self.built[right]
            on = ~merged & ((left_built >= 0) | (right_built >= 0))
            rows, left, right, left_built, right_built = (x[on] for x in (rows, left, right, left_built, right_built))
            # Equal merges run from left to right, so the right one is undone first.
            undo_left = left_built > right_built
            before = np.where(undo_left, left_built, right_built + 1)
            left, right = np.where(undo_left, self.right[left], left), np.where(undo_left, right, self.left[right])
        return fits

    def decode(self, ids: Ragged) -> list[str]:
        """The texts of token ids; bytes that are not UTF-8 become replacement characters."""
        spelled = self.tokens.take(ids.values)
        ends = np.append(0, np.cumsum(spelled.sizes))[np.append(0, np.cumsum(ids.sizes))]
        data = spelled.values.tobytes()
        return [data[begin:end].decode("utf-8", "replace") for begin, end in zip(ends[:-1], ends[1:], strict=True)]


class WordTrie:
    """Encodes distinct words together."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._automaton()

    def _automaton(self) -> None:
        """Moves between the openings of tokens: after each byte, the longest one that ends there."""
        ids = self.vocabulary.ids
        openings = sorted({token[:size] for token in ids for size in range(len(token) + 1)}, key=lambda o: (len(o), o))
        number = {opening: n for n, opening in enumerate(openings)}
        self.moves = np.zeros((len(openings), 256), np.int32)
        self.longest = np.zeros(len(openings), np.int32)   # longest token that ends at an opening
        self.shorter = np.zeros(len(self.vocabulary.tokens.sizes), np.int32)  # next token that ends there
        back = np.zeros(len(openings), np.int32)
        longer = [([], []) for _ in openings]
        for n, opening in enumerate(openings[1:], 1):
            for held, value in zip(longer[number[opening[:-1]]], (opening[-1], n), strict=True):
                held.append(value)
        for n, opening in enumerate(openings):
            if n:
                parent, byte = number[opening[:-1]], opening[-1]
                back[n] = self.moves[back[parent], byte] if parent else 0
                self.moves[n] = self.moves[back[n]]
                self.longest[n] = self.longest[back[n]]
                if opening in ids:
                    self.shorter[ids[opening]] = self.longest[back[n]]
                    self.longest[n] = ids[opening]
            self.moves[n, longer[n][0]] = longer[n][1]

    def encode(self, words: pa.Array) -> Ragged:
        """Token ids of distinct non-empty words."""
        order = pc.sort_indices(words).to_numpy()
        data, offsets = utf8(words.take(pa.array(order)))
        starts, sizes = offsets[:-1], np.diff(offsets)
        if not len(sizes):
            return Ragged(np.zeros(0, np.uint32), np.zeros(0, np.int64))
        # Nodes of a word at depth d lie at levels[d] + rank, where longer words rank first.
        rank = np.empty(len(sizes), np.int64)
        rank[np.argsort(-sizes, kind="stable")] = np.arange(len(sizes))
        levels = np.append(0, np.cumsum(np.bincount(sizes)[::-1])[::-1]).cumsum()
        last = np.zeros(levels[-1], np.int32)
        length = self.vocabulary.tokens.sizes
        alive, node, at = np.arange(len(sizes)), np.zeros(len(sizes), np.int64), np.zeros(1, np.int32)
        for depth in range(1, int(sizes.max()) + 1):
            keep = sizes[alive] >= depth
            alive, node = alive[keep], node[keep]
            byte = data[starts[alive] + depth - 1]
            fresh = np.ones(len(alive), bool)  # sorted words with the same prefix stand together
            fresh[1:] = (node[1:] != node[:-1]) | (byte[1:] != byte[:-1])
            at = self.moves[at[node[fresh]], byte[fresh]]
            places = rank[alive[fresh]]
            token = self.longest[at]
            open_ = np.flatnonzero(length[token] < depth)
            while len(open_):
                before = last[levels[depth - length[token[open_]]] + places[open_]]
                pairs, number = np.unique(before.astype(np.int64) << 32 | token[open_], return_inverse=True)
                open_ = open_[~self.vocabulary.adjacent(pairs >> 32, pairs & 0xFFFFFFFF)[number]]
                token[open_] = self.shorter[token[open_]]
                open_ = open_[length[token[open_]] < depth]
            node = np.cumsum(fresh) - 1
            last[levels[depth] + rank[alive]] = token[node]
        # Walk back from the end of every word.
        steps, rest, left = [], np.arange(len(sizes)), sizes.copy()
        while len(rest):
            token = last[levels[left[rest]] + rank[rest]]
            steps.append((rest, token))
            left[rest] -= length[token]
            rest = rest[left[rest] > 0]
        counts = np.zeros(len(sizes), np.int64)
        for rows, _ in steps:
            counts[rows] += 1
        ends = np.cumsum(counts)
        ids = np.empty(ends[-1], np.uint32)
        for back, (rows, token) in enumerate(steps, 1):
            ids[ends[rows] - back] = token
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        return Ragged(ids, counts).take(back)


class TextEncoder:
    """Whole texts to token ids.

    BPE words never reach across a blank that follows a visible character, so
    texts are cut there and each distinct part is split into words once.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.trie = vocabulary, WordTrie(vocabulary)
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def encode(self, texts: pa.Array) -> Ragged:
        """Ids of each text; special tokens written in a text become their ids, null has none."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        split = pc.split_pattern(texts, " ")
        first = split.offsets.to_numpy()[:-1]
        counts = np.diff(split.offsets.to_numpy())
        coded = split.values.dictionary_encode()
        parts, piece = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), parts, pa.scalar("", pa.large_string()))
        plain = pc.utf8_is_alpha(parts).to_numpy(zero_copy_only=False)

        # Pieces are the distinct parts, then each text's opening, then texts taken whole.
        odd = np.flatnonzero(~plain)
        listed, uncut = [], np.zeros(len(parts), bool)
        for row, part in zip(odd.tolist(), spaced.take(pa.array(odd)).to_pylist(), strict=True):
            uncut[row] = part[1:2].isspace() or part == " "  # inside a run of white space
            listed.append(WORD.findall(part))
        listed += [WORD.findall(opening) for opening in split.values.take(pa.array(first)).to_pylist()]
        later = uncut[piece]
        later[first] = False
        whole = np.zeros(len(texts), bool)
        whole[np.repeat(np.arange(len(texts)), counts)[later]] = True
        for name in self.vocabulary.special:
            whole |= pc.match_substring(texts, name).to_numpy(zero_copy_only=False)
        rows = np.flatnonzero(whole)
        for text in texts.take(pa.array(rows)).to_pylist():
            cut = self.special.split(text) if self.special else [text]
            listed.append([word for n, part in enumerate(cut) for word in ([part] if n % 2 else WORD.findall(part))])

        # All words, the plain parts' first, and what each piece consists of.
        split_words = pa.array([word for words in listed for word in words], pa.large_string())
        words = pa.concat_arrays([spaced.filter(pa.array(plain)), split_words]).dictionary_encode()
        distinct, numbers = words.dictionary, words.indices.to_numpy().astype(np.int64)
        sizes = np.ones(len(parts) + len(texts) + len(rows), np.int64)
        begins = np.empty(len(sizes), np.int64)
        n_plain = int(plain.sum())
        others = np.append(odd, np.arange(len(parts), len(sizes)))
        sizes[others] = [len(words) for words in listed]
        begins[:len(parts)][plain] = np.arange(n_plain)
        begins[others] = n_plain + np.cumsum(sizes[others]) - sizes[others]
        pieces = Ragged(numbers, sizes)
        pieces.begins = begins

        ids = self.trie.encode(distinct)
        for name, number in self.vocabulary.special.items():
            place = pc.index(distinct, pa.scalar(name, pa.large_string())).as_py()
            if place >= 0:
                ids = self._replaced(ids, place, number)

        piece[first] = len(parts) + np.arange(len(texts))
        piece[first[whole]] = len(parts) + len(texts) + np.arange(len(rows))
        used = np.repeat(~whole, counts)
        used[first] = True
        counts = np.where(whole, 1, counts)
        inside = pieces.take(piece[used])
        return ids.take(inside.values).join(inside.join(counts).sizes)

    @staticmethod
    def _replaced(ids: Ragged, place: int, number: int) -> Ragged:
        begin = ids.begins[place]
        values = np.concatenate([ids.values[:begin], [number], ids.values[begin + ids.sizes[place]:]]).astype(np.uint32)
        sizes = ids.sizes.copy()
        sizes[place] = 1
        return Ragged(values, sizes)


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """The encoder of a definition, built once in each Python worker."""
    return TextEncoder(Vocabulary(definition))


def encode_and_decode(text: Column, definition: str) -> Column:
    """``struct<ids binary, text string>``: a text's token ids, and what they decode to.

    ``definition`` is the text of a byte-level BPE file of the tokenizers library.
    Ids are little-endian 32-bit integers.  Null is encoded as the empty text,
    which has no ids.
    """

    @F.arrow_udf("ids binary, text string")
    def round_trip(texts: pa.Array) -> pa.Array:
        encoder, done = text_encoder(definition), []
        for first, last in slices(utf8(texts)[1], BATCH_BYTES):
            ids = encoder.encode(texts.slice(first, last - first))
            decoded = pa.array(encoder.vocabulary.decode(ids), pa.string())
            done.append(pa.StructArray.from_arrays([ids.binary().cast(pa.binary()), decoded], ["ids", "text"]))
        kind = pa.struct([("ids", pa.binary()), ("text", pa.string())])
        return pa.concat_arrays(done) if done else pa.array([], kind)

    return round_trip(text)
