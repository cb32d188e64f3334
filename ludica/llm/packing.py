"""Packing of tokenised documents into sequences of fixed capacity.

Documents matter to packing only by their length, so the work is planned on
the histogram of lengths, which has at most ``capacity`` entries however many
documents there are.  A plan is a list of patterns (how many pieces of each
length share a sequence) with repeat counts.  Pieces then find their place in
the plan by their rank among the pieces of the same length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludica.llm.arrays import slices, utf8
from ludica.llm.bpe import WORD, Vocabulary
from ludica.llm.storage import stored


@dataclass(frozen=True)
class Plan:
    """Places by (length, rank): from ``begins`` on, ``each`` pieces share a sequence."""

    sequences: int
    by_program: int      # pieces placed by patterns of the linear program
    begins: np.ndarray   # length << 40 | rank of the first piece
    first: np.ndarray    # its sequence
    each: np.ndarray
    offset: np.ndarray


def _best_values(values: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For every room up to the capacity, the most valuable filling and the length to take first: a knapsack solved by dynamic programming."""
    lengths = np.flatnonzero(values > 0)
    worth = values[lengths]
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        fits = np.searchsorted(lengths, room, "right")
        if fits:
            offers = best[room - lengths[:fits]] + worth[:fits]
            pick = fits - 1 - offers[::-1].argmax()  # of equal ones the longest, which takes the fewest pieces
            if offers[pick] > best[room]:
                best[room], taken[room] = offers[pick], lengths[pick]
    return best, taken


def _pattern(first: int, prices: np.ndarray, best: np.ndarray, taken: np.ndarray, demand: np.ndarray) -> tuple[tuple[int, int], ...]:
    """(length, number) for a piece of length ``first`` and the best filling beside it, from the pieces that there are."""
    counts, room, left = {first: 1}, len(taken) - 1 - first, demand.copy()
    left[first] -= 1
    while room > 0:
        length = int(taken[room])
        if length and not left[length]:  # used up: the best of those left
            fits = np.flatnonzero((left[:room + 1] > 0) & (prices[:room + 1] > 0))
            if not len(fits):
                break
            length = int(fits[(prices[fits] + best[room - fits]).argmax()])
        if length:
            counts[length] = counts.get(length, 0) + 1
            left[length] -= 1
        room -= max(length, 1)
    return tuple(sorted(counts.items()))


def fractional_patterns(demand: np.ndarray, rounds: int = 60, slack: float = 0.3) -> list[tuple[tuple[tuple[int, int], ...], float]]:
    """Patterns and how often to use each, near the optimum of the configuration linear program.

    Multiplicative weights: a length is worth its tokens, and the less the more of its pieces are
    covered.  Every round prices patterns by a knapsack and uses those within ``slack`` of the best,
    each as often as uncovered pieces allow, so no length is covered more than once.
    """
    capacity = len(demand) - 1
    lengths, uncovered, used = np.arange(capacity + 1), demand.astype(np.float64), {}
    uncovered[0] = 0
    for _ in range(rounds):
        open_ = uncovered > 1e-6
        if not open_.any():
            break
        share = np.where(open_, 1 - uncovered / np.maximum(demand, 1), 1)
        prices = np.where(open_, lengths * np.exp(-2 * (share - share.min())), 0)
        best, taken = _best_values(prices, capacity)
        values = np.where(open_, prices + best[capacity - lengths], 0)
        before = len(used)
        for first in np.flatnonzero(values >= (1 - slack) * values.max())[::-1].tolist():
            pattern = _pattern(first, prices, best, taken, demand)
            times = min(uncovered[length] / number for length, number in pattern)
            if times > 0:
                used[pattern] = used.get(pattern, 0) + times
                for length, number in pattern:
                    uncovered[length] = max(uncovered[length] - times * number, 0)
        if len(used) == before:
            break
    return list(used.items())


def plan(demand: np.ndarray) -> Plan:
    """Sequences for ``demand[length]`` pieces of each length, up to the capacity.

    The linear program's full patterns are used as often as it says, rounded down, and then once more
    where the pieces allow it.  What is left is filled from the longest piece down, each time
    with the longest that fits.  A filling is repeated while the counts allow it, so the steps don't grow
    with the pieces.
    """
    left = demand.astype(np.int64).copy()
    left[0] = 0
    capacity = len(demand) - 1
    patterns = []
    full = [(p, t) for p, t in fractional_patterns(left) if sum(length * number for length, number in p) == capacity]
    for rounded in (int, lambda times: 1):
        for pattern, times in sorted(full, key=lambda use: -use[1]):
            used, each = np.array(pattern).T
            whole = min(rounded(times), int((left[used] // each).min()))
            if whole > 0:
                patterns.append((whole, used, each))
                left[used] -= whole * each
    planned = len(patterns)
    while left.any():
        counts, room = {}, capacity
        while room > 0:
            fits = np.flatnonzero(left[:room + 1] > 0)
            length = next((f for f in fits[::-1].tolist() if left[f] > counts.get(f, 0)), None)
            if length is None:
                break
            number = min(room // length, int(left[length]) - counts.get(length, 0))
            counts[length] = counts.get(length, 0) + number
            room -= number * length
        used = np.array(list(counts))
        each = np.array(list(counts.values()))
        whole = int((left[used] // each).min())
        patterns.append((whole, used, each))
        left[used] -= whole * each

    places, ranks, sequences = [], np.zeros(capacity + 1, np.int64), 0
    for whole, used, each in patterns:
        offset = 0
        for length, number in zip(used.tolist(), each.tolist(), strict=True):
            places.append((length << 40 | int(ranks[length]), sequences, number, offset))
            ranks[length] += whole * number
            offset += length * number
        sequences += whole
    table = np.array(sorted(places), np.int64).reshape(-1, 4)
    by_program = sum(whole * int(each.sum()) for whole, _, each in patterns[:planned])
    return Plan(sequences, by_program, *table.T.copy())


def _place(length: Column, rank: Column, made: Plan) -> Column:
    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        lengths, ranks = lengths.to_numpy(), ranks.to_numpy()
        keys = lengths.astype(np.int64) << 40 | ranks
        row = np.searchsorted(made.begins, keys, "right") - 1
        turn, seat = np.divmod(keys - made.begins[row], made.each[row])
        return pa.StructArray.from_arrays([pa.array(made.first[row] + turn), pa.array(made.offset[row] + seat * lengths)],
                                          ["sequence_id", "offset"])

    return place(length, rank)


@lru_cache(maxsize=1)
def token_reader(definition: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids; special tokens written in it become their ids.

    Get it once for many texts: finding it again compares the whole definition.
    """
    vocabulary = Vocabulary(definition)
    ids_of, special_ids = vocabulary.ids, vocabulary.special
    encoding = tiktoken.Encoding("file", pat_str=WORD.pattern, mergeable_ranks=ids_of, special_tokens=special_ids)
    special = regex.compile("(" + "|".join([regex.escape(name) for name in sorted(special_ids, key=len, reverse=True)] or [r"\b\B"]) + ")")

    @lru_cache(maxsize=1)
    def one_word() -> tiktoken.Encoding:
        """Takes a text as a single word; few texts need it, so it is made when the first one comes."""
        return tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ids_of, special_tokens={})

    def read(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of blanks too long for its search for words
            ids = [np.zeros(0, np.uint32)]
            for n, part in enumerate(special.split(text)):
                ids += [np.array([special_ids[part]])] if n % 2 else [one_word().encode_to_numpy(word) for word in WORD.findall(part)]
            return np.concatenate(ids)

    return read


def pack(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenise, cut and pack documents into sequences of at most ``capacity`` tokens.

    ``definition`` is the text of a byte-level BPE file of the tokenizers library.
    A document is its token ids and ``end_id``; null reads as empty.  Only longer
    documents are cut, into pieces of ``capacity`` tokens after a first piece that
    may be shorter.  One row per piece: the id, ``piece``, ``start`` (ids before
    it), ``length``, ``ids`` (its token ids, four bytes each, lowest byte first),
    and its place, ``sequence_id`` and ``offset``.
    Repeated rows are packed each on its own; an empty table gives an empty one.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def cut(batches):
        token_ids, ending = token_reader(definition), np.array([end_id], np.uint32)
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in (whole.slice(first, last - first) for whole in batches for first, last in slices(utf8(whole["text"])[1])):
            source, columns = [], [[], [], [], []]
            for row, text in enumerate(batch["text"]):
                ids = np.append(token_ids(text.as_py() or ""), ending).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    source.append(row)
                    for column, value in zip(columns, (piece, start, end - start, ids[start:end].tobytes()), strict=True):
                        column.append(value)
            lengths = np.array(columns[2], np.int64)
            order = np.argsort(lengths, kind="stable")
            found = np.bincount(lengths, minlength=capacity + 1)
            ranks = np.empty(len(lengths), np.int64)
            ranks[order] = np.arange(len(lengths)) - (np.cumsum(found) - found)[lengths[order]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(source, pa.int64())), pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()),
                 pa.array(lengths), pa.array(columns[3], pa.binary()),
                 pa.array(np.full(len(source), task, np.int64)), pa.array(ranks + seen[lengths])],
                ["id", "piece", "start", "length", "ids", "task", "rank"])
            seen += found

    # Stored, so that tasks run again later can't deal the ranks out anew.
    pieces = stored(rows.mapInArrow(cut, f"id {id_type}, piece int, start long, length long, ids binary, "
                                         "task long, rank long"), "pieces")
    # Stored too, so that Spark knows its size before the join and needn't shuffle the ids where it is small.
    counts = stored(pieces.groupBy("length", "task").count(), "piece-counts")
    demand = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():
        demand[row["length"]] = row["n"]
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return pieces.join(before, ["length", "task"]) \
        .withColumn("place", _place(F.col("length"), F.col("rank") + F.col("before"), plan(demand))) \
        .select(F.col("id").alias(id_col), "piece", "start", "length", "ids", "place.*")
