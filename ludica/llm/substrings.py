"""Removal of word sequences that an earlier document holds, by hashes of word windows.

Every window of a fixed number of words is written as a 64-bit hash, and equal
hashes in several documents are a repeat.  No suffix tree is built: a repeat of
at least a window's length consists of repeated windows, so these alone decide
which words go.  Windows are split into groups by their opening words: by the
first word alone, or by more where a group would grow beyond memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.llm.arrays import Words, mix, slices, utf8
from ludica.llm.ranges import range_number
from ludica.llm.repeats import all_keys, holds, shared_keys

PREFIXES = (1, 2, 4)  # words; a group that is still too large is split by whole windows
SLOTS = 1 << 12


def _windows(texts: pa.Array, size: int):
    """By slices of the texts: the first row, the words, and each window's hash, row and first word."""
    data, offsets = utf8(texts)
    for first, last in slices(offsets):
        part = offsets[first:last + 1]
        words = Words(data[part[0]:part[-1]], part - part[0])
        yield first, words, *words.windows(size)


def _prefix_sizes(docs: DataFrame, window: int) -> dict[int, np.ndarray]:
    """How many suffixes open with the words of each slot, by number of words; the table's size is fixed."""
    prefixes = [size for size in PREFIXES if size < window]

    def count(batches):
        totals = np.zeros((len(prefixes), SLOTS), np.int64)
        for batch in batches:
            for _, words, _, _, begin in _windows(batch["text"], window):
                for row, size in enumerate(prefixes):
                    totals[row] += np.bincount((words.rolling(size)[begin] % SLOTS).astype(np.int64), minlength=SLOTS)
        row, slot = np.nonzero(totals)
        yield pa.RecordBatch.from_pydict({"prefix": np.array(prefixes)[row], "slot": slot, "suffixes": totals[row, slot]}) \
            if len(row) else pa.RecordBatch.from_pydict({n: pa.array([], pa.int64()) for n in ("prefix", "slot", "suffixes")})

    sizes = {size: np.zeros(SLOTS, np.int64) for size in prefixes}
    counted = docs.select("text").mapInArrow(count, "prefix long, slot long, suffixes long")
    for row in counted.groupBy("prefix", "slot").agg(F.sum("suffixes").alias("suffixes")).collect():
        sizes[row.prefix][row.slot] = row.suffixes
    return sizes


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13,
                           group_suffixes: int = 2_000_000, rows_per_shard: int = 2_500) -> DataFrame:
    """One row per input row: id, ``n_words``, ``n_removed``, and ``text`` of the words that stay.

    A word goes if some window of ``window`` words covers it whose words, in
    order, also stand in a row with a smaller id.  Windows are judged on the
    input.  The text is joined by single blanks.  Null and blank texts have no
    words.  A null id is smaller than any other; rows of equal id don't count
    against one another.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    sizes = _prefix_sizes(rows, window)
    suffixes = int(next(iter(sizes.values())).sum()) if sizes else 0
    bins = np.uint64(max(1, -(-suffixes // group_suffixes)))
    sharded = rows.withColumn("shard", range_number(rows, "id", "text", rows_per_shard)).repartition("shard")

    def suffix_keys(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, groups = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, words, found, _, begin in _windows(shard["text"], window):
            group, open_ = mix(found), np.ones(len(found), bool)
            for size, counts in sizes.items():
                prefix = words.rolling(size)[begin]
                fits = open_ & (counts[(prefix % SLOTS).astype(np.int64)] <= group_suffixes)
                group[fits] = mix(prefix[fits] % SLOTS + np.uint64(size * SLOTS))
                open_ &= ~fits
            keys.append(found)
            groups.append((group % bins).astype(np.int64))
        return np.concatenate(keys), np.concatenate(groups)

    def remove(shard: pa.Table, answers: pa.Table) -> pa.Table:
        earlier = all_keys(answers)
        ids = shard["id"].combine_chunks()
        order = np.unique(ids.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False), return_inverse=True)[1]
        parts = list(_windows(shard["text"], window))
        keys = np.concatenate([np.zeros(0, np.uint64), *(part[2] for part in parts)])
        owners = np.concatenate([np.zeros(0, np.int64), *(order[part[0] + part[3]] for part in parts)])
        # Within the shard, the smallest id that holds each window.
        by_key = np.lexsort((owners, keys))
        opens = np.ones(len(keys), bool)
        opens[1:] = keys[by_key][1:] != keys[by_key][:-1]
        smallest = np.empty(len(keys), np.int64)
        smallest[by_key] = owners[by_key][opens][np.cumsum(opens) - 1]
        repeated = (owners > smallest) | holds(earlier, keys)

        n_words, n_removed, texts, done = [], [], [], 0
        data, offsets = utf8(shard["text"])
        for first, words, found, _, begin in parts:
            flagged = begin[repeated[done:done + len(found)]]
            done += len(found)
            edges = np.bincount(flagged, minlength=len(words.starts) + window + 1)
            edges[window:] -= np.bincount(flagged, minlength=len(words.starts) + 1)[:len(edges) - window]
            gone = np.cumsum(edges)[:len(words.starts)] > 0
            total = np.append(0, np.cumsum(gone))
            for row in range(len(words.first) - 1):
                begin_word, end_word = words.first[row], words.first[row + 1]
                removed = int(total[end_word] - total[begin_word])
                kept = data[offsets[first + row]:offsets[first + row + 1]].tobytes().split()
                if removed:
                    kept = [kept[n] for n in np.flatnonzero(~gone[begin_word:end_word]).tolist()]
                n_words.append(end_word - begin_word)
                n_removed.append(removed)
                texts.append(b" ".join(kept).decode())
        return pa.table({"id": ids, "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                         "text": pa.array(texts, pa.string())})

    answers = shared_keys(sharded, suffix_keys, earlier_only=True)
    kept = sharded.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(
        remove, f"id {id_type}, n_words long, n_removed long, text string")
    return kept.select(F.col("id").alias(id_col), "n_words", "n_removed", "text")
