"""Links between texts that share most of their word n-grams.

The overlap of two texts is an entry of the product of the matrix "text by
n-gram" with its transpose.  The product is formed in blocks, and only where it
can matter: n-grams of a single text contribute nothing, and a text whose
other n-grams are too few for its size links with nothing.  What is left falls
into clusters that share a rare n-gram, and each cluster is multiplied block by
block, dropping pairs below the bound that their sizes set.  Of a large cluster,
a first look at some pairs joins most near copies; only pairs with a text outside
the largest group found are multiplied after that.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.llm.arrays import Words, mix, slices, utf8
from ludica.llm.components import connected_components
from ludica.llm.repeats import all_keys, holds, pack_keys, shared_keys, unpack_keys
from ludica.llm.storage import stored

SHARD_BYTES = 1 << 23
#: Bytes of text whose n-grams are found at a time; this takes some forty times as much memory.
PIECE = 1 << 18
#: Of n-grams kept for the product, 48 bits: two sets of a thousand meet by chance once in 10**8 pairs.
KEPT = np.uint64(0xFFFFFFFFFFFF0000)
#: An n-gram that more than one in ``DENSE`` of a block's pairs share is cheaper in a dense product.
DENSE, PAIRS = 800, 1 << 22


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, hashed and sorted, on end; and how many each has."""
    data, offsets = utf8(texts)
    keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, last in slices(offsets, PIECE):
        part = offsets[first:last + 1]
        words = Words(data[part[0]:part[-1]], part - part[0], fold_case=True)
        found, owner, _ = words.windows(size)
        for fewer in range(1, size):  # a shorter text is one n-gram as a whole
            short, short_owner, _ = words.windows(fewer)
            whole = words.counts()[short_owner] == fewer
            found, owner = np.append(found, short[whole]), np.append(owner, short_owner[whole])
        order = np.lexsort((found, owner))
        found, owner = found[order], owner[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        keys.append(found[new])
        counts.append(np.bincount(owner[new], minlength=last - first))
    return np.concatenate(keys), np.concatenate(counts)


def _least_overlap(a, b, percent: int):
    """The smallest overlap at which sets of these sizes are alike: 100 * overlap >= percent * union."""
    return -(-percent * (a + b) // (100 + percent))


def ngram_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row: id, number of n-grams, a 128-bit name of the set, and the n-grams that other texts hold.

    The last is null where they are too few for a link.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # To learn which n-grams other texts hold, the leading bits of their hashes do: enough
    # for one false match in a hundred or less, which costs time but changes no result.
    coarse = np.uint64((1 << 64) - (1 << max(0, 57 - int(total).bit_length())))
    shards = max(1, -(-total // SHARD_BYTES))
    bits = np.uint64(max(1, (shards // 2).bit_length()))
    sharded = docs.withColumn("shard", F.pmod(F.xxhash64("id", "text"), F.lit(shards))).repartition("shard")
    id_type = docs.schema["id"].dataType.simpleString()

    def keys_of(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = np.unique(_sets(shard["text"], size)[0] & coarse)
        return keys, (keys >> (np.uint64(64) - bits)).astype(np.int64)

    def describe(shard: pa.Table, answers: pa.Table) -> pa.Table:
        keys, counts = _sets(shard["text"], size)
        ordered = np.sort(keys)
        shared = holds(all_keys(answers), keys & coarse) | holds(ordered[1:][ordered[1:] == ordered[:-1]], keys)
        ends = np.cumsum(counts)
        sums = [np.append(np.uint64(0), np.cumsum(mix(keys + np.uint64(salt)), dtype=np.uint64)) for salt in (1, 2)]
        names = [(s[ends] - s[ends - counts]).view(np.int64) for s in sums]
        held = np.append(0, np.cumsum(shared))
        held = held[ends] - held[ends - counts]
        blocks = [pack_keys(keys[end - count:end][shared[end - count:end]] & KEPT) if some and 100 * some >= percent * count else None
                  for end, count, some in zip(ends, counts, held, strict=True)]
        return pa.table({"id": shard["id"], "n": pa.array(counts, pa.int64()), "name_a": pa.array(names[0]),
                         "name_b": pa.array(names[1]), "shared": pa.array(blocks, pa.binary())})

    answers = shared_keys(sharded, keys_of)
    return sharded.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(
        describe, f"id {id_type}, n long, name_a long, name_b long, shared binary")


def _rare_ngrams(sets: DataFrame, percent: int) -> DataFrame:
    """The n-grams by which linked sets are sure to meet.

    In any common order of all n-grams, two linked sets share one among the first
    ``n - least + 1`` of each.  N-grams of one text come first in that order and
    meet with nothing, so they only use up places.
    """

    def prefix(batches):
        for batch in batches:
            ids, grams = [], []
            for row, (n, block) in enumerate(zip(batch["n"].to_pylist(), batch["shared"], strict=True)):
                keys = unpack_keys(block.as_py())
                places = n - -(-percent * n // 100) + 1 - (n - len(keys))
                keys = keys[:max(places, 0)]
                ids.append(np.full(len(keys), row))
                grams.append(keys.view(np.int64))
            rows = np.concatenate([np.zeros(0, np.int64), *ids])
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(rows)), pa.array(np.concatenate([np.zeros(0, np.int64), *grams]))],
                                             ["id", "gram"])

    return sets.select("id", "n", "shared").mapInArrow(prefix, "id long, gram long")


def _groups(sets: DataFrame) -> int:
    """How many groups the small clusters share, so that each fits in memory however large the corpus is."""
    total = sets.agg(F.sum(F.octet_length("shared"))).first()[0] or 0
    return max(997, -(-total // SHARD_BYTES))


def _first_units(crowd: DataFrame, block: int) -> DataFrame:
    """A first look at large clusters, whose rows grow with the texts only: which ids to multiply together.

    Every part of about ``block`` texts is a unit, with the same sample of the
    whole cluster beside it, so that near copies in different parts are joined.
    """
    parts = F.ceil(F.col("total") / block).cast("long")
    part, every = F.pmod(F.xxhash64("id"), parts), F.sequence(F.lit(0).cast("long"), parts - 1)
    sampled = F.pmod(F.xxhash64(F.lit(1), "id"), 4 * parts) == 0
    cells = crowd.select("id", "cluster", part.alias("part"), F.explode(F.when(sampled, every).otherwise(F.array(part))).alias("cell"))
    unit = F.xxhash64("cluster", "cell")
    return cells.select("id", unit.alias("unit"), unit.alias("task"), (F.col("cell") == F.col("part")).alias("left"), F.lit(True).alias("right"))


def _other_units(crowd: DataFrame, percent: int, block: int) -> DataFrame:
    """The pairs of a large cluster that the first look leaves open: rows of a unit are ``left``, ``right`` or both.

    Two ``settled`` texts are known to be connected and needn't meet.  Texts are
    cut into bands of set size, so that sets more than one band apart can't be
    alike, and each band into parts of about ``block`` texts.
    """
    width = -math.log(percent / 100) if percent < 100 else 1e-9
    kind = ["cluster", "band", "settled"]
    placed = crowd.withColumn("band", F.floor(F.log(F.col("n").cast("double")) / width).cast("long"))
    kinds = stored(placed.groupBy(kind).agg(F.ceil(F.count("*") / block).cast("long").alias("parts")), "bands")
    others = kinds.select("cluster", *(F.col(c).alias(f"other_{c}") for c in ("band", "settled", "parts")))
    # In a pair of kinds, the lower band is left; within a band, the texts that aren't settled.
    place, other_place = (2 * F.col(f"{side}band") + F.col(f"{side}settled").cast("long") for side in ("", "other_"))
    meetings = kinds.join(others, "cluster").where((F.abs(F.col("other_band") - F.col("band")) <= 1) & ~(F.col("settled") & F.col("other_settled"))) \
        .select(*kind, "parts", "other_parts", (place < other_place).alias("ahead"), (place == other_place).alias("same"),
                F.xxhash64("cluster", F.least(place, other_place), F.greatest(place, other_place)).alias("pair"))

    part = F.pmod(F.xxhash64("id"), F.col("parts"))

    def cell(other):
        left = F.when(F.col("same"), part <= other).otherwise(F.col("ahead"))
        right = F.when(F.col("same"), part >= other).otherwise(~F.col("ahead"))
        return F.struct(F.when(left, part).otherwise(other).alias("row"), F.when(left, other).otherwise(part).alias("column"),
                        left.alias("left"), right.alias("right"))

    # A few kinds for each large cluster, so their table stays small.
    cells = placed.join(F.broadcast(meetings), kind).select(
        "id", "pair", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("other_parts") - 1), cell)).alias("cell"))
    unit = F.xxhash64("pair", "cell.row", "cell.column")
    return cells.select("id", unit.alias("unit"), unit.alias("task"), "cell.left", "cell.right")


def _by_ngram(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A sparse incidence matrix by columns: distinct n-grams, where each begins, how many rows hold it, and the rows."""
    keys = np.concatenate([np.zeros(0, np.uint64), *sets])
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[begins], begins, np.diff(np.append(begins, len(keys))), rows[order]


def _block_links(left: list[np.ndarray], right: list[np.ndarray], n_left: np.ndarray, n_right: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets are alike, from the product of their sparse incidence matrices.

    Each n-gram adds one to the overlap of every pair of rows that hold it.  Those that most
    rows hold, as in blocks of near copies, are added up by a product of small dense matrices.
    """
    keys, begins, counts, rows = _by_ngram(left)
    other_keys, other_begins, other_counts, other_rows = _by_ngram(right)
    _, here, there = np.intersect1d(keys, other_keys, assume_unique=True, return_indices=True)
    begins, counts, other_begins, other_counts = begins[here], counts[here], other_begins[there], other_counts[there]
    size = len(left) * len(right)
    common = counts * other_counts * DENSE > size
    product = np.zeros(size, np.int32)

    def entries(begins, counts):
        """Places of the rows of some columns, and the column of each."""
        column = np.repeat(np.arange(len(counts)), counts)
        return np.arange(len(column)) - (np.cumsum(counts) - counts)[column] + begins[column], column

    place, column = entries(begins[~common], counts[~common])
    partners = other_counts[~common][column]
    ends = np.cumsum(partners)
    first = 0
    while first < len(place):  # some millions of pairs at a time
        last = max(int(np.searchsorted(ends, (ends[first - 1] if first else 0) + PAIRS, "right")), first + 1)
        other, entry = entries(other_begins[~common][column[first:last]], partners[first:last])
        product += np.bincount(rows[place[first:last]][entry] * len(right) + other_rows[other], minlength=size).astype(np.int32)
        first = last
    product = product.reshape(len(left), len(right))
    most = np.flatnonzero(common)
    for first in range(0, len(most), 4096):
        part = most[first:first + 4096]
        sides = []
        for b, c, r, height in ((begins, counts, rows, len(left)), (other_begins, other_counts, other_rows, len(right))):
            matrix = np.zeros((height, len(part)), np.float32)
            place, column = entries(b[part], c[part])
            matrix[r[place], column] = 1
            sides.append(matrix)
        product += (sides[0] @ sides[1].T).astype(np.int32)
    return product >= _least_overlap(n_left[:, None], n_right[None, :], percent)


def _spanning(linked: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that connect the same rows as all links: a star or chain instead of a clique.  Columns number after rows."""
    rows, columns = linked.shape
    row_open, column_open, pairs = np.ones(rows, bool), np.ones(columns, bool), []
    for seed in range(rows):
        if not row_open[seed]:
            continue
        row_open[seed] = False
        fresh = [seed]
        while fresh:
            reached = np.flatnonzero(linked[fresh].any(axis=0) & column_open)
            column_open[reached] = False
            pairs += [(seed, rows + int(c)) for c in reached]
            more = np.flatnonzero(linked[:, reached].any(axis=1) & row_open) if len(reached) else []
            for row in more:
                row_open[row] = False
                pairs.append((seed, int(row)))
            fresh = list(more)
    return pairs


def link(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80,
         block: int = 1000) -> DataFrame:
    """One row per input row: id, ``n_shingles`` and ``component_id``.

    Words are split at ASCII white space with A-Z in lower case; a text's set holds
    its distinct sequences of ``size`` words, or all its words as one if they are
    fewer.  Texts link when ``100 * overlap >= percent * union``; the component is
    the smallest id reachable by links.  Null and blank texts have an empty set and
    link with nothing.  Rows of one id are each linked by their own text; a null id
    has no links and a null component.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = stored(ngram_sets(rows, size, percent), "ngram-sets")
    name = ["name_a", "name_b", "n"]
    # Texts with the same set are one node of the join, under their smallest id.
    same = sets.where("n > 0 and id is not null")
    nodes = same.groupBy(name).agg(F.min("id").alias("node"))
    single = stored(same.where("shared is not null").groupBy(name).agg(F.min(F.struct("id", "shared")).alias("first"))
                    .select("first.id", "n", "first.shared"), "join-nodes")

    rare = stored(_rare_ngrams(single, percent), "rare-ngrams")
    hubs = rare.groupBy("gram").agg(F.min("id").alias("hub"))
    clusters = connected_components(rare.join(hubs, "gram").where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")))
    members = single.select("id", "n").join(clusters, F.col("id") == F.col("node")).select("id", "n", F.col("component").alias("cluster"))
    # At most one row for every ``block`` texts.
    crowds = members.groupBy("cluster").agg(F.count("*").alias("total")).where(F.col("total") > block)
    members = stored(members.join(F.broadcast(crowds), "cluster", "left"), "members")

    def multiply(task: pa.Table) -> pa.Table:
        unit, ids, n = (task[c].to_numpy() for c in ("unit", "id", "n"))
        left, right = (task[c].to_numpy() for c in ("left", "right"))
        found = []
        order = np.argsort(unit, kind="stable")
        for rows_ in np.split(order, np.flatnonzero(np.diff(unit[order])) + 1):
            a, b = rows_[left[rows_]], rows_[right[rows_]]
            if not len(a) or not len(b):
                continue
            keys = {row: unpack_keys(task["shared"][int(row)].as_py()) for row in rows_}
            linked = _block_links([keys[r] for r in a], [keys[r] for r in b], n[a], n[b], percent)
            names = np.append(ids[a], ids[b])
            found += [(names[x], names[y]) for x, y in _spanning(linked) if names[x] != names[y]]
        table = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": table[:, 0], "b": table[:, 1]})

    def links_in(units: DataFrame) -> DataFrame:
        return units.join(single, "id").groupBy("task").applyInArrow(multiply, "a long, b long")

    # Small clusters are a unit each and share tasks.
    links = links_in(members.where("total is null").select(
        "id", F.col("cluster").alias("unit"), F.pmod("cluster", F.lit(_groups(single))).alias("task"), F.lit(True).alias("left"), F.lit(True).alias("right")))
    crowd = members.where("total is not null")
    if not crowd.isEmpty():
        first = stored(links_in(_first_units(crowd, block)), "first-links")
        crowd = crowd.join(connected_components(first), F.col("id") == F.col("node"), "left")
        largest = crowd.where("component is not null").groupBy("cluster", "component").count() \
            .groupBy("cluster").agg(F.max(F.struct("count", "component"))["component"].alias("largest"))
        settled = F.coalesce(F.col("component") == F.col("largest"), F.lit(False))
        crowd = stored(crowd.join(F.broadcast(largest), "cluster", "left").select("id", "n", "cluster", settled.alias("settled")), "crowd")
        links = links.union(first).union(links_in(_other_units(crowd, percent, block)))
    joined = connected_components(links).withColumnRenamed("node", "linked")
    component = nodes.join(joined, nodes["node"] == joined["linked"], "left") \
        .select(*name, F.coalesce("component", "node").alias("component_id"))
    return sets.join(component, name, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
