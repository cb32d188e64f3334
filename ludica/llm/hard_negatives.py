"""Hard negatives: rows of another label that score close to, but below, an anchor's positives.

All vectors are packed by sort-tile-recursive packing into R-trees, one per slab
of the first coordinate.  The bounding box of a node gives an interval for each
coordinate, hence an interval for the inner product with any anchor.  Anchors
meet each slab in blocks: a queue opens the box of the highest possible score
first, and drops boxes that lie outside the wanted scores or strictly below the
worst score already found.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludica.llm.storage import stored
from ludica.llm.vectors import matrix, of_one_length, usable, whole

SLAB, LEAF, FAN = 1 << 14, 512, 8
#: Anchors searched together; and such blocks, and slabs, in one task at most.
BLOCK, BLOCKS, SLABS = 256, 256, 16


def _narrow(x: np.ndarray) -> bytes:
    """Whole numbers in two bytes each where they fit, else in eight."""
    return x.astype("<i2" if not x.size or np.abs(x).max() < 1 << 15 else "<i8").tobytes()


def _wide(data: bytes, rows: int, length: int) -> np.ndarray:
    return np.frombuffer(data, "<i2" if len(data) == 2 * rows * length else "<i8").reshape(rows, length)


def tiles(x: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Row numbers of each leaf: sort by a coordinate, cut into equal slices, and pack each by the next coordinate."""
    axes = np.argsort(x.min(0).astype(np.int64) - x.max(0), kind="stable") if len(x) else []

    def pack(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        pages = -(-len(rows) // leaf)
        if pages <= 1:
            return [rows]
        left = len(axes) - depth
        slices = pages if left <= 1 else int(np.ceil(pages ** (1 / left)))
        rows = rows[np.argsort(x[rows, axes[min(depth, len(axes) - 1)]], kind="stable")]
        return [found for part in np.array_split(rows, slices) for found in pack(part, depth + 1)]

    return pack(np.arange(len(x)), 0)


class Tree:
    """A packed R-tree over the rows of one slab."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, leaf: int = LEAF):
        self.ids = np.sort(ids)
        self.places = 1 << len(ids).bit_length()
        # Of equal scores the smaller id comes first: a row's key is score * places + place.
        place = self.places - 1 - np.argsort(np.argsort(ids, kind="stable"), kind="stable")
        self.leaves = [(ids[rows], labels[rows], x[rows], place[rows]) for rows in tiles(x, leaf)]
        boxes = tuple(np.array([side(x, axis=0) for _, _, x, _ in self.leaves], np.int64) for side in (np.min, np.max))
        self.levels = [boxes]
        while len(boxes[0]) > 1:
            cuts = np.arange(0, len(boxes[0]), FAN)
            boxes = np.minimum.reduceat(boxes[0], cuts), np.maximum.reduceat(boxes[1], cuts)
            self.levels.append(boxes)
        self.longest = int(np.abs(x).max()) if x.size else 0

    def best(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, low: np.ndarray, high: np.ndarray, k: int,
             same_label: bool) -> tuple[np.ndarray, ...]:
        """For every anchor and score window, its ``k`` first rows: anchor, window, id and score of each.

        ``low`` and ``high`` have a row per anchor and a column per window, both ends included.
        """
        reach = (int(np.abs(x).max()) * self.longest * x.shape[1] + 1) * self.places
        if reach >= 1 << 62:
            raise OverflowError("inner products exceed 64-bit numbers")
        kind = np.float64 if reach < 1 << 53 else np.int64  # floats are exact up to there, and faster
        anchors, above, below = x.astype(kind), np.maximum(x, 0).astype(kind), np.minimum(x, 0).astype(kind)
        low, high = np.maximum(low, -reach // self.places).astype(kind), np.minimum(high, reach // self.places).astype(kind)
        bounds = [(above @ lo.T + below @ hi.T, above @ hi.T + below @ lo.T) for lo, hi in
                  ((lo.astype(kind), hi.astype(kind)) for lo, hi in self.levels)]
        last = high * self.places + self.places - 1
        nothing = low * self.places - 1
        found = np.repeat(nothing[:, :, None], k, axis=2)  # keys, lowest first
        top = len(bounds) - 1
        queue = [(-bounds[top][1].max(), top, 0)]
        while queue:
            _, level, node = heapq.heappop(queue)
            least, most = (side[:, node, None] for side in bounds[level])
            wanted = (low <= high) & (least <= high) & (most >= low) & (np.minimum(most, high) >= found[:, :, 0] // self.places)
            rows = np.flatnonzero(wanted.any(axis=1))
            if not len(rows):
                continue
            if level:
                for child in range(node * FAN, min(node * FAN + FAN, len(self.levels[level - 1][0]))):
                    heapq.heappush(queue, (-bounds[level - 1][1][rows, child].max(), level - 1, child))
                continue
            leaf_ids, leaf_labels, leaf, place = self.leaves[node]
            keys = anchors[rows] @ leaf.T.astype(kind) * self.places + place
            fits = ((labels[rows, None] == leaf_labels) == same_label) & (ids[rows, None] != leaf_ids)
            for window in np.flatnonzero(wanted.any(axis=0)):
                new = fits & (keys > found[rows, window, 0, None]) & (keys <= last[rows, window, None])
                some = np.flatnonzero(new.any(axis=1))
                if len(some):
                    offers = np.where(new[some], keys[some], nothing[rows[some], window, None])
                    offers = np.concatenate([found[rows[some], window], np.partition(offers, -min(k, offers.shape[1]), axis=1)[:, -k:]], axis=1)
                    found[rows[some], window] = np.sort(offers, axis=1)[:, -k:]
        anchor, window, place = np.nonzero(found > nothing[:, :, None])
        keys = found[anchor, window, place].astype(np.int64)
        scores = keys // self.places
        return anchor, window, self.ids[self.places - 1 - (keys - scores * self.places)], scores


def _packed_slabs(points: DataFrame, length: int) -> DataFrame:
    """One row per slab of about ``SLAB`` points that neighbour in their first coordinate."""
    number = max(1, -(-points.count() // SLAB))

    def pack(batches):
        parts = [pa.Table.from_batches([batch]) for batch in batches if len(batch)]
        if parts:
            rows = pa.concat_tables(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int64()), *(pa.array([rows[c].to_numpy()], pa.list_(pa.int64())) for c in ("id", "label")),
                 pa.array([_narrow(matrix(rows["x"], length))], pa.binary())], ["slab", "ids", "labels", "x"])

    # The id spreads rows with the same coordinate over slabs.
    slabs = points.repartitionByRange(number, F.col("x")[0], "id").select("id", "label", "x")
    return stored(slabs.mapInArrow(pack, "slab long, ids array<long>, labels array<long>, x binary"), "slabs")


def _search(anchors: DataFrame, slabs: DataFrame, length: int, k: int, window: tuple[int, int] | None) -> DataFrame:
    """The ``k`` first rows of each group of slabs for every anchor, as ``anchor``, ``positive``, ``positive_score``, ``other`` and ``score``.

    Without ``window``: rows of the anchor's label.  With it: rows of other labels, for each of the anchor's
    ``positives`` those whose score is between these percentages of the positive's.
    """

    def pack(batches):
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                part = batch.slice(first, BLOCK)
                positives = part["positives"].to_pylist()
                wide = max((len(p) for p in positives), default=0)
                # Without a positive there is no score to stay below: an empty window.
                ids, scores = ([v for p in positives for v in [q[c] for q in p] + [gap] * (wide - len(p))] for c, gap in (("id", -1), ("score", -1)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([hash((TaskContext.get().partitionId(), part["id"][0].as_py())) % (1 << 40)], pa.int64()),
                     *(pa.array([part[c].to_numpy()], pa.list_(pa.int64())) for c in ("id", "label")),
                     pa.array([_narrow(matrix(part["x"], length))], pa.binary()), *(pa.array([v], pa.list_(pa.int64())) for v in (ids, scores))],
                    ["block", "ids", "labels", "x", "positives", "scores"])

    blocks = stored(anchors.select("id", "label", "x", "positives").mapInArrow(
        pack, "block long, ids array<long>, labels array<long>, x binary, positives array<long>, scores array<long>"), "anchor-blocks")
    groups = -(-blocks.count() // BLOCKS) or 1
    # The more slabs in a task, the fewer copies of the anchors and the fewer results to merge.
    number = slabs.count()
    shelves = min(number, max(-(-number // SLABS), -(-slabs.sparkSession.sparkContext.defaultParallelism // groups))) or 1
    left = slabs.withColumn("shelf", F.pmod("slab", F.lit(shelves))).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    right = blocks.withColumn("group", F.pmod("block", F.lit(groups)).cast("int")) \
                  .withColumn("shelf", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shelves - 1).cast("long"))))

    def meet(slabs: pa.Table, blocks: pa.Table) -> pa.Table:
        columns, trees = [[], [], [], [], []], []
        for row in range(len(slabs) if len(blocks) else 0):
            ids, labels = (slabs[c][row].values.to_numpy() for c in ("ids", "labels"))
            trees.append(Tree(ids, labels, _wide(slabs["x"][row].as_py(), len(ids), length)))
        for row in range(len(blocks)):
            ids, labels, positives, scores = (blocks[c][row].values.to_numpy() for c in ("ids", "labels", "positives", "scores"))
            if window:
                positives, scores = positives.reshape(len(ids), -1), scores.reshape(len(ids), -1)
                low, high = -(-window[0] * scores // 100), window[1] * scores // 100
            else:
                positives = scores = np.zeros((len(ids), 1), np.int64)
                low, high = scores - (1 << 62), scores + (1 << 62)
            x = _wide(blocks["x"][row].as_py(), len(ids), length)
            best = np.zeros((4, 0), np.int64)  # anchor, column, id and score
            for tree in trees:
                best = np.concatenate([best, tree.best(ids, labels, x, low, high, k, same_label=not window)], axis=1)
                best = best[:, np.lexsort((best[2], -best[3], best[1], best[0]))]
                cell = best[0] * low.shape[1] + best[1]
                place = np.arange(len(cell)) - np.searchsorted(cell, cell)
                best = best[:, place < k]
                # Scores below the worst of k found are of no use any more.
                anchor, column, _, score = best[:, place[place < k] == k - 1]
                low[anchor, column] = score
            anchor, column, others, found = best
            for values, more in zip(columns, (ids[anchor], positives[anchor, column], scores[anchor, column], others, found), strict=True):
                values.append(more)
        return pa.table([np.concatenate([np.zeros(0, np.int64), *values]) for values in columns],
                        ["anchor", "positive", "positive_score", "other", "score"])

    return left.groupBy("shelf", "group").cogroup(right.groupBy("shelf", "group")).applyInArrow(
        meet, "anchor long, positive long, positive_score long, other long, score long")


def _first(found: DataFrame, per: list[str], k: int) -> DataFrame:
    """The ``k`` best over all groups of slabs, of which each gives at most ``k``."""
    order = Window.partitionBy(per).orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
         positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    ``is_anchor`` is a condition on ``rows``.  Scores are inner products of the vectors times ``scale``, rounded
    down; of equal scores the smaller id comes first.  An anchor's positives are its ``positives`` first
    rows of the same label.  For each, the ``negatives`` first rows of other labels count whose score lies between
    the percentages ``window`` of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; anchors without a positive, and positives without a negative, have no rows.  Ids and labels
    are whole numbers.  Rows with a null id, label or vector, or with an entry that is null or not finite, take no part,
    nor do vectors that aren't of the most common length.  Rows that repeat an id count once, as the one with the
    smallest label and vector.
    """
    valid = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("long").alias("label"), whole(F.col(vector_col), scale).alias("x"),
                                                         F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row"))
    points, length = of_one_length(stored(valid.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "points"))
    slabs = _packed_slabs(points, length)
    anchors = points.where("anchor").drop("anchor")
    alone = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score")))
    best = _first(_search(anchors.withColumn("positives", alone), slabs, length, positives, None), ["anchor"], positives)
    chosen = stored(best.groupBy("anchor").agg(F.collect_list(F.struct(F.col("other").alias("id"), "score")).alias("positives")), "positives")
    found = _search(anchors.join(chosen, F.col("id") == F.col("anchor")).select("id", "label", "x", "positives"), slabs, length, negatives, window)
    return _first(found, ["anchor", "positive"], negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
