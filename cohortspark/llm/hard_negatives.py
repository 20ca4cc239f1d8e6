"""Hard negatives by Fagin's threshold algorithm.

An anchor's positives are its nearest rows of the same label.  For each of them,
the nearest rows of other labels are wanted whose score lies in a window below
the positive's: close enough to be hard, not so close that they are likely to be
positives with a wrong label.

Each task holds its vectors in one sorted list per dimension.  An anchor reads
every list from the end that the sign of its own component favours.  Rows met
there are scored in full; the sum of what the lists offer next is the threshold
that no unseen row can exceed.  Reading stops once the threshold lies strictly
below the last score that each window still needs, so ties are never lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.vector_blocks import Block, block_of, products, search_in_blocks, widened

FIRST_DEPTH = 32
LEAST, MOST = -(1 << 63), (1 << 63) - 1
FOUND = "anchor long, window long, vec_id long, score long"
NEGATIVES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class SortedLists:
    """The vectors of a shard with one ascending list per dimension."""

    def __init__(self, block: Block, width: int):
        self.ids, self.labels = block.ids, block.labels
        self.values = widened(block.values, width)
        self.order = np.argsort(self.values, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(self.values, self.order.T, axis=0).T.astype(float)

    def best(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[int, int]], known: list[np.ndarray], k: int):
        """For each window, row numbers and scores of the ``k`` best wanted
        rows, best first and ties by id.  ``known`` are the best scores that
        each window already has from other shards, best first."""
        rows = len(self.ids)
        anchor = np.pad(anchor, (0, self.values.shape[1] - len(anchor)))
        used = np.flatnonzero(anchor)
        signs, weights = anchor[used] > 0, anchor[used].astype(float)
        seen, scores = np.zeros(rows, bool), np.zeros(rows, np.int64)
        depth, read = min(FIRST_DEPTH, rows), 0
        while True:
            fresh = np.zeros(rows, bool)
            for n, up in zip(used, signs):  # sorted access
                fresh[self.order[n, rows - depth:rows - read] if up else self.order[n, read:depth]] = True
            if not len(used) or depth == rows:
                fresh[:] = True
            new = np.flatnonzero(fresh & ~seen & wanted)
            scores[new] = products(self.values[new], anchor)  # random access
            seen |= fresh
            if seen.all():
                break
            edge = np.where(signs, self.sorted[used, rows - depth], self.sorted[used, depth - 1]) * weights
            threshold = edge.sum() + 1e-12 * np.abs(edge).sum()
            if all(threshold < self._needed(scores[seen & wanted], w, old, k) for w, old in zip(windows, known)):
                break
            read, depth = depth, min(rows, depth * 4)
        at = np.flatnonzero(seen & wanted)
        for low, high in windows:
            inside = at[(scores[at] >= low) & (scores[at] <= high)]
            if len(inside) > 8 * k:  # sort no more than can matter
                kth = np.partition(scores[inside], len(inside) - k)[len(inside) - k]
                inside = inside[scores[inside] >= kth]
            first = inside[np.lexsort((self.ids[inside], -scores[inside]))[:k]]
            yield first, scores[first]

    @staticmethod
    def _needed(scores: np.ndarray, window: tuple[int, int], known: np.ndarray, k: int) -> float:
        """A row below this score cannot be among the window's best."""
        low, high = window
        if low > high:
            return np.inf
        inside = np.concatenate([scores[(scores >= low) & (scores <= high)], known])
        return float(np.partition(inside, len(inside) - k)[len(inside) - k]) if len(inside) >= k else float(low)


def _search(batches, sent, same_label: bool, k: int) -> Iterator[pa.RecordBatch]:
    """The best rows of this task for every anchor and window."""
    anchors, windows = sent.value
    kept = [[(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(w) for w in windows]
    for batch in batches:
        if not batch.num_rows:
            continue
        lists = SortedLists(block_of(batch), anchors.values.shape[1])
        for n, own in enumerate(windows):
            if not own:
                continue
            wanted = (lists.labels == anchors.labels[n]) == same_label
            wanted &= lists.ids != anchors.ids[n]
            found = lists.best(anchors.values[n], wanted, own, [scores for _, scores in kept[n]], k)
            for w, (rows, scores) in enumerate(found):
                if len(rows):
                    ids, all_scores = np.append(kept[n][w][0], lists.ids[rows]), np.append(kept[n][w][1], scores)
                    best = np.lexsort((ids, -all_scores))[:k]
                    kept[n][w] = ids[best], all_scores[best]
    cells = [(n, w, ids, scores) for n, own in enumerate(kept) for w, (ids, scores) in enumerate(own) if len(ids)]
    if cells:
        sizes = [len(c[2]) for c in cells]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([c[0] for c in cells], sizes)), pa.array(np.repeat([c[1] for c in cells], sizes)),
             pa.array(np.concatenate([c[2] for c in cells])), pa.array(np.concatenate([c[3] for c in cells]))],
            names=["anchor", "window", "vec_id", "score"])


def _best(vectors: DataFrame, anchors: Block, windows: list, same_label: bool, k: int) -> DataFrame:
    """The tasks' best rows merged: anchor and window by number, rank from 1."""
    sent = vectors.sparkSession.sparkContext.broadcast((anchors, windows))
    found = vectors.mapInArrow(partial(_search, sent=sent, same_label=same_label, k=k), FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def score_window(positive: int, least: int, most: int) -> tuple[int, int]:
    """The whole scores from ``least`` to ``most`` percent of a positive's."""
    return max(LEAST, -(-least * positive // 100)), min(MOST, most * positive // 100)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """For each anchor and each of its ``positives`` nearest rows of the same
    label, the ``negatives`` nearest rows of other labels whose score is
    ``least`` to ``most`` percent of the positive's; all, if there are fewer.

    Both tables have vec_id, vector (whole numbers) and label, none null.
    Scores are inner products; missing components of shorter vectors count as 0.
    Ties go to the smaller vec_id.  No row is its own partner, nor is another
    with the same vec_id; an anchor given twice is answered twice.  A positive
    with a score below 0 has no negatives, since its window is empty.
    """
    vectors, anchors = (table.select("vec_id", F.col("label").cast("long").alias("label"), "vector") for table in (vectors, anchors))

    def search(block: Block) -> DataFrame:
        spark = vectors.sparkSession
        near = _best(vectors, block, [[(LEAST, MOST)]] * len(block.ids), True, positives).orderBy("anchor", "rank").collect()
        windows = [[] for _ in block.ids]
        pairs = []
        for row in near:  # as many rows as the block has positives
            pairs.append((row.anchor, len(windows[row.anchor]), int(block.ids[row.anchor]), row.vec_id, row.score))
            windows[row.anchor].append(score_window(row.score, least, most))
        known = spark.createDataFrame(pairs, "anchor long, window long, anchor_id long, positive_id long, positive_score long")
        found = _best(vectors, block, windows, False, negatives)
        return found.join(known, ["anchor", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

    return search_in_blocks(anchors, search, NEGATIVES)
