"""Hard negatives for contrastive training, by slots of scores.

An anchor's positives are its nearest rows of the same label.  For each positive, good
negatives are rows of another label that score high but clearly below it, so every
positive has a window of scores, and the windows of an anchor overlap.  Their
upper limits cut the scores into slots that do not.  Tasks keep the few best rows of each
slot only.  A window's best rows are then those of its own slot and all lower ones, so one
pass over the vectors answers every window.

Anchors go out in blocks of bounded size; a block's results are written before the
next one begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proficio.session import ensure_importable, pin

# Anchors that one pass over the vectors answers; bounds what is collected and broadcast.
ANCHOR_BLOCK = 20_000
_TILE = 1024  # anchors and vectors that are multiplied at a time
_FOUND = "anchor_id long, slot int, id long, score long"
_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _by_length(lists: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a list column as matrices, one for each length, with their places."""
    starts, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
    lengths = np.diff(starts)
    for n in np.unique(lengths):
        places = np.flatnonzero(lengths == n)
        yield places, values[starts[places][:, None] + np.arange(n)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows, in the smallest type that holds every partial sum."""
    most = np.prod([np.sqrt((x.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) for x in (a, b)])
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


class Slots:
    """The ``k`` best rows of one score slot for each anchor; ``high`` is its upper limit, ``low`` lies just below it."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low.copy(), high, k
        self.anchor, self.id, self.score = (np.empty(0, np.int64) for _ in range(3))

    def add(self, first: int, scores: np.ndarray, able: np.ndarray, ids: np.ndarray) -> None:
        """Enter the ``scores`` of anchors from ``first`` on with the rows ``ids``, where ``able`` says so."""
        own = slice(first, first + len(scores))
        anchor, row = np.nonzero(able & (scores > self.low[own, None]) & (scores <= self.high[own, None]))
        if not len(anchor):
            return
        found = (np.r_[self.anchor, anchor + first], np.r_[self.score, scores[anchor, row].astype(np.int64)], np.r_[self.id, ids[row]])
        order = np.lexsort((found[2], -found[1], found[0]))
        anchor, score, id_ = (x[order] for x in found)
        # repeated rows count once
        new = np.r_[True, (anchor[1:] != anchor[:-1]) | (score[1:] != score[:-1]) | (id_[1:] != id_[:-1])]
        anchor, score, id_ = anchor[new], score[new], id_[new]
        starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        rank = np.arange(len(anchor)) - np.repeat(starts, np.diff(np.r_[starts, len(anchor)]))
        full = rank == self.k - 1
        # rows that tie with the last one may still win by a smaller id
        self.low[anchor[full]] = np.maximum(self.low[anchor[full]], score[full] - 1)
        keep = rank < self.k
        self.anchor, self.score, self.id = anchor[keep], score[keep], id_[keep]


def _percent(scores: np.ndarray, percent: int, up: bool) -> np.ndarray:
    """``percent`` of scores from 0 on, rounded up or down; the product itself might not fit."""
    return scores // 100 * percent + (scores % 100 * percent + 99 * up) // 100


def _best_in_slots(rows: DataFrame, anchors: pa.Table, limits: np.ndarray, k: int, same_label: bool) -> DataFrame:
    """``(anchor_id, slot, id, score)``: the ``k`` best rows of every slot between two columns of ``limits``, one line per anchor."""
    spark = rows.sparkSession
    groups = [(places, matrix) for places, matrix in _by_length(anchors["vector"].combine_chunks())]
    sent = spark.sparkContext.broadcast((anchors["id"].to_numpy(), anchors["label"].to_numpy(), groups, limits))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, labels, groups, limits = sent.value
        slots = {matrix.shape[1]: [Slots(limits[places, j + 1], limits[places, j], k) for j in range(limits.shape[1] - 1)]
                 for places, matrix in groups}
        for batch in batches:
            ids, own = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            data = {matrix.shape[1]: (at, matrix) for at, matrix in _by_length(batch.column(2))}
            for places, matrix in groups:
                at, vectors = data.get(matrix.shape[1], (None, ()))
                for i in range(0, len(vectors), _TILE):
                    part = at[i:i + _TILE]
                    for first in range(0, len(places), _TILE):
                        tile = places[first:first + _TILE]
                        scores = exact_products(matrix[first:first + _TILE], vectors[i:i + _TILE])
                        able = ((labels[tile][:, None] == own[part]) == same_label) & (anchor_ids[tile][:, None] != ids[part])
                        for slot in slots[matrix.shape[1]]:
                            slot.add(first, scores, able, ids[part])
        for places, matrix in groups:
            for j, slot in enumerate(slots[matrix.shape[1]]):
                yield pa.RecordBatch.from_arrays([pa.array(anchor_ids[places[slot.anchor]]), pa.array(np.full(len(slot.id), j, np.int32)),
                                                  pa.array(slot.id), pa.array(slot.score)], names=["anchor_id", "slot", "id", "score"])

    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    found = rows.select("id", "label", "vector").mapInArrow(find, _FOUND)
    found = pin(found.withColumn("rank", F.dense_rank().over(best)).where(F.col("rank") <= k).distinct())
    sent.unpersist()
    return found


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95)) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for every anchor and positive.

    Both tables are ``(id long, label long, vector array<long>)`` without nulls; scores are inner products.  An
    anchor's positives are the ``positives`` best other rows of its label.  Each
    gets the ``negatives`` best rows of other labels whose score lies within ``window``, in percent of its own.
    Ties go to the smaller id; rows that repeat an id and score count once, and so do anchors that repeat an id.
    Vectors of another length than the anchor's take no part.  Positives without such rows give none.
    """
    ensure_importable(rows.sparkSession)
    anchors = anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    blocks = 1 + anchors.count() // ANCHOR_BLOCK
    done = []
    for block in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        everything = np.tile([_MOST, _LEAST], (part.num_rows, 1))
        near = _best_in_slots(rows, part, everything, positives, same_label=True).select(
            "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("slot"))
        # a positive below zero has an empty window
        near = near.where("positive_score >= 0")
        found = near.toArrow()
        limits = np.full((part.num_rows, positives + 1), _LEAST)
        place = {anchor: i for i, anchor in enumerate(part["id"].to_pylist())}
        at, scores = [place[a] for a in found["anchor_id"].to_pylist()], found["positive_score"].to_numpy()
        limits[at, found["slot"].to_numpy()] = _percent(scores, window[1], up=False)
        # nothing below the lowest window is of use
        lowest = np.full(part.num_rows, _MOST)
        np.minimum.at(lowest, at, _percent(scores, window[0], up=True) - 1)
        limits = np.where(lowest == _MOST, limits.T, np.maximum(limits.T, lowest)).T
        best = _best_in_slots(rows, part, limits, negatives, same_label=False)
        by_anchor = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
            F.struct((-F.col("score")).alias("down"), "id", F.col("slot").alias("from")))).alias("found"))
        low = F.expr(f"positive_score div 100 * {window[0]} + (positive_score % 100 * {window[0]} + 99) div 100")
        merged = F.filter(F.slice(F.filter("found", lambda f: f["from"] >= F.col("slot")), 1, negatives), lambda f: -f["down"] >= low)
        done.append(near.join(by_anchor, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(merged).alias("at", "negative")).select(
            "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.id").alias("negative_id"), "positive_score",
            (-F.col("negative.down")).alias("negative_score")))
    return reduce(DataFrame.union, done)
