"""Exact search for the highest inner products, with cover trees on both sides.

Queries and vectors are each put into a tree whose nodes cover their vectors by a
ball; a node's children have at most half its radius and centres that lie apart.
From two balls follows the highest inner product that any query of one can have with any
vector of the other.  Where that is below the lowest kth score of the query
group, the pair of nodes is passed over with all that is below it.

Spark spreads the vectors; queries go out in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proficio.session import ensure_importable

# Queries that one pass over the vectors answers; bounds what is collected and broadcast.
QUERY_BLOCK = 20_000
_TREE_VECTORS = 1 << 14
_LEAF, _CHILDREN = 128, 64


class Node:
    """A ball of the tree: the positions of its vectors, its centre and radius, and smaller balls if it has any."""

    def __init__(self, vectors: np.ndarray, members: np.ndarray, centre: int):
        self.members, self.centre = members, vectors[centre]
        distance = np.linalg.norm(vectors[members] - self.centre, axis=1)
        self.radius, self.norm = float(distance.max()), float(np.linalg.norm(self.centre))
        self.children: list[Node] = []
        if len(members) <= _LEAF or not self.radius:
            return
        groups, rest = [], members
        while len(rest) and len(groups) < _CHILDREN:
            near = distance <= self.radius / 2
            groups.append((centre, rest[near]))
            rest, distance = rest[~near], distance[~near]
            if len(rest):
                # the farthest vector is more than half the radius from every centre so far
                centre = rest[distance.argmax()]
                distance = np.linalg.norm(vectors[rest] - vectors[centre], axis=1)
        if len(rest):  # too scattered to be covered by few balls
            groups += [(part[0], part) for part in np.array_split(rest, -(-len(rest) // _LEAF))]
        self.children = [Node(vectors, part, at) for at, part in groups]


def _tree(vectors: np.ndarray) -> Node:
    return Node(vectors, np.arange(len(vectors)), 0)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products: as floats where these hold every partial sum, else as 64-bit integers."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class Best:
    """The k best vectors of each query so far; ties go to the smaller id."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids, self.k = query_ids, k
        self.rows = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in query_ids]
        self.worst = np.full(len(query_ids), -np.inf)

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        able = (scores >= self.worst[queries][:, None]) & (ids != self.query_ids[queries][:, None])
        for at in np.flatnonzero(able.any(axis=1)):
            query, new = queries[at], able[at]
            score, found = np.r_[self.rows[query][0], scores[at, new]], np.r_[self.rows[query][1], ids[new]]
            order = np.lexsort((found, -score))[:self.k]
            self.rows[query] = score[order], found[order]
            if len(order) == self.k:
                self.worst[query] = score[order[-1]]


def search(query_tree: Node, queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Compare both trees, most promising pairs first, and enter what is found into ``best``."""
    def limit(a: Node, b: Node) -> float:
        high = a.centre @ b.centre + a.radius * b.norm + b.radius * a.norm + a.radius * b.radius
        return high + 1e-9 * (a.norm + a.radius) * (b.norm + b.radius)  # rounding

    pairs = [(np.inf, query_tree, _tree(vectors))]
    while pairs:
        high, a, b = pairs.pop()
        if high < best.worst[a.members].min():
            continue
        if not a.children and not b.children:
            best.add(a.members, ids[b.members], _products(queries[a.members], vectors[b.members]))
        elif not b.children or a.children and a.radius > b.radius:
            pairs += sorted(((limit(x, b), x, b) for x in a.children), key=lambda pair: pair[0])
        else:
            pairs += sorted(((limit(a, x), a, x) for x in b.children), key=lambda pair: pair[0])


def _by_length(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch ``(id, vector)``, for each length of vectors by itself."""
    ids, lists = batch.column(0).to_numpy(), batch.column(1)
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = np.diff(lists.offsets.to_numpy())
    values, starts = lists.values.to_numpy(), lists.offsets.to_numpy()[:-1]
    for n in np.unique(lengths):
        own = lengths == n
        yield ids[own], values[starts[own][:, None] + np.arange(n)].astype(np.float64)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` vectors with the highest inner product: ``(query_id, rank, vec_id, score)``.

    Both tables are ``(id long, vector array<long>)`` without nulls.  Ranks start
    at 1, ties go to the smaller id, and a query never finds rows of its own id.
    Queries that repeat an id count once; vectors of other lengths than the
    query's are no candidates.  A query without candidates gives no row.
    """
    spark = vectors.sparkSession
    ensure_importable(spark)
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = 1 + queries.count() // QUERY_BLOCK
    found = None
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        sent = spark.sparkContext.broadcast({q.shape[1]: (ids, q, _tree(q)) for ids, q in _by_length(part)})

        def find(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            best = {n: Best(ids, k) for n, (ids, *_) in sent.value.items()}
            for batch in batches:
                for start in range(0, batch.num_rows, _TREE_VECTORS):
                    for ids, data in _by_length(pa.Table.from_batches([batch]).slice(start, _TREE_VECTORS).combine_chunks()):
                        if (n := data.shape[1]) in best:
                            search(sent.value[n][2], sent.value[n][1], data, ids, best[n])
            for own in best.values():
                sizes = [len(score) for score, _ in own.rows]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(own.query_ids, sizes)), pa.array(np.concatenate([i for _, i in own.rows])),
                    pa.array(np.concatenate([s for s, _ in own.rows]))], names=["query_id", "vec_id", "score"])

        more = vectors.select("id", "vector").mapInArrow(find, "query_id long, vec_id long, score long")
        found = more if found is None else found.union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
