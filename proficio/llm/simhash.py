"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint sums up all word shingles of a text in 64 bits, so texts that
differ little have fingerprints that differ in few bits.  Fingerprints within
``max_bits`` of each other are linked, and linked documents form a group.

Comparing every fingerprint with one tree of all others would grow with the
square of the corpus.  The fingerprints are therefore dealt into shards: with
the 64 bits cut into ``max_bits + 2`` blocks, two fingerprints that are close
enough agree in at least two whole blocks, so they share the shard of that pair
of blocks.  Each shard gets a BK-tree, in the task that holds the shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from proficio.llm.components import components
from proficio.session import ensure_importable, pin, shuffle_partitions

_SEED = 42
_QUERY_BLOCK = 2048  # fingerprints that walk a forest at once; bounds the memory of a search
_BIT_BLOCK = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text as an unsigned integer; 0 if it has no words.

    Letters A-Z are lower-cased and words are parted by ASCII white space.  A
    text with fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(words) - k + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _BIT_BLOCK):
        block = hashes[start:start + _BIT_BLOCK].astype(">u8").view(np.uint8)
        ones += np.unpackbits(block).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """``fingerprint`` of a text column as a signed 64-bit integer with the same bits."""
    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = (fingerprint(t.as_py(), shingle_words) for t in texts)
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))
    return fingerprints(text)


def bk_forest(codes: np.ndarray, root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parent and edge length of each code when the trees take their codes in order.

    ``root[i]`` is the position of the first code of i's tree.  A code goes down
    from its root along the edge of its distance to the node it stands at, and
    settles where that edge is free.  All codes of all trees go down together,
    one level at a time.
    """
    parent, edge, at = np.full(len(codes), -1), np.zeros(len(codes), np.int64), root.copy()
    falling = np.flatnonzero(at != np.arange(len(codes)))
    while len(falling):
        distance = np.bitwise_count(codes[falling] ^ codes[at[falling]]).astype(np.int64)
        _, first, slot = np.unique(at[falling] * 65 + distance, return_index=True, return_inverse=True)
        settled = falling[first]
        parent[settled], edge[settled] = at[settled], distance[first]
        at[falling] = settled[slot]
        falling = falling[at[falling] != falling]
    return parent, edge


def bk_links(codes: np.ndarray, root: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions of the same tree within ``radius`` bits, each pair once, in blocks.

    From a node at distance d of a query, only edges of length d - radius to
    d + radius can lead to codes within the radius.
    """
    parent, edge = bk_forest(codes, root)
    below = np.flatnonzero(parent >= 0)
    slots = parent[below] * 65 + edge[below]
    order = np.argsort(slots)
    below, slots = below[order], slots[order]
    for start in range(0, len(codes), _QUERY_BLOCK):
        query = np.arange(start, min(start + _QUERY_BLOCK, len(codes)))
        node = root[query]
        while len(query):
            distance = np.bitwise_count(codes[query] ^ codes[node]).astype(np.int64)
            near = (distance <= radius) & (node < query)
            yield query[near], node[near]
            low = np.searchsorted(slots, node * 65 + np.maximum(distance - radius, 0))
            n = np.searchsorted(slots, node * 65 + np.minimum(distance + radius, 64), "right") - low
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            query, node = np.repeat(query, n), below[np.repeat(low, n) + step]


def join_groups(head: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of ``a[i]`` and ``b[i]``; ``head`` holds the lowest member of each position's group."""
    while len(a):
        x, y = head[a], head[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(head, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(head[head], head):
            head[:] = head[head]


def _link_shards(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Rows (shard, code, node), sorted by shard, to links from each node to the first of its group in the shard."""
    def links(shard, code, node):
        start = np.flatnonzero(np.r_[True, (shard[1:] != shard[:-1]).any(axis=1)])
        size = np.diff(np.r_[start, len(shard)])
        shared = np.repeat(size > 1, size)
        size = size[size > 1]
        code, node = code[shared], node[shared]
        head = np.arange(len(code))
        for a, b in bk_links(code, np.repeat(np.cumsum(size) - size, size), radius):
            join_groups(head, a, b)
        moved = head != np.arange(len(code))
        return pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[head[moved]])], names=["a", "b"])

    held = None
    for batch in batches:
        rows = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)])
        held = rows if held is None else np.concatenate([held, rows])
        # the last shard may go on in the next batch
        last = np.flatnonzero((held[:, :2] != held[-1, :2]).any(axis=1))
        done = last[-1] + 1 if len(last) else 0
        if done:
            yield links(held[:done, :2], held[:done, 2].view(np.uint64), held[:done, 3])
            held = held[done:]
    if held is not None and len(held):
        yield links(held[:, :2], np.ascontiguousarray(held[:, 2]).view(np.uint64), held[:, 3])


def link_fingerprints(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join all nodes whose ``fingerprint`` differ in at most ``max_bits`` bits.

    ``nodes(fingerprint, node)`` holds each fingerprint once.  Within a shard
    a group of n close fingerprints gives n - 1 links, not all its pairs.
    """
    n_blocks = max_bits + 2
    cuts = [round(64 * i / n_blocks) for i in range(n_blocks + 1)]
    blocks = [((1 << hi) - (1 << lo)) for lo, hi in zip(cuts, cuts[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).cast("long").alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)])
    shards = nodes.select(F.inline(keys), "fingerprint", "node").repartition(
        shuffle_partitions(nodes.sparkSession), "blocks", "bits").sortWithinPartitions("blocks", "bits", "node")
    return shards.mapInArrow(lambda batches: _link_shards(batches, max_bits), "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``fingerprint`` and its near-duplicate group, ``component_id``.

    Returns one row ``(id, fingerprint, component_id)`` per input row.
    ``fingerprint`` is a signed 64-bit integer and ``component_id`` the smallest
    id reachable over links of at most ``max_bits`` differing bits, the
    document itself included.  Texts without words, null ones too, have
    fingerprint 0 and are linked like any other.  Rows without an id get the
    group of their fingerprint, null if no row with an id belongs to it.
    """
    ensure_importable(docs.sparkSession)
    marked = pin(docs.select(F.col(id_col).cast("long").alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint")))
    nodes = pin(marked.groupBy("fingerprint").agg(F.min("id").alias("node")).where("node IS NOT NULL"))
    groups = components(link_fingerprints(nodes, max_bits))
    found = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(found, "fingerprint", "left").select(F.col("id").alias(id_col), "fingerprint", "component_id")
