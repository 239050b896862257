"""Mixing of sources to target weights, in blocks of fixed length.

The documents of a source form one long stream of words that is cut into
blocks of equal length, whatever the documents' sizes; only the last block of a source is shorter.  The mix is a row of
slots, grouped into output shards, and each slot holds one block.  One slot of each source holds just the
beginning of a block, so that even a source of a few words meets its target.  Which source
fills a slot, and which of its blocks, follows from two seeded pseudorandom
permutations, so any task can work out any slot alone, runs agree, and a lost
task is simply repeated.

The source counts of a shard are drawn without replacement from all slots: they
are multinomial counts given that every source's total over all shards is its
target.  Free multinomial draws would miss the targets of small sources and
break the limit on repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proficio.functions.ordering import running_total
from proficio.session import ensure_importable, pin, shuffle_partitions


@dataclass(frozen=True)
class Source:
    """One source of a mix; ``target`` is the number of words the mix should take from it."""

    name: str | None
    words: int
    target: float

    def head(self, block_words: int, seed: int) -> tuple[int, int]:
        """The block whose beginning fills the last slot, and how many words that takes."""
        rest = round(self.target) % self.words if self.words else 0
        full, taken = self.words // block_words, rest // block_words
        return (int(permute(np.array([taken]), full, seed)[0]) if taken < full else full), rest % block_words


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(words: list[int], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """Targets in proportion to ``weights`` that sum to ``total``, none above ``most`` times its source.

    What a full source cannot take goes to the others by weight.
    """
    full: set[int] = set()
    while True:
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        level = (total - sum(most * words[i] for i in full)) / weight if weight else 0.0
        over = {i for i, w in enumerate(weights) if i not in full and level * w > most * words[i]}
        if not over:
            return [most * n if i in full else level * w for i, (n, w) in enumerate(zip(words, weights))]
        full |= over


def permute(at: np.ndarray, n: int, key: int) -> np.ndarray:
    """Places of ``at`` under a keyed pseudorandom permutation of 0 to n - 1.

    A four-round Feistel network permutes the next power of four; places beyond
    n are sent on until they fall inside.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, outside = at.astype(np.uint64), np.arange(len(at))
    while len(outside):
        left, right = out[outside] >> half, out[outside] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed ^ mixed >> np.uint64(32)) & mask
        out[outside] = left << half | right
        outside = outside[out[outside] >= n]
    return out.astype(np.int64)


def draw_slots(spark: SparkSession, sources: list[Source], block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """The mix as ``(shard, slot, source_no, block)``: which block of which source fills each slot.

    A source's blocks are all used once before any is used again.  The last round takes as many whole blocks as
    the target has room for, and block -1: the ``head`` of one more.
    """
    blocks = np.array([-(-s.words // block_words) for s in sources], np.int64)
    rounds = np.array([round(s.target) // s.words if s.words else 0 for s in sources], np.int64)
    rest = np.array([round(s.target) % s.words if s.words else 0 for s in sources], np.int64)
    whole = np.array([s.words // block_words for s in sources], np.int64)
    ends = np.cumsum(rounds * blocks + -(-rest // block_words), dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(0).to_numpy()
            drawn = permute(at, total, seed)
            source = np.searchsorted(ends, drawn, "right")
            block = np.empty_like(drawn)
            for s in np.unique(source):
                own = source == s
                turn, place = np.divmod(drawn[own] - (ends[s - 1] if s else 0), blocks[s])
                for t in np.unique(turn):
                    same, key = turn == t, seed + 1 + int(s) * 1009 + int(t)
                    if t < rounds[s]:
                        place[same] = permute(place[same], int(blocks[s]), key)
                    else:
                        full = place < rest[s] // block_words
                        place[same & full] = permute(place[same & full], int(whole[s]), seed)
                        place[same & ~full] = -1
                block[own] = place
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at // shard_blocks, at % shard_blocks, source, block)],
                                             names=["shard", "slot", "source_no", "block"])

    return spark.range(0, total, 1, shuffle_partitions(spark)).mapInArrow(
        fill, "shard long, slot long, source_no long, block long")


@dataclass(frozen=True)
class Mix:
    """A mix of ``sources``: each document's place in its source's stream, and the slots.

    ``places(id, digest, source_no, size, start)`` has one row per document with
    a different id, text or source; repeated rows count once.
    """

    sources: list[Source]
    places: DataFrame
    slots: DataFrame
    block_words: int
    seed: int

    def texts(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
        """The mixed corpus: ``(shard, slot, source, n_words, doc_ids, doc_starts, doc_words, text)``, one row per slot.

        Inside a block the documents follow each other on new lines; text within a document is unchanged.
        ``doc_words`` says how many words the slot has of each document, and ``doc_starts`` where that document begins in
        its source's stream.
        """
        names = self.sources
        rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("body"), F.col(source_col).alias("from"))
        numbers = docs.sparkSession.createDataFrame([(i, s.name) for i, s in enumerate(names)], "no long, name string")
        rows = rows.join(F.broadcast(numbers), F.col("from").eqNullSafe(F.col("name")))
        placed = rows.join(self.places.where("size > 0"), F.col("doc").eqNullSafe(F.col("id")) & (F.col("no") == F.col("source_no"))
                           & (F.xxhash64("body") == F.col("digest"))).select("source_no", "name", "id", "start", "body")
        length, heads = self.block_words, [s.head(self.block_words, self.seed) for s in self.sources]
        pieces = placed.mapInArrow(lambda batches: _cut(batches, length, heads),
                                   "source_no long, source string, id long, start long, block long, words long, piece string")
        # a document has one piece in each block
        blocks = pieces.groupBy("source_no", "block", "source").agg(
            F.array_sort(F.collect_set(F.struct("start", "id", "words", "piece"))).alias("parts"))
        return self.slots.join(blocks, ["source_no", "block"]).select(
            "shard", "slot", "source",
            F.aggregate("parts.words", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_words"),
            F.col("parts.id").alias("doc_ids"), F.col("parts.start").alias("doc_starts"), F.col("parts.words").alias("doc_words"),
            F.array_join("parts.piece", "\n").alias("text"))

    def taken(self, texts: DataFrame) -> DataFrame:
        """``(id, size, source, source_size, target, taken)``: how many words the mixed ``texts`` have of each document."""
        rows = [(i, s.name, s.words, float(s.target)) for i, s in enumerate(self.sources)]
        sources = F.broadcast(self.places.sparkSession.createDataFrame(rows, "source_no long, source string, source_size long, target double"))
        parts = texts.select("source", F.inline(F.arrays_zip(F.col("doc_starts").alias("start"), F.col("doc_words").alias("words"))))
        sums = parts.groupBy("source", "start").agg(F.sum("words").alias("taken")).withColumnRenamed("source", "from").withColumnRenamed("start", "at")
        same = F.col("source").eqNullSafe(F.col("from")) & (F.col("start") == F.col("at")) & (F.col("size") > 0)
        return self.places.join(sources, "source_no").join(sums, same, "left").select(
            "id", "size", "source", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def _cut(batches: Iterator[pa.RecordBatch], block_words: int, heads: list[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """Cut each placed text where its source's stream passes from one block to the next; what lies in the head of a block comes again as block -1."""
    names = ["source_no", "source", "id", "start", "block", "words", "piece"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    for batch in batches:
        out = []
        for no, name, doc, start, body in zip(*(batch.column(i).to_pylist() for i in range(5))):
            raw = body.encode("utf-8", "replace")
            data = np.frombuffer(raw, np.uint8)
            gap = (data == 32) | (data - np.uint8(9) < 5)
            begins = np.r_[np.flatnonzero(~gap & np.r_[True, gap[:-1]]), len(raw)]
            n, (head, head_words) = len(begins) - 1, heads[no]

            def piece(block: int, low: int, high: int) -> tuple:
                return no, name, doc, start, block, high - low, raw[begins[low]:begins[high]].decode("utf-8").rstrip()
            firsts = [0, *range(block_words - start % block_words, n, block_words), n]
            out += [piece(start // block_words + k, low, high) for k, (low, high) in enumerate(zip(firsts, firsts[1:]))]
            low, high = max(0, head * block_words - start), min(n, head * block_words + head_words - start)
            if low < high:
                out.append(piece(-1, low, high))
        columns = zip(*out) if out else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def plan_mix(docs: DataFrame, weights, share: float = 1.5, most: float = 2.0, block_words: int = 64,
             shard_blocks: int = 4096, seed: int = 11, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> Mix:
    """Plan a mix of ``share`` times all words of ``docs``.

    ``weights`` turns the list of source names (by code point, null last) into
    their weights.  Null and empty texts have no words.  A source is used at most ``most`` times over, so no document
    exceeds that either.  The sources of a mix are few (a configured list), and
    only their totals reach the driver.  An empty table gives an empty mix.
    """
    ensure_importable(docs.sparkSession)
    sizes = pin(docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("digest"),
                            F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")).distinct())
    totals = {r[0]: r[1] for r in sizes.groupBy("source").agg(F.sum("size")).collect()}
    names = sorted(totals, key=lambda name: (name is None, name or ""))
    words = [totals[name] for name in names]
    targets = share_out(words, weights(names), share * sum(words), most)
    sources = [Source(*s) for s in zip(names, words, targets)]
    numbers = docs.sparkSession.createDataFrame([(i, n) for i, n in enumerate(names)], "source_no long, name string")
    placed = sizes.join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("name"))).select("id", "digest", "source_no", "size")
    places = running_total(placed, ["source_no"], ["id", "digest"], "size", "start")
    return Mix(sources, places, draw_slots(docs.sparkSession, sources, block_words, shard_blocks, seed), block_words, seed)
