"""Benchmark passages in documents, by Wu-Manber search over words.

The search looks for every run of ``window`` words of every benchmark item at
once.  It looks at the last words of the place where a run could end: a table
tells how far the next possible end is, mostly a whole window away, so most
words are never looked at.  Where a run can end, its last and first words pick the
few candidates, and these are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from proficio.session import ensure_importable, pin

# Benchmark text that one pass over the documents searches for; bounds the search tables on each worker.
PASS_CHARS = 2_000_000
_BLOCK = 2
_BREAKS = bytes(c if c >= 128 or chr(c) in "0123456789abcdefghijklmnopqrstuvwxyz" else 32 for c in range(256))
_FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    ("item_ids", pa.list_(pa.int64()))])


def search_words(text: str | None) -> list[bytes]:
    """Words of a text: runs of digits, letters a-z (A-Z lower-cased) and characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").lower().translate(_BREAKS).split()


class PassageSearch:
    """Shift and candidate tables for the word runs of one length."""

    def __init__(self, length: int):
        self.length, self.block = length, min(_BLOCK, length)
        self.shift: dict[tuple, int] = {}
        self.runs: dict[tuple, list[tuple[int | None, list[bytes]]]] = defaultdict(list)

    def add(self, item_id: int | None, words: list[bytes]) -> None:
        for end in range(self.block, len(words) + 1):
            last = tuple(words[end - self.block:end])
            self.shift[last] = min(self.shift.get(last, self.length), max(0, self.length - end))
            if end >= self.length:
                run = words[end - self.length:end]
                self.runs[last + tuple(run[:self.block])].append((item_id, run))

    def find(self, words: list[bytes]):
        """``(start, end, item_id)`` of each occurrence."""
        end, block, length, shift = self.length, self.block, self.length, self.shift
        farthest = length - block + 1
        while end <= len(words):
            last = tuple(words[end - block:end])
            step = shift.get(last, farthest)
            if not step:
                step, start = 1, end - length
                for item_id, run in self.runs.get(last + tuple(words[start:start + block]), ()):
                    if run == words[start:end]:
                        yield start, end, item_id
            end += step


def _searches(items: list[tuple[int | None, str | None]], window: int) -> list[PassageSearch]:
    """One search for each run length: ``window``, and the whole of each shorter item."""
    by_length: dict[int, PassageSearch] = {}
    for item_id, text in items:
        if words := search_words(text):
            length = min(window, len(words))
            by_length.setdefault(length, PassageSearch(length)).add(item_id, words)
    return list(by_length.values())


def scan_text(text: str | None, searches: list[PassageSearch]) -> dict:
    """Number of words, merged spans of benchmark words (end exclusive) and the items they come from."""
    words = search_words(text)
    hits = sorted((hit for search in searches for hit in search.find(words)), key=lambda hit: hit[:2])
    spans: list[dict] = []
    for start, end, _ in hits:
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = max(end, spans[-1]["end"])
        else:
            spans.append({"start": start, "end": end})
    return {"n_words": len(words), "spans": spans, "item_ids": sorted({i for *_, i in hits if i is not None})}


def _scans(items: DataFrame, window: int, id_col: str, text_col: str) -> Iterator[Callable[[str], Column]]:
    """For each pass over the documents a function that searches a text column for the pass's items."""
    items = items.select(F.col(id_col).cast("long").alias("item"), F.col(text_col).alias("body")).distinct()
    passes = 1 + int(items.agg(F.sum(F.length("body"))).first()[0] or 0) // PASS_CHARS
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("body"), F.lit(passes)) == k).collect()
        searches = items.sparkSession.sparkContext.broadcast(_searches([tuple(r) for r in part], window))

        def scan_column(column: str, searches=searches) -> Column:
            @arrow_udf("n_words long, spans array<struct<start: int, end: int>>, item_ids array<long>")
            def scan(texts: pa.Array) -> pa.Array:
                return pa.array([scan_text(t.as_py(), searches.value) for t in texts], _FOUND)
            return scan(column)
        yield scan_column


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_hit, spans, item_ids)`` per row of ``docs``: the words inside any run of an item's words.

    An item shorter than ``window`` words is searched for as a whole; one without
    words is never found.  Items without an id mark words but are not listed.
    Null and empty texts have no words.

    The items go to every worker, in passes of about ``PASS_CHARS`` characters
    each, so a benchmark of any size fits; further passes read the documents again.
    """
    ensure_importable(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    scans = list(_scans(items, window, item_id_col, item_text_col))
    found = rows.select("_id", *[F.xxhash64("_text").alias("_digest")] * (len(scans) > 1), scans[0]("_text").alias("f"))
    for scan in scans[1:]:
        more = pin(rows.select(F.col("_id").alias("_id2"), F.xxhash64("_text").alias("_digest2"), scan("_text").alias("g")))
        found = pin(found).join(more.dropDuplicates(["_id2", "_digest2"]),
                                F.col("_id").eqNullSafe(F.col("_id2")) & (F.col("_digest") == F.col("_digest2"))).select(
            "_id", "_digest", F.struct("f.n_words", F.concat("f.spans", "g.spans").alias("spans"),
                                       F.array_union("f.item_ids", "g.item_ids").alias("item_ids")).alias("f"))
    hit_words = F.array_distinct(F.flatten(F.transform("f.spans", lambda s: F.sequence(s["start"], s["end"] - 1))))
    return found.select(F.col("_id").alias(id_col), "f.n_words", F.size(hit_words).cast("long").alias("n_hit"), "f.spans",
                        F.array_sort("f.item_ids").alias("item_ids"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10, text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold any run of an item's words, as ``find_passages`` defines it."""
    ensure_importable(docs.sparkSession)
    for k, scan in enumerate(_scans(items, window, item_id_col, item_text_col)):
        docs = (pin(docs) if k else docs).where(F.size(scan(text_col)["spans"]) == 0)
    return docs
