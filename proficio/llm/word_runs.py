"""Runs of words that repeat with a fixed period, such as looping text of a broken generator.

A word that belongs to a run comes at least four times in it.  So a text is first split at
every word that comes too rarely, and each part again at the words that are
too rare within that part, until nothing changes.  Ordinary text falls apart
completely.  What is left is scanned at every lag: a run of period p holds three equal
blocks of p words that begin at a multiple of p, so each lag compares only block
checksums, and the work for n words is n log n.  Matches are then followed word by word
to both ends, so a checksum never decides alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from proficio.session import ensure_importable

# A run has at least this many words and repeats its period this many times.
LEAST_WORDS, LEAST_REPEATS = 6, 4
_TEXT_BYTES = 1 << 21  # texts that are split together
_BASE = 0x9E3779B97F4A7C15
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_FOUND = pa.struct([("n_words", pa.int64()), ("runs", _RUNS), ("collapsed", pa.string())])


def frequent_parts(words: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches ``(start, end)`` in which every word is frequent enough to be part of a run.

    ``words`` are word numbers of many texts and ``text`` says which text each belongs to.
    """
    at, part = np.arange(len(words)), text.astype(np.int64)
    while len(at):
        _, word, count = np.unique(part * (int(words.max()) + 1) + words[at], return_inverse=True, return_counts=True)
        frequent = count[word] >= LEAST_REPEATS
        # parts without any rare word are done
        first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        last = np.r_[first[1:], len(at)]
        done = np.logical_and.reduceat(frequent, first)
        yield from zip(at[first[done]].tolist(), (at[last[done] - 1] + 1).tolist())
        stay = frequent & ~np.repeat(done, last - first)
        at, part = at[stay], part[stay]
        if len(at):
            part = np.cumsum(np.r_[False, (at[1:] != at[:-1] + 1) | (part[1:] != part[:-1])])
            long = np.bincount(part)[part] >= LEAST_WORDS
            at, part = at[long], part[long]


def _stretch(words: np.ndarray, period: int, at: int) -> tuple[int, int]:
    """Start and end of the longest stretch around ``at`` in which each word equals the one ``period`` later."""
    step, last = max(4 * period, 64), len(words) - period
    start, end = at, at
    while start:
        low = max(0, start - step)
        other = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if len(other):
            start = low + int(other[-1]) + 1
            break
        start = low
    while end < last:
        high = min(last, end + step)
        other = np.flatnonzero(words[end:high] != words[end + period:high + period])
        if len(other):
            end += int(other[0])
            break
        end = high
    return start, end + period


def scan_lags(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of an array of word numbers, each with its smallest period."""
    n, runs = len(words), []
    power = np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE, np.uint64)])
    sums = np.r_[np.uint64(0), np.cumsum((words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9) * power[:n])]
    reach = np.zeros(n + 1, np.int64)  # where the longest run over each word ends
    for period in range(1, n // LEAST_REPEATS + 1):
        block = np.diff(sums[::period])
        same = block[:-1] * power[period] == block[1:]
        found = np.flatnonzero(same[:-1] & same[1:]) * period
        # a run of a smaller period repeats at this lag too
        found = found[reach[found] < found + 2 * period]
        i = 0
        while i < len(found):
            start, end = _stretch(words, period, int(found[i]))
            if end - start >= max(LEAST_WORDS, LEAST_REPEATS * period):
                runs.append((start, end - start, period))
                np.maximum(reach[start:end], end, out=reach[start:end])
            i = max(i + 1, int(np.searchsorted(found, end - 2 * period)))
    return runs


def _found(texts: list[str | None]) -> Iterator[dict]:
    """``n_words``, ``runs`` and ``collapsed`` of each text."""
    split = [(text or "").encode("utf-8", "replace").split() for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    flat = np.empty(int(sizes.sum()), object)
    flat[:] = [word for words in split for word in words]
    numbers, starts = pd.factorize(flat)[0], np.cumsum(sizes) - sizes
    runs: dict[int, list[tuple[int, int, int]]] = {}
    text = np.repeat(np.arange(len(texts)), sizes)
    for start, end in frequent_parts(numbers, text):
        own = int(text[start])
        first = start - int(starts[own])
        runs.setdefault(own, []).extend((first + s, length, period) for s, length, period in scan_lags(numbers[start:end]))
    for i, words in enumerate(split):
        own = sorted(runs.get(i, []), key=lambda run: (run[0], run[2]))
        if own:
            keep = np.ones(len(words), bool)
            for start, length, period in own:
                keep[start + period:start + length] = False
            words = [words[at] for at in np.flatnonzero(keep)]
        yield {"n_words": int(sizes[i]), "runs": own, "collapsed": b" ".join(words).decode()}


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, runs, collapsed)`` per row of ``docs``.

    Words are separated by ASCII white space and numbered from 0.  A run is a longest stretch with
    smallest period q that has at least six words and at least 4 q; ``runs`` is
    ordered by start, then period, and runs may overlap.  ``collapsed`` has the text's words with one
    space between them, where each run keeps its first q words only.  Null
    and empty texts have no words and an empty ``collapsed``; repeated rows are all returned.
    """
    ensure_importable(docs.sparkSession)

    @arrow_udf("struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
    def find(texts: pa.Array) -> pa.Array:
        rows, part, size = [], [], 0
        for text in texts:
            part.append(text.as_py())
            size += len(part[-1] or "")
            if size >= _TEXT_BYTES:
                rows += _found(part)
                part, size = [], 0
        return pa.array([*rows, *_found(part)], _FOUND)
    return docs.select(F.col(id_col), find(text_col).alias("_found")).select(id_col, "_found.*")
