import random

import numpy as np

from proficio.llm.word_runs import find_runs, scan_lags


def slow_runs(words):
    """Every period at every place, compared word by word."""
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def random_words(rng):
    words = []
    while len(words) < rng.randint(0, 120):
        block = [rng.choice("abc") for _ in range(rng.randint(1, 9))]
        words += block * rng.choice([1, 1, 2, 4, 5, 9]) + block[:rng.randint(0, len(block))]
        if rng.random() < 0.3:
            words.append(f"rare{len(words)}")
    return words


def test_equals_plain_scan(spark):
    rng = random.Random(5)
    texts = [random_words(rng) for _ in range(400)]
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(words), "x", "y") for i, words in enumerate(texts)]
    got = find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string").repartition(3)).collect()
    assert len(got) == len(texts)
    assert sum(len(r.runs) for r in got) > 300
    for row in got:
        words = texts[row.doc_id]
        runs = slow_runs(words)
        assert [tuple(r) for r in row.runs] == runs, words
        assert (row.n_words, row.collapsed) == (len(words), collapsed(words, runs))


def test_long_texts():
    block = np.random.default_rng(3).integers(0, 50, 40_000)
    assert scan_lags(np.r_[9, np.tile(block, 5), 9, 8]) == [(1, 200_000, 40_000)] or block[-1] == 9
    assert scan_lags(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (None, "a a a a a a"), (4, "é\u00a0é " * 6), (4, "é\u00a0é " * 6), (5, "a a a a a")]
    got = find_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0, r.n_words, len(r.runs), r.collapsed) for r in got)) == [
        (0, 6, 1, "a"), (1, 0, 0, ""), (2, 0, 0, ""), (3, 0, 0, ""), (4, 6, 1, "é\u00a0é"), (4, 6, 1, "é\u00a0é"), (5, 5, 0, "a a a a a")]
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
