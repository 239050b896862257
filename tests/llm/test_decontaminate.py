import re

import numpy as np

from proficio.llm import decontaminate
from proficio.llm.decontaminate import drop_contaminated, find_passages


def plain_words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute(text, items, window):
    words, hit, ids = plain_words(text), set(), set()
    for item_id, body in items:
        item = plain_words(body)
        size = min(window, len(item))
        runs = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in runs:
                hit.update(range(i, i + size))
                ids.add(item_id)
    return len(words), len(hit), sorted(i for i in ids if i is not None)


def invented(seed):
    rng = np.random.default_rng(seed)
    words = ["a", "b", "Ab", "x1", "é", "ü9", "don't"]  # few words, so that chance matches occur
    items = [(i, " ".join(rng.choice(words, rng.integers(1, 14)))) for i in range(12)]
    items += [(50, None), (51, " .. "), (52, "Lone"), (None, "b b b b b a"), (3, "one item with the id of another"), items[5]]
    docs = [(i, " ".join(rng.choice(words, rng.integers(0, 60)))) for i in range(80)]
    docs += [(100, None), (101, ""), (102, "lone"), (103, "x " * 100000 + "LONE, b-b b.b!b a" + " y" * 1000), (None, "lone"), (102, "lone")]
    return docs, items


def check(spark, window):
    docs, items = invented(window)
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS f", "2 AS n_words")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, list(r.item_ids)) for r in find_passages(table, bench, window).collect()]
    expected = [(i, *brute(t, items, window)) for i, t in docs]
    assert sorted(got, key=str) == sorted(expected, key=str)
    clean = [r.doc_id for r in drop_contaminated(table, bench, window).collect()]
    assert sorted(clean) == sorted(i for i, _, hit, _ in expected if not hit)


def test_matches_brute_force(spark):
    check(spark, 5)
    check(spark, 10)


def test_several_passes_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "PASS_CHARS", 120)
    check(spark, 5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:3] for r in find_passages(docs, none).collect()] == [(1, 2, 0)]
    assert find_passages(docs.limit(0), none).count() == 0
