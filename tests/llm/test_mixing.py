from collections import Counter

import numpy as np
import pytest

from proficio.llm.mixing import permute, plan_mix, share_out


def weights(names):
    return [(3.0, 1.0, 2.0)[i % 3] for i in range(len(names))]


def test_permutation_is_a_bijection():
    for n in (1, 2, 3, 17, 64, 1000):
        for key in (0, 5):
            assert sorted(permute(np.arange(n), n, key)) == list(range(n))
    assert list(permute(np.arange(1000), 1000, 1)) != list(permute(np.arange(1000), 1000, 2))


def test_targets_stop_at_full_sources():
    got = share_out([10, 1000, 1000], [3, 1, 2], 1500.0)
    assert got == pytest.approx([20, 1480 / 3, 2960 / 3])
    assert share_out([], [], 0) == [] and share_out([0, 5], [1, 1], 7.5) == [0, 7.5]


def test_mix_meets_targets_and_limits(spark):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(f"{i}.{k}" for k in range(rng.integers(0, 400))), "abc"[min(2, int(rng.integers(0, 6)))]) for i in range(120)]
    rows += [(200, None, "a"), (201, "", None), (202, "w " * 5000, None), (None, "no id", "b"), (203, "again", "c"), (203, "again", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'x' AS taken", "1 AS size")
    mix = plan_mix(docs, weights, block_words=16, shard_blocks=50)
    got = mix.taken(mix.texts(docs)).collect()
    assert len(got) == len(set(rows))
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    by_source = Counter()
    for r in got:
        by_source[r.source, r.target, r.source_size] += r.taken
    assert sum(t for _, t, _ in by_source) == pytest.approx(1.5 * sum(s for *_, s in by_source))
    assert all(abs(taken - target) <= 0.5 for (_, target, _), taken in by_source.items())
    assert sorted(map(str, plan_mix(docs, weights, block_words=16, shard_blocks=50).texts(docs).collect())) == sorted(map(str, mix.texts(docs).collect()))

    # the texts of the slots are the words that the counts promise, in their order
    texts = mix.texts(docs).collect()
    taken, words = Counter(), {i: (t or "").split() for i, t, _ in rows}
    for r in texts:
        assert len(r.text.split()) == r.n_words <= 16
        for word in r.text.split():
            if "." in word:
                taken[int(word.split(".")[0])] += 1
    assert taken == Counter({r.id: r.taken for r in got if r.taken and r.id is not None and r.id < 200})
    pieces = {tuple(r.text.split()) for r in texts if len(r.doc_ids) == 1 and r.doc_ids[0] in words}
    assert all(list(p) == words[int(p[0].split(".")[0])][int(p[0].split(".")[1]):][:len(p)] for p in pieces if "." in p[0])
    shards = Counter(r.shard for r in texts)
    assert all(n == 50 for s, n in shards.items() if s < max(shards))


@pytest.mark.parametrize("block", [3, 64, 1024])
def test_small_sources_meet_their_targets(spark, block):
    sizes = {"a": [3, 7], "b": [500, 0, 900], "c": [1], "d": [150]}
    rows = [(100 * i + j, "w " * n, name) for i, (name, own) in enumerate(sizes.items()) for j, n in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = plan_mix(docs, weights, block_words=block)
    got, taken = mix.taken(mix.texts(docs)).collect(), Counter()
    for r in got:
        taken[r.source] += r.taken
        assert r.taken <= 2 * r.size
    assert taken == {s.name: round(s.target) for s in mix.sources}
    assert taken["a"] == 20 and taken["c"] == 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    mix = plan_mix(docs, weights)
    assert mix.taken(mix.texts(docs)).count() == 0
