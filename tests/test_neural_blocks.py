"""Training moves only what blocks have in common: a block's own learners keep their values in place."""

import gc

import numpy as np
from pyspark import RDD

from proficio.operators import neural


def _rows(ids, size):
    return neural._Rows(np.array(ids), np.full(len(ids), size), np.arange(len(ids) * size, dtype=np.float32))


def test_only_items_and_cut_learners_are_asked_for():
    # learner 8 goes on in the next block; the answer of learner 5 belongs to the second step
    block = neural._Block(0, _rows([2, 5, 8], 4), np.array([False, False, True]), np.array([10, 11, 13]), [[], [], []],
                          np.array([0, 2, 1]), np.array([0, 2, 1]), np.ones(3, np.float32), np.array([0, 2, 3]))
    asked = {}
    for shard, (step, number, wanted) in neural._links(2, 2)([(4, block)]):
        assert number == 4
        for kind, ids in wanted.items():
            for i in ids.tolist():
                assert shard == i % 2
                asked.setdefault((step, kind), set()).add(i)
    assert asked == {(0, "i"): {10, 13}, (0, "u"): {8}, (1, "i"): {11}}


def test_rows_of_different_sizes_move_alone():
    rows = neural._Rows(np.array([1, 4, 6]), np.array([2, 0, 3]), np.zeros(5, np.float32))
    rows.move(np.array([2]), np.array([1.0, -2.0, 3.0]), 0.1)
    assert np.allclose(rows.vec, [0, 0, -0.1, 0.1, -0.1], atol=1e-6) and rows.t.tolist() == [0, 0, 1]


def test_an_epoch_keeps_no_hold_on_its_steps(spark, monkeypatch):
    def held():
        gc.collect()
        return sum(isinstance(found, RDD) for found in gc.get_objects())
    train = spark.createDataFrame([(u, i, (u + i) % 2) for u in range(4) for i in range(6)], "user_id long, item_id long, y int")
    before, after = held(), []
    monkeypatch.setattr(neural, "release", lambda _: after.append(held() - before))
    neural.fit("CAKE", train, None, n_concepts=3, epochs=2, steps_per_epoch=2)
    # blocks and shards
    assert after == [2, 2]
