"""A fit in blocks of learners equals the same steps taken one by one as tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from proficio.operators import irt


def test_blocks_give_the_parameters_of_single_steps(spark, monkeypatch):
    monkeypatch.setattr(irt, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(4)
    rows = [(f, u, j, int(rng.random() < 0.6)) for f in range(2) for u in range(40) for j in range(15) if rng.random() < 0.7]
    # a learner who answers each item many times
    rows += [(0, 3, j, int(rng.random() < 0.5)) for j in range(15) for _ in range(20)]
    answers = spark.createDataFrame(rows, "fold_n int, user_id long, item_id long, y int")
    keys = ["fold_n"]
    blocks = irt.in_blocks(answers, keys)
    assert blocks[0].select("_block").distinct().count() > 3
    assert blocks[0].groupBy("fold_n", "user_id").agg(F.count_distinct("_block").alias("k")).where("k > 1").isEmpty()

    model = irt.irt_fit(answers, keys, nodes=12, em_rounds=1)
    grid = irt.irt_grid(spark, 12)
    items = irt.irt_init(answers, keys)
    prior = spark.createDataFrame([(f, r.node, r.weight) for f in range(2) for r in grid.collect()], "fold_n int, node int, weight double")
    post = irt.posterior(irt.likelihood(answers, items, grid, keys), prior, keys, keys)
    want = irt.update_items(items, irt.expected_counts(answers, post, keys), grid, keys)
    got = {(r.fold_n, r.item_id): (r.a, r.b, r.c) for r in model.items.collect()}
    assert len(got) == 30
    for r in want.collect():
        assert got[r.fold_n, r.item_id] == pytest.approx((r.a, r.b, r.c), abs=1e-9)
    weights = {(r.fold_n, r.node): r.weight for r in model.prior.collect()}
    for r in irt.population(post, keys).collect():
        assert weights[r.fold_n, r.node] == pytest.approx(r.weight, abs=1e-9)
