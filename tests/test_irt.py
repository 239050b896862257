"""Item response theory: worked values, a dense NumPy check of one EM round, and recovery of
planted abilities on made-up answers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from proficio.operators import irt
from proficio.operators.metrics import evaluate


def _grid(spark, thetas, weights=None):
    weights = weights or [1.0 / len(thetas)] * len(thetas)
    return spark.createDataFrame([(i, float(t), float(w)) for i, (t, w) in enumerate(zip(thetas, weights))],
                                 "node int, theta double, weight double")


def test_curves_and_posterior_worked_example(spark):
    items = spark.createDataFrame([(1, 1.0, 0.0, 0.2)], "item_id long, a double, b double, c double")
    grid = _grid(spark, [-1.0, 0.0, 1.0])
    p = [r.p for r in irt.item_curves(items, grid).orderBy("node").collect()]
    assert p == pytest.approx([0.323363, 0.6, 0.876637], abs=1e-6)
    answers = spark.createDataFrame([(7, 1, 1)], "user_id long, item_id long, y int")
    ll = irt.likelihood(answers, items, grid)
    w = [r.w for r in irt.posterior(ll, grid.select("node", "weight")).orderBy("node").collect()]
    assert w == pytest.approx([0.179646, 0.333333, 0.487020], abs=1e-6)


def test_long_histories_do_not_underflow(spark):
    items = spark.createDataFrame([(i, 1.0, 0.0, 0.0) for i in range(3000)], "item_id long, a double, b double, c double")
    answers = spark.createDataFrame([(1, i, i % 2) for i in range(3000)], "user_id long, item_id long, y int")
    grid = _grid(spark, [-1.0, 0.0, 1.0])
    post = irt.posterior(irt.likelihood(answers, items, grid), grid.select("node", "weight"))
    total = post.agg(F.sum("w")).first()[0]
    assert total == pytest.approx(1.0)
    assert post.where(F.isnan("w")).count() == 0


def test_one_em_round_matches_dense_numpy(spark):
    rng = np.random.default_rng(0)
    n_users, n_items = 12, 6
    y = (rng.random((n_users, n_items)) > 0.4).astype(float)
    answered = rng.random((n_users, n_items)) > 0.3
    a, b, c = rng.uniform(0.5, 1.5, n_items), rng.normal(size=n_items), rng.uniform(0, 0.2, n_items)
    thetas = np.array([-2.0, -0.5, 0.5, 2.0])
    prior = np.exp(-thetas ** 2 / 2) / np.exp(-thetas ** 2 / 2).sum()
    rows = [(u, j, int(y[u, j])) for u in range(n_users) for j in range(n_items) if answered[u, j]]
    answers = spark.createDataFrame(rows, "user_id long, item_id long, y int")
    items = spark.createDataFrame([(j, float(a[j]), float(b[j]), float(c[j])) for j in range(n_items)],
                                  "item_id long, a double, b double, c double")
    grid = _grid(spark, thetas.tolist(), prior.tolist())
    post = irt.posterior(irt.likelihood(answers, items, grid), grid.select("node", "weight"))
    counts = {(r.item_id, r.node): (r.r, r.s) for r in irt.expected_counts(answers, post).collect()}
    p = c[None, :] + (1 - c[None, :]) / (1 + np.exp(-irt.D * a[None, :] * (thetas[:, None] - b[None, :])))
    ll = np.zeros((n_users, len(thetas)))
    for u in range(n_users):
        for j in range(n_items):
            if answered[u, j]:
                ll[u] += y[u, j] * np.log(p[:, j] + 1e-9) + (1 - y[u, j]) * np.log(1 - p[:, j] + 1e-9)
    w = prior * np.exp(ll - ll.max(axis=1, keepdims=True))
    w /= w.sum(axis=1, keepdims=True)
    for j in range(n_items):
        for g in range(len(thetas)):
            r = sum(w[u, g] * y[u, j] for u in range(n_users) if answered[u, j])
            s = sum(w[u, g] for u in range(n_users) if answered[u, j])
            assert counts[(j, g)] == pytest.approx((r, s))


def test_fit_recovers_planted_signal_and_reloads(spark, tmp_path):
    rng = np.random.default_rng(1)
    ability, difficulty = rng.normal(size=120), rng.normal(size=40)
    rows = []
    for u in range(120):
        for j in range(40):
            if rng.random() < 0.6:
                p = 1 / (1 + math.exp(-1.7 * (ability[u] - difficulty[j])))
                rows.append((j % 2, u, j, int(rng.random() < p)))
    df = spark.createDataFrame(rows, "fold_n int, user_id long, item_id long, y int")
    model = irt.irt_fit(df, ["fold_n"], nodes=30, em_rounds=3)
    pred = irt.irt_predict(df.select("fold_n", "user_id", "item_id", F.col("y").alias("score")), model)
    quality = {r.fold_n: r.auc for r in evaluate(pred, ["fold_n"], "score", "p").collect()}
    assert min(quality.values()) > 0.75
    cold = irt.irt_predict(spark.createDataFrame([(0, 999, 999)], "fold_n int, user_id long, item_id long"), model)
    row = cold.first()
    assert row.is_cold and 0.0 < row.p < 1.0


def _abilities_by_hand(rows, items, thetas, steps, lr, epsilon, min_step):
    """Dense NumPy form of the ability rule: best grid node (ties to the lower node), then
    gradient-ascent steps that stop for everyone once a step's largest change is small."""
    users = sorted({u for u, _, _ in rows})
    def p_of(a, b, c, t):
        return c + (1 - c) / (1 + np.exp(-1.702 * a * (t - b)))
    theta = {}
    for u in users:
        mine = [(items[j], y) for uu, j, y in rows if uu == u]
        ll = [sum(math.log((p_of(*abc, t) if y == 1 else 1 - p_of(*abc, t)) + 1e-9) for abc, y in mine)
              for t in thetas]
        theta[u] = thetas[int(np.argmax(ll))]
    for step in range(1, steps + 1):
        new = {}
        for u in users:
            g = 0.0
            for uu, j, y in rows:
                if uu == u:
                    a, b, c = items[j]
                    p = p_of(a, b, c, theta[u])
                    g += 1.702 * a * (y - p) * (p - c) / p / (1 - c + 1e-9)
            new[u] = theta[u] + lr * g
        largest = max(abs(new[u] - theta[u]) for u in users)
        theta = new
        if step >= min_step and largest < epsilon:
            break
    return theta


@pytest.mark.parametrize("epsilon", [1e-3, 1e-9])
def test_abilities_match_dense_rule_with_hot_learner(spark, epsilon):
    rng = np.random.default_rng(11)
    items = {j: (float(rng.uniform(0.5, 2.0)), float(rng.normal()), float(rng.uniform(0, 0.25))) for j in range(12)}
    rows = [(u, j, int(rng.random() < 0.5)) for u in range(1, 9) for j in range(12) if rng.random() < 0.7]
    # learner 0 answers every item five times (repeated rows), a third of all rows or more
    rows += [(0, j, int(rng.random() < 0.7)) for _ in range(5) for j in range(12)]
    thetas = sorted(float(t) for t in rng.uniform(-4, 4, size=15))
    answers = spark.createDataFrame(rows, "user_id long, item_id long, y int")
    item_df = spark.createDataFrame([(j, *abc) for j, abc in items.items()], "item_id long, a double, b double, c double")
    got = {r.user_id: r.theta for r in irt.abilities(answers, item_df, _grid(spark, thetas), steps=10,
                                                      lr=0.05, epsilon=epsilon).collect()}
    want = _abilities_by_hand(rows, items, thetas, 10, 0.05, epsilon, 7)
    assert set(got) == set(want)
    for u in want:
        assert got[u] == pytest.approx(want[u], abs=1e-9)
