import numpy as np
import pytest

from proficio.operators.irt import curves_np
from proficio.operators.irt_dimensions import climb, fit_abilities, predict_abilities
from proficio.operators.metrics import evaluate


def test_steps_follow_the_gradient_of_every_parameter():
    rng = np.random.default_rng(1)
    nodes, a, b, c = rng.normal(size=(7, 2)), rng.uniform(0.5, 1, (3, 2)), rng.normal(size=(3, 2)), np.full(3, 0.2)
    total = rng.uniform(1, 5, (3, 7))
    right = total * rng.uniform(0.1, 0.9, (3, 7))

    def value(x):
        p = curves_np(x[:, :2], x[:, 2:4], x[:, 4], nodes)
        return (right * np.log(p) + (total - right) * np.log(1 - p)).sum(axis=1)
    start = np.column_stack([a, b, c])
    moved = np.column_stack(climb(a, b, c, right, total, nodes, 1, 1e-5)) - start
    slopes = np.column_stack([(value(start + e) - value(start - e)) / 2e-6 for e in 1e-6 * np.eye(5)])
    assert np.allclose(moved * total.sum(axis=1)[:, None] / 1e-5, slopes, rtol=1e-3, atol=1e-4)
    assert (value(np.column_stack(climb(a, b, c, right, total, nodes, 20, 1.0))) > value(start)).all()


@pytest.fixture(scope="module")
def answers(spark):
    """Made-up answers of learners with two unrelated abilities; each item needs one of them."""
    rng = np.random.default_rng(7)
    ability, needed, level = rng.normal(size=(300, 2)), np.arange(40) % 2, rng.normal(size=40) / 2
    p = 1 / (1 + np.exp(-3 * (ability[:, needed] - level)))
    y, held = rng.uniform(size=p.shape) < p, rng.uniform(size=p.shape) < 0.2
    rows = [(run, u, i, int(y[u, i]), bool(held[u, i])) for run in (0, 1) for u in range(300) for i in range(40)]
    return spark.createDataFrame(rows, "fold_n int, user_id long, item_id long, y int, held boolean").cache()


def test_two_abilities_predict_better_where_there_are_two(answers):
    quality = {}
    for dims in (1, 2):
        model = fit_abilities(answers.where("NOT held"), dims, ["fold_n"])
        assert model.users.count() == 600 and all(len(r.theta) == dims for r in model.users.take(5))
        found = evaluate(predict_abilities(answers.where("held"), model), ["fold_n"], "y", "p").collect()
        quality[dims] = [r.auc for r in found]
        assert len(found) == 2
    assert min(quality[2]) > max(quality[1]) + 0.05 and min(quality[2]) > 0.8


def test_unseen_repeated_and_missing_ids(spark, answers):
    train = answers.where("fold_n = 0 AND user_id < 40").select("user_id", "item_id", "y")
    odd = spark.createDataFrame([(None, 1, 1), (1, None, 1), (1, 1, None)], train.schema)
    model = fit_abilities(train.union(odd), 2, rounds=1)
    pairs = spark.createDataFrame([(0, 0), (0, 0), (999, 0), (0, 999), (None, None)], "user_id long, item_id long")
    got = [r.p for r in predict_abilities(pairs, model).select("user_id", "item_id", "p").collect() if r.item_id is not None]
    assert len(got) == 4 and all(0 < p < 1 for p in got)
    assert fit_abilities(train.limit(0), 2, rounds=1).users.count() == 0
