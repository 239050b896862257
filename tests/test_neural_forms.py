"""KaNCD's interaction forms: Spark expressions agree with the training code, and the best form is marked."""

import numpy as np
import pytest

from proficio.operators import neural
from proficio.plans.model_jobs import mark_best


@pytest.mark.parametrize("form", neural.MF_TYPES)
def test_concept_factors_match_the_training_code(spark, form):
    rng = np.random.default_rng(1)
    learners, concepts = rng.normal(size=(4, 3)), rng.normal(size=(5, 3))
    layers = neural.init_shared(neural.SPECS["KaNCD"], 5, 3, form, rng) | {"C": concepts}
    head = {"w": layers.get("su_w", layers.get("su_w2")), "b": layers.get("su_b", layers.get("su_b2", [0.0]))[0],
            "W": layers.get("su_W1"), "b1": layers.get("su_b1")}
    users = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(learners)], "user_id long, vec array<double>")
    known = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(concepts)], "concept_id int, vec array<double>")
    expected = 1 / (1 + np.exp(-neural.factor_forward(learners, layers, "su", form)[0]))
    rows = neural.concept_factors(users, known, "user_id", form, head).collect()
    assert len(rows) == 20
    assert all(r.proficiency == pytest.approx(expected[r.user_id, r.concept_id]) for r in rows)


def test_ties_are_all_best_and_missing_values_are_ignored(spark):
    runs = spark.createDataFrame([("a", 0.5), ("a", None), ("b", 0.4), ("b", 0.6), ("c", 0.2), ("d", None)], "form string, auc double")
    assert {(r.form, r.best) for r in mark_best(runs, "form").collect()} == {("a", True), ("b", True), ("c", False), ("d", False)}
    assert not any(r.best for r in mark_best(runs.where("form = 'd'"), "form").collect())
