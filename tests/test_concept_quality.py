import pytest

from proficio.operators import neural
from proficio.plans.model_jobs import quality_by_concept


def test_answers_count_for_every_concept_of_their_item(spark):
    predictions = spark.createDataFrame(
        [("a", 1, 1, 0.9), ("a", 1, 0, 0.2), ("a", 2, 1, 0.1), ("b", 2, 1, 0.6), ("b", 3, 1, 0.6)], "model string, item_id long, score int, p double")
    concepts = spark.createDataFrame([(1, 0), (1, 1), (2, 1), (2, 1)], "item_id long, concept_id int")
    got = {(r.model, r.concept_id): r for r in quality_by_concept(predictions, concepts).collect()}
    assert set(got) == {("a", 0), ("a", 1), ("b", 1)}
    assert (got["a", 0].n_answers, got["a", 0].n_right, got["a", 0].acc, got["a", 0].auc) == (2, 1, 1.0, 1.0)
    assert (got["a", 1].n_answers, got["a", 1].n_right, got["a", 1].auc) == (3, 2, 0.5) and got["a", 1].mae == pytest.approx(1.2 / 3)
    assert got["b", 1].auc is None


def test_concepts_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neural, "CONCEPT_BLOCK", 3)
    users = spark.createDataFrame([(u, [u / 4, 1.0]) for u in range(5)], "user_id long, vec array<double>")
    concepts = spark.createDataFrame([(c, [1.0, c / 8]) for c in range(11)], "concept_id int, vec array<double>")
    got = {(r.user_id, r.concept_id): r.proficiency for r in neural.concept_factors(users, concepts, "user_id").collect()}
    assert len(got) == 55 and neural.concept_factors(users, concepts.limit(0), "user_id").count() == 0
    assert all(p == pytest.approx(1 / (1 + 2.718281828459045 ** -(u / 4 + c / 8))) for (u, c), p in got.items())
