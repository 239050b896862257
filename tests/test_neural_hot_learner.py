"""Neural training with one learner holding about a third of all rows: the learner is cut
across buckets, the model still has one row per learner and learns, and the number of
buckets makes no difference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from proficio.operators import neural
from proficio.operators.metrics import evaluate


def _answers(spark):
    rng = np.random.default_rng(5)
    ability, difficulty = rng.normal(size=60), rng.normal(size=40)
    rows = []
    for u in range(60):
        for j in range(40):
            if rng.random() < 0.6:
                p = 1 / (1 + math.exp(-1.7 * (ability[u] - difficulty[j])))
                rows.append((0, u, j, int(rng.random() < p)))
    # learner 0 answers every item twenty times: repeated answers make it the hot key
    for _ in range(20):
        for j in range(40):
            p = 1 / (1 + math.exp(-1.7 * (ability[0] - difficulty[j])))
            rows.append((0, 0, j, int(rng.random() < p)))
    return spark.createDataFrame(rows, "fold_n int, user_id long, item_id long, y int")


def test_hot_learner_is_split_and_merged(spark):
    df = _answers(spark)
    total = df.count()
    hot_rows = df.where("user_id = 0").count()
    assert hot_rows * 3 > total
    model = neural.fit("CAKE", df, None, ["fold_n"], n_concepts=8, rows_per_bucket=200)
    users = model.users
    assert users.count() == 60
    assert users.select("user_id").distinct().count() == 60
    start, _, _ = neural.init_tables(neural.SPECS["CAKE"], df.select("fold_n", "user_id", "item_id",
                                                                      F.col("y").cast("double").alias("y")),
                                     ["fold_n"], 8, 20, neural.SEED)
    before = start.where("user_id = 0").first().vec
    after = users.where("user_id = 0").first().vec
    assert len(after) == len(before) and max(abs(a - b) for a, b in zip(after, before)) > 0
    pred = neural.predict(model, df.select("fold_n", "user_id", "item_id", F.col("y").alias("score")))
    assert pred.count() == total
    assert pred.where("p IS NULL OR p <= 0 OR p >= 1").count() == 0
    auc = evaluate(pred, ["fold_n"], "score", "p").first().auc
    assert auc > 0.6


@pytest.mark.parametrize("kind", ["NCDM", "KaNCD", "CAKE"])
def test_the_number_of_buckets_makes_no_difference(spark, kind):
    df = _answers(spark)
    concepts = spark.createDataFrame([(i, i % 6) for i in range(40)], "item_id long, concept_id int")
    pairs = df.select("fold_n", "user_id", "item_id", F.col("y").alias("score"))

    def metrics(rows_per_bucket):
        model = neural.fit(kind, df, concepts, ["fold_n"], n_concepts=8, epochs=1, rows_per_bucket=rows_per_bucket)
        return evaluate(neural.predict(model, pairs), ["fold_n"], "score", "p").first()

    one, many = metrics(10_000), metrics(150)
    assert one.auc == pytest.approx(many.auc, abs=2e-3) and one.rmse == pytest.approx(many.rmse, abs=2e-3)
