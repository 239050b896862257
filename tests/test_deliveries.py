"""Item response theory refitted after each delivery."""

from pyspark.sql import functions as F

from proficio.streaming import deliveries
from proficio.streaming.deliveries import predict_then_refit


def test_each_delivery_is_predicted_then_learned_once(spark, tmp_path, monkeypatch):
    rows = [(u, i, int(u > i % 5), 1 + (u + i) % 4) for u in range(8) for i in range(10)] + [(99, 99, 1, 4), (1, 1, 1, None)]
    answers = spark.createDataFrame(rows, "user_id long, item_id long, y int, month int")
    fits, fit = [], deliveries.irt_fit
    monkeypatch.setattr(deliveries, "irt_fit", lambda data, **more: fits.append(("init" in more, data.count())) or fit(data, **more))

    # a first run that stops after two deliveries
    predict_then_refit(answers.where("month < 3"), "month", str(tmp_path), em_rounds=1)
    got = predict_then_refit(answers, "month", str(tmp_path), em_rounds=1)
    sizes = [sum(r[3] is not None and r[3] <= m for r in rows) for m in (1, 2, 3, 4)]
    assert fits == [(m > 0, n) for m, n in enumerate(sizes)]
    assert sorted((r.user_id, r.item_id, r.y, r.month) for r in got.collect()) == sorted(r for r in rows if r[3] and r[3] > 1)
    assert got.where("p IS NULL OR p < 0 OR p > 1").count() == 0
    assert got.where((F.col("user_id") == 99) & F.col("is_cold")).count() == 1


def test_no_answers(spark, tmp_path):
    none = spark.createDataFrame([], "user_id long, item_id long, y int, month int")
    assert predict_then_refit(none, "month", str(tmp_path)).count() == 0
