"""Stores: prepared data and splits are reused when the settings match, ledgers only grow
by new keys, and nothing stored is overwritten."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from proficio.operators import  splits
from proficio.operators.splits import build_split
from proficio.plans import model_jobs, prepare, prepare_jobs, split_jobs
from proficio.sources.store import append_new, data_tag, store_prepared, store_split
from proficio.sources.tables import read_table

JOBS = [prepare_jobs.prepare_multi_skill_log, prepare_jobs.prepare_single_skill_log, prepare_jobs.prepare_quiz_files,
        prepare_jobs.prepare_topic_catalogue_log, split_jobs.build_kfold_splits]


def test_prepared_tables_are_reused(spark, sf0001, tmp_path):
    settings = prepare.Settings(min_per_item=3, min_per_user=3).as_dict()
    log = read_table(spark, sf0001, "answer_log")
    first, reused_first = store_prepared(spark, lambda: prepare.prepare_multi_skill(log, prepare.Settings(3, 3)),
                                         str(tmp_path), settings)
    second, reused_second = store_prepared(spark, lambda: prepare.prepare_multi_skill(log, prepare.Settings(3, 3)),
                                           str(tmp_path), settings)
    assert (reused_first, reused_second) == (False, True)
    assert first.responses.count() == second.responses.count() > 0
    other, reused_other = store_prepared(spark, lambda: prepare.prepare_multi_skill(log, prepare.Settings(4, 4)),
                                         str(tmp_path), prepare.Settings(4, 4).as_dict())
    assert reused_other is False
    assert len(os.listdir(tmp_path)) == 2


def test_split_is_stored_partitioned_and_reused(spark, tmp_path):
    rows = [(u, i, (u + i) % 2) for u in range(6) for i in range(12)]
    responses = spark.createDataFrame(rows, "user_id long, item_id long, score int")
    settings = {"design": "basic", "seed": 217}
    split, reused = store_split(spark, lambda: build_split(responses, "basic"), str(tmp_path), settings)
    again, reused_again = store_split(spark, lambda: build_split(responses, "basic"), str(tmp_path), settings)
    assert (reused, reused_again) == (False, True)
    assert split.count() == again.count() == 6 * 12 * 5
    empty = build_split(responses.limit(0), "basic")
    assert store_split(spark, lambda: empty, str(tmp_path / "empty"), settings, empty.schema)[0].count() == 0
    folder = next(d for d in os.listdir(tmp_path) if d != "empty")
    entries = set(os.listdir(tmp_path / folder / "split"))
    assert {"_SUCCESS", "fold_n=0", "fold_n=4"} <= entries
    assert {"part=train", "part=test", "part=valid"} <= set(os.listdir(tmp_path / folder / "split" / "fold_n=0"))


def test_ledger_appends_only_new_runs(spark, sf0001, tmp_path):
    ledger = read_table(spark, sf0001, "fold_results")
    path = str(tmp_path / "ledger")
    cut = F.lit("2025-03-01 00:00:00").cast("timestamp")
    append_new(spark, ledger.where(F.col("performed_at") < cut), path, ["model", "run_type", "dataset"])
    once = append_new(spark, ledger.where(F.col("performed_at") >= cut), path, ["model", "run_type", "dataset"]).count()
    twice = append_new(spark, ledger.where(F.col("performed_at") >= cut), path, ["model", "run_type", "dataset"]).count()
    assert once == twice


def test_a_second_preparation_or_split_starts_no_work(spark, sf0001, monkeypatch):
    first = {job.__name__: sorted(map(tuple, job(spark, sf0001).collect())) for job in JOBS}
    assert any(first.values())

    def refuse(*args, **kwargs):
        raise AssertionError("prepared again")
    monkeypatch.setattr(prepare, "k_core", refuse)
    monkeypatch.setattr(splits, "split_kfold", refuse)
    assert {job.__name__: sorted(map(tuple, job(spark, sf0001).collect())) for job in JOBS} == first


def test_changed_data_has_another_tag(spark):
    rows = spark.range(10).withColumn("x", F.lit("a"))
    assert data_tag(rows) == data_tag(rows.orderBy(F.desc("id")))
    assert data_tag(rows) != data_tag(rows.union(rows.limit(1))) != data_tag(rows.withColumn("x", F.lit("b")))


def test_stored_neural_models_score_as_when_trained(spark, tmp_path):
    answers = spark.createDataFrame([(u, i, (u + i) % 2) for u in range(5) for i in range(6)], "user_id long, item_id long, score int")
    concepts = spark.createDataFrame([(i, i % 3) for i in range(6)], "item_id long, concept_id int")
    pairs = spark.createDataFrame([(0, 0), (0, 99), (-7, 1), (-7, 99)], "user_id long, item_id long")
    rows = model_jobs.score_pairs(answers, pairs, concepts, 3, str(tmp_path), epochs=1).collect()
    assert len(rows) == 12 and {r.model for r in rows} == {"NCDM", "KaNCD", "CAKE"}
    for r in rows:
        assert r.reused and r.is_cold == ((r.user_id, r.item_id) != (0, 0))
        assert 0 <= r.p_trained <= 1 and abs(r.p_trained - r.p_reloaded) < 1e-9
