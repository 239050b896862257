"""Worked examples and properties of the core operators on small rows built here."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from proficio.operators import clean, encode, metrics, qmatrix
from proficio.operators.validate import validate_answers


def test_k_core_worked_example(spark):
    pairs = [(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c"), (4, "d")]
    df = spark.createDataFrame(pairs, "user_id long, item_id string")
    core = encode.k_core(df, "user_id", "item_id", 2, 2)
    assert sorted(tuple(r) for r in core.collect()) == [(1, "a"), (1, "b"), (2, "a"), (2, "b")]
    again = encode.k_core(core, "user_id", "item_id", 2, 2)
    assert again.count() == 4


def test_k_core_can_empty_the_table(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "user_id long, item_id long")
    assert encode.k_core(df, "user_id", "item_id", 5, 5).count() == 0


def test_dense_ids_are_a_bijection_in_order(spark):
    df = spark.createDataFrame([(v,) for v in [50, 7, 7, 1000, -3, 12, None]], "user_id long")
    keys = encode.dense_ids_sorted(df, "user_id").orderBy("dense_id").collect()
    assert [(r.raw_id, r.dense_id) for r in keys] == [(-3, 0), (7, 1), (12, 2), (50, 3), (1000, 4)]


def test_first_attempt_keeps_lowest_seq(spark):
    rows = [(1, 5, 3, 1.0), (1, 5, 1, 0.0), (1, 5, 2, 1.0), (2, 5, 9, 1.0)]
    df = spark.createDataFrame(rows, "user_id long, problem_id long, seq long, correct double")
    out = {(r.user_id, r.problem_id): (r.seq, r.correct)
           for r in clean.first_attempt(df, ["user_id", "problem_id"], "seq").collect()}
    assert out == {(1, 5): (1, 0.0), (2, 5): (9, 1.0)}


def test_score_truncation(spark):
    df = spark.createDataFrame([(1, 1, 0.75), (1, 2, 1.0), (1, 3, None), (1, 4, 0.0)],
                               "user_id long, problem_id long, correct double")
    got = [r.score for r in clean.normalize_log(df).orderBy("item_id").collect()]
    assert got == [0, 1, None, 0]


def test_q_from_delimited_worked_example(spark):
    log = spark.createDataFrame([(1, 5, "12;10"), (2, 6, "10"), (3, 5, "99")],
                                "seq long, problem_id long, list_skill_ids string")
    q, vocab = qmatrix.q_from_delimited(log)
    assert {r.token: r.concept_id for r in vocab.collect()} == {"12": 0, "10": 1, "99": 2}
    assert sorted((r.problem_id, r.concept_id) for r in q.collect()) == [(5, 0), (5, 1), (6, 1)]
    lists = {r.problem_id: (list(r.concepts), r.width) for r in qmatrix.q_to_lists(q, "problem_id").collect()}
    assert lists == {5: ([0, 1], 2), 6: ([1], 2)}
    wide = {r.problem_id: list(r.flags) for r in qmatrix.q_to_wide(q, vocab, "problem_id").collect()}
    assert wide == {5: [1.0, 1.0, 0.0], 6: [0.0, 1.0, 0.0]}


def test_list_cells_parse_or_quarantine(spark):
    # made-up catalogue cells, some deliberately malformed
    rows = [(1, 0, "[3, 71]"), (2, 1, " [5,5] "), (3, 2, "[]"), (4, 3, "3; 71"), (5, 4, None), (1, 5, "[9]")]
    cat = spark.createDataFrame(rows, "question_id long, row_pos long, subject_ids string")
    q, vocab, quarantine = qmatrix.q_from_list(cat)
    assert {r.subject_id: r.concept_id for r in vocab.collect()} == {3: 0, 71: 1, 5: 2, 9: 3}
    assert sorted((r.question_id, r.subject_id) for r in q.collect()) == [(1, 3), (1, 71), (2, 5)]
    assert [r.question_id for r in quarantine.collect()] == [4]


def test_attach_concepts_keeps_unlabelled_answers(spark):
    lists = spark.createDataFrame([(5, [0, 2], 3)], "item_id long, concepts array<int>, width int")
    answers = spark.createDataFrame([(1, 5), (2, 6)], "user_id long, item_id long")
    masks = {r.item_id: list(r.mask) for r in qmatrix.attach_concepts(answers, lists).collect()}
    assert masks == {5: [1.0, 0.0, 1.0], 6: [0.0, 0.0, 0.0]}


def test_evaluate_worked_example(spark):
    pred = spark.createDataFrame([(1, 1, 0.9), (1, 0, 0.5), (1, 1, 0.5), (1, 0, 0.2)], "g long, y int, p double")
    r = metrics.evaluate(pred, ["g"]).first()
    assert (r.acc, r.auc, r.mae) == (0.75, 0.875, pytest.approx(0.325))
    assert r.rmse == pytest.approx(0.370810, abs=1e-6)
    one_class = metrics.evaluate(pred.where(F.col("y") == 1), ["g"]).first()
    assert one_class.auc is None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 8)), min_size=1, max_size=40))
def test_auc_equals_pairwise_count(spark, rows):
    pred = spark.createDataFrame([(0, y, p / 8.0) for y, p in rows], "g long, y int, p double")
    got = metrics.roc_auc(pred, ["g"]).first().auc
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    if not pos or not neg:
        assert got is None
        return
    pairs = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    assert got == pytest.approx(pairs / (len(pos) * len(neg)))


def test_validation_reasons(spark):
    # made-up raw log rows covering each rule
    rows = [(1, 10, None, "1"), (2, 11, 0.5, "1"), (3, 12, 1.0, None), (4, 13, 1.0, "1; x"),
            (5, 10, 1.0, "1"), (6, 14, 0.0, " 3 ;4")]
    df = spark.createDataFrame(rows, "seq long, log_id long, correct double, list_skill_ids string")
    got = {r.seq: r.reason for r in validate_answers(df).collect()}
    assert got == {1: "null_score", 2: "bad_score", 3: "null_skills", 4: "bad_skills", 5: "resent", 6: None}


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(u, i, (u * i) % 2) for u in range(30) for i in range(20)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, score int")
    a = encode.dense_ids_sorted(df.repartition(1), "user_id").collect()
    b = encode.dense_ids_sorted(df.repartition(7), "user_id").collect()
    assert sorted(a) == sorted(b)
    assert math.isclose(np.mean([r.dense_id for r in a]), 14.5)
