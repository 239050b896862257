"""Profiles of learners and splits, and tables in dense ids, against plain Python."""

from collections import defaultdict

import pytest

from proficio.operators import neural
from proficio.operators.metrics import split_profile
from proficio.plans import prepare_jobs

SPLIT = [(0, "train", 1, 10, 1), (0, "train", 1, 11, 0), (0, "train", 1, 11, 1), (0, "valid", 1, 11, 1), (0, "valid", 1, 12, 0), (0, "test", 1, 13, 1),
         (0, "train", 2, 12, 1), (0, "valid", 3, 10, 1), (1, "train", 3, 99, 0), (1, "valid", 3, 99, 1)]
CONCEPTS = [(10, 1), (10, 2), (11, 2), (12, 5), (13, 7)]


@pytest.fixture(scope="module")
def split(spark):
    return spark.createDataFrame(SPLIT, "fold_n int, part string, user_id long, item_id long, score int")


def test_split_profile_is_a_mean_of_learners(split):
    shares = defaultdict(lambda: defaultdict(list))
    for fold, part, user, _, score in SPLIT:
        shares[fold, part][user].append(score)
    expected = {key: (sum(map(len, users.values())), len(users), sum(sum(s) / len(s) for s in users.values()) / len(users)) for key, users in shares.items()}
    assert {(r.fold_n, r.part): (r.n_rows, r.n_users, pytest.approx(r.correct_share)) for r in split_profile(split).collect()} == expected


def test_raw_ids_come_back(spark, sf0001):
    prepared = prepare_jobs.multi_skill(spark, sf0001).responses.select("raw_user_id", "raw_item_id", "score").collect()
    restored = prepare_jobs.restore_raw_ids(spark, sf0001).select("raw_user_id", "raw_item_id", "score").collect()
    assert prepared and sorted(prepared) == sorted(restored)


def test_item_concepts_are_cut_to_surviving_questions(spark, sf0001):
    items = {r.raw_item_id: r.item_id for r in prepare_jobs.quiz(spark, sf0001).responses.select("raw_item_id", "item_id").distinct().collect()}
    whole = prepare_jobs.q_from_subject_lists(spark, sf0001).collect()
    assert {tuple(r) for r in prepare_jobs.align_q_to_items(spark, sf0001).collect()} == {
        (items[r.question_id], r.concept_id) for r in whole if r.question_id in items}


def test_training_history_has_a_row_for_each_epoch(spark):
    answers = spark.createDataFrame([(u, i, (u + i) % 2) for u in range(5) for i in range(6)], "user_id long, item_id long, y int")
    concepts = spark.createDataFrame([(i, i % 3) for i in range(6)], "item_id long, concept_id int")
    rows = neural.training_history(neural.fit("NCDM", answers, concepts, monitor=answers, epochs=2)).orderBy("epoch").collect()
    assert [r.epoch for r in rows] == [rows[0].epoch, rows[0].epoch + 1]
    assert all(0 <= r.acc <= 1 and r.rmse >= r.mae for r in rows)
