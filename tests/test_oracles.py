"""Preparation and report jobs against their reference SQL, on the small tables and the odd ones."""

import os

import pytest

from conftest import assert_same_rows, duck
from proficio.plans import prepare_jobs, report_jobs

PREPARE = ["normalize_scores", "drop_incomplete_answers", "distinct_answer_rows", "dense_user_ids",
           "first_seen_skill_ids", "keep_catalogued_answers", "cap_most_active", "union_quiz_files",
           "validate_answer_log", "k_core_filter", "prepare_multi_skill_log", "prepare_single_skill_log",
           "prepare_quiz_files", "prepare_topic_catalogue_log", "q_from_skill_lists", "q_from_skill_column",
           "q_from_topics", "dataset_stats"]
REPORTS = ["size_ratio", "compare_designs", "design_deltas", "leaderboard", "duration_trend",
           "pooled_class_balance", "class_balance_by_part", "throughput", "mean_duration", "select_results",
           "pending_runs", "fold_summary"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", PREPARE)
def test_preparation_matches_sql(spark, folder, name):
    sql = getattr(prepare_jobs, name.upper() + "_SQL")
    assert_same_rows(getattr(prepare_jobs, name)(spark, folder), duck(folder).execute(sql).df())


def test_first_attempts_match_sql(spark, folder):
    assert_same_rows(prepare_jobs.answer_log_first_attempts(spark, folder),
                     duck(folder).execute(prepare_jobs.FIRST_ATTEMPTS_SQL).df())


@pytest.mark.parametrize("name", REPORTS)
def test_reports_match_sql(spark, folder, name):
    sql = getattr(report_jobs, name.upper() + "_SQL")
    assert_same_rows(getattr(report_jobs, name)(spark, folder), duck(folder).execute(sql).df())
