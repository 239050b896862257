"""Declared schemas of the raw input tables and readers for them.

Every reader passes the declared schema to the Parquet scan, so types are
never inferred and only the columns a job selects are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ANSWER_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("log_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("problem_id", T.LongType()),
    T.StructField("correct", T.DoubleType()),
    T.StructField("list_skill_ids", T.StringType()),
    T.StructField("answered_at", T.TimestampType()),
    T.StructField("attempt_count", T.IntegerType()),
    T.StructField("hint_count", T.IntegerType()),
    T.StructField("ms_first_response", T.LongType()),
    T.StructField("original", T.IntegerType()),
])

SKILL_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("problem_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("correct", T.DoubleType()),
    T.StructField("skill_id", T.LongType()),
    T.StructField("skill_name", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("attempt_count", T.IntegerType()),
])

QUIZ_ANSWERS = T.StructType([
    T.StructField("answer_id", T.LongType()),
    T.StructField("question_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("is_correct", T.IntegerType()),
    T.StructField("correct_answer", T.IntegerType()),
    T.StructField("answer_value", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("answered_at", T.TimestampType()),
    T.StructField("confidence", T.IntegerType()),
])

QUESTION_SUBJECTS = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("row_pos", T.LongType()),
    T.StructField("subject_ids", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

EXERCISE_CATALOGUE = T.StructType([
    T.StructField("row_pos", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("prerequisites", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

EXERCISE_ATTEMPTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("exercise", T.StringType()),
    T.StructField("correct", T.BooleanType()),
    T.StructField("time_done", T.TimestampType()),
    T.StructField("time_taken", T.IntegerType()),
    T.StructField("count_attempts", T.IntegerType()),
    T.StructField("hint_used", T.BooleanType()),
])

LIVE_ANSWERS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("problem_id", T.LongType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

FOLD_RESULTS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("run_type", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("fold_n", T.IntegerType()),
    T.StructField("acc", T.DoubleType()),
    T.StructField("auc", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("train_seconds", T.DoubleType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()),
    T.StructField("n_valid", T.LongType()),
    T.StructField("train_correct_ratio", T.DoubleType()),
    T.StructField("test_correct_ratio", T.DoubleType()),
    T.StructField("valid_correct_ratio", T.DoubleType()),
    T.StructField("n_users", T.LongType()),
    T.StructField("n_concepts", T.LongType()),
    T.StructField("n_problems", T.LongType()),
    T.StructField("reused", T.BooleanType()),
    T.StructField("performed_at", T.TimestampType()),
])

# The learner ledger: what a learner answered in one run, and how well the model predicts them.
LEARNER_RESULTS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("run_type", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("fold_n", T.IntegerType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("share_train", T.DoubleType()),
    T.StructField("items_train", T.ArrayType(T.LongType())),
    T.StructField("concepts_train", T.ArrayType(T.IntegerType())),
    T.StructField("n_valid", T.LongType()),
    T.StructField("share_valid", T.DoubleType()),
    T.StructField("items_valid", T.ArrayType(T.LongType())),
    T.StructField("concepts_valid", T.ArrayType(T.IntegerType())),
    T.StructField("item_coverage", T.DoubleType()),
    T.StructField("concept_coverage", T.DoubleType()),
    *[T.StructField(metric, T.DoubleType()) for metric in ("acc", "auc", "mae", "rmse")],
])

SCHEMAS: dict[str, T.StructType] = {
    "answer_log": ANSWER_LOG,
    "skill_log": SKILL_LOG,
    "quiz_answers": QUIZ_ANSWERS,
    "question_subjects": QUESTION_SUBJECTS,
    "exercise_catalogue": EXERCISE_CATALOGUE,
    "exercise_attempts": EXERCISE_ATTEMPTS,
    "live_answers": LIVE_ANSWERS,
    "fold_results": FOLD_RESULTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
