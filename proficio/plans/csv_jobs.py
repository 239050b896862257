"""Preparation of raw logs as they arrive: headed CSV files, in which only file order tells which answer came first."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proficio.plans import prepare
from proficio.sources.csv_logs import read_log

# The files or folders of each log in a data folder, in reading order.
FILES = {
    "answer_log": ["answer_log"], "skill_log": ["skill_log"], "exercise_attempts": ["exercise_attempts"],
    "quiz_answers": [f"quiz_answers/{name}" for name in prepare.QUIZ_FILE_ORDER],
    "question_subjects": ["question_subjects"], "exercise_catalogue": ["exercise_catalogue"],
}


def prepare_csv_folder(spark: SparkSession, folder: str, settings: prepare.Settings = prepare.MOST_ACTIVE) -> DataFrame:
    """The prepared responses of all four logs in ``folder``, read from the CSV ``FILES`` alone.

    Returns ``(dataset, user_id, item_id, raw_user_id, raw_item, score)``, ids being dense within a data set.
    """
    def read(name: str, layout: str, order_col: str = "seq") -> DataFrame:
        return read_log(spark, [f"{folder}/{path}" for path in FILES[name]], layout, order_col)

    # the quiz files are read in their order, so one running number takes the place of file and answer id
    quiz = read("quiz_answers", "quiz", "answer_id").withColumn("source_file", F.lit(prepare.QUIZ_FILE_ORDER[0]))
    prepared = {
        "answer_log": prepare.prepare_multi_skill(read("answer_log", "multi_skill"), settings),
        "skill_log": prepare.prepare_single_skill(read("skill_log", "single_skill"), settings),
        "quiz_answers": prepare.prepare_quiz(quiz, read("question_subjects", "quiz_catalogue", "row_pos"), settings),
        "exercise_attempts": prepare.prepare_topic_catalogue(
            read("exercise_attempts", "named_exercise"), read("exercise_catalogue", "exercise_catalogue", "row_pos"), settings),
    }
    rows = []
    for name, data in prepared.items():
        raw_item = "exercise" if name == "exercise_attempts" else "raw_item_id"
        rows.append(data.responses.select(F.lit(name).alias("dataset"), "user_id", "item_id", "raw_user_id",
                                          F.col(raw_item).cast("string").alias("raw_item"), "score"))
    return reduce(DataFrame.unionByName, rows)
