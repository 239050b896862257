"""What each cleaning step of the four preparation pipelines leaves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proficio.operators.qmatrix import q_from_column, q_from_delimited, q_from_list, q_from_topics
from proficio.plans import prepare
from proficio.sources.tables import read_table

COUNTS = ["n_answers", "n_users", "n_items", "n_concepts"]


def funnel(steps: dict[str, DataFrame], concepts: DataFrame, item: str) -> DataFrame:
    """Answers, learners, items and concepts of each step, numbered from 0; an empty step has zeros.

    ``concepts(item, concept_id)`` names the concepts of all items.  Missing ids are not counted.
    """
    counts = []
    for position, (step, rows) in enumerate(steps.items()):
        known = concepts.join(rows.select(item).distinct(), item, "left_semi")
        found = [rows.agg(F.count(F.lit(1)).alias("n_answers"), F.count_distinct("user_id").alias("n_users"),
                          F.count_distinct(item).alias("n_items")),
                 known.agg(F.count_distinct("concept_id").alias("n_concepts"))]
        counts += [f.select(F.lit(position).alias("position"), F.lit(step).alias("step"),
                            *[F.col(c) if c in f.columns else F.lit(0).cast("long").alias(c) for c in COUNTS]) for f in found]
    return reduce(DataFrame.unionByName, counts).groupBy("position", "step").agg(*[F.sum(c).alias(c) for c in COUNTS])


def cleaning_funnel(spark: SparkSession, data_dir: str, settings: prepare.Settings = prepare.MOST_ACTIVE) -> DataFrame:
    """The cleaning steps of all four data sets with the answers, learners, items and concepts that each leaves."""
    def table(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)
    multi, single, subjects = table("answer_log"), table("skill_log"), table("question_subjects")
    topics, names, _ = q_from_topics(table("exercise_catalogue"), "name", "topic", "row_pos")
    found = {
        "answer_log": funnel(prepare.multi_skill_steps(multi, settings),
                             q_from_delimited(multi, "problem_id", "list_skill_ids")[0], "problem_id"),
        "skill_log": funnel(prepare.single_skill_steps(single, settings), q_from_column(single, "problem_id", "skill_id")[0], "problem_id"),
        "quiz_answers": funnel(prepare.quiz_steps(table("quiz_answers"), subjects, settings),
                               q_from_list(subjects, "question_id", "subject_ids")[0], "question_id"),
        "exercise_attempts": funnel(prepare.topic_catalogue_steps(table("exercise_attempts"), names, settings),
                                    topics.withColumnRenamed("name", "exercise"), "exercise"),
    }
    return reduce(DataFrame.unionByName, [rows.select(F.lit(name).alias("dataset"), "*") for name, rows in found.items()])
