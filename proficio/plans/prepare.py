"""Preparation pipelines: raw answer logs in four layouts -> one response table with
dense ids, an item-concept table and id dictionaries.

The order of steps differs between layouts and changes the result, so each
layout has its own composition of the same operators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proficio.functions.columns import truncated_score
from proficio.functions.joins import join_keys
from proficio.operators.clean import drop_incomplete, first_attempt, keep_labelled, rank_in_list
from proficio.operators.encode import apply_keys, cap_most_active, dense_ids_sorted, k_core
from proficio.operators.qmatrix import q_from_column, q_from_delimited, q_from_list, q_from_topics
from proficio.sources.store import Prepared

QUIZ_FILE_ORDER = ["train", "test_public", "test_private"]


@dataclass
class Settings:
    """Pruning settings of a preparation run; the caps keep the most active users and items, ``None`` keeps all."""
    min_per_item: int = 15
    min_per_user: int = 15
    max_users: int | None = None
    max_items: int | None = None

    def as_dict(self) -> dict:
        return dict(min_per_item=self.min_per_item, min_per_user=self.min_per_user,
                    max_users=self.max_users, max_items=self.max_items)


# The published data sets keep the 5,000 most active learners and 10,000 most answered items.
MOST_ACTIVE = Settings(max_users=5000, max_items=10000)


def _renumber(pruned: DataFrame, user_raw: str, item_raw: str, item_order: str | None = None):
    """Dense user and item ids for the surviving rows, users ascending by raw id and
    items ascending by ``item_order`` (default: raw id)."""
    users = dense_ids_sorted(pruned, user_raw)
    if item_order is None:
        items = dense_ids_sorted(pruned, item_raw)
    else:
        from proficio.functions.ordering import dense_index
        distinct_items = pruned.select(F.col(item_raw).alias("raw_id"), F.col(item_order).alias("_ord")).distinct()
        items = dense_index(distinct_items, ["_ord", "raw_id"], "dense_id").drop("_ord")
    out = apply_keys(pruned, user_raw, users, out_col="user_id")
    out = apply_keys(out, item_raw, items, out_col="item_id")
    return out, users, items


def _cut_q(q: DataFrame, item_col: str, items: DataFrame) -> DataFrame:
    """Cut an item-concept table to surviving items and renumber them; concepts keep their ids."""
    mapping = items.select(F.col("raw_id").alias(item_col), F.col("dense_id").alias("item_id"))
    return q.join(mapping, item_col).select("item_id", F.col("concept_id").cast("int").alias("concept_id"))


# Each ``*_steps`` function returns what its layout's cleaning steps leave, by step and in order; the last is what is renumbered.

def multi_skill_steps(log: DataFrame, s: Settings) -> dict[str, DataFrame]:
    """Steps of ``prepare_multi_skill``; from ``first`` on with the truncated ``score``."""
    steps = {"raw": log.select("seq", "user_id", "problem_id", "correct", "list_skill_ids")}
    steps["complete"] = drop_incomplete(steps["raw"], ["list_skill_ids", "correct"])
    firsts = first_attempt(steps["complete"].select("seq", "user_id", "problem_id", "correct"), ["user_id", "problem_id"], "seq")
    steps["first"] = firsts.select("seq", "user_id", "problem_id", truncated_score("correct").alias("score"))
    steps["core"] = k_core(steps["first"], "user_id", "problem_id", s.min_per_item, s.min_per_user)
    steps["capped"] = cap_most_active(steps["core"], "user_id", "problem_id", s.max_users, s.max_items)
    return steps


def _cap_then_core(steps: dict[str, DataFrame], item: str, s: Settings, item_tie: str | None = None) -> dict[str, DataFrame]:
    steps["capped"] = cap_most_active(steps["first"], "user_id", item, s.max_users, s.max_items, item_tie=item_tie)
    steps["core"] = k_core(steps["capped"], "user_id", item, s.min_per_item, s.min_per_user)
    return steps


def single_skill_steps(log: DataFrame, s: Settings) -> dict[str, DataFrame]:
    """Steps of ``prepare_single_skill``."""
    cols = ["problem_id", "user_id", "correct", "skill_id"]
    steps = {"raw": log.select("seq", *cols)}
    steps["complete"] = drop_incomplete(steps["raw"], cols)
    steps["first"] = first_attempt(steps["complete"], cols, "seq")
    return _cap_then_core(steps, "problem_id", s)


def quiz_steps(quiz: DataFrame, subjects: DataFrame, s: Settings) -> dict[str, DataFrame]:
    """Steps of ``prepare_quiz``."""
    steps = {"raw": quiz_rows(quiz).select("answer_id", "file_rank", "user_id", "question_id", "is_correct")}
    steps["complete"] = drop_incomplete(steps["raw"], ["user_id", "question_id", "is_correct"])
    steps["catalogued"] = keep_labelled(steps["complete"], subjects, "question_id", "question_id")
    steps["first"] = first_attempt(steps["catalogued"], ["user_id", "question_id"], ["file_rank", "answer_id"])
    return _cap_then_core(steps, "question_id", s)


def topic_catalogue_steps(attempts: DataFrame, names: DataFrame, s: Settings) -> dict[str, DataFrame]:
    """Steps of ``prepare_topic_catalogue``; from ``catalogued`` on with the place of the exercise in the catalogue."""
    catalogue_no = names.select(F.col("name").alias("exercise"), F.col("item_id").alias("catalogue_no"))
    steps = {"raw": attempts.select("seq", "user_id", "exercise", "correct")}
    steps["complete"] = drop_incomplete(steps["raw"], ["user_id", "correct", "exercise"])
    steps["catalogued"] = join_keys(steps["complete"], catalogue_no, ["exercise"], "inner")
    steps["first"] = first_attempt(steps["catalogued"], ["user_id", "exercise"], "seq")
    return _cap_then_core(steps, "exercise", s, item_tie="catalogue_no")


def prepare_multi_skill(log: DataFrame, settings: Settings | None = None) -> Prepared:
    """Multi-skill log (user_id, problem_id, correct, list_skill_ids, seq).

    Drop rows with no skill list or score, keep each pair's first row, truncate
    the score, take the bipartite core, then cap users and problems, then
    renumber.  Concepts come from the skill lists of the whole log.
    """
    capped = multi_skill_steps(log, settings or Settings())["capped"]
    capped = capped.withColumnRenamed("user_id", "raw_user_id").withColumnRenamed("problem_id", "raw_item_id")
    out, users, items = _renumber(capped, "raw_user_id", "raw_item_id")
    responses = out.select("user_id", "item_id", "raw_user_id", "raw_item_id", "score", "seq")
    q_all, vocab = q_from_delimited(log, "problem_id", "list_skill_ids")
    return Prepared(responses, _cut_q(q_all, "problem_id", items),
                    {"users": users, "items": items, "skills": vocab.select(F.col("token").alias("raw_id"),
                                                                            F.col("concept_id").alias("dense_id"))},
                    vocab)


def prepare_single_skill(log: DataFrame, settings: Settings | None = None) -> Prepared:
    """Single-skill log (seq, problem_id, user_id, correct, skill_id).

    Drop rows with a null in the four used columns, collapse exact repeats to
    their first row, cap users then problems, take the core, truncate the
    score and renumber.  A pair may keep both a right and a wrong answer.
    """
    core = single_skill_steps(log, settings or Settings())["core"]
    scored = core.select("seq", F.col("user_id").alias("raw_user_id"), F.col("problem_id").alias("raw_item_id"),
                         truncated_score("correct").alias("score"))
    out, users, items = _renumber(scored, "raw_user_id", "raw_item_id")
    responses = out.select("seq", "user_id", "item_id", "raw_user_id", "raw_item_id", "score")
    q_all, vocab = q_from_column(log, "problem_id", "skill_id")
    return Prepared(responses, _cut_q(q_all, "problem_id", items),
                    {"users": users, "items": items,
                     "skills": vocab.select(F.col("skill_id").alias("raw_id"), F.col("concept_id").alias("dense_id"))},
                    vocab)


def quiz_rows(quiz: DataFrame) -> DataFrame:
    """The three quiz answer sources as one table with ``file_rank`` in source order."""
    return quiz.withColumn("file_rank", rank_in_list("source_file", QUIZ_FILE_ORDER))


def prepare_quiz(quiz: DataFrame, subjects: DataFrame, settings: Settings | None = None) -> Prepared:
    """Quiz answers of three sources plus a catalogue of list-valued subject cells.

    Order is (source file, answer_id).  Drop rows lacking user, question or
    score, keep catalogued questions and each pair's first row, cap users then
    questions, take the core and renumber.  Concepts are numbered over the
    whole catalogue and cut to surviving questions.
    """
    core = quiz_steps(quiz, subjects, settings or Settings())["core"]
    scored = core.select("answer_id", F.col("user_id").alias("raw_user_id"),
                         F.col("question_id").alias("raw_item_id"), F.col("is_correct").cast("int").alias("score"))
    out, users, items = _renumber(scored, "raw_user_id", "raw_item_id")
    responses = out.select("user_id", "item_id", "raw_user_id", "raw_item_id", "score", "answer_id")
    q_all, vocab, quarantine = q_from_list(subjects, "question_id", "subject_ids")
    return Prepared(responses, _cut_q(q_all, "question_id", items),
                    {"users": users, "items": items,
                     "subjects": vocab.select(F.col("subject_id").alias("raw_id"), F.col("concept_id").alias("dense_id"))},
                    vocab, quarantine)


def prepare_topic_catalogue(attempts: DataFrame, catalogue: DataFrame, settings: Settings | None = None) -> Prepared:
    """Attempts on named exercises plus a catalogue of (name, topic).

    Names are matched exactly (case, white space and Unicode form matter).
    Item ids follow catalogue order, not the alphabet; topics are the concepts.
    """
    q_all, names, topics = q_from_topics(catalogue, "name", "topic", "row_pos")
    core = topic_catalogue_steps(attempts, names, settings or Settings())["core"]
    scored = core.select("seq", F.col("user_id").alias("raw_user_id"), "exercise", "catalogue_no",
                         F.when(F.col("correct"), 1).otherwise(0).alias("score"))
    out, users, items = _renumber(scored, "raw_user_id", "exercise", item_order="catalogue_no")
    responses = out.select("user_id", "item_id", "raw_user_id", "exercise", "score", "seq")
    q = q_all.select(F.col("name").alias("exercise"), "concept_id").join(
        items.select(F.col("raw_id").alias("exercise"), F.col("dense_id").alias("item_id")), "exercise"
    ).select("item_id", F.col("concept_id").cast("int").alias("concept_id"))
    return Prepared(responses, q,
                    {"users": users, "items": items, "exercises": names.select(
                        F.col("name").alias("raw_id"), F.col("item_id").alias("dense_id")),
                     "topics": topics.select(F.col("topic").alias("raw_id"), F.col("concept_id").alias("dense_id"))},
                    topics)
