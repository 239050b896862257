"""Split and profile jobs over the prepared multi-skill answer log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proficio.operators import splits as sp
from proficio.operators.metrics import split_profile as profile_split
from proficio.operators.profiles import user_coverage as coverage_of
from proficio.operators.profiles import user_profile as profile_of
from proficio.plans.prepare_jobs import multi_skill, scored_first_attempts
from proficio.session import store_root
from proficio.sources.store import data_tag, store_split


def prepared_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared multi-skill responses (user_id, item_id, score), stored once."""
    return multi_skill(spark, data_dir).responses.select("user_id", "item_id", "score")


def _split_job(design: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        responses = prepared_responses(spark, data_dir)
        settings = {"design": design, "seed": sp.SEED, "data": data_tag(responses)}
        split, _ = store_split(spark, lambda: sp.build_split(responses, design), f"{store_root(spark)}/splits", settings,
                               T.StructType([*responses.schema.fields, T.StructField("fold_n", T.IntegerType()),
                                             T.StructField("part", T.StringType())]))
        return split.select(*responses.columns, "fold_n", "part")
    job.__name__ = f"split_{design}"
    job.__doc__ = f"Prepared answer log split under the {design!r} design: (user_id, item_id, score, fold_n, part)."
    return job


build_kfold_splits = _split_job("basic")
build_sampled_splits = _split_job("sampled")
build_correct_saturated_splits = _split_job("correctSaturated")
build_incorrect_saturated_splits = _split_job("incorrectSaturated")
build_even_splits = _split_job("undersampleEven")
build_favor_correct_splits = _split_job("undersampleCorrect")
build_favor_incorrect_splits = _split_job("undersampleIncorrect")


def sample_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of each (learner, score) group of first attempts, drawn with an exact size."""
    rows = scored_first_attempts(spark, data_dir).select(
        "user_id", F.col("problem_id").alias("item_id"), F.col("y").alias("score"), "seq")
    drawn = sp.sample_per_group(rows, ["user_id", "score"], 0.5)
    return drawn.select("user_id", F.col("item_id").alias("problem_id"), "score")


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, users and mean-of-user-means correct share per (fold, part) of the k-fold split."""
    return profile_split(build_kfold_splits(spark, data_dir))


def design_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, right answers, correct share and mean per-user share of every part of every design."""
    responses = prepared_responses(spark, data_dir)
    parts = []
    for design in sp.DESIGNS:
        split = sp.build_split(responses, design)
        per_user = split.groupBy("fold_n", "part", "user_id").agg(
            F.count(F.lit(1)).alias("_n"), F.sum(F.col("score")).alias("_r"))
        parts.append(per_user.groupBy("fold_n", "part").agg(
            F.sum("_n").cast("long").alias("n_rows"), F.sum("_r").cast("long").alias("n_right"),
            F.avg(F.col("_r") / F.col("_n")).alias("user_share"),
        ).withColumn("run_type", F.lit(design)))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("run_type", "fold_n", "part", "n_rows", "n_right",
                      (F.col("n_right") / F.col("n_rows")).alias("share"), "user_share")


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (fold, learner) profile of the k-fold split with concepts of the prepared item-concept table."""
    prepared = multi_skill(spark, data_dir)
    responses = prepared.responses.select("user_id", "item_id", "score")
    return profile_of(sp.build_split(responses, "basic"), prepared.item_concepts)


def user_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each learner's valid items and concepts also seen in train."""
    return coverage_of(user_profile(spark, data_dir))
