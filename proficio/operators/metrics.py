"""Prediction quality and data-set descriptions.

``evaluate`` gives accuracy at threshold 0.5, exact ROC AUC (ties count one
half, null with one class), MAE and RMSE for any grouping.  All four come
from one pre-aggregation by (group, prediction): rows with the same
prediction contribute in closed form, so the scan of the predictions happens
once and only one row per distinct prediction is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proficio.functions.ordering import running_total
from proficio.functions.small import with_row_values


def _by_prediction(pred: DataFrame, by: list[str], y: str, p: str) -> DataFrame:
    yv = F.col(y).cast("int")
    return pred.where(F.col(p).isNotNull() & F.col(y).isNotNull()).groupBy(*by, F.col(p).alias("_p")).agg(
        F.sum(F.when(yv == 1, 1).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(yv == 1, 0).otherwise(1)).cast("long").alias("_neg"),
    )


def error_metrics(pred: DataFrame, by: list[str], y: str = "y", p: str = "p") -> DataFrame:
    """n, accuracy with ``p >= 0.5`` counted as right, MAE and RMSE per group."""
    yv = F.col(y).cast("double")
    pv = F.col(p).cast("double")
    hit = ((pv >= 0.5) == (yv == 1.0)).cast("double")
    return pred.where(F.col(p).isNotNull() & F.col(y).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(hit).alias("acc"),
        F.avg(F.abs(pv - yv)).alias("mae"),
        F.sqrt(F.avg(F.pow(pv - yv, 2))).alias("rmse"),
    )


def _auc_parts(counts: DataFrame, by: list[str]) -> DataFrame:
    counts = counts.withColumn("_w", F.col("_neg"))
    ranked = running_total(counts, by, ["_p"], "_w", out_col="_neg_below")
    return ranked.withColumn("_pairs", F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0))


def _auc_value(pos: str = "n_pos", neg: str = "n_neg", pairs: str = "_pairs_sum") -> F.Column:
    return F.when((F.col(pos) > 0) & (F.col(neg) > 0),
                  F.col(pairs) / (F.col(pos).cast("double") * F.col(neg).cast("double")))


def roc_auc(pred: DataFrame, by: list[str], y: str = "y", p: str = "p") -> DataFrame:
    """Exact ROC AUC per group: the share of (right, wrong) pairs where the right row
    scores higher, ties counting one half; null when a group has one class only."""
    parts = _auc_parts(_by_prediction(pred, by, y, p), by)
    out = parts.groupBy(*by).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"), F.sum("_pairs").alias("_pairs_sum"))
    return out.select(*by, "n_pos", "n_neg", _auc_value().alias("auc"))


def evaluate(pred: DataFrame, by: list[str], y: str = "y", p: str = "p") -> DataFrame:
    """n, acc, auc, mae and rmse per group from one pre-aggregation."""
    parts = _auc_parts(_by_prediction(pred, by, y, p), by)
    hit = F.when(F.col("_p") >= 0.5, F.col("_pos")).otherwise(F.col("_neg"))
    abs_err = F.col("_pos") * (1.0 - F.col("_p")) + F.col("_neg") * F.col("_p")
    sq_err = F.col("_pos") * F.pow(1.0 - F.col("_p"), 2) + F.col("_neg") * F.pow(F.col("_p"), 2)
    out = parts.groupBy(*by).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"), F.sum("_pairs").alias("_pairs_sum"),
        F.sum(hit).alias("_hits"), F.sum(abs_err).alias("_abs"), F.sum(sq_err).alias("_sq"),
    )
    n = (F.col("n_pos") + F.col("n_neg")).cast("double")
    return out.select(
        *by, (F.col("n_pos") + F.col("n_neg")).alias("n"),
        (F.col("_hits") / n).alias("acc"), _auc_value().alias("auc"),
        (F.col("_abs") / n).alias("mae"), F.sqrt(F.col("_sq") / n).alias("rmse"),
    )


def dataset_stats(responses: DataFrame, item_concepts: DataFrame) -> DataFrame:
    """One row: answers, and count / min / max of users, items, Q items and concepts."""
    r = responses.agg(
        F.count(F.lit(1)).alias("n_answers"),
        F.count_distinct("user_id").alias("n_users"), F.min("user_id").alias("min_user"), F.max("user_id").alias("max_user"),
        F.count_distinct("item_id").alias("n_items"), F.min("item_id").alias("min_item"), F.max("item_id").alias("max_item"),
    )
    q = item_concepts.agg(
        F.count_distinct("item_id").alias("n_q_items"), F.min("item_id").alias("min_q_item"),
        F.max("item_id").alias("max_q_item"),
        F.count_distinct("concept_id").alias("n_concepts"), F.min("concept_id").cast("int").alias("min_concept"),
        F.max("concept_id").cast("int").alias("max_concept"),
    )
    return with_row_values(r, q)


def split_profile(splits: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows, users and correct share per (fold, part); the share is a mean of per-user means."""
    by = by or ["fold_n", "part"]
    per_user = splits.groupBy(*by, "user_id").agg(F.count(F.lit(1)).alias("_n"), F.avg("score").alias("_share"))
    return per_user.groupBy(*by).agg(
        F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_users"),
        F.avg("_share").alias("correct_share"))
