"""Row-level checks of the raw multi-skill answer log, with a reason for each rejected row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The reasons, in the order the rules are applied; the first failing rule names the row.
REASONS = ["null_score", "bad_score", "null_skills", "bad_skills", "resent"]


def validate_answers(log: DataFrame) -> DataFrame:
    """Add ``reason`` (first failing rule, null when accepted) and ``accepted``.

    A row is re-sent when an earlier ``seq`` carries the same ``log_id``.  The
    first seq of each log_id comes from a partial-aggregated ``min`` joined
    back, not from a window, so a log_id with very many copies is not one task.
    """
    firsts = log.groupBy("log_id").agg(F.min("seq").alias("_first_seq"))
    checked = log.join(firsts, "log_id", "left")
    bad_token = F.exists(F.split(F.col("list_skill_ids"), ";", -1), lambda t: ~t.rlike(r"^\s*[0-9]+\s*$"))
    reason = (
        F.when(F.col("correct").isNull(), F.lit("null_score"))
        .when(~F.col("correct").isin(0.0, 1.0), F.lit("bad_score"))
        .when(F.col("list_skill_ids").isNull(), F.lit("null_skills"))
        .when(bad_token, F.lit("bad_skills"))
        .when(F.col("seq") > F.col("_first_seq"), F.lit("resent"))
    )
    return checked.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).drop("_first_seq")


def split_validated(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without the verdict columns, rejected rows with their reason)."""
    accepted = checked.where(F.col("accepted")).drop("accepted", "reason")
    rejected = checked.where(~F.col("accepted")).drop("accepted")
    return accepted, rejected
