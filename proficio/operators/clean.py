"""Cleaning operators: projection and score truncation, null filters, first attempts,
exact-duplicate removal, catalogue filters and unions of log files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proficio.functions.columns import truncated_score
from proficio.functions.joins import join_keys


def normalize_log(df: DataFrame, user: str = "user_id", item: str = "problem_id",
                  score: str = "correct", keep: list[str] | None = None) -> DataFrame:
    """Project to (user_id, item_id, score): ids copied, score truncated toward zero."""
    keep = keep or []
    return df.select(
        *[F.col(c) for c in keep],
        F.col(user).cast("long").alias("user_id"),
        F.col(item).cast("long").alias("item_id"),
        truncated_score(score).alias("score"),
    )


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in ``subset``; with no subset, in any column."""
    return df.dropna(how="any", subset=subset)


def first_attempt(df: DataFrame, keys: list[str], order: str | list[str] = "seq") -> DataFrame:
    """Keep, per ``keys``, the row with the lowest ``order`` value(s).

    Written as an aggregate of ``min(struct(order..., rest...))`` so that Spark
    combines partial minimums before the shuffle: a pair answered very many
    times costs no more than any other.
    """
    order = [order] if isinstance(order, str) else list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first")
    return df.groupBy(*keys).agg(best).select(
        *[F.col(c) for c in keys], *[F.col(f"_first.{c}").alias(c) for c in order + rest],
    ).select(*df.columns)


def distinct_rows(df: DataFrame, cols: list[str], order: str = "seq",
                  count_col: str | None = "copies") -> DataFrame:
    """Collapse rows equal in ``cols`` (nulls equal) to one, keeping the lowest ``order``."""
    aggs = [F.min(order).alias(order)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(*cols).agg(*aggs)


def keep_labelled(df: DataFrame, catalogue_keys: DataFrame, df_col: str, key_col: str,
                  n_keys: int | None = None) -> DataFrame:
    """Keep rows whose ``df_col`` equals, exactly, a ``key_col`` of the catalogue."""
    keys = catalogue_keys.select(F.col(key_col).alias(df_col)).distinct()
    return join_keys(df, keys, [df_col], "left_semi", n_keys=n_keys)


def union_logs(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; a column absent from one input is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def rank_in_list(col: str | Column, values: list[str]) -> Column:
    """0-based position of ``col`` in ``values``; values not listed come last."""
    c = F.col(col) if isinstance(col, str) else col
    pos = F.array_position(F.array(*[F.lit(v) for v in values]), c)
    return F.when(pos > 0, pos - 1).otherwise(F.lit(len(values))).cast("int")
