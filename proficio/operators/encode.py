"""Pruning and renumbering: the bipartite k-core, the activity cap and dense ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proficio.functions.joins import join_keys
from proficio.functions.ordering import dense_index
from proficio.session import pin


def k_core(df: DataFrame, user: str = "user_id", item: str = "item_id",
           min_per_item: int = 15, min_per_user: int = 15) -> DataFrame:
    """The bipartite k-core: drop items with too few rows, then users with too few,
    until a round drops nothing.  Counts are rows, not distinct partners.

    Each round is two partial-aggregated counts and two semi-joins with the
    surviving ids.  The distinct id counts of the input, taken once, bound
    every later id set, so they decide whether the id sets are broadcast.
    Every round's result is checkpointed, so the lineage stays one round deep
    and a lost executor recomputes at most one round.  An empty table ends
    the loop.
    """
    current = pin(df)
    sizes = current.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(item).alias("items"),
                        F.count_distinct(user).alias("users")).first()
    n, n_items, n_users = sizes["n"], sizes["items"], sizes["users"]
    while n:
        items = current.groupBy(item).count().filter(F.col("count") >= min_per_item).select(item)
        current = join_keys(current, items, [item], "left_semi", n_keys=n_items)
        users = current.groupBy(user).count().filter(F.col("count") >= min_per_user).select(user)
        current = pin(join_keys(current, users, [user], "left_semi", n_keys=n_users))
        m = current.count()
        if m == n:
            break
        n = m
    return current


def top_by_count(df: DataFrame, col: str, limit: int, tie_col: str | None = None) -> DataFrame:
    """The ``limit`` values of ``col`` with most rows; ties go to the lower ``tie_col``."""
    tie = tie_col or col
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_rows"), F.min(tie).alias("_tie"))
    return counts.orderBy(F.desc("_rows"), F.asc("_tie")).limit(limit).select(col)


def cap_most_active(df: DataFrame, user: str = "user_id", item: str = "item_id",
                    max_users: int | None = 5000, max_items: int | None = 10000,
                    item_tie: str | None = None) -> DataFrame:
    """Keep the ``max_users`` users with most rows, then among their rows the
    ``max_items`` items with most rows.  ``None`` turns a cap off.

    The kept id lists are bounded by the caps, so they are broadcast when
    the caps are small enough.
    """
    out = df
    if max_users is not None:
        out = join_keys(out, top_by_count(out, user, max_users), [user], "left_semi", n_keys=max_users)
    if max_items is not None:
        out = join_keys(out, top_by_count(out, item, max_items, item_tie), [item], "left_semi", n_keys=max_items)
    return out


def dense_ids_sorted(df: DataFrame, col: str, raw_col: str = "raw_id", dense_col: str = "dense_id") -> DataFrame:
    """Dictionary numbering the distinct values of ``col`` 0..n-1 in ascending order."""
    values = df.select(F.col(col).alias(raw_col)).where(F.col(raw_col).isNotNull()).distinct()
    return dense_index(values, [raw_col], dense_col)


def dense_ids_first_seen(df: DataFrame, col: str, order: list[str], raw_col: str | None = None,
                         dense_col: str = "dense_id", first_col: str | None = None) -> DataFrame:
    """Dictionary numbering the distinct values of ``col`` 0..n-1 by first appearance.

    ``order`` lists the columns that define "first", e.g. ``["seq", "pos"]``.
    """
    raw_col = raw_col or col
    first = (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias(raw_col))
        .agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_first"))
    )
    first = first.select(raw_col, *[F.col(f"_first.{c}").alias(f"_o{i}") for i, c in enumerate(order)])
    numbered = dense_index(first, [f"_o{i}" for i in range(len(order))] + [raw_col], dense_col)
    if first_col:
        numbered = numbered.withColumnRenamed("_o0", first_col)
    return numbered.drop(*[f"_o{i}" for i in range(len(order))])


def apply_keys(df: DataFrame, col: str, keys: DataFrame, raw_col: str = "raw_id",
               dense_col: str = "dense_id", out_col: str | None = None, how: str = "inner") -> DataFrame:
    """Replace ``col`` through a dictionary (raw -> dense); the dictionary size is checked
    before it is broadcast."""
    out_col = out_col or col
    mapping = keys.select(F.col(raw_col).alias(col), F.col(dense_col).alias("_mapped"))
    joined = join_keys(df, mapping, [col], how)
    return joined.withColumn(out_col, F.col("_mapped")).drop("_mapped") if out_col == col else \
        joined.withColumnRenamed("_mapped", out_col)


def restore_ids(responses: DataFrame, users: DataFrame, items: DataFrame,
                raw_col: str = "raw_id", dense_col: str = "dense_id") -> DataFrame:
    """Map dense ``user_id``/``item_id`` back to raw ids; every dense id has one raw id."""
    out = apply_keys(responses, "user_id", users.select(F.col(dense_col).alias(raw_col), F.col(raw_col).alias(dense_col)),
                     raw_col, dense_col, out_col="raw_user_id")
    out = apply_keys(out, "item_id", items.select(F.col(dense_col).alias(raw_col), F.col(raw_col).alias(dense_col)),
                     raw_col, dense_col, out_col="raw_item_id")
    return out.select("user_id", "item_id", "raw_user_id", "raw_item_id", "score")
