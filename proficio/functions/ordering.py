"""Skew-safe global and per-group row numbering.

A window partitioned by a hot key runs that key in one task, and an
unpartitioned window runs everything in one task.  ``number_rows`` avoids
both: it range-partitions on (keys, order), so a hot group is cut across many
partitions, numbers rows inside each partition with
``monotonically_increasing_id`` after a local sort, pins the result with a
checkpoint, and adds per-partition offsets computed on a table with one row
per (partition, group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proficio.session import pin, shuffle_partitions

_LOW_BITS = (1 << 33) - 1


def _cols(names) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def number_rows(df: DataFrame, keys: list[str], order: list, rank_col: str = "rank",
                size_col: str | None = "n", num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` (1-based position by ``order`` within ``keys``) and ``size_col``.

    ``order`` must make rows unique within a group for the numbering to be
    reproducible.  With no keys the numbering is global.
    """
    spark = df.sparkSession
    parts = num_partitions or shuffle_partitions(spark)
    sort_cols = _cols(keys) + _cols(order)
    ranged = (
        df.repartitionByRange(parts, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
    )
    ranged = pin(ranged)
    spans = ranged.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first"))
    by_group = Window.partitionBy(*keys).orderBy("_part")
    spans = spans.withColumn(
        "_before",
        F.coalesce(F.sum("_cnt").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    if size_col:
        spans = spans.withColumn(size_col, F.sum("_cnt").over(Window.partitionBy(*keys)))
    renamed = {k: f"_key{i}" for i, k in enumerate(keys)}
    spans = spans.drop("_cnt").select(
        F.col("_part").alias("_span_part"), "_before", "_first",
        *([F.col(size_col)] if size_col else []),
        *[F.col(k).alias(v) for k, v in renamed.items()],
    )
    if not keys:
        # one row per partition: a bounded table
        spans = F.broadcast(spans)
    cond = [F.col("_part") == F.col("_span_part")] + [F.col(k).eqNullSafe(F.col(v)) for k, v in renamed.items()]
    joined = ranged.join(spans, cond, "inner")
    rank = (F.col("_before") + (F.col("_pos") - F.col("_first")) + 1).cast("long")
    out_cols = [F.col(c) for c in df.columns] + [rank.alias(rank_col)]
    if size_col:
        out_cols.append(F.col(size_col).cast("long").alias(size_col))
    return joined.select(*out_cols)


def dense_index(df: DataFrame, order: list, index_col: str = "dense_id") -> DataFrame:
    """Number the rows of ``df`` 0..n-1 by ``order`` (rows must be unique in ``order``)."""
    numbered = number_rows(df, [], order, rank_col="_rank1", size_col=None)
    return numbered.withColumn(index_col, F.col("_rank1") - 1).drop("_rank1")


def running_total(df: DataFrame, keys: list[str], order: list, value: str, out_col: str = "before",
                  total_col: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over earlier rows (by ``order``) of the same group.

    Range partitioning cuts a large group across partitions; each partition
    sums its own slice and the slices are joined with the totals of the
    slices before them, so no group is summed in a single task.
    """
    spark = df.sparkSession
    parts = num_partitions or shuffle_partitions(spark)
    sort_cols = _cols(keys) + _cols(order)
    ranged = pin(df.repartitionByRange(parts, *sort_cols).withColumn("_part", F.spark_partition_id()))
    local = Window.partitionBy("_part", *keys).orderBy(*_cols(order))
    ranged = ranged.withColumn("_local", F.coalesce(
        F.sum(value).over(local.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    spans = ranged.groupBy("_part", *keys).agg(F.sum(value).alias("_slice"))
    by_group = Window.partitionBy(*keys).orderBy("_part")
    spans = spans.withColumn("_offset", F.coalesce(
        F.sum("_slice").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    if total_col:
        spans = spans.withColumn(total_col, F.sum("_slice").over(Window.partitionBy(*keys)))
    renamed = {k: f"_key{i}" for i, k in enumerate(keys)}
    spans = spans.select(F.col("_part").alias("_span_part"), "_offset",
                         *([F.col(total_col)] if total_col else []),
                         *[F.col(k).alias(v) for k, v in renamed.items()])
    cond = [F.col("_part") == F.col("_span_part")] + [F.col(k).eqNullSafe(F.col(v)) for k, v in renamed.items()]
    joined = ranged.join(spans, cond, "inner")
    out = [F.col(c) for c in df.columns] + [(F.col("_offset") + F.col("_local")).alias(out_col)]
    if total_col:
        out.append(F.col(total_col))
    return joined.select(*out)
