"""Long jobs let go of the shuffle files that nothing refers to any more, and training deals gradients to their shards."""

import os
import time

from pyspark.sql import functions as F

from proficio import session
from proficio.operators import neural


def _shuffle_files(spark) -> int:
    """Shuffle files of this local session."""
    folders = [str(folder) for folder in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()]
    return sum(name.startswith("shuffle_") for folder in folders for _, _, names in os.walk(folder) for name in names)


def test_pinning_frees_old_shuffles(spark, monkeypatch):
    monkeypatch.setattr(session, "RELEASE_SECONDS", 0)
    session.release(spark)
    time.sleep(2)
    before = _shuffle_files(spark)
    table = session.pin(spark.range(1000).repartition(5, F.col("id") % 7))
    one = _shuffle_files(spark) - before
    for n in range(12):
        table = session.pin(table.repartition(5, (F.col("id") + n) % 7))
    session.release(spark)
    # Spark removes the files in the background; the last table may still refer to its own
    for _ in range(50):
        if _shuffle_files(spark) <= before + 3 * one:
            break
        time.sleep(0.2)
    assert one > 0 and _shuffle_files(spark) <= before + 3 * one and table.count() == 1000


def test_release_acts_once_in_a_while(spark, monkeypatch):
    monkeypatch.setattr(session, "RELEASE_SECONDS", 0)
    assert session.release(spark)
    monkeypatch.setattr(session, "RELEASE_SECONDS", 1000)
    assert not session.release(spark)


def test_as_many_blocks_as_shards(spark):
    cores = spark.sparkContext.defaultParallelism
    answers = spark.range(200 * cores).select(
        (F.col("id") / 20).cast("long").alias("user_id"), (F.col("id") % 37).alias("item_id"), (F.col("id") % 2).alias("y"))
    assert neural._block_rows(200 * cores, cores, 200, 8) == 200
    model = neural.fit("CAKE", answers, None, n_concepts=4, epochs=1, rows_per_bucket=200)
    assert model.users.count() == 10 * cores and model.items.count() == 37


def test_blocks_fill_the_cores_in_whole_turns():
    assert neural._block_rows(590_000, 8, 32_768, 8) == 73_750
    # more than 8 steps of 32,768 answers don't fit into a block
    assert neural._block_rows(5_900_000, 8, 32_768, 8) == 245_834
    assert neural._block_rows(1000, 8, 32_768, 8) == 8192
