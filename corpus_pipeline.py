"""A training corpus in five stages: quality, repeated lines, near duplicates, benchmark leaks, mix.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame.  ``run``
writes every stage's result as Parquet and reads it back for the next one, so a lost
executor costs at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proficio.llm import decontaminate, line_templates, mixing, simhash, text_jobs
from proficio.session import scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject.  Rows with null or empty texts are scored too."""
    model = text_jobs.fit_document_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text")) >= text_jobs.KEEP_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier one holds; those of which nothing is left go.  Null and empty texts stay."""
    found = line_templates.drop_repeated_lines(docs, counts=False, keep_emptied=False)
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each SimHash group, the one with the smallest id.  Rows without an id stay."""
    groups = simhash.simhash_groups(docs, shingle_words=3, max_bits=2)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any ten-word run of a benchmark item; null and empty texts stay."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training blocks of up to 1,024 words in output shards, the sources mixed to their target weights.  Null and empty texts fill no block."""
    return mixing.plan_mix(docs, text_jobs.mix_weights, block_words=1024).texts(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; the stages' tables stay below the checkpoint folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
