"""Ready-made corpus jobs: each reads the tables of ``data_dir`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proficio.llm import (credentials, decontaminate, licenses, line_templates, mixing, quality, simhash, token_edits,
                          token_files, vector_search, warc)
from proficio.session import scratch_folder

# Documents that score lower are not worth training on.
KEEP_SCORE = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = simhash.simhash_groups(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def _held_out(doc_id: F.Column) -> F.Column:
    """A fifth of all documents, by a checksum of the id; never used to fit a model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_document_quality(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The quality model of a corpus, from labelled good documents and all others outside the held-out fifth."""
    learn = ~_held_out(F.col("doc_id"))
    return quality.fit_quality(docs.where(learn), labels.where(learn & (F.col("quality") == 1)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and the decision to keep it (1) or not (0)."""
    docs = _table(spark, data_dir, "documents")
    model = fit_document_quality(docs, _table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template an earlier document holds."""
    return line_templates.drop_repeated_lines(_table(spark, data_dir, "documents"))


def mix_weights(names: list[str | None]) -> list[float]:
    """Weights 3, 1, 2, repeating over the sources in order."""
    return [(3.0, 1.0, 2.0)[i % 3] for i in range(len(names))]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus has."""
    docs = _table(spark, data_dir, "documents")
    mix = mixing.plan_mix(docs, mix_weights, block_words=1024)
    return mix.taken(mix.texts(docs)).withColumnRenamed("id", "doc_id")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie inside ten-word runs of benchmark items."""
    found = decontaminate.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(ids.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives in the shared scratch folder and read back by the index."""
    folder = scratch_folder(spark, "warc")
    index = warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_records(index, folder, with_payload=False).drop("payload")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a checksum of those that show by themselves, and all spans."""
    found = credentials.find_credentials(_table(spark, data_dir, "documents"))

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(list(credentials.BASE_KINDS)))
    return found.select("doc_id", *map(count, credentials.BASE_KINDS), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def redacted_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document before and after long numbers (cards, phones, accounts) are masked."""
    return token_edits.count_tokens(_table(spark, data_dir, "documents"), r"[0-9]{7,}", "<number>")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of each hundredth embedding with all others, in whole 1024ths."""
    found = _table(spark, data_dir, "embeddings").select(F.col("vec_id").cast("long").alias("id"), "embedding")
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    found = found.where(F.col("id").isNotNull() & F.col("embedding").isNotNull() & ~broken).select(
        "id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return vector_search.top_products(found, found.where("id % 100 = 0"), k=10)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices of every document with their coverage and place."""
    found = licenses.scan_licenses(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), "notices")


def corpus_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids in files in the shared scratch folder, read back: place, number and checksum of each one's ids."""
    folder = scratch_folder(spark, "ids")
    documents = token_files.write_ids(_table(spark, data_dir, "documents"), folder, end_id=2)
    found = token_files.read_ids(token_files.with_starts(documents), folder)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
