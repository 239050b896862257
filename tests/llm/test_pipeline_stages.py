"""Each stage of the corpus pipeline on its own, on documents made up for the test."""

import os

import pytest

import corpus_pipeline as pipeline


@pytest.fixture
def table(spark):
    """``(make, folder)``: documents from (id, text) pairs with all columns of the documents table and one more, and the tables' folder."""
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    schema = spark.read.parquet(f"{folder}/documents.parquet").schema

    def make(rows, source="a"):
        values = [tuple({"doc_id": i, "text": t, "source": source}.get(name) for name in schema.names) + (i,) for i, t in rows]
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        return spark.createDataFrame(values, f"{fields}, _id long")
    return make, folder


def ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_quality_keeps_the_good_documents(spark, table):
    make, folder = table
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = pipeline.keep_good_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    marked = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect() if r.quality is not None}
    stay = set(ids(kept))
    assert sum((i in stay) == bool(quality) for i, quality in marked.items()) >= 0.95 * len(marked)


def test_repeated_lines_go_and_everything_else_stays(spark, table):
    make, folder = table
    footer = "Subscribe to our weekly newsletter for more stories like this one"
    docs = make([(1, f"The first story is about a lighthouse.\n{footer}"), (2, f"Another tale follows a baker in winter.\n{footer}"),
                 (3, footer), (4, None), (5, "")])
    kept = pipeline.drop_repeated_lines(spark, docs, folder)
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert kept.columns == docs.columns and set(texts) == {1, 2, 4, 5}
    assert footer in texts[1] and texts[2].strip() == "Another tale follows a baker in winter." and texts[4] is None


def test_one_of_each_near_duplicate_group_stays(spark, table):
    make, folder = table
    # long enough for one more word to change no more than two bits of the fingerprint
    text = " ".join(f"word{i}" for i in range(5000))
    docs = make([(7, text), (3, text), (5, text + " end"), (8, "a text of its own about rivers and the towns on their banks"), (None, text)])
    kept = pipeline.keep_one_of_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {3, 8, None}


def test_benchmark_passages_go(spark, table):
    make, folder = table
    item = next(r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if r.text and len(r.text.split()) > 12)
    docs = make([(1, f"Before the passage. {item} And after it."), (2, "Nothing of the kind is in this one."), (3, None), (4, "")])
    kept = pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert ids(kept) == [2, 3, 4] and kept.columns == docs.columns


def test_the_mix_holds_words_of_every_source(spark, table):
    make, folder = table
    docs = make([(i, f"large{i} " * 300) for i in range(20)], "a").union(make([(100, "small " * 50), (101, None), (102, "")], "b"))
    words = [w for r in pipeline.mix_sources(spark, docs, folder).collect() for w in r.text.split()]
    # 150% of 6,050 words; the small source stops at twice its size
    assert abs(len(words) - 9075) < 50 and abs(words.count("small") - 100) <= 1
    assert {w for w in words if w != "small"} == {f"large{i}" for i in range(20)}
