import numpy as np

from proficio.llm import vector_search
from proficio.llm.vector_search import top_products


def brute(vectors, queries, k):
    rows = []
    for qid, q in dict(queries).items():
        found = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in vectors if i != qid and len(v) == len(q))[:k]
        rows += [(qid, rank, i, -score) for rank, (score, i) in enumerate(found, 1)]
    return sorted(rows)


def check(spark, vectors, k=10):
    queries = [(i, v) for i, v in vectors if i % 10 == 0]
    schema = "id long, vector array<long>"
    table = spark.createDataFrame(vectors, schema).repartition(3)
    got = top_products(table, spark.createDataFrame(queries, schema), k).collect()
    assert sorted(map(tuple, got)) == brute(vectors, queries, k)


def test_matches_all_products(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 300, (8, 12))
    near = [np.floor(centres[i % 8] + rng.normal(0, 20 if i % 8 else 300, 12)).astype(int).tolist() for i in range(1500)]
    same = [near[3]] * 300  # many ties
    vectors = list(enumerate(near + same)) + [(5000, [1, 2]), (5001, [3, -4]), (5010, [0] * 12), (5020, [2**40, 7]), (5030, [])]
    check(spark, vectors)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 70)
    check(spark, vectors, 3)


def test_few_rows(spark):
    check(spark, [(10, [1, 1]), (20, [2, 2]), (3, [1, 0])])
    check(spark, [(10, [1])])
    check(spark, [])
