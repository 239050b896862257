"""Small parameter tables applied as literals: same rows as a product, size checked."""

import pytest

from proficio.functions.small import over_rows, with_row_values


def test_over_rows_matches_product(spark):
    big = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k int, s string")
    grid = spark.createDataFrame([(0, 1.5, [1.0, 2.0]), (1, None, None), (2, -3.0, [])],
                                 "node int, theta double, vec array<double>")
    got = sorted(tuple(r) for r in over_rows(big, grid, ["node", "theta", "vec"]).collect())
    want = sorted((k, s, n, t, v) for k, s in [(1, "a"), (2, None), (2, None)]
                  for n, t, v in [(0, 1.5, [1.0, 2.0]), (1, None, None), (2, -3.0, [])])
    assert [tuple(x) for x in got] == [tuple(x) for x in want]


def test_over_rows_empty_table_gives_no_rows(spark):
    big = spark.createDataFrame([(1,), (2,)], "k int")
    empty = spark.createDataFrame([], "node int, theta double")
    out = over_rows(big, empty, ["node", "theta"])
    assert out.columns == ["k", "node", "theta"]
    assert out.count() == 0


def test_over_rows_refuses_large_table(spark):
    big = spark.createDataFrame([(1,)], "k int")
    with pytest.raises(ValueError):
        over_rows(big, spark.range(11).withColumnRenamed("id", "node"), ["node"], limit=10)


def test_with_row_values_attaches_aggregate(spark):
    big = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    agg = big.selectExpr("max(k) + 1 as width", "cast(null as string) as note")
    out = with_row_values(big, agg)
    assert out.schema["width"].dataType.simpleString() == "int"
    assert sorted(tuple(r) for r in out.collect()) == [(1, 4, None), (2, 4, None), (3, 4, None)]
