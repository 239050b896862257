import random

import pytest

from proficio.llm import hard_negatives
from proficio.llm.hard_negatives import mine_hard_negatives

SCHEMA = "id long, label long, vector array<long>"


def slow(rows, anchors):
    """All products of all anchors, sorted."""
    out = set()
    for a, label, vector in anchors:
        others = sorted({(-sum(x * y for x, y in zip(vector, v)), i, own == label) for i, own, v in rows if i != a and len(v) == len(vector)})
        for down, positive, _ in [o for o in others if o[2]][:5]:
            fit = [(i, -d) for d, i, same in others if not same and 50 * -down <= 100 * -d <= 95 * -down][:3]
            out |= {(a, positive, rank, i, -down, score) for rank, (i, score) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("block", [20_000, 7])
def test_equals_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block)
    rng = random.Random(block)
    # few different values give many ties; one label holds half of all rows
    rows = [(i, rng.choice([0, 0, 0, 1, 2, 3]), [rng.randint(-3, 6) for _ in range(4)]) for i in range(500)]
    rows += [(500 + i, 1, [rng.randint(-9, 9)] * 3) for i in range(20)] + [(520, 9, [1, 2, 3, 4]), (521, 1, [0, 0, 0, 0]), (522, 2, [])]
    table = spark.createDataFrame(rows + rows[:40], SCHEMA).repartition(5)
    anchors = [row for row in rows if row[0] % 20 == 0] + rows[-2:]
    got = mine_hard_negatives(table, table.where("id % 20 = 0 OR id > 520")).collect()
    assert len(got) == len(set(got)) > 200
    assert set(map(tuple, got)) == slow(rows, anchors)


def test_large_numbers_are_exact(spark):
    rows = [(1, 0, [2**29, 1]), (2, 0, [2**30, 3]), (3, 1, [2**29, 5]), (4, 1, [2**29, 6]), (5, 1, [2**29, 6])]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(rows[:1], SCHEMA))
    assert {tuple(r) for r in got.collect()} == slow(rows, rows[:1])


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, 1, [1]), (2, 1, [1])], SCHEMA)
    assert mine_hard_negatives(none, none).count() == mine_hard_negatives(some, none).count() == mine_hard_negatives(some, some).count() == 0
