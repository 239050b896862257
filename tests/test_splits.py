"""Split designs: exact sizes from the worked examples and structural properties."""

from pyspark.sql import functions as F

from proficio.operators import splits as sp


def _responses(spark, per_user):
    """per_user: {user_id: (n_right, n_wrong)} -> rows (user_id, item_id, score)."""
    rows = []
    for user, (n1, n0) in per_user.items():
        rows += [(user, i, 1) for i in range(n1)] + [(user, 1000 + i, 0) for i in range(n0)]
    return spark.createDataFrame(rows, "user_id long, item_id long, score int")


def _sizes(split, user):
    out = {}
    for r in split.where(F.col("user_id") == user).groupBy("fold_n", "part", "score").count().collect():
        out[(r.fold_n, r.part, r.score)] = r["count"]
    return out


def _part_sizes(sizes, fold, part):
    return sum(v for (f, p, _), v in sizes.items() if f == fold and p == part)


def test_kfold_sizes_of_seventeen(spark):
    split = sp.split_kfold(_responses(spark, {1: (10, 7)}))
    s = _sizes(split, 1)
    held = [(_part_sizes(s, f, "test"), _part_sizes(s, f, "valid")) for f in range(5)]
    assert held == [(2, 2), (2, 2), (1, 2), (1, 2), (1, 2)]
    assert all(_part_sizes(s, f, "train") == 17 - sum(held[f]) for f in range(5))


def test_kfold_holds_each_row_out_once(spark):
    split = sp.split_kfold(_responses(spark, {1: (9, 4), 2: (3, 1), 3: (20, 13)}))
    held = split.where(F.col("part") != "train").groupBy("user_id", "item_id").count()
    assert held.where(F.col("count") != 1).count() == 0
    assert held.count() == 13 + 4 + 33


def test_sampled_keeps_forty_percent(spark):
    split = sp.split_sampled(_responses(spark, {1: (8, 7)}))
    s = _sizes(split, 1)
    held = [_part_sizes(s, f, "test") + _part_sizes(s, f, "valid") for f in range(5)]
    assert held == [2, 1, 1, 1, 1]
    assert [_part_sizes(s, f, "valid") for f in range(5)] == [1, 0, 0, 0, 0]


def _class_parts(s, fold):
    return {p: (s.get((fold, p, 1), 0), s.get((fold, p, 0), 0)) for p in ("train", "test", "valid")}


def test_saturated_examples(spark):
    df = _responses(spark, {1: (30, 20)})
    s = _sizes(sp.build_split(df, "correctSaturated"), 1)
    for f in range(5):
        parts = _class_parts(s, f)
        assert parts["train"] == (27, 13)
        assert sum(parts["test"]) == 5 and sum(parts["valid"]) == 5
    s = _sizes(sp.build_split(df, "incorrectSaturated"), 1)
    for f in range(5):
        parts = _class_parts(s, f)
        assert parts["train"] == (22, 18)
        assert sum(parts["test"]) == 5 and sum(parts["valid"]) == 5


def test_undersampled_examples(spark):
    df = _responses(spark, {1: (30, 20), 2: (5, 0)})
    expected = {
        "undersampleEven": {"train": (16, 16), "test": (2, 2), "valid": (2, 2)},
        "undersampleCorrect": {"train": (21, 15), "test": (2, 2), "valid": (2, 3)},
        "undersampleIncorrect": {"train": (12, 17), "test": (2, 2), "valid": (2, 1)},
    }
    for design, parts in expected.items():
        split = sp.build_split(df, design)
        assert split.where(F.col("user_id") == 2).count() == 0
        s = _sizes(split, 1)
        for f in range(5):
            assert _class_parts(s, f) == parts, design


def test_sample_per_group_sizes(spark):
    rows = [(g, i, 1) for g in range(1, 8) for i in range(g)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, score int")
    drawn = sp.sample_per_group(df, ["user_id", "score"], 0.5)
    got = {r.user_id: r["count"] for r in drawn.groupBy("user_id").count().collect()}
    assert [got.get(g, 0) for g in range(1, 8)] == [0, 1, 2, 2, 2, 3, 4]


def test_halve_holdout_sizes(spark):
    rows = [(u, i, 1) for u in (1, 2, 3) for i in range(u * 3 - 2)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, score int")
    out = sp.halve_holdout(df)
    got = {(r.user_id, r.part): r["count"] for r in out.groupBy("user_id", "part").count().collect()}
    assert got == {(1, "test"): 1, (2, "test"): 2, (2, "valid"): 2, (3, "test"): 3, (3, "valid"): 4}


def test_hot_learner_is_ranked_across_partitions(spark):
    rows = [(1, i, i % 2) for i in range(3000)] + [(2, i, 1) for i in range(3)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, score int")
    split = sp.split_kfold(df)
    held = split.where((F.col("user_id") == 1) & (F.col("part") != "train")).groupBy("fold_n").count()
    assert sorted(r["count"] for r in held.collect()) == [600] * 5


def test_sizes_are_exact_fractions_for_all_counts(spark):
    from fractions import Fraction

    from proficio.functions.columns import bround_count
    fractions = [0.9, 0.65, 44 / 60, 0.4, Fraction(14, 11), Fraction(11, 14), Fraction(6, 7), Fraction(8, 11)]
    exact = [Fraction(9, 10), Fraction(13, 20), Fraction(11, 15), Fraction(2, 5), *fractions[4:]]
    rows = spark.range(1, 101).select("id", *[bround_count(f, F.col("id")).alias(f"c{i}") for i, f in enumerate(fractions)]).collect()
    for row in rows:
        assert list(row)[1:] == [round(f * row.id) for f in exact]  # round() of a Fraction takes halves to even


def test_favoured_and_saturated_sizes_with_ties(spark):
    rows = [(1, i, int(i < 7)) for i in range(22)]  # 7 right and 15 wrong answers
    df = spark.createDataFrame(rows, "user_id long, item_id long, score int")
    kept = sp.build_split(df, "undersampleCorrect").where("fold_n = 0").groupBy("score").count().collect()
    assert {r.score: r["count"] for r in kept} == {1: 7, 0: 6}  # 5.5 wrong answers round to 6
    parts = sp.build_split(df, "correctSaturated").groupBy("fold_n", "part").count().collect()
    assert {(r.fold_n, r.part): r["count"] for r in parts} == {(f, p): n for f in range(5) for p, n in (("train", 16), ("test", 3), ("valid", 3))}
