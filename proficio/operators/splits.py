"""Per-learner train / test / valid split designs, five folds each.

Every design draws within each learner with an exact size, ``round_half_even(frac * n)``,
so Bernoulli sampling does not fit.  Rows get a seeded hash as their random
order; one skew-safe ranking per design (``number_rows``) gives each row its
position within the learner (or learner and class), and all parts follow
from that position and the group sizes in closed form.

``part`` is ``train``, ``test`` or ``valid``: ``test`` is watched during
training and ``valid`` gives the reported score.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proficio.functions.columns import bround_count, seeded_hash
from proficio.functions.joins import join_keys
from proficio.functions.ordering import number_rows

SEED = 217
FOLDS = 5

# Split designs by their ledger name.
DESIGNS = ["basic", "sampled", "correctSaturated", "incorrectSaturated",
           "undersampleEven", "undersampleCorrect", "undersampleIncorrect"]


def _row_id(df: DataFrame, row_id: list[str] | None) -> list[str]:
    if row_id:
        return row_id
    return ["user_id", "item_id"] + (["seq"] if "seq" in df.columns else [])


def _fold_of(rank: F.Column, n: F.Column, k: int) -> tuple[F.Column, F.Column, F.Column]:
    """Fold, 0-based position within the fold and fold size of the row at 1-based ``rank``
    when ``n`` rows are dealt to ``k`` contiguous folds, the first ``n mod k`` one larger."""
    size = F.floor(n / k).cast("long")
    big = (n % k).cast("long")
    edge = big * (size + 1)
    r0 = rank - 1
    fold = F.when(r0 < edge, F.floor(r0 / (size + 1))).otherwise(big + F.floor((r0 - edge) / F.greatest(size, F.lit(1))))
    fold = fold.cast("int")
    start = F.when(fold < big, fold * (size + 1)).otherwise(edge + (fold - big) * size)
    m = F.when(fold < big, size + 1).otherwise(size)
    return fold, (r0 - start), m


def _halve(j: F.Column, m: F.Column) -> F.Column:
    """Holdout row at 0-based position ``j`` of ``m``: all test when m < 2, else the first
    floor(m/2) test and the rest valid."""
    return F.when((m < 2) | (j < F.floor(m / 2)), F.lit("test")).otherwise(F.lit("valid"))


def _kfold_from_rank(ranked: DataFrame, rank: str, n: str, k: int, out_cols: list[str]) -> DataFrame:
    fold, j, m = _fold_of(F.col(rank), F.col(n), k)
    dealt = ranked.withColumn("_fold", fold).withColumn("_hold", _halve(j, m))
    exploded = dealt.withColumn("fold_n", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    part = F.when(F.col("fold_n") == F.col("_fold"), F.col("_hold")).otherwise(F.lit("train"))
    return exploded.select(*out_cols, F.col("fold_n").cast("int").alias("fold_n"), part.alias("part"))


def split_kfold(df: DataFrame, k: int = FOLDS, seed: int = SEED, row_id: list[str] | None = None) -> DataFrame:
    """Shuffled k-fold within each learner, not stratified by score; each holdout is halved."""
    rid = _row_id(df, row_id)
    keyed = df.withColumn("_h", seeded_hash(seed, "kfold", *rid))
    ranked = number_rows(keyed, ["user_id"], ["_h", *rid], "_r", "_n")
    return _kfold_from_rank(ranked, "_r", "_n", k, df.columns)


def split_sampled(df: DataFrame, frac: float = 0.4, k: int = FOLDS, seed: int = SEED,
                  row_id: list[str] | None = None) -> DataFrame:
    """One exact-size draw of ``frac`` of each learner's rows, shared by all folds, then k-fold."""
    rid = _row_id(df, row_id)
    keyed = df.withColumn("_h", seeded_hash(seed, "sampled", *rid))
    ranked = number_rows(keyed, ["user_id"], ["_h", *rid], "_r", "_n")
    sampled = ranked.withColumn("_s", bround_count(frac, F.col("_n"))).where(F.col("_r") <= F.col("_s"))
    return _kfold_from_rank(sampled, "_r", "_s", k, df.columns)


def _class_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("user_id").agg(
        F.sum(F.when(F.col("score") == 1, 1).otherwise(0)).cast("long").alias("_n1"),
        F.sum(F.when(F.col("score") == 1, 0).otherwise(1)).cast("long").alias("_n0"),
    )


def _per_fold_ranks(df: DataFrame, stage: str, k: int, seed: int, rid: list[str]) -> DataFrame:
    """Rows repeated for each fold, ranked within (fold, learner, class) by a fold-specific order,
    with the learner's class counts attached."""
    with_counts = join_keys(df, _class_counts(df), ["user_id"], "inner")
    folds = with_counts.withColumn("fold_n", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    folds = folds.withColumn("fold_n", F.col("fold_n").cast("int"))
    keyed = folds.withColumn("_h", seeded_hash(seed, stage, "fold_n", *rid))
    return number_rows(keyed, ["fold_n", "user_id", "score"], ["_h", *rid], "_r", None)


def split_saturated(df: DataFrame, frac_right: float, frac_wrong: float, k: int = FOLDS,
                    seed: int = SEED, row_id: list[str] | None = None, stage: str = "saturated") -> DataFrame:
    """Independent draws per fold: train takes ``frac_right`` of the right and ``frac_wrong``
    of the wrong answers; the rest is halved into test and valid.

    The halving takes each learner's m held-out rows of both classes in one random
    order: all test below two rows, else floor(m/2) test.
    """
    rid = _row_id(df, row_id)
    ranked = _per_fold_ranks(df, stage, k, seed, rid)
    q1 = bround_count(frac_right, F.col("_n1"))
    q0 = bround_count(frac_wrong, F.col("_n0"))
    m = F.col("_n1") + F.col("_n0") - q1 - q0
    held_out = F.col("_r") > F.when(F.col("score") == 1, q1).otherwise(q0)
    # held-out rows come first in this order, so their rank is their place in the holdout
    mixed = ranked.withColumns({"_m": m, "_train": (~held_out).cast("int"), "_h": seeded_hash(seed, f"{stage}:halve", "fold_n", *rid)})
    mixed = number_rows(mixed.drop("_r"), ["fold_n", "user_id"], ["_train", "_h", *rid], "_r", None)
    part = F.when(F.col("_train") == 1, F.lit("train")).otherwise(_halve(F.col("_r") - 1, F.col("_m")))
    return mixed.select(*df.columns, "fold_n", part.alias("part"))


def undersample_fractions(t: float) -> tuple[Fraction, Fraction, Fraction]:
    """(d, train share of kept right rows, train share of kept wrong rows) for target share t."""
    t, train = Fraction(t).limit_denominator(1000), Fraction(4, 5)
    d = train * t + (1 - train) * (1 - t)
    return d, train * t / d, train * (1 - t) / (1 - d)


def split_undersampled(df: DataFrame, t: float, k: int = FOLDS, seed: int = SEED,
                       row_id: list[str] | None = None) -> DataFrame:
    """Thin one class per learner so that an 80/20 split has correct share ``t`` in train
    and ``1 - t`` in the holdout; five independent draws.

    Learners lacking either class are dropped.  With g = d n0 / ((1-d) n1):
    if g > 1 all right rows are kept and round(n0 / g) wrong ones, else all
    wrong rows and round(g n1) right ones.  Train takes a fixed share of each
    kept class; the holdout sends a lone row to test, otherwise half of each
    class (rounded half to even) to test and the rest to valid.
    """
    rid = _row_id(df, row_id)
    d, train_right, train_wrong = undersample_fractions(t)
    ranked = _per_fold_ranks(df, f"undersample:{t}", k, seed, rid)
    ranked = ranked.where((F.col("_n1") > 0) & (F.col("_n0") > 0))
    odds = d / (1 - d)  # g = odds * n0 / n1, compared and rounded in whole numbers
    more_wrong = F.col("_n0") * odds.numerator > F.col("_n1") * odds.denominator
    k1 = F.when(more_wrong, F.col("_n1")).otherwise(bround_count(odds, F.col("_n0")))
    k0 = F.when(more_wrong, bround_count(1 / odds, F.col("_n1"))).otherwise(F.col("_n0"))
    ranked = ranked.withColumn("_k1", k1).withColumn("_k0", k0)
    tr1 = bround_count(train_right, F.col("_k1"))
    tr0 = bround_count(train_wrong, F.col("_k0"))
    h1 = F.col("_k1") - tr1
    h0 = F.col("_k0") - tr0
    m = h1 + h0
    is_right = F.col("score") == 1
    kept = F.when(is_right, F.col("_k1")).otherwise(F.col("_k0"))
    train = F.when(is_right, tr1).otherwise(tr0)
    test = F.when(is_right, F.bround(h1 / 2.0, 0)).otherwise(F.bround(h0 / 2.0, 0)).cast("long")
    j = F.col("_r") - train - 1
    part = (F.when(F.col("_r") <= train, F.lit("train"))
            .when((m == 1) | (j < test), F.lit("test")).otherwise(F.lit("valid")))
    return ranked.where(F.col("_r") <= kept).select(*df.columns, "fold_n", part.alias("part"))


def build_split(df: DataFrame, design: str, seed: int = SEED, row_id: list[str] | None = None) -> DataFrame:
    """The split of ``df`` (user_id, item_id, score, ...) under a named design."""
    if design == "basic":
        return split_kfold(df, seed=seed, row_id=row_id)
    if design == "sampled":
        return split_sampled(df, 0.4, seed=seed, row_id=row_id)
    if design == "correctSaturated":
        return split_saturated(df, 0.9, 0.65, seed=seed, row_id=row_id, stage="correctSaturated")
    if design == "incorrectSaturated":
        return split_saturated(df, 44 / 60, 0.9, seed=seed, row_id=row_id, stage="incorrectSaturated")
    if design == "undersampleEven":
        return split_undersampled(df, 0.5, seed=seed, row_id=row_id)
    if design == "undersampleCorrect":
        return split_undersampled(df, 0.6, seed=seed, row_id=row_id)
    if design == "undersampleIncorrect":
        return split_undersampled(df, 0.4, seed=seed, row_id=row_id)
    raise ValueError(f"unknown split design {design!r}; expected one of {DESIGNS}")


def sample_per_group(df: DataFrame, keys: list[str], frac: float, seed: int = SEED,
                     row_id: list[str] | None = None) -> DataFrame:
    """Exact-size draw without replacement: ``round_half_even(frac * n)`` rows of each group."""
    rid = _row_id(df, row_id)
    keyed = df.withColumn("_h", seeded_hash(seed, "sample", *rid))
    ranked = number_rows(keyed, keys, ["_h", *rid], "_r", "_n")
    return ranked.where(F.col("_r") <= bround_count(frac, F.col("_n"))).select(*df.columns)


def halve_holdout(holdout: DataFrame, seed: int = SEED, row_id: list[str] | None = None) -> DataFrame:
    """Each learner's m held-out rows: all test when m < 2, else floor(m/2) test, the rest valid."""
    rid = _row_id(holdout, row_id)
    keyed = holdout.withColumn("_h", seeded_hash(seed, "halve", *rid))
    ranked = number_rows(keyed, ["user_id"], ["_h", *rid], "_r", "_n")
    return ranked.select(*holdout.columns, _halve(F.col("_r") - 1, F.col("_n")).alias("part"))


def holdout_complement(rows: DataFrame, taken: DataFrame, row_key: list[str]) -> DataFrame:
    """Rows of ``rows`` not in ``taken``, by row identity: an equal-valued row that was
    drawn does not remove this one."""
    return rows.join(taken.select(*row_key), row_key, "left_anti")
