"""Item response theory with several abilities per learner that make up for each other.

p = c + (1 - c) / (1 + exp(-D sum_d a_d (theta_d - b_d))), D = 1.702.

``a`` and ``b`` are arrays with one value per ability dimension, and so is each node of
the ability grid.  The steps are those of ``proficio.operators.irt``: likelihoods at the
nodes, posteriors, expected counts per item, and an ascent per item.  A learner's
abilities are the means of the learner's posterior.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proficio.functions.columns import seeded_normal, seeded_uniform
from proficio.functions.joins import join_keys
from proficio.functions.small import over_rows, with_row_values
from proficio.operators.irt import EPS, SEED, D, by_dimension, curves_np, em_round, in_blocks, mean_abilities
from proficio.session import pin


@dataclass
class AbilityModel:
    """``items(keys, item_id, a, b, c)``, ``users(keys, user_id, theta)`` and the mean abilities ``average(keys, theta)``."""
    items: DataFrame
    users: DataFrame
    average: DataFrame
    keys: list[str]
    dims: int
    seed: int = SEED


def ability_nodes(spark: SparkSession, dims: int, nodes: int, seed: int = SEED) -> DataFrame:
    """``nodes`` equally likely points ``(node, theta, weight)``: in each dimension the quantiles of the standard
    normal distribution, paired at random between dimensions."""
    values = np.array([NormalDist().inv_cdf((i + 0.5) / nodes) for i in range(nodes)])
    draw = np.random.default_rng(seed)
    points = np.stack([values] + [draw.permutation(values) for _ in range(dims - 1)], axis=1)
    return spark.createDataFrame([(i, p.tolist(), 1.0 / nodes) for i, p in enumerate(points)],
                                 "node int, theta array<double>, weight double")


def start_items(items: DataFrame, dims: int, keys: list[str], seed: int = SEED) -> DataFrame:
    """Seeded starting parameters per item: ``a`` has length 0.75 and a random direction, so that dimensions come to differ;
    ``b`` is near 0 and ``c`` below 0.25."""
    ids = [*keys, "item_id"]
    drawn = [F.abs(seeded_normal(seed, f"direction{d}", *ids)) + 1e-3 for d in range(dims)]
    length = F.sqrt(sum((x * x for x in drawn), F.lit(0.0)))
    return items.select(*ids).distinct().select(
        *ids, F.array(*[0.75 * x / length for x in drawn]).alias("a"),
        F.array(*[0.1 * seeded_normal(seed, f"b{d}", *ids) for d in range(dims)]).alias("b"),
        (0.25 * seeded_uniform(seed, "c", *ids)).alias("c"))


def climb(a: np.ndarray, b: np.ndarray, c: np.ndarray, right: np.ndarray, total: np.ndarray, nodes: np.ndarray,
          steps: int, rate: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``steps`` ascent steps of every item on its expected log-likelihood; a step that lowers it is halved until it does not.

    ``right`` and ``total`` hold the expected right answers and answers per (item, node).
    """
    def value(a, b, c):
        p = np.clip(curves_np(a, b, c, nodes), EPS, 1 - EPS)
        return (right * np.log(p) + (total - right) * np.log(1 - p)).sum(axis=1)

    size, reached = np.maximum(total.sum(axis=1), 1.0), value(a, b, c)
    step = rate / size
    for _ in range(steps):
        p = np.clip(curves_np(a, b, c, nodes), EPS, 1 - EPS)
        per_c = (right - total * p) / p / (1.0 - c[:, None] + EPS)
        per_strength = D * per_c * (p - c[:, None])
        sums = per_strength.sum(axis=1)[:, None]
        gradients = per_strength @ nodes - b * sums, -a * sums, per_c.sum(axis=1)
        step = np.minimum(2 * step, rate / size)
        for _ in range(30):
            new = a + step[:, None] * gradients[0], b + step[:, None] * gradients[1], np.clip(c + step * gradients[2], 0.0, 0.999)
            gained = value(*new)
            worse = gained < reached
            if not worse.any():
                break
            step = np.where(worse, step / 2, step)
        a, b = (np.where(worse[:, None], old, now) for old, now in zip((a, b), new))
        c, reached = np.where(worse, c, new[2]), np.where(worse, reached, gained)
    return a, b, c


def fit_abilities(train: DataFrame, dims: int, keys: list[str] | None = None, nodes: int = 100, rounds: int = 4, steps: int = 10,
                  rate: float = 1.0, seed: int = SEED) -> AbilityModel:
    """Fit ``dims`` abilities per learner on ``train(keys, user_id, item_id, y)`` by expectation-maximisation.

    All runs named by ``keys`` are fitted together.  Each round is checkpointed.
    Answers whose learner, item or score is null take no part.
    """
    keys = keys or []
    blocks = in_blocks(train.dropna(subset=["user_id", "item_id", "y"]), keys)
    grid = ability_nodes(train.sparkSession, dims, nodes, seed)
    points = np.array([r.theta for r in grid.orderBy("node").collect()])
    items = pin(start_items(blocks[1], dims, keys, seed))
    prior = pin(over_rows(blocks[1].select(*keys).distinct(), grid, ["node", "weight"]))

    def improve(items: pd.DataFrame) -> pd.DataFrame:
        a, b, c = climb(by_dimension(items["a"]), by_dimension(items["b"]), items["c"].to_numpy(dtype=float),
                        np.stack(items["r"].to_numpy()), np.stack(items["s"].to_numpy()), points, steps, rate)
        return items[[*keys, "item_id"]].assign(a=list(a), b=list(b), c=c)

    for _ in range(rounds):
        items, _ = em_round(blocks, items, points, prior, keys, improve, [T.StructField(name, items.schema[name].dataType) for name in "abc"])
    users = pin(mean_abilities(blocks, items, points, prior, keys))
    average = users.groupBy(*keys).agg(F.array(*[F.avg(F.col("theta")[d]) for d in range(dims)]).alias("theta"))
    return AbilityModel(items, users, pin(average), keys, dims, seed)


def predict_abilities(pairs: DataFrame, model: AbilityModel) -> DataFrame:
    """``pairs(keys, user_id, item_id, ...)`` with the probability ``p`` of a right answer; no pair is dropped.

    Learners without a training answer have the mean abilities, items without one their
    starting parameters.
    """
    keys = model.keys
    unseen = start_items(join_keys(pairs.select(*keys, "item_id").distinct(), model.items, [*keys, "item_id"], "left_anti"),
                         model.dims, keys, model.seed)
    rows = join_keys(pairs, model.items.unionByName(unseen), [*keys, "item_id"], "left")
    rows = join_keys(rows, model.users, [*keys, "user_id"], "left")
    average = model.average.withColumnRenamed("theta", "_mean")
    # one row per run
    rows = rows.join(F.broadcast(average), keys, "left") if keys else with_row_values(rows, average)
    theta = F.coalesce("theta", "_mean")
    strength = sum((F.col("a")[d] * (theta[d] - F.col("b")[d]) for d in range(model.dims)), F.lit(0.0))
    return rows.select(*pairs.columns, (F.col("c") + (1 - F.col("c")) / (1 + F.exp(-D * strength))).alias("p"))
