"""Item response theory (three-parameter logistic) fitted by distributed EM.

p = c + (1 - c) / (1 + exp(-D a (theta - b))), D = 1.702.

Abilities live on a grid of nodes with prior weights.  Every table carries a
run key (``keys``, e.g. ``["fold_n"]``) so that all folds of a
cross-validation are fitted by the same jobs.  A fit deals the answers to
blocks of whole learners.  In each round a block receives the parameters of its
items, works out its learners' posteriors and returns only their sums for each
item; the M-step adds these up and climbs for each item.  The ability search
runs inside the blocks too.  Only the grid, the prior of each run, a handful of
per-step maxima and row counts reach the driver.

``likelihood``, ``posterior``, ``population``, ``expected_counts`` and ``update_items`` give
the same steps one by one, as tables.
"""

from __future__ import annotations

import logging
import math
import time

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proficio.functions.columns import seeded_normal, seeded_uniform
from proficio.functions.joins import join_keys
from proficio.functions.small import over_rows, with_row_values
from proficio.session import ensure_importable, pin, shuffle_partitions

LOG = logging.getLogger("proficio.irt")
D = 1.702
EPS = 1e-9
SEED = 2024


# ---------------------------------------------------------------- grid, init

def irt_grid(spark: SparkSession, nodes: int = 100, low: float = -4.0, high: float = 4.0,
             seed: int = SEED, random: bool = True) -> DataFrame:
    """Ability grid ``(node, theta, weight)``: ``nodes`` seeded random points in
    [low, high] (or evenly spaced), numbered in ascending theta, weighted by the
    standard normal density normalised to sum 1."""
    base = spark.range(nodes).withColumnRenamed("id", "_i")
    if random:
        theta = F.lit(low) + F.lit(high - low) * seeded_uniform(seed, "grid", "_i")
    else:
        theta = F.lit(low) + F.lit((high - low) / max(nodes - 1, 1)) * F.col("_i")
    pts = sorted(r.theta for r in base.select(theta.alias("theta")).collect())
    dens = [math.exp(-t * t / 2) for t in pts]
    total = sum(dens)
    rows = [(i, float(t), d / total) for i, (t, d) in enumerate(zip(pts, dens))]
    return spark.createDataFrame(rows, "node int, theta double, weight double")


def grid_values(grid: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(thetas, weights) of a grid ordered by node; the grid is a small fixed table."""
    rows = sorted(grid.select("node", "theta", "weight").collect(), key=lambda r: r.node)
    return np.array([r.theta for r in rows]), np.array([r.weight for r in rows])


def irt_init(items: DataFrame, keys: list[str] | None = None, seed: int = SEED, c_max: float = 0.25) -> DataFrame:
    """Starting item parameters: a ~ N(0.75, 0.01), b ~ N(0, 1), c ~ U(0, c_max), seeded per item."""
    keys = keys or []
    ids = [*keys, "item_id"]
    return items.select(*ids).distinct().select(
        *ids,
        (F.lit(0.75) + F.lit(0.01) * seeded_normal(seed, "a", *ids)).alias("a"),
        seeded_normal(seed, "b", *ids).alias("b"),
        (F.lit(c_max) * seeded_uniform(seed, "c", *ids)).alias("c"),
    )


def p3pl(a, b, c, theta) -> F.Column:
    """The three-parameter logistic curve as a column expression."""
    return c + (F.lit(1.0) - c) / (F.lit(1.0) + F.exp(F.lit(-D) * a * (theta - b)))


def _p_np(a, b, c, theta):
    return c + (1.0 - c) / (1.0 + np.exp(-D * a * (theta - b)))


# ---------------------------------------------------------------- E-step

def item_curves(items: DataFrame, grid: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Probability of a right answer for every item at every grid node."""
    keys = keys or []
    # the grid has a fixed, small number of nodes, applied to each item as literals
    return over_rows(items, grid, ["node", "theta"]).select(
        *keys, "item_id", "node", "theta", p3pl(F.col("a"), F.col("b"), F.col("c"), F.col("theta")).alias("p"))


def _with_items(answers: DataFrame, items: DataFrame, keys: list[str]) -> DataFrame:
    return join_keys(answers, items.select(*keys, "item_id", "a", "b", "c"), [*keys, "item_id"], "inner")


def by_dimension(values: pd.Series) -> np.ndarray:
    """A parameter as one row per item and one column per ability dimension."""
    return np.stack(values.to_numpy()) if values.dtype == object else values.to_numpy(dtype=float)[:, None]


def curves_np(a: np.ndarray, b: np.ndarray, c: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Probability of a right answer per (item, node) for parameters and nodes with one column per ability dimension."""
    strength = a @ nodes.T - (a * b).sum(axis=1)[:, None]
    return c[:, None] + (1.0 - c[:, None]) / (1.0 + np.exp(-D * strength))


def _likelihood_kernel(thetas: np.ndarray, keys: list[str]):
    """Partial log-likelihood sums of one Arrow batch: one row per learner in the batch,
    with an array over all grid nodes.  Answers clustered by learner keep this near one
    row per learner and partition."""
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            codes, uniq = pd.factorize(pd.MultiIndex.from_frame(pdf[[*keys, "user_id"]]))
            y = pdf["y"].to_numpy(dtype=float)[:, None]
            p = curves_np(by_dimension(pdf["a"]), by_dimension(pdf["b"]), pdf["c"].to_numpy(dtype=float), thetas)
            term = np.nan_to_num(np.log(np.where(y == 1, p, 1.0 - p) + EPS), nan=0.0)
            sums = np.zeros((len(uniq), len(thetas)))
            np.add.at(sums, codes, term)
            out = uniq.to_frame(index=False)
            out.columns = [*keys, "user_id"]
            out["ll"] = list(sums)
            yield out
    return run


def likelihood(answers: DataFrame, items: DataFrame, grid: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``ll`` per (learner, node): sum over the learner's answers of
    y ln(p + eps) + (1 - y) ln(1 - p + eps).  Unanswered items contribute nothing.
    ``a``, ``b`` and ``theta`` are numbers, or arrays with one value per ability dimension.

    After the join with the item parameters, an Arrow-batched kernel evaluates every
    answer at every grid node and sums within the batch per learner (a map-side
    combine); Spark then sums the partial rows per (learner, node) with partial
    aggregation, so a learner spread over many partitions is summed across many tasks.
    """
    keys = keys or []
    ids = [*keys, "user_id"]
    spark = answers.sparkSession
    nodes = sorted(grid.select("node", "theta").collect(), key=lambda r: r.node)  # a small fixed table
    thetas = np.array([r.theta for r in nodes], dtype=float).reshape(len(nodes), -1)
    node_ids = F.array(*[F.lit(int(r.node)) for r in nodes])
    joined = _with_items(answers.select(*ids, "item_id", "y"), items, keys)
    fields = {f.name: f for f in answers.schema.fields}
    schema = T.StructType([fields[k] for k in ids] + [T.StructField("ll", T.ArrayType(T.DoubleType()))])
    ensure_importable(spark)
    partial = joined.select(*ids, "y", "a", "b", "c").mapInPandas(_likelihood_kernel(thetas, keys), schema)
    per_node = partial.select(*ids, F.posexplode("ll").alias("_pos", "_ll"))
    return per_node.groupBy(*ids, F.element_at(node_ids, F.col("_pos") + 1).alias("node")) \
        .agg(F.sum("_ll").alias("ll"))


def posterior(ll: DataFrame, prior: DataFrame, keys: list[str] | None = None,
              prior_keys: list[str] | None = None) -> DataFrame:
    """Posterior weight per (learner, node) from the prior and the log-likelihood, normalised
    per learner with log-sum-exp so long histories never underflow.

    ``prior`` has ``(prior_keys..., node, weight)``; each learner's window holds one row per node.
    """
    keys = keys or []
    prior_keys = prior_keys if prior_keys is not None else []
    # the prior has one row per node (and run): a small table
    lp = ll.join(F.broadcast(prior.select(*prior_keys, "node", "weight")), [*prior_keys, "node"]) \
        .withColumn("_lp", F.col("ll") + F.log(F.col("weight")))
    per_user = Window.partitionBy(*keys, "user_id")
    shifted = lp.withColumn("_e", F.exp(F.col("_lp") - F.max("_lp").over(per_user)))
    return shifted.select(*keys, "user_id", "node", (F.col("_e") / F.sum("_e").over(per_user)).alias("w"))


def population(post: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Population ability distribution: per node, the sum of posterior weights over learners
    divided by the sum over learners and nodes."""
    keys = keys or []
    sums = post.groupBy(*keys, "node").agg(F.sum("w").alias("_w"))
    total = F.sum("_w").over(Window.partitionBy(*keys))  # one row per node and run
    return sums.select(*keys, "node", (F.col("_w") / total).alias("weight"))


def _counts_kernel(keys: list[str]):
    """Partial expected counts of one Arrow batch: per item in the batch, arrays over the
    nodes of the summed posterior weights of right answers (``r``) and of all answers (``s``).
    Answers clustered by item keep this near one row per item and partition."""
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            codes, uniq = pd.factorize(pd.MultiIndex.from_frame(pdf[[*keys, "item_id"]]))
            w = np.stack(pdf["_w"].to_numpy())
            y = np.nan_to_num(pdf["y"].to_numpy(dtype=float))[:, None]
            r = np.zeros((len(uniq), w.shape[1]))
            total = np.zeros((len(uniq), w.shape[1]))
            np.add.at(r, codes, w * y)
            np.add.at(total, codes, w)
            out = uniq.to_frame(index=False)
            out.columns = [*keys, "item_id"]
            out["nodes"] = [pdf["_nodes"].iloc[0]] * len(uniq)
            out["r"] = list(r)
            out["s"] = list(total)
            yield out
    return run


def expected_counts(answers: DataFrame, post: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Expected right answers ``r`` and attempts ``s`` per (item, node) from the posteriors
    of the learners who answered the item.

    Each learner's posterior becomes one row with an array over the nodes (every
    learner has a weight at every node), joined to the answers; an Arrow-batched
    kernel sums each batch per item (a map-side combine, best with answers clustered
    by item), and Spark sums the partial rows per (item, node) with partial aggregation.
    """
    keys = keys or []
    ids = [*keys, "user_id"]
    spark = answers.sparkSession
    per_user = post.groupBy(*ids).agg(F.sort_array(F.collect_list(F.struct("node", "w"))).alias("_c")) \
        .select(*ids, F.col("_c.node").alias("_nodes"), F.col("_c.w").alias("_w"))
    n_nodes = post.select("node").distinct().count()
    # posterior rows are arrays over the nodes: broadcast them only within a byte budget
    limit = max(1, (200 << 20) // (12 * n_nodes + 64))
    joined = join_keys(answers.select(*ids, "item_id", "y"), per_user, ids, "inner", limit=limit)
    fields = {f.name: f for f in answers.schema.fields}
    schema = T.StructType([fields[k] for k in [*keys, "item_id"]] + [
        T.StructField("nodes", T.ArrayType(T.IntegerType())), T.StructField("r", T.ArrayType(T.DoubleType())),
        T.StructField("s", T.ArrayType(T.DoubleType()))])
    ensure_importable(spark)
    partial = joined.select(*keys, "item_id", "y", F.col("_nodes").cast("array<int>").alias("_nodes"), "_w") \
        .mapInPandas(_counts_kernel(keys), schema)
    per_node = partial.select(*keys, "item_id", F.inline(F.arrays_zip(
        F.col("nodes").alias("node"), F.col("r").alias("_r"), F.col("s").alias("_s"))))
    return per_node.groupBy(*keys, "item_id", "node").agg(F.sum("_r").alias("r"), F.sum("_s").alias("s"))


# ---------------------------------------------------------------- answers in blocks

BLOCK_ROWS = 131_072


def in_blocks(train: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The answers dealt to blocks of consecutive learners, each learner whole, and the items that each block has.

    Equal answers of a learner to an item are one row with their number ``n``, so a learner has few rows per item
    however often it was answered.  Rows without a learner or an item take no part.
    """
    ids = [*keys, "user_id"]
    rows = pin(train.dropna(subset=["user_id", "item_id"]).groupBy(*ids, "item_id", F.col("y").cast("double").alias("y")).agg(
        F.count(F.lit(1)).alias("n")))
    blocks = max(min(train.sparkSession.sparkContext.defaultParallelism, rows.count() // 4096), math.ceil(rows.count() / BLOCK_ROWS), 1)
    answers = pin(rows.repartitionByRange(blocks, *ids).withColumn("_block", F.spark_partition_id()))
    return answers, pin(answers.select(*keys, "_block", "item_id").distinct())


def _per_block(blocks: tuple[DataFrame, DataFrame], items: DataFrame, keys: list[str], kernel, fields: list[T.StructField]) -> DataFrame:
    """``kernel(run, answers, i, items)`` for every block, ``i`` being the place of each answer's item in ``items``.
    Only the parameters of the items in a block travel to it."""
    answers, needed = blocks
    # fresh names, so that the two sides of the cogroup share no columns
    side = {c: f"_p{c}" for c in [*keys, "_block", "item_id"]}
    found = needed.join(items.select(*keys, "item_id", "a", "b", "c"), [*keys, "item_id"]).withColumnsRenamed(side)

    def run(key, answers: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        items = items.rename(columns={"_pitem_id": "item_id"}).sort_values("item_id", ignore_index=True)
        answers = answers[answers["item_id"].isin(items["item_id"])].sort_values(["user_id", "item_id", "y"], ignore_index=True)
        if answers.empty:
            return pd.DataFrame({f.name: [] for f in schema.fields})
        i = np.searchsorted(items["item_id"].to_numpy(), answers["item_id"].to_numpy())
        return kernel(key[:-1], answers, i, items).assign(**dict(zip(keys, key)))

    schema = T.StructType([*[f for f in answers.schema.fields if f.name in keys], *fields])
    ensure_importable(answers.sparkSession)
    return answers.groupBy(*keys, "_block").cogroup(found.groupBy(*list(side.values())[:-1])).applyInPandas(run, schema)


def _sums(values, order: np.ndarray, starts: np.ndarray, nodes: int) -> np.ndarray:
    """Sums of ``values(rows, part of the nodes)`` over stretches of rows, a few nodes at a time to bound memory."""
    out, width = np.empty((len(starts), nodes)), max(4_000_000 // len(order), 1)
    for at in range(0, nodes, width):
        part = slice(at, at + width)
        out[:, part] = np.add.reduceat(values(order, part), starts, axis=0)
    return out


def _block_likelihood(answers: pd.DataFrame, i: np.ndarray, items: pd.DataFrame, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each learner's answers start, and the learners' log-likelihood at every node.  Every item's curve is worked out once."""
    p = curves_np(by_dimension(items["a"]), by_dimension(items["b"]), items["c"].to_numpy(dtype=float), points)
    logs = np.nan_to_num(np.log(np.stack([1.0 - p, p]) + EPS), nan=0.0)
    right, n = (answers["y"] == 1).to_numpy(int), answers["n"].to_numpy(float)[:, None]
    starts = np.flatnonzero(~answers["user_id"].duplicated().to_numpy())
    return starts, _sums(lambda rows, part: logs[right[rows], i[rows], part] * n[rows], np.arange(len(answers)), starts, len(points))


def _weights(ll: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Posterior weight of each node for each learner, without underflow."""
    with np.errstate(divide="ignore"):
        lp = ll + np.log(prior)
    e = np.exp(lp - lp.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _prior_of(prior: DataFrame, keys: list[str]) -> tuple[dict, list]:
    """The prior weights by run, in order of nodes, and the nodes; ``prior`` has one row per run and node."""
    found: dict = {}
    rows = prior.orderBy(*keys, "node").collect()
    for r in rows:
        found.setdefault(tuple(r[k] for k in keys), []).append(r["weight"])
    return {run: np.array(weights) for run, weights in found.items()}, sorted({r["node"] for r in rows})


def em_round(blocks: tuple[DataFrame, DataFrame], items: DataFrame, points: np.ndarray, prior: DataFrame, keys: list[str],
             improve, fields: list[T.StructField]) -> tuple[DataFrame, DataFrame]:
    """One round of expectation-maximisation: ``improve(items)`` for all items, which have the expected right answers ``r``
    and answers ``s`` at every node, and the new prior: the mean posterior weights of the learners.

    A block sums its learners' posteriors for each of its items, so posteriors never leave it.
    """
    priors, nodes = _prior_of(prior, keys)
    # a part's counts take up to 50 MB
    parts = max(items.sparkSession.sparkContext.defaultParallelism, items.count() // 32_768)

    def expect(run, answers, i, items):
        starts, ll = _block_likelihood(answers, i, items, points)
        w = _weights(ll, priors[run])
        learner = np.repeat(np.arange(len(starts)), np.diff([*starts, len(answers)]))
        order = np.argsort(i, kind="stable")
        firsts = np.flatnonzero(np.diff(i[order], prepend=-1))
        n = answers["n"].to_numpy(float)[:, None]
        y = np.nan_to_num(answers["y"].to_numpy(float))[:, None]
        r, s = (_sums(lambda rows, part: w[learner[rows], part] * count[rows], order, firsts, len(points)) for count in (n * y, n))
        ids = items["item_id"].to_numpy()[i[order][firsts]]
        # part -1 sums the learners' posteriors
        return pd.DataFrame({"_part": [*(ids % parts), -1], "item_id": [*ids, 0], "r": [*r, np.zeros(0)], "s": [*s, w.sum(axis=0)]})

    numbers = T.ArrayType(T.DoubleType())
    sums = _per_block(blocks, items, keys, expect, [T.StructField("_part", T.IntegerType()), T.StructField("item_id", T.LongType()),
                                                    T.StructField("r", numbers), T.StructField("s", numbers)])
    side = {c: f"_p{c}" for c in [*keys, "_part"]}
    current = items.select(*keys, "item_id", "a", "b", "c", F.pmod("item_id", F.lit(parts)).cast("int").alias("_part")).withColumnsRenamed(side)

    def maximise(key, sums: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if sums.empty:
            return pd.DataFrame({f.name: [] for f in schema.fields})
        if key[-1] == -1:
            row = dict.fromkeys(schema.names) | dict(zip(keys, key)) | {"weight": np.sum(sums["s"].to_list(), axis=0)}
            return pd.DataFrame({name: [value] for name, value in row.items()})
        items = items.sort_values("item_id", ignore_index=True)
        at = np.searchsorted(items["item_id"].to_numpy(), sums["item_id"].to_numpy())
        for name in ("r", "s"):
            total = np.zeros((len(items), len(points)))
            np.add.at(total, at, np.stack(sums[name].to_numpy()))
            items[name] = list(total)
        return improve(items.assign(**dict(zip(keys, key)))).assign(weight=None)[schema.names]

    schema = T.StructType([*[f for f in items.schema.fields if f.name in keys], T.StructField("item_id", T.LongType()), *fields,
                           T.StructField("weight", numbers)])
    out = pin(sums.groupBy(*keys, "_part").cogroup(current.groupBy(*side.values())).applyInPandas(maximise, schema))
    weight = out.where("weight IS NOT NULL").select(*keys, "weight", F.aggregate("weight", F.lit(0.0), lambda a, x: a + x).alias("_all"))
    weight = weight.select(*keys, "_all", F.posexplode("weight").alias("_pos", "_w")).select(
        *keys, F.element_at(F.array(*map(F.lit, nodes)), F.col("_pos") + 1).alias("node"), (F.col("_w") / F.col("_all")).alias("weight"))
    return out.where("weight IS NULL").drop("weight"), weight


def mean_abilities(blocks: tuple[DataFrame, DataFrame], items: DataFrame, points: np.ndarray, prior: DataFrame, keys: list[str]) -> DataFrame:
    """Each learner's abilities ``theta``: the mean of the nodes, weighted by the learner's posterior."""
    priors, _ = _prior_of(prior, keys)

    def mean(run, answers, i, items):
        starts, ll = _block_likelihood(answers, i, items, points)
        return pd.DataFrame({"user_id": answers["user_id"].to_numpy()[starts], "theta": list(_weights(ll, priors[run]) @ points)})

    return _per_block(blocks, items, keys, mean, [T.StructField("user_id", T.LongType()), T.StructField("theta", T.ArrayType(T.DoubleType()))])


# ---------------------------------------------------------------- M-step

def update_items_step(items: DataFrame, counts: DataFrame, grid: DataFrame, keys: list[str] | None = None,
                      lr: float = 0.001) -> DataFrame:
    """One simultaneous gradient-ascent step on every item's (a, b, c) from the expected counts;
    c is clipped to [0, 1].  All new values come from the old ones."""
    keys = keys or []
    g = F.broadcast(grid.select("node", "theta"))
    j = counts.join(g, "node").join(items, [*keys, "item_id"])
    a, b, c, th = F.col("a"), F.col("b"), F.col("c"), F.col("theta")
    p = p3pl(a, b, c, th)
    m = (F.col("r") - F.col("s") * p) / p / (F.lit(1.0) - c + EPS)
    sums = j.groupBy(*keys, "item_id", "a", "b", "c").agg(
        F.sum(D * m * (p - c) * (th - b)).alias("_ga"),
        F.sum(D * m * (c - p)).alias("_gb"),
        F.sum(m).alias("_gc"))
    return sums.select(*keys, "item_id",
                       (a + lr * F.col("_ga")).alias("a"),
                       (b + lr * a * F.col("_gb")).alias("b"),
                       F.least(F.greatest(c + lr * F.col("_gc"), F.lit(0.0)), F.lit(1.0)).alias("c"))


def _item_objective(a, b, c, r, s, thetas):
    p = _p_np(a[:, None], b[:, None], c[:, None], thetas[None, :])
    p = np.clip(p, EPS, 1 - EPS)
    return (r * np.log(p) + (s - r) * np.log(1 - p)).sum(axis=1)


def _item_gradients(a, b, c, r, s, thetas):
    p = _p_np(a[:, None], b[:, None], c[:, None], thetas[None, :])
    p = np.clip(p, EPS, 1 - EPS)
    m = (r - s * p) / p / (1.0 - c[:, None] + EPS)
    ga = (D * m * (p - c[:, None]) * (thetas[None, :] - b[:, None])).sum(axis=1)
    gb = a * (D * m * (c[:, None] - p)).sum(axis=1)
    gc = m.sum(axis=1)
    return ga, gb, gc


def _m_step_kernel(thetas: np.ndarray, steps: int, lr: float, normalise: bool, c_cap: float, keys: list[str]):
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            r = np.stack(pdf["r"].to_numpy())
            s = np.stack(pdf["s"].to_numpy())
            a = pdf["a"].to_numpy(dtype=float).copy()
            b = pdf["b"].to_numpy(dtype=float).copy()
            c = pdf["c"].to_numpy(dtype=float).copy()
            scale = np.maximum(s.sum(axis=1), 1.0) if normalise else np.ones(len(a))
            ia, ib, ic, ch = [], [], [], []
            for _ in range(steps):
                obj0 = _item_objective(a, b, c, r, s, thetas)
                ga, gb, gc = _item_gradients(a, b, c, r, s, thetas)
                step = np.full(len(a), lr) / scale
                na, nb, nc = a, b, c
                for _h in range(30):
                    na = a + step * ga
                    nb = b + step * gb
                    nc = np.clip(c + step * gc, 0.0, c_cap)
                    worse = _item_objective(na, nb, nc, r, s, thetas) < obj0
                    if not worse.any():
                        break
                    step = np.where(worse, step / 2, step)
                worse = _item_objective(na, nb, nc, r, s, thetas) < obj0
                na, nb, nc = np.where(worse, a, na), np.where(worse, b, nb), np.where(worse, c, nc)
                ch.append(np.maximum(np.abs(na - a), np.maximum(np.abs(nb - b), np.abs(nc - c))))
                a, b, c = na, nb, nc
                ia.append(a)
                ib.append(b)
                ic.append(c)
            out = pdf[[*keys, "item_id"]].copy()
            out["a_iter"] = list(np.stack(ia, axis=1))
            out["b_iter"] = list(np.stack(ib, axis=1))
            out["c_iter"] = list(np.stack(ic, axis=1))
            out["change"] = list(np.stack(ch, axis=1))
            yield out
    return run


def _pick_step(iterates: DataFrame, steps: int, epsilon: float, min_step: int,
               prefix: str = "") -> int:
    """First step (1-based) from ``min_step`` on whose largest change over all rows is below
    ``epsilon``; the last step otherwise.  Collects one maximum per step."""
    maxima = iterates.select(F.posexplode("change").alias("k", "v")).groupBy("k").agg(F.max("v").alias("m")).collect()
    by_step = {r.k + 1: r.m for r in maxima}
    for k in range(min_step, steps + 1):
        if by_step.get(k) is not None and by_step[k] < epsilon:
            return k
    return steps


def _after_step(iterates: DataFrame, k: int, keys: list[str]) -> DataFrame:
    return iterates.select(*keys, "item_id", *[F.col(f"{name}_iter")[k - 1].alias(name) for name in "abc"])


def update_items(items: DataFrame, counts: DataFrame, grid: DataFrame, keys: list[str] | None = None,
                 steps: int = 10, lr: float = 1.0, epsilon: float = 1e-3, normalise: bool = True,
                 c_cap: float = 0.999) -> DataFrame:
    """Up to ``steps`` gradient-ascent steps per item on the expected complete-data
    log-likelihood.  A step that would lower an item's objective is halved until it
    does not, and c stays below 1.  All items stop together from step 7 on once the
    largest change over all items falls below ``epsilon``.

    ``normalise`` divides each item's gradient by its expected attempts, so the
    step size does not grow with the data.
    """
    keys = keys or []
    thetas, _ = grid_values(grid)
    per_item = counts.groupBy(*keys, "item_id").agg(
        F.sort_array(F.collect_list(F.struct("node", "r", "s"))).alias("_c"))
    per_item = per_item.select(*keys, "item_id", F.col("_c.r").alias("r"), F.col("_c.s").alias("s"))
    start = per_item.join(items.select(*keys, "item_id", "a", "b", "c"), [*keys, "item_id"])
    key_fields = [f for f in items.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [
        T.StructField("item_id", T.LongType()),
        T.StructField("a_iter", T.ArrayType(T.DoubleType())), T.StructField("b_iter", T.ArrayType(T.DoubleType())),
        T.StructField("c_iter", T.ArrayType(T.DoubleType())), T.StructField("change", T.ArrayType(T.DoubleType())),
    ])
    ensure_importable(items.sparkSession)
    iterates = pin(start.mapInPandas(_m_step_kernel(thetas, steps, lr, normalise, c_cap, keys), schema))
    k = _pick_step(iterates, steps, epsilon, min(7, steps))
    updated = _after_step(iterates, k, keys)
    # items without answers in this round keep their parameters
    untouched = items.select(*keys, "item_id", "a", "b", "c").join(updated.select(*keys, "item_id"),
                                                                   [*keys, "item_id"], "left_anti")
    return updated.unionByName(untouched)


# ---------------------------------------------------------------- abilities

def abilities(answers: DataFrame, items: DataFrame, grid: DataFrame, keys: list[str] | None = None,
              steps: int = 10, lr: float = 0.001, epsilon: float = 1e-3, min_step: int = 7) -> DataFrame:
    """Each learner's ability: start at the grid node of highest likelihood (no prior;
    ties to the lower node), then up to ``steps`` gradient-ascent steps.  All learners
    stop together from step ``min_step`` on once the largest change in a step is below
    ``epsilon``.
    """
    keys = keys or []
    return _abilities(in_blocks(answers, keys), items, grid, keys, steps, lr, epsilon, min_step)


def _abilities(blocks: tuple[DataFrame, DataFrame], items: DataFrame, grid: DataFrame, keys: list[str],
               steps: int, lr: float, epsilon: float, min_step: int = 7) -> DataFrame:
    """``abilities`` of answers in blocks: a block takes all steps of its learners, and the step at which all stop is chosen after."""
    thetas, _ = grid_values(grid)

    def climb(run, answers, i, items):
        starts, ll = _block_likelihood(answers, i, items, thetas[:, None])
        a, b, c = (items[name].to_numpy(float)[i] for name in "abc")
        y, n, sizes = answers["y"].to_numpy(float), answers["n"].to_numpy(float), np.diff([*starts, len(answers)])
        theta, reached, changes = thetas[ll.argmax(axis=1)], [], []
        for _ in range(steps):
            p = _p_np(a, b, c, np.repeat(theta, sizes))
            gradient = np.add.reduceat(np.nan_to_num(D * a * (y - p) * (p - c) / p / (1.0 - c + EPS)) * n, starts)
            theta = theta + lr * gradient
            reached.append(theta)
            changes.append(np.abs(lr * gradient))
        return pd.DataFrame({"user_id": answers["user_id"].to_numpy()[starts], "reached": list(np.stack(reached, axis=1)),
                             "change": list(np.stack(changes, axis=1))})

    numbers = T.ArrayType(T.DoubleType())
    found = pin(_per_block(blocks, items, keys, climb, [
        T.StructField("user_id", T.LongType()), T.StructField("reached", numbers), T.StructField("change", numbers)]))
    k = _pick_step(found, steps, epsilon, min(min_step, steps))
    return found.select(*keys, "user_id", F.col("reached")[k - 1].alias("theta"))


# ---------------------------------------------------------------- fit and predict

class IRTModel:
    """Fitted parameters: ``items(keys, item_id, a, b, c)``, ``users(keys, user_id, theta)``,
    the grid ``(node, theta, weight)`` and the population prior ``(keys, node, weight)``."""

    def __init__(self, items: DataFrame, users: DataFrame, grid: DataFrame, prior: DataFrame,
                 keys: list[str], seed: int = SEED):
        self.items, self.users, self.grid, self.prior, self.keys, self.seed = items, users, grid, prior, keys, seed

    def transform(self, pairs: DataFrame) -> DataFrame:
        return irt_predict(pairs, self)


def irt_fit(train: DataFrame, keys: list[str] | None = None, nodes: int = 100, em_rounds: int = 2,
            m_steps: int = 10, lr: float = 1.0, ability_lr: float = 0.001, epsilon: float = 1e-3,
            seed: int = SEED, init: DataFrame | None = None, prior: DataFrame | None = None,
            grid: DataFrame | None = None) -> IRTModel:
    """Fit the 3PL model by EM on ``train(keys, user_id, item_id, y)``, then estimate abilities.

    ``init``/``prior``/``grid`` warm-start the fit (incremental refits); items
    without a starting row get seeded initial values.  Each round is
    checkpointed, so the driver loop keeps a one-round lineage.
    """
    keys = keys or []
    spark = train.sparkSession
    blocks = in_blocks(train.withColumn("y", F.col("y").cast("int")), keys)
    answers = blocks[1]
    grid = grid if grid is not None else irt_grid(spark, nodes, seed=seed)
    fresh = irt_init(answers, keys, seed)
    if init is not None:
        known = init.select(*keys, "item_id", "a", "b", "c")
        items = known.join(answers.select(*keys, "item_id").distinct(), [*keys, "item_id"], "left_semi") \
            .unionByName(fresh.join(known.select(*keys, "item_id"), [*keys, "item_id"], "left_anti"))
    else:
        items = fresh
    items = pin(items)
    if prior is None:
        runs = answers.select(*keys).distinct()
        prior = over_rows(runs, grid, ["node", "weight"])
    prior = pin(prior.select(*keys, "node", "weight"))
    thetas, _ = grid_values(grid)
    climb, numbers = _m_step_kernel(thetas, m_steps, lr, True, 0.999, keys), T.ArrayType(T.DoubleType())
    fields = [T.StructField(name, numbers) for name in ("a_iter", "b_iter", "c_iter", "change")]

    def improve(items: pd.DataFrame) -> pd.DataFrame:
        return next(climb([items]))

    for rnd in range(em_rounds):
        started = time.time()
        iterates, prior = em_round(blocks, items, thetas[:, None], prior, keys, improve, fields)
        items = _after_step(iterates, _pick_step(iterates, m_steps, epsilon, min(7, m_steps)), keys)
        LOG.info("EM round %d: %.1f s", rnd, time.time() - started)
    started = time.time()
    users = _abilities(blocks, items, grid, keys, m_steps, ability_lr, epsilon)
    LOG.info("abilities %.1f s", time.time() - started)
    return IRTModel(items, users, grid, prior, keys, seed)


def irt_predict(pairs: DataFrame, model: IRTModel) -> DataFrame:
    """Probability of a right answer for each (keys, user_id, item_id) pair; no pair is dropped.

    A learner the model has not seen is placed at the population mean ability;
    an item it has not seen gets its seeded initial parameters.  Both are
    flagged in ``is_cold``.
    """
    keys = model.keys
    mean_theta = model.prior.join(F.broadcast(model.grid.select("node", "theta")), "node") \
        .groupBy(*keys).agg(F.sum(F.col("weight") * F.col("theta")).alias("_mean_theta"))
    cold_items = irt_init(pairs.select(*keys, "item_id"), keys, model.seed).select(
        *keys, "item_id", F.col("a").alias("_a0"), F.col("b").alias("_b0"), F.col("c").alias("_c0"))
    scored = (pairs.join(model.items.select(*keys, "item_id", "a", "b", "c"), [*keys, "item_id"], "left")
              .join(model.users.select(*keys, "user_id", "theta"), [*keys, "user_id"], "left"))
    if keys:
        scored = scored.join(F.broadcast(mean_theta), keys, "left")
    else:
        scored = with_row_values(scored, mean_theta)
    scored = scored.join(cold_items, [*keys, "item_id"], "left")
    cold = F.col("a").isNull() | F.col("theta").isNull()
    a = F.coalesce("a", "_a0")
    b = F.coalesce("b", "_b0")
    c = F.coalesce("c", "_c0")
    theta = F.coalesce("theta", "_mean_theta")
    return scored.withColumn("p", p3pl(a, b, c, theta)).withColumn("is_cold", cold) \
        .drop("a", "b", "c", "theta", "_a0", "_b0", "_c0", "_mean_theta")
