"""Neural cognitive diagnosis (NCDM, KaNCD, CAKE) trained as distributed Spark jobs.

All three share one shape: ``x = sigmoid(disc) * (proficiency - difficulty) * mask``
of length K, two hidden layers and a sigmoid output, where the three layers
use ``abs(W)`` so the prediction never falls when a proficiency rises.

* NCDM: proficiency and difficulty are sigmoids of length-K embeddings;
  the mask is the item's concept row; hidden layers 512 and 256, sigmoid.
* KaNCD: proficiency and difficulty come from low-dimensional latent vectors
  of learners, items and concepts through an interaction head (``mf``,
  ``gmf``, ``ncf1`` or ``ncf2``); hidden layers 256 and 128, tanh.
* CAKE: as NCDM without the concept mask.

Training is synchronous: a fixed number of Adam steps per epoch, each on the gradient of all
answers of one slice of the data, whatever its size.  Answers are cut into blocks of consecutive
learners.  A block keeps the values of its own learners in place from step to step; items, layers and
learners cut across blocks lie in shards, which send each block the values that it needs and sum
the gradients that come back.  So the number of blocks doesn't change the model, and no learner
or item with very many answers is trained in one task.

NCDM's mask leaves most values of a learner or item without any gradient.  Only the values at the
concepts that an item has, or that a learner met, are trained, sent and stored; all others keep
their seeded starts, which can be worked out anywhere.
"""

from __future__ import annotations

import logging
import math
import operator
import pickle
import time
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proficio.functions.columns import seeded_hash, seeded_normal
from proficio.functions.joins import join_keys
from proficio.functions.ordering import number_rows
from proficio.operators.metrics import evaluate
from proficio.operators.qmatrix import q_to_lists
from proficio.session import checkpoint_root, ensure_importable, pin, release

LOG = logging.getLogger("proficio.neural")
SEED = 7
BETA1, BETA2, ADAM_EPS = 0.9, 0.999, 1e-8
CHUNK = 8192
MF_TYPES = ("mf", "gmf", "ncf1", "ncf2")


@dataclass(frozen=True)
class Spec:
    kind: str
    hidden: tuple[int, int]
    activation: str
    masked: bool
    latent: bool

    @property
    def by_concept(self) -> bool:
        """Whether learners and items have one value per concept, used only at the concepts of an answer's item."""
        return self.masked and not self.latent


SPECS = {
    "NCDM": Spec("NCDM", (512, 256), "sigmoid", True, False),
    "KaNCD": Spec("KaNCD", (256, 128), "tanh", True, True),
    "CAKE": Spec("CAKE", (512, 256), "sigmoid", False, False),
}


# ---------------------------------------------------------------- shared parameter layout

def shared_shapes(spec: Spec, width: int, dim: int, mf_type: str) -> list[tuple[str, tuple[int, ...]]]:
    h1, h2 = spec.hidden
    shapes = [("W1", (h1, width)), ("b1", (h1,)), ("W2", (h2, h1)), ("b2", (h2,)), ("W3", (1, h2)), ("b3", (1,))]
    if spec.latent:
        shapes.append(("C", (width, dim)))
        for side in ("su", "sd"):
            if mf_type == "gmf":
                shapes += [(f"{side}_w", (dim,)), (f"{side}_b", (1,))]
            elif mf_type == "ncf1":
                shapes += [(f"{side}_w", (2 * dim,)), (f"{side}_b", (1,))]
            elif mf_type == "ncf2":
                shapes += [(f"{side}_W1", (dim, 2 * dim)), (f"{side}_b1", (dim,)),
                           (f"{side}_w2", (dim,)), (f"{side}_b2", (1,))]
    return shapes


def flatten(params: dict, shapes) -> np.ndarray:
    return np.concatenate([params[n].ravel() for n, _ in shapes])


def unflatten(flat: np.ndarray, shapes) -> dict:
    out, pos = {}, 0
    for n, s in shapes:
        size = int(np.prod(s))
        out[n] = flat[pos:pos + size].reshape(s).copy()
        pos += size
    return out


def init_shared(spec: Spec, width: int, dim: int, mf_type: str, rng: np.random.Generator) -> dict:
    """Xavier-normal weights; biases uniform within +-1/sqrt(fan_in).  For sigmoid layers the
    hidden biases are moved so each unit starts near the middle of its range: with ``abs(W)``
    the positive sums would otherwise saturate every unit and nothing would be learned."""
    p = {}
    for name, shape in shared_shapes(spec, width, dim, mf_type):
        if len(shape) == 2:
            p[name] = rng.normal(0.0, math.sqrt(2.0 / (shape[0] + shape[1])), shape)
        elif name in ("C",):
            p[name] = rng.normal(0.0, math.sqrt(2.0 / sum(shape)), shape)
        elif name.endswith("_w") or name.endswith("_w2"):
            p[name] = rng.normal(0.0, math.sqrt(2.0 / (shape[0] + 1)), shape)
        else:
            fan_in = {"b1": width, "b2": spec.hidden[0], "b3": spec.hidden[1]}.get(name, dim)
            p[name] = rng.uniform(-1 / math.sqrt(fan_in), 1 / math.sqrt(fan_in), shape)
    if spec.activation == "sigmoid":
        p["b2"] = p["b2"] - 0.5 * np.abs(p["W2"]).sum(axis=1)
        p["b3"] = p["b3"] - 0.5 * np.abs(p["W3"]).sum(axis=1)
    return p


# ---------------------------------------------------------------- NumPy forward / backward

def _sig(z):
    return 1.0 / (1.0 + np.exp(-np.clip(z, -60, 60)))


def _act(z, kind):
    return _sig(z) if kind == "sigmoid" else np.tanh(z)


def _act_grad(a, kind):
    return a * (1 - a) if kind == "sigmoid" else 1 - a * a


def factor_forward(E, P, side, mf_type):
    """Pre-sigmoid interaction of entity vectors E (B x d) with every concept vector (K x d)."""
    C = P["C"]
    if mf_type == "mf":
        return E @ C.T, None
    if mf_type == "gmf":
        return (E * P[f"{side}_w"]) @ C.T + P[f"{side}_b"][0], None
    d = E.shape[1]
    if mf_type == "ncf1":
        w = P[f"{side}_w"]
        return (E @ w[:d])[:, None] + (C @ w[d:])[None, :] + P[f"{side}_b"][0], None
    W1 = P[f"{side}_W1"]
    pre = (E @ W1[:, :d].T)[:, None, :] + (C @ W1[:, d:].T)[None, :, :] + P[f"{side}_b1"]
    h = _sig(pre)
    return h @ P[f"{side}_w2"] + P[f"{side}_b2"][0], h


def factor_backward(dz, E, P, side, mf_type, h, G):
    """Gradient of the interaction for upstream ``dz`` (B x K); adds shared grads into G, returns dE."""
    C = P["C"]
    if mf_type == "mf":
        G["C"] += dz.T @ E
        return dz @ C
    if mf_type == "gmf":
        w = P[f"{side}_w"]
        dzc = dz @ C
        G["C"] += dz.T @ (E * w)
        G[f"{side}_w"] += (dzc * E).sum(axis=0)
        G[f"{side}_b"] += dz.sum()
        return dzc * w
    d = E.shape[1]
    if mf_type == "ncf1":
        w = P[f"{side}_w"]
        rows, cols = dz.sum(axis=1), dz.sum(axis=0)
        G["C"] += np.outer(cols, w[d:])
        G[f"{side}_w"] += np.concatenate([E.T @ rows, C.T @ cols])
        G[f"{side}_b"] += dz.sum()
        return np.outer(rows, w[:d])
    W1 = P[f"{side}_W1"]
    G[f"{side}_w2"] += np.einsum("bk,bkd->d", dz, h)
    G[f"{side}_b2"] += dz.sum()
    dpre = dz[:, :, None] * P[f"{side}_w2"] * h * (1 - h)
    by_entity, by_concept = dpre.sum(axis=1), dpre.sum(axis=0)
    G[f"{side}_W1"][:, :d] += by_entity.T @ E
    G[f"{side}_W1"][:, d:] += by_concept.T @ C
    G[f"{side}_b1"] += dpre.sum(axis=(0, 1))
    G["C"] += by_concept @ W1[:, d:]
    return by_entity @ W1[:, :d]


def _kept_units(spec: Spec, users, items, dropout: float, rng: np.random.Generator):
    """Dropout factors of both hidden layers for each answer.  Learner and item pick one of 1,024 drawn
    patterns, so an answer keeps the same units whatever bucket it is in."""
    pattern = (np.asarray(users) * 1_000_003 + np.asarray(items)) % 1024
    return [((rng.random((1024, units), np.float32) >= dropout) / np.float32(1 - dropout))[pattern] for units in spec.hidden]


def forward(spec: Spec, P, U, V, disc, M, mf_type, kept=(None, None)):
    """Logits of a batch; returns (logits, cache).  ``kept`` holds the dropout factors of the hidden layers."""
    if spec.latent:
        zu, hu = factor_forward(U, P, "su", mf_type)
        zd, hd = factor_forward(V, P, "sd", mf_type)
        su, sd = _sig(zu), _sig(zd)
    else:
        su, sd, hu, hd = _sig(U), _sig(V), None, None
    e = _sig(disc)[:, None]
    x = e * (su - sd) * M
    A1, A2, A3 = np.abs(P["W1"]), np.abs(P["W2"]), np.abs(P["W3"])
    a1 = _act(x @ A1.T + P["b1"], spec.activation)
    k1, k2 = kept
    a1d = a1 * k1 if k1 is not None else a1
    a2 = _act(a1d @ A2.T + P["b2"], spec.activation)
    a2d = a2 * k2 if k2 is not None else a2
    logit = (a2d @ A3.T)[:, 0] + P["b3"][0]
    return logit, (su, sd, hu, hd, e, x, a1, a1d, k1, a2, a2d, k2, A1, A2, A3)


def backward(spec: Spec, P, U, V, disc, M, y, logit, cache, mf_type):
    """Gradients of the mean binary cross-entropy: (shared grads, dU, dV, ddisc)."""
    su, sd, hu, hd, e, x, a1, a1d, k1, a2, a2d, k2, A1, A2, A3 = cache
    n = len(y)
    G = {k: np.zeros_like(v) for k, v in P.items()}
    dz3 = (_sig(logit) - y) / n
    G["W3"] += (dz3 @ a2d)[None, :] * np.sign(P["W3"])
    G["b3"] += dz3.sum()
    da2 = np.outer(dz3, A3[0])
    if k2 is not None:
        da2 = da2 * k2
    dz2 = da2 * _act_grad(a2, spec.activation)
    G["W2"] += (dz2.T @ a1d) * np.sign(P["W2"])
    G["b2"] += dz2.sum(axis=0)
    da1 = dz2 @ A2
    if k1 is not None:
        da1 = da1 * k1
    dz1 = da1 * _act_grad(a1, spec.activation)
    G["W1"] += (dz1.T @ x) * np.sign(P["W1"])
    G["b1"] += dz1.sum(axis=0)
    dx = dz1 @ A1
    dsu = dx * e * M
    dsd = -dsu
    ddisc = (dx * (su - sd) * M).sum(axis=1) * (e[:, 0] * (1 - e[:, 0]))
    if spec.latent:
        dU = factor_backward(dsu * su * (1 - su), U, P, "su", mf_type, hu, G)
        dV = factor_backward(dsd * sd * (1 - sd), V, P, "sd", mf_type, hd, G)
    else:
        dU = dsu * su * (1 - su)
        dV = dsd * sd * (1 - sd)
    return G, dU, dV, ddisc


def bce(logit, y):
    return float(np.mean(np.logaddexp(0.0, logit) - y * logit))


# ---------------------------------------------------------------- Spark side

@dataclass
class NeuralModel:
    """Fitted tables per run key: ``users(user_id, vec)``, ``items(item_id, vec, disc)`` and the shared layers.

    ``user_rows`` and ``item_rows`` are these tables as trained: for models with values by concept,
    ``vec`` holds those at ``concepts`` only.
    """
    kind: str
    keys: list[str]
    width: int
    dim: int
    mf_type: str
    user_rows: DataFrame
    item_rows: DataFrame
    item_lists: DataFrame
    shared: dict
    init_sd: dict
    seed: int
    history: list = field(default_factory=list)

    @property
    def spec(self) -> Spec:
        return SPECS[self.kind]

    @property
    def users(self) -> DataFrame:
        return self._whole(self.user_rows, "user").drop("concepts")

    @property
    def items(self) -> DataFrame:
        return self._whole(self.item_rows, "item").drop("concepts")

    def _whole(self, rows: DataFrame, side: str) -> DataFrame:
        if not self.spec.by_concept:
            return rows
        return rows.withColumn("vec", self.values(side, _all_places(self.width), F.col("concepts"), F.col("vec")))

    def values(self, side: str, places: F.Column, concepts: F.Column, vec: F.Column) -> F.Column:
        """The values of a "user" or "item" at ``places``: those trained at ``concepts``, elsewhere the seeded starts."""
        return F.transform(places, lambda i: F.coalesce(
            F.get(vec, (F.array_position(concepts, i) - 1).cast("int")), _start(self.seed, side, [f"{side}_id"], i, self.init_sd[side])))

    def shapes(self):
        return shared_shapes(self.spec, self.width, self.dim, self.mf_type)


def _entity_width(spec: Spec, width: int, dim: int) -> int:
    return dim if spec.latent else width


def _all_places(size: int) -> F.Column:
    return F.sequence(F.lit(0), F.lit(size - 1))


def _start(seed: int, stage: str, ids: list[str], place: F.Column, sd: float) -> F.Column:
    return F.lit(sd) * seeded_normal(seed, stage, *ids, place)


def _init_vec(seed: int, stage: str, ids: list[str], places: F.Column, sd: float) -> F.Column:
    return F.transform(places, lambda i: _start(seed, stage, ids, i, sd))


def init_tables(spec: Spec, train: DataFrame, keys: list[str], width: int, dim: int, seed: int, lists: DataFrame | None = None):
    """Seeded Xavier-normal user and item tables and their standard deviations.

    With ``lists(item_id, concepts)`` the tables get a column ``concepts``: those of the item, or those that the
    learner met.  Models with values by concept then have values at these only.
    """
    size = _entity_width(spec, width, dim)
    n_users = max(train.select("user_id").distinct().count(), 1)
    n_items = max(train.select("item_id").distinct().count(), 1)
    sd = {"user": math.sqrt(2.0 / (n_users + size)), "item": math.sqrt(2.0 / (n_items + size)),
          "disc": math.sqrt(2.0 / (n_items + 1))}
    users, items, places = train.select(*keys, "user_id").distinct(), train.select(*keys, "item_id").distinct(), _all_places(size)
    if lists is not None:
        lists = lists.select("item_id", "concepts")
        items = join_keys(items, lists, ["item_id"], "left")
        users = users.withColumn("concepts", F.lit(None).cast("array<int>"))
        if spec.by_concept:
            met = join_keys(train.select(*keys, "user_id", "item_id"), lists, ["item_id"], "left")
            users = met.select(*keys, "user_id", F.explode_outer("concepts").alias("_met")).groupBy(*keys, "user_id").agg(
                F.sort_array(F.collect_set("_met")).alias("concepts"))
            places = F.coalesce("concepts", F.array().cast("array<int>"))
    users = users.withColumn("vec", _init_vec(seed, "user", ["user_id"], places, sd["user"]))
    items = items.withColumns({
        "vec": _init_vec(seed, "item", ["item_id"], places, sd["item"]),
        "disc": F.lit(sd["disc"]) * seeded_normal(seed, "disc", "item_id")})
    return users, items, sd


def _places(concepts) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every listed concept in a table with one row per list."""
    known = [() if found is None else found for found in concepts]
    return np.repeat(np.arange(len(known)), [len(found) for found in known]), np.concatenate([np.zeros(0, int), *known]).astype(int)


def _spread(values: np.ndarray, places: tuple[np.ndarray, np.ndarray], rows: int, width: int) -> np.ndarray:
    """A table of zeros with ``values`` at ``places``."""
    table = np.zeros((rows, width), np.asarray(values).dtype)
    table[places] = values
    return table


def _concept_mask(spec: Spec, concepts, width: int) -> np.ndarray:
    """One row per item: 1 at its concepts, or everywhere for models without a mask."""
    if not spec.masked:
        return np.ones((len(concepts), width), np.float32)
    return _spread(np.float32(1), _places(concepts), len(concepts), width)


@dataclass
class _Rows:
    """Trained rows in order of ``ids``: their values one row after the other, with both Adam moments and the steps taken.
    ``places`` are the concepts of the values, for models with values by concept."""
    ids: np.ndarray
    sizes: np.ndarray
    vec: np.ndarray
    places: np.ndarray | None = None
    m: np.ndarray | None = None
    v: np.ndarray | None = None
    t: np.ndarray | None = None

    def at(self, rows: np.ndarray) -> np.ndarray:
        """Where the values of ``rows`` lie."""
        return _runs_of((np.cumsum(self.sizes) - self.sizes)[rows], self.sizes[rows])

    def find(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ids, ids)

    def move(self, rows: np.ndarray, grad: np.ndarray, lr: float) -> None:
        """One Adam step of ``rows``."""
        if self.m is None:
            self.m, self.v, self.t = np.zeros_like(self.vec), np.zeros_like(self.vec), np.zeros(len(self.ids), np.int32)
        at = self.at(rows)
        self.t[rows] += 1
        t = np.repeat(self.t[rows], self.sizes[rows])
        m = BETA1 * self.m[at] + (1 - BETA1) * grad
        v = BETA2 * self.v[at] + (1 - BETA2) * grad * grad
        self.vec[at] = self.vec[at] - lr * (m / (1 - BETA1 ** t)) / (np.sqrt(v / (1 - BETA2 ** t)) + ADAM_EPS)
        self.m[at], self.v[at] = m, v


@dataclass
class _Block:
    """Answers of consecutive learners of one run, in order of steps, with these learners' values.  Learners that
    other blocks hold too (``cut``) are trained in a shard, as items are.  ``concepts`` holds the number of concepts of
    each item, and all of these one after the other."""
    run: int
    users: _Rows
    cut: np.ndarray
    items: np.ndarray
    concepts: tuple
    u: np.ndarray
    i: np.ndarray
    y: np.ndarray
    ends: np.ndarray
    losses: dict = field(default_factory=dict)


@dataclass
class _Shard:
    """A share of what the blocks of a run have in common: items ("i"), learners cut across blocks ("u") and pieces of
    the layers ("s").  ``links`` lists which rows each block needs in each step."""
    rows: dict
    links: dict


def _runs_of(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its size says."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _sums_by(place: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sums of the ``rows`` at each place; every place from 0 on has some."""
    order = np.argsort(place, kind="stable")
    return np.add.reduceat(rows[order], np.flatnonzero(np.diff(place[order], prepend=-1)), axis=0)


def _same_place(number: int) -> int:
    """Blocks and shards lie in the partition of their number."""
    return number


def _dealt(table: DataFrame, place: str, partitions: int):
    """The rows of ``table`` as pandas frames, each in the partition that the column ``place`` names."""
    def pack(batches):
        for pdf in batches:
            for number, rows in pdf.groupby(place):
                yield pd.DataFrame({"place": [number], "rows": [pickle.dumps(rows)]})

    packed = table.mapInPandas(pack, "place int, rows binary").rdd
    return packed.map(lambda row: (row[0], pickle.loads(row[1]))).partitionBy(partitions, _same_place)


def _joined(vectors, kind=np.float32) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *vectors]).astype(kind)


def _rows_of(table: pd.DataFrame, by_concept: bool) -> _Rows:
    """Starting rows of a table ``(id, concepts, vec)``."""
    table = table.sort_values("id")
    places = _joined([c for c in table["concepts"] if c is not None], np.int32) if by_concept else None
    return _Rows(table["id"].to_numpy(np.int64), np.array([len(vec) for vec in table["vec"]], np.int64), _joined(table["vec"]), places)


def _new_block(spec: Spec, steps: int):
    """A block from frames of answers and frames of the learners and items in them."""
    def run(parts):
        frames = [frame for _, frame in parts]
        answers = pd.concat([f for f in frames if "y" in f]).sort_values(["_step", "user_id", "item_id", "y"])
        members = pd.concat([f for f in frames if "y" not in f])
        learners, items = (members[members["kind"] == kind].sort_values("id") for kind in "ui")
        users, item_ids = _rows_of(learners, spec.by_concept), items["id"].to_numpy(np.int64)
        known = [[] if c is None else c for c in items["concepts"]]
        concepts = np.array([len(c) for c in known], np.int64), _joined(known, np.int32)
        block = _Block(int(answers["_run"].iloc[0]), users, learners["cut"].to_numpy(bool), item_ids, concepts,
                       users.find(answers["user_id"].to_numpy()), np.searchsorted(item_ids, answers["item_id"].to_numpy()),
                       answers["y"].to_numpy(np.float32), np.searchsorted(answers["_step"].to_numpy(), np.arange(steps + 1)))
        yield int(answers["_block"].iloc[0]), block
    return run


def _step_rows(block: _Block, step: int):
    """Answers of a step, and the learners and items in them with each answer's place among these."""
    part = slice(block.ends[step], block.ends[step + 1])
    return part, np.unique(block.u[part], return_inverse=True), np.unique(block.i[part], return_inverse=True)


def _links(steps: int, shards: int):
    """Tell every shard which of its rows a block needs in each step."""
    def run(blocks):
        for number, block in blocks:
            for step in range(steps):
                part, (users, _), (items, _) = _step_rows(block, step)
                if part.start == part.stop:
                    continue
                wanted = {"u": block.users.ids[users[block.cut[users]]], "i": block.items[items]}
                for shard in range(shards):
                    yield block.run * shards + shard, (step, number, {kind: ids[ids % shards == shard] for kind, ids in wanted.items()})
    return run


def _new_shard(spec: Spec, layers: np.ndarray, shards: int):
    """A shard from frames of its items and cut learners, its pieces of the layers and the links."""
    def run(number, parts):
        frames, links = [], {}
        for _, part in parts:
            if isinstance(part, pd.DataFrame):
                frames.append(part)
            else:
                step, block, wanted = part
                links.setdefault(step, []).append((block, wanted))
        rows = pd.concat(frames) if frames else pd.DataFrame({"kind": [], "id": [], "concepts": [], "vec": []})
        pieces = np.arange(number % shards, math.ceil(len(layers) / CHUNK), shards)
        values = [layers[n * CHUNK:(n + 1) * CHUNK] for n in pieces]
        tables = {kind: _rows_of(rows[rows["kind"] == kind], spec.by_concept) for kind in "ui"}
        yield number, _Shard(tables | {"s": _Rows(pieces, np.array([len(x) for x in values], np.int64), _joined(values))}, links)
    return run


def _send(step: int):
    """The values that each block needs in a step."""
    def run(shards):
        for number, shard in shards:
            for block, wanted in shard.links.get(step, []):
                wanted = wanted | {"s": shard.rows["s"].ids}
                yield block, (number, {kind: (ids, shard.rows[kind].vec[shard.rows[kind].at(shard.rows[kind].find(ids))])
                                       for kind, ids in wanted.items() if len(ids)})
    return run


def _learn(spec: Spec, shapes, shards: int, width: int, mf_type: str, dropout: float, lr: float, seed: int, epoch: int, step: int):
    """Move a block's own learners by the gradient of the summed cross-entropy of its answers; pass on the gradients of all else."""
    def run(parts):
        block, sent = None, []
        for number, part in parts:
            if isinstance(part, _Block):
                block = number, part
            else:
                sent.append(part[1])
        if sent:
            yield from _block_gradients(*block, sent)
        yield block

    def _block_gradients(number: int, block: _Block, sent: list):
        pieces = sorted((n, piece) for rows in sent if "s" in rows for n, piece in _cut_pieces(*rows["s"]))
        P = unflatten(np.concatenate([piece for _, piece in pieces]), shapes)
        part, (us, ui), (its, ii) = _step_rows(block, step)
        users, y = block.users, block.y[part]
        for rows in sent:
            if "u" in rows:
                users.vec[users.at(users.find(rows["u"][0]))] = rows["u"][1]
        counts, listed = block.concepts
        own = np.repeat(np.arange(len(its)), counts[its]), listed[_runs_of((np.cumsum(counts) - counts)[its], counts[its])]
        mask = _spread(np.float32(1), own, len(its), width) if spec.masked else np.ones((len(its), width), np.float32)
        # an item's discrimination follows its other values
        sizes = np.bincount(own[0], minlength=len(its)) + 1 if spec.by_concept else np.full(len(its), (P["C"].shape[1] if spec.latent else width) + 1)
        items = _Rows(block.items[its], sizes, np.zeros(sizes.sum(), np.float32))
        for rows in sent:
            if "i" in rows:
                items.vec[items.at(items.find(rows["i"][0]))] = rows["i"][1]
        last, at = np.cumsum(sizes) - 1, users.at(us)
        disc, values = items.vec[last], np.delete(items.vec, last)
        if spec.by_concept:
            met = np.repeat(np.arange(len(us)), users.sizes[us]), users.places[at]
            U, V = _spread(users.vec[at], met, len(us), width), _spread(values, own, len(its), width)
        else:
            U, V = users.vec[at].reshape(len(us), -1), values.reshape(len(its), -1)
        kept = _kept_units(spec, users.ids[us][ui], items.ids[ii], dropout, np.random.default_rng([seed, epoch, step]))
        G = {name: np.zeros_like(layer) for name, layer in P.items()}
        by_answer, loss = [], 0.0
        # the second hidden layer of ncf2 holds a vector for each answer and concept
        size = 256 if spec.latent and mf_type == "ncf2" else 2048
        for s in range(0, len(y), size):
            bu, bi, by = ui[s:s + size], ii[s:s + size], y[s:s + size]
            batch = U[bu], V[bi], disc[bi], mask[bi]
            logit, cache = forward(spec, P, *batch, mf_type, [units[s:s + size] for units in kept])
            grads, du, dv, dd = backward(spec, P, *batch, by, logit, cache, mf_type)
            for name in G:
                G[name] += grads[name] * len(by)
            by_answer.append(((du * len(by)).astype(np.float32), (np.column_stack([dv, dd]) * len(by)).astype(np.float32)))
            loss += bce(logit, by) * len(by)
        dU, dV = (_sums_by(place, np.concatenate(found)) for place, found in zip((ui, ii), zip(*by_answer)))
        before, count = block.losses.get(epoch, (0.0, 0))
        block.losses[epoch] = before + loss, count + len(y)

        item_grads = np.zeros_like(items.vec)
        item_grads[last] = dV[:, -1]
        item_grads[np.delete(np.arange(len(items.vec)), last)] = dV[own] if spec.by_concept else dV[:, :-1].ravel()
        learners = _Rows(users.ids[us], users.sizes[us], dU[met] if spec.by_concept else dU.ravel())
        cut = block.cut[us]
        mine = np.flatnonzero(~cut)
        users.move(us[mine], learners.vec[learners.at(mine)].astype(float), lr)
        flat = flatten(G, shapes)
        items.vec = item_grads
        for shard in range(shards):
            found = {}
            for kind, rows, chosen in (("u", learners, cut & (learners.ids % shards == shard)), ("i", items, items.ids % shards == shard)):
                if chosen.any():
                    found[kind] = rows.ids[chosen], rows.vec[rows.at(np.flatnonzero(chosen))]
            pieces = np.arange(shard, math.ceil(len(flat) / CHUNK), shards)
            if len(pieces):
                found["s"] = pieces, _joined([flat[n * CHUNK:(n + 1) * CHUNK] for n in pieces])
            if found:
                yield block.run * shards + shard, (number, found)
    return run


def _gradients_only(parts):
    return (part for part in parts if not isinstance(part[1], _Block))


def _cut_pieces(numbers: np.ndarray, values: np.ndarray):
    return [(n, values[k * CHUNK:(k + 1) * CHUNK]) for k, n in enumerate(numbers)]


def _move(lr: float, layer_lr: float):
    """Sum the gradients from all blocks for each row of a shard and move it by one Adam step."""
    def run(parts):
        shard, sent = None, []
        for number, part in parts:
            if isinstance(part, _Shard):
                shard = number, part
            else:
                sent.append(part)
        # a fixed order of blocks, so that rounding repeats
        sent.sort(key=lambda part: part[0])
        for kind, rows in shard[1].rows.items():
            total, touched = np.zeros(len(rows.vec)), np.zeros(len(rows.ids), bool)
            for _, found in sent:
                if kind in found:
                    at = rows.find(found[kind][0])
                    touched[at] = True
                    total[rows.at(at)] += found[kind][1]
            moved = np.flatnonzero(touched)
            rows.move(moved, total[rows.at(moved)], layer_lr if kind == "s" else lr)
        yield shard
    return run


def _own_learners(part):
    """The learners that only this block trains."""
    block = part[1]
    return block.run, block.users, np.flatnonzero(~block.cut)


def _shard_rows(kind: str, shards: int):
    def run(part):
        rows = part[1].rows[kind]
        return part[0] // shards, rows, np.arange(len(rows.ids))
    return run


def _shard_layers(shards: int):
    def run(part):
        rows = part[1].rows["s"]
        return part[0] // shards, rows.ids, rows.vec
    return run


def _entity_table(spark: SparkSession, parts, keys: list[str], runs: list[tuple], id_col: str, run_fields: list) -> DataFrame:
    """The chosen learners or items of ``parts(run, rows, chosen)``, with their ``concepts`` and ``vec`` as arrays."""
    def pack(part):
        run, rows, chosen = part
        for start in range(0, len(chosen), 1024):
            some = chosen[start:start + 1024]
            yield (pickle.dumps((run, rows.ids[some], rows.sizes[some], rows.vec[rows.at(some)], _places_of(rows, some))),)

    def unpack(batches):
        for pdf in batches:
            for run, ids, sizes, values, places in map(pickle.loads, pdf["rows"]):
                vec = np.split(values.astype(float), np.cumsum(sizes)[:-1])
                yield pd.DataFrame({**dict(zip(keys, runs[run])), id_col: ids, "concepts": places, "vec": vec})

    schema = T.StructType([*run_fields, T.StructField(id_col, T.LongType()), T.StructField("concepts", T.ArrayType(T.IntegerType())),
                           T.StructField("vec", T.ArrayType(T.DoubleType()))])
    return spark.createDataFrame(parts.flatMap(pack), "rows binary", verifySchema=False).mapInPandas(unpack, schema)


def _places_of(rows: _Rows, some: np.ndarray) -> list:
    """The concepts of ``some`` rows; an item has one value more than concepts."""
    if rows.places is None:
        return [None] * len(some)
    extra = (rows.sizes.sum() - len(rows.places)) // max(len(rows.ids), 1)
    counts = rows.sizes - extra
    starts = np.cumsum(counts) - counts
    return [rows.places[starts[k]:starts[k] + counts[k]] for k in some]


def _block_rows(answers: int, cores: int, rows_per_bucket: int, steps: int) -> int:
    """How many answers a block holds.  Every block takes and returns all shared layers in every step, so there is one for each
    core, or a multiple of that where blocks would exceed ``rows_per_bucket`` in a step; few answers make fewer blocks."""
    turns = max(math.ceil(answers / (cores * rows_per_bucket * steps)), 1)
    return max(math.ceil(answers / (cores * turns)), rows_per_bucket // 4, 1)


def fit(kind: str, train: DataFrame, item_concepts: DataFrame | None, keys: list[str] | None = None,
        monitor: DataFrame | None = None, n_concepts: int | None = None, epochs: int = 3, steps_per_epoch: int = 8,
        lr: float = 0.1, layer_lr: float = 0.005, dropout: float = 0.5, dim: int = 20, mf_type: str = "gmf",
        rows_per_bucket: int = 32_768, seed: int = SEED) -> NeuralModel:
    """Train ``kind`` on ``train(keys, user_id, item_id, y)``; rows with a null in these columns take no part.

    ``item_concepts(item_id, concept_id)`` gives masks (NCDM, KaNCD) and the
    width K = highest concept in use + 1; CAKE uses ``n_concepts`` (or 128).
    ``monitor`` rows (same columns) are scored after every epoch for the
    training history.  ``lr`` moves learners and items, ``layer_lr`` the shared layers.
    ``rows_per_bucket`` bounds the answers that one task has in a step and has no influence on the
    model but for rounding.
    """
    spec, keys, spark = SPECS[kind], keys or [], train.sparkSession
    ensure_importable(spark)
    if spec.latent and mf_type not in MF_TYPES:
        raise ValueError(f"mf_type must be one of {MF_TYPES}")
    answers = train.select(*keys, "user_id", "item_id", F.col("y").cast("double").alias("y")).dropna()
    if item_concepts is not None:
        lists = pin(q_to_lists(item_concepts, "item_id"))
        width_row = lists.select("width").first()
        q_width = int(width_row.width) if width_row else 1
    else:
        lists = spark.createDataFrame([], "item_id long, concepts array<int>, width int")
        q_width = 1
    width = q_width if spec.masked else int(n_concepts or 128)
    shapes = shared_shapes(spec, width, dim, mf_type)
    layers = flatten(init_shared(spec, width, dim, mf_type, np.random.default_rng(seed)), shapes)

    # consecutive learners share a block; one with many rows is cut across several
    numbered = number_rows(answers, keys, ["user_id", "item_id", "y"], "_row", None)
    answers = pin(numbered.select(
        *answers.columns, "_row", F.pmod(seeded_hash(seed, "step", "user_id", "item_id"), F.lit(steps_per_epoch)).alias("_step")))
    bucket = F.floor((F.col("_row") - 1) / _block_rows(answers.count(), spark.sparkContext.defaultParallelism, rows_per_bucket, steps_per_epoch)).cast("int")
    run_fields = [f for f in answers.schema.fields if f.name in keys]
    # one row for each run, such as a fold
    found = answers.groupBy(*keys).agg((F.max(bucket) + 1).alias("_blocks")).dropna().orderBy(*keys, "_blocks").collect()
    runs, firsts = [tuple(r[k] for k in keys) for r in found], np.cumsum([0, *[r["_blocks"] for r in found]]).tolist()
    n_blocks = firsts.pop()
    numbers = spark.createDataFrame([(*run, n, first) for n, (run, first) in enumerate(zip(runs, firsts))], T.StructType([
        *run_fields, T.StructField("_run", T.IntegerType()), T.StructField("_first", T.IntegerType())]))

    def in_runs(table: DataFrame) -> DataFrame:
        return table.join(F.broadcast(numbers), keys) if keys else table.withColumns({"_run": F.lit(0), "_first": F.lit(0)})

    users, items, sd = init_tables(spec, answers, keys, width, dim, seed, lists)

    def model_of(user_rows: DataFrame, item_rows: DataFrame, shared: dict, history: list) -> NeuralModel:
        return NeuralModel(kind, keys, width, dim, mf_type, user_rows, item_rows, lists, shared, sd, seed, history)

    if not runs:
        return model_of(users, items, {(): layers}, [])

    size = _entity_width(spec, width, dim)
    n_items = 0 if spec.by_concept else answers.select(*keys, "item_id").distinct().count()
    # a shard's values and moments take up to 64 MB
    shards = math.ceil(max(spark.sparkContext.defaultParallelism, n_items * size * 12 / (64 << 20)) / len(runs))
    placed = in_runs(answers).withColumn("_block", F.col("_first") + bucket).select("_run", "_block", "_step", "user_id", "item_id", "y")
    spans = placed.groupBy("_run", "user_id").agg(F.min("_block").alias("_from"), F.max("_block").alias("_to"))
    parameters = ["kind", "id", "concepts", "vec"]
    learners = in_runs(users).join(spans, ["_run", "user_id"]).select(
        "_run", "_from", "_to", F.lit("u").alias("kind"), F.col("user_id").alias("id"), "concepts", F.col("vec").cast("array<float>"),
        (F.col("_from") < F.col("_to")).alias("cut"))
    met = join_keys(placed.select("_block", "item_id").distinct(), lists.select("item_id", "concepts"), ["item_id"], "left").select(
        "_block", F.lit("i").alias("kind"), F.col("item_id").alias("id"), "concepts", F.array().cast("array<float>").alias("vec"), F.lit(False).alias("cut"))
    members = learners.select(F.explode(F.sequence("_from", "_to")).alias("_block"), *parameters, "cut").unionByName(met)
    common = in_runs(items).select("_run", F.lit("i").alias("kind"), F.col("item_id").alias("id"), "concepts",
                                   F.concat("vec", F.array("disc")).cast("array<float>").alias("vec")).unionByName(
        learners.where("cut").select("_run", *parameters))
    common = common.select((F.col("_run") * shards + F.pmod("id", F.lit(shards))).cast("int").alias("_shard"), *parameters)

    n_shards, keep = len(runs) * shards, StorageLevel.MEMORY_AND_DISK
    checkpoint_root(spark)
    blocks = _dealt(placed, "_block", n_blocks).union(_dealt(members, "_block", n_blocks)).mapPartitions(
        _new_block(spec, steps_per_epoch), True).persist(keep)
    links = blocks.mapPartitions(_links(steps_per_epoch, shards)).partitionBy(n_shards, _same_place)
    state = _dealt(common, "_shard", n_shards).union(links).mapPartitionsWithIndex(
        _new_shard(spec, layers.astype(np.float32), shards), True).persist(keep)
    del links

    def trained(history: list) -> NeuralModel:
        users = blocks.map(_own_learners).union(state.map(_shard_rows("u", shards)))
        items = _entity_table(spark, state.map(_shard_rows("i", shards)), keys, runs, "item_id", run_fields)
        pieces: dict = {}
        # the layers' size is that of the model, whatever the data
        for run, numbers, values in state.map(_shard_layers(shards)).collect():
            pieces.setdefault(runs[run], {}).update(_cut_pieces(numbers, values))
        shared = {run: np.concatenate([found[n] for n in sorted(found)]).astype(float) for run, found in pieces.items()}
        return model_of(_entity_table(spark, users, keys, runs, "user_id", run_fields),
                        items.withColumns({"vec": F.slice("vec", F.lit(1), F.size("vec") - 1), "disc": F.element_at("vec", -1)}), shared, history)

    metrics, held = {}, [blocks]
    for epoch in range(epochs):
        started = time.time()
        for step in range(steps_per_epoch):
            sent = state.mapPartitions(_send(step)).partitionBy(n_blocks, _same_place)
            learned = blocks.union(sent).mapPartitions(
                _learn(spec, shapes, shards, width, mf_type, dropout, lr, seed, epoch, step), True).persist(keep)
            blocks = learned.filter(lambda part: isinstance(part[1], _Block))
            # not by filter(): it keeps the partitioner, and as many shards as blocks would then pass for dealt already
            grads = learned.mapPartitions(_gradients_only).partitionBy(n_shards, _same_place)
            held.append(state)
            state = state.union(grads).mapPartitions(_move(lr, layer_lr), True).persist(keep)
            if step == steps_per_epoch - 1:
                # cut the lineage once an epoch
                state.checkpoint()
                blocks.checkpoint()
                blocks.count()
            state.count()
            for old in held:
                old.unpersist()
            held = [learned]
        # what the last step left refers to all steps of the epoch, whose files would stay; new handles refer to the checkpoints only
        for old in (learned, state):
            old.unpersist()
        blocks, state, held = spark.sparkContext.union([blocks]), spark.sparkContext.union([state]), []
        del learned, sent, grads, old
        release(spark)
        LOG.info("%s epoch %d: %.1f s", kind, epoch, time.time() - started)
        if monitor is not None:
            scored = predict(trained([]), monitor.select(*keys, "user_id", "item_id", F.col("y").alias("score")))
            for r in evaluate(scored, keys, "score", "p").collect():
                metrics[(epoch, *(r[k] for k in keys))] = r
    losses = np.zeros((epochs, len(runs), 2))
    # one row per block, with a sum for each epoch
    for _, run, sums in sorted(blocks.map(lambda part: (part[0], part[1].run, part[1].losses)).collect(), key=lambda row: row[0]):
        for epoch, both in sums.items():
            losses[epoch, run] += both
    history = []
    for epoch in range(epochs):
        for run, (loss, count) in zip(runs, losses[epoch]):
            found = metrics.get((epoch, *run))
            history.append(dict(zip(keys, run)) | {"epoch": epoch, "loss": float(loss / count)}
                           | {name: found[name] if found else None for name in ("acc", "auc", "mae", "rmse")})
    model = trained(history)
    for old in [*held, state]:
        old.unpersist()
    return model


def _predict_kernel(spec: Spec, shapes, shared: dict, keys: list[str], width: int, mf_type: str):
    def run(batches):
        params = {rk: unflatten(flat, shapes) for rk, flat in shared.items()}
        for pdf in batches:
            if pdf.empty:
                continue
            out = np.zeros(len(pdf))
            groups = pdf.groupby(keys, sort=False).indices if keys else {(): np.arange(len(pdf))}
            for rk, idx in groups.items():
                P = params[rk if isinstance(rk, tuple) else (rk,)]
                # the second hidden layer of ncf2 holds a vector for each answer and concept
                for part in np.array_split(idx, math.ceil(len(idx) / 256)):
                    sub = pdf.iloc[part]
                    if spec.by_concept:
                        places = _places(sub["concepts"])
                        U, V = (_spread(np.concatenate(sub[vec].to_list()), places, len(sub), width) for vec in ("uvec", "ivec"))
                    else:
                        U, V = (np.stack(sub[vec].to_numpy()) for vec in ("uvec", "ivec"))
                    logit, _ = forward(spec, P, U, V, sub["disc"].to_numpy(dtype=float),
                                       _concept_mask(spec, sub["concepts"].to_list(), width), mf_type)
                    out[part] = _sig(logit)
            res = pdf.drop(columns=["uvec", "ivec", "disc", "concepts"])
            res["p"] = out
            yield res
    return run


def predict(model: NeuralModel, pairs: DataFrame) -> DataFrame:
    """Probability of a right answer for each (keys, user_id, item_id); no pair is dropped.

    Ids the model has not trained are scored from their seeded initial
    values and flagged ``is_cold``.
    """
    keys, spec = model.keys, model.spec
    places = _all_places(_entity_width(spec, model.width, model.dim))
    u = model.user_rows.select(*keys, "user_id", F.col("concepts").alias("_met"), F.col("vec").cast("array<float>").alias("_uvec"))
    i = model.item_rows.select(*keys, "item_id", F.col("concepts").alias("_own"), F.col("vec").cast("array<float>").alias("_ivec"), F.col("disc").alias("_disc"))
    # learners may have values at very many concepts, of which a pair needs those of its item; they come last, so that no shuffle takes them along
    scored = join_keys(pairs.join(i, [*keys, "item_id"], "left"), model.item_lists.select("item_id", "concepts"), ["item_id"], "left")
    scored = scored.join(u, [*keys, "user_id"], "left")
    if spec.by_concept:
        places = F.coalesce("concepts", F.array().cast("array<int>"))
        uvec, ivec = model.values("user", places, F.col("_met"), F.col("_uvec")), model.values("item", places, F.col("_own"), F.col("_ivec"))
    else:
        uvec, ivec = (F.coalesce(vec, _init_vec(model.seed, side, [f"{side}_id"], places, model.init_sd[side]))
                      for side, vec in (("user", "_uvec"), ("item", "_ivec")))
    cold = F.col("_uvec").isNull() | F.col("_ivec").isNull()
    scored = scored.withColumn("is_cold", cold).select(
        *pairs.columns, "is_cold", uvec.alias("uvec"), ivec.alias("ivec"),
        F.coalesce("_disc", F.lit(model.init_sd["disc"]) * seeded_normal(model.seed, "disc", "item_id")).alias("disc"),
        F.col("concepts"))
    out_schema = T.StructType([f for f in scored.schema.fields if f.name not in ("uvec", "ivec", "disc", "concepts")]
                              + [T.StructField("p", T.DoubleType())])
    kernel = _predict_kernel(spec, model.shapes(), model.shared, keys, model.width, model.mf_type)
    ensure_importable(pairs.sparkSession)
    return scored.mapInPandas(kernel, out_schema)


def training_history(model: NeuralModel) -> DataFrame:
    """Per epoch: mean batch loss and acc, auc, mae, rmse on the monitored part."""
    spark = model.users.sparkSession
    key_fields = [f for f in model.users.schema.fields if f.name in model.keys]
    schema = T.StructType(key_fields + [T.StructField(n, t) for n, t in [
        ("epoch", T.IntegerType()), ("loss", T.DoubleType()), ("acc", T.DoubleType()), ("auc", T.DoubleType()),
        ("mae", T.DoubleType()), ("rmse", T.DoubleType())]])
    rows = [tuple(h[f.name] for f in schema.fields) for h in model.history]
    return spark.createDataFrame(rows, schema)


def shared_table(model: NeuralModel) -> DataFrame:
    """The shared layers (and concept vectors) of every run as one row ``(keys, weights)``, for storage."""
    key_fields = [f for f in model.users.schema.fields if f.name in model.keys]
    schema = T.StructType(key_fields + [T.StructField("weights", T.BinaryType())])
    rows = [(*run_key, bytearray(flat.astype("<f8").tobytes())) for run_key, flat in model.shared.items()]
    return model.users.sparkSession.createDataFrame(rows, schema)


def shared_layers(table: DataFrame, keys: list[str]) -> dict:
    """The layers in a ``shared_table``, ready to score with."""
    return {tuple(r[k] for k in keys): np.frombuffer(r["weights"], "<f8") for r in table.collect()}


CONCEPT_BLOCK = 1000


def concept_factors(entities: DataFrame, concepts: DataFrame, id_col: str, mf_type: str = "mf",
                    head: dict | None = None) -> DataFrame:
    """Proficiency of every entity on every concept, tested or not: sigmoid of the interaction
    of the entity vector with the concept vector.  ``mf`` is the inner product; ``gmf`` and
    ``ncf1`` use a linear head ``head = {"w": [...], "b": float}``; ``ncf2`` has an inner layer
    before it, ``W`` (one list of weights per unit) and ``b1``.

    Concepts are dealt to blocks of about ``CONCEPT_BLOCK``, and each entity meets every
    block once, so any number of concepts will do.
    """
    blocks = max(-(-concepts.count() // CONCEPT_BLOCK), 1)
    grouped = concepts.groupBy(F.pmod(F.xxhash64("concept_id"), F.lit(blocks)).cast("int").alias("_block")).agg(
        F.collect_list(F.struct("concept_id", F.col("vec").alias("_cvec"))).alias("_concepts"))
    placed = entities.select(id_col, F.col("vec").alias("_evec"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"))
    # up to so many blocks are broadcast: 100 of 1,000 vectors of 20 numbers take 16 MB
    pairs = join_keys(placed, grouped, ["_block"], "inner", n_keys=blocks, limit=100).select(id_col, "_evec", F.inline("_concepts"))

    def sigmoid(x):
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))

    def dot(a, b):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)

    if mf_type == "mf":
        z = dot(F.col("_evec"), F.col("_cvec"))
    elif mf_type == "gmf":
        w = F.array(*[F.lit(float(x)) for x in head["w"]])
        z = dot(F.zip_with("_evec", "_cvec", lambda x, y: x * y), w) + F.lit(float(head["b"]))
    elif mf_type == "ncf1":
        w = F.array(*[F.lit(float(x)) for x in head["w"]])
        z = dot(F.concat("_evec", "_cvec"), w) + F.lit(float(head["b"]))
    elif mf_type == "ncf2":
        both = F.concat("_evec", "_cvec")
        units = [sigmoid(dot(both, F.array(*[F.lit(float(x)) for x in row])) + F.lit(float(b))) for row, b in zip(head["W"], head["b1"])]
        z = reduce(operator.add, [unit * F.lit(float(w)) for unit, w in zip(units, head["w"])]) + F.lit(float(head["b"]))
    else:
        raise ValueError(f"mf_type must be one of {MF_TYPES}")
    return pairs.select(id_col, "concept_id", sigmoid(z).alias("proficiency"))


def _diagnosis_kernel(model: NeuralModel):
    params = {rk: unflatten(flat, model.shapes()) for rk, flat in model.shared.items()}
    keys, mf_type = model.keys, model.mf_type

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            groups = pdf.groupby(keys, sort=False).indices if keys else {(): np.arange(len(pdf))}
            for rk, idx in groups.items():
                rk = rk if isinstance(rk, tuple) else (rk,)
                sub = pdf.iloc[idx]
                z, _ = factor_forward(np.stack(sub["vec"].to_numpy()), params[rk], "su", mf_type)
                prof = _sig(z)
                n, k = prof.shape
                out = pd.DataFrame({c: np.repeat(sub[c].to_numpy(), k) for c in [*keys, "user_id"]})
                out["concept_id"] = np.tile(np.arange(k, dtype=np.int32), n)
                out["proficiency"] = prof.ravel()
                yield out
    return run


def diagnosis(model: NeuralModel) -> DataFrame:
    """Per-concept proficiency of every trained learner: sigmoid of the embedding for NCDM
    and CAKE, the learner's interaction with each concept vector for KaNCD."""
    keys = model.keys
    if not model.spec.latent:
        return model.users.select(*keys, "user_id", F.posexplode("vec").alias("concept_id", "_v")).select(
            *keys, "user_id", F.col("concept_id").cast("int").alias("concept_id"),
            (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_v")))).alias("proficiency"))
    ensure_importable(model.users.sparkSession)
    key_fields = [f for f in model.users.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [T.StructField("user_id", T.LongType()),
                                        T.StructField("concept_id", T.IntegerType()),
                                        T.StructField("proficiency", T.DoubleType())])
    return model.users.select(*keys, "user_id", "vec").mapInPandas(_diagnosis_kernel(model), schema)
