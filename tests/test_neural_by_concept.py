"""NCDM trains and stores the values of learners and items at their concepts only; the model equals one trained with whole vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from proficio.operators import neural


def test_values_at_met_concepts_give_the_model_of_whole_vectors(spark):
    width, n_users, n_items, lr = 40, 6, 8, 0.1
    rng = np.random.default_rng(2)
    # the last item has no concept, and the last learner answers that item only
    concepts = {i: sorted({i, (3 * i + 1) % width}) for i in range(n_items - 2)} | {n_items - 2: [width - 1], n_items - 1: []}
    rows = [(u, i, int(rng.random() < 0.5)) for u in range(n_users - 1) for i in range(n_items) if rng.random() < 0.6]
    rows.append((n_users - 1, n_items - 1, 1))
    train = spark.createDataFrame(rows, "user_id long, item_id long, y int")
    q = spark.createDataFrame([(i, c) for i, known in concepts.items() for c in known], "item_id long, concept_id int")
    model = neural.fit("NCDM", train, q, epochs=1, steps_per_epoch=1, dropout=0.0, lr=lr)

    spec = neural.SPECS["NCDM"]
    users, items, _ = neural.init_tables(spec, train, [], width, 20, neural.SEED)
    start_u, start_i = ({r[0]: r for r in table.collect()} for table in (users, items))
    layers = neural.init_shared(spec, width, 20, "gmf", np.random.default_rng(neural.SEED))
    mask = np.array([[float(k in concepts[i]) for k in range(width)] for _, i, _ in rows])
    U, V = np.array([start_u[u].vec for u, _, _ in rows]), np.array([start_i[i].vec for _, i, _ in rows])
    disc, y = np.array([start_i[i].disc for _, i, _ in rows]), np.array([y for _, _, y in rows], float)
    logit, cache = neural.forward(spec, layers, U, V, disc, mask, "gmf")
    _, dU, dV, dd = neural.backward(spec, layers, U, V, disc, mask, y, logit, cache, "gmf")

    def moved(start, grads):
        total = np.sum(grads, axis=0) * len(rows)
        return start - lr * total / (np.abs(total) + neural.ADAM_EPS)

    got_users, got_items = {r.user_id: r.vec for r in model.users.collect()}, {r.item_id: r for r in model.items.collect()}
    assert len(got_users) == n_users and set(got_items) == {i for _, i, _ in rows}
    for u, vec in got_users.items():
        assert vec == pytest.approx(moved(start_u[u].vec, [g for g, row in zip(dU, rows) if row[0] == u]), abs=1e-3)
    for i, row in got_items.items():
        mine = [k for k, answer in enumerate(rows) if answer[1] == i]
        assert row.vec == pytest.approx(moved(start_i[i].vec, dV[mine]), abs=1e-3)
        assert row.disc == pytest.approx(moved(start_i[i].disc, dd[mine]), abs=1e-3)
    for r in model.user_rows.collect():
        assert list(r.concepts) == sorted({k for u, i, _ in rows if u == r.user_id for k in concepts[i]}) and len(r.vec) == len(r.concepts)

    # scores agree with the whole vectors, for concepts new to the learner and for ids without any answer too
    pairs = spark.range(n_users).select(F.col("id").alias("user_id")).crossJoin(spark.range(n_items + 1).select(F.col("id").alias("item_id")))
    scored = {(r.user_id, r.item_id): r for r in neural.predict(model, pairs).collect()}
    assert len(scored) == n_users * (n_items + 1)
    P = neural.unflatten(model.shared[()], model.shapes())
    for (u, i), r in scored.items():
        assert r.is_cold == (i not in got_items)
        if not r.is_cold:
            whole = np.array([float(k in concepts[i]) for k in range(width)])[None, :]
            logit, _ = neural.forward(spec, P, np.array([got_users[u]]), np.array([got_items[i].vec]), np.array([got_items[i].disc]), whole, "gmf")
            assert r.p == pytest.approx(1 / (1 + np.exp(-logit[0])), abs=1e-6)


def test_learners_values_meet_the_pairs_last(spark, capsys):
    train = spark.createDataFrame([(u, i, (u + i) % 2) for u in range(4) for i in range(6)], "user_id long, item_id long, y int")
    q = spark.createDataFrame([(i, i) for i in range(6)], "item_id long, concept_id int")
    model = neural.fit("NCDM", train, q, epochs=1, steps_per_epoch=1)
    neural.predict(model, train.select("user_id", "item_id")).explain()
    # the plan starts with what runs last
    last = next(line for line in capsys.readouterr().out.splitlines() if "Join" in line)
    assert "user_id" in last and "item_id" not in last
