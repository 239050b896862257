import numpy as np

from proficio.llm.quality import class_prior, fit_quality, minimise_risk, text_features


def invented_texts(seed, n, good_share):
    """Sentences against shouted repetition; all words are invented."""
    rng = np.random.default_rng(seed)
    words = ["".join(rng.permutation(list("aeioulrnst"))[:n]) for rng in [np.random.default_rng(0)] for n in rng.integers(2, 9, 500)]
    rows = []
    for i in range(n):
        good = bool(rng.random() < good_share)
        body = rng.choice(words, rng.integers(20, 120))
        rows.append((i + seed * 100000, " ".join(body) + "." if good else "!! ".join(w.upper() for w in body), good))
    return rows


def test_prior_and_risk_from_positives_only():
    x = np.array([text_features(t) for _, t, _ in invented_texts(1, 1600, 1.0)])
    rows = invented_texts(2, 1600, 0.7)
    u = np.array([text_features(t) for _, t, _ in rows])
    prior = class_prior(x, u)
    assert 0.6 < prior < 0.75
    good = np.array([g for *_, g in rows])
    assert ((u @ minimise_risk(x, u, prior) > 0) == good).mean() > 0.97


def test_held_out_accuracy_and_odd_rows(spark):
    rows = invented_texts(3, 1500, 0.8)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    trusted = spark.createDataFrame([(i,) for i, _, g in rows[:700] if g] + [(None,), (10 ** 9,), (rows[0][0],)], "doc_id long")
    model = fit_quality(docs, trusted, sample_rows=500)
    fresh = invented_texts(4, 400, 0.5)
    test = spark.createDataFrame([(i, t) for i, t, _ in fresh] + [(-1, None), (-2, ""), (None, "a " * 300000)], "doc_id long, text string")
    scores = test.select("doc_id", model.score(test.text).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores)
    got = {r.doc_id: r.s for r in scores}
    assert got[-1] == got[-2]
    assert np.mean([(got[i] > 0.5) == good for i, _, good in fresh]) > 0.97


def test_without_trusted_texts_every_score_is_one_half(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for some in (docs, docs.limit(0)):
        model = fit_quality(some, spark.createDataFrame([], "doc_id long"))
        assert {r[0] for r in docs.select(model.score(docs.text)).collect()} == {0.5}
