"""Text quality from trusted positives and unlabelled text.

Good texts are easy to vouch for; a sample of all the ways to be bad is not.
The classifier therefore learns from trusted good documents and from
unlabelled ones, of which an estimated share is good as well: it minimises the
non-negative, unbiased risk of positive-unlabelled learning.

Fitting uses a bounded, reproducible sample on the driver.  Scoring covers
every whole text, batch by batch on the executors, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from proficio.functions.columns import seeded_hash
from proficio.session import ensure_importable

_BUCKETS = 1024
_PART = 1 << 20  # bytes whose pairs are counted at once


def text_features(text: str | None) -> np.ndarray:
    """Features of a text: root shares of hashed byte pairs, repeated and distinct words, word length, size and a constant.

    They show how a text is written (case, punctuation, markup, repetition),
    not what it is about, and need no vocabulary of a language.
    """
    raw = (text or "").encode("utf-8", "replace")
    data = np.frombuffer(raw, np.uint8)
    pairs = np.zeros(_BUCKETS)
    for start in range(0, len(data) - 1, _PART):
        part = data[start:start + _PART + 1].astype(np.uint32)
        pairs += np.bincount((part[:-1] * 2654435 + part[1:] * 40503 >> 5) % _BUCKETS, minlength=_BUCKETS)
    words = raw.split()
    n = max(1, len(words))
    again = sum(map(eq, words, words[1:])) / n
    rest = [again, np.sqrt(again), len(set(words)) / n, min(len(raw) / n / 10, 3.0), np.log1p(len(raw)) / 10, 1.0]
    return np.r_[np.sqrt(pairs / max(1, len(data) - 1)) * 3, rest].astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def minimise_risk(trusted: np.ndarray, unlabelled: np.ndarray, prior: float,
                  steps: int = 400, rate: float = 0.05, decay: float = 3e-4) -> np.ndarray:
    """Weights of a linear model that minimise the non-negative unbiased risk with logistic loss.

    The loss of negatives is not observed; it is the unlabelled texts' loss
    as negatives less the share ``prior`` that good texts cause.  Where this
    difference falls below zero the model has begun to memorise, and the step
    goes against its gradient instead.
    """
    w, m, v = np.zeros((3, trusted.shape[1]), np.float32)
    for step in range(1, steps + 1):
        p, u = _sigmoid(trusted @ w), _sigmoid(unlabelled @ w)
        as_negative = u @ unlabelled / len(u) - prior * (p @ trusted) / len(p)
        loss = np.logaddexp(0, unlabelled @ w).mean() - prior * np.logaddexp(0, trusted @ w).mean()
        slope = (prior * ((p - 1) @ trusted) / len(p) + as_negative if loss >= 0 else -as_negative) + decay * w
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope ** 2
        w = (w - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return w


def class_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled, from scores of texts not used to fit them.

    Above a threshold that only good texts pass, the unlabelled share is
    the good texts' share times the prior, so the prior is the lowest ratio of
    the two over all thresholds, with a margin for chance.  The result is the
    lower end of that estimate (two standard errors): a prior that is too high
    would call everything good.
    """
    half = minimise_risk(trusted[::2], unlabelled[::2], 0.5)
    p, u = np.sort(trusted[1::2] @ half), np.sort(unlabelled[1::2] @ half)
    if not len(p) or not len(u):
        return 0.5
    above_p = 1 - np.arange(len(p)) / len(p)
    above_u = 1 - np.searchsorted(u, p) / len(u)
    margin = np.sqrt(np.log(20) / 2) * (1 / np.sqrt(len(u)) + 1 / np.sqrt(len(p)))
    best = np.argmin((above_u + margin) / above_p)
    share = min(1.0, above_u[best] / above_p[best])
    return float(np.clip(share - 2 * np.sqrt(share * (1 - share) / len(u)), 0.05, 0.99))


@dataclass(frozen=True)
class QualityModel:
    """Weights over ``text_features`` and the class prior they were fitted with."""

    weights: np.ndarray
    prior: float

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that a text is good; null and empty texts get that of an empty text."""
        weights = self.weights

        @arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            return pa.array([float(_sigmoid(text_features(t.as_py()) @ weights)) for t in texts], pa.float64())
        return scores(text)


def fit_quality(docs: DataFrame, trusted_ids: DataFrame, sample_rows: int = 4000, seed: int = 7,
                id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit on at most ``sample_rows`` trusted and ``sample_rows`` unlabelled documents, drawn by a hash of the id.

    ``trusted_ids`` names good documents by ``id_col``; all rows of ``docs``
    count as unlabelled.  Rows without an id are not drawn.  Without any
    trusted or any unlabelled text every score is one half.
    """
    ensure_importable(docs.sparkSession)

    def draw(ids: DataFrame, trusted: int) -> DataFrame:
        ids = ids.select(F.col(id_col).alias("id")).where("id IS NOT NULL").distinct()
        return ids.orderBy(seeded_hash(seed, "quality", "id"), "id").limit(sample_rows).withColumn("trusted", F.lit(trusted))

    @arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t.as_py()).tobytes() for t in texts], pa.binary())

    drawn = draw(trusted_ids, 1).union(draw(docs, 0))  # at most 2 * sample_rows ids
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).join(F.broadcast(drawn), "id").select(
        "trusted", "id", features("body").alias("x")).orderBy("trusted", "id").toArrow()
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(-1, _BUCKETS + 6)
    trusted = rows["trusted"].to_numpy() == 1
    if trusted.all() or not trusted.any():
        return QualityModel(np.zeros(x.shape[1]), 0.5)
    prior = class_prior(x[trusted], x[~trusted])
    return QualityModel(minimise_risk(x[trusted], x[~trusted], prior), prior)
