"""Item response theory kept up to date while answers arrive in deliveries, such as one a month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proficio.operators.irt import IRTModel, irt_fit, irt_predict
from proficio.session import pin
from proficio.sources.model_store import load_or_fit
from proficio.sources.store import data_tag


def predict_then_refit(answers: DataFrame, delivery: str, folder: str, **fit_args) -> DataFrame:
    """Predict each delivery with the model of all earlier ones, then add its answers and refit from the current parameters.

    ``answers`` has ``user_id``, ``item_id``, ``y`` and the column ``delivery``, whose values are few and in order of time.
    Returns the answers of all deliveries but the first with their predicted ``p``; learners and items
    without an earlier answer are predicted too and flagged ``is_cold``.

    Below ``folder`` one model is stored for each delivery, under a name that holds the checksum of the answers
    it has seen.  A job that was stopped and starts again loads them and goes on with the first delivery that has none; a late
    change to an old delivery refits it and all later ones.
    """
    spark = answers.sparkSession
    answers = pin(answers.where(F.col(delivery).isNotNull()).select("user_id", "item_id", "y", delivery))
    model: IRTModel | None = None
    predicted, seen = [answers.limit(0).withColumns({"p": F.lit(None).cast("double"), "is_cold": F.lit(None).cast("boolean")})], []
    for value in sorted(r[0] for r in answers.select(delivery).distinct().collect()):
        new = answers.where(F.col(delivery) == F.lit(value))
        if model is not None:
            predicted.append(pin(irt_predict(new, model).select(*answers.columns, "p", "is_cold")))
        seen.append(data_tag(new))

        def refit(last: IRTModel | None = model, value=value) -> IRTModel:
            start = dict(init=last.items, prior=last.prior, grid=last.grid) if last else {}
            return irt_fit(answers.where(F.col(delivery) <= F.lit(value)).drop(delivery), **start, **fit_args)
        model, _ = load_or_fit(spark, folder, {"delivery": str(value), "answers": list(seen)} | fit_args, refit)
    return reduce(DataFrame.unionByName, predicted)
