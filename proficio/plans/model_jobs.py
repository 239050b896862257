"""Model jobs over the prepared multi-skill answer log: cross-validation of each model."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from proficio.plans import prepare
from proficio.plans.cross_validation import Store, cross_validate, held_out_predictions
from proficio.plans.prepare_jobs import multi_skill
from proficio.session import pin, store_root
from proficio.sources.store import data_tag, settings_tag
from proficio.sources.tables import read_table


def _prepared(spark: SparkSession, data_dir: str, settings: prepare.Settings | None = None):
    prepared = prepare.prepare_multi_skill(read_table(spark, data_dir, "answer_log"), settings)
    return pin(prepared.responses.select("user_id", "item_id", "score")), prepared


# The models compared, with their settings.
MODELS = {"IRT": {}, "NCDM": {}, "KaNCD": {"dim": 20, "mf_type": "gmf"}, "CAKE": {}}


def _fit_inputs(spark: SparkSession, data_dir: str, kind: str) -> tuple[DataFrame, dict]:
    """The stored prepared log, and what ``kind`` needs besides it, with models and ledger kept beside the log."""
    prepared = multi_skill(spark, data_dir)
    responses = prepared.responses.select("user_id", "item_id", "score")
    # the ledger tells versions of the data set apart
    inputs = {"store": Store(f"{store_root(spark)}/runs", f"answer_log-{settings_tag({'data': data_tag(responses)})}")} | MODELS[kind]
    if kind != "IRT":
        inputs["item_concepts"] = prepared.item_concepts
    if kind == "CAKE":
        inputs["n_concepts"] = max(_q_concept_count(spark, data_dir), 1)
    return responses, inputs


def _cross_validate(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    responses, inputs = _fit_inputs(spark, data_dir, kind)
    return cross_validate(responses, kind, **inputs)


def irt_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold IRT evaluation: one metrics row per fold."""
    return _cross_validate(spark, data_dir, "IRT")


def _q_concept_count(spark: SparkSession, data_dir: str) -> int:
    """Distinct concepts that some problem of the multi-skill log keeps."""
    from proficio.operators.qmatrix import q_from_delimited
    q, _ = q_from_delimited(read_table(spark, data_dir, "answer_log"), "problem_id", "list_skill_ids")
    return q.select("concept_id").distinct().count()


def ncdm_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold NCDM evaluation with the concept mask: one metrics row per fold."""
    return _cross_validate(spark, data_dir, "NCDM")


def kancd_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold KaNCD evaluation (20 latent dimensions, gmf interaction)."""
    return _cross_validate(spark, data_dir, "KaNCD")


def cake_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold CAKE evaluation without concept labels."""
    return _cross_validate(spark, data_dir, "CAKE")


def quality_by_concept(predictions: DataFrame, item_concepts: DataFrame) -> DataFrame:
    """How well ``predictions(model, item_id, score, p)`` fit the answers, per model and concept.

    An answer counts fully for each concept of its item, and not at all without one.
    """
    from pyspark.sql import functions as F

    from proficio.functions.joins import join_keys
    from proficio.operators.metrics import evaluate
    rows = pin(join_keys(predictions.select("model", "item_id", "score", "p"), item_concepts.distinct(), ["item_id"], "inner"))
    by = ["model", "concept_id"]
    return evaluate(rows, by, "score", "p").join(rows.groupBy(*by).agg(F.sum("score").alias("n_right")), by).select(
        *by, F.col("n").alias("n_answers"), F.col("n_right").cast("long").alias("n_right"), "acc", "auc", "mae", "rmse")


def concept_prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each concept, how well each cross-validated model predicts the answers that its training left out."""
    from pyspark.sql import functions as F
    predictions = []
    for kind in MODELS:
        responses, inputs = _fit_inputs(spark, data_dir, kind)
        predictions.append(held_out_predictions(responses, kind, **inputs).select("item_id", "score", "p", F.lit(kind).alias("model")))
    prepared = multi_skill(spark, data_dir)
    names = prepared.keys["skills"].select(F.col("dense_id").cast("int").alias("concept_id"), F.col("raw_id").alias("token"))
    found = quality_by_concept(reduce(DataFrame.unionByName, predictions), prepared.item_concepts)
    return found.join(names, "concept_id").select(
        "model", "concept_id", "token", "n_answers", "n_right", "acc", "auc", "mae", "rmse")


def mark_best(runs: DataFrame, choice: str) -> DataFrame:
    """``runs`` with ``best``: true on all rows of each ``choice`` whose mean auc is the highest; nulls are ignored."""
    from pyspark.sql import functions as F

    means = runs.groupBy(choice).agg(F.avg("auc").alias("_mean"))
    highest = means.agg(F.max("_mean")).first()[0]
    best = F.coalesce(F.col("_mean") == F.lit(highest).cast("double"), F.lit(False))
    return runs.join(means.select(choice, best.alias("best")), choice)


def kancd_form_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold KaNCD evaluation with each interaction form, the one that predicts best marked."""
    from pyspark.sql import functions as F

    from proficio.operators.neural import MF_TYPES
    from proficio.operators.splits import build_split
    from proficio.plans.cross_validation import evaluate_runs
    prepared = multi_skill(spark, data_dir)
    split = pin(build_split(prepared.responses.select("user_id", "item_id", "score"), "basic"))
    runs = [evaluate_runs("KaNCD", split, ["fold_n"], prepared.item_concepts, dim=20, mf_type=form)[0].withColumn("form", F.lit(form))
            for form in MF_TYPES]
    return mark_best(pin(reduce(DataFrame.unionByName, runs)), "form").select(
        "form", "fold_n", "n_valid", "acc", "auc", "mae", "rmse", "best")


def irt_dimension_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold evaluation of item response theory with one, two and three abilities per learner, the number that predicts best marked."""
    from pyspark.sql import functions as F

    from proficio.operators.irt_dimensions import fit_abilities, predict_abilities
    from proficio.operators.metrics import evaluate
    from proficio.operators.splits import build_split
    split = pin(build_split(multi_skill(spark, data_dir).responses.select("user_id", "item_id", "score"), "basic"))
    train, _, valid = _parts(split)
    runs = [evaluate(predict_abilities(valid, fit_abilities(train, dims, ["fold_n"])), ["fold_n"], "score", "p").withColumn("dims", F.lit(dims))
            for dims in (1, 2, 3)]
    return mark_best(pin(reduce(DataFrame.unionByName, runs)), "dims").select(
        "dims", "fold_n", F.col("n").alias("n_valid"), "acc", "auc", "mae", "rmse", "best")


# ---------------------------------------------------------------- single-fold fits and scoring

def _fold_zero(spark: SparkSession, data_dir: str):
    """Prepared multi-skill responses split by the basic design, fold 0 only, plus the prepared tables."""
    from pyspark.sql import functions as F

    from proficio.operators.splits import build_split
    responses, prepared = _prepared(spark, data_dir)
    split = pin(build_split(responses, "basic").where(F.col("fold_n") == 0))
    return split, prepared


def _parts(split: DataFrame):
    from pyspark.sql import functions as F
    train = split.where(F.col("part") == "train").select("fold_n", "user_id", "item_id", F.col("score").alias("y"))
    test = split.where(F.col("part") == "test").select("fold_n", "user_id", "item_id", F.col("score").alias("y"))
    valid = split.where(F.col("part") == "valid").select("fold_n", "user_id", "item_id", "score")
    return train, test, valid


def _neural_fold_zero(spark: SparkSession, data_dir: str, kind: str, **fit_args):
    from proficio.operators import neural
    split, prepared = _fold_zero(spark, data_dir)
    train, test, valid = _parts(split)
    n_concepts = max(_q_concept_count(spark, data_dir), 1) if kind == "CAKE" else None
    model = neural.fit(kind, train, pin(prepared.item_concepts), ["fold_n"], monitor=test,
                       n_concepts=n_concepts, **fit_args)
    return model, valid, prepared


def score_pairs(responses: DataFrame, pairs: DataFrame, item_concepts: DataFrame, n_concepts: int, folder: str, **fit_args) -> DataFrame:
    """Train the three neural models on all ``responses``, store them below ``folder``, and score ``pairs`` twice:
    with the model at hand (``p_trained``), and with the one that a second request gets (``p_reloaded``, ``reused``).

    Both tables have ``user_id`` and ``item_id``; ids without a response are scored from
    initial values and flagged ``is_cold``.  Without any response there is nothing to return.
    """
    from pyspark.sql import functions as F

    from proficio.operators import neural
    from proficio.sources.model_store import load_or_fit
    spark = responses.sparkSession
    train = responses.select("user_id", "item_id", F.col("score").alias("y"))
    data = data_tag(train, item_concepts)
    pairs = pairs.where(F.lit(not train.isEmpty()))
    scored = []
    for kind in neural.SPECS:
        run = {"model": kind, "data": data, "n_concepts": n_concepts} | fit_args

        def fit():
            return neural.fit(kind, train, item_concepts, n_concepts=n_concepts, **fit_args)
        trained, _ = load_or_fit(spark, folder, run, fit)
        stored, reused = load_or_fit(spark, folder, run, fit)
        first = neural.predict(trained, pairs).drop("is_cold").withColumnRenamed("p", "p_trained")
        scored.append(neural.predict(stored, first).withColumnRenamed("p", "p_reloaded").withColumns(
            {"model": F.lit(kind), "reused": F.lit(reused)}))
    return reduce(DataFrame.unionByName, scored)


def score_live_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every learner-problem pair of the live feed scored by the three neural models, trained once on the
    prepared log, stored, and loaded again."""
    from pyspark.sql import functions as F

    from proficio.operators.encode import apply_keys
    from proficio.session import scratch_folder
    prepared = multi_skill(spark, data_dir)
    pairs = read_table(spark, data_dir, "live_answers").select("user_id", "problem_id").distinct().select(
        F.col("user_id").alias("raw_user_id"), F.col("problem_id").alias("raw_item_id"))
    for side in ("user", "item"):
        pairs = apply_keys(pairs, f"raw_{side}_id", prepared.keys[f"{side}s"], out_col=f"{side}_id", how="left")
        # ids that preparation dropped get numbers of their own, below zero
        pairs = pairs.withColumn(f"{side}_id", F.coalesce(f"{side}_id", -1 - F.col(f"raw_{side}_id")))
    concepts = max(_q_concept_count(spark, data_dir), 1)
    scored = score_pairs(prepared.responses, pin(pairs), prepared.item_concepts, concepts, scratch_folder(spark, "scoring"))
    return scored.select("model", F.col("raw_user_id").alias("user_id"), F.col("raw_item_id").alias("problem_id"),
                         "is_cold", "p_trained", "p_reloaded", "reused")


def neural_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and value summaries of NCDM's seeded starting tables: users, items and shared layers."""
    from pyspark.sql import functions as F

    from proficio.operators import neural
    split, prepared = _fold_zero(spark, data_dir)
    train, _, _ = _parts(split)
    q = pin(prepared.item_concepts)
    width = int(q.agg(F.max("concept_id")).first()[0] or 0) + 1
    users, items, _ = neural.init_tables(neural.SPECS["NCDM"], train, ["fold_n"], width, 20, neural.SEED)
    rng = np.random.default_rng(neural.SEED)
    shared = neural.init_shared(neural.SPECS["NCDM"], width, 20, "gmf", rng)

    def summary(df, name, col):
        vals = df.select(F.explode(col).alias("x"))
        return vals.agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("n_values"),
                        F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"))
    rows = [(n, int(a.size), float(a.mean()), float(a.std())) for n, a in shared.items()]
    layers = spark.createDataFrame(rows, "table string, n_values long, mean double, sd double")
    return summary(users, "users", "vec").unionByName(summary(items, "items", "vec")).unionByName(
        summary(items, "item_disc", F.array("disc"))).unionByName(layers)


def ncdm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NCDM trained on fold 0's train part: each learner's fitted proficiency embedding."""
    model, _, _ = _neural_fold_zero(spark, data_dir, "NCDM")
    return model.users.select("fold_n", "user_id", "vec")


def kancd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """KaNCD (gmf interaction, 20 latent dimensions) trained on fold 0: learner latent vectors."""
    model, _, _ = _neural_fold_zero(spark, data_dir, "KaNCD", dim=20, mf_type="gmf")
    return model.users.select("fold_n", "user_id", "vec")


def cake_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """CAKE trained on fold 0 without concept labels: learner embeddings."""
    model, _, _ = _neural_fold_zero(spark, data_dir, "CAKE")
    return model.users.select("fold_n", "user_id", "vec")


def _neural_predict(spark: SparkSession, data_dir: str, kind: str, **fit_args) -> DataFrame:
    from proficio.operators import neural
    model, valid, _ = _neural_fold_zero(spark, data_dir, kind, **fit_args)
    return neural.predict(model, valid).select("user_id", "item_id", "score", "p", "is_cold")


def ncdm_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold 0 valid pairs scored by NCDM trained on fold 0's train part."""
    return _neural_predict(spark, data_dir, "NCDM")


def kancd_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold 0 valid pairs scored by KaNCD trained on fold 0's train part."""
    return _neural_predict(spark, data_dir, "KaNCD", dim=20, mf_type="gmf")


def cake_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold 0 valid pairs scored by CAKE trained on fold 0's train part."""
    return _neural_predict(spark, data_dir, "CAKE")


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """NCDM on fold 0: mean batch loss and test-part metrics after every epoch."""
    from proficio.operators import neural
    model, _, _ = _neural_fold_zero(spark, data_dir, "NCDM")
    return neural.training_history(model)


def export_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-concept proficiency of every learner from NCDM trained on all prepared answers, with raw learner ids."""
    from pyspark.sql import functions as F

    from proficio.operators import neural
    responses, prepared = _prepared(spark, data_dir)
    model = neural.fit("NCDM", responses.withColumnRenamed("score", "y"), pin(prepared.item_concepts))
    users = prepared.keys["users"].select(F.col("dense_id").alias("user_id"), F.col("raw_id").alias("raw_user_id"))
    return neural.diagnosis(model).join(users, "user_id").select(
        "raw_user_id", "user_id", "concept_id", "proficiency")


def irt_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded starting parameters of every answered problem, with the ability grid's prior weight range."""
    from pyspark.sql import functions as F

    from proficio.functions.small import with_row_values
    from proficio.operators.irt import irt_grid
    from proficio.operators.irt import irt_init as init
    log = read_table(spark, data_dir, "answer_log").where(F.col("correct").isNotNull())
    items = init(log.select(F.col("problem_id").alias("item_id")))
    grid = irt_grid(spark)
    g = grid.agg(F.count(F.lit(1)).alias("nodes"), F.min("theta").alias("theta_min"),
                 F.max("theta").alias("theta_max"), F.sum("weight").alias("weight_sum"))
    return with_row_values(items, g)


def irt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """IRT fitted by EM on all first attempts of the answer log: item parameters."""
    from pyspark.sql import functions as F

    from proficio.operators.irt import irt_fit as fit
    from proficio.plans.prepare_jobs import scored_first_attempts
    answers = scored_first_attempts(spark, data_dir).select("user_id", F.col("problem_id").alias("item_id"), "y")
    model = fit(answers)
    return model.items.withColumnRenamed("item_id", "problem_id")


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit IRT on every fold and score the valid rows with the model in memory, then ask for the model again
    and score with what the store gives: ``p_fitted`` equals ``p_reloaded`` where ``reused`` is true."""
    from pyspark.sql import functions as F

    from proficio.operators.splits import build_split
    from proficio.plans.cross_validation import fit_and_score
    from proficio.session import scratch_folder
    responses, _ = _prepared(spark, data_dir)
    split = pin(build_split(responses, "basic"))
    store = Store(scratch_folder(spark, "models"), "answer_log")
    pair = ["fold_n", "user_id", "item_id"]
    (_, fitted, first_reused), (_, reloaded, reused) = (fit_and_score("IRT", split, ["fold_n"], store=store) for _ in range(2))
    return fitted.select(*pair, F.col("p").alias("p_fitted")).join(
        reloaded.select(*pair, F.col("p").alias("p_reloaded")), pair).withColumns(
        {"reused": F.lit(reused), "first_reused": F.lit(first_reused)})
