"""Report jobs over the experiment ledger ``fold_results``.

Each SQL constant states the same result in DuckDB's dialect, with the raw
table registered as a view under its own name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from proficio.operators import reports
from proficio.sources.tables import read_table


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.current_runs(read_table(spark, data_dir, "fold_results"))


# The current ledger in SQL: latest performed_at per run, ties to the higher acc.
_CURRENT = """cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, run_type, dataset, fold_n
  ORDER BY performed_at DESC, acc DESC) AS rn FROM fold_results) WHERE rn = 1)"""


def size_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled over basic training rows per dataset, from the IRT runs."""
    return reports.size_ratio(_runs(spark, data_dir))


SIZE_RATIO_SQL = f"""WITH {_CURRENT}
SELECT dataset, avg(CASE WHEN run_type = 'basic' THEN n_train END) AS basic_train,
  avg(CASE WHEN run_type = 'sampled' THEN n_train END) AS sampled_train,
  avg(CASE WHEN run_type = 'sampled' THEN n_train END) / avg(CASE WHEN run_type = 'basic' THEN n_train END) AS ratio
FROM cur WHERE model = 'IRT' GROUP BY dataset"""


def compare_designs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each metric per model, one column per design."""
    return reports.compare_designs(_runs(spark, data_dir))


COMPARE_DESIGNS_SQL = f"""WITH {_CURRENT},
long AS (SELECT model, run_type, metric, value FROM cur UNPIVOT (value FOR metric IN
  (acc, auc, mae, rmse, train_seconds)))
SELECT m.model, m.metric,
  avg(CASE WHEN run_type = 'basic' THEN value END) AS basic,
  avg(CASE WHEN run_type = 'sampled' THEN value END) AS sampled,
  avg(CASE WHEN run_type = 'undersampleEven' THEN value END) AS undersampleEven,
  avg(CASE WHEN run_type = 'undersampleCorrect' THEN value END) AS undersampleCorrect,
  avg(CASE WHEN run_type = 'undersampleIncorrect' THEN value END) AS undersampleIncorrect
FROM (SELECT DISTINCT model, metric FROM long WHERE run_type IN
  ('basic', 'sampled', 'undersampleEven', 'undersampleCorrect', 'undersampleIncorrect')) m
LEFT JOIN long l ON l.model = m.model AND l.metric = m.metric
GROUP BY m.model, m.metric"""


def design_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, metric and design: mean minus the basic mean."""
    return reports.design_deltas(_runs(spark, data_dir))


DESIGN_DELTAS_SQL = f"""WITH {_CURRENT},
long AS (SELECT model, run_type, metric, value FROM cur UNPIVOT (value FOR metric IN (acc, auc, mae, rmse))),
means AS (SELECT model, metric, run_type, avg(value) AS mean FROM long GROUP BY ALL)
SELECT o.model, o.metric, o.run_type, o.mean - b.mean AS delta
FROM means o JOIN means b ON o.model = b.model AND o.metric = b.metric AND b.run_type = 'basic'
WHERE o.run_type <> 'basic' AND o.mean - b.mean IS NOT NULL"""


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sd per (dataset, model, metric) under basic, marking the best model."""
    return reports.leaderboard(_runs(spark, data_dir))


LEADERBOARD_SQL = f"""WITH {_CURRENT},
long AS (SELECT dataset, model, metric, value FROM (SELECT * FROM cur WHERE run_type = 'basic')
  UNPIVOT INCLUDE NULLS (value FOR metric IN (acc, auc, mae, rmse))),
s AS (SELECT dataset, model, metric, avg(value) AS mean, stddev_pop(value) AS sd FROM long GROUP BY ALL),
g AS (SELECT *, CASE WHEN metric IN ('acc', 'auc') THEN mean ELSE -mean END AS signed FROM s)
SELECT dataset, model, metric, mean, sd,
  coalesce(signed = max(signed) OVER (PARTITION BY dataset, metric), false) AS best FROM g"""


def duration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of training seconds on training rows, per model."""
    return reports.duration_trend(_runs(spark, data_dir))


DURATION_TREND_SQL = f"""WITH {_CURRENT}
SELECT model, count(*) AS n, regr_slope(train_seconds, n_train) AS slope,
  regr_intercept(train_seconds, n_train) AS intercept FROM cur GROUP BY model"""


def pooled_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct share of train and test pooled by size, per (dataset, run_type)."""
    return reports.pooled_class_balance(_runs(spark, data_dir))


POOLED_CLASS_BALANCE_SQL = f"""WITH {_CURRENT},
m AS (SELECT dataset, run_type, avg(train_correct_ratio) AS rt, avg(n_train) AS nt,
  avg(test_correct_ratio) AS rs, avg(n_test) AS ns FROM cur GROUP BY ALL)
SELECT dataset, run_type, (rt * nt + rs * ns) / (nt + ns) AS pooled FROM m"""


def class_balance_by_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean right and wrong share of train and of test per (dataset, run_type)."""
    return reports.class_balance_by_part(_runs(spark, data_dir))


CLASS_BALANCE_BY_PART_SQL = f"""WITH {_CURRENT}
SELECT dataset, run_type, avg(train_correct_ratio) AS train_right, 1 - avg(train_correct_ratio) AS train_wrong,
  avg(test_correct_ratio) AS test_right, 1 - avg(test_correct_ratio) AS test_wrong FROM cur GROUP BY ALL"""


def throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per second per (model, dataset): mean and sample sd."""
    return reports.throughput(_runs(spark, data_dir))


THROUGHPUT_SQL = f"""WITH {_CURRENT}
SELECT model, dataset, avg(CASE WHEN train_seconds <> 0 THEN n_train / train_seconds END) AS mean_rate,
  stddev_samp(CASE WHEN train_seconds <> 0 THEN n_train / train_seconds END) AS sd_rate FROM cur GROUP BY ALL"""


def mean_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fold training seconds per model under the basic design."""
    return reports.mean_duration(_runs(spark, data_dir))


MEAN_DURATION_SQL = f"""WITH {_CURRENT}
SELECT model, count(*) AS n, avg(train_seconds) AS mean_seconds FROM cur WHERE run_type = 'basic' GROUP BY model"""


def select_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ledger rows of the four models and five report designs, in design order."""
    return reports.select_results(read_table(spark, data_dir, "fold_results"))


SELECT_RESULTS_SQL = """
SELECT model, run_type, dataset, fold_n, acc, performed_at,
  CAST(list_position(['basic', 'sampled', 'undersampleEven', 'undersampleCorrect', 'undersampleIncorrect'], run_type) - 1
       AS INTEGER) AS design_rank
FROM fold_results WHERE model IN ('IRT', 'NCDM', 'KaNCD', 'CAKE')
  AND run_type IN ('basic', 'sampled', 'undersampleEven', 'undersampleCorrect', 'undersampleIncorrect')
ORDER BY design_rank, model, dataset, fold_n, performed_at"""


def pending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model x design x dataset combinations the ledger has not recorded."""
    return reports.pending_runs(read_table(spark, data_dir, "fold_results"))


PENDING_RUNS_SQL = """
WITH grid AS (SELECT m.model, d.run_type, s.dataset FROM
  (SELECT unnest(['IRT', 'NCDM', 'KaNCD', 'CAKE']) AS model) m,
  (SELECT unnest(['basic', 'sampled', 'undersampleEven', 'undersampleCorrect', 'undersampleIncorrect']) AS run_type) d,
  (SELECT DISTINCT dataset FROM fold_results) s)
SELECT * FROM grid WHERE NOT EXISTS (SELECT 1 FROM fold_results f
  WHERE f.model = grid.model AND f.run_type = grid.run_type AND f.dataset = grid.dataset)"""


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold summary of each recorded run: means, population sds and per-fold lists."""
    return reports.fold_summary(_runs(spark, data_dir))


FOLD_SUMMARY_SQL = f"""WITH {_CURRENT}
SELECT model, run_type, dataset, count(*) AS n_folds,
  avg(acc) AS acc, stddev_pop(acc) AS acc_std, list(acc ORDER BY fold_n) AS acc_raw,
  avg(auc) AS auc, stddev_pop(auc) AS auc_std, list(auc ORDER BY fold_n) AS auc_raw,
  avg(mae) AS mae, stddev_pop(mae) AS mae_std, list(mae ORDER BY fold_n) AS mae_raw,
  avg(rmse) AS rmse, stddev_pop(rmse) AS rmse_std, list(rmse ORDER BY fold_n) AS rmse_raw,
  avg(train_seconds) AS mean_seconds, list(train_seconds ORDER BY fold_n) AS seconds_raw,
  avg(n_train) AS n_train
FROM cur GROUP BY model, run_type, dataset"""
