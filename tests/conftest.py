"""Shared fixtures: one local Spark session and the folder of test tables."""

import os
import tempfile

import pytest

from proficio.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", 8, "proficio-tests", {"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="proficio-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


TABLES = ["answer_log", "skill_log", "quiz_answers", "question_subjects", "exercise_catalogue",
          "exercise_attempts", "live_answers", "fold_results"]


def duck(data_dir):
    """A DuckDB connection with the raw tables of ``data_dir`` as views under their names."""
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _cell(v):
    """A comparable form of a cell: None for nulls, floats kept, lists as tuples."""
    import numpy as np
    if v is None or v is np.ma.masked:
        return None
    try:
        import pandas as pd
        if v is pd.NA or v is pd.NaT:
            return None
    except ImportError:
        pass
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _cell(v.item())
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        v = v.item()
    if isinstance(v, float):
        return None if v != v else v
    if hasattr(v, "__len__") and not isinstance(v, str):
        return tuple(_cell(x) for x in v)
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.4e}")
        return (2, str(v))
    return tuple(k(v) for v in row)


def _close(a, b):
    import math
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql_df):
    """Equal as multisets of rows, floats compared with a relative tolerance of 1e-6."""
    a = spark_df.toPandas()
    cols = list(a.columns)
    assert list(sql_df.columns) == cols
    left = sorted((tuple(_cell(v) for v in row) for row in a[cols].itertuples(index=False)), key=_sort_key)
    right = sorted((tuple(_cell(v) for v in row) for row in sql_df[cols].itertuples(index=False)), key=_sort_key)
    assert len(left) == len(right)
    for x, y in zip(left, right):
        assert all(_close(p, q) for p, q in zip(x, y)), (x, y)
