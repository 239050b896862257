"""Headed CSV answer logs and catalogues in their source layouts.

Cells are read as text, the columns a layout needs are selected by name and
cast to declared types, and rows get a number that records file order.  Quoted cells may hold
quotes (doubled) and line breaks, so only a reader that starts at the top of a file knows where
its records begin: each file is read by one task, and a large log should come in many files.
Rows are ordered by the place of their path in the given list, then by file name (a path may be a folder),
then by their place in the file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proficio.functions.ordering import dense_index
from proficio.session import pin
from proficio.sources.store import ledger_rows_to_json, path_exists

# Columns of each source layout that the pipelines use, with their declared types.
LAYOUTS: dict[str, dict[str, str]] = {
    "multi_skill": {"user_id": "bigint", "problem_id": "bigint", "correct": "double", "list_skill_ids": "string"},
    "single_skill": {"problem_id": "bigint", "user_id": "bigint", "correct": "double", "skill_id": "bigint"},
    "quiz": {"user_id": "bigint", "question_id": "bigint", "is_correct": "int"},
    "quiz_catalogue": {"question_id": "bigint", "subject_ids": "string"},
    "named_exercise": {"user_id": "bigint", "correct": "boolean", "exercise": "string"},
    "exercise_catalogue": {"name": "string", "topic": "string"},
}
# Doubled quotes, and every blank and line break of a cell as it is.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_log(spark: SparkSession, paths: list[str], layout: str, order_col: str = "seq", names: dict[str, str] | None = None) -> DataFrame:
    """Read headed CSV files of one layout, with ``order_col`` as the row number from 0.

    ``names`` maps columns of the layout to other headings.  Missing files and columns raise before any row is read.
    A cell that doesn't hold the declared type becomes null.
    """
    columns, names = LAYOUTS[layout], names or {}
    missing = [p for p in paths if not path_exists(spark, p)]
    if missing or not paths:
        raise FileNotFoundError(f"missing input files of layout {layout!r}: {missing}")
    frames = []
    for rank, path in enumerate(paths):
        # nothing between two commas is null, while "" is empty text; the reader tells them apart if nulls have a text of their own
        raw = spark.read.options(multiLine=True, inferSchema=False, nullValue="\0", **CSV_OPTIONS).csv(path)
        absent = [names.get(c, c) for c in columns if names.get(c, c) not in raw.columns]
        if absent:
            raise ValueError(f"{path} lacks columns {absent} of layout {layout!r}")
        cells = {c: F.col(f"`{names.get(c, c)}`") for c in columns}
        frames.append(raw.select(
            *[(cells[c] if t == "string" else cells[c].try_cast(t)).alias(c) for c, t in columns.items()],
            F.lit(rank).alias("_rank"), F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_row")))
    rows = reduce(DataFrame.unionByName, frames)
    return dense_index(pin(rows), ["_rank", "_file", "_row"], order_col).drop("_rank", "_file", "_row")


def write_csv(df: DataFrame, path: str) -> None:
    """Export a table as headed CSV that ``read_log`` reads back unchanged, array cells as JSON text; the path must be new."""
    ledger_rows_to_json(df).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
