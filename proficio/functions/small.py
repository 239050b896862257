"""Small parameter tables applied to every row without a join.

A fixed grid (ability nodes, a model x design list, a model's concept vectors)
or a one-row aggregate is read to the driver once, after its row count is
checked, and applied as literal values.  ``inline`` over a literal array of
structs gives each row one copy per grid row inside generated code: no join,
no shuffle and no broadcast exchange, and the big side stays where it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parameter tables up to this many rows are applied as literals; a larger one
# is not a parameter table and is refused rather than copied into every task.
SMALL_ROW_LIMIT = 100_000


def small_rows(table: DataFrame, columns: list[str], limit: int = SMALL_ROW_LIMIT) -> tuple[T.StructType, list]:
    """Schema and rows of ``table[columns]`` after checking it holds at most ``limit`` rows."""
    part = table.select(*columns)
    n = part.count()
    if n > limit:
        raise ValueError(f"a parameter table of {n} rows exceeds the limit of {limit} rows")
    return part.schema, part.collect()


def _literal(value, data_type: T.DataType) -> F.Column:
    if value is None:
        return F.lit(None).cast(data_type)
    if isinstance(data_type, T.ArrayType):
        return F.array(*[_literal(v, data_type.elementType) for v in value]).cast(data_type) if value \
            else F.array().cast(data_type)
    return F.lit(value).cast(data_type)


def over_rows(df: DataFrame, table: DataFrame, columns: list[str], limit: int = SMALL_ROW_LIMIT) -> DataFrame:
    """``df`` with one copy of each row per row of the small ``table``, carrying its ``columns``.

    An empty ``table`` gives no rows, as a product with it would.
    """
    schema, rows = small_rows(table, columns, limit)
    element = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    structs = [F.struct(*[_literal(r[f.name], f.dataType).alias(f.name) for f in schema.fields]) for r in rows]
    values = F.array(*structs).cast(T.ArrayType(element)) if structs else F.array().cast(T.ArrayType(element))
    return df.select("*", F.inline(values))


def with_row_values(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of a one-row table (a global aggregate) as literal values."""
    schema, rows = small_rows(one_row, one_row.columns, 1)
    if not rows:
        return df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df.select("*", *[_literal(rows[0][f.name], f.dataType).alias(f.name) for f in schema.fields])
