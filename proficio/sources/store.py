"""Table storage: prepared data sets, splits, model parameters and result ledgers.

Everything is Parquet on any Hadoop-compatible file system.  A stored table
is reused only when its ``_SUCCESS`` marker exists and the settings written
beside it equal the current ones, so stale caches are never read.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from proficio import __version__
from proficio.session import pin


@dataclass
class Prepared:
    """Output of a preparation pipeline.

    ``responses`` has dense ``user_id``/``item_id`` plus raw ids and ``score``;
    ``item_concepts`` is long ``(item_id, concept_id)`` in dense item ids;
    ``keys`` maps a dictionary name to a ``(raw, dense)`` table;
    ``quarantine`` holds input rows set aside with a reason.
    """
    responses: DataFrame
    item_concepts: DataFrame
    keys: dict[str, DataFrame]
    concepts: DataFrame
    quarantine: DataFrame | None = None
    extra: dict = field(default_factory=dict)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def table_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a fully written table."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def settings_tag(settings: dict) -> str:
    """Short stable tag of a settings dict and of this library's version, used to name the folder of a stored version."""
    return hashlib.sha1(json.dumps([__version__, settings], sort_keys=True).encode()).hexdigest()[:12]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new table; an existing path is an error, never overwritten."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def stored_version(spark: SparkSession, path: str, settings: dict, tables: list[str]) -> str | None:
    """Folder below ``path`` holding complete ``tables`` made with ``settings``, if any.

    Each settings version lives in its own folder ``<tag>-<id>``, so a change
    of settings writes a new folder and nothing stored is overwritten.
    """
    tag = settings_tag(settings)
    for name in _children(spark, path):
        if name.startswith(tag + "-"):
            folder = f"{path.rstrip('/')}/{name}"
            if all(table_complete(spark, f"{folder}/{t}") for t in tables):
                return folder
    return None


def new_version(path: str, settings: dict) -> str:
    return f"{path.rstrip('/')}/{settings_tag(settings)}-{uuid.uuid4().hex[:8]}"


def data_tag(*tables: DataFrame) -> list[str]:
    """The number of rows and a checksum of all values of each table, whatever the order of rows."""
    tags = []
    for table in tables:
        values = F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))
        tags.append(":".join(map(str, table.agg(F.count(F.lit(1)), values).first())))
    return tags


def store_prepared(spark: SparkSession, prepare: Callable[[], Prepared], path: str, settings: dict) -> tuple[Prepared, bool]:
    """Write responses, item-concept table, dictionaries and quarantine of a prepared data set,
    or reuse them when stored with the same settings; ``prepare`` is called only in the first
    case.  ``settings`` should hold the ``data_tag`` of the input, so that changed data is
    prepared anew.  Returns ``(Prepared, reused)`` read back from storage."""
    # the responses are written last, so their table marks a complete version
    folder = stored_version(spark, path, settings, ["responses"])
    reused = folder is not None
    if not reused:
        folder, prepared = new_version(path, settings), prepare()
        if prepared.quarantine is not None:
            write_table(prepared.quarantine, f"{folder}/quarantine")
        for k, v in prepared.keys.items():
            write_table(v, f"{folder}/keys_{k}")
        write_table(prepared.concepts, f"{folder}/concepts")
        write_table(prepared.item_concepts, f"{folder}/item_concepts")
        write_table(prepared.responses, f"{folder}/responses")
    stored = {name: spark.read.parquet(f"{folder}/{name}") for name in _children(spark, folder)}
    keys = {name.removeprefix("keys_"): table for name, table in stored.items() if name.startswith("keys_")}
    return Prepared(stored["responses"], stored["item_concepts"], keys, stored["concepts"], stored.get("quarantine")), reused


def store_split(spark: SparkSession, split: Callable[[], DataFrame], path: str, settings: dict,
                columns: StructType | None = None) -> tuple[DataFrame, bool]:
    """Split table partitioned by fold_n and part.  ``split`` is called only when no split with
    the same settings is stored.  ``columns`` is its schema, needed only if it may be empty."""
    folder = stored_version(spark, path, settings, ["split"])
    reused = folder is not None
    if not reused:
        folder = new_version(path, settings)
        write_table(split(), f"{folder}/split", ["fold_n", "part"])
    reader = spark.read.schema(columns) if columns else spark.read
    return reader.parquet(f"{folder}/split"), reused


def read_ledger(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """The ledger at ``path``; one that nobody has written to yet is empty."""
    return spark.read.schema(columns).parquet(path) if table_complete(spark, path) else spark.createDataFrame([], columns)


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: list[str], partition_by: list[str] | None = None) -> DataFrame:
    """Append ``rows`` whose ``key`` is not yet in the ledger at ``path``; create it if absent.

    Old rows are never rewritten, so applying the same batch twice adds nothing.
    With ``partition_by``, some columns of the key, only the partitions that get rows are read.
    Returns the ledger as read back.
    """
    if table_complete(spark, path):
        # materialise the rows before writing into the folder they are compared with
        rows, ledger = pin(rows), spark.read.schema(rows.schema).parquet(path)
        for column in partition_by or []:
            ledger = ledger.where(F.col(column).isin([r[0] for r in rows.select(column).distinct().collect()]))
        rows = pin(rows.join(ledger.select(*key).distinct(), key, "left_anti")).select(*rows.columns)
    rows.write.mode("append").partitionBy(*partition_by or []).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def ledger_rows_to_json(df: DataFrame) -> DataFrame:
    """Array columns as JSON text, for export to CSV."""
    return df.select(*[F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "array" else F.col(f.name)
                       for f in df.schema.fields])
