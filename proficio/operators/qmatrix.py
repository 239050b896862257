"""Item-concept ("Q") tables: built from skill lists, skill columns, list-valued catalogue
cells or exercise topics; exported wide, as per-item lists, or as per-answer masks.

The long form ``(item, concept_id)`` is the working representation; the wide
form exists only for exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proficio.functions.joins import join_keys
from proficio.functions.small import with_row_values
from proficio.operators.encode import dense_ids_first_seen

# A list cell that parses: brackets around comma-separated integers, spaces allowed, maybe empty.
LIST_CELL_PATTERN = r"^\[\s*(-?[0-9]+\s*(,\s*-?[0-9]+\s*)*)?\]$"


def q_from_delimited(log: DataFrame, item: str = "problem_id", col: str = "list_skill_ids",
                     sep: str = ";", order: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Concepts from delimiter-joined skill lists.

    Tokens are not trimmed.  The vocabulary holds every token of every row,
    numbered by first occurrence in (order, position); an item's concepts come
    from its first row only.  Returns ``(item_concepts, vocabulary)`` with
    columns ``(item, concept_id, token)`` and ``(token, concept_id, first_seq)``.
    """
    rows = log.where(F.col(col).isNotNull()).select(item, order, col)
    tokens = rows.select(order, F.posexplode(F.split(F.col(col), _regex_literal(sep), -1)).alias("pos", "token"))
    vocab = dense_ids_first_seen(tokens, "token", [order, "pos"], dense_col="concept_id", first_col="first_seq")
    vocab = vocab.withColumn("concept_id", F.col("concept_id").cast("int"))
    first_rows = rows.groupBy(item).agg(F.min_by(F.col(col), F.col(order)).alias("_list"))
    item_tokens = first_rows.select(item, F.explode(F.array_distinct(F.split("_list", _regex_literal(sep), -1))).alias("token"))
    q = item_tokens.join(vocab.select("token", "concept_id"), "token").select(item, "concept_id", "token")
    return q, vocab


def q_from_column(log: DataFrame, item: str = "problem_id", skill: str = "skill_id",
                  order: str = "seq") -> tuple[DataFrame, DataFrame]:
    """One concept per item: the skill of its first row; skills numbered by first row.

    Returns ``(item_concepts(item, skill, concept_id), vocabulary(skill, concept_id))``.
    """
    rows = log.where(F.col(skill).isNotNull()).select(item, skill, order)
    vocab = dense_ids_first_seen(rows, skill, [order], dense_col="concept_id")
    vocab = vocab.withColumn("concept_id", F.col("concept_id").cast("int"))
    first = rows.groupBy(item).agg(F.min_by(F.col(skill), F.col(order)).alias(skill))
    q = first.join(vocab, skill).select(item, skill, "concept_id")
    return q, vocab


def parse_list_cell(col: str) -> F.Column:
    """Parse a cell like ``[3, 71]`` into array<bigint>; null when it does not parse."""
    cell = F.trim(F.col(col))
    inner = F.trim(F.regexp_replace(cell, r"^\[|\]$", ""))
    parsed = F.when(inner == "", F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(inner, ","), lambda x: F.trim(x).cast("bigint")))
    return F.when(cell.rlike(LIST_CELL_PATTERN), parsed)


def q_from_list(catalogue: DataFrame, item: str = "question_id", col: str = "subject_ids",
                order: str = "row_pos") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Concepts from list-valued catalogue cells, numbered catalogue-wide.

    The vocabulary holds the subject ids of all parsable rows, numbered by
    first occurrence in (order, position); an item's concepts come from its
    first row only.  Returns ``(item_concepts(item, subject_id, concept_id),
    vocabulary(subject_id, concept_id), quarantine)`` where the quarantine holds
    rows whose cell is present but does not parse.
    """
    cat = catalogue.distinct().withColumn("_parsed", parse_list_cell(col))
    quarantine = cat.where(F.col(col).isNotNull() & F.col("_parsed").isNull()).drop("_parsed") \
        .withColumn("reason", F.lit("unparsable_list"))
    subjects = cat.where(F.col("_parsed").isNotNull()).select(
        item, order, F.posexplode("_parsed").alias("pos", "subject_id"))
    vocab = dense_ids_first_seen(subjects, "subject_id", [order, "pos"], dense_col="concept_id")
    vocab = vocab.withColumn("concept_id", F.col("concept_id").cast("int"))
    first = cat.groupBy(item).agg(F.min_by(F.col("_parsed"), F.col(order)).alias("_list"))
    q = (first.where(F.col("_list").isNotNull())
         .select(item, F.explode(F.array_distinct("_list")).alias("subject_id"))
         .join(vocab, "subject_id").select(item, "subject_id", "concept_id"))
    return q, vocab, quarantine


def q_from_topics(catalogue: DataFrame, name: str = "name", topic: str = "topic",
                  order: str = "row_pos") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Topics as concepts: drop null topics, keep the first row of each (name, topic),
    number names and topics by first remaining row.

    Returns ``(item_concepts(name, item_id, topic, concept_id), name_keys(name, item_id),
    topic_keys(topic, concept_id))``.
    """
    rows = (catalogue.where(F.col(topic).isNotNull())
            .groupBy(name, topic).agg(F.min(order).alias(order)))
    names = dense_ids_first_seen(rows, name, [order], dense_col="item_id")
    topics = dense_ids_first_seen(rows, topic, [order], dense_col="concept_id")
    topics = topics.withColumn("concept_id", F.col("concept_id").cast("int"))
    q = rows.join(names, name).join(topics, topic).select(name, "item_id", topic, "concept_id")
    return q, names, topics


def q_to_lists(q: DataFrame, item: str = "item_id") -> DataFrame:
    """Sorted distinct concept list per item, and the model width: highest concept in use + 1."""
    lists = q.groupBy(item).agg(F.sort_array(F.collect_set(F.col("concept_id").cast("int"))).alias("concepts"))
    width = q.agg((F.max("concept_id") + 1).cast("int").alias("width"))
    return with_row_values(lists, width)


def q_to_wide(q: DataFrame, vocab: DataFrame, item: str = "item_id") -> DataFrame:
    """One 0/1 flag per dictionary concept (unused concepts included), as an array column.

    ``flags[k]`` stands for the wide column ``k``.
    """
    k = vocab.agg(F.count(F.lit(1)).cast("int").alias("_k"))
    lists = q.groupBy(item).agg(F.collect_set(F.col("concept_id").cast("int")).alias("_c"))
    return with_row_values(lists, k).select(
        item,
        F.transform(F.sequence(F.lit(0), F.col("_k") - 1),
                    lambda i: F.when(F.array_contains("_c", i), F.lit(1.0)).otherwise(F.lit(0.0))).alias("flags"),
    ).where(F.col("flags").isNotNull())


def concept_mask(concepts: F.Column, width: F.Column) -> F.Column:
    """Multi-hot mask of length ``width`` (all zeros when ``concepts`` is null)."""
    cs = F.coalesce(concepts, F.array().cast("array<int>"))
    return F.transform(F.sequence(F.lit(0), width - 1),
                       lambda i: F.when(F.array_contains(cs, i), F.lit(1.0)).otherwise(F.lit(0.0)))


def attach_concepts(responses: DataFrame, lists: DataFrame, item: str = "item_id") -> DataFrame:
    """Give each answer its item's multi-hot concept mask; answers of items without
    concepts get all zeros and are never dropped."""
    width = lists.agg(F.max("width").alias("_width"))
    with_lists = join_keys(responses, lists.select(item, "concepts"), [item], "left")
    return with_row_values(with_lists, width).withColumn(
        "mask", concept_mask(F.col("concepts"), F.coalesce(F.col("_width"), F.lit(0)))).drop("concepts", "_width")


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in sep)
