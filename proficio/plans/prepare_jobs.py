"""Preparation jobs over the raw tables of a data folder.

Each job takes ``(spark, data_dir)``, reads the tables it needs with their
declared schemas and returns a DataFrame.  Where plain SQL states the same
result, it sits beside the job as a constant (DuckDB dialect, tables as views
under their own names) and the test suite compares the two.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proficio.functions.columns import truncated_score
from proficio.functions.ordering import dense_index
from proficio.operators import clean, encode, qmatrix
from proficio.operators.validate import split_validated, validate_answers
from proficio.plans import prepare
from proficio.session import scratch_folder, store_root
from proficio.sources.store import Prepared, data_tag, store_prepared, write_table
from proficio.sources.tables import read_table


def _written(spark: SparkSession, name: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """The tables as read back from a new folder below the scratch folder, one Parquet table each."""
    folder = scratch_folder(spark, name)
    for table, rows in tables.items():
        write_table(rows, f"{folder}/{table}")
    return {table: spark.read.schema(rows.schema).parquet(f"{folder}/{table}") for table, rows in tables.items()}


def normalize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-skill log projected to (seq, user_id, item_id, score), partial credit truncated."""
    log = read_table(spark, data_dir, "skill_log")
    return clean.normalize_log(log, "user_id", "problem_id", "correct", keep=["seq"])


NORMALIZE_SCORES_SQL = """
SELECT seq, user_id, problem_id AS item_id, CAST(trunc(correct) AS INTEGER) AS score FROM skill_log
"""


def drop_incomplete_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quiz answers with user, question and score all present."""
    quiz = read_table(spark, data_dir, "quiz_answers")
    return clean.drop_incomplete(quiz, ["user_id", "question_id", "is_correct"]).select(
        "answer_id", "user_id", "question_id", "is_correct", "source_file")


DROP_INCOMPLETE_ANSWERS_SQL = """
SELECT answer_id, user_id, question_id, is_correct, source_file FROM quiz_answers
WHERE user_id IS NOT NULL AND question_id IS NOT NULL AND is_correct IS NOT NULL
"""


def answer_log_first_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First answer (lowest seq) of each learner to each problem, among scored rows."""
    log = read_table(spark, data_dir, "answer_log").where(F.col("correct").isNotNull())
    return clean.first_attempt(log.select("user_id", "problem_id", "seq", "correct", "list_skill_ids"),
                               ["user_id", "problem_id"], "seq")


FIRST_ATTEMPTS_SQL = """
SELECT user_id, problem_id, seq, correct, list_skill_ids FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, problem_id ORDER BY seq) AS rn
  FROM answer_log WHERE correct IS NOT NULL) WHERE rn = 1
"""


def distinct_answer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats of (problem, user, correct, skill) collapsed to the earliest copy."""
    log = read_table(spark, data_dir, "skill_log")
    return clean.distinct_rows(log, ["problem_id", "user_id", "correct", "skill_id"]).select(
        "seq", "problem_id", "user_id", "correct", "skill_id", "copies")


DISTINCT_ANSWER_ROWS_SQL = """
SELECT min(seq) AS seq, problem_id, user_id, correct, skill_id, count(*) AS copies
FROM skill_log GROUP BY problem_id, user_id, correct, skill_id
"""


def k_core_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """First attempts pruned to the 15/15 bipartite core."""
    firsts = answer_log_first_attempts(spark, data_dir).select("user_id", "problem_id", "seq")
    return encode.k_core(firsts, "user_id", "problem_id", 15, 15)


def dense_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary of answer_log learners numbered 0..n-1 by ascending raw id."""
    log = read_table(spark, data_dir, "answer_log")
    return encode.dense_ids_sorted(log, "user_id")


DENSE_USER_IDS_SQL = """
SELECT user_id AS raw_id, CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS BIGINT) AS dense_id
FROM (SELECT DISTINCT user_id FROM answer_log WHERE user_id IS NOT NULL)
"""


def first_seen_skill_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill-name strings numbered by first appearance in the single-skill log."""
    log = read_table(spark, data_dir, "skill_log")
    keys = encode.dense_ids_first_seen(log, "skill_name", ["seq"], dense_col="concept_id", first_col="first_seq")
    return keys.select("skill_name", "first_seq", F.col("concept_id").cast("int").alias("concept_id"))


FIRST_SEEN_SKILL_IDS_SQL = """
SELECT skill_name, first_seq, CAST(row_number() OVER (ORDER BY first_seq) - 1 AS INTEGER) AS concept_id
FROM (SELECT skill_name, min(seq) AS first_seq FROM skill_log WHERE skill_name IS NOT NULL GROUP BY skill_name)
"""


def keep_catalogued_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise attempts whose exercise is a catalogue name with a topic, compared exactly."""
    attempts = read_table(spark, data_dir, "exercise_attempts")
    names = read_table(spark, data_dir, "exercise_catalogue").where(F.col("topic").isNotNull()).select("name")
    return clean.keep_labelled(attempts, names, "exercise", "name").select("seq", "user_id", "exercise", "correct")


KEEP_CATALOGUED_ANSWERS_SQL = """
SELECT seq, user_id, exercise, correct FROM exercise_attempts
WHERE exercise IN (SELECT name FROM exercise_catalogue WHERE topic IS NOT NULL)
"""


def cap_most_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """answer_log rows of the 5000 most active learners, then of the 10000 most answered problems among them."""
    log = read_table(spark, data_dir, "answer_log").select("seq", "user_id", "problem_id")
    return encode.cap_most_active(log, "user_id", "problem_id", 5000, 10000)


CAP_MOST_ACTIVE_SQL = """
WITH u AS (SELECT user_id FROM answer_log GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 5000),
r AS (SELECT seq, user_id, problem_id FROM answer_log WHERE user_id IN (SELECT user_id FROM u)),
p AS (SELECT problem_id FROM r GROUP BY problem_id ORDER BY count(*) DESC, problem_id LIMIT 10000)
SELECT * FROM r WHERE problem_id IN (SELECT problem_id FROM p)
"""


def union_quiz_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three quiz sources as one response table, numbered in source order."""
    quiz = prepare.quiz_rows(read_table(spark, data_dir, "quiz_answers"))
    rows = quiz.select("answer_id", "user_id", F.col("question_id").alias("item_id"),
                       F.col("is_correct").alias("score"), "file_rank")
    return dense_index(rows, ["file_rank", "answer_id"], "pos")


UNION_QUIZ_FILES_SQL = """
SELECT answer_id, user_id, question_id AS item_id, is_correct AS score,
  CAST(CASE source_file WHEN 'train' THEN 0 WHEN 'test_public' THEN 1 WHEN 'test_private' THEN 2 ELSE 3 END AS INTEGER) AS file_rank,
  CAST(row_number() OVER (ORDER BY CASE source_file WHEN 'train' THEN 0 WHEN 'test_public' THEN 1
       WHEN 'test_private' THEN 2 ELSE 3 END, answer_id) - 1 AS BIGINT) AS pos
FROM quiz_answers
"""


def validate_answer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answer_log row with its verdict: the first failing rule, or null when accepted.

    Accepted rows, and rejected ones with their reason, are written to tables of their own in the scratch folder.
    """
    accepted, rejected = split_validated(validate_answers(read_table(spark, data_dir, "answer_log")))
    kept = _written(spark, "validated", accepted=accepted.withColumn("reason", F.lit(None).cast("string")), rejected=rejected)
    return kept["accepted"].unionByName(kept["rejected"]).select("seq", "log_id", F.col("reason").isNull().alias("accepted"), "reason")


VALIDATE_ANSWER_LOG_SQL = """
WITH f AS (SELECT *, min(seq) OVER (PARTITION BY log_id) AS first_seq FROM answer_log),
v AS (SELECT seq, log_id, CASE
  WHEN correct IS NULL THEN 'null_score'
  WHEN correct NOT IN (0.0, 1.0) THEN 'bad_score'
  WHEN list_skill_ids IS NULL THEN 'null_skills'
  WHEN len(list_filter(string_split(list_skill_ids, ';'), lambda x: NOT regexp_full_match(x, '\\s*[0-9]+\\s*'))) > 0 THEN 'bad_skills'
  WHEN seq > first_seq THEN 'resent' END AS reason FROM f)
SELECT seq, log_id, reason IS NULL AS accepted, reason FROM v
"""


def _stored(spark: SparkSession, data_dir: str, pipeline: Callable, settings: prepare.Settings, *names: str) -> Prepared:
    """The output of a preparation pipeline over the named tables, written once for equal data and settings."""
    tables = [read_table(spark, data_dir, name) for name in names]
    stored_as = settings.as_dict() | {"tables": names, "data": data_tag(*tables)}
    return store_prepared(spark, lambda: pipeline(*tables, settings), f"{store_root(spark)}/prepared", stored_as)[0]


def multi_skill(spark: SparkSession, data_dir: str, settings: prepare.Settings = prepare.MOST_ACTIVE) -> Prepared:
    """The prepared multi-skill answer log with its item-concept table and dictionaries."""
    return _stored(spark, data_dir, prepare.prepare_multi_skill, settings, "answer_log")


def single_skill(spark: SparkSession, data_dir: str, settings: prepare.Settings = prepare.MOST_ACTIVE) -> Prepared:
    """The prepared single-skill log with its item-concept table and dictionaries."""
    return _stored(spark, data_dir, prepare.prepare_single_skill, settings, "skill_log")


def quiz(spark: SparkSession, data_dir: str, settings: prepare.Settings = prepare.MOST_ACTIVE) -> Prepared:
    """The prepared quiz answers with their item-concept table and dictionaries."""
    return _stored(spark, data_dir, prepare.prepare_quiz, settings, "quiz_answers", "question_subjects")


def topic_catalogue(spark: SparkSession, data_dir: str, settings: prepare.Settings = prepare.MOST_ACTIVE) -> Prepared:
    """The prepared named-exercise attempts with their item-concept table and dictionaries."""
    return _stored(spark, data_dir, prepare.prepare_topic_catalogue, settings, "exercise_attempts", "exercise_catalogue")


def prepare_multi_skill_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared responses of the multi-skill answer log."""
    return multi_skill(spark, data_dir).responses


def prepare_single_skill_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared responses of the single-skill log, repeated answers kept."""
    return single_skill(spark, data_dir).responses


def prepare_quiz_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared responses of the three quiz sources."""
    return quiz(spark, data_dir).responses


def prepare_topic_catalogue_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared responses of the named-exercise attempts, item ids in catalogue order."""
    return topic_catalogue(spark, data_dir).responses


def align_q_to_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quiz item-concept table cut to prepared questions, in dense item ids."""
    return quiz(spark, data_dir).item_concepts


def restore_raw_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared multi-skill responses mapped back to raw ids through the dictionaries."""
    prepared = multi_skill(spark, data_dir)
    from proficio.operators.encode import restore_ids
    return restore_ids(prepared.responses.select("user_id", "item_id", "score"),
                       prepared.keys["users"], prepared.keys["items"])


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and id ranges of the prepared multi-skill data set."""
    from proficio.operators.metrics import dataset_stats as stats
    prepared = multi_skill(spark, data_dir)
    return stats(prepared.responses, prepared.item_concepts)


def q_from_skill_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-concept table of the multi-skill log: (problem_id, concept_id, token).  The dictionary of all tokens is written beside it."""
    q, tokens = qmatrix.q_from_delimited(read_table(spark, data_dir, "answer_log"), "problem_id", "list_skill_ids")
    return _written(spark, "skill-lists", dictionary=tokens, item_concepts=q)["item_concepts"]


Q_FROM_SKILL_LISTS_SQL = """
WITH rows AS (SELECT problem_id, seq, list_skill_ids AS l FROM answer_log WHERE list_skill_ids IS NOT NULL),
tok AS (SELECT seq, unnest(generate_series(1, len(string_split(l, ';')))) AS pos, string_split(l, ';') AS parts FROM rows),
toks AS (SELECT seq, pos, parts[pos] AS token FROM tok),
firstpos AS (SELECT token, seq, pos, row_number() OVER (PARTITION BY token ORDER BY seq, pos) AS rn FROM toks),
vocab AS (SELECT token, CAST(row_number() OVER (ORDER BY seq, pos) - 1 AS INTEGER) AS concept_id FROM firstpos WHERE rn = 1),
firsts AS (SELECT problem_id, arg_min(l, seq) AS l FROM rows GROUP BY problem_id),
it AS (SELECT DISTINCT problem_id, unnest(string_split(l, ';')) AS token FROM firsts)
SELECT it.problem_id, vocab.concept_id, it.token FROM it JOIN vocab USING (token)
"""


def q_from_skill_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-concept table of the single-skill log: each problem's first-row skill."""
    q, _ = qmatrix.q_from_column(read_table(spark, data_dir, "skill_log"), "problem_id", "skill_id")
    return q


Q_FROM_SKILL_COLUMN_SQL = """
WITH rows AS (SELECT problem_id, skill_id, seq FROM skill_log WHERE skill_id IS NOT NULL),
vocab AS (SELECT skill_id, CAST(row_number() OVER (ORDER BY min(seq)) - 1 AS INTEGER) AS concept_id FROM rows GROUP BY skill_id),
firsts AS (SELECT problem_id, arg_min(skill_id, seq) AS skill_id FROM rows GROUP BY problem_id)
SELECT problem_id, skill_id, concept_id FROM firsts JOIN vocab USING (skill_id)
"""


def q_from_subject_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-concept table of the question catalogue, numbered catalogue-wide.  The dictionary, and rows whose list can't be read, are
    written beside it."""
    q, subjects, unread = qmatrix.q_from_list(read_table(spark, data_dir, "question_subjects"), "question_id", "subject_ids")
    return _written(spark, "subject-lists", dictionary=subjects, quarantine=unread, item_concepts=q)["item_concepts"]


def q_from_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise topics as concepts: (name, item_id, topic, concept_id)."""
    q, _, _ = qmatrix.q_from_topics(read_table(spark, data_dir, "exercise_catalogue"))
    return q


Q_FROM_TOPICS_SQL = """
WITH rows AS (SELECT name, topic, min(row_pos) AS row_pos FROM exercise_catalogue WHERE topic IS NOT NULL GROUP BY name, topic),
n AS (SELECT name, CAST(row_number() OVER (ORDER BY min(row_pos)) - 1 AS BIGINT) AS item_id FROM rows GROUP BY name),
t AS (SELECT topic, CAST(row_number() OVER (ORDER BY min(row_pos)) - 1 AS INTEGER) AS concept_id FROM rows GROUP BY topic)
SELECT name, item_id, topic, concept_id FROM rows JOIN n USING (name) JOIN t USING (topic)
"""


def q_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-skill item-concept table as one 0/1 flag per dictionary concept."""
    q, vocab = qmatrix.q_from_column(read_table(spark, data_dir, "skill_log"), "problem_id", "skill_id")
    return qmatrix.q_to_wide(q, vocab, "problem_id")


def q_concept_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted concept list per problem of the multi-skill log and the model width."""
    q, _ = qmatrix.q_from_delimited(read_table(spark, data_dir, "answer_log"), "problem_id", "list_skill_ids")
    return qmatrix.q_to_lists(q, "problem_id")


def attach_concept_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every first attempt with its problem's multi-hot concept mask."""
    firsts = answer_log_first_attempts(spark, data_dir).select("user_id", "problem_id")
    q, _ = qmatrix.q_from_delimited(read_table(spark, data_dir, "answer_log"), "problem_id", "list_skill_ids")
    return qmatrix.attach_concepts(firsts, qmatrix.q_to_lists(q, "problem_id"), "problem_id")


def scored_first_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First attempts of answer_log with the truncated integer score ``y``."""
    return answer_log_first_attempts(spark, data_dir).withColumn("y", truncated_score("correct"))


def _k_core_ctes(src: str, user: str, item: str, min_item: int = 15, min_user: int = 15, rounds: int = 10) -> str:
    """SQL common table expressions unrolling ``rounds`` rounds of the k-core; the last is ``core``."""
    ctes = [f"core0 AS (SELECT * FROM {src})"]
    for i in range(1, rounds + 1):
        ctes.append(f"items{i} AS (SELECT * FROM core{i - 1} WHERE {item} IN "
                    f"(SELECT {item} FROM core{i - 1} GROUP BY {item} HAVING count(*) >= {min_item}))")
        ctes.append(f"core{i} AS (SELECT * FROM items{i} WHERE {user} IN "
                    f"(SELECT {user} FROM items{i} GROUP BY {user} HAVING count(*) >= {min_user}))")
    ctes.append(f"core AS (SELECT * FROM core{rounds})")
    return ",\n".join(ctes)


K_CORE_FILTER_SQL = f"""
WITH firsts AS (SELECT user_id, problem_id, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, problem_id ORDER BY seq) AS rn
  FROM answer_log WHERE correct IS NOT NULL) WHERE rn = 1),
{_k_core_ctes("firsts", "user_id", "problem_id")}
SELECT user_id, problem_id, seq FROM core
"""

PREPARE_MULTI_SKILL_LOG_SQL = f"""
WITH firsts AS (SELECT user_id, problem_id, seq, CAST(trunc(correct) AS INTEGER) AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, problem_id ORDER BY seq) AS rn
  FROM answer_log WHERE correct IS NOT NULL AND list_skill_ids IS NOT NULL) WHERE rn = 1),
{_k_core_ctes("firsts", "user_id", "problem_id")},
u AS (SELECT user_id FROM core GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 5000),
r AS (SELECT * FROM core WHERE user_id IN (SELECT user_id FROM u)),
p AS (SELECT problem_id FROM r GROUP BY problem_id ORDER BY count(*) DESC, problem_id LIMIT 10000),
kept AS (SELECT * FROM r WHERE problem_id IN (SELECT problem_id FROM p))
SELECT CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS BIGINT) AS user_id,
       CAST(dense_rank() OVER (ORDER BY problem_id) - 1 AS BIGINT) AS item_id,
       user_id AS raw_user_id, problem_id AS raw_item_id, score, seq
FROM kept
"""

PREPARE_SINGLE_SKILL_LOG_SQL = f"""
WITH rows AS (SELECT min(seq) AS seq, problem_id, user_id, correct FROM skill_log
  WHERE problem_id IS NOT NULL AND user_id IS NOT NULL AND correct IS NOT NULL AND skill_id IS NOT NULL
  GROUP BY problem_id, user_id, correct, skill_id),
u AS (SELECT user_id FROM rows GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 5000),
r AS (SELECT * FROM rows WHERE user_id IN (SELECT user_id FROM u)),
p AS (SELECT problem_id FROM r GROUP BY problem_id ORDER BY count(*) DESC, problem_id LIMIT 10000),
capped AS (SELECT * FROM r WHERE problem_id IN (SELECT problem_id FROM p)),
{_k_core_ctes("capped", "user_id", "problem_id")}
SELECT seq, CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS BIGINT) AS user_id,
       CAST(dense_rank() OVER (ORDER BY problem_id) - 1 AS BIGINT) AS item_id,
       user_id AS raw_user_id, problem_id AS raw_item_id, CAST(trunc(correct) AS INTEGER) AS score
FROM core
"""

PREPARE_QUIZ_FILES_SQL = f"""
WITH q AS (SELECT *, CASE source_file WHEN 'train' THEN 0 WHEN 'test_public' THEN 1
             WHEN 'test_private' THEN 2 ELSE 3 END AS file_rank FROM quiz_answers
           WHERE user_id IS NOT NULL AND question_id IS NOT NULL AND is_correct IS NOT NULL
             AND question_id IN (SELECT question_id FROM question_subjects)),
firsts AS (SELECT answer_id, user_id, question_id, is_correct FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, question_id ORDER BY file_rank, answer_id) AS rn FROM q) WHERE rn = 1),
u AS (SELECT user_id FROM firsts GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 5000),
r AS (SELECT * FROM firsts WHERE user_id IN (SELECT user_id FROM u)),
p AS (SELECT question_id FROM r GROUP BY question_id ORDER BY count(*) DESC, question_id LIMIT 10000),
capped AS (SELECT * FROM r WHERE question_id IN (SELECT question_id FROM p)),
{_k_core_ctes("capped", "user_id", "question_id")}
SELECT CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS BIGINT) AS user_id,
       CAST(dense_rank() OVER (ORDER BY question_id) - 1 AS BIGINT) AS item_id,
       user_id AS raw_user_id, question_id AS raw_item_id, is_correct AS score, answer_id
FROM core
"""

PREPARE_TOPIC_CATALOGUE_LOG_SQL = f"""
WITH cat AS (SELECT name, min(row_pos) AS first_pos FROM exercise_catalogue WHERE topic IS NOT NULL GROUP BY name),
a AS (SELECT seq, user_id, exercise, correct, first_pos FROM exercise_attempts JOIN cat ON exercise = name
      WHERE user_id IS NOT NULL AND correct IS NOT NULL),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, exercise ORDER BY seq) AS rn FROM a) WHERE rn = 1),
u AS (SELECT user_id FROM firsts GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 5000),
r AS (SELECT * FROM firsts WHERE user_id IN (SELECT user_id FROM u)),
p AS (SELECT exercise FROM r GROUP BY exercise ORDER BY count(*) DESC, min(first_pos) LIMIT 10000),
capped AS (SELECT * FROM r WHERE exercise IN (SELECT exercise FROM p)),
{_k_core_ctes("capped", "user_id", "exercise")}
SELECT CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS BIGINT) AS user_id,
       CAST(dense_rank() OVER (ORDER BY first_pos) - 1 AS BIGINT) AS item_id,
       user_id AS raw_user_id, exercise, CASE WHEN correct THEN 1 ELSE 0 END AS score, seq
FROM core
"""

DATASET_STATS_SQL = f"""
WITH firsts AS (SELECT user_id, problem_id, seq, CAST(trunc(correct) AS INTEGER) AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, problem_id ORDER BY seq) AS rn
  FROM answer_log WHERE correct IS NOT NULL AND list_skill_ids IS NOT NULL) WHERE rn = 1),
{_k_core_ctes("firsts", "user_id", "problem_id")},
u AS (SELECT user_id FROM core GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 5000),
r AS (SELECT * FROM core WHERE user_id IN (SELECT user_id FROM u)),
p AS (SELECT problem_id FROM r GROUP BY problem_id ORDER BY count(*) DESC, problem_id LIMIT 10000),
kept AS (SELECT * FROM r WHERE problem_id IN (SELECT problem_id FROM p)),
resp AS (SELECT dense_rank() OVER (ORDER BY user_id) - 1 AS user_id, dense_rank() OVER (ORDER BY problem_id) - 1 AS item_id,
         problem_id FROM kept),
items AS (SELECT DISTINCT problem_id, item_id FROM resp),
rows AS (SELECT problem_id, seq, list_skill_ids AS l FROM answer_log WHERE list_skill_ids IS NOT NULL),
tok AS (SELECT seq, unnest(generate_series(1, len(string_split(l, ';')))) AS pos, string_split(l, ';') AS parts FROM rows),
toks AS (SELECT seq, pos, parts[pos] AS token FROM tok),
firstpos AS (SELECT token, seq, pos, row_number() OVER (PARTITION BY token ORDER BY seq, pos) AS rn FROM toks),
vocab AS (SELECT token, row_number() OVER (ORDER BY seq, pos) - 1 AS concept_id FROM firstpos WHERE rn = 1),
fr AS (SELECT problem_id, arg_min(l, seq) AS l FROM rows GROUP BY problem_id),
it AS (SELECT DISTINCT problem_id, unnest(string_split(l, ';')) AS token FROM fr),
q AS (SELECT items.item_id, vocab.concept_id FROM it JOIN vocab USING (token) JOIN items USING (problem_id))
SELECT (SELECT count(*) FROM resp) AS n_answers,
  (SELECT count(DISTINCT user_id) FROM resp) AS n_users, (SELECT CAST(min(user_id) AS BIGINT) FROM resp) AS min_user,
  (SELECT CAST(max(user_id) AS BIGINT) FROM resp) AS max_user,
  (SELECT count(DISTINCT item_id) FROM resp) AS n_items, (SELECT CAST(min(item_id) AS BIGINT) FROM resp) AS min_item,
  (SELECT CAST(max(item_id) AS BIGINT) FROM resp) AS max_item,
  (SELECT count(DISTINCT item_id) FROM q) AS n_q_items, (SELECT CAST(min(item_id) AS BIGINT) FROM q) AS min_q_item,
  (SELECT CAST(max(item_id) AS BIGINT) FROM q) AS max_q_item,
  (SELECT count(DISTINCT concept_id) FROM q) AS n_concepts, (SELECT CAST(min(concept_id) AS INTEGER) FROM q) AS min_concept,
  (SELECT CAST(max(concept_id) AS INTEGER) FROM q) AS max_concept
"""
