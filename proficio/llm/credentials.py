"""Secrets in texts, with the loose parts of multi-part credentials linked to each other.

Some secrets show by themselves: an assignment to a password, an access
identifier, a long hexadecimal number.  Other parts look like ordinary text: a
40-character key, the address of an endpoint.  These weak candidates are reported
only if a part that complements them lies in the same scope, a stretch of
``reach`` characters around that part.  The scopes are joined with the candidates as
intervals, by numbered stretches of the text, so a join only ever meets what lies
close together.

All steps are built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proficio.session import pin

_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_NAMES = "password|passwd|secret|token|api_?key"
# kind -> (pattern, group whose length counts, least length)
BASE_KINDS = {
    "assign": (f"(?i:{_NAMES}){_VALUE}", 1, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    # every longest run of at least 32; shorter runs are not worth a string each
    "hex": ("[0-9a-f]{32,}", 0, 32),
}
WEAK_KINDS = {
    "key": ("(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    "endpoint": (r"""[a-z]{2,10}://[^\s"'<>]+|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]+)?(?![0-9.])""", 0, 1),
}
# weak kind -> the kinds that complement it
COMPLEMENTS = {"key": ["access"], "endpoint": ["assign", "access"]}
KINDS = {**BASE_KINDS, **WEAK_KINDS}


def _found(text: Column, number: int, pattern: str) -> Column:
    """The matches of a pattern and the lengths of the gaps before, between and after them."""
    return F.struct(F.lit(number).alias("kind_no"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"),
                    F.transform(F.split(text, pattern, -1), F.length).alias("gaps"))


def _spans(marked: DataFrame) -> DataFrame:
    """``(row, kind, start, end)`` of all matches that are long enough, in code points, end exclusive."""
    hits = marked.select("row", F.inline("found")).where(F.size("hits") > 0).select(
        "row", "kind_no", F.posexplode(F.arrays_zip("hits", "gaps")).alias("at", "m")).where("m.hits IS NOT NULL")
    before = Window.partitionBy("row", "kind_no").orderBy("at")
    size = F.length("m.hits")
    ended = hits.withColumn("end", F.sum(F.col("m.gaps") + size).over(before))
    names, long_enough = F.lit(None).cast("string"), F.lit(False)
    for number, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        own = F.col("kind_no") == number
        names = F.when(own, kind).otherwise(names)
        part = F.regexp_extract("m.hits", pattern, group) if group else F.col("m.hits")
        long_enough = F.when(own, F.length(part) >= least).otherwise(long_enough)
    return ended.where(long_enough).select("row", "kind_no", names.alias("kind"), (F.col("end") - size).alias("start"), "end")


def _linked(spans: DataFrame, weak: str, reach: int) -> DataFrame:
    """The spans of a weak kind that touch the scope of a complementary part."""
    scopes = spans.where(F.col("kind").isin(COMPLEMENTS[weak])).select(
        F.col("row").alias("in_row"), (F.col("start") - reach).alias("from"), (F.col("end") + reach).alias("to"))
    scopes = scopes.select("*", F.explode(F.sequence(F.floor(F.col("from") / reach), F.floor(F.col("to") / reach))).alias("stretch"))
    near = (F.col("row") == F.col("in_row")) & (F.floor(F.col("start") / reach) == F.col("stretch")) \
        & (F.col("start") >= F.col("from")) & (F.col("start") <= F.col("to"))
    return spans.where(F.col("kind") == weak).join(scopes, near, "left_semi")


def find_credentials(docs: DataFrame, reach: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` per row of ``docs``: the secrets of its text, by start, then kind.

    A span is ``(start, kind_no, end, kind)``; matches of one kind are leftmost and do
    not overlap, those of different kinds may.  Null and empty texts have no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # weak parts count only beside strong ones
    strong = F.when(text.rlike(f"AKIA|(?i:{_NAMES})"), text)
    found = [_found(text if kind in BASE_KINDS else strong, i, pattern) for i, (kind, (pattern, *_)) in enumerate(KINDS.items())]
    marked = pin(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.array(*found).alias("found")))
    marked = marked.withColumn("found", F.filter("found", lambda f: F.size(f["hits"]) > 0))
    spans = pin(_spans(marked))
    kept = spans.where(F.col("kind").isin(list(BASE_KINDS)))
    for weak in WEAK_KINDS:
        kept = kept.union(_linked(spans, weak, reach))
    by_row = kept.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind_no", "end", "kind"))).alias("spans"))
    none = F.array().cast(by_row.schema["spans"].dataType)
    return marked.join(by_row, "row", "left").select(F.col("id").alias(id_col), F.coalesce("spans", none).alias("spans"))
