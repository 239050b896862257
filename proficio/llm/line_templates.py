"""Repeated lines, found by a tree of line templates.

Boilerplate recurs with small changes: a date, a name, a counter.  Each line is
sorted into a tree of fixed depth: by its number of tokens, then by its leading
tokens, and last by the templates that leave one stretch of the line open.
Tokens with digits or without letters count as variable anywhere, and a template
without enough constant words says nothing: rows of two tables are not copies.  A template that occurs in more
than one document marks a repeated line; the first document keeps it and the
others lose it.

Lines may also vary in several places.  Among the lines of one length and beginning,
the words that few others have at their position are the variable ones, up to a quarter
of the line; lines that agree in all the rest share a template.

Short lines and lines with few words count as repeated only as they stand.  A single short token never does: it recurs by chance.

The tree is never built in one place.  A path from root to leaf is a hash, so
parsing a line costs the same however many templates there are, a leaf is an
aggregate over its hash, and no two lines are ever compared.  Most lines are alone in their
node of length and leading tokens; they go no further down.
"""

from __future__ import annotations

import re
from zlib import crc32

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from proficio.session import ensure_importable, pin, scratch_folder

_LINES = "array<struct<at: int, node: bigint, may_vary: smallint, may_open: smallint, numbers: array<smallint>>>"
_PARSED = pa.list_(pa.struct([("at", pa.int32()), ("node", pa.int64()), ("may_vary", pa.int16()), ("may_open", pa.int16()), ("numbers", pa.list_(pa.int16()))]))

_STRETCHES = 4
_SHORT = 12  # a lone token of fewer bytes recurs by chance
_NO_ID = -1 << 63
# UTF-8 bytes that begin a letter; the others begin signs, punctuation and pictures
_LETTER = rb"A-Za-z\xc3-\xe1\xe3-\xee"
_DIGIT = re.compile(rb"[0-9]")
_SIGNS = re.compile(rb"\s[^\s%b]+(?!\S)" % _LETTER)
_VARIABLE = re.compile(rb"[0-9]|^[^%b]+$" % _LETTER)


def _signed(path: int) -> int:
    return path if path < 1 << 63 else path - (1 << 64)


def parse_line(line: bytes, min_tokens: int = 5, leading: int = 3) -> tuple[int, int, int, list[int]] | None:
    """``(node, may_vary, may_open, numbers)`` of a line, or nothing if it can't be told from chance.

    ``node`` is the hash of length and leading tokens, and ``numbers`` stand for the other tokens, 0 for variable ones.
    ``may_vary`` words anywhere may be variable, and a stretch with at most ``may_open`` words may be left open.  A line that counts only as
    it stands is its own node, without numbers.
    """
    tokens = line.split()
    n = len(tokens)
    if not n or n == 1 and len(tokens[0]) < _SHORT:
        return None
    masked = tokens
    if _DIGIT.search(line) or _SIGNS.search(b" " + line):
        masked = [b"<*>" if _VARIABLE.search(token) else token for token in tokens]
    words, needed = n - masked.count(b"<*>"), max(min_tokens - 1, (n + 1) // 2)
    if n < min_tokens or words < needed:
        return _signed(xxhash.xxh64_intdigest(b" ".join(tokens))), 0, 0, []
    start = min(leading, n)
    # two bytes a token: two words of one node that get the same number only pass for one variable word less
    numbers = [crc32(token) % 32767 + 1 for token in masked[start:]] if masked is tokens else [
        0 if token == b"<*>" else crc32(token) % 32767 + 1 for token in masked[start:]]
    node = _signed(xxhash.xxh64_intdigest(b"%d %b" % (n, b" ".join(masked[:start]))))
    return node, min(words // 4, words - needed, 32767), min(words - needed, 32767), numbers


def _paths() -> Column:
    """The leaves of a line: its numbers without one of four stretches; a stretch stays if too few words would be left."""
    def path(i: int) -> Column:
        low, high = (F.floor(F.size("numbers") * j / _STRETCHES).cast("int") for j in (i, i + 1))
        words = F.size(F.filter(F.slice("numbers", low + 1, high - low), lambda number: number != 0))
        rest = F.concat(F.slice("numbers", F.lit(1), low), F.array(F.lit(-1).cast("smallint")), F.slice("numbers", high + 1, F.size("numbers")))
        return F.xxhash64("node", F.lit(i), F.when(words <= F.col("may_open"), rest).otherwise(F.col("numbers")))
    return F.when(F.size("numbers") == 0, F.array("node")).otherwise(F.array(*map(path, range(_STRETCHES))))


def _recurring(leaves: DataFrame, key: str) -> DataFrame:
    """The keys that more than one document holds, with the first of these; ``leaves`` has ``first`` and ``last``."""
    return leaves.groupBy(key).agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first <> last").select(key, "first")


def _varied_lines(lines: DataFrame) -> DataFrame:
    """``(id, digest, at)`` of lines that equal a line of an earlier document but for a few words anywhere."""
    lines = lines.where("may_vary > 1").withColumn("line", F.xxhash64("node", "numbers"))
    # nodes with copies of one line only have nothing that varies
    mixed = lines.groupBy("node").agg(*[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("id", "line")]).where(
        "min_id <> max_id AND min_line <> max_line").select("node")
    # copies of a line are one row from here on
    different = pin(lines.join(mixed, "node", "left_semi").groupBy("line", "node", "may_vary", "numbers").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("first"), F.max("id").alias("last")))
    cells = different.select("line", "node", "may_vary", "copies", F.posexplode("numbers").alias("pos", "number")).where("number <> 0").select(
        "line", "may_vary", "copies", F.xxhash64("node", "pos", "number").alias("cell"))
    counted = cells.drop("copies").join(cells.groupBy("cell").agg(F.sum("copies").alias("seen")), "cell")
    by_line = counted.groupBy("line", "may_vary").agg(F.sort_array(F.collect_list(F.struct("seen", "cell"))).alias("cells"))
    # the rarest words may vary; those as frequent as the next one may not
    least = by_line.withColumn("least", F.coalesce(F.get("cells", F.col("may_vary"))["seen"], F.lit(0)))
    constant = F.sort_array(F.expr("transform(filter(cells, c -> c.seen >= least), c -> c.cell)"))
    templates = pin(least.select("line", F.xxhash64(constant).alias("template")).join(different.select("line", "node", "first", "last"), "line").select(
        "line", "first", "last", F.xxhash64("node", "template").alias("template")))
    found = templates.select("line", "template").join(_recurring(templates, "template"), "template").select("line", "first")
    return lines.select("id", "digest", "at", "line").join(found, "line").where("id <> first").select("id", "digest", "at")


def repeated_lines(docs: DataFrame, min_tokens: int = 5, leading: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the positions of lines whose template an earlier document holds: ``(id, digest, repeated)``.

    ``digest`` is a hash of the text.  "Earlier" is by id; rows with the same id
    are one document, and so are all rows without an id, which come first.
    Documents without repeated lines give no row, and so do null and empty texts.
    """
    spark = docs.sparkSession
    ensure_importable(spark)

    @arrow_udf(_LINES)
    def parse(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            lines = ((at, parse_line(line, min_tokens, leading)) for at, line in enumerate((text or "").encode("utf-8", "replace").split(b"\n")))
            rows.append([(at, *line) for at, line in lines if line])
        return pa.array(rows, _PARSED)

    # written once, so that the texts are parsed once
    folder = scratch_folder(spark, "lines")
    docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.xxhash64(text_col).alias("digest"),
                parse(text_col).alias("lines")).write.parquet(folder)
    lines = spark.read.parquet(folder).select("id", "digest", F.inline("lines"))
    shared = _recurring(lines.select("node", F.col("id").alias("first"), F.col("id").alias("last")), "node")
    lines = pin(lines.join(shared.select("node"), "node", "left_semi").withColumn("paths", F.array_distinct(_paths())))
    leaves = lines.select("id", "digest", "at", F.explode("paths").alias("path"))
    recurring = _recurring(leaves.select("path", F.col("id").alias("first"), F.col("id").alias("last")), "path")
    found = leaves.join(recurring, "path").where("id <> first").select("id", "digest", "at")
    return found.union(_varied_lines(lines.drop("paths"))).groupBy("id", "digest").agg(F.collect_set("at").alias("repeated"))


def drop_repeated_lines(docs: DataFrame, min_tokens: int = 5, leading: int = 3, counts: bool = True, keep_emptied: bool = True,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated lines, with the counts ``n_lines`` and ``n_repeated`` of each text.

    Only the repeated lines go.  If nothing but white space is left, the text is empty, or
    the row goes too without ``keep_emptied``.  Null and empty texts stay as they are; other columns, order and line ends are
    kept.  The counts replace input columns of the same names; without ``counts`` there are none.
    """
    found = repeated_lines(docs, min_tokens, leading, id_col, text_col)
    # the input's columns are put away, so that no name can clash; the text is split once, below the
    # join: an expression inside a lambda would be split again for every line
    rows = docs.select(F.struct(*[c for c in docs.columns if c != text_col]).alias("row"), F.split(text_col, "\n").alias("lines"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.xxhash64(text_col).alias("digest"))
    joined = rows.join(found, ["id", "digest"], "left")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "repeated"), lambda i: F.get("lines", i))
    joined = joined.withColumn("rest", F.when(F.col("repeated").isNotNull(), F.array_join(kept, "\n")))
    rest = F.when(F.col("rest").rlike(r"(?U)\S"), F.col("rest")).otherwise("")
    result = {text_col: F.when(F.col("repeated").isNull(), F.array_join("lines", "\n")).otherwise(rest)}
    if counts:
        result["n_lines"] = F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).cast("long")
        result["n_repeated"] = F.when(F.col("repeated").isNull(), 0).otherwise(F.size("repeated")).cast("long")
    columns = list(dict.fromkeys([*docs.columns, *result]))
    out = joined.select(F.col("repeated").isNotNull().alias("changed"), F.struct(*[
        result[c].alias(c) if c in result else F.col("row")[c].alias(c) for c in columns]).alias("row"))
    return (out if keep_emptied else out.where(~F.col("changed") | (F.col("row")[text_col] != ""))).select("row.*")
