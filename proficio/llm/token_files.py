"""Token ids of a corpus in files of bit planes.

Ids are written in chunks of fixed size.  A chunk is transposed into planes, the
first bytes (or bits) of all its ids, then the second ones, and so on, and each plane is compressed by
itself with Zstandard: high planes are nearly constant and take almost no room.  A chunk index
at the end of the file tells where each plane lies, so that a reader fetches only the
chunks it needs.

Files follow the order of the documents, and a table beside them says where each document begins.
They are opened with Arrow's file systems (local or shared folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import json
import os
import re
import struct
import sys
import unicodedata
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from proficio.session import ensure_importable, shuffle_partitions

MAGIC = b"IDPLANES"
# Of the file's end: planes of a chunk, ids of a full chunk, chunks, ids of the file, then MAGIC again.
_END = struct.Struct("<IIQQ8s")
_BATCH_BYTES = 1 << 23
_ID = np.dtype("<u4")


def to_planes(ids: np.ndarray, planes: int = 4) -> list[bytes]:
    """Planes of an array of ids: 4 of bytes or 32 of bits, lowest first."""
    data = ids.astype(_ID).view(np.uint8).reshape(-1, 4)
    if planes == 32:
        data = np.unpackbits(data, axis=1, bitorder="little")
        return [np.packbits(plane).tobytes() for plane in data.T]
    return [plane.tobytes() for plane in data.T]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids whose planes are given."""
    data = np.stack([np.frombuffer(plane, np.uint8) for plane in planes])
    if len(planes) == 32:
        data = np.packbits(np.unpackbits(data, axis=1, count=n), axis=0, bitorder="little")
    return np.ascontiguousarray(data.T).view(_ID).ravel()


class IdWriter:
    """Writes ids to an open file in chunks of ``chunk_ids``."""

    def __init__(self, out, chunk_ids: int = 1 << 16, planes: int = 4):
        self.out, self.chunk_ids, self.planes = out, chunk_ids, planes
        self.waiting, self.n_waiting, self.total = [], 0, 0
        self.lengths: list[list[int]] = []
        self.packer = zstandard.ZstdCompressor()
        out.write(MAGIC)

    def add(self, ids: bytes) -> None:
        """Append ids, four bytes each."""
        self.waiting.append(ids)
        self.n_waiting += len(ids) // 4
        self.total += len(ids) // 4
        if self.n_waiting >= self.chunk_ids:
            self._write(self.n_waiting - self.n_waiting % self.chunk_ids)

    def _write(self, n: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), _ID)
        for start in range(0, n, self.chunk_ids):
            packed = [self.packer.compress(plane) for plane in to_planes(ids[start:min(start + self.chunk_ids, n)], self.planes)]
            self.lengths.append([len(plane) for plane in packed])
            self.out.write(b"".join(packed))
        self.waiting, self.n_waiting = [ids[n:].tobytes()], len(ids) - n

    def close(self) -> None:
        """Write the last, shorter chunk and the chunk index."""
        if self.n_waiting:
            self._write(self.n_waiting)
        self.out.write(np.array(self.lengths, _ID).tobytes())
        self.out.write(_END.pack(self.planes, self.chunk_ids, len(self.lengths), self.total, MAGIC))


class IdReader:
    """Reads stretches of ids from an open file; keeps the chunk it read last."""

    def __init__(self, source):
        self.source, size = source, source.size()
        tail = source.read_at(_END.size, size - _END.size) if size >= _END.size else b""
        if tail[-len(MAGIC):] != MAGIC:
            raise ValueError("not a whole file of token ids")
        self.planes, self.chunk_ids, chunks, self.total, _ = _END.unpack(tail)
        index = source.read_at(4 * self.planes * chunks, size - _END.size - 4 * self.planes * chunks)
        self.lengths = np.frombuffer(index, _ID).reshape(chunks, self.planes).astype(np.int64)
        self.starts = len(MAGIC) + np.r_[0, np.cumsum(self.lengths.sum(axis=1))]
        self.last, self.ids = -1, np.empty(0, _ID)

    def _chunk(self, number: int) -> np.ndarray:
        if number != self.last:
            start, end = (int(x) for x in self.starts[number:number + 2])
            data, cuts = self.source.read_at(end - start, start), np.r_[0, np.cumsum(self.lengths[number])]
            unpack = zstandard.ZstdDecompressor().decompress
            n = min(self.chunk_ids, self.total - number * self.chunk_ids)
            self.last, self.ids = number, from_planes([unpack(data[a:b]) for a, b in zip(cuts, cuts[1:])], n)
        return self.ids

    def read(self, first: int, n: int) -> bytes:
        """``n`` ids from place ``first`` on, four bytes each."""
        if first < 0 or first + n > self.total:
            raise ValueError(f"ids {first} to {first + n} of {self.total}")
        parts, end = [], first + n
        while first < end:
            number, at = divmod(first, self.chunk_ids)
            parts.append(self._chunk(number)[at:at + end - first])
            first += len(parts[-1])
        return b"".join(part.tobytes() for part in parts)


# Byte-level tokenizers write bytes as characters: visible ones stand for themselves, the others follow from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}
_BLANK = chr(_HIDDEN[32])
_SPACE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
# How they cut a text into words, if all its numbers are decimal digits.
_CUT = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\w{_SPACE}]|_)+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class Encoder(dict):
    """Ids of texts, four bytes each, as the tokenizer's own ``encode`` gives them.

    A byte-level tokenizer encodes each word by itself, so words that come again are looked up.
    """

    def __init__(self, description: str, most: int = 1_000_000):
        self.tokenizer, self.most = Tokenizer.from_str(description), most
        self.model = self.tokenizer.model
        about = json.loads(description)
        cut = about["pre_tokenizer"] or {}
        self.by_word = (cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
                        and not any(about.get(part) for part in ("normalizer", "post_processor", "truncation", "padding")))
        self.numbers = {c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) in ("Nl", "No")}
        self.added = [token["content"] for token in about["added_tokens"]]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        if word.isascii() and word.isprintable():
            as_bytes = word.replace(" ", _BLANK)
        else:
            as_bytes = word.encode().decode("latin-1").translate(_HIDDEN)
        self[word] = ids = array("I", [token.id for token in self.model.tokenize(as_bytes)]).tobytes()
        return ids

    def ids(self, text: str) -> bytes:
        if self.by_word and (text.isascii() or self.numbers.isdisjoint(text)) and not any(token in text for token in self.added):
            return b"".join(map(self.__getitem__, _CUT.findall(text)))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, _ID).tobytes()


@lru_cache(maxsize=1)
def _encoder(description: str) -> Encoder:
    return Encoder(description)


def write_ids(docs: DataFrame, folder: str, end_id: int, tokenizer_file: str | None = None, chunk_ids: int = 1 << 16, planes: int = 4,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids below ``folder`` in ascending order of document ids.

    Returns the document table ``(doc_id, part, file, first, n_tokens)``: ``part`` numbers the files in order and
    ``first`` is the document's place in its file.  Null and empty texts have the end id
    only.  Rows without an id come first, and rows that repeat an id are all written.  ``tokenizer_file`` is a file of
    the tokenizers library, by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.  ``planes`` is 4 for
    planes of bytes and 32 for planes of bits.  An attempt of a task that failed leaves a file that no row names.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        sent = spark.sparkContext.broadcast(file.read())  # as large as the vocabulary, whatever the corpus
    end = np.array([end_id], _ID).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(sent.value), TaskContext.get().partitionId()
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name = f"ids-{part:06d}-{uuid.uuid4().hex}.planes"
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            writer = IdWriter(out, chunk_ids, planes)
            for batch in batches:
                firsts = [writer.total]
                for text in batch.column(1):
                    writer.add(encoder.ids(text.as_py() or "") + end)
                    firsts.append(writer.total)
                firsts = np.array(firsts, np.int64)
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.full(n, part, np.int32)), pa.array([name] * n, pa.string()),
                                                  pa.array(firsts[:-1]), pa.array(np.diff(firsts))], names=["doc_id", "part", "file", "first", "n_tokens"])
            writer.close()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order)
    ordered.mapInArrow(write, "doc_id long, part int, file string, first long, n_tokens long").write.parquet(f"{folder}/documents")
    return spark.read.parquet(f"{folder}/documents")


def with_starts(documents: DataFrame) -> DataFrame:
    """The document table with ``start``: the number of ids of all documents before each."""
    # one row per file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = documents.groupBy("part").agg(F.sum("n_tokens").alias("_ids")).select("part", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_before"))
    return documents.join(F.broadcast(parts), "part").withColumn("start", F.col("_before") + F.col("first")).drop("_before")


def read_ids(documents: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, start, ids)`` of rows of the document table of ``folder``, which must have ``start``.

    ``ids`` is binary, four bytes per id, lowest first: ``numpy.frombuffer(ids, "<u4")``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        name, source, reader, rows, size = None, None, None, [], 0
        for batch in batches:
            for doc, start, file, first, n in zip(*(column.to_pylist() for column in batch.columns)):
                if file != name:
                    if source:
                        source.close()
                    name, source = file, files.open_input_file(f"{root}/{file}")
                    reader = IdReader(source)
                rows.append((doc, start, reader.read(first, n)))
                size += 4 * n
                if size >= _BATCH_BYTES:
                    yield _documents(rows)
                    rows, size = [], 0
        yield _documents(rows)
        if source:
            source.close()

    ensure_importable(documents.sparkSession)
    places = documents.select("doc_id", "start", "file", "first", "n_tokens").repartitionByRange(
        shuffle_partitions(documents.sparkSession), "start", "doc_id").sortWithinPartitions("start")
    return places.mapInArrow(read, "doc_id long, start long, ids binary")


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], names=["doc_id", "start", "ids"])
