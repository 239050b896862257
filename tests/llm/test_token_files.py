import io
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from proficio.llm.token_files import Encoder, IdReader, IdWriter, from_planes, read_ids, to_planes, with_starts, write_ids

END = 2


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts(n):
    rng = random.Random(n)
    parts = ["a", "Word", " ", "  ", "\n", "\t", "\r\n", "é", "é", "中文", "'s", "'", "12", "²", "٣", "Ⅷ", " ", "　", "\x1c", "\x85", "_", "!?", "😀",
             "<|endoftext|>", "'re "]
    return ["".join(rng.choices(parts, k=rng.randint(0, 15))) for _ in range(n)]


def test_encoder_equals_library(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = Encoder(file.read(), most=50)
    library = Tokenizer.from_file(tokenizer_file)
    for text in odd_texts(5000):
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("planes", [4, 32])
def test_file_round_trip(planes, tmp_path):
    import pyarrow as pa
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 2**32, 1003, dtype=np.uint32)
    assert (from_planes(to_planes(ids, planes), len(ids)) == ids).all()
    out = io.BytesIO()
    writer = IdWriter(out, chunk_ids=100, planes=planes)
    for part in np.split(ids, [1, 1, 90, 550, 1000]):
        writer.add(part.tobytes())
    writer.close()
    reader = IdReader(pa.BufferReader(out.getvalue()))
    for first, n in [(0, 1003), (99, 2), (100, 100), (1002, 1), (5, 0), (1003, 0), (250, 600)]:
        assert reader.read(first, n) == ids[first:first + n].tobytes()
    with pytest.raises(ValueError):
        reader.read(1000, 4)
    with pytest.raises(ValueError):
        IdReader(pa.BufferReader(out.getvalue()[:-9]))


@pytest.mark.parametrize("planes", [4, 32])
def test_corpus_round_trip(spark, tmp_path, tokenizer_file, planes):
    rows = [(i * 7 % 401, text, 0, "x") for i, text in enumerate(odd_texts(400))]
    rows += [(500, None, 1, "y"), (None, "no id", 1, "y"), (3, rows[0][1], 0, "x"), (3, rows[0][1], 0, "x"), (501, "long text " * 100_000, 0, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, file string").repartition(5)
    folder = f"file:{tmp_path}/ids"
    got = read_ids(with_starts(write_ids(docs, folder, END, tokenizer_file, chunk_ids=1000, planes=planes)), folder).orderBy("start").collect()
    library = Tokenizer.from_file(tokenizer_file)
    at = 0
    for row in got:
        assert row.start == at
        at += len(row.ids) // 4
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    expected = sorted((i or -1, library.encode(text or "", add_special_tokens=False).ids + [END]) for i, text, *_ in rows)
    assert sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == expected


def test_empty_table(spark, tmp_path, tokenizer_file):
    documents = write_ids(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/none", END, tokenizer_file)
    assert read_ids(with_starts(documents), f"{tmp_path}/none").count() == 0
