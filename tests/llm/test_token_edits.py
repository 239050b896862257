import os
import random

from proficio.llm.token_edits import TokenCounts, TokenTree, count_tokens


def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_edits_give_the_counts_of_a_full_encoding():
    counts, rng = TokenCounts(ranks()), random.Random(4)
    parts = ["word", " ", "  ", "\n", "\n\n ", "'s", "'", "l", "'ll", "12", "345", "é", "😀", ".", "...", " Straße", "\t", "re", "s"]

    def text(n):
        return "".join(rng.choice(parts) for _ in range(rng.randint(0, n)))
    for _ in range(300):
        now = text(80)
        tree = TokenTree(now, counts)
        for _ in range(6):
            assert tree.text() == now and tree.total == len(counts.encoding.encode_ordinary(now))
            start = rng.randint(0, len(now))
            end = rng.randint(start, min(len(now), start + rng.choice([0, 3, 60])))
            new = text(4)
            tree.replace(start, end, new)
            now = now[:start] + new + now[end:]
        assert tree.text() == now and tree.total == len(counts.encoding.encode_ordinary(now))


def test_only_the_touched_region_is_encoded_again():
    tree = TokenTree("some words and more " * 20000, TokenCounts(ranks()))
    tree.replace(200000, 200004, "other")
    assert 0 < tree.encoded < 40


def test_table(spark):
    texts = ["call 0123456789 or 98765432, ok", None, "", "no number", "x 1234567 " * 5000]
    docs = spark.createDataFrame([(i if i else None, t) for i, t in enumerate(texts)], "doc_id long, text string").selectExpr("*", "1 AS n_tokens")
    got = {r[0]: tuple(r)[1:] for r in count_tokens(docs, r"\d{7,}", "<number>").collect()}
    full = TokenCounts(ranks()).encoding.encode_ordinary
    for i, text in enumerate(texts):
        n, edits, after, _ = got[i if i else None]
        assert n == len(full(text or ""))
        import re
        new, k = re.subn(r"\d{7,}", "<number>", text or "")
        assert (edits, after) == (k, len(full(new)))
    assert count_tokens(docs.limit(0), "a", "b").count() == 0
