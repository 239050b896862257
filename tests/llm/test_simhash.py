import numpy as np
import xxhash

from proficio.llm.simhash import fingerprint, simhash_groups


def plain_fingerprint(text, k=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(rows, max_bits=2):
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {}
    for (doc, _), g in zip(rows, group):
        if doc is not None:
            low[g] = min(low.get(g, doc), doc)
    return [(doc, prints[i], low.get(group[i])) for i, (doc, _) in enumerate(rows)]


def test_groups_match_all_pairs(spark):
    # invented texts: a base text with small edits, copies, odd rows
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    rows, n = [], 0
    for _ in range(15):
        base = list(rng.choice(words, 300))
        for _ in range(12):
            text = base.copy()
            for p in rng.integers(0, 300, rng.integers(0, 3)):
                text[p] = "Edit"
            rows.append((n * 7 % 1009, " ".join(text)))
            n += 1
    rows += [(2000, None), (2001, ""), (2002, " \n\t"), (2003, "One"), (2004, "one two"), (2005, "É a É a"), (None, "one"),
             (2003, "One"), (2010, "x y z " * 70000)]
    got = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS fingerprint", "2 AS id"))
    found = sorted(((r[0], r[1] & (1 << 64) - 1, r[2]) for r in got.collect()), key=str)
    assert found == sorted(brute_groups(rows), key=str)
    assert len({r[2] for r in found}) < len(rows) / 2


def test_short_and_empty_texts():
    assert fingerprint(None) == fingerprint(" \t") == 0
    assert fingerprint("Ab cD") == xxhash.xxh64(b"ab cd", seed=42).intdigest()


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
