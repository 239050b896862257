import random

from proficio.llm.line_templates import drop_repeated_lines

PROSE = "a long line that is found in no other text of number word{}"


def cleaned(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string, at int, n_lines string")
    return [(r.doc_id, r.text, r.n_lines, r.n_repeated) for r in drop_repeated_lines(docs, **options).collect()]


def test_variable_fields_are_generalised(spark):
    rows = [
        (1, PROSE.format("one") + "\nSeen on 2024-01-02 by user 17 of the forum", "x", 1, ""),
        (2, "Seen on 2025-11-30 by user 4 of the forum\nother words are here and they stay\n", "x", 1, ""),
        (3, "Share this page with your friend Ann today\nsix words that are only here", "x", 1, ""),
        (4, "Share this page with your friend Bob today\nsix more words that are different", "x", 1, ""),
        (5, "Share this page with your enemies and never\nseven tokens of which none is shared", "x", 1, ""),
    ]
    got = {r[0]: r[1:] for r in cleaned(spark, rows)}
    assert got[1] == (rows[0][1], 2, 0) and got[3] == (rows[2][1], 2, 0) and got[5] == (rows[4][1], 2, 0)
    assert got[2] == ("other words are here and they stay\n", 3, 1)
    assert got[4] == ("six more words that are different", 2, 1)


def test_copies_short_lines_and_odd_rows(spark):
    text = "Yes.\n" + PROSE.format("two")
    rows = [(7, text, None, None, None), (8, text, None, None, None), (9, text + "\nanother line that only this text has",) + (None,) * 3,
            (None, None, None, None, None), (10, "", "", 0, ""), (11, "Yes.\n\n", "", 0, ""), (12, "Yes.\n\n", "", 0, ""),
            (13, text.replace("two", "three") + " x" * 200000, "", 0, ""),
            # the same row twice is one document, and a line twice in one document is not repeated across documents
            (14, "these five words come twice\nthese five words come twice", "", 0, "")] + [(15, "one more row given two times", "", 0, "")] * 2
    got = sorted(cleaned(spark, rows), key=str)
    expected = [(7, text, 2, 0), (8, "Yes.", 2, 1), (9, "Yes.\nanother line that only this text has", 3, 1), (None, None, 0, 0), (10, "", 1, 0),
                (11, "Yes.\n\n", 3, 0), (12, "Yes.\n\n", 3, 0), (13, rows[7][1], 2, 0), (14, rows[8][1], 2, 0)] + [(15, rows[9][1], 1, 0)] * 2
    assert got == sorted(expected, key=str)


def test_only_repeated_lines_go(spark):
    footer = "this footer stands below all of our pages"
    rows = [(1, f"one text of some words here\n{footer}"), (2, f"春はあけぼの。\nやうやう白くなりゆく山ぎは\n{footer}"), (3, f"Roses are red\n\nViolets are blue\n{footer}"),
            (4, f" \n{footer}\n\u3000"), (5, "| 1 | 2.5 | 30 |\n10 20 30 40 50 60"), (6, "| 7 | 8.5 | 90 |\n11 21 31 41 51 61")]
    got = {r[0]: r[1] for r in cleaned(spark, [(*r, "", 0, "") for r in rows])}
    assert got == {i: text for i, text in rows if i not in (2, 3, 4)} | {
        2: "春はあけぼの。\nやうやう白くなりゆく山ぎは", 3: "Roses are red\n\nViolets are blue", 4: ""}


def test_several_fields_may_vary(spark):
    line = "Posted by user {} in the group {} yesterday"
    own = "a text of its own numbered {}"
    fields = [("Ann", "Travel"), ("Bob", "Books"), ("Ann", "Music"), ("Cid", "Travel")]
    rows = [(i, line.format(*f) + f"\nonly{i} here{i}", "", 0, "") for i, f in enumerate(fields)]
    rows += [(9, "Posted by user groups that never say what they want\n" + own, "", 0, ""), (10, "Posted by user Eve who left us all here", "", 0, "")]
    got = {r[0]: (r[1], r[3]) for r in cleaned(spark, rows)}
    assert got == {0: (rows[0][1], 0), 9: (rows[4][1], 0), 10: (rows[5][1], 0)} | {i: (f"only{i} here{i}", 1) for i in (1, 2, 3)}


def test_short_lines_of_many_documents(spark):
    rights, sentence = "All rights reserved.", "吾輩は猫である。名前はまだ無い。どこで生れたか頓と見当がつかぬ。"
    rows = [(i, f"word{i}\n\n{rights}", "", 0, "") for i in range(12)] + [(20, sentence, "", 0, ""), (21, f"{sentence}\n猫", "", 0, "")]
    got = {r[0]: r[1] for r in cleaned(spark, rows)}
    assert got == {0: rows[0][1], 20: sentence, 21: "猫"} | {i: f"word{i}\n" for i in range(1, 12)}


def test_short_lines_of_two_documents(spark):
    rows = [(1, "Read more\nYes.", "", 0, ""), (2, "Yes.\nRead  more\nno", "", 0, "")]
    assert {r[0]: r[1] for r in cleaned(spark, rows)} == {1: "Read more\nYes.", 2: "Yes.\nno"}


def test_equals_comparison_of_all_lines(spark):
    """Lines that differ in one stretch of a quarter at most, word by word against all lines of earlier documents."""
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "bcdfgh" for b in ("ab", "el", "im")]
    base = [[rng.choice(words) for _ in range(rng.choice([3, 8, 11, 16]))] for _ in range(25)]
    texts = []
    for i in range(120):
        lines = []
        for _ in range(rng.randint(0, 4)):
            line = list(rng.choice(base))
            if len(line) > 4 and rng.random() < 0.6:
                line[rng.randint(3, len(line) - 1)] = f"new{rng.randint(0, 10**9):x}x".translate(str.maketrans("0123456789", "qrstuvwxyz"))
            lines.append(" ".join(line))
        texts.append("\n".join(lines))

    def alike(a, b):
        a, b = a.split(), b.split()
        return len(a) == len(b) and a[:3] == b[:3] and (a == b or len(a) > 4 and sum(x != y for x, y in zip(a, b)) == 1)
    expected, earlier = {}, []
    for i, text in enumerate(texts):
        lines = text.split("\n")
        must = [at for at, line in enumerate(lines) if line and any(alike(line, e) for e in earlier)]
        expected[i] = "\n".join(line for at, line in enumerate(lines) if at not in must)
        earlier += lines
    got = {r[0]: r[1] for r in cleaned(spark, [(i, text, "", 0, "") for i, text in enumerate(texts)])}
    assert sum(expected[i] != text for i, text in enumerate(texts)) > 60
    # lines that vary in several places go too, so what is left may be less, never more
    assert all(set(got[i].split("\n")) <= set(expected[i].split("\n")) | {""} for i in expected)
    assert all(line in got[i] for i, text in enumerate(texts) for line in text.split("\n")
               if line and not any(line.split()[:3] == e.split()[:3] for j in range(i) for e in texts[j].split("\n")))


def test_clashing_columns(spark):
    names = ["_id", "id", "digest", "_digest", "repeated", "lines", "row", "n_lines", "n_repeated", "changed"]
    docs = spark.createDataFrame([(1, "one line that comes twice here", *names), (2, "one line that comes twice here", *names), (3, "", *names), (4, None, *names)],
                                 ["doc_id", "text", *names])
    got = drop_repeated_lines(docs, counts=False, keep_emptied=False).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, "one line that comes twice here", *names), (3, "", *names), (4, None, *names)]


def test_empty_table(spark):
    assert cleaned(spark, []) == []
