from proficio.llm.decontaminate import search_words
from proficio.llm.licenses import TEMPLATES, TEXTS, align, all_templates, find_notices, scan_licenses


def test_alignment_is_ordered_and_recursive():
    a, b = "x a b a c d y z".split(), "q a b a d c y q z".split()
    pairs = align(a, b)
    assert all(a[i] == b[j] for i, j in pairs) and pairs == sorted(pairs)
    assert len({j for _, j in pairs}) == len(pairs) == 6  # a b a, one of c and d, y z
    assert align([], b) == [] and align(a, a) == [(i, i) for i in range(len(a))]


def test_notices_are_found_where_they_stand(spark):
    terms = TEMPLATES["MIT terms"].replace("person", "user").replace("free of charge", "free of any charge")
    rows = [(1, "Some words.\nLicensed under the Apache\nLicense, version 2.0! More " + "the license of words " * 50),
            (2, f"{terms}. Then again: {terms}."), (3, "the version of a license under which this is licensed"), (4, None), (5, ""),
            (None, "released UNDER the mit license"), (6, "under the " * 100000 + "Released under the MIT License")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS notices")
    got = {r.doc_id: [(n.license, round(n.coverage, 2), n.start, n.end) for n in r.notices] for r in scan_licenses(docs).collect()}
    assert got[1] == [("Apache-2.0", 1.0, 2, 10)] and got[3] == got[4] == got[5] == [] and got[None] == [("MIT", 1.0, 0, 5)]
    assert got[6] == [("MIT", 1.0, 200000, 200005)]
    assert [n[0] for n in got[2]] == ["MIT terms"] * 2 and all(0.9 < n[1] < 1 for n in got[2])
    assert scan_licenses(docs.limit(0)).count() == 0


def test_every_template_finds_itself():
    known = {name: search_words(text) for name, text in TEMPLATES.items()}
    for name, words in known.items():
        assert name in [n["license"] for n in find_notices(words, known, 1.0)]


def test_full_texts_headers_and_versions():
    known = {name: search_words(text) for name, text in all_templates().items()}

    def names(text):
        return [n["license"] for n in find_notices(search_words(text), known, 0.8)]
    for name in TEXTS:
        text = all_templates()[f"{name} text"]
        assert names(f"Some words before. {text} And some after. {text}") == [f"{name} text"] * 2
    for name, text in TEMPLATES.items():
        assert names(f"Some words before. {text}. And some after.") == [name]
    gnu = "This program is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as " \
          "published by\n# the Free Software Foundation{} either version {} of the License, or\n# (at your option) any later version."
    assert names(gnu.format(":", ",", 3)) == ["GPL-3.0 header"] and names(gnu.format(";", ";", 2)) == ["GPL-2.0 header"]
    assert names("Released under the BSD License") == names(gnu.format(":", ",", 9)) == []


def test_relatives_are_told_apart():
    known = {name: search_words(text) for name, text in all_templates().items()}

    def names(text):
        return [n["license"] for n in find_notices(search_words(text), known, 0.8)]
    texts = all_templates()
    for name in ("AGPL-3.0", "GPL-3.0", "BSD-4-Clause", "BSD-3-Clause", "BSD-2-Clause", "MIT-0", "MIT", "0BSD", "ISC"):
        # made-up changes as authors make them: another holder's name, a lost line, a word put in
        changed = texts[f"{name} text"].replace("COPYRIGHT HOLDERS", "REGENTS").replace("the organization", "Example Labs and others")
        lines = changed.splitlines()
        assert names(f"Copyright 2020 Example Labs\n{changed}") == [f"{name} text"]
        assert names("\n".join(lines[:-1])) == names(changed.replace("WARRANTIES", "WARRANTIES AT ALL", 1)) == [f"{name} text"]
