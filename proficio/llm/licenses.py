"""License notices in texts, by patience alignment with templates.

Words that occur once in a template and once in a stretch of text are anchors: the
longest run of anchors in the same order on both sides is aligned, and the gaps between
them are aligned in the same way.  The share of the template that finds its
place is the coverage; changed names, years and line breaks cost little of it.

The templates are the full texts of common licenses, their standard headers and short
notices.  Where several fit the same place, the one that explains most of it is given;
words missing from the place and words added to it count against a template, and ties go
to the earlier place, then to the name.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from pkgutil import get_data

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from proficio.llm.decontaminate import search_words
from proficio.session import ensure_importable

_GNU = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, " \
       "either version {} of the License, or (at your option) any later version"
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
# Short notices as authors put them into texts, the opening terms of common licenses, and standard headers of source files.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    **{f"CC-{short}-4.0": f"This work is licensed under a Creative Commons {name} 4.0 International License" for short, name in _CC.items()},
    **{f"CC-{short}-4.0 notice": f"Licensed under CC {short} 4.0" for short in _CC if short != "BY-NC"},
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-NC-4.0 notice": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MIT terms": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files, to deal in the Software without restriction",
    "BSD terms": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                 "the following conditions are met",
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with "
                         "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "MPL-2.0 header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                      "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
    "GPL-2.0 header": _GNU.format("General Public License", "2"),
    "GPL-3.0 header": _GNU.format("General Public License", "3"),
    "LGPL-2.1 header": _GNU.format("Lesser General Public License", "2.1"),
    "LGPL-3.0 header": _GNU.format("Lesser General Public License", "3"),
    "AGPL-3.0 header": _GNU.format("Affero General Public License", "3"),
}
# Full texts, in files beside this module; "<license> text" is their template.
TEXTS = ["0BSD", "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1",
         "LGPL-3.0", "MIT", "MIT-0", "MPL-2.0", "Unlicense"]
# Words that tell one license from another; a notice or header without one of its own is another license's.
_TELLING = set(search_words("Apache MIT BSD GNU GPL Mozilla Affero Lesser CC BY SA ND NC Commons ShareAlike NoDerivatives NonCommercial 1 2 3 4"))
_SHORT, _RUN = 60, 4
_FOUND = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))


def align(a: list, b: list) -> list[tuple[int, int]]:
    """Pairs of positions of equal items, rising on both sides, by patience alignment."""
    pairs, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        counts = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {x: i for i, x in enumerate(b[b0:b1], b0) if counts[1][x] == 1}
        anchors = [(i, place[x]) for i, x in enumerate(a[a0:a1], a0) if counts[0][x] == 1 and x in place]
        # longest increasing subsequence: the top of each pile points to the top of the pile before
        tops, piles, back = [], [], {}
        for pair in anchors:
            pile = bisect_left(tops, pair[1])
            back[pair] = piles[pile - 1] if pile else None
            tops[pile:pile + 1], piles[pile:pile + 1] = [pair[1]], [pair]
        run, pair = [], piles[-1] if piles else None
        while pair:
            run.append(pair)
            pair = back[pair]
        if run:
            ends = [(a0 - 1, b0 - 1), *reversed(run), (a1, b1)]
            pairs += run
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(ends, ends[1:]) if i + 1 < k and j + 1 < m]
    return sorted(pairs)


def all_templates() -> dict[str, str]:
    """Notices, headers and full texts by name."""
    return TEMPLATES | {f"{name} text": get_data(__package__, f"license_texts/{name}.txt").decode() for name in TEXTS}


def _runs(words: list[bytes], length: int) -> list:
    return words if length == 1 else list(zip(*(words[i:] for i in range(length))))


def first_places(template: list[bytes]) -> dict:
    """Where each word of a template, or each run of words of a long one, comes first."""
    places = {}
    for i, run in enumerate(_runs(template, 1 if len(template) < _SHORT else _RUN)):
        places.setdefault(run, i)
    return places


def find_notices(words: list[bytes], templates: dict[str, list[bytes]], coverage: float, places: dict[str, dict] | None = None) -> list[dict]:
    """Every place where a template is covered to at least ``coverage``; positions count words, end exclusive.

    Only stretches with enough words of a template, or enough runs of words of a long
    one, are aligned, each at most a quarter longer than it, so the work grows with
    the text and a notice that comes twice is found twice.  ``places`` has the
    ``first_places`` of each template, to be made once for many texts.
    """
    found, runs_of = [], {length: _runs(words, length) for length in (1, _RUN)}
    there = {length: set(runs) for length, runs in runs_of.items()}
    for name, template in templates.items():
        needed, run = -int(-coverage * len(template) // 1), 1 if len(template) < _SHORT else _RUN
        # each missing word breaks at most so many runs as one has words
        least = max(needed - (run - 1) * (len(template) - needed + 1), 1)
        known = places[name] if places else first_places(template)
        if run == 1 and len(known.keys() - there[1]) > len(template) - needed or known.keys().isdisjoint(there[run]):
            continue
        telling = [i for i, word in enumerate(template) if word in _TELLING] if run == 1 else []
        length = len(template) + len(template) // 4 + 1
        hits = [i for i, words_ in enumerate(runs_of[run]) if words_ in known]
        first = end = 0
        while first + least <= len(hits):
            start = hits[first]
            step = 1
            if hits[first + least - 1] < start + length:
                if run > 1:
                    start = max(end, start - known[runs_of[run][start]])
                pairs = align(template, words[start:start + length])
                if len(pairs) >= needed:
                    # once more from where the notice begins, so that the stretch holds all of it
                    start += pairs[0][1]
                    pairs = max(align(template, words[start:start + length]), [(i, j - pairs[0][1]) for i, j in pairs], key=len)
                    end = start + pairs[-1][1] + 1
                    if {i for i, _ in pairs}.issuperset(telling):
                        # words that the template lacks count against it as its missing ones do: they may be another license's terms
                        added = pairs[-1][1] + 1 - pairs[0][1] - len(pairs)
                        found.append((2 * len(pairs) - len(template) - added, {
                            "license": name, "coverage": len(pairs) / len(template), "start": start + pairs[0][1], "end": end}))
                    first = max(bisect_left(hits, end), first + 1)
                    continue
                # a later stretch gains at most one word for each that it moves on
                step = needed - len(pairs) if run > 1 else 1
            first = max(bisect_left(hits, hits[first] + step), first + 1)
    best = []
    for _, f in sorted(found, key=lambda s: (-s[0], s[1]["start"], s[1]["license"])):
        if all(f["end"] <= b["start"] or b["end"] <= f["start"] for b in best):
            best.append(f)
    return sorted(best, key=lambda f: f["start"])


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, coverage: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, notices)`` per row of ``docs``: license, coverage and place in words of each notice, in order.

    ``templates`` are texts by name, ``all_templates()`` if not given.
    Case, punctuation and line breaks do not matter.  Null and empty texts have no notices.
    """
    ensure_importable(docs.sparkSession)
    known = {name: search_words(text) for name, text in (templates or all_templates()).items()}
    places = {name: first_places(words) for name, words in known.items()}

    @arrow_udf("array<struct<license: string, coverage: double, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([find_notices(search_words(t.as_py()), known, coverage, places) for t in texts], _FOUND)
    return docs.select(F.col(id_col), scan(text_col).alias("notices"))
