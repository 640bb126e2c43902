"""Licence notices and their inheritance, against cosines worked out in full."""

import math
from collections import Counter

import pytest

from reelstats.llm.licences import TEMPLATES, file_licences, own_licences, terms

MIT = "Released under the MIT License."
CC = "Licensed under CC BY 4.0."


def files(spark, rows):
    return spark.createDataFrame(rows, "path string, text string").selectExpr("*", "'x' AS licence", "1 AS score", "'y' AS term", "'z' AS directory")


def found(result):
    return {r.path: (r.licence, r.origin) for r in result.collect()}


def test_nearest_directory_counts(spark):
    rows = [
        ("a/LICENSE", MIT), ("a/b/code.py", "x = 1"), ("a/b/c/d.py", None), ("a/own.py", f"# {CC}\nx = 2"), ("a/b/c/e/README.md", f"About\n\n{CC}\n"),
        ("a/b/c/e/f.py", ""), ("b/code.py", "print(1)"), ("ab/code.py", "print(2)"), ("top.py", "print(3)"), ("a/other.py", f"# {CC}"), (None, MIT),
    ]
    got = found(file_licences(files(spark, rows)))
    assert got == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/code.py": ("MIT", "a"), "a/b/c/d.py": ("MIT", "a"), "a/own.py": ("CC-BY-4.0", "a/own.py"),
        "a/b/c/e/README.md": ("CC-BY-4.0", "a/b/c/e/README.md"), "a/b/c/e/f.py": ("CC-BY-4.0", "a/b/c/e"), "b/code.py": (None, None),
        "ab/code.py": (None, None), "top.py": (None, None), "a/other.py": ("CC-BY-4.0", "a/other.py"),
    }


def test_scores_are_cosines(spark):
    rows = [(f"f{i}", f"{a} {t} {b}") for i, (_, t) in enumerate(TEMPLATES) for a, b in [("", "")]] + [
        ("g1", "This work is licensed under the MIT License"), ("g2", "a text about the terms of a license"), ("g3", "released under a permit"),
        ("g4", "Our film is licensed under CC BY 4.0 since May"), ("g5", ""), ("g6", None),
    ]
    having = Counter(t for _, text in rows for t in set(terms(text or "")))
    weigh = {t: 1 + math.log((1 + len(rows)) / (1 + n)) for t, n in having.items()}

    def vector(text):
        return {t: n * weigh[t] for t, n in Counter(terms(text or "")).items()}

    def cosine(a, b):
        norm = math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))
        return sum(x * b.get(t, 0) for t, x in a.items()) / norm if norm else 0.0

    best = {path: max((cosine(vector(text), vector(t)), name) for name, t in TEMPLATES) for path, text in rows}
    got = {r.path: (r.score, r.licence) for r in own_licences(files(spark, rows).select("path", "text")).collect()}
    assert set(got) == {path for path, (score, _) in best.items() if score >= 0.7}
    for path, (score, licence) in got.items():
        assert score == pytest.approx(best[path][0])
        assert licence == best[path][1]


def test_notice_over_several_comment_lines(spark):
    text = "#!/bin/sh\n#\n# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following\n# conditions are met\n#\necho"
    assert found(file_licences(files(spark, [("x.sh", text), ("y.sh", "echo " * 100_000)]))) == {"x.sh": ("BSD-3-Clause", "x.sh"), "y.sh": (None, None)}


GNU = "This {} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {}General Public\nLicense as published by the Free Software Foundation; either\nversion {} of the License, or (at your option) any later version."
BSD = """Copyright (c) 2020, Some Body

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

* Redistributions of source code must retain the above copyright notice, this
  list of conditions and the following disclaimer.

* Redistributions in binary form must reproduce the above copyright notice,
  this list of conditions and the following disclaimer in the documentation
  and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES HOWEVER CAUSED, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
ENDORSE = """
* The name of the author may not be used to endorse or promote products
  derived from this software without specific prior written permission.
"""
MIT_TEXT = 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so{}'


def test_relatives_are_told_apart(spark):
    """Notices as they are usually written; the copyright holder is made up."""
    texts = [
        ("GPL-2.0", GNU.format("program", "", "2")), ("GPL-3.0", GNU.format("program", "", "3")), ("GPL-2.0", GNU.format("file", "", "2")),
        ("LGPL-2.1", GNU.format("library", "Lesser ", "2.1")), ("LGPL-3.0", GNU.format("library", "Lesser ", "3")),
        ("LGPL-2.0", GNU.format("library", "Library ", "2")), ("AGPL-3.0", GNU.format("program", "Affero ", "3")),
        ("GPL-2.0", "        GNU GENERAL PUBLIC LICENSE\n           Version 2, June 1991\n\n Copyright (C) 1989, 1991"),
        ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("CC-BY-SA-3.0", "This work is licensed under the Creative Commons Attribution-ShareAlike 3.0 United States License."),
        ("CC-BY-NC-ND-4.0", "Text licensed under CC BY-NC-ND 4.0"), ("CC0-1.0", "Licensed under CC0 1.0"),
        ("BSD-2-Clause", BSD.format("")), ("BSD-3-Clause", BSD.format(ENDORSE)),
        ("MIT", MIT_TEXT.format(", subject to the following conditions:")), ("MIT-0", MIT_TEXT.format(".")),
        ("ISC", "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."),
    ]
    others = [(f"other{i}", "Some page about a film of the year 2020 and its 3 actors") for i in range(60)]
    got = found(file_licences(files(spark, [(f"{i}/x", text) for i, (_, text) in enumerate(texts)] + others)))
    assert [got[f"{i}/x"][0] for i in range(len(texts))] == [licence for licence, _ in texts]


def test_repeated_paths_and_no_rows(spark):
    assert found(file_licences(files(spark, [("a/x", MIT), ("a/x", MIT), ("a/x", "")]))) == {"a/x": ("MIT", "a/x")}
    assert file_licences(files(spark, [])).count() == 0
