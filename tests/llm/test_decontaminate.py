"""Test items in documents, against looking up every window."""

import random
import re

import pytest

from reelstats.llm.decontaminate import remove_test_items
from tests.llm.cases import by_id, frame, odd_rows


def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def check(spark, rows, items, length, **options):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - length + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + length]), set()).add(item)
    want = []
    for doc, text in rows:
        w, hit, of = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if found := windows.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    of |= found
        want.append((doc, len(w), len(hit), sorted(of - {None})))
    got = remove_test_items(frame(spark, rows), frame(spark, items, "item_id"), length=length, **options)
    assert by_id(got, "doc_id", "n_words", "n_hit", "items") == sorted(want, key=repr)
    return got


@pytest.mark.parametrize("block_words", [20, 100_000])
def test_hits_as_by_looking_up(spark, block_words):
    rng = random.Random(3)

    def text(n):
        return " ".join(rng.choice("ab") for _ in range(n))

    items = [(i, text(n)) for i, n in enumerate([4, 5, 9, 10, 11, 12, 14, 0, 10])] + [(None, text(12)), (3, text(10))]
    check(spark, [(i, text(rng.randint(0, 60))) for i in range(200)], items, 10, block_words=block_words)


def test_removed_text(spark):
    rows = [(1, "Before. What, is the -- Answer? After!"), (2, "what is the"), (3, None), (4, "nothing of that")]
    got = check(spark, rows, [(8, "what is the answer")], 4)
    assert {r.doc_id: r.kept for r in got.collect()} == {1: "Before. ? After!", 2: "what is the", 3: None, 4: "nothing of that"}


def test_odd_rows(spark):
    items = [(1, "words of a text"), (1, "another text"), (None, "some words of a"), (2, None), (3, ""), (4, "?!"), (5, "É€𝄞 X"), (6, "é€𝄞 x")]
    check(spark, odd_rows(), items, 3)


def test_no_items_or_documents(spark):
    check(spark, odd_rows(), [], 10)
    check(spark, [], [(1, "some words")], 10)


def test_long_text(spark):
    long = " ".join(str(i) for i in range(300_000))
    check(spark, [(1, long)], [(1, " ".join(str(i) for i in range(200_000, 200_030))), (2, "5 6 7")], 10)


@pytest.mark.parametrize(("coverage", "removed"), [(None, 0), (0.95, 0), (0.9, 18)])
def test_changed_items_are_found_by_their_coverage(spark, coverage, removed):
    item = [f"w{i}" for i in range(19)]
    changed = " ".join([*item[:9], "new", *item[9 + 1 :]])
    rows = [(1, f"before {changed} after"), (2, " ".join(item[:8]) + " rest"), (3, " ".join(item[:4] + ["x"] + item[4:8]))]
    got = remove_test_items(frame(spark, rows), frame(spark, [(7, " ".join(item))], "item_id"), length=10, coverage=coverage)
    found = {r.doc_id: (r.n_hit, r.items, r.kept) for r in got.collect()}
    assert found[1] == ((18, [7], "before  new  after") if removed else (0, [], rows[0][1]))
    assert found[2][0] == found[3][0] == 0
