"""Removal of repeated bytes and words, against counting all windows."""

from collections import Counter

import pytest

from reelstats.llm import repeats
from reelstats.llm.passage_dedup import remove_repeated_passages
from reelstats.llm.suffix_dedup import SuffixLevels, remove_repeated_bytes
from tests.llm.cases import by_id, frame, mixed_texts, odd_rows


def left_over(sequences, length):
    """For each sequence, which units no repeated window covers."""
    windows = [[tuple(s[i : i + length]) for i in range(len(s) - length + 1)] for s in sequences]
    counts = Counter(w for ws in windows for w in ws)
    result = []
    for s, ws in zip(sequences, windows, strict=True):
        gone = {i + k for i, w in enumerate(ws) if counts[w] > 1 for k in range(length)}
        result.append([i for i in range(len(s)) if i not in gone])
    return result


def bytes_of(rows):
    return [(t or "").encode() for _, t in rows]


def check_bytes(spark, rows, length):
    texts = bytes_of(rows)
    want = [(i, len(t), len(t) - len(k), bytes(t[x] for x in k)) for (i, _), t, k in zip(rows, texts, left_over(texts, length), strict=True)]
    got = remove_repeated_bytes(frame(spark, rows), length=length)
    assert by_id(got.selectExpr("doc_id", "n_bytes", "n_removed", "kept").withColumn("kept", got.kept), "doc_id", "n_bytes", "n_removed", "kept") == sorted(
        ((i, n, r, bytearray(k)) for i, n, r, k in want), key=repr
    )


def check_words(spark, rows, length):
    words = [t.split() for t in bytes_of(rows)]
    want = [(i, len(w), len(w) - len(k), b" ".join(w[x] for x in k).decode()) for (i, _), w, k in zip(rows, words, left_over(words, length), strict=True)]
    assert by_id(remove_repeated_passages(frame(spark, rows), length=length), "doc_id", "n_words", "n_removed", "kept") == sorted(want, key=repr)


@pytest.mark.parametrize(("seed", "length"), [(1, 8), (2, 13), (3, 40)])
def test_bytes_as_by_counting(spark, seed, length):
    check_bytes(spark, list(enumerate(mixed_texts(seed, 150, 60, "abé"))), length)


@pytest.mark.parametrize(("seed", "length"), [(4, 1), (5, 5), (6, 12)])
def test_words_as_by_counting(spark, seed, length):
    check_words(spark, list(enumerate(mixed_texts(seed, 150, 60, "ab"))), length)


def test_odd_rows(spark):
    check_bytes(spark, odd_rows(), 10)
    check_words(spark, odd_rows(), 3)


def test_repeats_within_one_text(spark):
    check_bytes(spark, [(1, "abcdefghij" * 3 + "z"), (2, "a" * 30), (3, "b" * 8)], 8)
    check_words(spark, [(1, "a b c d " * 3 + "z"), (2, "a " * 30), (3, "b " * 4)], 4)


def test_no_rows(spark):
    assert remove_repeated_bytes(frame(spark, [])).count() == 0
    assert remove_repeated_passages(frame(spark, [])).count() == 0


def test_crowded_anchors(spark, monkeypatch):
    """A beginning that many texts share, each going on in its own way."""
    monkeypatch.setattr(repeats, "HOT_ANCHOR", 3)
    rows = [(i, f"a beginning that many share {i * 7919} and an end of its own {i}") for i in range(40)]
    check_bytes(spark, rows, 20)
    check_words(spark, rows, 4)


def test_long_text(spark):
    text = " ".join(str(i * i) for i in range(200_000))
    got = {r.doc_id: r for r in remove_repeated_bytes(frame(spark, [(1, text), (2, "x" + text[500_000:501_000] + "y")])).collect()}
    assert (got[1].n_removed, got[1].n_spans, got[1].spans[0].start) == (1000, 1, 500_000)
    assert bytes(got[2].kept) == b"xy"


def test_whole_characters(spark):
    """Equal last bytes of different characters: the byte strings repeat, the characters they cut don't stay."""
    rows = [(1, "é12345678"), (2, "ĩ" + "12345678")]
    assert {bytes(r.kept) for r in remove_repeated_bytes(frame(spark, rows), length=9).collect()} == {b"\xc3", b"\xc4"}
    assert {bytes(r.kept) for r in remove_repeated_bytes(frame(spark, rows), length=9, whole_characters=True).collect()} == {b""}


def test_least_length(spark):
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeated_bytes(frame(spark, []), length=7)


def test_levels_grow_geometrically():
    import numpy as np

    rng, levels, all_keys = np.random.default_rng(0), SuffixLevels(), []
    for _ in range(60):
        keys = rng.integers(0, 40_000, 500).astype(np.uint64)
        all_keys += keys.tolist()
        levels.add(keys)
        sizes = [len(k) for k, _ in levels.levels]
        assert all(a > 2 * b for a, b in zip(sizes, sizes[1:], strict=False))
    counts = Counter(all_keys)
    assert levels.repeated.tolist() == [counts[k] > 1 for k in all_keys]
