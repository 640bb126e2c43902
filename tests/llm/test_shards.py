"""Balance and completeness of shards."""

import zlib
from collections import Counter, defaultdict

import numpy as np

from reelstats.llm.shards import assign_shards, pack
from tests.llm.cases import by_id, frame, odd_rows


def check(spark, rows, shards):
    got = assign_shards(frame(spark, rows), shards).collect()
    want = [(i, len((t or "").encode()) + 1, len((t or "").split()), zlib.crc32((t or "").encode())) for i, t in rows]
    assert sorted(((r.doc_id, r["size"], r.tokens, r.text_crc32) for r in got), key=repr) == sorted(want, key=repr)
    slots = defaultdict(list)
    for r in got:
        assert 0 <= r.shard < shards
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return got


def loads(got, *columns):
    """For each column, the largest shard's share of it as a multiple of the mean."""
    sums = defaultdict(lambda: np.zeros(len(columns)))
    for r in got:
        sums[r.shard] += [r[c] if c else 1 for c in columns]
    return (np.max(list(sums.values()), axis=0) / np.sum(list(sums.values()), axis=0) * len(sums)).tolist()


def test_shards_are_balanced_and_copies_stay_together(spark):
    rng = np.random.default_rng(0)
    texts = [" ".join(["word"] * int(n) + [str(i)]) for i, n in enumerate(rng.lognormal(3, 1, 3000))]
    rows = list(enumerate(texts + texts[:500]))
    got = check(spark, rows, 4)
    size, tokens, count = loads(got, "size", "tokens", None)
    assert size < 1.005
    assert tokens < 1.02
    assert count < 1.05
    homes = defaultdict(set)
    for r in got:
        homes[texts[r.doc_id % 3000]].add(r.shard)
    assert set(map(len, homes.values())) == {1}


def test_copies_beyond_a_share_are_spread(spark):
    got = check(spark, [(i, "the same text" if i % 3 else f"text {i}") for i in range(3000)], 8)
    assert loads(got, "size")[0] < 1.05


def test_odd_rows(spark):
    check(spark, odd_rows(), 16)
    check(spark, [], 16)
    check(spark, [(1, "x" * 3_000_000), (2, None)], 2)


def test_equal_sizes_are_dealt_evenly():
    assert set(Counter(pack(np.ones((64, 3)), 16).tolist()).values()) == {4}
