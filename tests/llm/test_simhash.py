"""Near-duplicate groups, against comparing all pairs."""

import random
import re

import pyarrow as pa
import pytest
import xxhash

from reelstats.llm import simhash as module
from reelstats.llm.components import connected_components
from reelstats.llm.simhash import near_duplicates, simhash
from tests.llm.cases import by_id, frame, odd_rows


def fingerprint(text, shingle=3):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(nodes, links):
    """The smallest node that each one reaches."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def check(spark, rows):
    prints = [fingerprint(t) for _, t in rows]
    links = [(a, b) for (a, _), x in zip(rows, prints, strict=True) for (b, _), y in zip(rows, prints, strict=True) if (x ^ y).bit_count() <= 3]
    least = components([i for i, _ in rows], links)
    want = sorted(((i, f"{p:016x}", least[i]) for (i, _), p in zip(rows, prints, strict=True)), key=repr)
    assert by_id(near_duplicates(frame(spark, rows)), "doc_id", "fingerprint", "component_id") == want
    return len(set(least.values()))


def test_groups_as_by_comparing_all(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(40):
        words = [str(rng.randrange(10_000)) for _ in range(rng.randint(2, 300))]
        for _ in range(rng.randint(1, 8)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "Other"
    rng.shuffle(texts)
    assert 40 < check(spark, list(enumerate(texts, 100))) < len(texts)


@pytest.mark.parametrize("long", [2, 7, 30])
def test_long_lists_are_split_without_losing_links(spark, monkeypatch, long):
    """Fingerprints that differ in few bits of two bytes only: most share all their lists."""
    monkeypatch.setattr(module, "LONG", long)
    rng = random.Random(long)
    base = rng.getrandbits(64)
    prints = {base ^ rng.getrandbits(12) << rng.choice([0, 20, 50]) for _ in range(150)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in sorted(prints)]
    lists = {}
    for row in module._comparable(spark.createDataFrame(signed, "fingerprint long")).collect():
        lists.setdefault(row.list, set()).add(row.fingerprint)
    met = {(a, b) for members in lists.values() for a in members for b in members}
    assert max(map(len, lists.values())) < 8 * long
    for (a,) in signed:
        for (b,) in signed:
            assert (a, b) in met or ((a ^ b) & (1 << 64) - 1).bit_count() > 3


def test_lists_are_kept_whole_across_batches(monkeypatch):
    monkeypatch.setattr(module, "_HELD", 5)
    lists = [1, 1, 2, 2, 2, 2, 2, 2, 3, 4, 4]
    batches = [pa.record_batch({"list": lists[i : i + 3], "fingerprint": list(range(11))[i : i + 3]}) for i in range(0, 11, 3)]
    parts = [a.tolist() for a, _ in module._whole_lists(iter(batches))]
    assert sum(parts, []) == lists
    assert all(not set(x) & set(y) for x, y in zip(parts, parts[1:], strict=False))


def test_a_row_without_id_links_others(spark):
    """The middle text has two bits in common with either side that they lack between them."""
    texts = {}
    rng = random.Random(2)
    words = [str(rng.randrange(10_000)) for _ in range(400)]
    for _ in range(60):
        texts[" ".join(words)] = fingerprint(" ".join(words))
        words[rng.randrange(400)] = "new"
    chain = next(
        (a, b, c) for a, x in texts.items() for b, y in texts.items() for c, z in texts.items()
        if (x ^ y).bit_count() <= 3 and (y ^ z).bit_count() <= 3 < (x ^ z).bit_count()
    )
    rows = [(5, chain[0]), (None, chain[1]), (9, chain[2])]
    assert by_id(near_duplicates(frame(spark, rows)), "doc_id", "component_id") == sorted([(5, 5), (None, 5), (9, 5)], key=repr)


def test_odd_texts(spark):
    """Texts without words have fingerprint 0 and form one group."""
    check(spark, [(3, None), (4, ""), (5, " \t\n"), (6, "É€𝄞 x"), (7, "One two"), (8, "one\x0btwo"), (9, "x\x00y"), (10, "a b c")])


def test_null_and_repeated_ids(spark):
    got = by_id(near_duplicates(frame(spark, odd_rows())), "doc_id", "component_id")
    assert len(got) == len(odd_rows())
    assert (None, 1) in got
    assert (3, 3) in got


def test_no_rows(spark):
    assert near_duplicates(frame(spark, [])).count() == 0


def test_long_text():
    text = " ".join(map(str, range(100_000)))
    assert simhash(text.encode(), 3) == fingerprint(text)


def test_distance_is_bounded(spark):
    with pytest.raises(ValueError, match="from 0 to 3"):
        near_duplicates(frame(spark, []), bits=4)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 600)] + [(7, 7), (900, 800), (800, 900)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)]
    rng.shuffle(links)
    joined = {n for a, b in links if a != b for n in (a, b)}
    least = components({n for link in links for n in link}, links)
    assert by_id(connected_components(spark.createDataFrame(links, "a long, b long")), "node", "component") == sorted(((n, least[n]) for n in joined), key=repr)
