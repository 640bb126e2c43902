"""Token files and packed sequences, against the tokenizers themselves."""

import math
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelstats.llm import blocks, packing, token_files
from reelstats.llm.numbering import numbered
from reelstats.llm.packing import completion, pack_documents, packing_plan
from reelstats.llm.token_files import read_token_files, write_token_files
from reelstats.llm.tokens import Encoder
from tests.llm.cases import by_id, frame, mixed_texts, odd_rows

TOKENIZERS = ("byte_bpe_50k.json", "word_bpe_49k.json")


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids(name, text, end):
    found = Tokenizer.from_file(path(name)).encode(text or "", add_special_tokens=False).ids
    return np.array([*found, end], "<u4").tobytes()


@pytest.mark.parametrize("name", TOKENIZERS)
def test_pieces_give_the_ids_of_the_whole_text(name):
    rng = random.Random(2)
    characters = "ab, .'\n\t  \r  é€𝄞\x00\x01\x1f0123日本-_<>|"
    texts = [None, "", " ", "it's  what\n\n it was　<|endoftext|> [UNK]"] + ["".join(rng.choice(characters) for _ in range(rng.randint(0, 80))) for _ in range(1500)]
    tokenizer = Tokenizer.from_file(path(name))
    want = [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert list(Encoder(path(name)).encode(texts)) == want


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 5000])
@pytest.mark.parametrize("most", [1, 2, 50_000, 2**32 - 1])
def test_blocks_round_trip(size, most):
    values = np.random.default_rng(size).integers(0, most, size, dtype=np.uint32)
    values[::37] = most
    data = blocks.encode(values)
    assert (blocks.decode(data) == values).all()
    if size > 1000:
        assert (blocks.decode(data, 1, 3) == values[256:768]).all()


def test_blocks_are_small_and_checked():
    assert len(blocks.encode(np.random.default_rng(0).integers(0, 50_000, 100_000).astype(np.uint32))) < 2.15 * 100_000
    with pytest.raises(ValueError, match="not a file"):
        blocks.decode(b"x" * 40)


def check_files(spark, rows, folder):
    write_token_files(frame(spark, rows).repartition(5), folder, path(TOKENIZERS[0]), end_id=2)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.id for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()][: len(got)]
    assert all(len(r.ids) == 4 * r.n_tokens for r in got)
    assert sorted((r.id or -1, bytes(r.ids)) for r in got) == sorted((i or -1, ids(TOKENIZERS[0], t, 2)) for i, t in rows)


def test_token_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT", 100)
    check_files(spark, list(enumerate(mixed_texts(7, 200, 50, "abcé"))), f"{tmp_path}/many")
    check_files(spark, odd_rows(), f"{tmp_path}/odd")
    check_files(spark, [], f"{tmp_path}/none")


def check_packing(spark, rows, capacity):
    got = pack_documents(frame(spark, rows), path(TOKENIZERS[1]), end_id=0, capacity=capacity)
    want = []
    for doc, text in rows:
        data = ids(TOKENIZERS[1], text, 0)
        for piece, at in enumerate(range(0, len(data), 4 * capacity)):
            part = data[at : at + 4 * capacity]
            want.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
    assert by_id(got, "doc_id", "piece", "start", "length", "ids_crc32") == sorted(want, key=repr)
    ends = {}
    for r in sorted(got.collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
        assert ends[r.sequence_id] <= capacity
    return len(ends), math.ceil(sum(w[3] for w in want) / capacity)


def test_packing(spark):
    sequences, least = check_packing(spark, list(enumerate(mixed_texts(8, 300, 60, "abcé"))), 64)
    assert sequences <= 1.02 * least + 1


def test_packing_of_odd_rows(spark):
    check_packing(spark, odd_rows(), 4)
    check_packing(spark, [], 2048)
    check_packing(spark, [(1, "word " * 20_000)], 2048)


def test_completion_wastes_least():
    """Against all fillings of small bins."""
    rng = random.Random(4)
    for _ in range(200):
        room, pieces = rng.randint(1, 40), [rng.randint(2, 20) for _ in range(rng.randint(0, 8))]
        sums = {0}
        for p in pieces:
            sums |= {s + p for s in sums if s + p <= room}
        chosen = completion(room, np.bincount(pieces, minlength=room + 1) if pieces else np.zeros(room + 1, np.int64))
        assert sum(chosen) == max(sums)
        assert not set(chosen) - set(pieces)


def test_plan_uses_every_piece_once():
    counts = np.bincount(np.minimum(100, np.random.default_rng(0).lognormal(3, 1, 5000).astype(int) + 1), minlength=101)
    plan = packing_plan(counts, 100)
    used = np.zeros(101, np.int64)
    for times, filling in plan:
        assert sum(filling) <= 100
        np.add.at(used, filling, times)
    assert (used == counts).all()
    assert sum(t for t, _ in plan) <= 1.01 * (counts * np.arange(101)).sum() / 100 + 1


def test_numbers_of_large_groups(spark, monkeypatch):
    monkeypatch.setattr("reelstats.llm.numbering.CELL", 10)
    rows = spark.range(1000).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 0 ELSE id % 7 END AS g")
    got = numbered(rows, "g", ["id"], "n", 1000).groupBy("g").agg({"n": "max", "*": "count"}).collect()
    assert all(r["max(n)"] == r["count(1)"] - 1 for r in got)


def test_fillings_waste_least_also_when_the_search_ends_early():
    """Lengths in steps of three, which rarely fill a sequence exactly, against all sums of pieces."""
    rng = np.random.default_rng(0)
    for _ in range(40):
        counts, room = np.zeros(701, np.int64), int(rng.integers(700, 2049))
        for length in rng.choice(np.arange(301, 701, 3), 60):
            counts[length] += 1
        sums = {0}
        for length in np.flatnonzero(counts):
            sums |= {s + length * k for s in sums for k in range(1, counts[length] + 1) if s + length * k <= room}
        for found in (packing.completion(room, counts), packing.fullest(room, counts)):
            assert sum(found) == max(sums) and all(found.count(n) <= counts[n] for n in found)
    assert packing.fullest(10, np.zeros(11, np.int64)) == []
