"""The queries' digests over tables with nulls and repeated rows, against plain loops over the same rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from reelstats.llm import queries

WORD = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def docs(folder):
    """Ids and texts; repeated rows are documents of their own."""
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def found(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def runs(hit):
    return sum(a and not b for a, b in zip(hit, [False, *hit]))


def covered(count, starts, length):
    hit = [False] * count
    for start in starts:
        hit[start : start + length] = [True] * length
    return hit


def test_repeated_passages(spark, folder, docs):
    words = [WORD.findall(text or "") for _, text in docs]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    want = []
    for (doc, _), w in zip(docs, words, strict=True):
        hit = covered(len(w), [i for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1], 35)
        left = " ".join(x for x, h in zip(w, hit, strict=True) if not h)
        want.append((doc, len(w), sum(hit), hashlib.sha256(left.encode()).hexdigest()))
    assert found(queries.repeated_passages(spark, folder)) == sorted(want, key=repr)


def test_repeated_bytes(spark, folder, docs):
    texts = [(text or "").encode() for _, text in docs]
    seen = Counter(hash(t[i : i + 200]) for t in texts for i in range(len(t) - 199))
    want = []
    for (doc, _), t in zip(docs, texts, strict=True):
        hit = covered(len(t), [i for i in range(len(t) - 199) if seen[hash(t[i : i + 200])] > 1], 200)
        left = bytes(b for b, h in zip(t, hit, strict=True) if not h)
        want.append((doc, len(t), sum(hit), runs(hit), hashlib.sha256(left).hexdigest()))
    assert found(queries.repeated_bytes(spark, folder)) == sorted(want, key=repr)


def test_near_duplicate_documents(spark, folder, docs):
    prints = []
    for _, text in docs:
        w = WORD.findall(lower(text))
        shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(docs)))
    codes = np.array(prints, np.uint64)
    for i, code in enumerate(codes):
        for j in np.flatnonzero(np.bitwise_count(codes ^ code) <= 3):
            if group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    least = defaultdict(list)
    for g, (doc, _) in zip(group, docs, strict=True):
        least[g].append(doc)
    want = [(doc, f"{p:016x}", min(least[g])) for (doc, _), p, g in zip(docs, prints, group, strict=True)]
    assert found(queries.near_duplicate_documents(spark, folder).select("doc_id", "fingerprint", "component_id")) == sorted(want, key=repr)


def test_benchmark_leaks(spark, folder, docs):
    items = pq.read_table(f"{folder}/benchmark.parquet").to_pylist()
    word, windows = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"), defaultdict(set)
    for item in items:
        w = word.findall(lower(item["text"]))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(item["item_id"])
    sizes, want = sorted({len(k) for k in windows}), []
    for doc, text in docs:
        w, of, hit = word.findall(lower(text)), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if items_here := windows.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    of |= items_here
        names = ",".join(sorted(str(i) for i in of if i is not None))
        want.append((doc, len(w), len(hit), len(of - {None}), hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    assert found(queries.benchmark_leaks(spark, folder)) == sorted(want, key=repr)


def _ids(name, texts, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4").tobytes() for t in texts]


def test_token_file_documents(spark, folder, docs):
    got = sorted(map(tuple, queries.token_file_documents(spark, folder).collect()), key=lambda r: r[1])
    ids = _ids("byte_bpe_50k.json", [t for _, t in docs], 2)
    want = Counter((doc, len(i) // 4, zlib.crc32(i)) for (doc, _), i in zip(docs, ids, strict=True))
    assert Counter((doc, n, crc) for doc, _, n, crc in got) == want
    assert [r[0] for r in got] == sorted(doc for doc, _ in docs)
    assert [r[1] for r in got] == [0, *np.cumsum([r[2] for r in got])[:-1].tolist()]


def test_packed_sequences(spark, folder, docs):
    got, want = queries.packed_sequences(spark, folder).collect(), Counter()
    for (doc, _), ids in zip(docs, _ids("word_bpe_49k.json", [t for _, t in docs], 0), strict=True):
        for piece, at in enumerate(range(0, len(ids), 8192)):
            part = ids[at : at + 8192]
            want[doc, piece, at // 4, len(part) // 4, zlib.crc32(part)] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= 1.01 * sum(r.length for r in got) / 2048 + 1


def test_document_shards(spark, folder, docs):
    got = queries.document_shards(spark, folder).collect()
    want = Counter((doc, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for doc, t in docs)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == want
    slots, sizes = defaultdict(list), Counter()
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert sorted(slots) == list(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {(r.law, r.grown_shard) for r in got} == {("bytes", None)}
    largest = max(r.size for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= largest


def test_document_quality(spark, folder, docs):
    got = queries.document_quality(spark, folder).collect()
    assert sorted(r.doc_id for r in got) == sorted(doc for doc, _ in docs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)


def test_nearest_vectors_hold_nine_of_ten_true_neighbours(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/sf0.01/embeddings.parquet").to_pydict()
    ids, vectors = np.array(rows["vec_id"]), np.array(rows["embedding"], np.float64)
    got = defaultdict(dict)
    for r in queries.nearest_vectors(spark, f"{data_dir}/sf0.01").collect():
        got[r.query_id][r.vec_id] = r.score
    asked, shared = ids[ids % 20 == 0], 0
    for q in asked:
        scores = vectors @ vectors[ids == q][0]
        scores[ids == q] = -np.inf
        shared += len(set(ids[np.argsort(-scores)[:20]].tolist()) & set(got[q]))
        assert len(got[q]) == 20
    assert shared >= 0.9 * 20 * len(asked)


def test_page_main_texts(spark, folder):
    pages = pq.read_table(f"{folder}/pages.parquet").to_pylist()
    got = queries.page_main_texts(spark, folder).collect()
    assert Counter((r.page_id, r.url) for r in got) == Counter((p["page_id"], p["url"]) for p in pages)
    assert all(r.n_chars == len(r.text) for r in got)
    inside = {p["page_id"]: re.search("<article>(.*)</article>", p["html"] or "", re.S) for p in pages}
    words = {k: set(re.sub("<[^>]*>", " ", m[1]).split()) for k, m in inside.items() if m and "&" not in m[1]}
    assert len(words) > 50 and all(set(r.text.split()) <= words[r.page_id] for r in got if r.page_id in words)
