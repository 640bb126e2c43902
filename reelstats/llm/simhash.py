"""Near-duplicate documents by SimHash fingerprints and an inverted index of their bytes.

Two 64-bit fingerprints that differ in at most 3 bits have at least 5 of their 8 bytes in common, at the same places.
The index therefore lists fingerprints by place and value of their bytes, tallies for two fingerprints of a list how many
bytes they share, keeps those with 5 or more and verifies their distance. A list for single bytes would hold one in 256
of all fingerprints, so lists are for three bytes at once: of any 5 places, 3 lie in the same half of the 8, so the
four triples of each half miss no pair.

Where many fingerprints are alike, a list gets long. Those in long lists are listed anew, by all five bytes that a pair must
share, and what is long even then is dealt into blocks, of which each task compares two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.components import connected_components
from reelstats.llm.joins import join_counted
from reelstats.llm.repeats import text_arrays
from reelstats.llm.schemas import with_id
from reelstats.llm.storage import stored

MOST_BITS = 3
_LEAST_BYTES = 8 - MOST_BITS
_TRIPLES = [*combinations(range(4), 3), *combinations(range(4, 8), 3)]
_FIVES = [*combinations(range(8), _LEAST_BYTES)]
#: Fingerprints of a list, or of a block of a longer list, about.
LONG = 4096
#: Rows of whole lists that a task compares at once, about.
_HELD = 1_000_000
#: Links that a task holds before it reduces them to one for each node.
_LINKS = 2_000_000
_BLOCK = 1 << 15


def simhash(text: bytes, shingle: int) -> int:
    """Bit i is set if more than half of the shingles' hashes (XXH64, seed 42) have it set. 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - shingle + 1)
    pairs = zip(begins[:last].tolist(), ends[min(shingle, len(words)) - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in pairs], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, last, _BLOCK):
        part = hashes[at : at + _BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > last, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """id and fingerprint (the 64 bits as a long) of every row."""
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(t.tobytes(), shingle) for t in text_arrays(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values.view(np.int64))], names=["id", "fingerprint"])

    return texts.mapInArrow(run, with_id(texts, "fingerprint long"))


def spanning_links(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For links between the numbers below `size`, the smallest number that each one reaches."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lists and fingerprints of rows sorted by list, cut only between lists."""
    held = np.empty((2, 0), np.int64)
    waiting: list[np.ndarray] = []
    for batch in batches:
        waiting.append(np.stack([batch.column(c).to_numpy() for c in ("list", "fingerprint")]))
        if held.shape[1] + sum(w.shape[1] for w in waiting) >= _HELD:
            held, waiting = np.concatenate([held, *waiting], axis=1), []
            cut = np.searchsorted(held[0], held[0, -1])
            yield held[0, :cut], held[1, :cut]
            held = held[:, cut:]
    held = np.concatenate([held, *waiting], axis=1)
    yield held[0], held[1]


def _near(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a list are compared with the next, the second next and so on: all lists at hand at once."""
        for lists, values in _whole_lists(batches):
            prints = values.view(np.uint64)
            label, at, step = np.arange(len(lists)), np.arange(len(lists)), 0
            found: list[tuple[np.ndarray, np.ndarray]] = []
            while True:
                step += 1
                at = at[at + step < len(lists)]
                at = at[lists[at] == lists[at + step]]
                if not len(at):
                    break
                differ = prints[at] ^ prints[at + step]
                shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
                near = at[shared >= _LEAST_BYTES]
                near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= bits]
                near = near[label[near] != label[near + step]]
                found.append((near, near + step))
                if sum(len(x) for x, _ in found) > _LINKS:
                    label = _joined(found, label)
                    found = []
            label = _joined(found, label)
            linked = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[label[linked]])], names=["a", "b"])

    return run


def _joined(found: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray) -> np.ndarray:
    a = np.concatenate([np.arange(len(label)), *(x for x, _ in found)])
    b = np.concatenate([label, *(y for _, y in found)])
    return spanning_links(a, b, len(label))


def _listed(prints: DataFrame, places: list[tuple[int, ...]]) -> DataFrame:
    """One row for each fingerprint and set of places: the list of those with the same bytes there."""

    def key(number: int, of: tuple[int, ...]) -> Column:
        return F.xxhash64(F.lit(number), *(F.shiftrightunsigned("fingerprint", 8 * place).bitwiseAND(255) for place in of))

    return prints.select(F.explode(F.array(*(key(n, of) for n, of in enumerate(places)))).alias("list"), "fingerprint")


def _long_lists(listed: DataFrame) -> DataFrame:
    return stored(listed.groupBy("list").agg(F.count("*").alias("size")).where(F.col("size") > LONG), "long-lists")


def _comparable(prints: DataFrame) -> DataFrame:
    """Lists of bounded length in which each pair with five bytes in common meets at least once."""
    triples = _listed(prints, _TRIPLES)
    long = _long_lists(triples)
    fives = _listed(triples.join(long, "list", "left_semi").select("fingerprint").distinct(), _FIVES)
    sized = fives.join(_long_lists(fives), "list", "left")
    blocks = F.ceil(F.coalesce("size", F.lit(1)) / LONG)
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.xxhash64("list", F.least(own, other), F.greatest(own, other)))
    return triples.join(long, "list", "left_anti").unionByName(sized.select(F.explode(pairs).alias("list"), "fingerprint"))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, bits: int = 3) -> DataFrame:
    """Fingerprint and group of every document; documents are linked where fingerprints differ in at most `bits` bits.

    Words are what white space (ASCII) separates, with A-Z in lower case; a fingerprint is made of all runs of `shingle`
    words (of the whole text, if it has fewer). Null and empty texts have fingerprint 0 and are linked like any others.
    Returns `id_col`, fingerprint (16 hexadecimal digits) and component_id: the smallest id that links reach, the row's
    own included. Equal fingerprints count as one in the search, so copies cost nothing there. Rows with a null id link
    others like any row; component_id is null only where no row of the group has an id. Rows that share an id but not a
    text are documents of their own. Other columns are not read.
    """
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"bits must be from 0 to {MOST_BITS}")
    rows = stored(fingerprints(documents, id_col, text_col, shingle), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("least"), F.count("*").alias("size")), "distinct-fingerprints")
    lists = _comparable(distinct.select("fingerprint")).repartition("list").sortWithinPartitions("list")
    groups = connected_components(lists.mapInArrow(_near(bits), "a long, b long"))
    grouped = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    grouped = stored(grouped.drop("node"), "grouped-fingerprints")
    least = stored(grouped.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("size")), "least-ids")
    members = grouped.select("component", "fingerprint", F.col("size").alias("copies"))
    named = join_counted(members, least, "component", distinct.count()).select("fingerprint", "component_id", F.col("copies").alias("size"))
    return join_counted(rows, stored(named, "groups"), "fingerprint", rows.count()).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
