"""Pack documents into training sequences of a fixed number of tokens, by bin completion over lengths.

Pieces of equal length are interchangeable, so the plan is made for the number of pieces of each length: a table no longer
than a sequence, whatever the corpus. `completions` finds for the largest piece left the best filling by branch and
bound; the plan uses it as often as its lengths last. Spark then gives each piece its place in the plan by its number
among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.numbering import numbered
from reelstats.llm.storage import stored
from reelstats.llm.tokens import encoder

#: Fillings that the search tries for one largest piece before the least waste is worked out from all reachable sums.
TRIES = 5_000


def completion(room: int, counts: np.ndarray) -> list[int]:
    """Lengths, descending, that fill `room` with the least waste; counts[n] pieces of length n are there.

    Branch and bound over fillings in descending order: a branch takes the largest length that fits first, so a filling
    that another one dominates (the same, but for smaller pieces in place of one) comes later and is only kept if it
    wastes less. The first filling found is best fit, the first incumbent. A branch ends when the pieces it may still
    use can't beat the incumbent, and the search when nothing is wasted.
    """
    lengths = np.flatnonzero(counts[: room + 1])
    volumes = np.cumsum(lengths * counts[lengths])
    best, waste, tries = [], room, 0
    stack = [(room, len(lengths) - 1, [])]
    while stack and waste and tries < TRIES:
        left, last, chosen = stack.pop()
        tries += 1
        if left < waste:
            best, waste = chosen, left
        last = min(last, int(np.searchsorted(lengths, left, "right")) - 1)
        if last < 0 or left - volumes[last] >= waste:
            continue
        stack.append((left, last - 1, chosen))
        length = int(lengths[last])
        if chosen.count(length) < counts[length]:
            stack.append((left - length, last, [*chosen, length]))
    return fullest(room, counts) if stack and waste else best


def fullest(room: int, counts: np.ndarray) -> list[int]:
    """The same, found by adding pieces one size after the other to the set of sums that they can reach.

    Sums are the bits of an integer. k pieces of one length are added as 1, 2, 4, ... of them and the rest, which reach the
    same sums as any number up to k.
    """
    within, sums, steps = (1 << (room + 1)) - 1, 1, []
    for length in map(int, np.flatnonzero(counts[: room + 1])[::-1]):
        if length:
            left, some = min(int(counts[length]), room // length), 1
            while left:
                some = min(some, left)
                steps.append((sums, length, some))
                sums |= sums << (length * some) & within
                left, some = left - some, some * 2
    filled, chosen = sums.bit_length() - 1, []
    for before, length, some in reversed(steps):
        if not before >> filled & 1:
            filled -= length * some
            chosen += [length] * some
    return sorted(chosen, reverse=True)


def packing_plan(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """How often to use which filling, for counts[n] pieces of length n. A few entries for each length at most."""
    counts, plan = counts.copy(), []
    for largest in range(capacity, 0, -1):
        while counts[largest]:
            counts[largest] -= 1
            filling = [largest, *completion(capacity - largest, counts)]
            counts[largest] += 1
            times = min(int(counts[n]) // k for n, k in Counter(filling).items())
            for n in filling:
                counts[n] -= times
            plan.append((times, filling))
    return plan


def _places(plan: list[tuple[int, list[int]]], width: int) -> dict[str, np.ndarray]:
    """For each run of pieces of one length that a filling uses: the first one's key (length, number), the first
    sequence, how many of the length stand in each, and the offset of the first."""
    used, rows, sequence = Counter(), [], 0
    for times, filling in plan:
        offset = 0
        for length, each in Counter(filling).items():
            rows.append((length * width + used[length], sequence, each, offset))
            used[length] += times * each
            offset += length * each
        sequence += times
    columns = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    return dict(zip(("key", "sequence", "each", "offset"), columns, strict=True))


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """id, piece, start, length and ids_crc32 of each piece of at most `capacity` ids."""
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, ids in enumerate(encoder(tokenizer).encode(t.as_py() for t in batch.column("text"))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, *columns = zip(*rows, strict=True)
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            arrays = [batch.column("id").take(pa.array(row)), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))]
            yield pa.RecordBatch.from_arrays(arrays, names=["id", "piece", "start", "length", "ids_crc32"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Put all documents into as few sequences of at most `capacity` tokens as the search finds.

    A document is its ids by the tokenizer file (without special tokens) and end_id; null and empty texts are the end id
    alone. Only documents longer than `capacity` are cut, into full pieces and a last one. Returns for each piece its
    document's id (as `id_col`), piece (from 0), start (its place in the document's ids), length, ids_crc32, sequence_id
    and offset (its place in the sequence; no gaps). Other columns are not read. Rows with null or repeated ids are
    documents of their own.
    """
    pieces = stored(token_pieces(documents, tokenizer, end_id, capacity, id_col, text_col), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():  # at most one row for each length
        counts[length] = count
    width = int(counts.max()) + 1
    places = _places(packing_plan(counts, capacity), width)

    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            key = length * width + number
            at = np.searchsorted(places["key"], key, "right") - 1
            inner, each = key - places["key"][at], places["each"][at]
            sequence, offset = places["sequence"][at] + inner // each, places["offset"][at] + inner % each * length
            columns = [*(batch.column(c) for c in names), pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "sequence_id", "offset"])

    ranked = numbered(pieces, "length", ["id", "piece", "ids_crc32"], "number", int(counts.sum()))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return ranked.select(*names, F.col("number").cast("long").alias("number")).mapInArrow(place, schema).withColumnRenamed("id", id_col)
