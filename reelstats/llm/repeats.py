"""Find every window of a corpus that also starts anywhere else, without comparing documents pair by pair.

Windows are `length` consecutive units (bytes or words). The steps, each one Spark stage:

1. `_segments`: each document is cut into segments, the runs of windows with one anchor (see `windows`). Segments that
   repeat within a task are settled there and leave as one row, so a passage in a third of all documents costs one row
   for each task.
2. `_settle`: segments meet by anchor. Those that are equal as a whole are repeats. Those that share only the anchor,
   as where a common passage ends, must be compared window by window.
3. `_contexts`: documents give the units of these segments, which again meet by anchor. An anchor with more than
   `HOT_ANCHOR` different segments is spread out by single windows.
4. A comparer, given by the caller, tells which windows of these segments occur twice.

Ranges are (first window, number of windows) of a row, which is known by `row_key`: a fingerprint of its id and text, so
null ids and repeated rows need no rule of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.storage import stored
from reelstats.llm.windows import MAX_UNITS, anchors, mix, window_fingerprints

#: Different segments of one anchor that a task compares together.
HOT_ANCHOR = 5_000
#: Segments that a task of the first step holds at once.
_HELD = 4_000_000
#: Rows that the third step sends at once.
_SENT = 5_000

_SEGMENT = "route long, anchor long, segment long, row_key long, first long, windows int, place int, repeated boolean"
_MARK = "row_key long, first long, windows int, place int, anchor long, hot boolean"
_CONTEXT = "route long, row_key long, first long, windows int, place int, units binary"
RANGE = "row_key long, first long, windows int"


@dataclass(frozen=True)
class Windows:
    """What a window is: `length` units; `gram` units make an anchor; units(text bytes) gives the units as numbers that
    each cover `covers` units; `width` bytes hold one unit in what `slices(text bytes)` returns."""

    length: int
    gram: int
    covers: int
    units: Callable[[np.ndarray], np.ndarray]
    slices: Callable[[np.ndarray], np.ndarray]


def text_arrays(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text; null counts as empty."""
    for value in column.cast(pa.large_binary()):
        yield np.frombuffer(value.as_buffer() if value.is_valid else b"", np.uint8)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _batch(schema: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=_names(schema))


def document_segments(units: np.ndarray, shape: Windows) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor fingerprint, segment fingerprint, first window, number of windows, and units from the first to the anchor."""
    step = MAX_UNITS - shape.length
    for begin in range(0, max(1, len(units) - shape.length + shape.covers), step):
        piece = units[begin : begin + step + shape.length - shape.covers]
        grams, windows = window_fingerprints(piece, [shape.gram, shape.length], shape.covers)
        at = anchors(grams, shape.length - shape.gram + 1)
        if len(at):
            firsts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
            lasts = np.concatenate([firsts[1:], [len(at)]]) - 1
            yield grams[at[firsts]], mix(windows[firsts], windows[lasts]), firsts + begin, lasts - firsts + 1, at[firsts] - firsts


def merged_ranges(keys: np.ndarray, firsts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join ranges of one key that follow each other directly, given in order."""
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (firsts[1:] != firsts[:-1] + counts[:-1])])[: len(keys)]
    starts = np.flatnonzero(new)
    sums = np.add.reduceat(counts, starts) if len(starts) else counts
    return keys[starts], firsts[starts], sums


def _segments(shape: Windows):
    def combined(rows: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        anchor, segment, first, windows, place, key = (np.concatenate(x) for x in zip(*rows, strict=True))
        _, index, inverse, counts = np.unique(segment, return_index=True, return_inverse=True, return_counts=True)
        repeated = counts[inverse] > 1
        keys, firsts, sums = merged_ranges(key[repeated], first[repeated], windows[repeated])
        n = len(keys)
        # Settled ranges go anywhere: their route is the row's key.
        none = pa.nulls(n, pa.int64())
        yield _batch(_SEGMENT, keys, none, none, keys, firsts, sums.astype(np.int32), np.zeros(n, np.int32), np.ones(n, bool))
        hashes = (x[index].view(np.int64) for x in (anchor, anchor, segment))
        sizes = (x[index].astype(np.int32) for x in (windows, place))
        yield _batch(_SEGMENT, *hashes, key[index], first[index], *sizes, repeated[index])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for key, text in zip(batch.column("row_key").to_numpy(), text_arrays(batch.column("text")), strict=True):
                for found in document_segments(shape.units(text), shape):
                    rows.append((*found, np.full(len(found[0]), key)))
                    held += len(found[0])
                if held >= _HELD:
                    yield from combined(rows)
                    rows, held = [], 0
        if rows:
            yield from combined(rows)

    return run


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = list(batches)
    if not rows:
        return
    table = pa.Table.from_batches(rows).select(["row_key", "first", "windows", "place", "anchor", "segment", "repeated"])
    settled = pc.is_null(table["anchor"])
    yield from _marks(table.filter(settled))
    met = table.filter(pc.invert(settled))
    before = met["repeated"].to_numpy()
    _, index, inverse, counts = np.unique(met["segment"].to_numpy(), return_index=True, return_inverse=True, return_counts=True)
    anywhere = counts > 1
    anywhere[inverse[before]] = True
    repeated = anywhere[inverse]
    yield from _marks(met.filter(pa.array(repeated & ~before)))
    # One row for each different segment; those of an anchor are compared if any of them isn't settled.
    _, group, sizes = np.unique(met["anchor"].to_numpy()[index], return_inverse=True, return_counts=True)
    unsettled = np.zeros(len(sizes), bool)
    unsettled[group[~repeated[index]]] = True
    chosen = (sizes[group] > 1) & unsettled[group]
    yield from _marks(met.take(pa.array(index[chosen])), sizes[group][chosen] > HOT_ANCHOR)


def _marks(rows: pa.Table, hot: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Ranges that are repeats as a whole or, where hot is given, ranges to compare."""
    n = rows.num_rows
    anchor, hot = (pa.nulls(n, pa.int64()), np.zeros(n, bool)) if hot is None else (rows["anchor"], hot)
    columns = [rows["row_key"], rows["first"], rows["windows"], rows["place"], anchor, hot]
    yield from pa.table(columns, names=_names(_MARK)).to_batches()


def _contexts(shape: Windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for key, text, marks in zip(batch.column("row_key").to_pylist(), text_arrays(batch.column("text")), batch.column("marks").to_pylist(), strict=True):
                slices = shape.slices(text)
                for mark in marks:
                    first, windows, place, route = mark["first"], mark["windows"], mark["place"], mark["anchor"]
                    own = slices[first : first + windows + shape.length - 1]
                    if not mark["hot"]:
                        rows.append((route, key, first, windows, place, own.tobytes()))
                        continue
                    for i in range(windows):
                        window = own[i : i + shape.length].tobytes()
                        digest = int.from_bytes(blake2b(window, digest_size=8).digest(), "little", signed=True)
                        rows.append((digest, key, first + i, 1, place - i, window))
                if len(rows) > _SENT:
                    yield _context_rows(rows)
                    rows = []
        if rows:
            yield _context_rows(rows)

    return run


def _context_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
    return _batch(_CONTEXT, *(pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)))


def keyed_texts(frame: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """row_key, id and text of each row; other columns take no part."""
    return frame.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))


def repeated_ranges(texts: DataFrame, shape: Windows, compare: Callable) -> DataFrame:
    """texts: rows of `keyed_texts`. compare: takes Arrow batches of `_CONTEXT` rows and gives those of `RANGE`.
    Returns one row for each row key that has repeated windows, with all their ranges, in no order."""
    pairs = texts.select("row_key", "text")
    marks = stored(pairs.mapInArrow(_segments(shape), _SEGMENT).repartition("route").mapInArrow(_settle, _MARK), "repeats")
    to_compare = marks.where("anchor is not null").groupBy("row_key")
    to_compare = to_compare.agg(F.collect_list(F.struct("first", "windows", "place", "anchor", "hot")).alias("marks"))
    # With all columns of texts, so that Spark can deal the texts out once for this join and for the caller's own.
    contexts = texts.join(to_compare, "row_key").mapInArrow(_contexts(shape), _CONTEXT)
    compared = contexts.repartition("route").mapInArrow(compare, RANGE)
    ranges = marks.where("anchor is null").select("row_key", "first", "windows").unionByName(compared)
    return ranges.groupBy("row_key").agg(F.collect_list(F.struct("first", "windows")).alias("ranges"))


def covered(ranges: list[dict] | None, length: int, size: int) -> np.ndarray:
    """Which of `size` units lie in any of the windows of these ranges."""
    change = np.zeros(size + 1, np.int32)
    for r in ranges or ():
        change[r["first"]] += 1
        change[r["first"] + r["windows"] + length - 1] -= 1
    return np.cumsum(change[:-1]) > 0
