"""Remove every stretch of text that occurs twice, to the byte, with a family of suffix arrays.

`repeats` tells which stretches of the corpus need a close look and deals them out by content. A task that gets such
stretches keeps a family of suffix arrays (`SuffixLevels`): each arriving batch gets a suffix array of its own, is
merge-scanned against the arrays already there, and arrays of equal size are merged, so that their sizes grow
geometrically and n suffixes are merged about log2(n / batch) times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelstats.llm.repeats import RANGE, Windows, covered, keyed_texts, merged_ranges, repeated_ranges, text_arrays
from reelstats.llm.schemas import with_id
from reelstats.llm.windows import byte_units, window_fingerprints



class SuffixLevels:
    """Suffixes in sorted arrays whose sizes grow geometrically.

    A suffix is known by the fingerprint of its first `length` bytes, and the arrays are sorted by it: at one fixed
    length this brings equal beginnings together as the alphabetical order would, and compares in one step.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeated = np.empty(0, bool)

    def add(self, prefixes: np.ndarray) -> None:
        """Take a batch; `repeated` then tells for every suffix, in order of arrival, whether it has an equal."""
        ids = np.arange(len(self.repeated), len(self.repeated) + len(prefixes))
        self.repeated = np.concatenate([self.repeated, np.zeros(len(prefixes), bool)])
        order = np.argsort(prefixes)
        level = self._distinct(prefixes[order], ids[order])
        for keys, known in self.levels:
            at = np.minimum(np.searchsorted(keys, level[0]), len(keys) - 1)
            same = keys[at] == level[0]
            self.repeated[known[at[same]]] = True
            self.repeated[level[1][same]] = True
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            keys, known = self.levels.pop()
            keys, known = np.concatenate([keys, level[0]]), np.concatenate([known, level[1]])
            order = np.argsort(keys, kind="stable")
            level = self._distinct(keys[order], known[order])
        if len(level[0]):
            self.levels.append(level)

    def _distinct(self, keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Note neighbours that are equal, and keep the first of them."""
        same = keys[1:] == keys[:-1]
        self.repeated[ids[1:][same]] = True
        self.repeated[ids[:-1][same]] = True
        first = np.concatenate([[True], ~same])[: len(keys)]
        return keys[first], ids[first]


def byte_windows(length: int) -> Windows:
    return Windows(length, min(32, max(8, length // 4)), 8, byte_units, lambda text: text)


def _compare(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, keys, places = SuffixLevels(), [], []
        for batch in batches:
            windows = batch.column("windows").to_numpy().astype(np.int64)
            text = np.frombuffer(b"".join(batch.column("units").to_pylist()), np.uint8)
            begins = np.cumsum(windows + length - 1) - (windows + length - 1)
            inner = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            prefixes = window_fingerprints(byte_units(text), [length], 8)[0]
            levels.add(prefixes[np.repeat(begins, windows) + inner])
            keys.append(np.repeat(batch.column("row_key").to_numpy(), windows))
            places.append(np.repeat(batch.column("first").to_numpy(), windows) + inner)
        if keys:
            found = levels.repeated
            key, place = np.concatenate(keys)[found], np.concatenate(places)[found]
            key, first, count = merged_ranges(key, place, np.ones(len(key), np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(first), pa.array(count, pa.int32())], names=[f.split()[0] for f in RANGE.split(", ")])

    return run


def spans(mask: np.ndarray) -> np.ndarray:
    """Start and end of each run of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]]))).reshape(-1, 2)


def widened(text: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """The mask with all bytes of each character of which it has any."""
    character = np.cumsum(text & 0xC0 != 0x80)
    return (np.bincount(character, mask) > 0)[character]


def remove_repeated_bytes(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, whole_characters: bool = False) -> DataFrame:
    """Remove each byte that a string of `length` bytes covers which also starts anywhere else in the texts.

    All copies go, the first as well; strings do not cross texts and are judged on the input. Returns for each row its
    id (as `id_col`), n_bytes, n_removed, n_spans, spans (start and end of each removed run) and kept (the bytes that
    are left). Null texts count as empty; texts shorter than `length` are kept. Rows with null or repeated ids are
    treated as documents of their own. Other columns are not read. `length` is at least 8. With `whole_characters`, what
    is left of a character at the edge of a removed run goes too, so that kept is valid UTF-8.
    """
    if length < 8:
        raise ValueError("length must be at least 8")
    texts = keyed_texts(documents, id_col, text_col)
    ranges = repeated_ranges(texts, byte_windows(length), _compare(length))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, runs, kept = [], [], []
            for text, found in zip(text_arrays(batch.column("text")), batch.column("ranges").to_pylist(), strict=True):
                gone = covered(found, length, len(text))
                if whole_characters and gone.any():
                    gone = widened(text, gone)
                sizes.append((len(text), int(gone.sum())))
                runs.append([{"start": int(a), "end": int(b)} for a, b in spans(gone)])
                kept.append(text[~gone].tobytes())
            n_bytes, n_removed = zip(*sizes, strict=True)
            types = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column("id"), pa.array(n_bytes), pa.array(n_removed), pa.array([len(r) for r in runs]), pa.array(runs, types), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_bytes", "n_removed", "n_spans", "spans", "kept"])

    cleaned = with_id(texts, "n_bytes long, n_removed long, n_spans long, spans array<struct<start:long,end:long>>, kept binary")
    found = texts.join(ranges, "row_key", "left").select("id", "text", "ranges")
    return found.mapInArrow(clean, cleaned).withColumnRenamed("id", id_col)
