"""Remove passages that repeat across a corpus: seed and extend over words.

Documents meet at *seeds*, the winnowed anchors of `repeats`: word grams picked by content, so that any two equal
passages pick the same ones. From each seed a match is extended word by word to the left and to the right, and what
reaches the threshold length is a repeat; overlapping repeats join to the longest ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelstats.llm.repeats import RANGE, Windows, covered, keyed_texts, merged_ranges, repeated_ranges, text_arrays
from reelstats.llm.suffix_dedup import spans
from reelstats.llm.windows import mix
from reelstats.llm.words import word_bounds, word_fingerprints

#: Rows whose extensions a task holds at once.
_ROWS = 20_000


def _fingerprints(text: np.ndarray) -> np.ndarray:
    return word_fingerprints(text, *word_bounds(text))


def extended_matches(units: np.ndarray, begins: np.ndarray, windows: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """One fingerprint for each window of each row, made by extending from the row's seed.

    Row r has words units[begins[r]:] and its seed stands `places[r]` words after its first. left[d] stands for the d
    words before the seed and right[e] for the e words from it on, so two rows that agree on left[d] and right[length-d]
    share the window that begins d words before the seed.
    """
    most = int(places.max()) + 1
    seed = begins + places
    left = np.zeros((most, len(begins)), np.uint64)
    for d in range(1, most):
        left[d] = mix(left[d - 1], units[np.maximum(seed - d, 0)])
    right = np.zeros((length + 1, len(begins)), np.uint64)
    for e in range(1, length + 1):
        right[e] = mix(right[e - 1], units[np.minimum(seed + e - 1, len(units) - 1)])
    row = np.repeat(np.arange(len(begins)), windows)
    before = places[row] - (np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows))
    return mix(left[before, row], right[length - before, row])


def _compare(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches, keys, firsts = [], [], []
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(at, _ROWS)
                windows, places = (batch.column(c).to_numpy().astype(np.int64) for c in ("windows", "place"))
                units = np.frombuffer(b"".join(batch.column("units").to_pylist()), np.uint64)
                sizes = windows + length - 1
                matches.append(extended_matches(units, np.cumsum(sizes) - sizes, windows, places, length))
                inner = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
                keys.append(np.repeat(batch.column("row_key").to_numpy(), windows))
                firsts.append(np.repeat(batch.column("first").to_numpy(), windows) + inner)
        if matches:
            _, inverse, counts = np.unique(np.concatenate(matches), return_inverse=True, return_counts=True)
            found = counts[inverse] > 1
            key, first, count = merged_ranges(np.concatenate(keys)[found], np.concatenate(firsts)[found], np.ones(found.sum(), np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(first), pa.array(count, pa.int32())], names=[f.split()[0] for f in RANGE.split(", ")])

    return run


def word_windows(length: int) -> Windows:
    return Windows(length, max(1, length // 4), 1, _fingerprints, _fingerprints)


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 35) -> DataFrame:
    """Remove each word that `length` consecutive words cover which also start anywhere else in the texts.

    Words are what white space (ASCII) separates and are compared as they are. All copies go, the first as well;
    passages do not cross texts and are judged on the input. Returns for each row its id (as `id_col`), n_words,
    n_removed, spans (first and past-the-end word of each removed passage) and kept (the words left, joined by one
    space). Null texts have no words. Rows with null or repeated ids are treated as documents of their own. Other
    columns are not read.
    """
    texts = keyed_texts(documents, id_col, text_col)
    ranges = repeated_ranges(texts, word_windows(length), _compare(length))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, runs, kept = [], [], []
            for text, found in zip(text_arrays(batch.column("text")), batch.column("ranges").to_pylist(), strict=True):
                words = text.tobytes().split()
                gone = covered(found, length, len(words))
                sizes.append((len(words), int(gone.sum())))
                runs.append([{"start": int(a), "end": int(b)} for a, b in spans(gone)])
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g] if gone.any() else words))
            n_words, n_removed = zip(*sizes, strict=True)
            types = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column("id"), pa.array(n_words), pa.array(n_removed), pa.array(runs, types), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "n_removed", "spans", "kept"])

    kind = texts.schema["id"].dataType.simpleString()
    cleaned = f"id {kind}, n_words long, n_removed long, spans array<struct<start:long,end:long>>, kept string"
    found = texts.join(ranges, "row_key", "left").select("id", "text", "ranges")
    return found.mapInArrow(clean, cleaned).withColumnRenamed("id", id_col)
