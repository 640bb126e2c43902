"""Find and remove test items in documents, with a suffix automaton of the items that reads each document as a stream."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.automaton import ItemAutomaton
from reelstats.llm.repeats import text_arrays
from reelstats.llm.schemas import with_id
from reelstats.llm.storage import stored
from reelstats.llm.suffix_dedup import spans
from reelstats.llm.words import word_bounds

#: Words are made of digits, letters and all characters beyond ASCII.
_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_NORMAL = bytes(ord(chr(b).lower()) if b < 0x80 and chr(b).isalnum() else b if b >= 0x80 else 0x20 for b in range(256))


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


def _blocks(items: DataFrame, id_col: str, text_col: str, block_words: int) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Items by blocks of at least `block_words` words in all, but for the last."""
    block, held = [], 0
    for item, text in items.select(id_col, text_col).toLocalIterator():
        words = normal_words((text or "").encode())
        block.append((item, words))
        held += len(words)
        if held >= block_words:
            yield block
            block, held = [], 0
    if block:
        yield block


def _without(text: np.ndarray, hit: np.ndarray) -> bytes:
    """The text without the bytes from the first to the last word of each run of hit words."""
    begins, ends = word_bounds(text, ~_WORD)
    left = np.ones(len(text), bool)
    for first, after in spans(hit):
        left[begins[first] : ends[after - 1]] = False
    return text[left].tobytes()


def _find(automaton):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, listed, runs, kept = [], [], [], []
            before = zip(batch.column("items").to_pylist(), batch.column("spans").to_pylist(), strict=True)
            for text, (items, ranges) in zip(text_arrays(batch.column("text")), before, strict=True):
                words = normal_words(text.tobytes())
                new, of = automaton.value.hits(words)
                hit = np.zeros(len(words), bool)
                for first, after in [*((r["start"], r["end"]) for r in ranges), *new]:
                    hit[first:after] = True
                sizes.append((len(words), int(hit.sum())))
                listed.append(sorted({*items, *of} - {None}))
                runs.append([{"start": int(a), "end": int(b)} for a, b in spans(hit)])
                kept.append(_without(text, hit) if hit.any() else None)
            n_words, n_hit = zip(*sizes, strict=True)
            texts = batch.column("text")
            left = pc.if_else(pa.array([k is None for k in kept]), texts, pa.array(kept, pa.binary()).cast(texts.type))
            columns = [batch.column("id"), texts, pa.array(n_words), pa.array(n_hit), pa.array(listed, batch.column("items").type), pa.array(runs, batch.column("spans").type), left]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "text", "n_words", "n_hit", "items", "spans", "kept"])

    return run


def remove_test_items(
    documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", length: int = 10, coverage: float | None = None, block_words: int = 100_000,
) -> DataFrame:
    """Remove from the documents what they share with test items: `length` or more consecutive words of an item, or all
    words of an item that has fewer. With a `coverage`, also what documents have of an item in stretches of five words or
    more, where these hold that share of the item's words: an item in which a few words were changed.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z in lower case. Returns for each document its
    id (as `id_col`), n_words, n_hit (words in shared runs), items (the ids of the items that the runs are from, sorted),
    spans (first and past-the-end word of each shared stretch) and kept (the text without these stretches; null only for
    a null text). An item with a null id or one that others have still counts; null isn't listed. Null texts have no
    words. Other columns are not read.

    Items are taken in blocks of about `block_words` words, each sent to all machines as one automaton (a few hundred
    bytes a word); documents are read once for each block, and written down between blocks.
    """
    kind = items.schema[item_col].dataType.simpleString()
    found = documents.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
        F.array().cast(f"array<{kind}>").alias("items"), F.array().cast("array<struct<start:long,end:long>>").alias("spans"),
    )
    schema = with_id(found, f"text string, n_words long, n_hit long, items array<{kind}>, spans array<struct<start:long,end:long>>, kept string")
    context = documents.sparkSession.sparkContext
    for number, block in enumerate(_blocks(items, item_col, item_text_col, block_words) if items.take(1) else [[]]):
        automaton = context.broadcast(ItemAutomaton(block, length, coverage))
        found = (stored(found, "items-found") if number else found).mapInArrow(_find(automaton), schema)
    return found.select(F.col("id").alias(id_col), "n_words", "n_hit", "items", "spans", "kept")
