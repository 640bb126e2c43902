"""Write a corpus as token ids in the order of its document ids, and read it back.

A token file is one of the Parquet files that Spark's writer commits as a whole, so it can lie in any store and a lost
task leaves nothing behind. Its rows are segments of a few hundred thousand ids: the task that wrote it and how many
ids that task wrote before, the documents' ids and sizes, and the tokens as patched frame-of-reference blocks (see
`blocks`), which can be decoded from any block on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm import blocks
from reelstats.llm.tokens import encoder

#: Ids in a segment, but for a longer document, which is never cut.
SEGMENT = 400_000


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode each text with the tokenizer file (without special tokens), put end_id after it, and write all to `folder`,
    a new one, in ascending order of ids (null first). Null and empty texts give the end id alone. Other columns are
    not read. Documents are dealt out by ranges of ids before they are encoded."""
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, held = TaskContext.get().partitionId(), 0, 0
        ids, sizes, tokens = [], [], []

        def segment() -> pa.RecordBatch:
            packed = blocks.encode(np.frombuffer(b"".join(tokens), "<u4"))
            columns = [pa.array([part]), pa.array([start]), pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(ids[0].type)), pa.array([sizes]), pa.array([packed], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["part", "start", "ids", "sizes", "tokens"])

        for batch in batches:
            for at, found in enumerate(encoder(tokenizer).encode(t.as_py() for t in batch.column("text"))):
                found += end
                ids.append(batch.column("id").slice(at, 1))
                sizes.append(len(found) // 4)
                tokens.append(found)
                held += sizes[-1]
                if held >= SEGMENT:
                    yield segment()
                    ids, sizes, tokens, start, held = [], [], [], start + held, 0
        if ids:
            yield segment()

    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(segments, f"part long, start long, ids array<{id_type}>, sizes array<long>, tokens binary").write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document: id, start (the number of ids in all documents before it), n_tokens and ids (their
    bytes, as little-endian unsigned 32-bit integers)."""
    rows = spark.read.parquet(folder)
    parts = rows.groupBy("part").agg(F.max(F.col("start") + F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    # One row for each task that wrote, so this side stays small and the tokens needn't move.
    placed = rows.join(F.broadcast(before), "part").select("ids", "sizes", "tokens", (F.col("start") + F.col("before")).alias("start"))
    id_type = rows.schema["ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sizes = batch.column("sizes")[row].values.to_numpy()
                data = blocks.decode(batch.column("tokens")[row].as_py()).astype("<u4").tobytes()
                ends = np.cumsum(sizes)
                texts = [data[4 * a : 4 * b] for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
                starts = ends - sizes + batch.column("start")[row].as_py()
                yield pa.RecordBatch.from_arrays([batch.column("ids")[row].values, pa.array(starts), pa.array(sizes), pa.array(texts, pa.binary())], names=["id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(documents, f"id {id_type}, start long, n_tokens long, ids binary")


