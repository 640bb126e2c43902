"""Balance a corpus over shards in bytes, tokens and rows at once, by vector bin packing.

What is packed are cells: groups of documents whose texts' hashes agree, so equal texts stay together. There are a fixed
number of cells for each shard, whatever the corpus, and Spark adds up their sizes; `pack` then places them. A text whose
copies outweigh a cell several times over is first dealt to as many cells as it needs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.numbering import numbered
from reelstats.llm.storage import stored

#: Cells for each shard. A cell is then well below a thousandth of a shard's share, but for very long texts.
CELLS = 2_000


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each row of sizes, whose columns are the dimensions to balance; the first one decides the fine tuning.

    From the largest on, each goes where the dot product of its sizes with the capacity left is highest, among the
    shards that still have room for it, or among all if none has.
    """
    total = sizes.sum(axis=0)
    weights = sizes / np.where(total > 0, total / shards, 1)
    left, placed = np.ones((shards, sizes.shape[1])), np.zeros(len(sizes), np.int64)
    for cell in np.argsort(-weights.max(axis=1), kind="stable"):
        fit = (left >= weights[cell]).all(axis=1)
        score = left @ weights[cell]
        placed[cell] = np.argmax(np.where(fit, score, -np.inf) if fit.any() else left[:, 0])
        left[placed[cell]] -= weights[cell]
    return placed


def assign_shards(documents: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal all documents into shards 0 to shards-1 with nearly equal bytes, and tokens and rows as equal as that allows.

    Returns for each row its id (as `id_col`), size (UTF-8 bytes of the text, plus 1), tokens (runs of characters other
    than white space), text_crc32, shard and slot, its place there (from 0, without gaps). Equal texts share a shard,
    unless they make up more than one shard's share of the bytes, tokens or rows. Null texts count as empty. Rows with
    null or repeated ids are documents of their own. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
    )
    rows = stored(rows, "sizes")
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = rows.agg(*sums).first()
    above = F.lit(False)
    for name in ("size", "tokens", "rows"):
        above |= F.col(name) * shards > (total[name] or 0)
    # Fewer than three for each shard, since each has more than a share of something.
    heavy = [r.text_hash for r in rows.groupBy("text_hash").agg(*sums).where(above).select("text_hash").collect()]
    cells = shards * CELLS
    spread = F.when(F.col("text_hash").isin(heavy), F.xxhash64("id", "text_hash")).otherwise(F.col("text_hash"))
    rows = rows.withColumn("cell", F.pmod(spread, F.lit(cells)).cast("int"))
    sizes = np.zeros((cells, 3))
    for cell, *size in rows.groupBy("cell").agg(*sums).collect():
        sizes[cell] = size
    plan = pa.table({"cell": np.arange(cells, dtype=np.int32), "shard": pack(sizes, shards).astype(np.int32)})
    shard_of = F.broadcast(documents.sparkSession.createDataFrame(plan))  # as many rows as there are cells
    placed = rows.join(shard_of, "cell").select("id", "size", "tokens", "text_crc32", "shard")
    return numbered(placed, "shard", ["id", "text_crc32"], "slot", total["rows"]).withColumnRenamed("id", id_col)
