"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors get codes of `CODE_BITS` bits, the signs after rotations that are learned on a sample so that signs keep as much
of the vectors as they can. Codes are cut into substrings of 16 bits, each with an index of its own. Two codes within
`radius` bits of each other have, by the pigeonhole principle, a substring within radius / number of substrings, so
probing every index for the values that near finds all of them. What it finds within the radius is ranked by the vectors.
Queries that have too few vectors within the radius, such as those far from all others, are compared with every vector.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.storage import stored

CODE_BITS = 128
_SUBSTRING = 16
#: Rows on which rotations and radius are learned, at most.
SAMPLE = 10_000
#: The share of true neighbours that the radius holds in the sample. There they lie farther apart than among all rows.
RECALL = 0.96
#: Vectors and queries that one task compares.
BLOCK, QUERIES = 8_192, 10_000
_TOGETHER = 128


@dataclass(frozen=True)
class Codes:
    """rotation: vectors' components, and one for their norm, to code bits. norm: the largest of all vectors."""

    rotation: np.ndarray
    norm: float
    radius: int = 0

    def of(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Codes as rows of 16-bit substrings. With a component that fills all vectors up to one norm, and none for
        queries, the largest inner product is the smallest angle."""
        rest = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(self.norm**2 - (vectors**2).sum(axis=1), 0))
        return np.packbits(np.column_stack([vectors, rest]) @ self.rotation > 0, axis=1).view(np.uint16)


def learn_codes(sample: np.ndarray, norm: float, neighbours: int) -> Codes:
    """Alternate between the signs for a rotation and the best rotation for these signs, from a random one on."""
    random = np.random.default_rng(0)
    full = np.column_stack([sample, np.sqrt(np.maximum(norm**2 - (sample**2).sum(axis=1), 0))])
    rotations, width = [], 0
    while width < CODE_BITS:
        rotation = np.linalg.qr(random.normal(size=(full.shape[1], full.shape[1])))[0]
        for _ in range(20):
            left, _, right = np.linalg.svd(full.T @ np.sign(full @ rotation))
            rotation = left @ right
        rotations.append(rotation)
        width += full.shape[1]
    codes = Codes(np.concatenate(rotations, axis=1)[:, :CODE_BITS], norm)
    queries = sample[:300]
    scores = queries @ sample.T
    np.fill_diagonal(scores, -np.inf)
    nearest = np.argsort(-scores, axis=1)[:, : min(neighbours, max(1, len(sample) - 1))]
    differ = np.bitwise_count(codes.of(queries, True)[:, None] ^ codes.of(sample)[nearest]).sum(axis=2)
    return Codes(codes.rotation, norm, int(np.quantile(differ, RECALL, method="higher")))


def _search(codes: Codes, neighbours: int):
    def block(rows: pa.Table, asked: pa.Table) -> pa.Table:
        ids, vectors = rows["id"].combine_chunks(), _matrix(rows["vector"])
        queries, targets = asked["id"].combine_chunks(), _matrix(asked["vector"])
        order = np.argsort(ids.to_numpy(zero_copy_only=False), kind="stable")
        ids, vectors = ids.take(pa.array(order)), vectors[order]
        known, probes = codes.of(vectors), codes.of(targets, True)
        reach = codes.radius // known.shape[1]
        indexes = [np.unique(column, return_inverse=True) for column in known.T]
        own: dict[object, list[int]] = {}  # ids may repeat
        for i, q in enumerate(ids.to_pylist()):
            own.setdefault(q, []).append(i)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for at in range(0, len(targets), _TOGETHER):
            probe = probes[at : at + _TOGETHER]
            candidates = np.zeros((len(probe), len(ids)), bool)
            for (values, member), part in zip(indexes, probe.T, strict=True):
                candidates |= (np.bitwise_count(values ^ part[:, None]) <= reach)[:, member]
            for i, candidate in enumerate(candidates):
                near = np.flatnonzero(candidate)
                near = near[np.bitwise_count(known[near] ^ probe[i]).sum(axis=1) <= codes.radius]
                near = near[~np.isin(near, own.get(queries[at + i].as_py(), []))]
                near, score = _best(vectors, near, targets[at + i], neighbours)
                found.append((np.full(len(near), at + i), near, score))
        query, row, score = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"query_id": queries.take(pa.array(query)), "id": ids.take(pa.array(row)), "score": score})

    def run(rows: pa.Table, asked: pa.Table) -> pa.Table:
        if rows.num_rows and asked.num_rows:
            return block(rows, asked)
        return pa.table({"query_id": asked["id"].slice(0, 0), "id": rows["id"].slice(0, 0), "score": pa.array([], pa.float64())})

    return run


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _best(vectors: np.ndarray, near: np.ndarray, target: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows with the largest products, ties to the first. Products are summed alike for all rows, so that equal
    vectors get equal scores."""
    rough = vectors[near] @ target
    if len(near) > neighbours:
        least = np.partition(rough, -neighbours)[-neighbours]
        near = near[rough >= least - 1e-9 * max(1.0, abs(least))]
    score = (vectors[near] * target).sum(axis=1)
    order = np.argsort(-score, kind="stable")[:neighbours]
    return near[order], score[order]


def usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id and vector (of doubles) of the rows that can be compared."""
    vector = F.col(vector_col).cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col(id_col).alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & F.coalesce(whole, F.lit(False)) & F.exists("vector", lambda x: x != 0)
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", neighbours: int = 20
) -> DataFrame:
    """For each query the `neighbours` rows of `vectors` with the largest inner product that the index finds, or all others
    if there are fewer.

    Returns query_id, rank (from 1, ties to the smaller id), id (as `id_col`) and score (the inner product in double
    precision). A query's own id is no neighbour of it. Rows whose vector is null, zero, or has null or non-finite
    components take no part, nor do those with a null id or another number of components than most. Other columns are
    not read. Rows and queries meet in blocks, so the work grows with their product.
    """
    rows, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("count"), F.max(_norm()).alias("norm"))
    most = sizes.orderBy(F.desc("count"), "size").first()
    kind = rows.schema["id"].dataType.simpleString()
    if most is None:
        return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, {id_col} {kind}, score double")
    rows, asked = (x.where(F.size("vector") == most["size"]) for x in (rows, asked))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    codes = learn_codes(_matrix(sample["vector"]), most["norm"], neighbours)
    everything = replace(codes, radius=CODE_BITS)
    if most["count"] <= neighbours:
        found = _nearest(rows, asked, everything, most["count"], neighbours)
    else:
        near = stored(_nearest(rows, asked, codes, most["count"], neighbours).where(F.size("best") == neighbours), "neighbours")
        short = asked.join(near, asked["id"] == near["query_id"], "left_anti")
        found = near if short.isEmpty() else near.union(_nearest(rows, short, everything, most["count"], neighbours))
    ranked = found.select("query_id", F.posexplode("best").alias("rank", "row"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("row.id").alias(id_col), "row.score")


def _nearest(rows: DataFrame, asked: DataFrame, codes: Codes, count: int, neighbours: int) -> DataFrame:
    """query_id and best: up to `neighbours` of the `count` rows within the codes' radius, the best first."""
    kind = rows.schema["id"].dataType.simpleString()
    blocks = -(-count // BLOCK)
    query_blocks = max(1, -(-asked.count() // QUERIES))
    left = rows.withColumn("block", _own(blocks)).withColumn("part", _every(query_blocks))
    right = asked.withColumn("part", _own(query_blocks)).withColumn("block", _every(blocks))
    pairs = left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
    found = pairs.applyInArrow(_search(codes, neighbours), f"query_id {kind}, id {kind}, score double")
    # Each block gives at most `neighbours` rows for a query.
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("least"), "id", "score"))), 1, neighbours)
    return found.groupBy("query_id").agg(best.alias("best"))


def _own(blocks: int):
    """The block of a row."""
    return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")


def _every(blocks: int):
    """A copy of the row for each block."""
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def _norm():
    return F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
