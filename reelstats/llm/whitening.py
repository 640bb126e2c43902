"""Whitening of embeddings, from exact integer covariances counted on bit planes.

Components become integers. Tasks cut each dimension's integers, less their smallest in the batch, into bit planes, one bit
for each row, packed into words. The cross-product of two dimensions is then a sum of popcounts of ANDed planes, weighted by
powers of two. All sums are integers, so neither the order of rows nor a task that ran again changes them. They are centred
as integers too, and only the finished covariance is turned into floating-point numbers for its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats.llm.schemas import with_id

#: Rows whose components are this large after scaling take no part: their products would leave the range of exact sums.
LARGEST = 2.0**40
#: Rows that are cut into bit planes together.
_TOGETHER = 16_384


@dataclass(frozen=True)
class Whitening:
    """What the fitted rows have in common. `sums` and `rows` are exact; components are in falling order of variance."""

    rows: int
    sums: list[int]
    vectors: np.ndarray
    variances: np.ndarray
    total: float


def usable(frame: DataFrame, vector_col: str) -> Column:
    """Whether the vector can be whitened: not null or empty, all components finite and not huge."""
    vector = F.col(vector_col).cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def cross_products(values: np.ndarray) -> np.ndarray:
    """Sums over all rows of the products of each two columns of non-negative integers below 2**62, as exact integers."""
    dimensions = values.shape[1]
    widths = [int(v).bit_length() for v in values.max(axis=0)]
    packed = [np.packbits((values >> bit) & 1 == 1, axis=0) for bit in range(max(widths))]  # bit, then byte of rows, dimension
    owner = np.array([d for d in range(dimensions) for _ in range(widths[d])], np.int64)
    weight = np.array([1 << bit for d in range(dimensions) for bit in range(widths[d])], object)
    rows = -(-len(values) // 64) * 8
    planes = np.zeros((len(owner), rows), np.uint8)
    at = 0
    for d in range(dimensions):
        for bit in range(widths[d]):
            planes[at, : packed[bit].shape[0]] = packed[bit][:, d]
            at += 1
    words = planes.view(np.uint64)
    sums = np.zeros((dimensions, dimensions), object)
    if not len(owner):
        return sums
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    for at in range(len(owner)):
        counts = np.bitwise_count(words[at] & words).sum(axis=1, dtype=np.int64)
        # Within 2**62 the weighted counts of one dimension are added as machine integers.
        weighted = counts * weight.astype(np.int64) if max(widths) < 40 else counts.astype(object) * weight
        sums[owner[at], owner[starts]] += np.add.reduceat(weighted, starts).astype(object) * weight[at]
    return sums


def _scatter(scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.floor(_matrix(batch.column("vector")) * scale).astype(np.int64)
            for at in range(0, len(values), _TOGETHER):
                part = values[at : at + _TOGETHER]
                least = part.min(axis=0)
                sums = (part - least).sum(axis=0).astype(object)
                offset = least.astype(object)
                crossed = cross_products(part - least)
                crossed = crossed + np.outer(offset, sums) + np.outer(sums, offset) + len(part) * np.outer(offset, offset)
                sums = sums + len(part) * offset
                left, right = np.triu_indices(len(offset))
                # The sums of the dimensions themselves stand beside their products with an entry that is always 1.
                places = np.concatenate([left, np.arange(len(offset))]), np.concatenate([right, np.full(len(offset), -1)])
                exact = [Decimal(int(v)) for v in (*crossed[left, right], *sums)]
                yield pa.RecordBatch.from_arrays([pa.array(places[0]), pa.array(places[1]), pa.array(exact, pa.decimal128(38, 0))], names=["left", "right", "total"])

    return run


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def fit_whitening(vectors: DataFrame, scale: int = 64) -> Whitening:
    """Learn from all rows of the column vector, whose arrays of doubles have one length. Only sums reach the driver."""
    rows = vectors.count()
    found = vectors.select("vector").mapInArrow(_scatter(scale), "left long, right long, total decimal(38,0)")
    totals = found.groupBy("left", "right").agg(F.sum("total").alias("total")).collect()  # one row for each two dimensions
    dimensions = max(r.left for r in totals) + 1
    sums, crossed = [0] * dimensions, np.zeros((dimensions, dimensions), object)
    for r in totals:
        if r.right < 0:
            sums[r.left] = int(r.total)
        else:
            crossed[r.left, r.right] = crossed[r.right, r.left] = int(r.total)
    centred = rows * crossed - np.outer(np.array(sums, object), np.array(sums, object))
    covariance = np.array([[v / (rows * rows) for v in line] for line in centred], np.float64)  # integers divide exactly rounded
    variances, components = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")
    variances, components = variances[order], components[:, order]
    varied = variances > variances[0] * dimensions * 1e-14  # along the others all rows are alike
    return Whitening(rows, sums, components[:, varied], variances[varied], float(np.trace(covariance)))


def whiten(
    frame: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64, components: int = 32
) -> DataFrame:
    """Rotate and scale the vectors so that their components are uncorrelated, with variance 1.

    Entries c count as the integers floor(scale * c). Returns for each row and component, numbered from 1 by falling
    variance, up to `components`: the id, component, n (the number of fitted rows), deviation (the sum over dimensions of
    (n * entry - sum of all entries)^2, exact, null where a long can't hold it), whitened, explained (the component's share
    of the variance) and identity_error (the largest absolute entry of the result's covariance minus the identity).
    All rows are fitted but those whose vector is null, empty, has null, non-finite or huge entries, or another number of
    entries than most; these are left out of the result as well. Repeated rows and null ids count like any other. A
    direction along which all rows are alike has no component, so equal rows alone give an empty result.
    """
    rows = frame.where(usable(frame, vector_col)).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.forall("vector", lambda x: F.abs(x * scale) < LARGEST))
    most = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = with_id(rows, "component int, n long, deviation long, whitened double, explained double")
    if most is None:
        return frame.sparkSession.createDataFrame([], StructType(schema.fields).add("identity_error", "double")).withColumnRenamed("id", id_col)
    rows = rows.where(F.size("vector") == most["size"])
    fit = fit_whitening(rows, scale)
    transform = fit.vectors[:, :components] / np.sqrt(fit.variances[:components])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = np.floor(_matrix(batch.column("vector")) * scale).astype(np.int64)
            deviation, centred = _deviations(entries, fit)
            white = centred @ transform
            count, width = white.shape
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(np.repeat(np.arange(count), width))),
                    pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), count)),
                    pa.array(np.full(count * width, fit.rows, np.int64)),
                    pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(count), width))),
                    pa.array(white.ravel()),
                    pa.array(np.tile(fit.variances[:width] / fit.total, count)),
                ],
                names=[f.name for f in schema],
            )

    error = F.lit(identity_error(rows, fit, transform, scale))
    return rows.mapInArrow(run, schema).withColumn("identity_error", error).withColumnRenamed("id", id_col)


def _deviations(entries: np.ndarray, fit: Whitening) -> tuple[list[int | None], np.ndarray]:
    """The exact squared deviation of each row times n^2, and the deviations of its entries from the mean."""
    sums = np.array(fit.sums, object)
    bound = fit.rows * int(np.abs(entries).max(initial=0)) + max(abs(s) for s in fit.sums)
    if bound * bound * len(fit.sums) < 2**63:
        apart = fit.rows * entries - sums.astype(np.int64)
        return (apart * apart).sum(axis=1).tolist(), apart / fit.rows
    apart = fit.rows * entries.astype(object) - sums
    squares = (apart * apart).sum(axis=1)
    return [int(s) if s < 2**63 else None for s in squares], (apart / fit.rows).astype(np.float64)


def identity_error(rows: DataFrame, fit: Whitening, transform: np.ndarray, scale: int) -> float:
    """How far the covariance of the whitened rows is from the identity, measured on all of them."""
    width = transform.shape[1]
    if not width:
        return 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = _deviations(np.floor(_matrix(batch.column("vector")) * scale).astype(np.int64), fit)[1] @ transform
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array((white.T @ white).ravel())], names=["place", "total"])

    totals = rows.select("vector").mapInArrow(run, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place")
    covariance = np.array([r.total for r in totals.collect()]).reshape(width, width) / fit.rows
    return float(np.abs(covariance - np.eye(width)).max())
