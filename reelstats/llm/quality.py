"""A quality classifier made of few, readable rules over statistics of a text.

Shallow trees are grown on random parts of labelled rows; every path in them is a rule, such as "less than 2 % capitals and
more than half of the words are different". A logistic regression with a lasso penalty weighs the rules and drops most.
What is left is compiled into one Spark column expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.repeats import text_arrays
from reelstats.llm.schemas import with_id
from reelstats.llm.words import SPACES, word_bounds, word_fingerprints

#: Byte values whose share of a text is a statistic.
CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:?",
    "shouts": b"!",
    "bars": b"|",
    "symbols": b"#$%&*+<=>@\\^_`~{}[]/",
    "quotes": b"\"'()-",
    "lines": b"\n",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
STATISTICS = ["n_bytes", "n_words", "word_length", "different_words", "repeated_words", "most_common_word", *CLASSES]
#: Labelled rows from which the rules are learned, at most.
SAMPLE = 20_000
_TREES, _DEPTH, _BINS, _LEAST_ROWS = 40, 3, 32, 10


def _of_text(text: np.ndarray, classes: np.ndarray) -> list[float]:
    starts, ends = word_bounds(text)
    words, size = word_fingerprints(text, starts, ends), max(1, len(text))
    _, counts = np.unique(words, return_counts=True)
    some = max(1, len(words))
    shares = np.bincount(classes[text], minlength=len(CLASSES) + 1)[1:] / size
    follows = float((words[1:] == words[:-1]).sum())
    most = float(counts.max()) if len(counts) else 0.0
    return [float(len(text)), float(len(words)), float((ends - starts).sum()) / some, len(counts) / some, follows / some, most / some, *shares.tolist()]


def text_statistics(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and the columns of STATISTICS for each row. Null texts count as empty, for which all statistics are 0."""
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    classes = np.zeros(256, np.int64)
    for number, members in enumerate(CLASSES.values(), 1):
        classes[list(members)] = number

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([_of_text(t, classes) for t in text_arrays(batch.column("text"))]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, values.T)], names=["id", *STATISTICS])

    return rows.mapInArrow(run, with_id(rows, ", ".join(f"{s} double" for s in STATISTICS)))


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    limit: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.statistic] > self.limit) == self.above

    def column(self) -> Column:
        return F.col(self.statistic) > self.limit if self.above else F.col(self.statistic) <= self.limit


@dataclass(frozen=True)
class RuleEnsemble:
    """intercept: the log odds without any rule; rules: conditions that must all hold, and what they add."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self) -> Column:
        """The probability of label 1 for a row of statistics."""
        odds = F.lit(self.intercept)
        for conditions, weight in self.rules:
            odds += F.when(reduce(lambda a, b: a & b, (c.column() for c in conditions)), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def _paths(binned: np.ndarray, limits: list[np.ndarray], labels: np.ndarray, random: np.random.Generator) -> set[tuple[Condition, ...]]:
    """All paths of one tree, which sees a random half of the rows and, at each branch, of the statistics."""
    found: set[tuple[Condition, ...]] = set()

    def grow(rows: np.ndarray, path: tuple[Condition, ...]) -> None:
        if path:
            found.add(tuple(sorted(path, key=repr)))
        if len(path) == _DEPTH or len(rows) < 2 * _LEAST_ROWS or labels[rows].min() == labels[rows].max():
            return
        best = (0.0, 0, 0)
        for s in random.permutation(binned.shape[1])[: binned.shape[1] // 2 + 1]:
            counts = np.bincount(binned[rows, s], minlength=_BINS)
            good = np.bincount(binned[rows, s], labels[rows], _BINS)
            n, g = np.cumsum(counts)[:-1], np.cumsum(good)[:-1]
            m, h = len(rows) - n, good.sum() - g
            fit = (n >= _LEAST_ROWS) & (m >= _LEAST_ROWS)
            gain = np.where(fit, g**2 / np.maximum(n, 1) + h**2 / np.maximum(m, 1) - good.sum() ** 2 / len(rows), 0)
            if gain.max() > best[0] + 1e-9:
                best = (float(gain.max()), int(s), int(gain.argmax()))
        gain, s, place = best
        if gain:
            low = binned[rows, s] <= place
            for side, above in ((rows[low], False), (rows[~low], True)):
                grow(side, (*path, Condition(STATISTICS[s], above, float(limits[s][place]))))

    grow(random.permutation(len(labels))[: max(1, len(labels) // 2)], ())
    return found


def _lasso(rules: np.ndarray, labels: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Logistic regression by accelerated proximal gradient steps; the intercept is free of the penalty."""
    full = np.column_stack([np.ones(len(rules)), rules])
    step = 4 * len(full) / max(np.linalg.norm(full, 2) ** 2, 1e-9)
    weights = ahead = np.zeros(full.shape[1])
    pace = 1.0
    for _ in range(1500):
        slope = full.T @ (1 / (1 + np.exp(-(full @ ahead))) - labels) / len(full)
        new = ahead - step * slope
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - step * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, weights, pace = new + (pace - 1) / faster * (new - weights), new, faster
    return float(weights[0]), weights[1:]


def learn_rules(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", sample: int = SAMPLE, penalty: float = 5e-4) -> RuleEnsemble:
    """Learn from at most `sample` rows of statistics that have a label 0 or 1, chosen by a hash of their id.

    Rows with a null label are left out. Without labels every text scores 0.5; with labels of one kind only, their share
    (a row of each kind added).
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where("label in (0, 1)")
    rows = statistics.join(known, "id").orderBy(F.xxhash64("id"), "id").limit(sample).toArrow()
    target = rows["label"].to_numpy()
    if len(target) == 0 or target.min() == target.max():
        return RuleEnsemble(float(np.log((target.sum() + 1) / (len(target) - target.sum() + 1))), ())
    values = {s: rows[s].to_numpy() for s in STATISTICS}
    limits = [np.quantile(values[s], np.arange(1, _BINS) / _BINS, method="lower") for s in STATISTICS]
    binned = np.column_stack([np.searchsorted(limit, values[s], "left") for s, limit in zip(STATISTICS, limits, strict=True)])
    random = np.random.default_rng(0)
    paths = sorted(set().union(*(_paths(binned, limits, target, random) for _ in range(_TREES))), key=repr)
    holds = np.column_stack([np.logical_and.reduce([c.holds(values) for c in path]) for path in paths]).astype(float)
    intercept, weights = _lasso(holds, target, penalty)
    return RuleEnsemble(intercept, tuple((path, float(w)) for path, w in zip(paths, weights, strict=True) if w))
