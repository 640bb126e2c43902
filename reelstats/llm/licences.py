"""Find the licence of every file of a tree: from a notice in its own text, or from the nearest directory above that has one.

Notices are compared with templates by the cosine of their TF-IDF vectors, where a term's weight falls with the number of
files that have it. Few lines come near a template, so a first pass over all texts uses only the weights of the templates'
own terms, a small table, with the least weight there is for others: what can't reach the threshold even so is dropped.
Most lines have none of the rare terms without which no template can be near, and are dropped before that.
The lines left are then joined with the document frequencies of all their terms.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.licence_texts import TEMPLATES
from reelstats.llm.storage import stored

#: Names of files that speak for their directory; a page's address may end with the directory itself.
DIRECTORY_FILES = r"(?i)^((un)?licen[cs]e|copying|notice|readme|index)?(\.\w+)?$"
_TERM = re.compile(r"[^\W_]+")
_MARKS = re.compile(r"^[\s#*/;%!-]+", re.MULTILINE)
#: BSD licences begin alike and differ in later clauses, so their texts are compared only as a whole.
_BSD = re.compile(r"redistribution\W+and\W+use\W+in\W+source\b.{0,600}?\bredistributions\W+of\W+source\b.{0,600}?\bredistributions\W+in\W+binary\b.{0,3000}?\bsuch\W+damages?\b", re.IGNORECASE | re.DOTALL)


def terms(text: str) -> list[str]:
    return _TERM.findall(text.lower())


def _passages(text: str) -> Iterator[str]:
    """Whole BSD licences, and of the rest every line, and every paragraph of several lines without the comment marks at
    their starts."""
    yield from _BSD.findall(text)
    text = _BSD.sub("\n\n", text)
    yield from text.split("\n")
    for paragraph in re.split(r"\n[\s#*/;%!-]*\n", text):
        if "\n" in paragraph.strip():
            yield _MARKS.sub(" ", paragraph)


def _file_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sorted(set(terms(t or ""))) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], names=["terms"])


def weight(files: int, having: int) -> float:
    """The inverse document frequency of a term: at least 1."""
    return 1 + math.log((1 + files) / (1 + having))


def _needed(vector: dict[str, float], having: dict[str, int], square: float) -> list[str]:
    """The template's rarest terms: all others together are shorter than the root of `square`, so that a passage with none
    of these can't reach the threshold."""
    common = sorted(vector, key=lambda t: (-having[t], t))
    total = 0.0
    for i, term in enumerate(common):
        total += vector[term] ** 2
        if total >= square * (1 - 1e-9):
            return common[i:]
    return []


def own_licences(files: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.7) -> DataFrame:
    """files: columns path and text. Returns path, licence and score for those with a passage whose cosine to a template
    is at least `least`: the best one, ties to the first licence by name."""
    total = files.count()
    frequencies = files.select("text").mapInArrow(_file_terms, "terms array<string>").select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("having"))
    counted = [(licence, Counter(terms(text))) for licence, text in templates]
    vocabulary = sorted(set().union(*(c for _, c in counted)))
    known = dict.fromkeys(vocabulary, 0) | {r.term: r.having for r in frequencies.where(F.col("term").isin(vocabulary)).collect()}
    weights = {t: weight(total, having) for t, having in known.items()}
    vectors = [(licence, {t: n * weights[t] for t, n in c.items()}) for licence, c in counted]
    vectors = sorted(((licence, v, math.sqrt(sum(x * x for x in v.values()))) for licence, v in vectors), key=lambda v: v[0])
    needed: dict[str, list[int]] = {}
    for i, (_, vector, norm) in enumerate(vectors):
        for term in _needed(vector, known, (least * norm) ** 2):
            needed.setdefault(term, []).append(i)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, text in zip(batch.column("path").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for number, passage in enumerate(_passages(text or "")):
                    counts = Counter(terms(passage))
                    if needed.keys().isdisjoint(counts):
                        continue
                    shared = {t: n * weights[t] for t, n in counts.items() if t in weights}
                    square = sum(x * x for x in shared.values())
                    other = {t: n for t, n in counts.items() if t not in weights}
                    length = math.sqrt(square + sum(n * n for n in other.values()))
                    if square < (least * length) ** 2 * (1 - 1e-9):
                        continue
                    # The passage's own length is the same for all templates, so the nearest is known here.
                    dot, licence = 0.0, None
                    for i in sorted({i for t in needed.keys() & counts.keys() for i in needed[t]}):
                        name, vector, norm = vectors[i]
                        product = sum(x * shared.get(t, 0.0) for t, x in vector.items()) / norm
                        if product > dot * (1 + 1e-12):
                            dot, licence = product, name
                    if dot >= least * length * (1 - 1e-9):
                        rows.append((path, number, licence, dot, square, list(other.items())))
            types = (pa.string(), pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.map_(pa.string(), pa.int64()))
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["path", "number", "licence", "dot", "square", "other"])

    found = files.select("path", "text").mapInArrow(near, "path string, number int, licence string, dot double, square double, other map<string,bigint>")
    each = found.select("path", "number", "licence", "dot", "square", F.explode_outer("other").alias("term", "times")).join(frequencies, "term", "left")
    part = F.coalesce(F.pow(F.col("times") * (1 + F.log((1 + F.lit(total)) / (1 + F.col("having")))), 2), F.lit(0.0))
    scored = each.groupBy("path", "number", "licence", "dot", "square").agg(F.sum(part).alias("rest"))
    scored = scored.select("path", "licence", (F.col("dot") / F.sqrt(F.col("square") + F.col("rest"))).alias("score")).where(F.col("score") >= least)
    best = F.min(F.struct((-F.col("score")).alias("order"), "licence", "score")).alias("best")
    return scored.groupBy("path").agg(best).select("path", "best.licence", "best.score")


def file_licences(
    files: DataFrame, path_col: str = "path", text_col: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.7
) -> DataFrame:
    """The licence of each file of `files`, whose paths have directories separated by "/".

    Returns path_col, licence, score and origin: the file's path if its own text has a notice, or else the nearest
    directory above (or the file's own) in which a file like LICENSE, README or index (`DIRECTORY_FILES`) has one; all null
    where there is none. If several such files of a directory differ, the best match counts. One row for each distinct
    path, whatever the number of its rows; null paths are left out, null texts count as empty. Other columns are not read.
    """
    rows = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text")).where("path is not null")
    own = stored(own_licences(rows, templates, least), "notices")  # used twice, and costly to find
    directory, name = F.regexp_extract("path", r"^(.*)/", 1), F.regexp_extract("path", r"([^/]*)$", 1)
    speaking = own.where(name.rlike(DIRECTORY_FILES)).groupBy(directory.alias("origin"))
    speaking = speaking.agg(F.min(F.struct((-F.col("score")).alias("order"), "licence", "score")).alias("of_directory"))
    paths = rows.select("path").distinct().withColumn("directory", directory)
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    # Each directory once, however many files it has.
    inherited = paths.select("directory").distinct().select("directory", F.explode(above).alias("origin")).join(speaking, "origin")
    nearest = inherited.groupBy("directory").agg(F.max_by(F.struct("origin", "of_directory"), F.length("origin")).alias("nearest"))
    found = paths.join(own, "path", "left").join(nearest, "directory", "left")
    has = F.col("licence").isNotNull()
    return found.select(
        F.col("path").alias(path_col), F.coalesce("licence", "nearest.of_directory.licence").alias("licence"),
        F.coalesce("score", "nearest.of_directory.score").alias("score"), F.when(has, F.col("path")).otherwise(F.col("nearest.origin")).alias("origin"),
    )
