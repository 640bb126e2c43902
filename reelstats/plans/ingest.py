"""Ingest: the dataset's six CSV files (plain or inside a zip archive) into published tables.

For each file the job

1. reads it with the strict CSV rules of :mod:`reelstats.sources.csv`,
2. lands it unchanged as raw Parquet at ``<raw_root>/<file name>.parquet``,
3. registers that copy as the transient external table ``<table>_external_table``,
4. appends ``date_part`` to the event tables (ratings, tags),
5. replaces the published table with its layout: event tables partitioned by
   ``date_part`` and sorted by ``userId, movieId``; movies, links and
   genome_scores sorted by ``movieId``; genome_tags by ``tagId``,
6. drops the external table (its files stay), also when a step fails.

Nothing is filtered, deduplicated or cleaned. A rerun replaces every table.
Run it as a submitted job with ``python -m reelstats.plans.ingest --help``.
"""

from __future__ import annotations

import argparse
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.dates import with_month
from reelstats.sources import csv as csv_source
from reelstats.sources import tables

L = T.LongType()
D = T.DoubleType()
S = T.StringType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


RATINGS_SCHEMA = _schema(("userId", L), ("movieId", L), ("rating", D), ("timestamp", L))
TAGS_SCHEMA = _schema(("userId", L), ("movieId", L), ("tag", S), ("timestamp", L))
MOVIES_SCHEMA = _schema(("movieId", L), ("title", S), ("genres", S))
LINKS_SCHEMA = _schema(("movieId", L), ("imdbId", L), ("tmdbId", L))
GENOME_SCORES_SCHEMA = _schema(("movieId", L), ("tagId", L), ("relevance", D))
GENOME_TAGS_SCHEMA = _schema(("tagId", L), ("tag", S))


@dataclass(frozen=True)
class TableSpec:
    """How one source file becomes a published table."""

    file: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    epoch_col: str | None = None

    @property
    def table(self) -> str:
        return tables.table_name_for_file(self.file)


RATINGS = TableSpec("ratings.csv", RATINGS_SCHEMA, ("date_part",), ("userId", "movieId"), "timestamp")
TAGS = TableSpec("tags.csv", TAGS_SCHEMA, ("date_part",), ("userId", "movieId"), "timestamp")
MOVIES = TableSpec("movies.csv", MOVIES_SCHEMA, (), ("movieId",))
LINKS = TableSpec("links.csv", LINKS_SCHEMA, (), ("movieId",))
GENOME_SCORES = TableSpec("genome-scores.csv", GENOME_SCORES_SCHEMA, (), ("movieId",))
GENOME_TAGS = TableSpec("genome-tags.csv", GENOME_TAGS_SCHEMA, (), ("tagId",))

SPECS: tuple[TableSpec, ...] = (RATINGS, TAGS, MOVIES, LINKS, GENOME_SCORES, GENOME_TAGS)


def spec_for(name: str) -> TableSpec:
    """The spec of a table or file name (``genome_scores`` or ``genome-scores.csv``)."""
    for s in SPECS:
        if name in (s.table, s.file):
            return s
    raise KeyError(name)


def publish(spark: SparkSession, rows: DataFrame, spec: TableSpec, raw_root: str, database: str) -> DataFrame:
    """Land ``rows`` (already typed) as raw Parquet and publish them as ``<database>.<table>``."""
    raw_path = tables.land_parquet(rows, raw_root, spec.file)
    external = f"{database}.{spec.table}_external_table"
    try:
        staged = tables.register_external(spark, external, raw_path)
        if spec.epoch_col:
            staged = with_month(staged, spec.epoch_col)
        return tables.replace_table(staged, f"{database}.{spec.table}", spec.partition_by, spec.cluster_by)
    finally:
        tables.drop_external(spark, external)


def ingest_file(spark: SparkSession, csv_path: str | Iterable[str], spec: TableSpec, raw_root: str, database: str) -> DataFrame:
    """Load one CSV file (or a folder or list of its parts) into the published table of ``spec``."""
    return publish(spark, csv_source.read_csv(spark, csv_path, spec.schema), spec, raw_root, database)


def ingest_zip_member(spark: SparkSession, archives: str | Iterable[str], spec: TableSpec, raw_root: str, database: str) -> DataFrame:
    """Load the member ``spec.file`` of each zip archive into the published table of ``spec``."""
    return publish(spark, csv_source.read_zipped_csv(spark, archives, spec.file, spec.schema), spec, raw_root, database)


def row_counts(spark: SparkSession, names: Iterable[str], database: str) -> DataFrame:
    """``table, n_rows`` of published tables (Parquet counts come from file footers)."""
    parts = [
        spark.table(f"{database}.{n}").agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table"), "n_rows")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_dataset(
    spark: SparkSession,
    source: str,
    raw_root: str,
    database: str,
    warehouse: str | None = None,
    specs: Iterable[TableSpec] = SPECS,
) -> DataFrame:
    """Load every file of ``specs`` from ``source`` into published tables; return ``table, n_rows``.

    ``source`` is a zip archive (``*.zip``; its members are found by exact
    file name in any folder) or a folder holding the unpacked CSV files. When
    ``warehouse`` is given the database is created there if missing.

    The tables are independent, so their loads are submitted at once from
    one thread each: Spark runs their jobs side by side on the shared
    executors, and a small table's catalog steps or a zip member's
    single-task read overlap the big tables' parallel stages instead of
    queueing behind them. Every load finishes (each drops its own external
    table); the first failure is raised afterwards.
    """
    if warehouse is not None:
        tables.open_database(spark, database, warehouse)
    specs = tuple(specs)
    errors: list[BaseException | None] = [None] * len(specs)

    def load(i: int, spec: TableSpec) -> None:
        try:
            if source.lower().endswith(".zip"):
                ingest_zip_member(spark, source, spec, raw_root, database)
            else:
                ingest_file(spark, f"{source.rstrip('/')}/{spec.file}", spec, raw_root, database)
        except BaseException as e:
            errors[i] = e

    threads = [InheritableThread(target=load, args=(i, spec)) for i, spec in enumerate(specs)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    for e in errors:
        if e is not None:
            raise e
    return row_counts(spark, [s.table for s in specs], database)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Load the ratings dataset's CSV files into published tables.")
    p.add_argument("--source", required=True, help="zip archive or folder of CSV files")
    p.add_argument("--raw-root", required=True, help="landing folder for the raw Parquet copies")
    p.add_argument("--warehouse", required=True, help="location of the published tables' database")
    p.add_argument("--database", default="movielens")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName("reelstats-ingest").getOrCreate()
    ingest_dataset(spark, a.source, a.raw_root, a.database, a.warehouse).show(truncate=False)


if __name__ == "__main__":
    main()
