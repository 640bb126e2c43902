"""Stored summary and dashboard tables, rebuilt from the published tables.

``build_rating_summary`` is the project's main batch job: it joins the
published movies and ratings tables, averages every film's ratings and
replaces ``movies_ratings``. ``refresh_dashboard`` also rebuilds the two tile
tables; the rating-band tile reads the stored summary, not a recomputation.
A table switches to its new rows only when they are all written, so a failed
step leaves the previous tables readable. Run as a submitted job with
``python -m reelstats.plans.summary --help``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import ratings as ops
from reelstats.operators.activity import monthly_users
from reelstats.operators.releases import only_in_one, row_changes
from reelstats.operators.reliability import weighted_film_means
from reelstats.plans.ingest import row_counts
from reelstats.sources import tables
from reelstats.sources.scratch import stored


def _source(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.read.parquet(table) if "/" in table else tables.read_table(spark, f"{database}.{table}")


def build_rating_summary(
    spark: SparkSession,
    database: str,
    movies: str = "movies",
    ratings: str = "ratings",
    summary: str = "movies_ratings",
) -> DataFrame:
    """Replace ``<database>.<summary>`` with every rated film's mean rating; return the stored table.

    ``movies`` and ``ratings`` are tables of the database, or the folders of Parquet tables elsewhere.
    """
    m, r = _source(spark, database, movies), _source(spark, database, ratings)
    return tables.replace_table(ops.average_ratings(m, r), f"{database}.{summary}")


def refresh_dashboard(
    spark: SparkSession,
    database: str,
    movies: str = "movies",
    ratings: str = "ratings",
    summary: str = "movies_ratings",
    bands: str = "rating_bands",
    activity: str = "monthly_activity",
    band_width: float = 0.5,
) -> DataFrame:
    """Rebuild the summary, the rating-band tile and the monthly activity tile; return ``table, n_rows``."""
    stored = build_rating_summary(spark, database, movies, ratings, summary)
    tables.replace_table(ops.average_distribution(stored, band_width), f"{database}.{bands}")
    r = _source(spark, database, ratings)
    month_col = "date_part" if "date_part" in r.columns else None
    tables.replace_table(ops.monthly_activity(r, month_col=month_col), f"{database}.{activity}")
    return row_counts(spark, [summary, bands, activity], database)


def store_screened_ratings(screened: DataFrame, database: str, fit: str = "ratings_fit", aside: str = "ratings_set_aside") -> DataFrame:
    """Store screened ratings in two tables, fit rows without the empty reason; return the rows of both."""
    good = tables.replace_table(screened.where("reason is null").drop("reason"), f"{database}.{fit}")
    faulty = tables.replace_table(screened.where("reason is not null"), f"{database}.{aside}")
    return good.withColumn("reason", F.lit(None).cast("string")).unionByName(faulty)


def compare_releases(before: dict[str, DataFrame], after: dict[str, DataFrame], database: str) -> DataFrame:
    """Rows before and after, removed and added, of each table of two releases.

    The removed and added rows themselves are stored as ``<table>_removed`` and ``<table>_added`` for tables that changed.
    Neither release is touched.
    """
    rows = []
    for name in before:
        changes = stored(row_changes(before[name], after[name]), f"{name}_changes")
        removed, added = (F.greatest(F.col(a) - F.col(b), F.lit(0)) for a, b in (("n_before", "n_after"), ("n_after", "n_before")))
        counts = [F.coalesce(F.sum(c), F.lit(0)) for c in (F.col("n_before"), F.col("n_after"), removed, added)]
        rows.append((name, *changes.agg(*counts).first()))
        if rows[-1][3] or rows[-1][4]:
            tables.replace_table(only_in_one(changes, "n_before", "n_after"), f"{database}.{name}_removed")
            tables.replace_table(only_in_one(changes, "n_after", "n_before"), f"{database}.{name}_added")
    spark = next(iter(before.values())).sparkSession
    return spark.createDataFrame(rows, "table string, n_before long, n_after long, n_removed long, n_added long")


def store_monthly_users(ratings: DataFrame, database: str, users: str = "monthly_users") -> DataFrame:
    """Store one small summary of the active users for each month, for :func:`reelstats.operators.activity.users_between`."""
    return tables.replace_table(monthly_users(ratings), f"{database}.{users}")


def store_weighted_means(ratings: DataFrame, database: str, films: str = "weighted_means", users: str = "user_weights") -> DataFrame:
    """Store film means weighted by how far users agree with others, and the users' weights; return the means."""
    means, weights = weighted_film_means(ratings)
    tables.replace_table(weights, f"{database}.{users}")
    return tables.replace_table(means, f"{database}.{films}")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Rebuild movies_ratings (and optionally the dashboard tiles).")
    p.add_argument("--warehouse", required=True, help="location of the published tables' database")
    p.add_argument("--database", default="movielens")
    p.add_argument("--movies", default="movies", help="table name, or the folder of a Parquet table")
    p.add_argument("--ratings", default="ratings", help="table name, or the folder of a Parquet table")
    p.add_argument("--dashboard", action="store_true", help="also rebuild the two tile tables")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName("reelstats-summary").getOrCreate()
    tables.open_database(spark, a.database, a.warehouse)
    if a.dashboard:
        refresh_dashboard(spark, a.database, a.movies, a.ratings).show(truncate=False)
    else:
        print(build_rating_summary(spark, a.database, a.movies, a.ratings).count(), "films summarised")


if __name__ == "__main__":
    main()
