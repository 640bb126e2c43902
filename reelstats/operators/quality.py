"""Load quality reports: rows that joins drop and rows loaded more than once.

All of them are anti joins or grouped counts, so Spark hashes both sides on
the key (or broadcasts a side whose estimated size is under the broadcast
threshold) and never compares rows pairwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Copies of a row that one task writes out together.
_COPIES = 100_000


def orphan_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings rows whose movieId is null or matches no movies row, copies kept."""
    # A left anti join keeps null keys, since they match nothing. The ids aren't made distinct first: then Spark couldn't
    # split a film with very many ratings over several tasks.
    ids = movies.select("movieId").where(F.col("movieId").isNotNull())
    return ratings.join(ids, "movieId", "left_anti").select("userId", "movieId", "rating", "timestamp")


def orphan_tags(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Tags rows whose movieId matches no movies row, copies kept."""
    ids = movies.select("movieId").where(F.col("movieId").isNotNull())
    return tags.join(ids, "movieId", "left_anti").select("userId", "movieId", "tag", "timestamp")


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct movies rows whose movieId appears in no ratings row."""
    rated = ratings.select("movieId").where(F.col("movieId").isNotNull()).distinct()
    return movies.select("movieId", "title", "genres").join(rated, "movieId", "left_anti").distinct()


def movies_without_links(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct movies rows whose movieId appears in no links row."""
    linked = links.select("movieId").where(F.col("movieId").isNotNull())
    return movies.select("movieId", "title", "genres").join(linked, "movieId", "left_anti").distinct()


def duplicate_rows(df: DataFrame, columns: list[str] | None = None, out: str = "n_copies") -> DataFrame:
    """Distinct rows (nulls equal to nulls) occurring at least twice, with their number of copies.

    ``groupBy`` treats nulls as one value, matching "nulls equal to nulls".
    """
    cols = columns or df.columns
    return df.groupBy(*cols).agg(F.count("*").alias(out)).where(F.col(out) >= 2)


def rating_revisions(ratings: DataFrame) -> DataFrame:
    """(userId, movieId) pairs whose rows carry at least two different non-null rating values.

    These are users who changed their rating of a film. Every row of the pair
    counts in ``n_rows`` (copies included); ``n_values`` is the number of
    different non-null values, with their range and the earliest and latest
    time. The distinct values are counted from a partial aggregate keyed by
    (userId, movieId, rating), so one heavy rater is spread over films.
    """
    pairs = ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
    agg = pairs.groupBy("userId", "movieId").agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("rating").alias("n_values"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return agg.where(F.col("n_values") >= 2)


def screen_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every ratings row with the reason why it isn't fit for analysis, or null.

    The first that applies: "missing value", "off scale" (not a half step from 0.5 to 5), "unknown film", or "copy" for
    all but one of equal rows. Equal rows are counted on every task before the shuffle and written out again at the end,
    very many of them in parts, so that no task gets all copies of a row.
    """
    columns = ["userId", "movieId", "rating", "timestamp"]
    known = movies.select("movieId", F.lit(True).alias("known")).distinct()
    counted = ratings.groupBy(*columns).agg(F.count("*").alias("n")).join(known, "movieId", "left")
    missing = reduce(lambda a, b: a | b, (F.col(c).isNull() for c in columns))
    fault = F.when(missing, "missing value").when(~F.col("rating").isin(*(n / 2 for n in range(1, 11))), "off scale")
    fault = fault.when(F.col("known").isNull(), "unknown film")
    last = F.floor((F.col("n") - 1) / _COPIES)
    parts = counted.select(*columns, fault.alias("fault"), "n", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("part"))
    in_part = F.least(F.lit(_COPIES), F.col("n") - F.col("part") * _COPIES).cast("int")
    each = parts.repartition(*columns, "part").select(*columns, "fault", "part", F.explode(F.sequence(F.lit(1), in_part)).alias("place"))
    again = (F.col("part") > 0) | (F.col("place") > 1)
    return each.select(*columns, F.coalesce("fault", F.when(again, "copy")).alias("reason"))
