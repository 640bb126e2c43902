"""Per-film, per-user and per-month rating aggregates.

Design for very large ``ratings`` tables (one film may hold a tenth of all rows):

* Aggregate ratings by ``movieId`` *before* joining films. The partial
  (map-side) hash aggregate collapses every task's rows to one row per film,
  so a hot film costs one row per task in the shuffle instead of a tenth of
  the table. Joining per-film totals to the distinct ``(movieId, title)`` rows
  of ``movies`` is exactly join-then-average: each (movieId, title) group sees
  all ratings of that movieId, and a duplicated movies row only repeats the
  same rows, which leaves a mean unchanged.
* The join strategy is left to Catalyst and AQE: per-film totals and films
  are both one row per film, so Spark broadcasts only when its size estimate
  is under ``spark.sql.autoBroadcastJoinThreshold`` and sort-merges otherwise.
* Means are ``sum / count`` of non-null values, exactly ``avg``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.dates import month_of_epoch


def distinct_films(movies: DataFrame) -> DataFrame:
    """Distinct ``(movieId, title)`` of movies with a non-null id, hash-partitioned by movieId.

    Partitioning on movieId alone (a subset of the distinct keys) lets the
    deduplication and a later join on movieId share one exchange.
    """
    return (
        movies.select("movieId", "title")
        .where(F.col("movieId").isNotNull())
        .repartition("movieId")
        .dropDuplicates(["movieId", "title"])
    )


def film_rating_totals(ratings: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per film (and optional extra keys): count and sum of non-null ratings."""
    keys = ["movieId", *extra_keys]
    return (
        ratings.where(F.col("movieId").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("rating").alias("n_ratings"),
            F.sum("rating").alias("sum_rating"),
        )
    )


def _mean(n: str = "n_ratings", s: str = "sum_rating"):
    return F.when(F.col(n) > 0, F.col(s) / F.col(n)).cast("double")


def join_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Inner join of movies and ratings on movieId: ``movieId, title, rating``.

    Every pair of a movies row and a ratings row with equal non-null movieId
    is kept, so a duplicated movies row repeats its ratings.
    """
    return movies.join(ratings, "movieId", "inner").select("movieId", "title", "rating")


def average_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """All-time mean rating of every rated film: ``movieId, title, avgRating``."""
    totals = film_rating_totals(ratings)
    return distinct_films(movies).join(totals, "movieId", "inner").select(
        "movieId", "title", _mean().alias("avgRating")
    )


def movie_rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating with the number of non-null ratings and distinct raters per film.

    Ratings are reduced to one row per film and user first, on every task before the shuffle, which also spreads a hot
    film over many tasks, and then to one row per film.
    """
    per_user = ratings.where(F.col("movieId").isNotNull()).groupBy("movieId", "userId")
    per_user = per_user.agg(F.count("rating").alias("n"), F.sum("rating").alias("sum"))
    totals = per_user.groupBy("movieId").agg(
        F.sum("n").alias("n_ratings"),
        F.sum("sum").alias("sum_rating"),
        F.count_if(F.col("userId").isNotNull() & (F.col("n") > 0)).alias("n_users"),
    )
    return distinct_films(movies).join(totals, "movieId").select("movieId", "title", "n_ratings", "n_users", _mean().alias("avgRating"))


def approx_movie_rating_stats(movies: DataFrame, ratings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """As :func:`movie_rating_stats`, with distinct raters estimated by HyperLogLog sketches.

    One aggregation pass: the sketch merges map-side, so neither the
    (movieId, userId) pairs nor a hot film's raters are ever shuffled. A
    sketch starts as a short list and grows with the film's raters, so that
    many films with few raters take little memory.
    ``rsd`` 0.02 keeps nearly every estimate within a few percent.
    """
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))  # registers as a power of two
    rated = ratings.where(F.col("movieId").isNotNull())
    totals = rated.groupBy("movieId").agg(
        F.count("rating").alias("n_ratings"),
        F.sum("rating").alias("sum_rating"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("rating").isNotNull(), F.col("userId")), size)).alias("n_users"),
    )
    return distinct_films(movies).join(totals, "movieId", "inner").select(
        "movieId",
        "title",
        F.col("n_ratings").cast("long").alias("n_ratings"),
        F.col("n_users").cast("long").alias("n_users"),
        _mean().alias("avgRating"),
    )


def average_distribution(averages: DataFrame, width: float = 0.5) -> DataFrame:
    """Number of films in each band of mean rating: ``bucket, n_movies``.

    ``bucket`` is floor(avgRating / width) * width as a double; null means form one band.
    """
    w = F.lit(float(width))
    bucket = (F.floor(F.col("avgRating") / w).cast("double") * w).alias("bucket")
    return averages.groupBy(bucket).agg(F.count("*").alias("n_movies"))


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Number of ratings rows at each star value (null is one value): ``rating, n_ratings``."""
    return ratings.groupBy("rating").agg(F.count("*").alias("n_ratings"))


def monthly_activity(ratings: DataFrame, epoch_col: str = "timestamp", month_col: str | None = None) -> DataFrame:
    """Per UTC month: distinct films, distinct users and rows.

    Exact distinct counts on two columns: Spark expands each row once per
    distinct column (Expand), deduplicates (month, value) pairs with partial
    aggregation, then counts. Both shuffles are on (month, value) keys, so a
    hot film or heavy user is spread like any other key. ``month_col`` names
    an existing month column (the published tables' ``date_part``) to group
    by instead of deriving the month from ``epoch_col``.

    Rows are dealt into even parts first: a file's rows are compressed so well
    that the pairs of one read task would take gigabytes of memory.
    """
    month = (F.col(month_col) if month_col else month_of_epoch(epoch_col)).alias("date_part")
    return ratings.select(month, "movieId", "userId").hint("rebalance").groupBy("date_part").agg(
        F.countDistinct("movieId").alias("n_movies"),
        F.countDistinct("userId").alias("n_users"),
        F.count("*").alias("n_ratings"),
    )


def approx_monthly_activity(ratings: DataFrame, rsd: float = 0.02, epoch_col: str = "timestamp") -> DataFrame:
    """Monthly activity with HyperLogLog++ distinct counts: one pass, no Expand."""
    month = month_of_epoch(epoch_col).alias("date_part")
    return ratings.groupBy(month).agg(
        F.approx_count_distinct("movieId", rsd).cast("long").alias("n_movies"),
        F.approx_count_distinct("userId", rsd).cast("long").alias("n_users"),
        F.count("*").alias("n_ratings"),
    )


def user_average_ratings(ratings: DataFrame) -> DataFrame:
    """Per non-null userId: number of non-null ratings and their mean."""
    return (
        ratings.where(F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(F.count("rating").alias("n_ratings"), F.sum("rating").alias("sum_rating"))
        .select("userId", F.col("n_ratings").cast("long").alias("n_ratings"), _mean().alias("avgRating"))
    )


def monthly_average_ratings(ratings: DataFrame, epoch_col: str = "timestamp") -> DataFrame:
    """Per UTC month: number of non-null ratings and their mean."""
    month = month_of_epoch(epoch_col).alias("date_part")
    return (
        ratings.groupBy(month)
        .agg(F.count("rating").alias("n_ratings"), F.sum("rating").alias("sum_rating"))
        .select("date_part", F.col("n_ratings").cast("long").alias("n_ratings"), _mean().alias("avgRating"))
    )


def monthly_rating_distribution(ratings: DataFrame, epoch_col: str = "timestamp") -> DataFrame:
    """Rows per (UTC month, star value)."""
    month = month_of_epoch(epoch_col).alias("date_part")
    return ratings.groupBy(month, F.col("rating")).agg(F.count("*").alias("n_ratings"))


def movie_monthly_average_ratings(movies: DataFrame, ratings: DataFrame, epoch_col: str = "timestamp") -> DataFrame:
    """Per rated film and UTC month: non-null rating count and mean.

    Aggregated to (movieId, month) before the join, so the join input is one
    row per film-month rather than one per rating.
    """
    monthly = ratings.withColumn("date_part", month_of_epoch(epoch_col))
    totals = film_rating_totals(monthly, ("date_part",))
    return distinct_films(movies).join(totals, "movieId", "inner").select(
        "movieId",
        "title",
        "date_part",
        F.col("n_ratings").cast("long").alias("n_ratings"),
        _mean().alias("avgRating"),
    )


def movie_rating_span(movies: DataFrame, ratings: DataFrame, epoch_col: str = "timestamp") -> DataFrame:
    """Per rated film: first and last UTC month rated and the number of distinct months.

    Distinct months are counted from the (movieId, month) pairs, deduplicated
    map-side; a film has at most a few hundred months, so the pair table is small.
    """
    monthly = (
        ratings.where(F.col("movieId").isNotNull())
        .select("movieId", month_of_epoch(epoch_col).alias("date_part"))
        .groupBy("movieId", "date_part")
        .agg(F.lit(1).alias("one"))
    )
    span = monthly.groupBy("movieId").agg(
        F.min("date_part").alias("first_month"),
        F.max("date_part").alias("last_month"),
        F.count("date_part").alias("n_months"),
    )
    return distinct_films(movies).join(span, "movieId", "inner").select(
        "movieId", "title", "first_month", "last_month", F.col("n_months").cast("long").alias("n_months")
    )


def month_range_average_ratings(movies: DataFrame, monthly_ratings: DataFrame, from_month, to_month) -> DataFrame:
    """Mean rating per film over the months ``from_month``..``to_month`` (inclusive).

    ``monthly_ratings`` must carry ``date_part`` (the published, month-partitioned
    ratings table), so the range filter prunes partitions at the scan.
    """
    in_range = monthly_ratings.where(
        (F.col("date_part") >= F.lit(from_month).cast("date")) & (F.col("date_part") <= F.lit(to_month).cast("date"))
    )
    return average_ratings(movies, in_range)


def summary_with_links(averages: DataFrame, links: DataFrame) -> DataFrame:
    """Film means with their external catalogue ids (null when links has no row)."""
    ids = links.select("movieId", "imdbId", "tmdbId")
    return averages.join(ids, "movieId", "left").select("movieId", "title", "avgRating", "imdbId", "tmdbId")


def top_rated(stats: DataFrame, k: int = 10, min_ratings: int = 50) -> DataFrame:
    """The ``k`` films with the highest mean among those with at least ``min_ratings`` non-null ratings.

    Ties rank more ratings first, then the smaller movieId, then title. The
    ordered limit is planned as a per-task top-k followed by a merge of the
    task tops, so the ranked rows are never sorted as a whole.
    """
    ranked = stats.where(F.col("n_ratings") >= F.lit(min_ratings))
    order = [F.col("avgRating").desc(), F.col("n_ratings").desc(), F.col("movieId").asc(), F.col("title").asc_nulls_first()]
    return ranked.orderBy(*order).limit(k).select("movieId", "title", "n_ratings", "avgRating")


def film_means_with_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per rated film: ``movieId, title, n_ratings, avgRating`` (one aggregation, no distinct raters)."""
    totals = film_rating_totals(ratings)
    return distinct_films(movies).join(totals, "movieId", "inner").select(
        "movieId", "title", F.col("n_ratings").cast("long").alias("n_ratings"), _mean().alias("avgRating")
    )


#: The row that counts for each user and film. Rows that counted can be compared with others again.
CURRENT_RATINGS_SQL = """
    SELECT userId, movieId, row.rating, row.timestamp, row.dropId, row.line FROM (
        SELECT userId, movieId, max(struct(timestamp, dropId, line, rating)) AS row
        FROM {rows} WHERE userId IS NOT NULL AND movieId IS NOT NULL GROUP BY userId, movieId)"""


def current_ratings(drops: DataFrame) -> DataFrame:
    """The row that counts for each user and film, of rows that files delivered in several drops.

    It is the one with the latest time (null before all others); of several, the one delivered last. Rows without user
    or film are left out. Each task keeps one row per pair before the shuffle.
    """
    return drops.sparkSession.sql(CURRENT_RATINGS_SQL, rows=drops)
