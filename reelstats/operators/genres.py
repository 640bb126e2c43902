"""Per-genre rating aggregates over the pipe-separated ``genres`` of movies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.dates import month_of_epoch
from reelstats.operators.ratings import film_rating_totals

# The genres value that marks a film with no genre.
NO_GENRE = "(none)"


def film_genres(movies: DataFrame) -> DataFrame:
    """Distinct ``(movieId, genre)`` pairs; films marked with no genre, or with null or empty genres, have none."""
    split = F.explode(F.split(F.col("genres"), r"\|")).alias("genre")
    return (
        movies.where(F.col("movieId").isNotNull())
        .select("movieId", split)
        .where((F.col("genre") != "") & (F.col("genre") != NO_GENRE))
        .distinct()
    )


def genre_average_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: rated films, non-null ratings and the mean of those ratings.

    Ratings are reduced to one count and sum per film (map-side first, so a
    hot film is one row per task) before they meet the genre pairs; a film
    counts in each of its genres. A genre whose films have only null ratings
    keeps a null mean.
    """
    totals = film_rating_totals(ratings)
    per_genre = film_genres(movies).join(totals, "movieId", "inner").groupBy("genre").agg(
        F.count("*").alias("n_movies"),
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("sum_rating").alias("sum_rating"),
    )
    return per_genre.select(
        "genre",
        F.col("n_movies").cast("long").alias("n_movies"),
        F.col("n_ratings").cast("long").alias("n_ratings"),
        F.when(F.col("n_ratings") > 0, F.col("sum_rating") / F.col("n_ratings")).cast("double").alias("avgRating"),
    )


def genre_monthly_activity(movies: DataFrame, ratings: DataFrame, epoch_col: str = "timestamp") -> DataFrame:
    """Per genre and UTC month: ratings rows, distinct raters and the mean of the non-null ratings.

    The rating rows that met the (film, genre) pairs are dealt out by genre,
    month and user before they are reduced to one row for each of these. So a
    hot film or genre is spread over its users, and no task has to hold the
    groups of all rows that it read or joined.
    """
    keyed = ratings.where(F.col("movieId").isNotNull()).select(
        "movieId", "userId", "rating", month_of_epoch(epoch_col).alias("date_part")
    )
    keys = ("genre", "date_part", "userId")
    per_user = film_genres(movies).join(keyed, "movieId", "inner").select(*keys, "rating").repartition(*keys).groupBy(*keys).agg(
        F.count("*").alias("n"), F.count("rating").alias("n_rated"), F.sum("rating").alias("total")
    )
    return per_user.groupBy("genre", "date_part").agg(
        F.sum("n").alias("n_ratings"),
        F.count("userId").alias("n_users"),
        F.try_divide(F.sum("total"), F.sum("n_rated")).alias("avgRating"),
    )


def user_genre_profile(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per user and genre: the user's non-null ratings of films carrying the genre and their mean.

    Rating rows meet the (film, genre) pairs on movieId, so each row counts
    once in every genre of its film; the grouped count and sum are combined
    map-side per (user, genre) before the shuffle, so a user with very many
    ratings is one row per task and genre. Rows without a user or a film are
    left out; a pair whose ratings are all null keeps a zero count and a
    null mean.
    """
    rows = ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull()).select(
        "userId", "movieId", "rating"
    )
    return (
        film_genres(movies)
        .join(rows, "movieId", "inner")
        .groupBy("userId", "genre")
        .agg(
            F.count("rating").cast("long").alias("n_ratings"),
            F.avg("rating").alias("avgRating"),
        )
    )
