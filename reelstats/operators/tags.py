"""Aggregates over the free-text ``tags`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.dates import month_of_epoch
from reelstats.operators.ratings import distinct_films


def tag_usage(tags: DataFrame) -> DataFrame:
    """Per exact tag text (null and '' are values): rows, distinct films and distinct users."""
    return tags.groupBy("tag").agg(
        F.count("*").alias("n_tags"),
        F.countDistinct("movieId").alias("n_movies"),
        F.countDistinct("userId").alias("n_users"),
    )


def tag_monthly_activity(tags: DataFrame, epoch_col: str = "timestamp") -> DataFrame:
    """Per UTC month of the tag time: distinct films, distinct users and rows."""
    month = month_of_epoch(epoch_col).alias("date_part")
    return tags.groupBy(month).agg(
        F.countDistinct("movieId").alias("n_movies"),
        F.countDistinct("userId").alias("n_users"),
        F.count("*").alias("n_tags"),
    )


def movie_tag_counts(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Per tagged film of movies: number of tags rows and distinct taggers.

    Tags are reduced to one row per film and user on every task before the shuffle, then to one row per film, so a
    heavily tagged film never sits in one group as raw rows.
    """
    per_user = tags.where(F.col("movieId").isNotNull()).groupBy("movieId", "userId").agg(F.count("*").alias("n"))
    totals = per_user.groupBy("movieId").agg(F.sum("n").alias("n_tags"), F.count("userId").alias("n_taggers"))
    return distinct_films(movies).join(totals, "movieId").select("movieId", "title", "n_tags", "n_taggers")
