"""Film means in which users who mostly disagree with everybody else count less."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.sources.scratch import stored


def weighted_film_means(ratings: DataFrame, tolerance: float = 1e-7, softening: float = 0.1) -> tuple[DataFrame, DataFrame]:
    """movieId, n_ratings, avgRating and weightedAvg of each film, and userId and weight of each user.

    A user's weight is 1 / (softening + d), d being the mean squared difference between their ratings and the films'
    weighted means. Means and weights are worked out in turn until no mean moves by more than ``tolerance``. Ratings are
    reduced to totals for each user and film first; each round then stores one row for each film.
    """
    known = ratings.where("userId is not null and movieId is not null and rating is not null")
    totals = [F.count("*").alias("n"), F.sum("rating").alias("total"), F.sum(F.col("rating") * F.col("rating")).alias("squares")]
    pairs = stored(known.groupBy("userId", "movieId").agg(*totals, F.min("rating").alias("low"), F.max("rating").alias("high")), "rated_pairs")
    sums = [F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("avgRating"), F.min("low").alias("low"), F.max("high").alias("high")]
    films = stored(pairs.groupBy("movieId").agg(*sums).withColumn("weightedAvg", F.col("avgRating")), "film_means")
    apart = F.col("squares") - 2 * F.col("weightedAvg") * F.col("total") + F.col("n") * F.col("weightedAvg") * F.col("weightedAvg")
    while True:
        judged = pairs.join(films.select("movieId", "weightedAvg"), "movieId")
        distance = F.greatest(F.sum(apart) / F.sum("n"), F.lit(0.0))
        users = judged.groupBy("userId").agg((1 / (F.lit(softening) + distance)).alias("weight"))
        mean = F.sum(F.col("weight") * F.col("total")) / F.sum(F.col("weight") * F.col("n"))
        moved = pairs.join(users, "userId").groupBy("movieId").agg(mean.alias("moved"))
        within = F.greatest("low", F.least("high", "moved"))
        fresh = films.join(moved, "movieId").select("movieId", "n_ratings", "avgRating", "low", "high", F.col("weightedAvg").alias("before"), within.alias("weightedAvg"))
        films = stored(fresh, "film_means")
        step = films.agg(F.max(F.abs(F.col("weightedAvg") - F.col("before")))).first()[0]
        if step is None or step <= tolerance:
            return films.select("movieId", "n_ratings", "avgRating", "weightedAvg"), users
