"""Communities of films that appeal to the same users."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.sources.scratch import stored

#: Surpluses count as whole numbers of this part of a star, so that sums don't depend on the order of rows.
_PART = 1 << 12


def taste_communities(ratings: DataFrame, most: int = 8, rounds: int = 12) -> DataFrame:
    """movieId, and community: the smallest movieId of those that the film belongs with. At most ``most`` communities.

    What a user gives a film beyond its mean is their taste. Films move to the community whose users' mean tastes explain
    their own ratings best, for ``rounds`` or until that gains nothing. The start is fixed, so repeated runs agree. All rows
    with user, film and rating count. Each round stores one row for each film.
    """
    known = ratings.where("userId is not null and movieId is not null and rating is not null")
    pairs = known.groupBy("userId", "movieId").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    means = pairs.groupBy("movieId").agg((F.sum("total") / F.sum("n")).alias("mean"))
    surplus = F.round((F.col("total") - F.col("n") * F.col("mean")) * _PART).cast("long")
    pairs = stored(pairs.join(means, "movieId").select("userId", "movieId", "n", surplus.alias("surplus")), "surpluses")
    films = stored(pairs.select("movieId").distinct().withColumn("place", F.pmod(F.xxhash64("movieId"), F.lit(most)).cast("int")), "places")
    error = None
    for _ in range(rounds):
        fresh = stored(_moved(pairs, films, most), "places")
        total, moved = fresh.join(films.withColumnRenamed("place", "before"), "movieId").agg(F.sum("error"), F.count_if(F.col("place") != F.col("before"))).first()
        if total is None or (error is not None and total >= error):
            break
        films, error = fresh.select("movieId", "place"), total
        if not moved:
            break
    names = films.groupBy("place").agg(F.min("movieId").alias("community"))
    return films.join(names, "place").select("movieId", "community")


def _moved(pairs: DataFrame, films: DataFrame, most: int) -> DataFrame:
    """The best place of each film, given users' mean surpluses in the places as they are, and the error that it leaves."""
    sums = [f(F.when(F.col("place") == c, F.col(v))).alias(f"{v}_{c}") for c in range(most) for v, f in (("n", F.sum), ("surplus", F.sum))]
    users = pairs.join(films, "movieId").groupBy("userId").agg(F.sum("n").alias("n_all"), F.sum("surplus").alias("surplus_all"), *sums)
    # A few ratings count as given at the user's general mean, so that films don't follow chance.
    general = F.col("surplus_all") / F.col("n_all")
    tastes = [((F.coalesce(f"surplus_{c}", F.lit(0)) + general) / (F.coalesce(f"n_{c}", F.lit(0)) + 1)).alias(f"t{c}") for c in range(most)]
    judged = pairs.join(users.select("userId", *tastes), "userId")
    # The squares of the surpluses themselves are the same in all places. Whole numbers add up alike in any order.
    errors = [F.sum(F.round(F.col("n") * F.col(f"t{c}") * F.col(f"t{c}") - 2 * F.col(f"t{c}") * F.col("surplus")).cast("long")).alias(f"e{c}") for c in range(most)]
    films_errors = judged.groupBy("movieId").agg(*errors)
    least = F.least(*(F.col(f"e{c}") for c in range(most)))
    place = reduce(lambda rest, c: F.when(F.col(f"e{c}") == least, F.lit(c)).otherwise(rest), range(most - 2, -1, -1), F.lit(most - 1))
    return films_errors.select("movieId", place.alias("place"), least.alias("error"))
