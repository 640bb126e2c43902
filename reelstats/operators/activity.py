"""How a user base changes from month to month, from one small summary for each month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.dates import month_of_epoch

#: Entries of a summary as a power of two: 16,384 hashes of 8 bytes give counts a standard error below 1 %.
SKETCH_SIZE = 14


def monthly_users(ratings: DataFrame, epoch_col: str = "timestamp") -> DataFrame:
    """One row for each month: date_part, and users, a sketch of the set of those who rated in it.

    Sketches are built on every task before the shuffle, so a busy month or user costs one row for each task.
    """
    dated = ratings.where(F.col("userId").isNotNull() & F.col(epoch_col).isNotNull())
    return dated.groupBy(month_of_epoch(epoch_col).alias("date_part")).agg(F.theta_sketch_agg("userId", SKETCH_SIZE).alias("users"))


def users_between(monthly: DataFrame, months: int = 12) -> DataFrame:
    """For each month, about how many users stayed, joined or left compared with the ``months`` before it.

    n_stayed were active in both, n_joined in the month only, n_left before only. Reads nothing but the summaries of
    :func:`monthly_users`. Each is merged into the ``months`` that follow it.
    """
    later = F.explode(F.sequence(F.lit(1), F.lit(months)))
    before = monthly.select("users", later.alias("ahead"), "date_part").groupBy(F.add_months("date_part", F.col("ahead")).alias("date_part"))
    both = monthly.join(before.agg(F.theta_union_agg("users", SKETCH_SIZE).alias("earlier")), "date_part", "left")

    def count(sketch, otherwise):
        return F.when(F.col("earlier").isNull(), otherwise).otherwise(F.theta_sketch_estimate(sketch)).cast("long")

    return both.select(
        "date_part",
        count(F.theta_intersection("users", "earlier"), F.lit(0)).alias("n_stayed"),
        count(F.theta_difference("users", "earlier"), F.theta_sketch_estimate("users")).alias("n_joined"),
        count(F.theta_difference("earlier", "users"), F.lit(0)).alias("n_left"),
    )
