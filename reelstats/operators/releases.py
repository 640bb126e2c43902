"""What differs between two releases of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The distinct rows of two tables with the same columns, as the column row, with n_before and n_after, their copies.

    Rows are equal if all columns are, nulls included. Copies are counted on every task before the shuffle, so a row that
    makes up much of a table costs no more than others.
    """
    counted = [
        rows.select(F.struct(*before.columns).alias("row"), F.lit(old).alias("old")) for rows, old in ((before, 1), (after, 0))
    ]
    return counted[0].union(counted[1]).groupBy("row").agg(F.sum("old").alias("n_before"), F.sum(1 - F.col("old")).alias("n_after"))


def only_in_one(changes: DataFrame, more: str, fewer: str) -> DataFrame:
    """The rows that :func:`row_changes` counted more often in column ``more`` than in ``fewer``, as often as they are more."""
    copies = F.sequence(F.lit(1), (F.col(more) - F.col(fewer)).cast("int"))
    return changes.where(F.col(more) > F.col(fewer)).select("row", F.explode(copies)).select("row.*")
