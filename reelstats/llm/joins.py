"""Joins on keys that a large part of all rows may share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with more than one in this many of all rows are joined by broadcast; there are fewer than this many.
SHARE = 1000


def join_counted(rows: DataFrame, table: DataFrame, key: str, total: int) -> DataFrame:
    """rows joined with a table that has one row for each key, and in its column size how many of the rows have that key.

    total: how many rows there are, or more. Rows with one of the few frequent keys stay where they are; only the others
    are sent to the task of their key. The column size is not returned.
    """
    frequent = F.col("size") > total // SHARE
    many = F.broadcast(table.where(frequent).drop("size"))
    rare = rows.join(many.select(key), key, "left_anti").join(table.where(~frequent).drop("size"), key)
    return rows.join(many, key).unionByName(rare)
