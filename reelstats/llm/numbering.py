"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a group that one task numbers, about.
CELL = 100_000


def numbered(rows: DataFrame, group: str, order: list[str], name: str, total: int) -> DataFrame:
    """Add the column `name`: 0, 1, ... within each value of `group`. total: about how many rows there are.

    Rows of a group are dealt into cells by a hash of the `order` columns, numbered within their cell in that order, and
    moved up by the size of the group's earlier cells, so a group with a third of all rows is spread over many tasks.
    """
    cells = max(1, total // CELL)
    celled = rows.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    sizes = celled.groupBy(group, "_cell").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy(group).orderBy("_cell")) - F.col("_size")
    bases = sizes.select(group, "_cell", before.alias("_before"))
    place = F.row_number().over(Window.partitionBy(group, "_cell").orderBy(*order)) - 1
    return celled.withColumn("_place", place).join(bases, [group, "_cell"]).withColumn(name, F.col("_place") + F.col("_before")).drop("_cell", "_place", "_before")
