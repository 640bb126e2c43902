"""Result schemas of functions over Arrow batches that pass a column on as it is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType


def with_id(frame: DataFrame, others: str) -> StructType:
    """The column id of the frame, of whatever type, before the columns that `others` names."""
    return StructType([StructField("id", frame.schema["id"].dataType), *StructType.fromDDL(others)])
