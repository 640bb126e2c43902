"""Column expressions shared by the jobs (all built-in Spark expressions)."""

from reelstats.functions.dates import (
    epoch_to_timestamp,
    month_of_epoch,
    month_start,
    utc_date,
    with_month,
)

__all__ = [
    "epoch_to_timestamp",
    "month_of_epoch",
    "month_start",
    "utc_date",
    "with_month",
]
