"""Users who give unusually many ratings within a short time, reported as soon as they do."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


#: Groups of users, each of which is watched as one.
CELLS = 1_000


def rating_bursts(ratings: DataFrame, time_col: str, count: int = 10, seconds: int = 3600) -> DataFrame:
    """userId and burst_start of each user of a stream with ``count`` ratings within ``seconds``, once for each user.

    Ratings arrive in order of time; those of one micro-batch may come in any order. A user is reported in the micro-batch
    that has the rating which completes the burst. burst_start is the time of its first rating. The state of a user is the
    times of the last ratings, fewer than ``count``, or that they were reported. Many users share one state and are watched
    together. Rows without user or time are left out.
    """

    def watch(_: tuple[int], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        reported, *earlier = (np.array(v, np.int64) for v in (state.get if state.exists else ([], [], [])))
        fresh = [(p["userId"].to_numpy(np.int64), p["time"].to_numpy(np.int64)) for p in parts]
        users, times = (np.concatenate(c) for c in zip(earlier, *fresh, strict=True))
        waiting = ~np.isin(users, reported)
        users, times = users[waiting], times[waiting]
        order = np.lexsort((times, users))
        users, times = users[order], times[order]
        starts = max(0, len(users) - count + 1)
        full = np.flatnonzero((users[count - 1 :] == users[:starts]) & (times[count - 1 :] - times[:starts] < seconds))
        found, first = np.unique(users[full], return_index=True)
        last = np.ones(len(users), bool)
        last[:starts] = users[count - 1 :] != users[:starts]
        last &= ~np.isin(users, found)
        state.update((np.concatenate([reported, found]).tolist(), users[last].tolist(), times[last].tolist()))
        yield pd.DataFrame({"userId": found, "burst_start": times[full[first]]})

    known = ratings.selectExpr("userId", f"`{time_col}` AS time").where("userId is not null and time is not null")
    return known.withColumn("cell", F.pmod(F.xxhash64("userId"), F.lit(CELLS))).groupBy("cell").applyInPandasWithState(
        watch, "userId long, burst_start long", "reported array<long>, users array<long>, times array<long>", "append", GroupStateTimeout.NoTimeout
    )
