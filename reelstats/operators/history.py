"""How the ratings of films develop over time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.dates import month_of_epoch

_DAY = 86_400
#: Films whose histories are cut at once.
_TOGETHER = 64


def ratings_with_earlier_mean(ratings: DataFrame) -> DataFrame:
    """Each rating with n_earlier and earlierMean: number and mean of its film's ratings at earlier times.

    Rows at the same time don't count for each other, and null ratings count for none. Rows without film or time have no
    earlier ones. A film's ratings are summed up in days, whose sums are carried forward: only a day's ratings of a film
    ever meet in one task, however many the film has.
    """
    day = F.floor(F.col("timestamp") / _DAY)
    placed = F.col("movieId").isNotNull() & F.col("timestamp").isNotNull()
    rows = ratings.where(placed).withColumn("day", day)
    days = rows.groupBy("movieId", "day").agg(F.count("rating").alias("n_day"), F.sum("rating").alias("sum_day"))
    past = Window.partitionBy("movieId").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("movieId", "day", F.sum("n_day").over(past).alias("n_before"), F.sum("sum_day").over(past).alias("sum_before"))
    same_day = Window.partitionBy("movieId", "day").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    counted = rows.withColumn("n_same", F.count("rating").over(same_day)).withColumn("sum_same", F.sum("rating").over(same_day)).join(carried, ["movieId", "day"])
    n = (F.coalesce("n_before", F.lit(0)) + F.col("n_same")).cast("long")
    total = F.coalesce("sum_before", F.lit(0.0)) + F.coalesce("sum_same", F.lit(0.0))
    found = counted.select(*ratings.columns, n.alias("n_earlier"), F.when(n > 0, total / n).alias("earlierMean"))
    others = ratings.where(~placed).select("*", F.lit(0).cast("long").alias("n_earlier"), F.lit(None).cast("double").alias("earlierMean"))
    return found.unionByName(others)


def steady_spans(counts: np.ndarray, sums: np.ndarray, price: float) -> list[int]:
    """Where to begin spans of months so that squared deviations from the spans' means, and `price` for each, are least.

    Of equal costs, fewer spans win, then an earlier start of the first span that differs.
    """
    return span_starts(np.array([len(counts)]), counts, sums, price).tolist()


def span_starts(lengths: np.ndarray, counts: np.ndarray, sums: np.ndarray, price: float) -> np.ndarray:
    """The same for many films, whose months follow each other in `counts` and `sums`, `lengths` of them for each film.

    Films with histories of about the same length are cut together, aligned at their last months.
    """
    order, ends_at, found = np.argsort(lengths, kind="stable"), np.cumsum(lengths), [np.zeros(0, int)]
    for films in (order[i : i + _TOGETHER] for i in range(0, len(order), _TOGETHER)):
        months, rows = int(lengths[films].max()), np.arange(len(films))
        place = ends_at[films][:, None] - months + np.arange(months)
        own = np.arange(months) >= months - lengths[films][:, None]
        n, s = (np.pad(np.cumsum(np.where(own, v[np.where(own, place, 0)], 0), axis=1), ((0, 0), (1, 0))) for v in (counts, sums))
        cost, spans, after = np.zeros(n.shape), np.zeros(n.shape, int), np.full(n.shape, months)
        for first in range(months - 1, -1, -1):
            # The sum of all squares is the same for all cuttings and left out. Months before a film's first have no ratings.
            size = np.maximum(n[:, first + 1 :] - n[:, first, None], 1)
            costs = price + cost[:, first + 1 :] - (s[:, first + 1 :] - s[:, first, None]) ** 2 / size
            least = costs.min(axis=1, keepdims=True)
            near = costs <= least + 1e-9 * np.maximum(1.0, np.abs(least))
            best = np.where(near, spans[:, first + 1 :], months + 1).argmin(axis=1)
            cost[:, first], after[:, first] = costs[rows, best], first + 1 + best
            spans[:, first] = spans[rows, first + 1 + best] + 1
        at = months - lengths[films]
        while len(rows):
            found.append(place[rows, at])
            at = after[rows, at]
            rows, at = rows[at < months], at[at < months]
    return np.sort(np.concatenate(found))


def film_mean_shifts(ratings: DataFrame, price: float = 10.0) -> DataFrame:
    """Spans of months over which each film's mean rating was steady: the cutting of its history with the least cost.

    Ratings are reduced to one total for each film and month before any film's history comes together.
    """
    month = month_of_epoch("timestamp").alias("month")
    known = ratings.where("movieId is not null and rating is not null and timestamp is not null")
    monthly = known.groupBy("movieId", month).agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    films = monthly.groupBy("movieId").agg(F.array_sort(F.collect_list(F.struct("month", "n", "total"))).alias("months"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, rows = pc.list_value_length(batch.column("months")).to_numpy(), batch.column("months").flatten()
            n, total = (rows.field(c).to_numpy() for c in ("n", "total"))
            starts = span_starts(lengths, n, total, price)
            film = np.repeat(np.arange(len(lengths)), lengths)[starts]
            span = np.arange(len(starts)) - np.searchsorted(film, film) + 1
            last = np.append(starts[1:], len(n))[: len(starts)] - 1
            count, stars = (np.add.reduceat(v, starts) if len(starts) else v for v in (n, total))
            first_month, last_month = (rows.field("month").take(pa.array(i)) for i in (starts, last))
            columns = [batch.column("movieId").take(pa.array(film)), pa.array(span, pa.int32()), first_month, last_month, pa.array(count), pa.array(stars / count)]
            yield pa.RecordBatch.from_arrays(columns, names=["movieId", "span", "first_month", "last_month", "n_ratings", "avgRating"])

    return films.mapInArrow(run, "movieId long, span int, first_month date, last_month date, n_ratings long, avgRating double")
