"""Live dashboard aggregates over a stream of ratings or tags.

Each job keeps its running state in the streaming state store (checkpointed,
so a stop and restart neither loses nor double-counts rows) and, after every
micro-batch, replaces a stored table with the complete current result through
a staged replace. Replacing with the complete result makes a re-run batch
idempotent. No watermark is set: late rows update their own old group and
none is dropped.

State sizes: per star value, per film, and per month for counts; exact
distinct counts keep every distinct (month, film) and (month, user) pair in
the state store, which grows with those pairs, not with rows. The state lies in
RocksDB on the executors' disks and takes a bounded part of their memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.functions.dates import month_of_epoch
from reelstats.operators.ratings import distinct_films
from reelstats.sources import tables


_STATE = "spark.sql.streaming.stateStore."
#: How new streams keep their state; one that goes on from a checkpoint keeps the kind of store it has.
STATE_STORE = {
    f"{_STATE}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}rocksdb.boundedMemoryUsage": "true",
}


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Streaming count of rows per star value (null is a value)."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_ratings"))


def film_totals(ratings: DataFrame) -> DataFrame:
    """Streaming per-film count and sum of non-null ratings."""
    return (
        ratings.where(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(F.count("rating").alias("n_ratings"), F.sum("rating").alias("sum_rating"))
    )


def monthly_distinct(events: DataFrame, epoch_col: str = "timestamp") -> DataFrame:
    """Streaming exact count of distinct films and users per UTC month.

    Each row yields a (month, 'movie', movieId) and a (month, 'user', userId)
    pair; streaming deduplication keeps each pair once, and the pairs are
    then counted per month and kind.
    """
    month = month_of_epoch(epoch_col).alias("date_part")
    pairs = events.select(month, F.lit("movie").alias("kind"), F.col("movieId").alias("id")).unionByName(
        events.select(month, F.lit("user").alias("kind"), F.col("userId").alias("id"))
    )
    return (
        pairs.where(F.col("id").isNotNull())
        .dropDuplicates(["date_part", "kind", "id"])
        .groupBy("date_part", "kind")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def monthly_rows(events: DataFrame, epoch_col: str = "timestamp") -> DataFrame:
    """Streaming count of rows per UTC month (null times form one group)."""
    return events.groupBy(month_of_epoch(epoch_col).alias("date_part")).agg(F.count(F.lit(1)).alias("n_rows"))


def start_to_table(
    aggregate: DataFrame,
    table: str,
    checkpoint: str,
    shape: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate in complete mode, replacing ``table`` with ``shape(result)`` each batch."""

    def publish(batch: DataFrame, _batch_id: int) -> None:
        tables.replace_table(shape(batch) if shape else batch, table)

    writer = aggregate.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    conf = aggregate.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            conf.set(name, value)
        return writer.start()  # which copies the session's settings
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def _finish(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _current(spark: SparkSession, table: str) -> DataFrame:
    """The stored table as the stream last published it.

    The stream publishes from its own cloned session, whose catalog cache is
    separate, so this session's cached listing of the table is refreshed first.
    """
    spark.catalog.refreshTable(table)
    return spark.table(table)


def run_rating_distribution(ratings: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Catch up the live star-value counts into ``table`` (``rating, n_ratings``) and return it."""
    _finish(start_to_table(rating_counts(ratings), table, checkpoint))
    return _current(ratings.sparkSession, table)


def run_movie_avg_rating(ratings: DataFrame, movies: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Catch up live per-film means into ``table`` (``movieId, title, avgRating``) and return it.

    The state holds one count and sum per film; each published result joins
    them to the fixed distinct films, so unknown films drop out and a
    duplicated movies row changes nothing.
    """
    films = distinct_films(movies)

    def shape(totals: DataFrame) -> DataFrame:
        return films.join(totals, "movieId", "inner").select(
            "movieId",
            "title",
            F.when(F.col("n_ratings") > 0, F.col("sum_rating") / F.col("n_ratings")).cast("double").alias("avgRating"),
        )

    _finish(start_to_table(film_totals(ratings), table, checkpoint, shape))
    return _current(ratings.sparkSession, table)


def monthly_activity_view(spark: SparkSession, table: str, count_name: str = "n_ratings") -> DataFrame:
    """Join the two stored parts of a live monthly activity into ``date_part, n_movies, n_users, <count_name>``."""
    rows = _current(spark, f"{table}_rows")
    distinct = (
        _current(spark, f"{table}_distinct")
        .groupBy("date_part")
        .agg(
            F.sum(F.when(F.col("kind") == "movie", F.col("n"))).alias("n_movies"),
            F.sum(F.when(F.col("kind") == "user", F.col("n"))).alias("n_users"),
        )
    )
    return rows.join(distinct, rows["date_part"].eqNullSafe(distinct["date_part"]), "left").select(
        rows["date_part"],
        F.coalesce(F.col("n_movies"), F.lit(0)).cast("long").alias("n_movies"),
        F.coalesce(F.col("n_users"), F.lit(0)).cast("long").alias("n_users"),
        F.col("n_rows").cast("long").alias(count_name),
    )


def run_monthly_activity(events: DataFrame, table: str, checkpoint_root: str, count_name: str = "n_ratings") -> DataFrame:
    """Catch up live monthly activity (two queries: distinct pairs and row counts) and return the joined view."""
    root = checkpoint_root.rstrip("/")
    q1 = start_to_table(monthly_distinct(events), f"{table}_distinct", f"{root}/distinct")
    q2 = start_to_table(monthly_rows(events), f"{table}_rows", f"{root}/rows")
    _finish(q1)
    _finish(q2)
    return monthly_activity_view(events.sparkSession, table, count_name)
