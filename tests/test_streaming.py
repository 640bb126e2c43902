"""Streaming jobs over files that arrive in two drops, with a stop and restart in between."""

import os
import uuid

import pytest

from reelstats.operators import ratings as ops
from reelstats.plans import ingest
from reelstats.sources import tables
from reelstats.streaming import aggregates
from reelstats.streaming import ingest as stream_ingest
from tests.helpers import rows

JAN, FEB = 1514764800, 1517443200  # first seconds of 2018-01 and 2018-02 (UTC)
SCHEMA = "userId bigint, movieId bigint, rating double, timestamp bigint"

# Made-up arrivals: a copy, a late old-month row in the second drop, a null rating and a null time.
ARRIVAL_1 = [(1, 1, 4.0, FEB), (1, 1, 4.0, FEB), (2, 2, None, FEB)]
ARRIVAL_2 = [(3, 1, 2.0, JAN), (2, 3, 5.0, None), (4, 2, 1.5, FEB + 60)]
MOVIES = [(1, "A", "x"), (1, "A", "x"), (2, "B", "y")]


@pytest.fixture()
def work(spark, scratch):
    path = f"{scratch}/stream-{uuid.uuid4().hex[:8]}"
    os.makedirs(path)
    db = tables.open_database(spark, f"s_{uuid.uuid4().hex[:8]}", f"{path}/warehouse")
    return path, db


def _csv(folder, name, batch):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as fh:
        fh.write("userId,movieId,rating,timestamp\n")
        for r in batch:
            fh.write(",".join("" if v is None else str(v) for v in r) + "\n")


@pytest.mark.parametrize("loaded_before", [True, False])
def test_csv_ingest_continues_after_restart(spark, work, loaded_before):
    path, db = work
    spec, table = ingest.spec_for("ratings"), f"{db}.ratings"
    earlier = [(9, 9, 3.0, JAN)] if loaded_before else []
    if loaded_before:
        _csv(f"{path}/full", "ratings.csv", earlier)
        ingest.ingest_file(spark, f"{path}/full/ratings.csv", spec, f"{path}/raw", db)
    _csv(f"{path}/in", "part-1.csv", ARRIVAL_1)
    assert stream_ingest.ingest_available(spark, f"{path}/in", spec, table).count() == 3 + len(earlier)
    _csv(f"{path}/in", "part-2.csv", ARRIVAL_2)
    stream_ingest.ingest_available(spark, f"{path}/in", spec, table)
    out = spark.table(table)
    assert out.columns == ["userId", "movieId", "rating", "timestamp", "date_part"]
    assert rows(out.select("userId", "movieId", "rating", "timestamp").collect()) == rows(earlier + ARRIVAL_1 + ARRIVAL_2)
    # A third run with nothing new adds nothing, and another catalog finds the same rows.
    assert stream_ingest.ingest_available(spark, f"{path}/in", spec, table).count() == 6 + len(earlier)
    later = tables.open_database(spark, f"{db}_later", f"{path}/warehouse")
    assert spark.table(f"{later}.ratings").where("date_part = DATE '2018-01-01'").count() == 1 + len(earlier)
    with pytest.raises(ValueError, match="a stream adds rows"):
        tables.replace_partitions(spark.table(table), table)


def test_replaced_table_takes_all_files_again(spark, work):
    path, db = work
    spec, table = ingest.spec_for("ratings"), f"{db}.ratings"
    _csv(f"{path}/in", "part-1.csv", ARRIVAL_1)
    stream_ingest.ingest_available(spark, f"{path}/in", spec, table)
    _csv(f"{path}/full", "ratings.csv", ARRIVAL_2)
    assert ingest.ingest_file(spark, f"{path}/full/ratings.csv", spec, f"{path}/raw", db).count() == 3
    assert stream_ingest.ingest_available(spark, f"{path}/in", spec, table).count() == 6


def _arrive(spark, folder, batch):
    spark.createDataFrame(batch, SCHEMA).write.mode("append").parquet(folder)
    return spark.readStream.schema(SCHEMA).parquet(folder)


def test_running_state_lies_on_disk(spark, work):
    path, db = work
    aggregates.run_rating_distribution(_arrive(spark, f"{path}/arriving", ARRIVAL_1), f"{db}.dist", f"{path}/ck")
    kept = {name.rsplit(".", 1)[-1] for _, _, names in os.walk(f"{path}/ck/state") for name in names if not name.endswith(".crc")}
    assert "zip" in kept and "delta" not in kept
    assert all(spark.conf.get(name, None) != value for name, value in aggregates.STATE_STORE.items())


def test_stream_aggregates_match_batch_results(spark, work):
    path, db = work
    movies = spark.createDataFrame(MOVIES, "movieId bigint, title string, genres string")
    for batch, upto in ((ARRIVAL_1, ARRIVAL_1), (ARRIVAL_2, ARRIVAL_1 + ARRIVAL_2)):
        stream = _arrive(spark, f"{path}/arriving", batch)
        avg = aggregates.run_movie_avg_rating(stream, movies, f"{db}.avg", f"{path}/ck-avg")
        dist = aggregates.run_rating_distribution(stream, f"{db}.dist", f"{path}/ck-dist")
        act = aggregates.run_monthly_activity(stream, f"{db}.act", f"{path}/ck-act")
        every = spark.createDataFrame(upto, SCHEMA)
        assert rows(avg.collect()) == rows(ops.average_ratings(movies, every).collect())
        assert rows(dist.collect()) == rows(ops.rating_distribution(every).collect())
        assert rows(act.collect()) == rows(ops.monthly_activity(every).collect())
