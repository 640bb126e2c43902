"""Streams of archives and of bursts, rating histories and releases, on small made-up rows."""

import dataclasses
import random
import uuid
import zipfile

import pytest

from reelstats.plans import ingest, summary
from reelstats.sources import tables
from reelstats.streaming.bursts import rating_bursts
from reelstats.streaming.ingest import append_available, ingest_archives

DROPS = "dropId long, line long, userId long, movieId long, rating double, timestamp long"


@pytest.fixture()
def db(spark, scratch):
    name = f"a_{uuid.uuid4().hex[:8]}"
    return tables.open_database(spark, name, f"{scratch}/{name}")


def test_bursts_are_reported_once_over_restarts(spark, db, tmp_path):
    rng = random.Random(1)
    rows = sorted((t, u) for u in range(30) for t in (rng.randrange(0, 3_000 * (u + 1)) for _ in range(40)))
    rows += [(200_000, None)] + [(200_000, 77)] * 10 + [(300_000, 78)] * 9 + [(303_600, 78)]
    reported = []
    for part in range(5):
        some = rows[part * len(rows) // 5 : (part + 1) * len(rows) // 5]
        spark.createDataFrame(some, "time long, userId long").write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema("time long, userId long").parquet(f"{tmp_path}/in")
        reported.append(append_available(rating_bursts(stream, "time"), f"{db}.bursts").count())
    want = {}
    for user in {u for _, u in rows if u is not None}:
        times = [t for t, u in rows if u == user]
        starts = [t for t in times if sum(t <= x < t + 3_600 for x in times) >= 10]
        if starts:
            want[user] = min(starts)
    found = [tuple(r) for r in spark.table(f"{db}.bursts").collect()]
    assert sorted(found) == sorted(want.items()) and 77 in want and 78 not in want
    assert 0 < reported[1] < reported[-1]  # as soon as they happen


def _archive(path, rows):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("ml/old-ratings.csv", "not,this\n1,2\n")
        if rows is not None:
            z.writestr("ml/ratings.csv", "userId,movieId,rating,timestamp\n" + "".join(f"{r}\n" for r in rows))


def test_archives_are_read_once_and_bad_ones_leave_nothing(spark, db, tmp_path):
    spec = dataclasses.replace(ingest.RATINGS, partition_by=(), epoch_col=None)
    for names in ("a", "bc", ""):
        for name in names:
            _archive(tmp_path / f"{name}.zip", ["1,1,3.5,10", "1,1,3.5,10", ",2,,"])
        found = ingest_archives(spark, str(tmp_path), spec, f"{db}.ratings")
    want = sorted([(1, 1, 3.5, 10), (1, 1, 3.5, 10), (None, 2, None, None)] * 3, key=repr)
    assert sorted(map(tuple, found.collect()), key=repr) == want
    _archive(tmp_path / "d.zip", ["5,5,5.0,5"])
    _archive(tmp_path / "e.zip", None)
    with pytest.raises(Exception, match="no member named"):
        ingest_archives(spark, str(tmp_path), spec, f"{db}.ratings")
    assert sorted(map(tuple, spark.table(f"{db}.ratings").collect()), key=repr) == want


def test_exchanged_releases_exchange_removed_and_added(spark, db):
    old, new = ([(1, "a")] * 3 + [(2, None), (3, "c")], [(1, "a"), (2, None), (3, "C"), (None, None)])
    old, new = (spark.createDataFrame(rows, "id long, title string") for rows in (old, new))
    same = old.limit(0)
    assert [tuple(r) for r in summary.compare_releases({"t": old, "s": same}, {"t": new, "s": same}, db).collect()] == [("t", 5, 4, 3, 2), ("s", 0, 0, 0, 0)]
    assert sorted(map(tuple, spark.table(f"{db}.t_removed").collect())) == [(1, "a"), (1, "a"), (3, "c")]
    assert sorted(map(tuple, spark.table(f"{db}.t_added").collect()), key=repr) == [(3, "C"), (None, None)]
    assert not tables.table_exists(spark, f"{db}.s_added")
    assert tuple(summary.compare_releases({"t": new}, {"t": old}, db).first()) == ("t", 4, 5, 2, 3)
