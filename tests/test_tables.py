"""Published tables: staged replace, month partition overwrite, month pruning, external registration, ingest."""

import os
import subprocess
import sys
import uuid
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelstats.functions.dates import with_month
from reelstats.plans import ingest
from reelstats.sources import tables


@pytest.fixture()
def db(spark, scratch):
    name = f"t_{uuid.uuid4().hex[:8]}"
    return tables.open_database(spark, name, f"{scratch}/{name}")


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp bigint")


JAN, FEB, MAR = 1514764800, 1517443200, 1519862400  # first seconds of 2018-01, 2018-02, 2018-03 (UTC)


def test_replace_table_failure_keeps_old_table(spark, db):
    t = f"{db}.ratings"
    good = with_month(_ratings(spark, [(1, 1, 4.0, JAN), (2, 1, 3.0, FEB)]))
    tables.replace_table(good, t, ("date_part",), ("userId", "movieId"))
    bad = good.withColumn("rating", F.raise_error(F.lit("boom")).cast("double"))
    with pytest.raises(Exception):
        tables.replace_table(bad, t, ("date_part",), ("userId", "movieId"))
    assert sorted(tuple(r) for r in spark.table(t).select("userId", "rating").collect()) == [(1, 4.0), (2, 3.0)]
    # The table may be replaced by a query that reads it.
    tables.replace_table(spark.table(t).where(F.col("userId") == 2), t, ("date_part",), ("userId", "movieId"))
    assert [r.userId for r in spark.table(t).collect()] == [2]
    assert [c.name for c in spark.catalog.listColumns(t) if c.isPartition] == ["date_part"]


def test_replace_partitions_touches_only_batch_months(spark, db):
    t = f"{db}.ratings"
    base = with_month(_ratings(spark, [(1, 1, 4.0, JAN), (2, 1, 3.0, FEB), (3, 2, 2.0, None)]))
    tables.replace_table(base, t, ("date_part",), ("userId", "movieId"))
    batch = with_month(_ratings(spark, [(9, 9, 1.0, FEB + 5), (8, 8, 5.0, MAR)]))
    out = tables.replace_partitions(batch, t, cluster_by=("userId", "movieId"))
    assert sorted((r.userId for r in out.collect())) == [1, 3, 8, 9]


def test_read_months_prunes_partitions(spark, db):
    t = f"{db}.ratings"
    rows = with_month(_ratings(spark, [(1, 1, 4.0, JAN), (2, 1, 3.0, FEB), (3, 1, 3.0, MAR)]))
    tables.replace_table(rows, t, ("date_part",), ("userId", "movieId"))
    df = tables.read_months(spark, t, "2018-02-01", "2018-03-01")
    assert sorted(r.userId for r in df.collect()) == [2, 3]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_part" in plan


def test_external_table_reads_files_and_drop_keeps_them(spark, db, scratch):
    df = _ratings(spark, [(1, 1, 4.0, JAN)])
    path = tables.land_parquet(df, f"{scratch}/raw-{db}", "ratings.csv")
    assert path.endswith("ratings.parquet") or os.path.isdir(path)
    name = f"{db}.ratings_external_table"
    assert tables.register_external(spark, name, path).count() == 1
    tables.drop_external(spark, name)
    tables.drop_external(spark, name)
    assert not spark.catalog.tableExists(name)
    assert spark.read.parquet(path).count() == 1


def test_ingest_file_publishes_with_layout_and_rerun_replaces(spark, db, scratch):
    folder = f"{scratch}/src-{db}"
    os.makedirs(folder)
    # Made-up ratings: a copy, a late old row, a null rating and a zero time.
    with open(f"{folder}/ratings.csv", "w") as fh:
        fh.write(f"userId,movieId,rating,timestamp\n1,1,4.0,{FEB}\n1,1,4.0,{FEB}\n2,1,,{MAR}\n3,2,5.0,0\n1,2,3.5,{JAN}\n")
    spec = ingest.spec_for("ratings")
    for _ in range(2):
        out = ingest.ingest_file(spark, f"{folder}/ratings.csv", spec, f"{scratch}/raw-{db}", db)
    assert out.count() == 5
    assert out.columns == ["userId", "movieId", "rating", "timestamp", "date_part"]
    assert [c.name for c in spark.catalog.listColumns(f"{db}.ratings") if c.isPartition] == ["date_part"]
    assert not spark.catalog.tableExists(f"{db}.ratings_external_table")
    months = sorted(str(r.date_part) for r in out.select("date_part").distinct().collect())
    assert months == ["1970-01-01", "2018-01-01", "2018-02-01", "2018-03-01"]


def test_ingest_dataset_loads_all_files_and_reports_a_bad_one(spark, db, scratch):
    folder = f"{scratch}/set-{db}"
    os.makedirs(folder)
    # Made-up files of the six-file dataset; links.csv carries a malformed id.
    files = {
        "ratings.csv": f"userId,movieId,rating,timestamp\n1,1,4.0,{JAN}\n2,1,,{FEB}\n",
        "tags.csv": f"userId,movieId,tag,timestamp\n1,1,funny,{MAR}\n",
        "movies.csv": "movieId,title,genres\n1,A (2000),Comedy\n2,B,(none)\n",
        "links.csv": "movieId,imdbId,tmdbId\n1,x12,5\n",
        "genome-scores.csv": "movieId,tagId,relevance\n1,1,0.5\n",
        "genome-tags.csv": "tagId,tag\n1,funny\n",
    }
    for name, text in files.items():
        with open(f"{folder}/{name}", "w") as fh:
            fh.write(text)
    with pytest.raises(Exception):
        ingest.ingest_dataset(spark, folder, f"{scratch}/raw-{db}", db)
    for spec in ingest.SPECS:
        assert not spark.catalog.tableExists(f"{db}.{spec.table}_external_table")
    assert spark.table(f"{db}.ratings").count() == 2
    assert spark.table(f"{db}.movies").count() == 2
    assert not spark.catalog.tableExists(f"{db}.links")

    with open(f"{folder}/links.csv", "w") as fh:
        fh.write("movieId,imdbId,tmdbId\n1,12,5\n")
    counts = dict(ingest.ingest_dataset(spark, folder, f"{scratch}/raw-{db}", db).collect())
    assert counts == {"ratings": 2, "tags": 1, "movies": 2, "links": 1, "genome_scores": 1, "genome_tags": 1}


def _files_in_order(table, key):
    """The key's values in each data file of a table's current version, file by file."""
    import pyarrow.parquet as pq

    return [pq.read_table(f.removeprefix("file://"), partitioning=None)[key].to_pylist() for f in sorted(table.inputFiles())]


def test_clustered_files_hold_sorted_disjoint_key_ranges(spark, db):
    scores = spark.range(20_000).selectExpr("(id * 7919) % 500 AS movieId", "id AS tagId", "0.5D AS relevance")
    out = tables.replace_table(scores, f"{db}.genome_scores", cluster_by=("movieId",), num_partitions=4)
    files = _files_in_order(out, "movieId")
    assert len(files) >= 2
    assert all(f == sorted(f) for f in files)
    ranges = sorted((f[0], f[-1]) for f in files)
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_partitioned_files_are_sorted_by_user(spark, db):
    ratings = with_month(spark.range(5_000).selectExpr("(id * 31) % 400 AS userId", "id AS movieId", "3.0D AS rating", f"{JAN} + id % 3 * 2600000 AS timestamp"))
    out = tables.replace_table(ratings, f"{db}.ratings", ("date_part",), ("userId", "movieId"))
    assert all(f == sorted(f) for f in _files_in_order(out, "userId"))


def test_stop_before_the_switch_keeps_the_table(spark, db, monkeypatch):
    t = f"{db}.ratings"
    rows = with_month(_ratings(spark, [(1, 1, 4.0, JAN)]))
    tables.replace_table(rows, t, ("date_part",))

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(tables, "_publish", stop)
    with pytest.raises(KeyboardInterrupt):
        tables.replace_table(rows.limit(0), t, ("date_part",))
    monkeypatch.undo()
    location = spark.catalog.getDatabase(db).locationUri
    later = tables.open_database(spark, f"{db}_later", location)
    assert spark.table(t).count() == spark.table(f"{later}.ratings").count() == 1
    assert tables.replace_table(rows.limit(0), t, ("date_part",)).count() == 0


def test_malformed_file_keeps_the_earlier_raw_copy(spark, scratch):
    root = f"{scratch}/raw-{uuid.uuid4().hex}"
    path = tables.land_parquet(spark.range(3), root, "numbers.csv")
    with pytest.raises(Exception, match="made up"):
        tables.land_parquet(spark.range(3).select(F.raise_error(F.lit("made up")).cast("long").alias("id")), root, "numbers.csv")
    assert spark.read.parquet(path).count() == 3
    tables.land_parquet(spark.range(4), root, "numbers.csv")
    assert spark.read.parquet(path).count() == 4 and os.listdir(root) == ["numbers.parquet"]


def test_a_second_landing_writes_its_rows_once(spark, scratch, monkeypatch):
    root, moved, move = f"{scratch}/raw-{uuid.uuid4().hex}", [], tables.files.move
    tables.land_parquet(spark.range(3), root, "numbers.csv")
    monkeypatch.setattr(tables.files, "move", lambda s, old, new: (moved.append(os.path.basename(new)), move(s, old, new)))
    rows = spark.read.parquet(tables.land_parquet(spark.range(4), root, "numbers.csv"))
    named = rows.select("id", "_metadata.file_name").collect()
    assert sorted(r.id for r in named) == [0, 1, 2, 3]
    assert {r.file_name for r in named} <= set(moved)
    assert all(".zstd." in name for name in moved)


def test_jobs_of_separate_processes_share_tables(spark, scratch):
    """Load an archive twice, then build the summary, each as a submitted job that knows only locations."""
    folder = f"{scratch}/jobs-{uuid.uuid4().hex}"
    os.makedirs(folder)
    # Made-up members of the dataset's archive.
    members = {
        "ratings.csv": f"userId,movieId,rating,timestamp\n1,1,4.0,{JAN}\n2,1,3.0,{FEB}\n",
        "tags.csv": f"userId,movieId,tag,timestamp\n1,1,funny,{MAR}\n",
        "movies.csv": "movieId,title,genres\n1,A (2000),Comedy\n2,B,(none)\n",
        "links.csv": "movieId,imdbId,tmdbId\n1,12,5\n",
        "genome-scores.csv": "movieId,tagId,relevance\n1,1,0.5\n",
        "genome-tags.csv": "tagId,tag\n1,funny\n",
    }
    with zipfile.ZipFile(f"{folder}/dataset.zip", "w") as z:
        for name, text in members.items():
            z.writestr(f"ml/{name}", text)

    def run(job, *arguments):
        command = [sys.executable, "-m", f"reelstats.plans.{job}", "--warehouse", f"{folder}/warehouse", *arguments]
        options = "--conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=4 pyspark-shell"
        subprocess.run(command, check=True, cwd=folder, timeout=600, env=os.environ | {"PYTHONPATH": str(Path(__file__).parents[1]), "PYSPARK_SUBMIT_ARGS": options})

    for _ in range(2):
        run("ingest", "--source", f"{folder}/dataset.zip", "--raw-root", f"{folder}/raw")
    run("summary")
    db = tables.open_database(spark, f"j_{uuid.uuid4().hex[:8]}", f"{folder}/warehouse")
    assert [tuple(r) for r in spark.table(f"{db}.movies_ratings").collect()] == [(1, "A (2000)", 3.5)]
    assert {t.name for t in spark.catalog.listTables(db)} == {"ratings", "tags", "movies", "links", "genome_scores", "genome_tags", "movies_ratings"}


def test_compaction_near_the_size_limit_settles(spark, db):
    t = f"{db}.ratings"
    rows = with_month(spark.range(40_000).selectExpr("(id * 7919) % 500 AS userId", "id % 90 AS movieId", "3.0D AS rating", f"{JAN} + id % 2 * 2700000 AS timestamp"))
    tables.replace_table(rows.repartition(5), t, ("date_part",))
    for limit in (30_000, 60_000, 100_000, 1 << 27):
        tables.compact_table(spark, t, ("userId", "movieId"), file_bytes=limit)
        once = sorted(map(tuple, tables.partition_files(spark, t).collect()))
        names = sorted(spark.table(t).inputFiles())
        assert sorted(tables.compact_table(spark, t, ("userId", "movieId"), file_bytes=limit).inputFiles()) == names
        assert [n for _, n, _ in once] == [20_000, 20_000]
    assert [n for _, _, n in once] == [1, 1]
