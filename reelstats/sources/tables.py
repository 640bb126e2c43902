"""Published tables: versions, raw landing, external registration and layout.

A table outlives the job that wrote it. Every version is written to a folder of its own,
``<database location>/<table>/version-<id>``, and takes effect when one small file that names it is added to
``<database location>/<table>/published``. A job that fails or is stopped before that changes nothing, and a later
process finds all tables from the database's location alone (:func:`open_database`), also without a shared catalog.
The library removes no earlier version: readers may still use it, and storage rules can clear old folders.

Layout is data, not SQL: ``partition_by`` names the folder columns (``date_part``
for the event tables) and ``cluster_by`` the keys each file is sorted by. Rows
are range-partitioned on the partition and cluster keys together before the
write, so every task writes sorted files whose key ranges do not overlap, a
month is spread over as many tasks as its size needs, and one heavy user or
film never lands in a single task unless its rows share the full key.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelstats.sources import files

_STREAMED = "streamed-"
#: Tables and raw copies are written once and kept for long, so they are packed more tightly than Spark does by default.
_PACKED = {"compression": "zstd"}
#: Parts of a merged table that become one.
PARTS = 8
#: The last version of each table that this process has seen, from which it looks for later ones.
_SEEN: dict[str, int] = {}
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


@dataclass(frozen=True)
class Version:
    """Where the rows of a version of a table lie, and what the job that wrote it wants to remember."""

    number: int
    folders: list[str]
    partition_by: list[str]
    columns: str
    notes: dict = field(default_factory=dict)


def table_name_for_file(file_name: str) -> str:
    """Table name of a source file: its name up to the first dot, hyphens turned into underscores."""
    base = file_name.rstrip("/").rsplit("/", 1)[-1].split(".", 1)[0].replace("-", "_")
    if not _NAME.match(base):
        raise ValueError(f"cannot name a table after {file_name!r}")
    return base


def raw_name_for_file(file_name: str) -> str:
    """Name of a file's raw Parquet copy: the file name (hyphens kept) with ``.parquet`` for its extension."""
    base = file_name.rstrip("/").rsplit("/", 1)[-1]
    return base.split(".", 1)[0] + ".parquet"


def _split(table: str) -> tuple[str | None, str]:
    parts = table.split(".")
    if len(parts) == 1:
        return None, parts[0]
    if len(parts) == 2:
        return parts[0], parts[1]
    raise ValueError(f"table name must be <table> or <database>.<table>: {table!r}")


def _quote(table: str) -> str:
    db, name = _split(table)
    return f"`{name}`" if db is None else f"`{db}`.`{name}`"


def open_database(spark: SparkSession, database: str, location: str) -> str:
    """Create the catalog database if needed and register the tables published at ``location``; return its name."""
    if not _NAME.match(database):
        raise ValueError(f"bad database name {database!r}")
    loc = location.replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{loc}'")
    home = _location(spark, database)
    for name in files.names(spark, home):
        version = _latest(spark, f"{database}.{name}") if _NAME.match(name) else None
        if version:
            _register(spark, f"{database}.{name}", version)
    return database


def _location(spark: SparkSession, database: str | None) -> str:
    return spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri.rstrip("/")


def _home(spark: SparkSession, table: str) -> str:
    """The folder that holds all versions of a table."""
    db, name = _split(table)
    return f"{_location(spark, db)}/{name}"


def _latest(spark: SparkSession, table: str) -> Version | None:
    home = _home(spark, table)
    if home not in _SEEN:
        numbers = [int(n.removesuffix(".json")) for n in files.names(spark, f"{home}/published") if n.endswith(".json")]
        if not numbers:
            return None
        _SEEN[home] = max(numbers)
    while files.exists(spark, _record(home, _SEEN[home] + 1)):  # others may have published since
        _SEEN[home] += 1
    return Version(**json.loads(files.read_text(spark, _record(home, _SEEN[home]))))


def _record(home: str, number: int) -> str:
    return f"{home}/published/{number:012}.json"


def _publish(
    spark: SparkSession, table: str, folders: Sequence[str], partition_by: Sequence[str], columns: str, notes: dict | None = None
) -> None:
    """Switch the table to these folders of its home, for all processes and for this session's catalog."""
    latest = _latest(spark, table)
    version = Version(latest.number + 1 if latest else 1, list(folders), list(partition_by), columns, notes or {})
    files.write_text(spark, _record(_home(spark, table), version.number), json.dumps(asdict(version)))
    _register(spark, table, version)


def _register(spark: SparkSession, table: str, version: Version) -> None:
    """Let the catalog's name stand for this version. Files aren't touched."""
    if spark.catalog.tableExists(table):
        kind = spark.catalog.getTable(table).tableType
        if kind == "MANAGED":
            raise ValueError(f"{table} is a table of the catalog's own; choose another name")
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {_quote(table)}")
    paths = [f"{_home(spark, table)}/{folder}" for folder in version.folders]
    if "shown" in version.notes:
        parts = f"parquet.`{_home(spark, table)}/{{{','.join(version.folders)}}}`"
        spark.sql(f"CREATE VIEW {_quote(table)} AS {version.notes['shown'].format(rows=parts)}")
        return
    if any(f.startswith(_STREAMED) for f in version.folders):
        names = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in StructType.fromDDL(version.columns))
        spark.sql(f"CREATE VIEW {_quote(table)} AS " + " UNION ALL ".join(f"SELECT {names} FROM parquet.`{p}`" for p in paths))
        return
    by = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in version.partition_by)})" if version.partition_by else ""
    spark.sql(f"CREATE TABLE {_quote(table)} ({version.columns}) USING parquet {by} LOCATION '{paths[0]}'")
    _refresh(spark, table, version)


def _refresh(spark: SparkSession, table: str, version: Version) -> None:
    if version.partition_by:
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """A published table by (qualified) name; filters on partition columns prune folders."""
    return spark.table(table)


def land_parquet(df: DataFrame, raw_root: str, file_name: str) -> str:
    """Write ``df`` unchanged as ``<raw_root>/<file name>.parquet``, replacing an earlier copy.

    The rows are read and written once, aside, so a malformed file fails the job before the earlier copy is touched. Their
    files are then moved into its place.
    """
    spark, path = df.sparkSession, f"{raw_root.rstrip('/')}/{raw_name_for_file(file_name)}"
    aside = f"{raw_root.rstrip('/')}/_{uuid.uuid4().hex}"
    try:
        df.write.options(**_PACKED).parquet(aside)
        if files.exists(spark, path):
            spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(path)
            for name in files.names(spark, aside):
                if name.startswith("part-"):
                    files.move(spark, f"{aside}/{name}", f"{path}/{name}")
        else:
            files.move(spark, aside, path)
    finally:
        files.remove_new(spark, aside)
    return path


def register_external(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Register the Parquet files at ``path`` as an external table named ``table``, without copying them.

    The schema is the one found in the files. An existing registration of the
    name is replaced; partitioned folders are discovered.
    """
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")
    spark.catalog.createTable(table, path=path, source="parquet")
    try:
        spark.catalog.recoverPartitions(table)
    except Exception as e:  # a non-partitioned table has no partitions to recover
        if "NOT_A_PARTITIONED_TABLE" not in str(e) and "not partitioned" not in str(e).lower():
            raise
    return spark.table(table)


def drop_external(spark: SparkSession, table: str) -> None:
    """Drop a registration; idempotent, and the files of an external table stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")


def arrange(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Range-partition and sort rows on the partition columns, then the cluster keys.

    Without cluster keys the rows keep their partitioning (a partitioned write
    then sorts each task's rows by the partition columns by itself).
    """
    keys = [*partition_by, *cluster_by]
    if not cluster_by:
        return df
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


def replace_table(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Replace ``table`` with the rows of ``df``: rows, schema and layout together.

    The rows are written in full to a new folder before the table switches to
    it. If the query behind ``df`` fails, the error is raised and the table
    stays as it was. ``df`` may read ``table`` itself. One writer per table is assumed.
    """
    spark = df.sparkSession
    version = f"version-{uuid.uuid4().hex}"
    writer = arrange(df, partition_by, cluster_by, num_partitions).write.options(**_PACKED)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{_home(spark, table)}/{version}")
    fields = sorted(df.schema, key=lambda f: f.name in partition_by)
    columns = StructType([StructField(f.name, f.dataType) for f in fields]).toDDL()
    _publish(spark, table, [version], partition_by, columns)
    return spark.table(table)


def replace_with_state(df: DataFrame, table: str, columns: Sequence[str], shown: str, notes: dict) -> DataFrame:
    """Replace ``table`` with these columns of the rows whose column ``shown`` is true.

    All rows and columns stay beside it, as one version with ``notes``, for the job that makes the next one from them.
    """
    spark, version = df.sparkSession, f"version-{uuid.uuid4().hex}"
    df.write.partitionBy(shown).parquet(f"{_home(spark, table)}/{version}")
    folder = f"{version}/{shown}=true"
    files.make_folder(spark, f"{_home(spark, table)}/{folder}")
    _publish(spark, table, [folder], [], StructType([df.schema[c] for c in columns]).toDDL(), {**notes, "state": df.schema.json()})
    return spark.table(table)


def read_state(spark: SparkSession, table: str) -> tuple[DataFrame | None, dict]:
    """The rows and notes that the last :func:`replace_with_state` left, or none."""
    version = _latest(spark, table)
    if version is None or "state" not in version.notes:
        return None, {}
    rows = spark.read.schema(StructType.fromJson(json.loads(version.notes["state"])))
    return rows.parquet(f"{_home(spark, table)}/{version.folders[0].split('/')[0]}"), version.notes


def merge_rows(df: DataFrame, table: str, merged: str, shown: str) -> DataFrame:
    """Merge rows into a table that is kept in parts, which are brought together when it is read.

    ``merged`` is a query over {rows} that settles rows of several parts; its result has the columns of ``df`` and can be
    merged again, in any order. ``shown`` is the query over {rows} of all parts that the table's name stands for. Whenever
    there are :data:`PARTS` parts of a size class they are written as one of the next, so a merge costs about as much as its
    own rows, and each row is written anew only as often as there are classes.
    """
    spark, home = df.sparkSession, _home(df.sparkSession, table)
    old = _latest(spark, table)
    parts = dict(zip(old.folders, old.notes.get("classes", [0] * len(old.folders)), strict=True)) if old else {}
    size, due = 0, []
    while len(same := [folder for folder, n in parts.items() if n == size]) >= PARTS - 1:
        size, due = size + 1, due + same
    if due:
        df = spark.sql(merged, rows=df.unionByName(spark.read.schema(df.schema).parquet(*(f"{home}/{folder}" for folder in due))))
    part = f"version-{uuid.uuid4().hex}"
    df.write.parquet(f"{home}/{part}")
    parts = {folder: n for folder, n in parts.items() if folder not in due} | {part: size}
    _publish(spark, table, list(parts), [], df.schema.toDDL(), {"classes": list(parts.values()), "shown": shown})
    return spark.table(table)


def _single(spark: SparkSession, table: str) -> Version:
    """The table's latest version, if its rows lie in one folder that jobs may write to."""
    version = _latest(spark, table)
    if version and "shown" in version.notes:
        raise ValueError(f"{table} is merged from parts; merge rows into it or replace it as a whole")
    if version is None or any(f.startswith(_STREAMED) for f in version.folders):
        raise ValueError(f"{table} is not a published table" if version is None else f"a stream adds rows to {table}; replace it as a whole")
    return version


def _fitting(df: DataFrame, version: Version) -> DataFrame:
    """The columns of a version by name, with its types."""
    return df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(version.columns)))


def append_rows(df: DataFrame, table: str) -> DataFrame:
    """Add rows to a table, or publish them as a new one. Columns are matched by name."""
    spark = df.sparkSession
    if not table_exists(spark, table):
        return replace_table(df, table)
    version = _single(spark, table)
    _fitting(df, version).write.mode("append").partitionBy(*version.partition_by).parquet(f"{_home(spark, table)}/{version.folders[0]}")
    _refresh(spark, table, version)
    return spark.table(table)


def replace_partitions(
    df: DataFrame,
    table: str,
    cluster_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Overwrite only the partitions of ``table`` that occur in ``df``; all others stay as they were.

    Uses dynamic partition overwrite: the new files are written aside and the
    affected partition folders are swapped in at job commit, so a failed
    batch changes no partition. Columns are matched to the table by name.
    """
    spark = df.sparkSession
    version = _single(spark, table)
    if not version.partition_by:
        raise ValueError(f"{table} is not partitioned")
    rows = arrange(_fitting(df, version), version.partition_by, cluster_by, num_partitions)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*version.partition_by)
    writer.parquet(f"{_home(spark, table)}/{version.folders[0]}")
    _refresh(spark, table, version)
    return spark.table(table)


def compact_table(spark: SparkSession, table: str, sort_by: Sequence[str], file_bytes: int = 128 << 20) -> DataFrame:
    """Rewrite a partitioned table so that each partition has one file, or at most one for every ``file_bytes`` begun.

    Rows stay as they are and are sorted by ``sort_by`` in each file. The new files are a new version of the table, which
    takes effect when all are written.
    """
    by = list(_single(spark, table).partition_by)
    while True:
        rows = spark.table(table)
        # Files shrink when sorted, so partitions near the limit may need another round. Each has fewer files than before.
        listed = rows.select(*(F.col(c).alias(f"of_{c}") for c in by), "_metadata.file_path", "_metadata.file_size").distinct()
        sizes = listed.groupBy(*(f"of_{c}" for c in by)).agg(F.count("*").alias("n_files"), F.ceil(F.sum("file_size") / file_bytes).alias("pieces"))
        if sizes.where("n_files > pieces").isEmpty():
            return rows
        same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in by]
        piece = F.pmod(F.xxhash64(*(c for c in rows.columns if c not in by)), F.col("pieces"))
        dealt = rows.join(F.broadcast(sizes), same).repartition(*by, piece)  # one row for each partition folder
        replace_table(dealt.select(*rows.columns).sortWithinPartitions(*by, *sort_by), table, by)


def partition_files(spark: SparkSession, table: str) -> DataFrame:
    """The number of rows and of data files of each partition of a table."""
    by = _single(spark, table).partition_by
    rows = spark.table(table).select(*by, "_metadata.file_path")
    return rows.groupBy(*by).agg(F.count("*").alias("n_rows"), F.countDistinct("file_path").alias("n_files"))


def streamed_folder(spark: SparkSession, table: str) -> str:
    """The folder in which a stream adds rows to the table's latest version; a replaced table starts a new one."""
    version = _latest(spark, table)
    if version and "shown" in version.notes:
        raise ValueError(f"{table} is merged from parts; a stream can't add rows to it")
    return f"{_home(spark, table)}/{_streamed(version)}"


def _streamed(version: Version | None) -> str:
    folders = version.folders if version else ["only"]
    return next((f for f in folders if f.startswith(_STREAMED)), _STREAMED + folders[0])


def include_streamed(spark: SparkSession, table: str, columns: StructType, partition_by: Sequence[str]) -> DataFrame:
    """Make the rows of :func:`streamed_folder` part of the table. Rows that the stream adds later are seen as well."""
    version = _latest(spark, table)
    folders = version.folders if version else []
    if _streamed(version) not in folders:
        _publish(spark, table, [*folders, _streamed(version)], partition_by, version.columns if version else columns.toDDL())
    return spark.table(table)


def read_months(spark: SparkSession, table: str, from_month: str, to_month: str, column: str = "date_part") -> DataFrame:
    """Rows of a month-partitioned table with ``column`` in [from_month, to_month]; only those folders are read."""
    lo = F.lit(from_month).cast("date")
    hi = F.lit(to_month).cast("date")
    return spark.table(table).where((F.col(column) >= lo) & (F.col(column) <= hi))
