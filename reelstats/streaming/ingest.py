"""Append CSV files arriving in a watched folder to a month-partitioned table.

The file stream source records which files each micro-batch read in the
query checkpoint, and the Parquet file sink commits each batch's files in its
``_spark_metadata`` log, so after a stop and restart no file is read twice or
skipped and a batch that failed half-way leaves no rows. The stream writes to a
folder beside the rows that batch loads published, with its checkpoint inside,
and the table's name stands for both. When the table is replaced as a whole, the
next run starts afresh: the table then has the new rows and those of all files.

Rows get the same typing and ``date_part`` as the batch ingest: a late row
lands in its own old month; nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelstats.functions.dates import with_month
from reelstats.plans.ingest import TableSpec
from reelstats.sources import tables
from reelstats.sources.csv import text_schema, type_fields, unpack_member

_FILES = "path string, modificationTime timestamp, length long, content binary"


def read_csv_stream(spark: SparkSession, folder: str, spec: TableSpec, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed rows of the CSV files (with header) arriving in ``folder``, with the batch reader's rules."""
    reader = (
        spark.readStream.schema(text_schema(spec.schema))
        .option("header", True)
        .option("columnPruning", False)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = type_fields(reader.csv(folder), spec.schema)
    return with_month(rows, spec.epoch_col) if spec.epoch_col else rows


def read_archive_stream(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Typed rows of the member ``spec.file`` of each zip archive arriving in ``folder``.

    The file source only lists the archives; each is opened by its path and unpacked in one task. One that is corrupt or
    lacks the member fails the whole micro-batch, which then leaves no rows.
    """
    paths = spark.readStream.format("binaryFile").schema(_FILES).option("pathGlobFilter", "*.zip").load(folder).select("path")
    rows = type_fields(paths.mapInArrow(unpack_member(spec.file, spec.schema.names), text_schema(spec.schema)), spec.schema)
    return with_month(rows, spec.epoch_col) if spec.epoch_col else rows


def start_csv_ingest(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    table_path: str,
    checkpoint: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending the CSV files of ``folder`` to the table at ``table_path``.

    ``available_now`` processes every file present and stops (a scheduled
    catch-up run); otherwise the query keeps watching, triggering every
    ``processing_time`` when given.
    """
    rows = read_csv_stream(spark, folder, spec, max_files_per_trigger)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint or f"{table_path.rstrip('/')}/_checkpoint")
    )
    if spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_available(spark: SparkSession, folder: str, spec: TableSpec, table: str) -> DataFrame:
    """Add the rows of every file that has arrived so far to the published ``table``, which may be new; return it."""
    return append_available(read_csv_stream(spark, folder, spec), table, spec.partition_by)


def ingest_archives(spark: SparkSession, folder: str, spec: TableSpec, table: str) -> DataFrame:
    """The same for zip archives that have the file of ``spec`` as a member."""
    return append_available(read_archive_stream(spark, folder, spec), table, spec.partition_by)


def append_available(rows: DataFrame, table: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Add what a stream has for now to the published ``table``, each row once over any number of runs; return the table."""
    spark = rows.sparkSession
    path = tables.streamed_folder(spark, table)
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{path}/_checkpoint")
    query = (writer.partitionBy(*partition_by) if partition_by else writer).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return tables.include_streamed(spark, table, rows.schema, partition_by)
