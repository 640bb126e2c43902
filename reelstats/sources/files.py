"""Small files and folders in any store that Spark reaches, without a Spark job for each."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    """A path and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder, in order; none if it isn't there."""
    path, store = _at(spark, folder)
    return sorted(s.getPath().getName() for s in store.listStatus(path)) if store.exists(path) else []


def exists(spark: SparkSession, path: str) -> bool:
    found, store = _at(spark, path)
    return store.exists(found)


def make_folder(spark: SparkSession, folder: str) -> None:
    path, store = _at(spark, folder)
    store.mkdirs(path)


def move(spark: SparkSession, old: str, new: str) -> None:
    """Rename a file or folder to a name that isn't taken."""
    path, store = _at(spark, new)
    store.mkdirs(path.getParent())
    if store.exists(path) or not store.rename(_at(spark, old)[0], path):
        raise FileExistsError(new)


def remove_new(spark: SparkSession, path: str) -> None:
    """Remove what the calling job itself has just written under a new name of its own, if it is still there."""
    found, store = _at(spark, path)
    store.delete(found, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file, which is there as a whole or not at all. Fails if the name is taken."""
    aside = f"{path.rsplit('/', 1)[0]}/_{uuid.uuid4().hex}"
    file, store = _at(spark, aside)
    out = store.create(file)
    out.write(bytearray(text.encode()))
    out.close()
    move(spark, aside, path)


def read_text(spark: SparkSession, path: str) -> str:
    file, store = _at(spark, path)
    stream = store.open(file)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
