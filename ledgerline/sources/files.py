"""File listings through Hadoop's file system API, which reaches every store that Spark reads."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def version_of(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Last change, bytes and number of files of a stored table: other values mean that it was replaced or grew."""
    target, files = _locate(spark, path)
    if not files.exists(target):
        return 0, 0, 0
    content = files.getContentSummary(target)
    return files.getFileStatus(target).getModificationTime(), content.getLength(), content.getFileCount()


def folders_holding(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders of the files that match ``pattern``, sorted."""
    target, files = _locate(spark, pattern)
    return sorted(found.getPath().getParent().getName() for found in files.globStatus(target) or [])


def file_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the files and folders that match ``pattern``, sorted."""
    target, files = _locate(spark, pattern)
    return sorted(found.getPath().getName() for found in files.globStatus(target) or [])


def read_text(spark: SparkSession, path: str) -> str:
    target, files = _locate(spark, path)
    stream = files.open(target)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new(spark: SparkSession, path: str, text: str, draft: str) -> bool:
    """Create a file whole or not at all; False if ``path`` exists. The text is written to ``draft`` and then renamed."""
    jvm = spark.sparkContext._jvm
    target, files = _locate(spark, path)
    source, _ = _locate(spark, draft)
    stream = files.create(source, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    names = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.makeQualified(target).toUri(), files.getConf())
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        names.rename(files.makeQualified(source), files.makeQualified(target), no_options)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
            raise
        files.delete(source, False)
        return False
    return True


_MADE: set[tuple[str, str]] = set()


def made_here(spark: SparkSession, table: str) -> None:
    """Note that this application has created the folder ``table``."""
    _MADE.add((spark.sparkContext.applicationId, table))


def drop_partitions(spark: SparkSession, table: str, partitions: list[str]) -> None:
    """Delete partition folders of a table that this application has created; others are not the library's to delete."""
    if (spark.sparkContext.applicationId, table) not in _MADE:
        raise PermissionError(f"{table} was not created by this application")
    for partition in partitions:
        target, files = _locate(spark, f"{table}/{partition}")
        files.delete(target, True)
