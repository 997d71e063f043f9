"""File-system questions answered through Hadoop's FileSystem API, so they
work the same on local disks, HDFS and object stores."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether a file or folder exists."""
    fs, path = _fs_path(spark, location)
    return bool(fs.exists(path))


def input_files(df: DataFrame) -> list[str]:
    """The files that ``df`` reads, as paths to read again. All names come in
    one answer, since there may be very many."""
    found = df.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join("\n", df._jdf.inputFiles())
    return [unquote(uri) for uri in found.split("\n") if uri]


def file_sizes(spark: SparkSession, folders: list[str]) -> dict[str, int]:
    """Name and bytes of every file in these folders, looked up in tasks."""
    found = spark.read.format("binaryFile").option("ignoreMissingFiles", "true").load(folders)
    return {r["name"]: r["length"] for r in found.select(F.substring_index("path", "/", -1).alias("name"), "length").collect()}


def folder_names(spark: SparkSession, location: str) -> list[str]:
    """The names of what a folder holds; none if it does not exist."""
    fs, path = _fs_path(spark, location)
    return [str(x.getPath().getName()) for x in fs.listStatus(path)] if fs.exists(path) else []
