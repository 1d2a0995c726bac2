"""Small helpers shared by the operators that work on Arrow batches."""

from __future__ import annotations

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import work_path


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and return it as read back.

    Later consumers scan the files instead of recomputing the plan, and a lost
    executor costs nothing that was already written.
    """
    spark: SparkSession = df.sparkSession
    path = work_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_files(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder on shared storage, for tasks that write files of their own, and its path there."""
    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if not folder.startswith("file://") else folder)
