"""Versioned tables: write everything first, then publish it with one small manifest.

A publication writes its tables to new folders and then a manifest that lists
them.  Readers follow the newest finished manifest, so they see the old tables
until all new ones are complete, and a failed run changes nothing for them.  A
table may be split into parts, for example months; then a new version writes only
the parts that changed and lists the others where earlier versions wrote them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.sources.sinks import write_table

# ``rows`` counts what the version wrote; ``path`` is the folder that holds all ``folders``.
MANIFEST = "name string, path string, folders array<string>, rows bigint, mark bigint, schema string"
# The value of a folder name for NULL.
NULL_PART = "__HIVE_DEFAULT_PARTITION__"


def numbered_folders(spark: SparkSession, path: str, prefix: str, finished: bool = True) -> list[int]:
    """The numbers N of the folders ``prefix=N`` below ``path``, ascending.

    With ``finished`` only those whose write was committed.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith(f"{prefix}=") and (not finished or fs.exists(done)):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame], mark: int = 0) -> dict[str, int]:
    """Write ``tables`` as a new version below ``root`` and switch readers to it; return their row counts.

    ``mark`` is stored with the version, for example the last batch it holds.
    """
    version = max(numbered_folders(spark, f"{root}/tables", "version", finished=False), default=0) + 1
    rows = []
    for name, df in tables.items():
        path = f"{root}/tables/version={version}/{name}"
        rows.append((name, path, [path], write_table(df, path), mark, df.schema.json()))
    _switch(spark, root, rows)
    return {name: count for name, _, _, count, *_ in rows}


def publish_parts(spark: SparkSession, root: str, tables: dict[str, tuple[DataFrame, list[str], Iterable | None]],
                  mark: int = 0) -> dict[str, int]:
    """Replace parts of ``tables`` in a new version below ``root``; return how many rows were written.

    Each table comes with the columns that split it into folders and the values of
    the first one whose rows are replaced, ``None`` for the whole table.  Tables that
    are not named stay as they are.
    """
    last, rows = published(spark, root), []
    for name, (df, columns, replaced) in tables.items():
        path, run = f"{root}/parts/{name}", f"_written={uuid.uuid4().hex[:12]}"
        count = write_table(df.withColumn("_written", F.lit(run.split("=")[1])), path, [columns[0], "_written", *columns[1:]], mode="append")
        gone = None if replaced is None else {f"{columns[0]}={NULL_PART if value is None else value}" for value in replaced}
        kept = [folder for folder in (last[name]["folders"] if name in last and gone is not None else [])
                if folder.rsplit("/", 2)[1] not in gone]
        rows.append((name, path, kept + _folders_of(spark, path, run), count, mark, df.schema.json()))
    _switch(spark, root, [*rows, *(tuple(row) for name, row in last.items() if name not in tables)])
    return {name: count for name, _, _, count, *_ in rows}


def _folders_of(spark: SparkSession, path: str, run: str) -> list[str]:
    """The folders ``<part>/<run>`` below ``path``."""
    jvm = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = jvm.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(jvm.Path(path)) if status.isDirectory()]
    return [folder for name in sorted(names) if fs.exists(jvm.Path(folder := f"{path}/{name}/{run}"))]


def _switch(spark: SparkSession, root: str, rows: list[tuple]) -> None:
    """Make ``rows`` the manifest that readers follow."""
    version = max(numbered_folders(spark, f"{root}/published", "version", finished=False), default=0) + 1
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.parquet(f"{root}/published/version={version}")


def published(spark: SparkSession, root: str, version: int | None = None) -> dict[str, Row]:
    """The manifest rows of a version, by default the current one, by table name; empty before the first one."""
    version = version or current_version(spark, root)
    if not version:
        return {}
    return {row["name"]: row for row in spark.read.schema(MANIFEST).parquet(f"{root}/published/version={version}").collect()}


def current_version(spark: SparkSession, root: str) -> int:
    """The number of the version that readers follow; 0 before the first one."""
    return max(numbered_folders(spark, f"{root}/published", "version"), default=0)


def read_folders(spark: SparkSession, table: Row, folders: Iterable[str]) -> DataFrame:
    """Some of the folders of a published table, with the columns it was published with."""
    schema = StructType.fromJson(json.loads(table["schema"]))
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table["path"]).parquet(*folders).select(*schema.names)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the current version, also when it is empty."""
    table = published(spark, root)[name]
    return read_folders(spark, table, table["folders"])
