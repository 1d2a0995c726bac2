"""Table scans by name, tolerant scans and typed empty tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.operators.conform import CHANGE_METADATA, WIRE_SCHEMAS

CHANGE_TABLES = {
    "transactions": "txn_header_changes",
    "general_ledger": "gl_line_changes",
    "accounts_receivable": "receivable_changes",
    "accounts_payable": "payable_changes",
    "customers": "customer_changes",
    "vendors": "vendor_changes",
}


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{folder.rstrip('/')}/{name}"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one stored table; Catalyst prunes columns and pushes filters."""
    return spark.read.format(fmt).load(table_path(folder, name, fmt))


def read_changes(spark: SparkSession, folder: str, source_table: str) -> DataFrame:
    """The change events of one source table (e.g. ``transactions``)."""
    return read_table(spark, folder, CHANGE_TABLES[source_table])


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str,
                  fmt: str = "parquet", **options) -> DataFrame:
    """Read a table, or an empty one of ``schema`` when it does not exist.

    Only a missing path is tolerated; every other read error propagates.
    """
    try:
        return spark.read.format(fmt).options(**options).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, through the Hadoop file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


POSITION_COLUMNS = "kafka_partition INT, kafka_offset BIGINT, kafka_timestamp TIMESTAMP_NTZ"


def read_changes_or_empty(spark: SparkSession, folder: str, source_table: str) -> DataFrame:
    """The change events of one table, or none when the table does not exist yet."""
    schema = f"{WIRE_SCHEMAS[source_table]}, {CHANGE_METADATA}, {POSITION_COLUMNS}"
    return read_or_empty(spark, table_path(folder, CHANGE_TABLES[source_table]), schema)
