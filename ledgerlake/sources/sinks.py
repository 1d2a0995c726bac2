"""Writers: idempotent batch appends, partitioned tables, CSV export, messages.

Appends are written as one folder per batch id and replaced on retry, so a
replayed batch never lands twice.  Writes count their rows with
``DataFrame.observe`` during the write itself instead of recomputing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet", metrics=None, partition_by: str | None = None):
    """Replace the ``batch_id`` folder of an append-only table, split by a column if given; return rows written.

    With ``metrics`` (named aggregate columns) the same write also returns
    them, as a dict next to the row count.
    """
    obs = Observation(f"batch_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), *(metrics or []))
    writer = observed.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(f"{path.rstrip('/')}/batch_id={batch_id}")
    values = obs.get
    rows = int(values.get("rows", 0))
    return (rows, values) if metrics else rows


def write_table(df: DataFrame, path: str, partition_by: str | list[str] | None = None, fmt: str = "parquet",
                mode: str = "overwrite") -> int:
    """Write a table (partitioned when asked); return rows written."""
    obs = Observation(f"table_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)
    return int(obs.get.get("rows", 0))


def export_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV files with a header row into one folder.

    Quotes are doubled, every text value is quoted, and empty text is kept
    distinct from NULL, so values with commas, quotes or line breaks round-trip.
    """
    (df.write.mode("overwrite").option("header", True).option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"').option("emptyValue", '""').option("nullValue", None)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))


def read_csv_export(spark, path: str, schema) -> DataFrame:
    """Read a folder written by ``export_csv`` back with the table's schema."""
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"').option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))


def timed(fn):
    """Run ``fn`` and return (result, seconds)."""
    start = time.perf_counter()
    result = fn()
    return result, time.perf_counter() - start


def write_messages(messages: DataFrame, target: str | None, fmt: str = "json", **options) -> None:
    """Write keyed messages (``kafka_key``, ``value``) to a topic or a file sink.

    ``fmt="kafka"`` publishes to the topic named by ``target``, or without one to
    that in each message's ``topic`` column (the Kafka connector and
    ``kafka.bootstrap.servers`` must be supplied); any file format writes the
    messages as rows under the folder ``target``.
    """
    if fmt == "kafka":
        topic = F.lit(target) if target else F.col("topic")
        (messages.select(topic.alias("topic"), F.col("kafka_key").alias("key"), "value").write.format("kafka")
         .options(**options).save())
    else:
        messages.write.mode("overwrite").format(fmt).options(**options).save(target)
