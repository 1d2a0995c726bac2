"""Continuous landing of every topic into its own append-only bronze table.

One checkpointed query per topic, so a failing topic does not stop the
others.  Payloads are stored unparsed.  A redelivered message (same topic,
partition and offset) lands once, however late it comes.  For that each batch keeps
the intervals of offsets that have landed so far, usually one per partition, so no
batch reads landed messages again.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.sources.bronze import ALL_TOPICS, topic_name
from ledgerlake.sources.versions import numbered_folders

LOG = logging.getLogger(__name__)

MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]
LANDED_COLUMNS = ["topic", "kafka_key", "raw_payload", "kafka_partition", "kafka_offset",
                  "kafka_timestamp", "ingested_at"]


def kafka_columns(raw: DataFrame) -> DataFrame:
    """Kafka source rows in the landing layout (key and value kept as text)."""
    return raw.select("topic", F.col("key").cast("string").alias("kafka_key"),
                      F.col("value").cast("string").alias("raw_payload"),
                      F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("kafka_timestamp"))


def merged_intervals(intervals: DataFrame, groups: list[str]) -> DataFrame:
    """The intervals ``first`` to ``last`` of each group, with those joined that touch or overlap."""
    by_start = Window.partitionBy(*groups).orderBy("first", "last")
    reached = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first") <= reached + 1, 0).otherwise(1)
    return (intervals.withColumn("opens", opens).withColumn("run", F.sum("opens").over(by_start))
            .groupBy(*groups, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


def landed_intervals(spark: SparkSession, path: str, below: int) -> DataFrame | None:
    """The offsets that the batches before ``below`` have landed; None if there are none."""
    done = [batch for batch in numbered_folders(spark, f"{path}/_offsets", "batch_id") if batch < below]
    return spark.read.parquet(f"{path}/_offsets/batch_id={done[-1]}") if done else None


def land_new(batch: DataFrame, path: str, batch_id: int, keys: list[str]) -> DataFrame:
    """Write the rows of a batch that no earlier batch has landed; return them as stored.

    ``keys`` are the offset and what it belongs to.  Each batch has its own folder,
    which a replay replaces.
    """
    spark, groups = batch.sparkSession, [key for key in keys if key != "kafka_offset"]
    fresh, known = batch.dropDuplicates(keys), landed_intervals(spark, path, batch_id)
    if known is not None:
        # Only intervals that reach into the batch's own offsets matter: none, unless messages come again.
        span = batch.groupBy(*groups).agg(F.min("kafka_offset").alias("low"), F.max("kafka_offset").alias("high"))
        near = (known.join(span, groups).where("last >= low AND first <= high").groupBy(*groups)
                .agg(F.collect_list(F.struct("first", "last")).alias("_landed")))
        again = F.exists("_landed", lambda x: F.col("kafka_offset").between(x["first"], x["last"]))
        fresh = fresh.join(near, groups, "left").where(~F.coalesce(again, F.lit(False))).select(*batch.columns)
    target = f"{path}/batch_id={batch_id}"
    fresh.write.mode("overwrite").parquet(target)
    stored = spark.read.schema(batch.schema).parquet(target)
    # Neighbouring offsets are joined in blocks first, so that no task sorts a whole partition's messages.
    offset = F.col("kafka_offset")
    landed = merged_intervals(stored.where(offset.isNotNull()).select(
        *groups, F.floor(offset / 10_000).alias("block"), offset.alias("first"), offset.alias("last")), [*groups, "block"]).drop("block")
    both = landed if known is None else known.unionByName(landed)
    merged_intervals(both, groups).coalesce(1).write.mode("overwrite").parquet(f"{path}/_offsets/batch_id={batch_id}")
    return stored


def landing_frame(messages: DataFrame, topic: str) -> DataFrame:
    """One topic's messages, stamped with their landing time."""
    one = messages.where(F.col("topic") == topic)
    return one.select(*[F.col(c) for c in LANDED_COLUMNS if c != "ingested_at" and c != "kafka_timestamp"],
                      F.col("kafka_timestamp").cast("timestamp").alias("kafka_timestamp"),
                      F.current_timestamp().alias("ingested_at"))


def _lander(path: str):
    def land(batch: DataFrame, batch_id: int) -> None:
        land_new(batch, path, batch_id, MESSAGE_KEY)
    return land


def start_landing(messages: DataFrame, root: str, topics=ALL_TOPICS, trigger: str | None = "30 seconds",
                  available_now: bool = False, failures: dict | None = None) -> dict[str, StreamingQuery]:
    """Start one landing query per topic; returns the queries by topic.

    Tables go to ``root/bronze/<topic>`` and checkpoints to
    ``root/checkpoints/bronze/<topic>``; restarting resumes from there.  A
    topic whose query cannot start is recorded in ``failures`` and the
    others still start.
    """
    queries = {}
    for t in topics:
        name = topic_name(t)
        writer = (landing_frame(messages, name).writeStream
                  .foreachBatch(_lander(f"{root}/bronze/{t}"))
                  .option("checkpointLocation", f"{root}/checkpoints/bronze/{t}")
                  .queryName(f"bronze_{t}_{abs(hash(root)) % 10**8}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
        try:
            queries[t] = writer.start()
        except Exception as exc:
            LOG.error("landing of %s cannot start: %s", t, exc)
            if failures is not None:
                failures[t] = repr(exc)
    return queries


def watch(queries: dict[str, StreamingQuery], poll_seconds: float = 1.0) -> dict[str, str]:
    """Check the queries at regular intervals until all have ended; return the errors by topic.

    A failed query is logged when it is found and does not stop the others.
    """
    errors, running = {}, dict(queries)
    while running:
        for topic, query in list(running.items()):
            if query.isActive:
                continue
            del running[topic]
            if (error := query.exception()) is not None:
                errors[topic] = str(error)
                LOG.error("landing of %s failed: %s", topic, error)
        if running:
            time.sleep(poll_seconds)
    return errors


def read_landed(spark: SparkSession, root: str, topics=ALL_TOPICS) -> DataFrame | None:
    """The union of the landed bronze tables; None before anything has landed."""
    out = None
    for t in topics:
        path = f"{root}/bronze/{t}"
        if not numbered_folders(spark, path, "batch_id"):
            continue
        df = spark.read.parquet(path).select(*LANDED_COLUMNS)
        out = df if out is None else out.unionByName(df)
    return out
