"""Live monitors: counts over landed events and a streaming rate table.

Every micro-batch lands its new events, adds their counts to the totals of the
batch before and stores the sum under its own number.  Readers take the newest
finished totals, a restarted query continues without double counting, and late
events are counted like others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.epoch import as_timestamp
from ledgerlake.operators import fx
from ledgerlake.operators.cdc import is_delete
from ledgerlake.operators.conform import line_rules
from ledgerlake.operators.rules import flag
from ledgerlake.sources.bronze import parsed_payload
from ledgerlake.sources.tables import exists
from ledgerlake.sources.versions import numbered_folders
from ledgerlake.streaming.bronze import MESSAGE_KEY, land_new

def quarantine_counts(lines: DataFrame) -> DataFrame:
    """Rejected ledger-line events per error type and arrival hour."""
    events = lines.withColumn("kafka_timestamp", as_timestamp("kafka_timestamp")).where(~is_delete())
    typed = events.withColumn("amount", F.col("amount").try_cast("decimal(18,2)"))
    labelled = flag(typed, line_rules()).where(F.col("_error_type").isNotNull()
                                                & (F.col("_error_type") != "UNKNOWN"))
    return (labelled.groupBy(F.date_trunc("hour", "kafka_timestamp").alias("arrival_hour"),
                             F.col("_error_type").alias("error_type"))
            .agg(F.count(F.lit(1)).alias("error_count")))


def topic_arrivals(messages: DataFrame) -> DataFrame:
    """Messages per topic and arrival hour with malformed, NULL-key and delay counts."""
    _, malformed = parsed_payload()
    events = (messages.withColumn("kafka_timestamp", as_timestamp("kafka_timestamp"))
              .withColumn("ingested_at", as_timestamp("ingested_at")))
    delay = F.unix_millis("ingested_at") - F.unix_millis("kafka_timestamp")
    return (events.groupBy("topic", F.date_trunc("hour", "kafka_timestamp").alias("arrival_hour"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(malformed).alias("malformed"),
                 F.count_if(F.col("kafka_key").isNull()).alias("null_keys"),
                 F.max(delay).alias("max_ingest_delay_ms")))


def _start(events: DataFrame, root: str, name: str, keys: list[str], count, groups: list[str],
           available_now: bool, trigger: str) -> StreamingQuery:
    """Land each event once and add every batch's new events to the totals."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        totals, path = count(land_new(batch, f"{root}/landed/{name}", batch_id, keys)), f"{root}/{name}"
        measures = [(F.max if c.startswith("max_") else F.sum)(c).alias(c) for c in totals.columns if c not in groups]
        done = [n for n in numbered_folders(batch.sparkSession, path, "batch_id") if n < batch_id]
        if done:
            totals = totals.unionByName(batch.sparkSession.read.parquet(f"{path}/batch_id={done[-1]}"))
        totals.groupBy(*groups).agg(*measures).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = events.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/checkpoints/{name}")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_counts(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest finished totals of a monitor."""
    path = f"{root}/{name}"
    return spark.read.parquet(f"{path}/batch_id={numbered_folders(spark, path, 'batch_id')[-1]}")


def start_quarantine_counts(lines: DataFrame, root: str, available_now: bool = True,
                            trigger: str = "1 minute") -> StreamingQuery:
    return _start(lines, root, "quarantine_counts", ["kafka_partition", "kafka_offset"], quarantine_counts,
                  ["arrival_hour", "error_type"], available_now, trigger)


def start_topic_arrivals(messages: DataFrame, root: str, available_now: bool = True,
                         trigger: str = "1 minute") -> StreamingQuery:
    return _start(messages, root, "topic_arrivals", MESSAGE_KEY, topic_arrivals, ["topic", "arrival_hour"],
                  available_now, trigger)


RATES_SCHEMA = "currency string, rate_vnd double, effective_date date, fetched_at timestamp"


def _latest_version(spark: SparkSession, path: str, below: int | None = None):
    if not exists(spark, path):
        return None
    versions = spark.read.parquet(path).select("version").distinct()
    if below is not None:
        versions = versions.where(F.col("version") < below)
    return versions.agg(F.max("version")).first()[0]


def _merge_rates(spark: SparkSession, root: str):
    """Per micro-batch: stage the raw snapshot rows, recompute the rates of the
    snapshots the batch touched, and keep per currency the latest snapshot.

    A snapshot's rows may arrive over several batches, so rates are computed
    from all staged rows of the touched snapshots, never from the batch alone.
    Staged rows are partitioned by snapshot date, so finding them prunes to
    the touched days.  Every batch writes a new version of the current table
    from the version before it, so a replayed batch rewrites the same result,
    and an older snapshot arriving late never replaces a newer rate.
    """
    staged_path = f"{root}/fx_snapshot_rows"
    current_path = f"{root}/fx_current"

    def merge(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("snapshot_date", F.to_date(as_timestamp("snapshot_at")))
        (dated.write.mode("overwrite").partitionBy("snapshot_date")
         .parquet(f"{staged_path}/batch_id={batch_id}"))
        days = [r[0] for r in dated.select("snapshot_date").distinct().collect()]
        staged = spark.read.parquet(staged_path).where(F.col("snapshot_date").isin(days))
        touched = batch.select(as_timestamp("snapshot_at").alias("_t")).distinct()
        rows = staged.join(touched, as_timestamp("snapshot_at") == F.col("_t"), "left_semi")
        fresh = fx.current_rates(rows.drop("batch_id", "snapshot_date"))
        prev_version = _latest_version(spark, current_path, below=batch_id)
        previous = (spark.read.schema(RATES_SCHEMA).parquet(f"{current_path}/version={prev_version}")
                    if prev_version is not None else spark.createDataFrame([], RATES_SCHEMA))
        # A snapshot's rate computed anew, from more of its rows, replaces the one before.
        both = previous.withColumn("anew", F.lit(0)).unionByName(fresh.withColumn("anew", F.lit(1)))
        latest = both.groupBy("currency").agg(
            F.max(F.struct("fetched_at", "anew", "rate_vnd", "effective_date")).alias("l"))
        out = latest.select("currency", F.col("l.rate_vnd").alias("rate_vnd"),
                            F.col("l.effective_date").alias("effective_date"),
                            F.col("l.fetched_at").alias("fetched_at"))
        out.write.mode("overwrite").parquet(f"{current_path}/version={batch_id}")
    return merge


def start_current_rates(spark: SparkSession, snapshots: DataFrame, root: str, available_now: bool = True,
                        trigger: str = "1 minute") -> StreamingQuery:
    writer = (snapshots.writeStream.foreachBatch(_merge_rates(spark, root))
              .option("checkpointLocation", f"{root}/checkpoints/fx_current"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_current_rates(spark: SparkSession, root: str) -> DataFrame:
    version = _latest_version(spark, f"{root}/fx_current")
    return spark.read.schema(RATES_SCHEMA).parquet(f"{root}/fx_current/version={version}")
