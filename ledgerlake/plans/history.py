"""Change-stream history: versions, ordering anomalies, redelivery and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.epoch import epoch_millis, millis_to_ts
from ledgerlake.functions.money import money
from ledgerlake.operators.cdc import distinct_events, is_delete
from ledgerlake.operators.windows import prefix_before

LATE_MS = 3_600_000


def version_history(changes: DataFrame, key: str = "customer_id") -> DataFrame:
    """Type-2 history: every version of a key with its validity interval.

    Versions are ordered by commit time, so late arrivals take their place.
    The version number counts earlier events and the end of validity is the
    next event's commit time; both are range-partitioned prefix aggregates,
    so a key with a very long history is spread over many tasks.
    """
    order = ["__ts_ms", "kafka_offset", "kafka_partition"]
    ev = (distinct_events(changes).where(F.col(key).isNotNull())
          .withColumns({"_one": F.lit(1), "_neg_ts": -F.col("__ts_ms"),
                        "_neg_off": -F.col("kafka_offset"), "_neg_part": -F.col("kafka_partition")}))
    counted = prefix_before(ev, [key], order, "_one", "_earlier")
    # The next event in commit order is the earliest of the later ones: a
    # prefix maximum of the negated time over the reversed order.
    nexted = prefix_before(counted, [key], ["_neg_ts", "_neg_off", "_neg_part"], "_neg_ts", "_next_neg", how="max")
    nxt = millis_to_ts(-F.col("_next_neg"))
    return nexted.select(
        key, (F.col("_earlier") + 1).cast("int").alias("version"), millis_to_ts("__ts_ms").alias("valid_from"),
        nxt.alias("valid_to"), F.col("_next_neg").isNull().alias("is_current"), is_delete().alias("is_deleted"),
        money("credit_limit").alias("credit_limit"), "email", "is_active")


def out_of_order(changes: DataFrame, key: str = "gl_id") -> DataFrame:
    """Events that arrived after a newer event of the same key and partition.

    The newest earlier commit time is a range-partitioned prefix maximum, so
    a line with very many versions is spread over many tasks.
    """
    ev = distinct_events(changes).select(key, "kafka_partition", "kafka_offset", "__ts_ms")
    prior = prefix_before(ev, [key, "kafka_partition"], ["kafka_offset"], "__ts_ms", "newest_prior_ts_ms",
                          how="max")
    return prior.where(F.col("newest_prior_ts_ms") > F.col("__ts_ms")).select(
        key, "kafka_partition", "kafka_offset", F.col("__ts_ms").alias("ts_ms"), "newest_prior_ts_ms")


def delivery_counts(changes: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, distinct messages, repeats and distinct keys of one change table."""
    agg = changes.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("kafka_partition", "kafka_offset").alias("distinct_events"),
        F.countDistinct(key).alias("keys"))
    return agg.select(F.lit(table_name).alias("table_name"), "total_rows", "distinct_events",
                      (F.col("total_rows") - F.col("distinct_events")).alias("repeated_rows"), "keys")


def capture_latency(changes: DataFrame, table_name: str) -> DataFrame:
    """Commit-to-arrival delay per table and commit day."""
    ev = distinct_events(changes)
    latency = epoch_millis("kafka_timestamp") - F.col("__ts_ms")
    return (ev.select(F.to_date(millis_to_ts("__ts_ms")).alias("event_date"), latency.alias("lat"))
            .groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("num_events"), F.avg("lat").alias("avg_latency_ms"),
                 F.max("lat").alias("max_latency_ms"),
                 F.count_if(F.col("lat") > LATE_MS).alias("late_events"))
            .select(F.lit(table_name).alias("table_name"), "event_date", "num_events",
                    "avg_latency_ms", "max_latency_ms", "late_events"))
