"""As-of joins: each row gets the newest value that was known on its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.joins import broadcast_if_small


def as_of_join(rows: DataFrame, history: DataFrame, key: str, day: str, valued_at: str, value: str, name: str) -> DataFrame:
    """Attach to each row, as struct ``name``, the latest ``valued_at`` and ``value`` of its key on or before its ``day``.

    ``history`` has the same ``key``; all values of a day count for it, and of equal
    times the largest value.  Rows without an earlier value get NULL.  Only the
    distinct keys and days of both sides are put in order, at most one row a day,
    and joined back by equality, so a frequent key's rows stay spread over all tasks.
    """
    latest = F.max(F.struct(F.col(valued_at), F.col(value)))
    known = history.groupBy(F.col(key).alias("_key"), F.to_date(valued_at).alias("_day")).agg(latest.alias("_value"))
    asked = rows.select(F.col(key).alias("_key"), F.col(day).alias("_day")).where("_key IS NOT NULL AND _day IS NOT NULL").distinct()
    timeline = asked.join(known, ["_key", "_day"], "full").withColumn(
        "_value", F.last("_value", ignorenulls=True).over(Window.partitionBy("_key").orderBy("_day")))
    found = broadcast_if_small(timeline.select("_key", "_day", F.col("_value").alias(name)))
    return rows.join(found, (F.col(key) == F.col("_key")) & (F.col(day) == F.col("_day")), "left").drop("_key", "_day")
