"""Change-event handling: delete flags, event identity and latest-per-key.

Every change table carries the row image plus change metadata
(``__op``, ``__ts_ms``, ``__deleted``) and its message position
(``kafka_partition``, ``kafka_offset``).  A message delivered twice arrives as
two identical rows with the same position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EVENT_ID = ("kafka_partition", "kafka_offset")
# Order of versions of one key: commit time, then arrival offset; the
# partition only breaks exact ties deterministically.
VERSION_ORDER = ("__ts_ms", "kafka_offset", "kafka_partition")


def is_delete(op: str = "__op", deleted: str = "__deleted") -> Column:
    """True for a delete event (``__op = 'd'`` or ``__deleted = 'true'``).

    A missing marker counts as neither, so the result is never NULL.
    """
    return F.coalesce((F.col(op) == F.lit("d")) | (F.col(deleted) == F.lit("true")),
                      F.lit(False))


def cdc_op(op: str = "__op") -> Column:
    """The change operation, ``c`` when the event carries none."""
    return F.coalesce(F.col(op), F.lit("c"))


def distinct_events(df: DataFrame, event_id: Sequence[str] = EVENT_ID) -> DataFrame:
    """Collapse repeated deliveries: one row per message position."""
    return df.dropDuplicates(list(event_id))


def _top_one(df: DataFrame, keys: list[str], order: Sequence[str], newest: bool,
             keep_null_events: bool) -> DataFrame:
    if keep_null_events:
        # NULL keys cannot be merged: each distinct message is its own group.
        null_key = None
        for k in keys:
            cond = F.col(k).isNull()
            null_key = cond if null_key is None else null_key | cond
        parts = [F.col(k) for k in keys] + [F.when(null_key, F.col(c)) for c in EVENT_ID]
        source = df
    else:
        parts = [F.col(k) for k in keys]
        not_null = None
        for k in keys:
            cond = F.col(k).isNotNull()
            not_null = cond if not_null is None else not_null & cond
        source = df.where(not_null)
    direction = [F.col(c).desc() if newest else F.col(c).asc() for c in order]
    w = Window.partitionBy(*parts).orderBy(*direction)
    return source.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str] = VERSION_ORDER,
                   keep_null_events: bool = False) -> DataFrame:
    """The newest event of every key, all columns kept.

    A top-1 window: Spark plans it with a partial group limit before the
    shuffle, so every map task forwards at most one row per key (a hot key
    never lands whole on one task), and unused columns are pruned from the
    scan.  Repeated deliveries compare equal, so either copy is the same row.
    With ``keep_null_events`` events with a NULL key are kept too, one per
    distinct message, in the same pass.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return _top_one(df, keys, order, True, keep_null_events)


def first_per_key(df: DataFrame, key: str | Sequence[str],
                  order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """The oldest event of every non-NULL key (its insert)."""
    keys = [key] if isinstance(key, str) else list(key)
    return _top_one(df, keys, order, False, False)


def current_rows(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Current state of a change table: newest event per key, deletes dropped."""
    return latest_per_key(df, key).where(~is_delete())
