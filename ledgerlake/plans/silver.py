"""Silver and quarantine tables from change events.

The pipeline per table: keep the newest event per key, decode it, evaluate
the table's ranked rules, then route it.  A delete is kept unvalidated as a
soft-deleted row; a clean event becomes the current row; anything else goes to
quarantine with one label.  Events whose key is NULL cannot be upserted and are
all quarantined (each distinct message once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.epoch import load_time
from ledgerlake.operators.cdc import latest_per_key
from ledgerlake.operators.conform import (ACCOUNTS_PAYABLE, ACCOUNTS_RECEIVABLE,
                                          CUSTOMERS, GENERAL_LEDGER, TRANSACTIONS,
                                          VENDORS, TableSpec)
from ledgerlake.operators.rules import flag, is_clean

# Order of the events of one key after conforming: commit time, then message position.
SEQUENCE = ["_cdc_ts_ms", "kafka_offset", "kafka_partition"]
QUARANTINE_META = ["_error_type", "_error_column", "_source_table", "_quarantined_at"]


def candidates(changes: DataFrame, spec: TableSpec, as_of) -> DataFrame:
    """Newest event per key plus every distinct NULL-key event, flagged."""
    events = latest_per_key(changes, spec.key, keep_null_events=True)
    # Deletes are never validated.
    return flag(spec.conform(events), spec.rules(as_of), unchecked=F.col("_is_deleted"))


def silver_from_candidates(flagged: DataFrame, spec: TableSpec) -> DataFrame:
    kept = F.col(spec.key).isNotNull() & (F.col("_is_deleted") | is_clean())
    return flagged.where(kept).select(*spec.silver_columns)


def quarantine_from_candidates(flagged: DataFrame, spec: TableSpec, now=None) -> DataFrame:
    rejected = F.col(spec.key).isNull() | (~F.col("_is_deleted") & ~is_clean())
    return flagged.where(rejected).withColumns({
        "_source_table": F.lit(spec.name),
        "_quarantined_at": load_time(now),
    })


def routed(flagged: DataFrame, spec: TableSpec, now=None) -> DataFrame:
    """Kept and rejected events in one table, told apart by ``_is_rejected``.

    It holds the silver columns, the labels and the columns that order a key's
    events, so that later events can be merged in.
    """
    return routed_whole(flagged, spec, now).select(*routed_columns(spec))


def routed_columns(spec: TableSpec) -> list[str]:
    """The columns of ``routed``."""
    return [*spec.silver_columns, *[c for c in SEQUENCE if c not in spec.silver_columns], "_is_rejected", *QUARANTINE_META]


def routed_whole(flagged: DataFrame, spec: TableSpec, now=None) -> DataFrame:
    """Like ``routed``, but rejected events keep all their columns, which are NULL in the others."""
    rejected = F.col(spec.key).isNull() | (~F.col("_is_deleted") & ~is_clean())
    always = set(routed_columns(spec)) - set(QUARANTINE_META)
    return flagged.select(*[c if c in always else F.when(rejected, F.col(c)).alias(c) for c in flagged.columns],
                          rejected.alias("_is_rejected"), F.lit(spec.name).alias("_source_table"),
                          load_time(now).alias("_quarantined_at"))


def silver_table(changes: DataFrame, spec: TableSpec, as_of) -> DataFrame:
    """Current validated rows, soft-deleted ones included."""
    return silver_from_candidates(candidates(changes, spec, as_of), spec)


def quarantine_table(changes: DataFrame, spec: TableSpec, as_of, now=None) -> DataFrame:
    """Rejected events with their label, position and load time."""
    return quarantine_from_candidates(candidates(changes, spec, as_of), spec, now)


def live(silver: DataFrame) -> DataFrame:
    """Readers see live rows only."""
    return silver.where(~F.col("_is_deleted"))


def silver_transactions(changes: DataFrame, as_of) -> DataFrame:
    return silver_table(changes, TRANSACTIONS, as_of)


def silver_general_ledger(changes: DataFrame, as_of=None) -> DataFrame:
    return silver_table(changes, GENERAL_LEDGER, as_of)


def silver_receivables(changes: DataFrame, as_of) -> DataFrame:
    return silver_table(changes, ACCOUNTS_RECEIVABLE, as_of)


def silver_payables(changes: DataFrame, as_of) -> DataFrame:
    return silver_table(changes, ACCOUNTS_PAYABLE, as_of)


def silver_customers(changes: DataFrame) -> DataFrame:
    return silver_table(changes, CUSTOMERS, None)


def silver_vendors(changes: DataFrame) -> DataFrame:
    return silver_table(changes, VENDORS, None)


def posted_headers(header_changes: DataFrame, as_of) -> DataFrame:
    """Live, validated headers with status POSTED."""
    return live(silver_transactions(header_changes, as_of)).where(F.col("status") == "POSTED")


def clean_lines(line_changes: DataFrame) -> DataFrame:
    """Live, validated ledger lines."""
    return live(silver_general_ledger(line_changes))
