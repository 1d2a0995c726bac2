"""Change-stream history jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans import history as H
from ledgerlake.sources.tables import CHANGE_TABLES, read_changes, read_table

KEYS = {"transactions": "txn_id", "general_ledger": "gl_id", "accounts_receivable": "ar_id",
        "accounts_payable": "ap_id", "customers": "customer_id", "vendors": "vendor_id"}


def customer_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Full version history of each customer with validity intervals."""
    return H.version_history(read_changes(spark, folder, "customers"), "customer_id")


def out_of_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger change events that arrived after a newer event of the same line."""
    return H.out_of_order(read_changes(spark, folder, "general_ledger"), "gl_id")


def duplicate_deliveries_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated deliveries of change messages per change table."""
    out = None
    for source, table in CHANGE_TABLES.items():
        one = H.delivery_counts(read_table(spark, folder, table), table, KEYS[source])
        out = one if out is None else out.unionByName(one)
    return out


def change_capture_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Delay from source commit to message arrival per change table and day."""
    out = None
    for table in CHANGE_TABLES.values():
        one = H.capture_latency(read_table(spark, folder, table), table)
        out = one if out is None else out.unionByName(one)
    return out
