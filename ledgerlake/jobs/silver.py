"""Silver and quarantine jobs over the stored change tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import fx
from ledgerlake.operators.conform import SPECS
from ledgerlake.plans import silver as S
from ledgerlake.sources import budget as B
from ledgerlake.sources.tables import read_changes, read_changes_or_empty, read_table


def report_date(as_of=None):
    """The report date: ``as_of`` when given, else today."""
    import datetime as dt
    return as_of if as_of is not None else dt.date.today()


def silver_transactions(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Current validated document headers with soft deletes."""
    return S.silver_transactions(read_changes(spark, folder, "transactions"), report_date(as_of))


def silver_general_ledger(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Current validated ledger lines with soft deletes."""
    return S.silver_general_ledger(read_changes(spark, folder, "general_ledger"))


def silver_receivables(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Current validated receivables with open balance and aging bucket."""
    return S.silver_receivables(read_changes(spark, folder, "accounts_receivable"), report_date(as_of))


def silver_payables(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Current validated payables with open balance and aging bucket."""
    return S.silver_payables(read_changes(spark, folder, "accounts_payable"), report_date(as_of))


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Current customer master, deleted customers kept as soft-deleted rows."""
    return S.silver_customers(read_changes(spark, folder, "customers"))


def silver_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Current vendor master, deleted vendors kept as soft-deleted rows."""
    return S.silver_vendors(read_changes(spark, folder, "vendors"))


def silver_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Latest VND rate per quoted currency from the USD rate snapshots."""
    return fx.current_rates(read_table(spark, folder, "fx_api_rates"))


def silver_budget_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Current typed budget, one row per budget id."""
    return B.budget_plan(read_table(spark, folder, "budget_sheet"))


_QUARANTINE_COLUMNS = {
    "transactions": ["kafka_partition", "kafka_offset", "txn_id"],
    "general_ledger": ["gl_id", "kafka_partition", "kafka_offset"],
    "accounts_receivable": ["ar_id", "kafka_partition", "kafka_offset"],
    "accounts_payable": ["ap_id", "kafka_partition", "kafka_offset"],
}


def quarantine(spark: SparkSession, folder: str, source_table: str, as_of=None,
               now=None) -> DataFrame:
    """Rejected events of one rule-checked table, one ranked label each."""
    spec = SPECS[source_table]
    q = S.quarantine_table(read_changes_or_empty(spark, folder, source_table), spec,
                           report_date(as_of), now)
    return q.select(*_QUARANTINE_COLUMNS[source_table], *S.QUARANTINE_META)


def quarantine_transactions(spark: SparkSession, folder: str, as_of=None, now=None) -> DataFrame:
    """Rejected header events with one ranked error label each."""
    return quarantine(spark, folder, "transactions", as_of, now)


def quarantine_general_ledger(spark: SparkSession, folder: str, as_of=None, now=None) -> DataFrame:
    """Rejected ledger-line events with one ranked error label each."""
    return quarantine(spark, folder, "general_ledger", as_of, now)


def quarantine_receivables(spark: SparkSession, folder: str, as_of=None, now=None) -> DataFrame:
    """Rejected receivable events with one ranked error label each."""
    return quarantine(spark, folder, "accounts_receivable", as_of, now)


def quarantine_payables(spark: SparkSession, folder: str, as_of=None, now=None) -> DataFrame:
    """Rejected payable events with one ranked error label each."""
    return quarantine(spark, folder, "accounts_payable", as_of, now)


RULE_CHECKED = ("transactions", "general_ledger", "accounts_receivable", "accounts_payable")


def all_quarantine(spark: SparkSession, folder: str, as_of=None, now=None) -> DataFrame:
    """Tagged union of the four quarantine tables (label columns only)."""
    out = None
    for name in RULE_CHECKED:
        q = quarantine(spark, folder, name, as_of, now).select(*S.QUARANTINE_META)
        out = q if out is None else out.unionByName(q)
    return out
