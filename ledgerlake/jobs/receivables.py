"""Receivable and payable jobs over current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import TOTAL, amt_vnd, money, pct, rounded
from ledgerlake.jobs.silver import report_date
from ledgerlake.operators import fx
from ledgerlake.operators.cdc import current_rows, first_per_key
from ledgerlake.operators.conform import conform_headers, conform_open_items, conform_partners
from ledgerlake.plans import receivables as R
from ledgerlake.plans import silver as S
from ledgerlake.sources.tables import read_changes, read_table


def _items(spark, folder, table="accounts_receivable"):
    key = "ar_id" if table == "accounts_receivable" else "ap_id"
    return conform_open_items(current_rows(read_changes(spark, folder, table), key))


def _customers(spark, folder):
    return conform_partners(current_rows(read_changes(spark, folder, "customers"), "customer_id"))


def _headers(spark, folder):
    return conform_headers(current_rows(read_changes(spark, folder, "transactions"), "txn_id"))


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Active current customers with their lookup attributes."""
    return (_customers(spark, folder).where(F.col("is_active"))
            .select("customer_id", "customer_name", "customer_type", "sales_channel",
                    "payment_terms", "currency", "credit_limit"))


def open_item_aging_as_of(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Unpaid receivables aged from their due date as of a date."""
    return R.open_item_aging(_items(spark, folder), report_date(as_of))


def aging_roll_rates(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Monthly moves of open receivables between aging buckets, as the basis for bad-debt provisions."""
    return R.aging_roll_rates(read_changes(spark, folder, "accounts_receivable"), report_date(as_of))


def oldest_open_items(spark: SparkSession, folder: str, k: int = 500) -> DataFrame:
    """The k open or partly paid receivables due first."""
    return R.oldest_open(_items(spark, folder), k)


def due_date_from_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Expected due dates from payment terms against the stored ones."""
    return R.due_dates(_items(spark, folder), _customers(spark, folder))


def invoice_insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Receivable inserts accepted only when their invoice number is new."""
    inserts = first_per_key(read_changes(spark, folder, "accounts_receivable"), "ar_id")
    return R.insert_if_absent(inserts.withColumn("amount", money("amount")))


def oldest_open_payables(spark: SparkSession, folder: str, k: int = 500) -> DataFrame:
    """The k open or partly paid payables due first, for the next payment run."""
    return R.oldest_open(_items(spark, folder, "accounts_payable"), k, "ap_id", "vendor_id", "currency")


def customer_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly invoiced, paid and outstanding per customer with running balance."""
    return R.customer_statement(_items(spark, folder))


def credit_limit_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Open exposure of each current customer against its credit limit."""
    return R.credit_exposure(_items(spark, folder), _customers(spark, folder))


def days_sales_outstanding(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """DSO per sales channel as of a date."""
    return R.days_sales_outstanding(_items(spark, folder), report_date(as_of))


def _payments(spark, folder, doc_type, as_of):
    """Posted payment documents of a type; those without a reference are among them."""
    h = _headers(spark, folder)
    return h.where((F.col("doc_type") == doc_type) & (F.col("status") == "POSTED") & F.col("total_debit").isNotNull()
                   & (F.col("total_debit") > 0) & (F.col("posting_date") <= F.lit(str(report_date(as_of))).cast("date")))


def apply_receivable_payments(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Posted customer payments (DZ) applied to the receivables they settle."""
    return R.settle(_items(spark, folder), _payments(spark, folder, "DZ", as_of), "ar_id")


def apply_payable_payments(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Posted vendor payments (KZ) applied to the payables they settle."""
    return R.settle(_items(spark, folder, "accounts_payable"), _payments(spark, folder, "KZ", as_of), "ap_id")


def fifo_payment_allocation(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Each customer's collected cash allocated to its open receivables, oldest first."""
    lines = current_rows(read_changes(spark, folder, "general_ledger"), "gl_id")
    posted = S.posted_headers(read_changes(spark, folder, "transactions"), report_date(as_of))
    collections = (lines.where((F.col("account_id") == "131") & (F.col("debit_credit") == "C")
                               & F.col("customer_id").isNotNull())
                   .select("txn_id", "customer_id", money("amount").alias("amount"))
                   .join(posted.where(F.col("doc_type") == "DZ").select("txn_id"), "txn_id"))
    cash = collections.groupBy("customer_id").agg(F.sum("amount").cast(TOTAL).alias("cash"))
    return R.fifo_allocation(_items(spark, folder), cash)


def payables_due_forecast(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Weekly cash needed for vendor payments over the next 90 days, overdue apart."""
    return R.payables_forecast(_items(spark, folder, "accounts_payable"), report_date(as_of))


def fx_revaluation_open_items(spark: SparkSession, folder: str) -> DataFrame:
    """Open foreign-currency receivables revalued at the current rate."""
    rates = fx.current_rates(read_table(spark, folder, "fx_api_rates"))
    return R.revaluation(_items(spark, folder), rates)


def ar_subledger_reconciliation(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Receivable balance per customer: general ledger against the open items."""
    lines = current_rows(read_changes(spark, folder, "general_ledger"), "gl_id")
    posted = S.posted_headers(read_changes(spark, folder, "transactions"), report_date(as_of))
    amount = money("amount")
    signed = F.when(F.col("debit_credit") == "D", amount).when(F.col("debit_credit") == "C", -amount)
    ledger = (lines.where((F.col("account_id") == "131") & F.col("customer_id").isNotNull())
              .select("txn_id", "customer_id", signed.alias("amt"))
              .join(posted.select("txn_id"), "txn_id")
              .groupBy("customer_id").agg(F.sum("amt").alias("ledger_balance")))
    items = _items(spark, folder).where(F.col("customer_id").isNotNull())
    sub = items.groupBy("customer_id").agg(
        F.sum(F.col("amount") - F.coalesce(F.col("paid_amount"), F.lit(0))).alias("subledger_balance"))
    j = ledger.join(sub, "customer_id", "full")
    zero = F.lit(0).cast(TOTAL)
    lb = F.coalesce(F.col("ledger_balance"), zero).cast(TOTAL)
    sb = F.coalesce(F.col("subledger_balance"), zero).cast(TOTAL)
    return j.select("customer_id", lb.alias("ledger_balance"), sb.alias("subledger_balance"),
                    (lb - sb).cast(TOTAL).alias("difference"))


def vendor_spend_by_type(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Monthly purchase spend by vendor type with each type's share of the month."""
    ap = S.live(S.silver_payables(read_changes(spark, folder, "accounts_payable"), report_date(as_of)))
    per = ap.groupBy("invoice_month", "vendor_type").agg(
        F.count(F.lit(1)).alias("num_invoices"), F.sum(amt_vnd()).alias("spend"))
    # One row per month and type after the aggregate.
    total = F.sum("spend").over(Window.partitionBy("invoice_month"))
    return per.withColumn("_total", total).select(
        "invoice_month", "vendor_type", "num_invoices", rounded("spend").alias("spend_vnd"),
        pct("spend", "_total").alias("share_pct"))


def approx_days_to_pay_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days to pay per sales channel."""
    items = _items(spark, folder).where((F.col("status") == "PAID") & F.col("cleared_date").isNotNull())
    days = F.datediff("cleared_date", "invoice_date")
    q = F.percentile_approx(days, [0.5, 0.9, 0.99], accuracy)
    return (items.groupBy("sales_channel")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("sales_channel", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def ap_subledger_reconciliation(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Payable balance per vendor: general ledger (account 331) against the open items."""
    lines = current_rows(read_changes(spark, folder, "general_ledger"), "gl_id")
    posted = S.posted_headers(read_changes(spark, folder, "transactions"), report_date(as_of))
    amount = money("amount")
    signed = F.when(F.col("debit_credit") == "C", amount).when(F.col("debit_credit") == "D", -amount)
    ledger = (lines.where((F.col("account_id") == "331") & F.col("vendor_id").isNotNull())
              .select("txn_id", "vendor_id", signed.alias("amt"))
              .join(posted.select("txn_id"), "txn_id")
              .groupBy("vendor_id").agg(F.sum("amt").alias("ledger_balance")))
    items = _items(spark, folder, "accounts_payable").where(F.col("vendor_id").isNotNull())
    sub = items.groupBy("vendor_id").agg(
        F.sum(F.col("amount") - F.coalesce(F.col("paid_amount"), F.lit(0))).alias("subledger_balance"))
    j = ledger.join(sub, "vendor_id", "full")
    zero = F.lit(0).cast(TOTAL)
    lb = F.coalesce(F.col("ledger_balance"), zero).cast(TOTAL)
    sb = F.coalesce(F.col("subledger_balance"), zero).cast(TOTAL)
    return j.select("vendor_id", lb.alias("ledger_balance"), sb.alias("subledger_balance"),
                    (lb - sb).cast(TOTAL).alias("difference"))


def unapplied_payments(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Posted customer (DZ) and vendor (KZ) payments that settle no single open item."""
    ar = R.unapplied(_payments(spark, folder, "DZ", as_of), _items(spark, folder), "DZ")
    ap = R.unapplied(_payments(spark, folder, "KZ", as_of), _items(spark, folder, "accounts_payable"), "KZ")
    return ar.unionByName(ap)
