"""Table specifications: wire schema, key, decoding and row rules.

One pipeline serves every change-captured table; what differs between tables
is captured here.  ``conform`` turns wire columns (epoch numbers, doubles) into
typed silver columns and ``rules`` returns the ranked row rules.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.accounts import aging_bucket
from ledgerlake.functions.epoch import days_to_date, micros_to_ts, month_key
from ledgerlake.functions.money import MONEY, money, rate
from ledgerlake.operators.cdc import cdc_op, is_delete
from ledgerlake.operators.rules import Rule

# Allowed values of the validated columns.
HEADER_STATUSES = ["POSTED", "DRAFT", "VOID"]
CURRENCIES = ["VND", "USD", "EUR", "JPY", "SGD"]
AR_STATUSES = ["OPEN", "PARTIAL", "PAID", "OVERDUE", "DISPUTED"]
AP_STATUSES = ["OPEN", "PARTIAL", "PAID", "OVERDUE"]

CHANGE_METADATA = ("__op STRING, __table STRING, __ts_ms BIGINT, "
                   "__source_ts_ms BIGINT, __deleted STRING")

# Wire schemas of the change-captured row images (money as double, dates as
# epoch days, times as epoch microseconds).
WIRE_SCHEMAS = {
    "transactions": (
        "txn_id STRING, doc_number STRING, doc_type STRING, company_code STRING, "
        "fiscal_year INT, fiscal_period INT, posting_date INT, document_date INT, "
        "entry_date BIGINT, reference STRING, header_text STRING, currency STRING, "
        "exchange_rate DOUBLE, total_debit DOUBLE, total_credit DOUBLE, status STRING, "
        "created_by STRING, source_system STRING, reversal_doc STRING, _updated_at BIGINT"),
    "general_ledger": (
        "gl_id BIGINT, txn_id STRING, line_item INT, account_id STRING, "
        "debit_credit STRING, amount DOUBLE, amount_vnd DOUBLE, cost_center STRING, "
        "plant STRING, customer_id STRING, vendor_id STRING, tax_code STRING, "
        "assignment STRING, item_text STRING, profit_center STRING, created_at BIGINT, "
        "_updated_at BIGINT"),
    "accounts_receivable": (
        "ar_id BIGINT, txn_id STRING, customer_id STRING, invoice_no STRING, "
        "invoice_date INT, due_date INT, amount DOUBLE, currency STRING, amount_vnd DOUBLE, "
        "paid_amount DOUBLE, overdue_days INT, status STRING, payment_method STRING, "
        "sales_channel STRING, plant STRING, cleared_date INT, created_at BIGINT, "
        "updated_at BIGINT"),
    "accounts_payable": (
        "ap_id BIGINT, txn_id STRING, vendor_id STRING, invoice_no STRING, "
        "invoice_date INT, due_date INT, amount DOUBLE, currency STRING, amount_vnd DOUBLE, "
        "paid_amount DOUBLE, overdue_days INT, status STRING, purchase_order STRING, "
        "vendor_type STRING, plant STRING, cleared_date INT, created_at BIGINT, "
        "updated_at BIGINT"),
    "customers": (
        "customer_id STRING, customer_name STRING, customer_type STRING, tax_code STRING, "
        "phone STRING, email STRING, address STRING, city STRING, province STRING, "
        "country STRING, sales_region STRING, sales_channel STRING, credit_limit DOUBLE, "
        "payment_terms STRING, currency STRING, is_active BOOLEAN, created_at BIGINT"),
    "vendors": (
        "vendor_id STRING, vendor_name STRING, vendor_type STRING, tax_code STRING, "
        "phone STRING, email STRING, address STRING, city STRING, country STRING, "
        "bank_name STRING, bank_account STRING, payment_terms STRING, currency STRING, "
        "is_active BOOLEAN, created_at BIGINT"),
}


def _lit_date(as_of: dt.date | str) -> Column:
    return F.lit(as_of if isinstance(as_of, str) else as_of.isoformat()).cast("date")


def _meta() -> dict[str, Column]:
    return {"_cdc_op": cdc_op(), "_cdc_ts_ms": F.col("__ts_ms"), "_is_deleted": is_delete()}


def conform_headers(df: DataFrame) -> DataFrame:
    posting = days_to_date("posting_date")
    return df.withColumns({
        "posting_date": posting,
        "document_date": days_to_date("document_date"),
        "entry_date": micros_to_ts("entry_date"),
        "exchange_rate": rate("exchange_rate"),
        "total_debit": money("total_debit"),
        "total_credit": money("total_credit"),
        "_updated_at": micros_to_ts("_updated_at"),
        "posting_month": month_key(posting),
        **_meta(),
    })


def header_rules(as_of) -> list[Rule]:
    d, c = F.col("total_debit"), F.col("total_credit")
    return [
        Rule("dq_negative_amount_txn", (d < 0) | (c < 0), "NEGATIVE_AMOUNT", "total_debit/total_credit"),
        Rule("dq_invalid_status", ~F.col("status").isin(HEADER_STATUSES), "INVALID_STATUS", "status"),
        Rule("dq_null_txn_id", F.col("txn_id").isNull(), "NULL_TXN_ID", "txn_id"),
        Rule("dq_null_company_code", F.col("company_code").isNull(), "NULL_COMPANY_CODE", "company_code"),
        Rule("dq_wrong_currency", ~F.col("currency").isin(CURRENCIES), "INVALID_CURRENCY", "currency"),
        Rule("dq_amount_zero", (d == 0) & (c == 0), "AMOUNT_ZERO", "total_debit/total_credit"),
        Rule("dq_future_posting", F.col("posting_date") > _lit_date(as_of), "FUTURE_POSTING_DATE", "posting_date"),
    ]


def conform_lines(df: DataFrame) -> DataFrame:
    created = micros_to_ts("created_at")
    return df.withColumns({
        "amount": money("amount"),
        "amount_vnd": money("amount_vnd"),
        "created_at": created,
        "_updated_at": micros_to_ts("_updated_at"),
        "created_month": month_key(created),
        **_meta(),
    })


def line_rules(as_of=None) -> list[Rule]:
    amount = F.col("amount")
    return [
        Rule("dq_negative_amount", (F.col("debit_credit") == "D") & (amount < 0), "NEGATIVE_AMOUNT", "amount"),
        Rule("dq_missing_cost_center", F.col("cost_center").isNull(), "MISSING_COST_CENTER", "cost_center"),
        Rule("dq_amount_zero", amount == 0, "AMOUNT_ZERO", "total_debit/total_credit"),
    ]


def conform_open_items(df: DataFrame) -> DataFrame:
    """Receivables and payables: dates, money, open balance and aging."""
    invoice, amount, amount_vnd = days_to_date("invoice_date"), money("amount"), money("amount_vnd")
    paid = F.coalesce(money("paid_amount"), F.lit(0).cast(MONEY))
    return df.withColumns({
        "invoice_date": invoice,
        "due_date": days_to_date("due_date"),
        "cleared_date": days_to_date("cleared_date"),
        "amount": amount,
        "amount_vnd": amount_vnd,
        "paid_amount": money("paid_amount"),
        "created_at": micros_to_ts("created_at"),
        "updated_at": micros_to_ts("updated_at"),
        "outstanding_amount": (amount - paid).cast(MONEY),
        "outstanding_vnd": (amount_vnd - paid).cast(MONEY),
        "aging_bucket": aging_bucket("overdue_days", "status"),
        "invoice_month": month_key(invoice),
        **_meta(),
    })


def _open_item_rules(partner: str, partner_label: str, statuses: list[str], as_of) -> dict[str, Rule]:
    paid = F.coalesce(F.col("paid_amount"), F.lit(0).cast(MONEY))
    return {
        "partner": Rule(f"dq_null_{partner.split('_')[0]}", F.col(partner).isNull(), partner_label, partner),
        "negative": Rule("dq_negative_amount", F.col("amount") < 0, "NEGATIVE_AMOUNT", "amount"),
        "status": Rule("dq_invalid_status", ~F.col("status").isin(statuses), "INVALID_STATUS", "status"),
        "future": Rule("dq_future_invoice", F.col("invoice_date") > _lit_date(as_of),
                       "FUTURE_INVOICE_DATE", "invoice_date"),
        "overpaid": Rule("dq_paid_exceeds_amount", paid > F.col("amount"),
                         "PAID_EXCEEDS_AMOUNT", "paid_amount"),
    }


def receivable_rules(as_of) -> list[Rule]:
    r = _open_item_rules("customer_id", "NULL_CUSTOMER_ID", AR_STATUSES, as_of)
    return [r["overpaid"], r["future"], r["partner"], r["negative"], r["status"]]


def payable_rules(as_of) -> list[Rule]:
    r = _open_item_rules("vendor_id", "NULL_VENDOR_ID", AP_STATUSES, as_of)
    return [r["partner"], r["overpaid"], r["future"], r["negative"], r["status"]]


def conform_partners(df: DataFrame) -> DataFrame:
    out = df.withColumns({"created_at": micros_to_ts("created_at"), **_meta()})
    if "credit_limit" in df.columns:
        out = out.withColumn("credit_limit", money("credit_limit"))
    return out


def conform_rates(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "rate_vnd": F.col("vnd_per_unit"),
        "effective_date": F.col("rate_date").try_cast("date"),
        "fetched_at": F.col("timestamp").try_cast("timestamp"),
        **_meta(),
    })


def conform_budget(df: DataFrame) -> DataFrame:
    return df.withColumns({"budget_amount": money("budget_amount"), **_meta()})


def no_rules(as_of=None) -> list[Rule]:
    return []


@dataclass(frozen=True)
class TableSpec:
    """What the shared silver pipeline needs to know about one table."""

    name: str                      # source table name, used in quarantine labels
    key: str                       # business key
    conform: Callable[[DataFrame], DataFrame]
    rules: Callable[[object], list[Rule]]
    silver_columns: list[str]
    partition_column: str | None = None


TRANSACTIONS = TableSpec(
    "transactions", "txn_id", conform_headers, header_rules,
    ["txn_id", "doc_number", "doc_type", "company_code", "fiscal_year", "fiscal_period",
     "posting_date", "document_date", "currency", "exchange_rate", "total_debit",
     "total_credit", "status", "_updated_at", "posting_month", "_cdc_op", "_cdc_ts_ms",
     "_is_deleted"],
    "posting_month")

GENERAL_LEDGER = TableSpec(
    "general_ledger", "gl_id", conform_lines, line_rules,
    ["gl_id", "txn_id", "line_item", "account_id", "debit_credit", "amount", "amount_vnd",
     "cost_center", "customer_id", "vendor_id", "created_at", "created_month",
     "dq_is_clean", "_cdc_op", "_is_deleted"],
    "created_month")

ACCOUNTS_RECEIVABLE = TableSpec(
    "accounts_receivable", "ar_id", conform_open_items, receivable_rules,
    ["ar_id", "txn_id", "customer_id", "invoice_no", "invoice_date", "due_date", "amount",
     "amount_vnd", "paid_amount", "overdue_days", "status", "sales_channel",
     "outstanding_amount", "outstanding_vnd", "aging_bucket", "invoice_month", "_is_deleted"],
    "invoice_month")

ACCOUNTS_PAYABLE = TableSpec(
    "accounts_payable", "ap_id", conform_open_items, payable_rules,
    ["ap_id", "txn_id", "vendor_id", "invoice_no", "invoice_date", "due_date", "amount",
     "amount_vnd", "paid_amount", "overdue_days", "status", "vendor_type",
     "outstanding_amount", "outstanding_vnd", "aging_bucket", "invoice_month", "_is_deleted"],
    "invoice_month")

CUSTOMERS = TableSpec(
    "customers", "customer_id", conform_partners, no_rules,
    ["customer_id", "customer_name", "customer_type", "tax_code", "phone", "email",
     "province", "sales_region", "sales_channel", "credit_limit", "payment_terms",
     "is_active", "created_at", "_is_deleted"])

VENDORS = TableSpec(
    "vendors", "vendor_id", conform_partners, no_rules,
    ["vendor_id", "vendor_name", "vendor_type", "tax_code", "phone", "email", "country",
     "bank_account", "payment_terms", "is_active", "created_at", "_is_deleted"])

FX_RATES = TableSpec(
    "fx_rates", "currency", conform_rates, no_rules,
    ["currency", "rate_vnd", "effective_date", "fetched_at", "_is_deleted"])

BUDGET_PLAN = TableSpec(
    "budget_plan", "budget_id", conform_budget, no_rules,
    ["budget_id", "fiscal_year", "month", "cost_center", "department", "account_code", "account_name",
     "product_group", "budget_amount", "currency", "approved_by", "status", "updated_date", "_is_deleted"])

# The tables fed by files instead of change capture.
FEED_SPECS = {s.name: s for s in (FX_RATES, BUDGET_PLAN)}
SPECS = {s.name: s for s in (TRANSACTIONS, GENERAL_LEDGER, ACCOUNTS_RECEIVABLE,
                              ACCOUNTS_PAYABLE, CUSTOMERS, VENDORS)}
