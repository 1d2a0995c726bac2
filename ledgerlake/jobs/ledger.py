"""Ledger integrity and analytics jobs over current rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.money import MONEY, amt_vnd, money, round_product
from ledgerlake.jobs.silver import report_date
from ledgerlake.operators import fx
from ledgerlake.operators.cdc import current_rows, distinct_events, is_delete
from ledgerlake.operators.conform import conform_headers
from ledgerlake.plans import gold as G
from ledgerlake.plans import ledger as L
from ledgerlake.plans import silver as S
from ledgerlake.plans import statements
from ledgerlake.plans.intercompany import reconcile
from ledgerlake.session import work_path
from ledgerlake.sources.tables import read_changes, read_table
from ledgerlake.sources.versions import publish_parts, read_published


def _remaining_lines(spark, folder):
    return current_rows(read_changes(spark, folder, "general_ledger"), "gl_id").withColumn(
        "amount", F.col("amount").try_cast(MONEY))


def _remaining_headers(spark, folder):
    return conform_headers(current_rows(read_changes(spark, folder, "transactions"), "txn_id"))


def double_entry_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: do its current lines balance debits against credits?"""
    return L.double_entry(_remaining_lines(spark, folder))


def header_totals_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Document totals and fiscal keys rebuilt from lines against the header."""
    return L.header_totals(_remaining_lines(spark, folder), _remaining_headers(spark, folder))


def duplicate_keys_check(spark: SparkSession, folder: str) -> DataFrame:
    """Business keys that must be unique but occur more than once."""
    h = read_changes(spark, folder, "transactions")
    headers = current_rows(h, "txn_id").unionByName(
        distinct_events(h.where(F.col("txn_id").isNull())).where(~is_delete()))
    lines = current_rows(read_changes(spark, folder, "general_ledger"), "gl_id")
    ar = current_rows(read_changes(spark, folder, "accounts_receivable"), "ar_id")
    return (L.duplicate_values(headers, "doc_number", F.col("doc_number"))
            .unionByName(L.duplicate_values(
                lines, "txn_line", F.concat(F.col("txn_id"), F.lit("#"), F.col("line_item").cast("string"))))
            .unionByName(L.duplicate_values(ar, "invoice_no", F.col("invoice_no"))))


def domain_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows breaking the source's domain constraints."""
    return L.domain_violations(current_rows(read_changes(spark, folder, "transactions"), "txn_id"),
                               current_rows(read_changes(spark, folder, "general_ledger"), "gl_id"))


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Current ledger lines referring to an unknown header, account, cost centre or partner."""
    lines = current_rows(read_changes(spark, folder, "general_ledger"), "gl_id")
    headers = current_rows(read_changes(spark, folder, "transactions"), "txn_id")
    customers = current_rows(read_changes(spark, folder, "customers"), "customer_id")
    vendors = current_rows(read_changes(spark, folder, "vendors"), "vendor_id")
    chart = read_table(spark, folder, "chart_of_accounts")
    centers = read_table(spark, folder, "cost_centers")
    return L.unmatched_references(lines, {
        "txn_id": ("txn_id", headers, "txn_id"),
        "account_id": ("account_id", chart, "account_id"),
        "cost_center": ("cost_center", centers, "cost_center_id"),
        "customer_id": ("customer_id", customers, "customer_id"),
        "vendor_id": ("vendor_id", vendors, "vendor_id"),
    })


def convert_lines_to_vnd(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger line amounts in VND at the current rate of the document currency."""
    lines = current_rows(read_changes(spark, folder, "general_ledger"), "gl_id").select("gl_id", "txn_id", "amount")
    heads = current_rows(read_changes(spark, folder, "transactions"), "txn_id").select("txn_id", "currency")
    rates = fx.current_rates(read_table(spark, folder, "fx_api_rates"))
    j = fx.with_vnd_rate(lines.join(heads, "txn_id", "left"), rates)
    return j.select("gl_id", "currency", "rate", "amount",
                    round_product("amount", "rate", 2).alias("amount_vnd_calc"))


def _revenue(spark, folder, as_of):
    lines = S.clean_lines(read_changes(spark, folder, "general_ledger"))
    heads = S.posted_headers(read_changes(spark, folder, "transactions"), report_date(as_of))
    return G.revenue_lines(lines, heads)


def top_customers_by_revenue(spark: SparkSession, folder: str, as_of=None, k: int = 10) -> DataFrame:
    """Top customers by posted revenue per company and fiscal year."""
    return L.top_customers(_revenue(spark, folder, as_of), k)


def revenue_month_over_month(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Monthly revenue per product line with month-over-month growth."""
    return L.revenue_month_over_month(_revenue(spark, folder, as_of))


def cost_center_expense_share(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Posted expense per cost centre with its share of the company-year."""
    lines = S.clean_lines(read_changes(spark, folder, "general_ledger"))
    heads = S.posted_headers(read_changes(spark, folder, "transactions"), report_date(as_of))
    return L.cost_center_share(lines, heads)


def account_hierarchy_rollup(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Posted net balances rolled up the chart-of-accounts hierarchy."""
    lines = S.clean_lines(read_changes(spark, folder, "general_ledger"))
    heads = S.posted_headers(read_changes(spark, folder, "transactions"), report_date(as_of))
    signed = (F.when(F.col("debit_credit") == "D", amt_vnd())
              .when(F.col("debit_credit") == "C", -amt_vnd()).otherwise(F.lit(0).cast(MONEY)))
    own = (lines.select("txn_id", "account_id", signed.alias("amt")).join(heads.select("txn_id"), "txn_id")
           .groupBy("account_id").agg(F.sum("amt").alias("own")))
    return L.account_rollup(read_table(spark, folder, "chart_of_accounts"), own)


def approx_distinct_customers_per_month(spark: SparkSession, folder: str, as_of=None,
                                        lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers with posted revenue per month.

    A mergeable HLL sketch per month; it counts exactly while a month's
    sketch is still in its list or set mode (small months).
    """
    rev = _revenue(spark, folder, as_of).where(F.col("customer_id").isNotNull())
    return rev.groupBy("posting_month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("double")
        .alias("approx_customers"))



def gl_period_balances(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Opening, movement and closing balance per account, company and period.

    All current lines count, since balance-sheet lines carry no cost centre and
    would fail the rules for silver.
    """
    return L.period_balances(*_lines_and_posted(spark, folder, as_of))


def _lines_and_posted(spark, folder, as_of):
    """All current lines, also those without a cost centre, and the posted headers."""
    lines = (current_rows(read_changes(spark, folder, "general_ledger"), "gl_id")
             .withColumns({"amount": money("amount"), "amount_vnd": money("amount_vnd")}))
    return lines, S.posted_headers(read_changes(spark, folder, "transactions"), report_date(as_of))


def income_statement(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Monthly income statement per company from posted ledger lines."""
    return statements.income_statement(*_lines_and_posted(spark, folder, as_of))


def vat_return(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Monthly VAT return per company, with unused credit carried into later months."""
    return statements.vat_return(*_lines_and_posted(spark, folder, as_of))


def balance_sheet(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Balance sheet per company at the end of every month, with any imbalance shown."""
    return statements.balance_sheet(*_lines_and_posted(spark, folder, as_of), read_table(spark, folder, "chart_of_accounts"))


def cash_flow_statement(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Monthly cash flow per company, read from the cash accounts themselves."""
    return statements.cash_flow_statement(*_lines_and_posted(spark, folder, as_of))


def year_end_close(spark: SparkSession, folder: str, as_of=None, target: str | None = None) -> DataFrame:
    """Close every fiscal year that has ended: write its closing entries and return them.

    The entries are stored by year below ``target`` (by default a new folder under the
    checkpoint root).  A repeated run replaces the entries of the years it closes and
    leaves other years alone.
    """
    day = dt.date.fromisoformat(str(report_date(as_of)))
    last_year = day.year if (day.month, day.day) == (12, 31) else day.year - 1
    entries = statements.closing_entries(*_lines_and_posted(spark, folder, as_of),
                                         read_table(spark, folder, "chart_of_accounts"), last_year)
    target = target or work_path(spark, "closing-entries")
    publish_parts(spark, target, {"entries": (entries, ["fiscal_year"], range(last_year + 1))})
    return read_published(spark, target, "entries")


def intercompany_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What group companies book against each other, and where the two sides disagree."""
    return reconcile(current_rows(read_table(spark, folder, "intercompany_changes"), "item_id"))


def active_master_data(spark: SparkSession, folder: str) -> DataFrame:
    """Active vendors, accounts and cost centres with the attributes that document entry looks up."""
    sources = {
        "VENDOR": (current_rows(read_changes(spark, folder, "vendors"), "vendor_id"),
                   ["vendor_id", "vendor_name", "vendor_type"], ["payment_terms", "currency"]),
        "ACCOUNT": (read_table(spark, folder, "chart_of_accounts"),
                    ["account_id", "account_name", "account_type"],
                    ["normal_balance", "allows_cost_center", "requires_partner"]),
        "COST_CENTER": (read_table(spark, folder, "cost_centers"),
                        ["cost_center_id", "cost_center_name", "cc_type"], ["plant_id"]),
    }
    out = None
    for kind, (rows, names, extra) in sources.items():
        same = [F.col(c).alias(n) for c, n in zip(names, ["entity_id", "entity_name", "entity_class"])]
        one = rows.where("is_active").select(F.lit(kind).alias("entity_type"), *same, *extra)
        out = one if out is None else out.unionByName(one, allowMissingColumns=True)
    return out
