"""Gold marts, fully recomputed from silver and quarantine.

Inputs are silver DataFrames; ``as_of`` only matters through the silver
rules.  Money sums are exact decimals rounded half up.  Where a mart groups by
a dimension's attributes, the fact side is aggregated by the dimension key
first and joined afterwards, so a hot customer or vendor is reduced to a few
rows before any shuffle by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.accounts import (aging_bucket, flow_category, product_line,
                                           product_name)
from ledgerlake.functions.money import MONEY, amt_vnd, pct, ratio, rounded
from ledgerlake.functions.epoch import load_time
from ledgerlake.plans.silver import live


def revenue_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Posted sales-revenue lines (credits on 511x with a positive VND amount)."""
    rev = (lines.where(F.col("account_id").startswith("511") & (F.col("debit_credit") == "C"))
           .withColumn("amt", amt_vnd()).where(F.col("amt") > 0)
           .select("txn_id", "account_id", "cost_center", "customer_id", "amt"))
    head = headers.select("txn_id", "company_code", "fiscal_year", "fiscal_period",
                          "posting_month", "posting_date")
    return rev.join(head, "txn_id").withColumn("product_line", product_line())


def revenue_by_product(lines: DataFrame, headers: DataFrame, now=None) -> DataFrame:
    """Posted sales revenue by product line, company, cost centre and period.

    ``lines`` are clean live lines and ``headers`` posted live headers.
    """
    keys = ["product_line", "company_code", "cost_center", "fiscal_year",
            "fiscal_period", "posting_month"]
    # Sum per document first: the join already clusters rows by txn_id, so this
    # step needs no shuffle, and counting documents afterwards replaces a
    # distinct count (which would shuffle the expanded rows once more).
    per_doc = revenue_lines(lines, headers).groupBy(*keys, "txn_id").agg(
        F.sum("amt").alias("doc_amt"), F.count(F.lit(1)).alias("doc_lines"))
    agg = per_doc.groupBy(*keys).agg(
        F.sum("doc_amt").alias("revenue"),
        F.sum("doc_lines").alias("num_line_items"),
        F.count(F.lit(1)).alias("num_transactions"))
    return agg.select(
        "product_line", product_name("product_line").alias("product_name"),
        "company_code", "cost_center", "fiscal_year", "fiscal_period", "posting_month",
        rounded("revenue").alias("revenue_vnd"), "num_line_items", "num_transactions",
        ratio("revenue", "num_line_items", 0).alias("avg_revenue_per_line"),
        load_time(now).alias("_gold_computed_at"))


def _open_item_totals(items: DataFrame, partner: str, extra_keys: list[str]) -> DataFrame:
    """Unpaid items summed per partner, bucket and month (before any join)."""
    unpaid = live(items).where(F.col("status") != "PAID")
    paid = F.coalesce(F.col("paid_amount"), F.lit(0).cast(MONEY))
    keyed = unpaid.withColumn("aging_bucket", aging_bucket("overdue_days"))
    return keyed.groupBy(partner, *extra_keys, "aging_bucket", "invoice_month").agg(
        F.count(F.lit(1)).alias("num_invoices"),
        F.sum(F.col("amount_vnd") - paid).alias("outstanding"),
        F.sum(amt_vnd()).alias("invoiced"),
        F.sum("paid_amount").alias("paid"),
        F.avg("overdue_days").alias("avg_overdue"),
        F.max("overdue_days").alias("max_overdue_days"))


def _aging_measures() -> list:
    return [
        "num_invoices",
        rounded("outstanding").alias("total_outstanding_vnd"),
        rounded("invoiced").alias("total_invoiced_vnd"),
        rounded("paid").alias("total_paid_vnd"),
        rounded("avg_overdue", 1).alias("avg_overdue_days"),
        "max_overdue_days",
    ]


def ar_aging(receivables: DataFrame, customers: DataFrame, now=None) -> DataFrame:
    """Unpaid receivables by customer, channel, region, bucket and month."""
    totals = _open_item_totals(receivables, "customer_id", ["sales_channel"])
    dim = live(customers).select("customer_id", "customer_name", "customer_type",
                                 "sales_region", "province", "credit_limit")
    out = totals.join(dim, "customer_id", "left")
    return out.select(
        "customer_id", "customer_name", "customer_type", "sales_channel", "sales_region",
        "province", "aging_bucket", "invoice_month", *_aging_measures(),
        rounded("credit_limit").alias("credit_limit"),
        pct("paid", "invoiced").alias("collection_rate_pct"),
        load_time(now).alias("_gold_computed_at"))


def ap_aging(payables: DataFrame, vendors: DataFrame, now=None) -> DataFrame:
    """Unpaid payables by vendor, vendor type, country, bucket and month."""
    totals = _open_item_totals(payables, "vendor_id", [])
    dim = live(vendors).select("vendor_id", "vendor_name", "vendor_type", "country")
    out = totals.join(dim, "vendor_id", "left")
    return out.select(
        "vendor_id", "vendor_name", "vendor_type", "country", "aging_bucket",
        "invoice_month", *_aging_measures(),
        pct("paid", "invoiced").alias("payment_rate_pct"),
        load_time(now).alias("_gold_computed_at"))


def budget_vs_actual(budget: DataFrame, lines: DataFrame, headers: DataFrame,
                     now=None) -> DataFrame:
    """Budget against posted expense per cost centre and fiscal period.

    ``budget`` is the parsed budget plan, ``lines`` clean live lines and
    ``headers`` the silver headers (soft-deleted ones count here).
    """
    plan = (budget.where(F.col("cost_center").isNotNull() & F.col("fiscal_year").isNotNull()
                         & F.col("month").isNotNull())
            .groupBy("cost_center", "fiscal_year", F.col("month").alias("fiscal_period"))
            .agg(F.sum("budget_amount").alias("budget")))
    expense = (lines.where((F.col("debit_credit") == "D") & F.col("account_id").startswith("6"))
               .select("txn_id", "cost_center", amt_vnd().alias("amt")))
    head = headers.where(F.col("status") == "POSTED").select("txn_id", "fiscal_year", "fiscal_period")
    actual = (expense.join(head, "txn_id")
              .groupBy("cost_center", "fiscal_year", "fiscal_period")
              .agg(F.sum("amt").alias("actual")))
    both = plan.join(actual, ["cost_center", "fiscal_year", "fiscal_period"], "full")
    b = F.coalesce(F.col("budget"), F.lit(0)).cast("decimal(38,2)")
    a = F.coalesce(F.col("actual"), F.lit(0)).cast("decimal(38,2)")
    both = both.withColumns({"budget": b, "actual": a})
    flag = (F.when(F.col("actual") > F.col("budget"), "OVER_BUDGET")
            .when(F.col("actual") < F.col("budget"), "UNDER_BUDGET").otherwise("ON_TRACK"))
    return both.select(
        "cost_center", "fiscal_year", "fiscal_period", "budget", "actual",
        (F.col("actual") - F.col("budget")).cast("decimal(38,2)").alias("variance_vnd"),
        flag.alias("status_flag"),
        pct("actual", "budget").alias("completion_pct"),
        load_time(now).alias("_gold_computed_at"))


def trial_balance(lines: DataFrame, headers: DataFrame, now=None) -> DataFrame:
    """Posted debit, credit and net balance per account, company and period."""
    keys = ["account_id", "company_code", "fiscal_year", "fiscal_period", "posting_month"]
    head = headers.select("txn_id", "company_code", "fiscal_year", "fiscal_period", "posting_month")
    joined = lines.select("txn_id", "account_id", "debit_credit", amt_vnd().alias("amt")).join(head, "txn_id")
    agg = joined.groupBy(*keys).agg(
        F.sum(F.when(F.col("debit_credit") == "D", F.col("amt"))).alias("debit"),
        F.sum(F.when(F.col("debit_credit") == "C", F.col("amt"))).alias("credit"),
        F.count(F.lit(1)).alias("num_line_items"))
    zero = F.lit(0).cast(MONEY)
    d, c = F.coalesce(F.col("debit"), zero), F.coalesce(F.col("credit"), zero)
    return agg.select(
        *keys, rounded(d).alias("total_debit_vnd"), rounded(c).alias("total_credit_vnd"),
        "num_line_items", rounded(d - c).alias("net_balance_vnd"),
        load_time(now).alias("_gold_computed_at"))


def cash_flow_summary(headers: DataFrame, now=None) -> DataFrame:
    """Posted document totals by company, period and cash-flow category."""
    keys = ["company_code", "fiscal_year", "fiscal_period", "posting_month", "flow_category"]
    agg = headers.withColumn("flow_category", flow_category()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_transactions"),
        F.sum("total_debit").alias("debit"), F.sum("total_credit").alias("credit"))
    return agg.select(
        *keys, "num_transactions", rounded("debit").alias("total_debit_vnd"),
        rounded("credit").alias("total_credit_vnd"),
        rounded(F.col("credit") - F.col("debit")).alias("net_flow_vnd"),
        load_time(now).alias("_gold_computed_at"))


def dq_monitoring(quarantines: DataFrame) -> DataFrame:
    """Quarantined rows counted by table, error and quarantine time.

    ``quarantines`` is the tagged union of the quarantine tables.
    """
    return (quarantines
            .groupBy(F.col("_source_table").alias("source_table"),
                     F.col("_error_type").alias("error_type"),
                     F.col("_error_column").alias("error_column"),
                     F.to_date("_quarantined_at").alias("quarantine_date"),
                     F.col("_quarantined_at").cast("string").alias("quarantine_timestamp"))
            .agg(F.count(F.lit(1)).alias("error_count")))


def budget_variance_by_account(budget: DataFrame, lines: DataFrame, headers: DataFrame,
                               tolerance_pct: float = 10.0, prefixes=("6", "7")) -> DataFrame:
    """Budget against posted actuals per cost centre, period and account.

    ``headers`` are posted live headers.  Within ``tolerance_pct`` of the
    budget (inclusive) a row is ON_TRACK.
    """
    def on_prefix(col):
        cond = None
        for p in prefixes:
            c = F.col(col).startswith(p)
            cond = c if cond is None else cond | c
        return cond

    keys = ["cost_center", "fiscal_year", "fiscal_period", "gl_account"]
    plan = (budget.where(F.col("cost_center").isNotNull() & F.col("fiscal_year").isNotNull()
                         & F.col("month").isNotNull() & on_prefix("account_code"))
            .groupBy("cost_center", "fiscal_year", F.col("month").alias("fiscal_period"),
                     F.col("account_code").alias("gl_account"))
            .agg(F.sum("budget_amount").alias("budget")))
    signed = (F.when(F.col("debit_credit") == "D", amt_vnd())
              .when(F.col("debit_credit") == "C", -amt_vnd()))
    acts = (lines.where(on_prefix("account_id"))
            .select("txn_id", "cost_center", F.col("account_id").alias("gl_account"),
                    signed.alias("amt"))
            .join(headers.select("txn_id", "fiscal_year", "fiscal_period"), "txn_id")
            .groupBy(*keys).agg(F.sum("amt").alias("actual")))
    both = plan.join(acts, keys, "full")
    b = F.coalesce(F.col("budget"), F.lit(0)).cast("decimal(38,2)")
    a = F.coalesce(F.col("actual"), F.lit(0)).cast("decimal(38,2)")
    both = both.withColumns({"budget": b, "actual": a})
    ratio = F.try_divide(F.col("actual") * 100, F.col("budget"))
    low, high = 100 - tolerance_pct, 100 + tolerance_pct
    flag = (F.when((F.col("actual") == F.col("budget")) | ratio.between(low, high), "ON_TRACK")
            .when(F.col("actual") > F.col("budget"), "OVER_BUDGET").otherwise("UNDER_BUDGET"))
    return both.select(
        *keys, F.col("budget").alias("budgeted_amount_vnd"),
        F.col("actual").alias("actual_amount_vnd"),
        (F.col("actual") - F.col("budget")).cast("decimal(38,2)").alias("variance_vnd"),
        pct("actual", "budget").alias("achievement_pct"), flag.alias("status_flag"))
