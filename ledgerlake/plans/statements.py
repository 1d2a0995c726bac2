"""Company reports from posted ledger lines: income, tax, balance sheet, cash flow and the yearly close."""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import MONEY, TOTAL, amt_vnd
from ledgerlake.functions.epoch import month_key
from ledgerlake.operators.joins import broadcast_if_small

# Account prefixes of each part of the income statement.
INCOME_PARTS = {
    "net_revenue": ["511", "512", "521"],
    "cost_of_sales": ["61", "62", "632"],
    "operating_expense": ["641", "642"],
    "financial_result": ["515", "635"],
    "other_result": ["711", "811"],
}
OUTPUT_VAT, INPUT_VAT = "3331", "1331"
CASH_ACCOUNTS = ["111", "112"]
# Account prefixes that explain where a document's cash came from or went to.
CASH_PARTNERS = {"customers": ["131"], "suppliers": ["331"], "employees": ["334"], "taxes": ["333"]}
# Account types of each part of the balance sheet, and whether its debits count as positive.
BALANCE_PARTS = {
    "assets": (["ASSET"], True),
    "liabilities": (["LIABILITY"], False),
    "equity": (["EQUITY"], False),
    "accumulated_profit": (["REVENUE", "EXPENSE"], False),
}
RETAINED_EARNINGS = "421"


def _on(prefixes: list[str]) -> Column:
    return reduce(or_, [F.col("account_id").startswith(p) for p in prefixes])


def _credited() -> Column:
    """The line's VND value, positive for credits and negative for debits."""
    return (F.when(F.col("debit_credit") == "C", amt_vnd()).when(F.col("debit_credit") == "D", -amt_vnd())
            .otherwise(F.lit(0).cast(MONEY)))


def _per_document(lines: DataFrame, parts: dict[str, list[str]]) -> DataFrame:
    """Each part's sum per document, over the lines on any of the parts' accounts."""
    return (lines.where(_on(sum(parts.values(), []))).withColumn("value", _credited()).groupBy("txn_id")
            .agg(*[F.sum(F.when(_on(prefixes), F.col("value"))).alias(name) for name, prefixes in parts.items()]))


def _total(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast(TOTAL).alias(name)


def income_statement(lines: DataFrame, posted: DataFrame) -> DataFrame:
    """Revenue, costs and profit per company and fiscal period; costs are negative."""
    periods = (_per_document(lines, INCOME_PARTS).join(posted.select("txn_id", "company_code", "fiscal_year", "fiscal_period"), "txn_id")
               .groupBy("company_code", "fiscal_year", "fiscal_period").agg(*map(_total, INCOME_PARTS)))
    gross = F.col("net_revenue") + F.col("cost_of_sales")
    profit = gross + F.col("operating_expense") + F.col("financial_result") + F.col("other_result")
    return periods.select("company_code", "fiscal_year", "fiscal_period", "net_revenue", "cost_of_sales",
                          gross.cast(TOTAL).alias("gross_profit"), "operating_expense", "financial_result", "other_result",
                          profit.cast(TOTAL).alias("profit_before_tax"))


def vat_return(lines: DataFrame, posted: DataFrame) -> DataFrame:
    """Output tax less input tax per company and month, with unused credit carried forward.

    The credit left after a month is its running net input tax above that sum's
    lowest value so far (0 at the start), so no month has to wait for another.
    """
    months = (_per_document(lines, {"output_vat": [OUTPUT_VAT], "input_vat": [INPUT_VAT]})
              .join(posted.select("txn_id", "company_code", month_key("posting_date").alias("vat_month")), "txn_id")
              .groupBy("company_code", "vat_month").agg(_total("output_vat"), _total("input_vat"))
              .withColumn("input_vat", -F.col("input_vat")))
    order = Window.partitionBy("company_code").orderBy("vat_month")
    months = months.withColumn("run", F.sum(F.col("input_vat") - F.col("output_vat")).over(order))
    credit = F.col("run") - F.least(F.lit(0), F.min("run").over(order))
    months = months.withColumn("credit", credit)
    before = F.coalesce(F.lag("credit").over(order), F.lit(0))
    due = F.col("output_vat") - F.col("input_vat") - F.col("before")
    return months.withColumn("before", before).select(
        "company_code", "vat_month", F.col("output_vat").cast(TOTAL).alias("output_vat"),
        F.col("input_vat").cast(TOTAL).alias("input_vat"), F.col("before").cast(TOTAL).alias("credit_brought_forward"),
        F.greatest(due, F.lit(0)).cast(TOTAL).alias("vat_payable"), F.col("credit").cast(TOTAL).alias("credit_carried_forward"))


def balance_sheet(lines: DataFrame, posted: DataFrame, chart: DataFrame) -> DataFrame:
    """Assets, liabilities, equity and accumulated profit per company at the end of every month.

    Months without postings repeat the balances before them.  Lines on accounts of no
    known type count as ``unclassified``, so ``difference`` is 0 when all documents balance.
    """
    accounts = (lines.select("txn_id", "account_id", _credited().alias("value"))
                .join(posted.select("txn_id", "company_code", F.trunc("posting_date", "month").alias("first_day")), "txn_id")
                .groupBy("company_code", "first_day", "account_id").agg(F.sum("value").alias("value"))
                .join(broadcast_if_small(chart.select("account_id", "account_type")), "account_id", "left"))
    known = [kind for kinds, _ in BALANCE_PARTS.values() for kind in kinds]
    is_part = {name: F.col("account_type").isin(kinds) for name, (kinds, _) in BALANCE_PARTS.items()}
    is_part["unclassified"] = ~F.coalesce(F.col("account_type").isin(known), F.lit(False))
    moves = accounts.groupBy("company_code", "first_day").agg(
        *[F.sum(F.when(condition, F.col("value"))).alias(name) for name, condition in is_part.items()])
    calendar = (moves.groupBy("company_code").agg(F.min("first_day").alias("a"), F.max("first_day").alias("b"))
                .select("company_code", F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("first_day")))
    order = Window.partitionBy("company_code").orderBy("first_day")
    totals = calendar.join(moves, ["company_code", "first_day"], "left").select("company_code", "first_day", *[
        ((-1 if name == "unclassified" or BALANCE_PARTS[name][1] else 1) * F.coalesce(F.sum(name).over(order), F.lit(0)))
        .cast(TOTAL).alias(name) for name in is_part])
    owed = F.col("liabilities") + F.col("equity") + F.col("accumulated_profit")
    return totals.select("company_code", month_key("first_day").alias("month"), "assets", "unclassified", "liabilities",
                         "equity", "accumulated_profit",
                         (F.col("assets") + F.col("unclassified") - owed).cast(TOTAL).alias("difference"))


def cash_flow_statement(lines: DataFrame, posted: DataFrame) -> DataFrame:
    """Opening cash, what changed it and closing cash per company and month with cash documents.

    The other lines of each document that moves cash explain the movement; money
    spent is negative.  Transfers between cash accounts cancel out.
    """
    value, cash = _credited(), F.coalesce(_on(CASH_ACCOUNTS), F.lit(False))
    documents = lines.groupBy("txn_id").agg(
        F.bool_or(cash).alias("moves_cash"), F.sum(F.when(cash, -value)).alias("net_cash"),
        *[F.sum(F.when(_on(prefixes), value)).alias(name) for name, prefixes in CASH_PARTNERS.items()])
    months = (documents.where("moves_cash")
              .join(posted.select("txn_id", "company_code", month_key("posting_date").alias("month")), "txn_id")
              .groupBy("company_code", "month").agg(_total("net_cash"), *map(_total, CASH_PARTNERS)))
    order = Window.partitionBy("company_code").orderBy("month")
    closing = F.sum("net_cash").over(order)
    other = F.col("net_cash") - reduce(add, map(F.col, CASH_PARTNERS))
    return months.withColumn("closing", closing).select(
        "company_code", "month", (F.col("closing") - F.col("net_cash")).cast(TOTAL).alias("opening_cash"), *CASH_PARTNERS,
        other.cast(TOTAL).alias("other"), "net_cash", F.col("closing").cast(TOTAL).alias("closing_cash"))


def closing_entries(lines: DataFrame, posted: DataFrame, chart: DataFrame, last_year: int) -> DataFrame:
    """Entries that bring revenue and expense accounts to 0 for each fiscal year up to ``last_year``.

    Each balance is reversed on its own account; the year's profit or loss goes to
    retained earnings.
    """
    results = chart.where(F.col("account_type").isin("REVENUE", "EXPENSE")).select("account_id")
    years = posted.where(F.col("fiscal_year") <= last_year).select("txn_id", "company_code", "fiscal_year")
    balances = (lines.select("txn_id", "account_id", _credited().alias("value"))
                .join(broadcast_if_small(results), "account_id", "left_semi").join(years, "txn_id")
                .groupBy("company_code", "fiscal_year", "account_id").agg(F.sum("value").alias("balance")))
    # One pass: each balance also counts, reversed, towards the year's entry on retained earnings.
    entries = balances.select("company_code", "fiscal_year", F.explode(F.array(
        F.struct("account_id", F.col("balance").alias("value")),
        F.struct(F.lit(RETAINED_EARNINGS).alias("account_id"), (-F.col("balance")).alias("value")))).alias("entry"))
    return (entries.groupBy("company_code", "fiscal_year", "entry.account_id").agg(F.sum("entry.value").alias("value"))
            .where("value <> 0")
            .select("company_code", "fiscal_year", "account_id", F.when(F.col("value") > 0, "D").otherwise("C").alias("debit_credit"),
                    F.abs("value").cast(TOTAL).alias("amount")))
