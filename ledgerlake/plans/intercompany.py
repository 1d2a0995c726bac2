"""Receivables and payables that group companies book against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import TOTAL, money


def reconcile(items: DataFrame) -> DataFrame:
    """Both sides of each invoice between two companies, and whether they agree.

    One aggregate instead of a join, so that items booked twice or in parts are
    compared by their sum.  Items without an invoice number match nothing: each
    side's form a row of their own.
    """
    receivable = F.col("item_type") == "AR"
    sides = items.where(F.col("item_type").isin("AR", "AP")).select(
        F.when(receivable, F.col("company_code")).otherwise(F.col("partner_company")).alias("creditor_company"),
        F.when(receivable, F.col("partner_company")).otherwise(F.col("company_code")).alias("debtor_company"),
        "currency", "invoice_no", F.when(F.col("invoice_no").isNull(), F.col("item_type")).alias("side"),
        receivable.alias("receivable"), money("amount").alias("amount"))

    def total(side):
        return F.coalesce(F.sum(F.when(side, F.col("amount"))), F.lit(0)).cast(TOTAL)

    key = ["creditor_company", "debtor_company", "currency", "invoice_no"]
    both = sides.groupBy(*key, "side").agg(
        F.count_if("receivable").alias("num_receivables"), F.count_if(~F.col("receivable")).alias("num_payables"),
        total(F.col("receivable")).alias("receivable_amount"), total(~F.col("receivable")).alias("payable_amount"))
    difference = (F.col("receivable_amount") - F.col("payable_amount")).cast(TOTAL)
    status = (F.when(F.col("num_payables") == 0, "MISSING_PAYABLE").when(F.col("num_receivables") == 0, "MISSING_RECEIVABLE")
              .when(difference == 0, "MATCHED").otherwise("AMOUNT_DIFFERS"))
    return both.select(*key, status.alias("match_status"), "num_receivables", "num_payables", "receivable_amount",
                       "payable_amount", difference.alias("difference"))
