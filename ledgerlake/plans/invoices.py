"""Invoice files: invoices entered twice, and their posting to the general ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import MONEY, TOTAL
from ledgerlake.sources.invoices import INVOICE_COLUMNS, NUMERIC, number, parse_date, strip_bom

# Accounts of output tax on sales and of deductible tax on purchases.
SALES_TAX, PURCHASE_TAX = "33311", "13311"


def suspected_duplicates(rows: DataFrame, max_days: int = 3) -> DataFrame:
    """Pairs of invoice rows with the same company, partner and amount, dated
    at most ``max_days`` apart, under different document numbers.

    A band join: rows are keyed by (company, partner, amount, date bucket) with
    buckets ``max_days + 1`` days wide, and each row is matched against its own
    and the neighbouring buckets only.  A partner with many equal amounts is
    split across buckets, and only pairs inside the date band are produced.
    """
    width = max_days + 1
    usable = (rows.dropDuplicates()
              .select("ma_cty", "ma_kh_ncc", number("so_tien").alias("so_tien"), "so_chung_tu",
                      F.unix_date(parse_date("ngay_chung_tu")).alias("day"))
              .where(F.col("ma_kh_ncc").isNotNull() & F.col("so_tien").isNotNull()
                     & F.col("day").isNotNull())
              .dropDuplicates(["ma_cty", "ma_kh_ncc", "so_tien", "so_chung_tu", "day"]))
    keys = ["ma_cty", "ma_kh_ncc", "so_tien"]
    a = usable.select(*keys, F.col("so_chung_tu").alias("so_chung_tu_a"), F.col("day").alias("day_a"),
                      F.floor(F.col("day") / width).alias("bucket"))
    b = usable.select(*keys, F.col("so_chung_tu").alias("so_chung_tu_b"), F.col("day").alias("day_b"),
                      F.explode(F.array(F.floor(F.col("day") / width) - 1, F.floor(F.col("day") / width),
                                        F.floor(F.col("day") / width) + 1)).alias("bucket"))
    pairs = (a.join(b, [*keys, "bucket"])
             .where((F.col("so_chung_tu_a") < F.col("so_chung_tu_b"))
                    & (F.abs(F.col("day_a") - F.col("day_b")) <= max_days)))
    return (pairs.groupBy(*keys, "so_chung_tu_a", "so_chung_tu_b")
            .agg(F.min(F.abs(F.col("day_a") - F.col("day_b"))).cast("int").alias("days_apart")))


def postable(rows: DataFrame) -> DataFrame:
    """Each distinct invoice, typed, with the ``reason`` that keeps it from being posted (else NULL).

    Rows that differ only in their file are one invoice.  Document numbers used by
    several invoices of a company are all kept back.
    """
    invoices = (rows.withColumn("so_chung_tu", strip_bom(F.col("so_chung_tu"))).select(*INVOICE_COLUMNS).distinct()
                .withColumns({**{name: number(name) for name in NUMERIC}, "posting_date": parse_date("ngay_hach_toan")}))
    # Counted before the join, so a number that fills a third of all rows is one row here.
    repeated = (invoices.where("ma_cty IS NOT NULL AND so_chung_tu IS NOT NULL").groupBy("ma_cty", "so_chung_tu")
                .agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("ma_cty", "so_chung_tu", F.lit(True).alias("repeated")))
    checks = {
        "MISSING_FIELD": F.expr("ma_cty IS NOT NULL AND so_chung_tu IS NOT NULL AND ma_tai_khoan_no IS NOT NULL AND ma_tai_khoan_co IS NOT NULL"),
        "INVALID_DATE": F.col("posting_date").isNotNull(),
        "INVALID_AMOUNT": F.col("so_tien") > 0,
        "INVALID_TAX": F.col("thue_gtgt").between(F.lit(0), F.col("so_tien")),
        "INVALID_RATE": F.col("ty_gia") > 0,
        "UNKNOWN_TYPE": F.col("loai_chung_tu").isin("BAN_HANG", "MUA_HANG"),
        "REPEATED_NUMBER": F.col("repeated").isNull(),
    }
    reasons = [F.when(~F.coalesce(passed, F.lit(False)), reason) for reason, passed in checks.items()]
    return invoices.join(repeated, ["ma_cty", "so_chung_tu"], "left").withColumn("reason", F.coalesce(*reasons)).drop("repeated")


def posting_lines(invoices: DataFrame) -> DataFrame:
    """Balanced debit and credit lines of postable invoices; lines of amount 0 are left out.

    Gross amount and tax are converted and rounded; the net line takes their
    difference, so that debits equal credits in VND too.
    """
    def vnd(amount: str) -> Column:
        return F.round(F.col(amount) * F.col("ty_gia"), 2).cast(TOTAL)

    gross = F.col("so_tien"), vnd("so_tien")
    tax = F.col("thue_gtgt"), vnd("thue_gtgt")
    net = gross[0] - tax[0], gross[1] - tax[1]
    debit, credit = F.col("ma_tai_khoan_no"), F.col("ma_tai_khoan_co")

    def lines(*parts) -> Column:
        return F.array(*[F.struct(F.lit(i).alias("line_item"), account.alias("account_id"), F.lit(side).alias("debit_credit"),
                                  amount.cast(MONEY).alias("amount"), in_vnd.cast(TOTAL).alias("amount_vnd"))
                         for i, (account, side, (amount, in_vnd)) in enumerate(parts, 1)])

    sale = lines((debit, "D", gross), (credit, "C", net), (F.lit(SALES_TAX), "C", tax))
    purchase = lines((debit, "D", net), (F.lit(PURCHASE_TAX), "D", tax), (credit, "C", gross))
    return (invoices.select(F.col("ma_cty").alias("company_code"), F.col("so_chung_tu").alias("doc_number"), "posting_date",
                            F.explode(F.when(F.col("loai_chung_tu") == "BAN_HANG", sale).otherwise(purchase)).alias("line"))
            .where("line.amount <> 0")
            .select("company_code", "doc_number", "line.line_item", "posting_date", "line.account_id", "line.debit_credit",
                    "line.amount", "line.amount_vnd"))
