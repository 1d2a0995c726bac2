"""Ledger integrity checks and ledger analytics over current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import MONEY, TOTAL, amt_vnd, pct, rounded
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.session import work_path

def _zero():
    return F.lit(0).cast(MONEY)


def _side_sum(side: str, value="amount"):
    return F.coalesce(F.sum(F.when(F.col("debit_credit") == side, F.col(value))), _zero()).cast(TOTAL)


def double_entry(lines: DataFrame) -> DataFrame:
    """Per document: line count, debit and credit totals and whether they balance."""
    agg = lines.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("num_lines"),
        _side_sum("D").alias("debit_total"), _side_sum("C").alias("credit_total"))
    return agg.withColumn("balanced", F.abs(F.col("debit_total") - F.col("credit_total")) < 0.01)


def header_totals(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Document totals and fiscal keys rebuilt from lines against the header."""
    sums = (lines.where(F.col("txn_id").isNotNull()).groupBy("txn_id")
            .agg(_side_sum("D").alias("line_debit"), _side_sum("C").alias("line_credit")))
    head = headers.select("txn_id", F.col("total_debit").alias("header_total_debit"),
                          F.col("total_credit").alias("header_total_credit"),
                          F.year("posting_date").alias("derived_fiscal_year"),
                          F.month("posting_date").alias("derived_fiscal_period"),
                          "fiscal_year", "fiscal_period", F.lit(True).alias("_has_header"))
    j = sums.join(head, "txn_id", "left")
    totals_match = F.coalesce(F.col("_has_header") & (F.col("header_total_debit") == F.col("line_debit"))
                              & (F.col("header_total_credit") == F.col("line_credit")), F.lit(False))
    period_match = F.coalesce((F.col("derived_fiscal_year") == F.col("fiscal_year"))
                              & (F.col("derived_fiscal_period") == F.col("fiscal_period")), F.lit(False))
    return j.select("txn_id", "line_debit", "line_credit", "header_total_debit", "header_total_credit",
                    "derived_fiscal_year", "derived_fiscal_period",
                    totals_match.alias("totals_match"), period_match.alias("period_match"))


def duplicate_values(df: DataFrame, check: str, value) -> DataFrame:
    """Values of a must-be-unique key that occur more than once (NULLs never clash)."""
    return (df.select(value.alias("key_value")).where(F.col("key_value").isNotNull())
            .groupBy("key_value").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(check).alias("check"), "key_value", "occurrences"))


def domain_violations(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Fiscal periods outside 1-16 and ledger sides other than D or C."""
    period = F.col("fiscal_period")
    bad_period = (headers.where(period.isNull() | ~period.between(1, 16))
                  .select(F.lit("fiscal_period").alias("check"), F.col("txn_id").alias("row_key"),
                          period.cast("string").alias("bad_value")))
    side = F.col("debit_credit")
    bad_side = (lines.where(side.isNull() | ~side.isin("D", "C"))
                .select(F.lit("debit_credit").alias("check"), F.col("gl_id").cast("string").alias("row_key"),
                        side.alias("bad_value")))
    return bad_period.unionByName(bad_side)


def unmatched_references(lines: DataFrame, references: dict) -> DataFrame:
    """Lines whose non-NULL references have no row in their parent table.

    ``references`` maps a reference name to ``(line column, parent table,
    parent key)``.  Each line's references become (fk, value) rows in one
    pass; distinct values (a map-side aggregate, so a customer referenced by
    a third of all lines is one row) are checked against one tagged union of
    parent keys, and only the unmatched values are joined back to the lines.
    """
    refs = (lines.select("gl_id", F.explode(F.array(*[
        F.struct(F.lit(fk).alias("fk"), F.col(col).alias("value"))
        for fk, (col, _, _) in references.items()])).alias("r"))
        .select("gl_id", "r.fk", "r.value").where(F.col("value").isNotNull()))
    parents = None
    for fk, (_, parent, key) in references.items():
        keys = parent.select(F.lit(fk).alias("fk"), F.col(key).alias("value"))
        parents = keys if parents is None else parents.unionByName(keys)
    parents = parents.where(F.col("value").isNotNull()).distinct()
    unmatched = refs.select("fk", "value").distinct().join(parents, ["fk", "value"], "left_anti")
    return refs.join(unmatched, ["fk", "value"], "left_semi").select("gl_id", "fk", "value")


def revenue_customers(rev: DataFrame) -> DataFrame:
    """Exact revenue per company, year and customer (input for rankings)."""
    return (rev.where(F.col("customer_id").isNotNull())
            .groupBy("company_code", "fiscal_year", "customer_id").agg(F.sum("amt").alias("revenue")))


def top_customers(rev: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` customers by posted revenue per company and fiscal year.

    Revenue is summed per customer first, so the ranking window sees one row
    per customer; its partition is a company-year.
    """
    per = revenue_customers(rev)
    w = Window.partitionBy("company_code", "fiscal_year").orderBy(F.desc("revenue"), "customer_id")
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("company_code", "fiscal_year", "rank", "customer_id",
                         rounded("revenue").alias("revenue_vnd"))


def revenue_month_over_month(rev: DataFrame) -> DataFrame:
    """Monthly revenue per product line with the previous calendar month's."""
    per = rev.groupBy("product_line", "posting_month").agg(F.sum("amt").alias("revenue"))
    prev = per.select("product_line",
                      F.date_format(F.add_months(F.to_date(F.concat("posting_month", F.lit("-01"))), 1),
                                    "yyyy-MM").alias("posting_month"),
                      F.col("revenue").alias("prev"))
    j = per.join(prev, ["product_line", "posting_month"], "left")
    growth = pct(F.col("revenue") - F.col("prev"), "prev")
    return j.select("product_line", "posting_month", rounded("revenue").alias("revenue_vnd"),
                    rounded("prev").alias("prev_revenue_vnd"), growth.alias("growth_pct"))


def cost_center_share(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Posted expense per cost centre with its share and rank in the company-year."""
    exp = (lines.where(F.col("account_id").startswith("6") & (F.col("debit_credit") == "D"))
           .select("txn_id", "cost_center", amt_vnd().alias("amt"))
           .join(headers.select("txn_id", "company_code", "fiscal_year"), "txn_id"))
    per = exp.groupBy("company_code", "fiscal_year", "cost_center").agg(F.sum("amt").alias("expense"))
    part = Window.partitionBy("company_code", "fiscal_year")
    ranked = per.withColumns({
        "total": F.sum("expense").over(part),
        "rank": F.row_number().over(part.orderBy(F.desc("expense"), "cost_center"))})
    return ranked.select("company_code", "fiscal_year", "cost_center",
                         rounded("expense").alias("expense_vnd"),
                         pct("expense", "total").alias("share_pct"), "rank")


def account_rollup(chart: DataFrame, own: DataFrame) -> DataFrame:
    """Own and rolled-up net per chart account along ``parent_account`` links.

    Each round doubles the distance that an account sees upwards, so the number
    of rounds is the logarithm of the depth, whatever it is.  Rounds are written,
    so none repeats the ones before.  Links in a circle are an error.
    """
    spark = chart.sparkSession
    accounts = chart.select("account_id", "parent_account")
    size = accounts.count()

    def stage(df: DataFrame) -> DataFrame:
        path = work_path(spark, "account-tree")
        df.write.parquet(path)
        return spark.read.parquet(path)

    ids = accounts.select(F.col("account_id").alias("parent_account"), F.lit(True).alias("_known"))
    # Parents outside the chart make an account a top account.  ``jump`` is the ancestor
    # ``reach`` links above; ``pairs`` holds all ancestors below that distance.
    jumps = stage(accounts.join(broadcast_if_small(ids), "parent_account", "left")
                  .select("account_id", F.when(F.col("_known"), F.col("parent_account")).alias("jump")))
    pairs = accounts.select(F.col("account_id").alias("descendant"), F.col("account_id").alias("ancestor"),
                            F.lit(0).alias("dist"))
    reach = 1
    while jumps.where(F.col("jump").isNotNull()).limit(1).count():
        if reach > size:
            raise ValueError("parent_account links form a circle")
        above = jumps.select(F.col("account_id").alias("_from"), F.col("jump").alias("_to")).where("_to IS NOT NULL")
        further = (above.join(pairs, F.col("_to") == F.col("descendant"))
                   .select(F.col("_from").alias("descendant"), "ancestor", (F.col("dist") + reach).alias("dist")))
        pairs = stage(pairs.unionByName(further))
        next_up = jumps.select(F.col("account_id").alias("_to"), F.col("jump").alias("_next"))
        jumps = stage(jumps.select("account_id", F.col("jump").alias("_to")).join(next_up, "_to", "left")
                      .select("account_id", F.col("_next").alias("jump")))
        reach *= 2
    depth = pairs.groupBy(F.col("descendant").alias("account_id")).agg(F.max("dist").alias("depth"))
    own_net = own.select("account_id", "own")
    rolled = (pairs.join(own_net.withColumnRenamed("account_id", "descendant"), "descendant", "left")
              .groupBy(F.col("ancestor").alias("account_id"))
              .agg(F.sum(F.coalesce(F.col("own"), F.lit(0))).alias("rolled")))
    out = accounts.select("account_id").join(depth, "account_id").join(rolled, "account_id") \
        .join(own_net, "account_id", "left")
    return out.select("account_id", F.col("depth").cast("int").alias("depth"),
                      rounded(F.coalesce(F.col("own"), F.lit(0))).alias("own_net"),
                      rounded("rolled").alias("rolled_net"))


def period_balances(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Opening, movement and closing balance per account, company and fiscal period.

    Movements (debit minus credit in VND) are summed per period first; the
    carry-forward window then runs over one row per period of an account.
    Accounts of classes 5 to 8 (revenue and expense) start each fiscal year at zero.
    """
    signed = (F.when(F.col("debit_credit") == "D", amt_vnd())
              .when(F.col("debit_credit") == "C", -amt_vnd()).otherwise(_zero()))
    moves = (lines.select("txn_id", "account_id", signed.alias("amt"))
             .join(headers.select("txn_id", "company_code", "fiscal_year", "fiscal_period"), "txn_id")
             .groupBy("account_id", "company_code", "fiscal_year", "fiscal_period")
             .agg(F.sum("amt").alias("movement")))
    restarts = F.when(F.substring("account_id", 1, 1).isin("5", "6", "7", "8"), F.col("fiscal_year"))
    w = (Window.partitionBy("account_id", "company_code", restarts).orderBy("fiscal_year", "fiscal_period")
         .rowsBetween(Window.unboundedPreceding, -1))
    opening = F.coalesce(F.sum("movement").over(w), _zero())
    out = moves.withColumn("opening", opening)
    return out.select("account_id", "company_code", "fiscal_year", "fiscal_period",
                      rounded("opening").alias("opening_vnd"), rounded("movement").alias("movement_vnd"),
                      rounded(F.col("opening") + F.col("movement")).alias("closing_vnd"))
