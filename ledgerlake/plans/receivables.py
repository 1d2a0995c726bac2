"""Receivable and payable analytics over current rows (newest event, not deleted)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.accounts import aging_bucket, term_days
from ledgerlake.functions.epoch import days_to_date, month_key
from ledgerlake.functions.money import MONEY, TOTAL, money, open_amount, pct, ratio, round_product
from ledgerlake.operators.cdc import is_delete, latest_per_key
from ledgerlake.operators.windows import prefix_before

def _zero():
    return F.lit(0).cast(TOTAL)
OPEN_STATUSES = ["OPEN", "PARTIAL", "OVERDUE", "DISPUTED"]


def _date(as_of):
    return F.lit(str(as_of)).cast("date")


def open_item_aging(items: DataFrame, as_of) -> DataFrame:
    """Unpaid receivables aged from their due date as of a date."""
    unpaid = items.where(F.col("status").isin(OPEN_STATUSES))
    days = F.datediff(_date(as_of), F.col("due_date"))
    return unpaid.select("ar_id", "customer_id", "due_date", days.alias("overdue_days"),
                         open_amount().cast(MONEY).alias("outstanding_amount"),
                         aging_bucket(days).alias("aging_bucket"))


def oldest_open(items: DataFrame, k: int = 500, key: str = "ar_id", partner: str = "customer_id", *more: str) -> DataFrame:
    """The ``k`` open or partly paid items due first.

    ``orderBy().limit(k)`` runs as a per-partition top-k merged on one task,
    so only ``k`` rows per partition ever move; ranking the ``k`` survivors
    needs no shuffle of the table.
    """
    top = (items.where(F.col("status").isin("OPEN", "PARTIAL"))
           .select(key, partner, "invoice_no", "due_date", *more,
                   open_amount().cast(MONEY).alias("remaining"))
           .orderBy("due_date", key).limit(k))
    w = Window.orderBy("due_date", key)
    return top.select(F.row_number().over(w).alias("rank"), key, partner, "invoice_no",
                      "due_date", *more, "remaining")


def due_dates(items: DataFrame, customers: DataFrame) -> DataFrame:
    """Expected due date from the customer's payment terms against the stored one."""
    j = items.join(customers.select("customer_id", "payment_terms"), "customer_id", "left")
    expected = F.date_add(F.col("invoice_date"), term_days())
    return j.select("ar_id", "payment_terms", term_days().alias("term_days"), "invoice_date",
                    "due_date", expected.alias("expected_due_date"),
                    (F.col("due_date") == expected).alias("due_date_matches"))


def insert_if_absent(inserts: DataFrame) -> DataFrame:
    """First document per invoice number wins; NULL numbers never conflict.

    Winners are chosen with a ``min(struct)`` aggregate per invoice number
    (map-side combined), then selected with a semi join.
    """
    numbered = inserts.where(F.col("invoice_no").isNotNull())
    winners = (numbered.groupBy("invoice_no")
               .agg(F.min(F.struct("__ts_ms", "kafka_offset", "ar_id")).alias("w"))
               .select(F.col("w.ar_id").alias("ar_id")))
    accepted = numbered.join(winners, "ar_id", "left_semi").unionByName(
        inserts.where(F.col("invoice_no").isNull()))
    return accepted.select("ar_id", "invoice_no", "customer_id", "amount")


def customer_statement(items: DataFrame) -> DataFrame:
    """Invoiced, paid and outstanding per customer and month, with running balance."""
    paid = F.coalesce(F.col("paid_amount"), F.lit(0).cast(MONEY))
    per = (items.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id", "invoice_month")
           .agg(F.count(F.lit(1)).alias("num_invoices"),
                F.sum("amount").cast(TOTAL).alias("invoiced"),
                F.sum(paid).cast(TOTAL).alias("paid")))
    per = per.withColumn("month_outstanding", (F.col("invoiced") - F.col("paid")).cast(TOTAL))
    # One row per customer-month after the aggregate: the window stays small.
    w = (Window.partitionBy("customer_id").orderBy("invoice_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per.withColumn("running_outstanding", F.sum("month_outstanding").over(w).cast(TOTAL))


def credit_exposure(items: DataFrame, customers: DataFrame) -> DataFrame:
    """Open exposure per customer against its credit limit."""
    exposure = (items.where(~F.col("status").eqNullSafe("PAID")).groupBy("customer_id")
                .agg(F.sum(open_amount()).alias("open_exposure")))
    j = customers.select("customer_id", "credit_limit").join(exposure, "customer_id", "left")
    exp = F.coalesce(F.col("open_exposure"), _zero()).cast(TOTAL)
    limit = F.col("credit_limit")
    return j.select("customer_id", "credit_limit", exp.alias("open_exposure"),
                    F.when(limit.isNull() | (limit == 0), F.lit(None))
                    .otherwise(pct(exp, limit)).cast("decimal(38,2)").alias("utilization_pct"),
                    F.coalesce(limit.isNotNull() & (exp > limit), F.lit(False)).alias("over_limit"))


def days_sales_outstanding(items: DataFrame, as_of, window_days: int = 90) -> DataFrame:
    """DSO per sales channel: open balance against the last ``window_days`` of sales."""
    d = _date(as_of)
    recent = (F.col("invoice_date") > F.date_sub(d, window_days)) & (F.col("invoice_date") <= d)
    agg = items.groupBy("sales_channel").agg(
        F.coalesce(F.sum(F.when(~F.col("status").eqNullSafe("PAID"), open_amount())), _zero()).cast(TOTAL)
        .alias("outstanding"),
        F.coalesce(F.sum(F.when(recent, F.col("amount"))), _zero()).cast(TOTAL).alias("sales_90d"))
    dso = ratio(F.col("outstanding") * window_days, "sales_90d", 1)
    return agg.withColumn("dso_days", dso)


def settle(items: DataFrame, payments: DataFrame, key: str) -> DataFrame:
    """Apply payment documents to the items whose invoice number they reference.

    Payments are summed per referenced invoice number before the join; only
    invoice numbers held by a single current item are settled.
    """
    unique = (items.where(F.col("invoice_no").isNotNull()).groupBy("invoice_no")
              .agg(F.count(F.lit(1)).alias("_holders")).where(F.col("_holders") == 1).drop("_holders"))
    per_ref = payments.groupBy(F.col("reference").alias("invoice_no")).agg(
        F.sum("total_debit").alias("payments_total"), F.max("posting_date").alias("_last_payment"))
    open_items = (items.join(unique, "invoice_no", "left_semi")
                  .where(open_amount() > 0))
    j = open_items.join(per_ref, "invoice_no")
    old = F.coalesce(F.col("paid_amount"), F.lit(0).cast(MONEY))
    new_paid = (old + F.col("payments_total")).cast(TOTAL)
    paid_off = new_paid >= F.col("amount")
    return j.select(key, "invoice_no", F.col("paid_amount").alias("old_paid_amount"),
                    F.col("payments_total").cast(TOTAL).alias("payments_total"),
                    new_paid.alias("new_paid_amount"),
                    F.when(paid_off, "PAID").otherwise("PARTIAL").alias("new_status"),
                    F.when(paid_off, F.col("_last_payment")).alias("cleared_date"))


def fifo_allocation(items: DataFrame, cash: DataFrame) -> DataFrame:
    """Allocate each customer's collected cash to its open items, oldest first.

    The running total of earlier items' open amounts is a range-partitioned
    prefix sum, so a customer holding a large share of all items is spread
    over many tasks instead of being sorted in one.
    """
    open_before = F.greatest(open_amount(), F.lit(0).cast(MONEY)).cast(TOTAL)
    base = (items.where(~F.col("status").eqNullSafe("PAID"))
            .select("ar_id", "customer_id", "invoice_date", open_before.alias("open_before")))
    ordered = prefix_before(base, ["customer_id"], ["invoice_date", "ar_id"], "open_before", "_prior")
    j = ordered.join(cash, "customer_id", "left")
    p = F.coalesce(F.col("cash"), _zero())
    allocated = F.least(F.col("open_before"), F.greatest(p - F.col("_prior"), _zero())).cast(TOTAL)
    return j.select("ar_id", "customer_id", "open_before", allocated.alias("allocated"),
                    (F.col("open_before") - allocated).cast(TOTAL).alias("open_after"))


def payables_forecast(items: DataFrame, as_of, horizon_days: int = 90) -> DataFrame:
    """Cash needed for vendor payments by week over the horizon, overdue apart."""
    d = _date(as_of)
    remaining = open_amount()
    due = F.col("due_date")
    open_items = items.where((~F.col("status").eqNullSafe("PAID")) & (remaining > 0))
    bucketed = open_items.select(
        F.when(due < d, F.lit(None).cast("date")).otherwise(F.date_trunc("week", due).cast("date"))
        .alias("due_week"),
        (due < d).alias("overdue"), remaining.alias("remaining"), due)
    kept = bucketed.where((F.col("due_date") < d) | (F.col("due_date") <= F.date_add(d, horizon_days - 1)))
    return kept.groupBy("due_week", "overdue").agg(
        F.count(F.lit(1)).alias("num_items"), F.sum("remaining").cast(TOTAL).alias("amount_due"))


def revaluation(items: DataFrame, rates: DataFrame) -> DataFrame:
    """Unrealised FX gain or loss of open foreign-currency receivables."""
    remaining = open_amount()
    base = (items.where(F.col("currency").isin("USD", "EUR", "JPY", "SGD") & (~F.col("status").eqNullSafe("PAID"))
                        & (F.col("amount") > 0) & F.col("amount_vnd").isNotNull() & (remaining > 0))
            .select("ar_id", "currency", remaining.cast(MONEY).alias("remaining"), "amount", "amount_vnd"))
    # One rate per quoted currency: a bounded broadcast.
    j = base.join(F.broadcast(rates.select("currency", "rate_vnd")), "currency")
    booked = ratio(F.col("remaining") * F.col("amount_vnd"), "amount", 0).cast("double")
    revalued = round_product("remaining", "rate_vnd", 0)
    return j.select("ar_id", "currency", F.col("remaining").cast("double").alias("remaining"),
                    booked.alias("booked_vnd"), revalued.alias("revalued_vnd"),
                    (revalued - booked).alias("unrealised_gain"))


def unapplied(payments: DataFrame, items: DataFrame, doc_type: str) -> DataFrame:
    """Payment documents whose reference settles no single current item.

    ``NO_MATCHING_INVOICE`` when no item holds the referenced number,
    ``AMBIGUOUS_INVOICE`` when several do.  Items are counted per invoice
    number before the join, so the join side has one row per number.
    """
    holders = (items.where(F.col("invoice_no").isNotNull()).groupBy("invoice_no")
               .agg(F.count(F.lit(1)).alias("_holders")))
    j = payments.join(holders, payments["reference"] == holders["invoice_no"], "left")
    reason = (F.when(F.col("_holders").isNull(), "NO_MATCHING_INVOICE")
              .when(F.col("_holders") > 1, "AMBIGUOUS_INVOICE"))
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("txn_id", F.lit(doc_type).alias("doc_type"), "reference", "posting_date",
                    F.col("total_debit").alias("amount"), "reason"))


def aging_roll_rates(changes: DataFrame, as_of) -> DataFrame:
    """How open receivables moved between aging buckets, or were settled, from one month end to the next.

    Only the newest event of an item in each month counts, placed by its commit time
    and not its arrival.  It holds until the item's next such event, so items without
    events in a month still age.  Months whose successor ends after ``as_of`` are left out.
    """
    month = F.trunc(F.date_from_unix_date(F.floor(F.col("__ts_ms") / 86_400_000).cast("int")), "month")
    last = F.add_months(F.trunc(F.date_add(_date(as_of), 1), "month"), -2)  # the last month that has a complete successor
    newest = latest_per_key(changes.where("__ts_ms IS NOT NULL").withColumn("_month", month), ["ar_id", "_month"])
    is_open = ~is_delete() & F.coalesce(F.col("status").isin(OPEN_STATUSES), F.lit(False))
    states = newest.select("ar_id", "_month", is_open.alias("is_open"), days_to_date("due_date").alias("due"),
                           (money("amount") - F.coalesce(money("paid_amount"), F.lit(0).cast(MONEY))).alias("outstanding"))
    order = Window.partitionBy("ar_id").orderBy("_month")
    held = states.withColumns({"next_month": F.lead("_month").over(order), "next_open": F.lead("is_open").over(order),
                               "next_due": F.lead("due").over(order)}).where("is_open")
    until = F.least(F.add_months("next_month", -1), last)
    months = held.where(F.col("_month") <= until).withColumn("month", F.explode(F.sequence("_month", until, F.expr("interval 1 month"))))
    following = F.add_months("month", 1)
    replaced = F.coalesce(F.col("next_month") == following, F.lit(False))

    def bucket(end: Column, due: Column) -> Column:
        return aging_bucket(F.datediff(F.last_day(end), due))

    to_bucket = F.when(replaced & ~F.col("next_open"), "SETTLED").otherwise(
        bucket(following, F.when(replaced, F.col("next_due")).otherwise(F.col("due"))))
    return (months.groupBy(month_key("month").alias("month"), bucket(F.col("month"), F.col("due")).alias("from_bucket"),
                           to_bucket.alias("to_bucket"))
            .agg(F.count(F.lit(1)).alias("num_items"), F.sum("outstanding").cast(TOTAL).alias("outstanding")))
