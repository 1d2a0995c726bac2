"""Gold marts kept up to date month by month.

Gold records which version of each silver table it was built from.  A silver version
lists the folders of its months, so the folders that two versions do not share hold
all rows that differ between them.  Those rows tell which months of each mart can
have changed; only these are computed again and replaced, all at once.  A run that
fails leaves gold and its record as they were, so the next run finds the same months.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs.refresh import load_time_text, store_budget, stored_marts
from ledgerlake.jobs.silver import report_date
from ledgerlake.operators.cdc import EVENT_ID
from ledgerlake.operators.conform import (ACCOUNTS_PAYABLE, ACCOUNTS_RECEIVABLE, BUDGET_PLAN, CUSTOMERS, GENERAL_LEDGER,
                                          SPECS, TRANSACTIONS, VENDORS, TableSpec)
from ledgerlake.session import work_path
from ledgerlake.sources.tables import read_changes
from ledgerlake.sources.versions import current_version, publish_parts, published, read_folders, read_published
from ledgerlake.streaming.silver import merge_batches, month_in, process_batch, stored_events

CUTOFF = "2026-06-30 00:00:00"
_PERIOD = ["company_code", "fiscal_year", "fiscal_period", "posting_month"]
# What identifies a row of each mart that is kept by month.
MART_KEYS = {
    "revenue_by_product": ["product_line", "cost_center", *_PERIOD],
    "ar_aging": ["customer_id", "customer_name", "customer_type", "sales_channel", "sales_region", "province", "aging_bucket", "invoice_month"],
    "ap_aging": ["vendor_id", "vendor_name", "vendor_type", "country", "aging_bucket", "invoice_month"],
    "budget_vs_actual": ["cost_center", "fiscal_year", "fiscal_period"],
    "gl_trial_balance": ["account_id", *_PERIOD],
    "cash_flow_summary": ["flow_category", *_PERIOD],
}
BUILT_FROM = "silver_versions"


def mart_month(mart: str, columns: list[str]) -> Column:
    """The month that a row belongs to in a mart: of posting or invoice, or the fiscal period as ``yyyy-MM``."""
    if mart != "budget_vs_actual":
        return F.col("invoice_month" if mart in ("ar_aging", "ap_aging") else "posting_month")
    period = F.col("fiscal_period" if "fiscal_period" in columns else "month")
    return F.concat(F.col("fiscal_year").cast("string"), F.lit("-"), F.lpad(period.cast("string"), 2, "0"))


def differing_rows(spark: SparkSession, root: str, spec: TableSpec, since: int, columns: list[str]) -> DataFrame:
    """``columns`` of the silver rows that are in version ``since`` or in the current one, but not in both.

    A row made from a change event is told by the event's position and labels, so its
    other columns are not read.
    """
    path = f"{root}/silver/{spec.name}"
    old, new = published(spark, path, since)["events"], published(spark, path)["events"]
    sides = [read_folders(spark, table, [x for x in table["folders"] if x not in other["folders"]]).drop("_quarantined_at")
             for table, other in ((old, new), (new, old))]
    if set(EVENT_ID) <= set(sides[0].columns):
        told_by = dict.fromkeys([*EVENT_ID, "_is_rejected", "_error_type", "_error_column", *columns])
        sides = [side.select(*told_by) for side in sides]
    both = sides[0].withColumn("_side", F.lit(-1)).unionByName(sides[1].withColumn("_side", F.lit(1)))
    return both.groupBy(*sides[0].columns).agg(F.sum("_side").alias("_side")).where("_side <> 0").select(*columns)


def touched_mart_months(spark: SparkSession, root: str, since: dict[str, int]) -> dict[str, list | None]:
    """Per mart the months that can differ from those built from the versions ``since``; None for all of them."""
    def differing(spec: TableSpec, *columns: str) -> DataFrame:
        return differing_rows(spark, root, spec, since[spec.name], list(columns))

    def months(mart: str, *rows: DataFrame) -> list:
        each = [df.select(mart_month(mart, df.columns).alias("month")) for df in rows]
        return [row[0] for row in reduce(DataFrame.union, each).distinct().collect()]

    if not since:
        return dict.fromkeys(MART_KEYS)
    period = ["posting_month", "fiscal_year", "fiscal_period"]
    documents = differing(GENERAL_LEDGER, "txn_id").distinct()
    headers = differing(TRANSACTIONS, *period).unionByName(
        stored_events(spark, root, TRANSACTIONS).join(documents, "txn_id", "left_semi").select(*period)).distinct().persist()
    out = {mart: months(mart, headers) for mart in ("revenue_by_product", "gl_trial_balance", "cash_flow_summary", "budget_vs_actual")}
    headers.unpersist()
    out["budget_vs_actual"] += months("budget_vs_actual", differing(BUDGET_PLAN, "fiscal_year", "month"))
    for mart, items, partners in (("ar_aging", ACCOUNTS_RECEIVABLE, CUSTOMERS), ("ap_aging", ACCOUNTS_PAYABLE, VENDORS)):
        changed = differing(partners, partners.key).distinct()
        theirs = stored_events(spark, root, items).join(changed, partners.key, "left_semi")
        out[mart] = months(mart, differing(items, "invoice_month"), theirs)
    return out


def mart_changes(mart: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows added, removed and changed per month between two states of a mart, load times aside."""
    keys = MART_KEYS[mart]
    value = F.struct(*[c for c in new.columns if c not in (*keys, "_month", "_gold_computed_at")])
    both = reduce(DataFrame.unionByName, [df.select("_month", *keys, value.alias("value"), F.lit(side).alias("side"))
                                          for side, df in enumerate((old, new))])
    before, after = (F.max(F.when(F.col("side") == side, F.col("value"))) for side in (0, 1))
    rows = both.groupBy("_month", *keys).agg(before.alias("before"), after.alias("after"))
    counts = {"rows_added": F.col("before").isNull(), "rows_removed": F.col("after").isNull(),
              "rows_changed": F.col("before").isNotNull() & F.col("after").isNotNull() & ~F.col("before").eqNullSafe(F.col("after"))}
    return (rows.groupBy(F.lit(mart).alias("mart"), F.col("_month").alias("month"))
            .agg(*[F.count_if(condition).alias(name) for name, condition in counts.items()])
            .where("rows_added + rows_removed + rows_changed > 0"))


def update_marts(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Bring the published marts up to the stored silver tables; return what changed per mart and month.

    Without marts that were built this way all months are computed.
    """
    gold, names = f"{root}/gold", [*SPECS, BUDGET_PLAN.name]
    last, versions = published(spark, gold), {name: current_version(spark, f"{root}/silver/{name}") for name in names}
    since = {r["name"]: r["version"] for r in read_published(spark, gold, BUILT_FROM).collect()} if BUILT_FROM in last else {}
    months = touched_mart_months(spark, root, since)
    stale = {mart for mart, touched in months.items() if touched is None or touched}

    def within(mart: str, rows: DataFrame) -> DataFrame:
        return rows if months[mart] is None else rows.where(month_in(mart_month(mart, rows.columns), months[mart]))

    marts = stored_marts(spark, root, now or load_time_text(), within)
    new = {mart: marts[mart].withColumn("_month", mart_month(mart, marts[mart].columns)) for mart in marts if mart in stale}
    old = {mart: read_published(spark, gold, mart) if since else df.limit(0) for mart, df in new.items()}
    whole = {"dq_monitoring": marts["dq_monitoring"], BUILT_FROM: spark.createDataFrame(list(versions.items()), "name string, version int")}
    publish_parts(spark, gold, {
        **{mart: (df.hint("rebalance", F.col("_month")), ["_month"], months[mart]) for mart, df in new.items()},
        **{name: (df.withColumn("_month", F.lit("all")), ["_month"], None) for name, df in whole.items()}})
    report = spark.createDataFrame([], "mart string, month string, rows_added long, rows_removed long, rows_changed long")
    for mart in new:
        states = [df if months[mart] is None else df.where(month_in("_month", months[mart])) for df in (old[mart], read_published(spark, gold, mart))]
        report = report.unionByName(mart_changes(mart, *states))
    return report


def incremental_gold_refresh(spark: SparkSession, folder: str, cutoff: str = CUTOFF, as_of=None, now=None, root: str | None = None) -> DataFrame:
    """Build the marts from what arrived before ``cutoff``, then renew only the months that all later events touch.

    Returns the months that differ between the two states, with their added, removed and changed rows.
    """
    root, now = root or work_path(spark, "incremental-gold"), now or load_time_text()
    store_budget(spark, folder, root)
    early = F.coalesce(F.col("kafka_timestamp") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(True))

    def add(spec: TableSpec, batch: int, arrived: Column) -> None:
        process_batch(spark, read_changes(spark, folder, spec.name).where(arrived), batch, spec, root, report_date(as_of), now)
        merge_batches(spark, root, spec)

    for batch, arrived in enumerate((early, ~early)):
        # The tables do not depend on each other, so small ones fill the gaps of large ones.
        with ThreadPoolExecutor(len(SPECS)) as pool:
            list(pool.map(lambda spec: add(spec, batch, arrived), SPECS.values()))
        report = update_marts(spark, root, now)
    return report
