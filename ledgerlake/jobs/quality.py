"""Quality jobs: error rates, the gold gate, expectations, freshness, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs.gold import dq_monitoring
from ledgerlake.jobs.silver import RULE_CHECKED, all_quarantine, report_date
from ledgerlake.operators.conform import SPECS
from ledgerlake.plans import quality as Q
from ledgerlake.plans import silver as S
from ledgerlake.plans.statistics import column_sketches, merged_statistics
from ledgerlake.session import work_path
from ledgerlake.sources.sinks import write_batch
from ledgerlake.sources.tables import read_changes, read_changes_or_empty, read_table


def routing_counts(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Silver and quarantine row counts per rule-checked table, one pass each.

    A change table that does not exist counts 0; other read errors propagate.
    """
    out = None
    for name in RULE_CHECKED:
        spec = SPECS[name]
        flagged = S.candidates(read_changes_or_empty(spark, folder, name), spec, report_date(as_of))
        key = F.col(spec.key)
        kept = key.isNotNull() & (F.col("_is_deleted") | F.coalesce(F.col("dq_is_clean"), F.lit(False)))
        counts = flagged.agg(F.count_if(kept).alias("silver_rows"),
                             F.count_if(~kept).alias("quarantine_rows"))
        row = counts.select(F.lit(name).alias("table_name"), "silver_rows", "quarantine_rows")
        out = row if out is None else out.unionByName(row)
    return out


def dq_error_rate(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Share of rows sent to quarantine per rule-checked table and overall."""
    return Q.error_rates(routing_counts(spark, folder, as_of))


def dq_error_breakdown(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Rejects per table and error type, ranked by count."""
    return Q.error_breakdown(all_quarantine(spark, folder, as_of))


def dq_gate_verdict(spark: SparkSession, folder: str, threshold_pct: float, as_of=None) -> DataFrame:
    """Whether gold may be refreshed: the overall error rate against a threshold."""
    return Q.gate_verdict(dq_error_rate(spark, folder, as_of), threshold_pct)


def header_expectation_suite(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Header expectations on the silver header table, each and overall."""
    headers = S.silver_transactions(read_changes(spark, folder, "transactions"), report_date(as_of))
    return Q.expectation_suite(headers)


def layer_totals(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Rows in bronze, silver and quarantine and the quality pass rate."""
    bronze = None
    for name in RULE_CHECKED:
        c = read_changes(spark, folder, name).agg(F.count(F.lit(1)).alias("rows"))
        bronze = c if bronze is None else bronze.unionByName(c)
    return Q.layer_totals(bronze, routing_counts(spark, folder, as_of))


def quality_summary(spark: SparkSession, folder: str, as_of=None, now=None) -> DataFrame:
    """Quarantined errors: totals, and per rule its count and tables."""
    return Q.quality_summary(dq_monitoring(spark, folder, as_of, now))


# Watched tables: (layer, table, time column, limit in minutes).
DEFAULT_WATCH = [
    ("bronze", "bronze_messages", "ingested_at", 5),
    ("silver", "txn_header_changes", "kafka_timestamp", 20),
    ("silver", "gl_line_changes", "kafka_timestamp", 20),
]


def freshness_check(spark: SparkSession, folder: str, now=None, watch=None) -> DataFrame:
    """Minutes since each watched table's newest row against its limit."""
    import datetime as dt
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
    rows = None
    for layer, table, column, limit in (watch or DEFAULT_WATCH):
        meta = [F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
                F.lit(limit).alias("limit_minutes")]
        try:
            df = read_table(spark, folder, table)
            newest, readable = df.agg(Q.newest_time(df, column).cast("timestamp").cast("string")).first()[0], True
        except Exception:  # missing, damaged or without the column: all are reported as unreadable
            newest, readable = None, False
        one = spark.range(1).select(*meta, F.lit(newest).cast("timestamp").alias("newest"), F.lit(readable).alias("readable"))
        rows = one if rows is None else rows.unionByName(one)
    return Q.freshness(rows, now)


PROFILED = ["gl_line_changes", "txn_header_changes", "receivable_changes", "payable_changes",
            "customer_changes", "vendor_changes", "fx_api_rates", "budget_sheet", "invoice_csv",
            "bronze_messages", "chart_of_accounts", "cost_centers"]


def table_profile(spark: SparkSession, folder: str, tables=None) -> DataFrame:
    """Row count, column count and column types of each table of a layer."""
    counts, columns = None, []
    for name in (tables or PROFILED):
        c, cols = Q.profile(name, read_table(spark, folder, name))
        counts = c if counts is None else counts.unionByName(c)
        columns += cols
    meta = spark.createDataFrame(columns, "table_name string, column_name string, ordinal int, "
                                          "data_type string, column_count int")
    return meta.join(counts, "table_name").select(
        "table_name", "column_name", "ordinal", "data_type", "row_count", "column_count")


CHANGE_LOGS = ["gl_line_changes", "txn_header_changes", "receivable_changes", "payable_changes", "intercompany_changes",
               "customer_changes", "vendor_changes"]


def add_statistics(df: DataFrame, table_name: str, path: str, batch_id: int) -> None:
    """Store the column sketches of new rows under their batch's number, which a repeated batch replaces."""
    write_batch(column_sketches(df, table_name), f"{path}/{table_name}", batch_id)


def stored_statistics(spark: SparkSession, path: str, tables: list[str]) -> DataFrame:
    """The statistics of all batches stored so far."""
    return merged_statistics(spark.read.parquet(*[f"{path}/{name}/batch_id=*" for name in tables]))


def column_statistics(spark: SparkSession, folder: str, tables: list[str] | None = None, path: str | None = None,
                      batch_id: int = 0) -> DataFrame:
    """Missing values, distinct values and spread of each column of the change tables.

    The sketches are stored below ``path``, so that later batches can be added to them.
    """
    path, tables = path or work_path(spark, "column-statistics"), tables or CHANGE_LOGS
    for name in tables:
        add_statistics(read_table(spark, folder, name), name, path, batch_id)
    return stored_statistics(spark, path, tables)
