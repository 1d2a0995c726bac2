"""File-feed and raw-message jobs: budget sheet, invoice files, bronze messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs.silver import report_date
from ledgerlake.operators import fx
from ledgerlake.operators.conform import conform_headers
from ledgerlake.plans.invoices import postable, posting_lines, suspected_duplicates
from ledgerlake.session import work_path
from ledgerlake.sources import bronze as BR
from ledgerlake.sources import budget as B
from ledgerlake.sources import invoices as I
from ledgerlake.sources.sinks import write_messages, write_table
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.versions import publish, read_published

BUDGET_RECORD_COLUMNS = ["budget_id", "fiscal_year", "month", "cost_center", "account_code",
                         "budget_amount", "currency", "status", "updated_date", "version", "source"]


def budget_sheet_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every budget sheet row with an id, cleaned and stamped for publishing."""
    return B.budget_records(read_table(spark, folder, "budget_sheet")).select(*BUDGET_RECORD_COLUMNS)


def invoice_csv_ingest(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Invoice file rows typed, with source, file and topic metadata."""
    return I.ingest(read_table(spark, folder, "invoice_csv"), now)


def invoice_posting(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Post invoice files to the general ledger; invoices that can't be posted are set aside with a reason.

    Both tables, ``postings`` and ``rejected``, appear together as a new version below
    ``target`` (by default a new folder under the checkpoint root).  A repeated run
    replaces them, so nothing is posted twice.
    """
    target = target or work_path(spark, "invoice-postings")
    checked = work_path(spark, "checked-invoices")
    write_table(postable(read_table(spark, folder, "invoice_csv")), checked)
    invoices = spark.read.parquet(checked)
    publish(spark, target, {"postings": posting_lines(invoices.where("reason IS NULL")),
                            "rejected": invoices.where("reason IS NOT NULL")})
    return read_published(spark, target, "postings")


def payload_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and value types in each topic's raw messages, so that source schema changes are noticed."""
    return BR.field_inventory(read_table(spark, folder, "bronze_messages"))


def keyed_json_publish(spark: SparkSession, folder: str, now=None, target: str | None = None,
                       fmt: str = "json", **options) -> DataFrame:
    """Publish each ingested invoice row as a keyed JSON message; return what was sent.

    Messages go to ``target`` (a topic with ``fmt="kafka"``, else a folder;
    by default a new folder under the checkpoint root) and are read back from
    a file sink.
    """
    messages = I.publish_records(read_table(spark, folder, "invoice_csv"), now)
    target = target or work_path(spark, "invoice-messages")
    write_messages(messages, target, fmt, **options)
    if fmt == "kafka":
        return messages
    return spark.read.schema("kafka_key string, value string").format(fmt).load(target)


def publish_fx_and_budget(spark: SparkSession, folder: str, target: str | None = None, fmt: str = "json",
                          **options) -> DataFrame:
    """Publish rate quotes and budget rows as keyed JSON messages to their topics; return what was sent.

    ``fmt="kafka"`` sends each message to its ``topic``; otherwise they go to the
    folder ``target`` and are read back from there.
    """
    quotes = fx.quote_records(read_table(spark, folder, "fx_api_rates")).withColumns({
        "base_currency": F.lit("VND"), "timestamp": F.date_format("snapshot_at", "yyyy-MM-dd'T'HH:mm:ss")})
    budget = B.budget_records(read_table(spark, folder, "budget_sheet"))

    def messages(rows: DataFrame, table: str, key: str, left_out: tuple = ()) -> DataFrame:
        value = F.to_json(F.struct(*[c for c in rows.columns if c not in left_out]), {"ignoreNullFields": "false"})
        return rows.select(F.lit(BR.topic_name(table)).alias("topic"), F.col(key).alias("kafka_key"), value.alias("value"))

    sent = messages(quotes, "fx_rates", "kafka_key", ("snapshot_at", "kafka_key")).unionByName(
        messages(budget, "budget_plan", "budget_id"))
    if fmt == "kafka":
        write_messages(sent, None, fmt, **options)
        return sent
    target = target or work_path(spark, "feed-messages")
    write_messages(sent, target, fmt, **options)
    return spark.read.schema("topic string, kafka_key string, value string").format(fmt).load(target)


def suspected_duplicate_invoices(spark: SparkSession, folder: str, max_days: int = 3) -> DataFrame:
    """Invoice rows that look like the same invoice entered twice."""
    return suspected_duplicates(read_table(spark, folder, "invoice_csv"), max_days)


DECODED_HEADER_COLUMNS = ["kafka_partition", "kafka_offset", "txn_id", "doc_type", "company_code",
                          "posting_date", "document_date", "entry_date", "currency", "total_debit",
                          "total_credit", "status", "_updated_at", "_cdc_op", "_cdc_ts_ms",
                          "_is_deleted", "_malformed"]


def decode_header_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Header change messages decoded to typed rows with change metadata."""
    bronze = BR.topic_messages(read_table(spark, folder, "bronze_messages"), "transactions")
    typed = conform_headers(BR.decode_messages(bronze, "transactions"))
    bad = F.col("_malformed")
    return typed.withColumns({
        "_cdc_op": F.when(~bad, F.col("_cdc_op")),
        "_is_deleted": F.when(bad, F.lit(False)).otherwise(F.col("_is_deleted")),
    }).select(*DECODED_HEADER_COLUMNS)


def quarantine_malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Change messages whose payload cannot be decoded, kept for inspection."""
    return BR.malformed_messages(read_table(spark, folder, "bronze_messages"))


def todays_rows(spark: SparkSession, folder: str, as_of=None, table: str = "bronze_messages",
                load_column: str = "ingested_at") -> DataFrame:
    """Rows a layer received on one day, by its load-time column."""
    day = F.lit(str(report_date(as_of))).cast("date")
    df = read_table(spark, folder, table)
    start = day.cast("timestamp_ntz") if dict(df.dtypes).get(load_column) == "timestamp_ntz" else day.cast("timestamp")
    # A range on the raw column keeps the predicate pushable to the scan.
    end = start + F.expr("INTERVAL 1 DAY")
    return df.where((F.col(load_column) >= start) & (F.col(load_column) < end))


def table_preview(spark: SparkSession, folder: str, table: str = "gl_line_changes", n: int = 20,
                  columns=("gl_id", "txn_id", "account_id", "amount")) -> DataFrame:
    """The first ``n`` rows of a table, optionally of chosen columns."""
    df = read_table(spark, folder, table)
    if columns:
        df = df.select(*columns)
    return df.limit(n)
