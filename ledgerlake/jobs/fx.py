"""Exchange-rate jobs over the USD rate snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.epoch import days_to_date
from ledgerlake.functions.money import MONEY
from ledgerlake.jobs.ledger import _lines_and_posted
from ledgerlake.jobs.silver import report_date
from ledgerlake.operators import fx
from ledgerlake.operators.cdc import current_rows
from ledgerlake.operators.conform import GENERAL_LEDGER
from ledgerlake.plans import silver as S
from ledgerlake.session import work_path
from ledgerlake.sources.tables import read_changes, read_table
from ledgerlake.sources.versions import published
from ledgerlake.streaming.silver import in_months, store, stored_events


def fx_cross_rates(spark: SparkSession, folder: str) -> DataFrame:
    """VND per unit of each quoted currency, per snapshot."""
    return fx.cross_rates(read_table(spark, folder, "fx_api_rates"))


def fx_quote_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Published quote records with bank rates, reference deviation and key."""
    return fx.quote_records(read_table(spark, folder, "fx_api_rates"))


def missing_vnd_amounts(spark: SparkSession, folder: str, as_of=None, root: str | None = None) -> DataFrame:
    """Posted ledger lines without a VND amount, filled in at the rate valid on their posting date.

    The amounts are also stored in the silver ledger below ``root``, which is built
    first if it is not there.  Amounts that are present stay as they are.
    """
    root = root or work_path(spark, "filled-ledger")
    if not published(spark, f"{root}/silver/{GENERAL_LEDGER.name}"):
        flagged = S.candidates(read_changes(spark, folder, GENERAL_LEDGER.name), GENERAL_LEDGER, report_date(as_of))
        store(spark, root, GENERAL_LEDGER, S.routed(flagged, GENERAL_LEDGER))
    filled = fx.missing_amounts(*_lines_and_posted(spark, folder, as_of), read_table(spark, folder, "fx_api_rates")).checkpoint()
    fill_ledger(spark, root, filled)
    return filled


def fill_ledger(spark: SparkSession, root: str, filled: DataFrame) -> None:
    """Store ``amount_vnd`` of the lines ``filled`` where the silver ledger has none; other months are not written."""
    events = stored_events(spark, root, GENERAL_LEDGER)
    amounts = filled.where("amount_vnd IS NOT NULL").select("gl_id", F.col("amount_vnd").cast(MONEY).alias("_filled"))
    month = GENERAL_LEDGER.partition_column
    months = [row[0] for row in events.where("amount_vnd IS NULL").join(amounts, "gl_id", "left_semi").select(month).distinct().collect()]
    if months:
        both = in_months(events, GENERAL_LEDGER, months).join(amounts, "gl_id", "left")
        store(spark, root, GENERAL_LEDGER, both.withColumn("amount_vnd", F.coalesce("amount_vnd", "_filled")).select(*events.columns),
              published(spark, f"{root}/silver/{GENERAL_LEDGER.name}")["events"]["mark"], months)


def realised_fx_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Exchange gain or loss realised when foreign-currency receivables and payables were settled."""
    sides = [current_rows(read_changes(spark, folder, name), key).select(
        F.lit(kind).alias("item_type"), F.col(key).alias("item_id"), "currency", "status", "paid_amount",
        *[days_to_date(c).alias(c) for c in ("invoice_date", "cleared_date")])
        for kind, name, key in (("AR", "accounts_receivable", "ar_id"), ("AP", "accounts_payable", "ap_id"))]
    return fx.realised_gains(sides[0].unionByName(sides[1]), read_table(spark, folder, "fx_api_rates"))
