"""Exchange rates: cross rates from USD snapshots, current rates, quotes, conversion.

Rate snapshots quote units of each currency per US dollar.  VND per unit of a
currency is the snapshot's VND-per-USD divided by the currency's units per USD.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.epoch import as_timestamp
from ledgerlake.functions.money import round_product
from ledgerlake.operators.asof import as_of_join

# VND per USD assumed when a snapshot has no usable VND quote.
DEFAULT_VND_PER_USD = 25000.0
# Currencies quoted against VND through their USD rate.
CROSS_CURRENCIES = ["EUR", "JPY", "SGD"]
QUOTED_CURRENCIES = ["USD", *CROSS_CURRENCIES]
# Bank spread around the mid rate for buy and sell quotes; others use the default.
SPREADS = {"USD": 0.005, "EUR": 0.008, "JPY": 0.006, "SGD": 0.010}
DEFAULT_SPREAD = 0.005


def _units(currency: str) -> Column:
    return F.max(F.when(F.col("currency") == currency, F.col("units_per_usd")))


def cross_rates(snapshots: DataFrame) -> DataFrame:
    """VND per unit of USD, VND and each usable cross currency, per snapshot.

    One aggregate per snapshot pivots the needed quotes into columns (repeated
    rows are harmless under ``max``), then ``stack`` emits the rows: no join.
    """
    per_snapshot = (snapshots
                    .groupBy(as_timestamp("snapshot_at").alias("snapshot_at"))
                    .agg(_units("VND").alias("vnd"),
                         *[_units(c).alias(c.lower()) for c in CROSS_CURRENCIES]))
    v = F.when(F.col("vnd").isNull() | (F.col("vnd") == 0), F.lit(DEFAULT_VND_PER_USD)) \
        .otherwise(F.col("vnd"))
    per_snapshot = per_snapshot.withColumn("v", v)
    pairs = [F.lit("USD"), F.col("v"), F.lit("VND"), F.lit(1.0)]
    for c in CROSS_CURRENCIES:
        units = F.col(c.lower())
        pairs += [F.lit(c), F.when(units > 0, F.round(F.col("v") / units, 2))]
    stacked = per_snapshot.select(
        "snapshot_at",
        F.inline(F.array(*[F.struct(pairs[i].alias("currency"), pairs[i + 1].cast("double").alias("vnd_per_unit"))
                           for i in range(0, len(pairs), 2)])))
    return stacked.where(F.col("vnd_per_unit").isNotNull())


def current_rates(snapshots: DataFrame) -> DataFrame:
    """Latest VND rate per quoted currency from the snapshots quoting it."""
    rates = cross_rates(snapshots).where(F.col("currency").isin(QUOTED_CURRENCIES))
    latest = rates.groupBy("currency").agg(
        F.max(F.struct("snapshot_at", "vnd_per_unit")).alias("l"))
    return latest.select(
        "currency",
        F.col("l.vnd_per_unit").alias("rate_vnd"),
        F.to_date(F.col("l.snapshot_at")).alias("effective_date"),
        F.col("l.snapshot_at").alias("fetched_at"))


def quote_records(snapshots: DataFrame) -> DataFrame:
    """Published quote records: bank buy/sell, reference deviation, key."""
    rates = cross_rates(snapshots).where(F.col("currency") != "VND")
    reference = (snapshots.groupBy(as_timestamp("snapshot_at").alias("snapshot_at"), "currency")
                 .agg(F.max("reference_vnd_per_unit").alias("ref")))
    spread = F.lit(DEFAULT_SPREAD)
    expr = None
    for cur, value in SPREADS.items():
        expr = (F.when(F.col("currency") == cur, F.lit(value)) if expr is None
                else expr.when(F.col("currency") == cur, F.lit(value)))
    spread = expr.otherwise(spread)
    r = F.col("vnd_per_unit")
    out = rates.join(reference, ["snapshot_at", "currency"], "left")
    sbv = F.coalesce(F.col("ref"), r)
    return out.select(
        "snapshot_at",
        F.concat(F.lit("VND/"), F.col("currency")).alias("currency_pair"),
        F.col("currency").alias("quote_currency"),
        r.alias("vnd_per_unit"),
        round_product(r, 1 - spread, 2).alias("bank_buying_rate"),
        round_product(r, 1 + spread, 2).alias("bank_selling_rate"),
        sbv.alias("sbv_reference"),
        F.round((F.try_divide(r, sbv) - 1) * 100, 4).alias("deviation_pct"),
        F.date_format("snapshot_at", "yyyy-MM-dd").alias("rate_date"),
        F.date_format("snapshot_at", "HH:mm:ss").alias("rate_time"),
        F.year("snapshot_at").alias("fiscal_year"),
        F.month("snapshot_at").alias("fiscal_period"),
        F.concat(F.lit("FX_"), F.col("currency"), F.lit("_"),
                 F.date_format("snapshot_at", "yyyyMMdd_HH")).alias("kafka_key"))


def with_vnd_rate(df: DataFrame, rates: DataFrame, currency: str = "currency") -> DataFrame:
    """Attach ``rate``: VND per unit of the row's currency, 1 when unknown.

    ``rates`` holds one row per quoted currency (a handful), so it is
    broadcast; the fact side is never shuffled.
    """
    table = rates.select(F.col("currency").alias("_rate_currency"),
                         F.col("rate_vnd").alias("_rate"))
    table = table.unionByName(
        table.sparkSession.createDataFrame([("VND", 1.0)], "_rate_currency string, _rate double"))
    joined = df.join(F.broadcast(table), F.col(currency) == F.col("_rate_currency"), "left")
    return joined.withColumn("rate", F.coalesce(F.col("_rate"), F.lit(1.0))) \
        .drop("_rate_currency", "_rate")


def with_rate_on(df: DataFrame, snapshots: DataFrame, day: str, rate: str = "rate", rate_time: str = "rate_time") -> DataFrame:
    """Attach the VND rate of the row's ``currency`` that was valid on ``day``, and the time of its snapshot.

    VND has rate 1 and no time.  Without an earlier rate both are NULL; later rates are never used.
    """
    history = cross_rates(snapshots).where(F.col("currency") != "VND")
    joined = as_of_join(df, history, "currency", day, "snapshot_at", "vnd_per_unit", "_quote")
    return joined.withColumns({
        rate: F.when(F.col("currency") == "VND", F.lit(1.0)).otherwise(F.col("_quote.vnd_per_unit")),
        rate_time: F.col("_quote.snapshot_at")}).drop("_quote")


def missing_amounts(lines: DataFrame, headers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """VND amounts of posted lines that have none, at the rate valid on the posting date."""
    missing = lines.where(F.col("amount_vnd").isNull()).select("gl_id", "txn_id", "amount")
    rows = with_rate_on(missing.join(headers.select("txn_id", "currency", "posting_date"), "txn_id"), snapshots, "posting_date")
    return rows.select("gl_id", "currency", "posting_date", F.col("amount").cast("double").alias("amount"), "rate", "rate_time",
                       round_product("amount", "rate", 2).alias("amount_vnd"))


def realised_gains(items: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Exchange gain or loss of settled foreign-currency items; ``items`` has ``item_type`` (AR or AP) and ``item_id``."""
    settled = items.where((F.col("status") == "PAID") & F.col("cleared_date").isNotNull() & (F.col("paid_amount") > 0)
                          & F.col("currency").isin(QUOTED_CURRENCIES))
    rated = with_rate_on(with_rate_on(settled, snapshots, "invoice_date", "booked_rate"), snapshots, "cleared_date", "settled_rate")
    gain = F.col("paid_amount") * (F.col("settled_rate") - F.col("booked_rate"))
    return rated.select("item_type", "item_id", "currency", "paid_amount", "booked_rate", "settled_rate",
                        F.when(F.col("item_type") == "AP", -gain).otherwise(gain).alias("realised_gain"))
