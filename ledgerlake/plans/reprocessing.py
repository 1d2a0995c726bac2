"""Quarantined events checked again after a rule or reference-data fix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.conform import TableSpec
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.operators.rules import Rule, flag, is_clean


def recheck_rules(spec: TableSpec, recheck_date) -> list[Rule]:
    """The table's ranked rules, with a missing cost centre allowed where ``_exempt`` is true."""
    return [Rule(r.flag, r.bad & ~F.col("_exempt"), r.error_type, r.error_column)
            if r.error_type == "MISSING_COST_CENTER" else r for r in spec.rules(recheck_date)]


def recheck(rejected: DataFrame, spec: TableSpec, rules: Sequence[Rule], chart: DataFrame) -> DataFrame:
    """Rejected events with their ``old_error_type``, new labels and whether they are ``released``.

    An event without a key cannot be released.  ``chart`` names the accounts
    that take no cost centre.
    """
    events = rejected.withColumn("old_error_type", F.col("_error_type"))
    if "account_id" in rejected.columns:
        exempt = (chart.where(~F.col("allows_cost_center")).select(F.col("account_id").alias("_account")).distinct())
        events = (events.join(broadcast_if_small(exempt), F.col("account_id") == F.col("_account"), "left")
                  .withColumn("_exempt", F.col("_account").isNotNull()).drop("_account"))
    return flag(events, rules).withColumn("released", is_clean() & F.col(spec.key).isNotNull())
