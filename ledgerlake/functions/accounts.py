"""Account classes, document categories, payment terms and aging."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product lines of the sales-revenue accounts and their display names.
PRODUCT_NAMES = {
    "5111": "Sữa tươi",
    "5112": "Sữa đặc",
    "5113": "Sữa bột",
    "5114": "Sữa chua",
    "5115": "Kem",
}
PRODUCT_FALLBACK = "Khác"

# Cash-flow category of each document type; any other type is OTHER.
FLOW_CATEGORIES = {
    "DZ": "INFLOW_AR_COLLECTION",
    "KZ": "OUTFLOW_AP_PAYMENT",
    "RV": "REVENUE_INVOICE",
    "DR": "REVENUE_INVOICE",
    "KR": "PURCHASE_INVOICE",
    "RE": "PURCHASE_INVOICE",
    "SA": "GENERAL_POSTING",
    "WA": "GOODS_MOVEMENT",
}

# Days granted by each payment term; END_MONTH and unknown terms get 30.
TERM_DAYS = {"NET15": 15, "NET30": 30, "NET45": 45, "NET60": 60, "NET90": 90, "IMMEDIATE": 0}
DEFAULT_TERM_DAYS = 30

# Upper bounds (inclusive) of the overdue-day aging buckets.
AGING_BUCKETS = [(0, "CURRENT"), (30, "1_30_DAYS"), (60, "31_60_DAYS"), (90, "61_90_DAYS")]
AGING_OVERFLOW = "OVER_90_DAYS"


def _lookup(col: Column, mapping: dict, default) -> Column:
    expr = None
    for key, value in mapping.items():
        expr = (F.when(col == key, F.lit(value)) if expr is None
                else expr.when(col == key, F.lit(value)))
    return expr.otherwise(F.lit(default))


def product_line(account: str = "account_id") -> Column:
    """The 4-character product line of a revenue account."""
    return F.substring(F.col(account), 1, 4)


def product_name(line: str | Column) -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return _lookup(line, PRODUCT_NAMES, PRODUCT_FALLBACK)


def flow_category(doc_type: str = "doc_type") -> Column:
    return _lookup(F.col(doc_type), FLOW_CATEGORIES, "OTHER")


def term_days(terms: str = "payment_terms") -> Column:
    return _lookup(F.col(terms), TERM_DAYS, DEFAULT_TERM_DAYS)


def aging_bucket(overdue: str | Column, status: str | Column | None = None) -> Column:
    """Aging bucket by overdue days; NULL days fall in the last bucket.

    With ``status`` given, settled items (status PAID) are bucketed PAID.
    """
    days = F.col(overdue) if isinstance(overdue, str) else overdue
    expr = None
    if status is not None:
        status = F.col(status) if isinstance(status, str) else status
        expr = F.when(status == "PAID", F.lit("PAID"))
    for bound, label in AGING_BUCKETS:
        expr = (F.when(days <= bound, F.lit(label)) if expr is None
                else expr.when(days <= bound, F.lit(label)))
    return expr.otherwise(F.lit(AGING_OVERFLOW))
