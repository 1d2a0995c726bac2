"""Exact money arithmetic: decimals, half-up rounding and safe ratios."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(10, 5)
TOTAL = T.DecimalType(38, 2)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money(col: str | Column) -> Column:
    """A wire amount (double) as decimal(18,2); out of range gives NULL."""
    return _c(col).try_cast(MONEY)


def rate(col: str | Column) -> Column:
    """A wire exchange rate as decimal(10,5)."""
    return _c(col).try_cast(RATE)


def rounded(col: str | Column, places: int = 0) -> Column:
    """Round half up and type the result as decimal(38, places)."""
    return F.round(_c(col), places).cast(T.DecimalType(38, places))


def ratio(part: str | Column, whole: str | Column, places: int) -> Column:
    """``part / whole`` rounded half up once, as decimal(38, places); NULL when ``whole`` is 0 or NULL.

    Both are decimals or whole numbers.  A decimal division rounds by itself, so the
    whole quotient is taken in units of the last place and twice the remainder
    decides on one more.
    """
    units, divisor = (c.cast(T.DecimalType(38, 4)) for c in (_c(part) * F.lit(10 ** places), _c(whole)))
    rest = F.try_mod(units, divisor)
    sign = F.when((units < 0) == (divisor < 0), 1).otherwise(-1)
    quotient = F.try_divide(units - rest, divisor).cast("decimal(38,0)") + F.when(F.abs(rest) * 2 >= F.abs(divisor), sign).otherwise(0)
    return (quotient.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-places))).cast(T.DecimalType(38, places))


def pct(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """``part / whole * 100`` rounded half up; NULL when ``whole`` is 0 or NULL."""
    return ratio(_c(part) * F.lit(100), whole, places)


def amt_vnd() -> Column:
    """Amount in VND, falling back to the document amount."""
    return F.coalesce(F.col("amount_vnd"), F.col("amount"))


def open_amount() -> Column:
    """What is still owed: ``amount - coalesce(paid_amount, 0)``."""
    return F.col("amount") - F.coalesce(F.col("paid_amount"), F.lit(0).cast(MONEY))


def exact(col: str | Column, scale: int = 10) -> Column:
    """A double read as the decimal it prints as, for exact half-up rounding."""
    return _c(col).try_cast(T.DecimalType(28, scale))


def round_product(a: str | Column, b: str | Column, places: int) -> Column:
    """``a * b`` rounded half up on the exact decimal product, as a double."""
    return F.round(exact(a, 4) * exact(b, 10), places).cast("double")
