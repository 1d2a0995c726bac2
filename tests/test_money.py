"""Ratios are rounded once, as exact decimal arithmetic does."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from ledgerlake.functions.money import pct, ratio


def exactly(part: Decimal, whole: Decimal, places: int) -> Decimal | None:
    if not whole:
        return None
    with localcontext(prec=80):
        return (part / whole).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def test_ratios_near_ties_equal_decimal_arithmetic(spark):
    rng = random.Random(4)
    rows = [(Decimal("1234499.96"), Decimal("10000000.00")), (Decimal("-0.05"), Decimal("10.00")), (Decimal(1), Decimal(0)), (Decimal(0), Decimal(-3))]
    for _ in range(3000):
        whole = Decimal(rng.randrange(1, 10**rng.choice([2, 5, 11]))) / 100 * rng.choice([1, -1])
        tie = whole * (Decimal(rng.randrange(-10**5, 10**5)) + Decimal("0.5")) / 10**4
        rows.append((tie.quantize(Decimal("0.01")) + Decimal(rng.choice([-1, 0, 0, 1])) / 100, whole))
    table = spark.createDataFrame(rows, "part decimal(18,2), whole decimal(18,2)")
    found = table.select("part", "whole", pct("part", "whole"), *[ratio("part", "whole", places) for places in (0, 1, 4)]).collect()
    for part, whole, percent, *ratios in found:
        assert percent == exactly(part * 100, whole, 2), (part, whole)
        assert ratios == [exactly(part, whole, places) for places in (0, 1, 4)]
