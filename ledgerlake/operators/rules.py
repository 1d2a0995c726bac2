"""Row-level quality rules and the clean / quarantine split.

A rule is a boolean column that is true when the row is bad.  Rules are kept
three-valued: a row is clean only when every rule is definitely false, so a
NULL that makes a rule unknowable sends the row to quarantine (as UNKNOWN when
no rule is definitely true) instead of silently dropping it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"


@dataclass(frozen=True)
class Rule:
    flag: str            # name of the dq_ flag column
    bad: Column          # true when the row breaks the rule
    error_type: str      # label when this rule is the first true one
    error_column: str    # column blamed in the label


def flag(df: DataFrame, rules: Sequence[Rule], unchecked: Column | None = None) -> DataFrame:
    """Add one flag column per rule, ``dq_is_clean`` and the ranked label.

    ``rules`` are in rank order: the first true rule names ``_error_type`` and
    ``_error_column``.  Without rules every row is clean.  Rows where
    ``unchecked`` is true (deletes) get a NULL ``dq_is_clean``.  Everything is
    added in one projection.
    """
    if not rules:
        clean = F.lit(True)
        error_type = error_column = F.lit(None).cast("string")
        cols = {}
    else:
        any_bad = None
        for r in rules:
            any_bad = r.bad if any_bad is None else any_bad | r.bad
        clean = ~any_bad
        error_type = F.coalesce(*[F.when(r.bad, F.lit(r.error_type)) for r in rules],
                                F.when(clean.isNull(), F.lit(UNKNOWN)))
        error_column = F.coalesce(*[F.when(r.bad, F.lit(r.error_column)) for r in rules])
        cols = {r.flag: r.bad for r in rules}
    if unchecked is not None:
        clean = F.when(unchecked, F.lit(None).cast("boolean")).otherwise(clean)
    return df.withColumns({**cols, "dq_is_clean": clean, "_error_type": error_type,
                           "_error_column": error_column})


def is_clean() -> Column:
    """Definitely clean: every rule evaluated to false."""
    return F.coalesce(F.col("dq_is_clean"), F.lit(False))
