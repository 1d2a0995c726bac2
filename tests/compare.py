"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return float(f"{float(value):.12g}")
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def assert_same_rows(spark_df, con, sql: str, max_show: int = 5) -> None:
    cols, expected = rows_of_duck(con, sql)
    assert list(spark_df.columns) == cols, f"columns differ: {spark_df.columns} vs {cols}"
    actual = rows_of_spark(spark_df)
    a, e = Counter(actual), Counter(expected)
    missing, extra = e - a, a - e
    if missing or extra:
        lines = [f"{len(actual)} rows vs {len(expected)} expected",
                 f"missing ({sum(missing.values())}):"]
        lines += [f"  {r}" for r in list(missing)[:max_show]]
        lines += [f"extra ({sum(extra.values())}):"] + [f"  {r}" for r in list(extra)[:max_show]]
        raise AssertionError("\n".join(lines))
