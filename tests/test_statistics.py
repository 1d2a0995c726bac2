"""Column statistics stay within their error bounds, also when parts are added one by one."""

from __future__ import annotations

import bisect
import math

import pytest

from ledgerlake.jobs import quality


@pytest.mark.parametrize("parts", [1, 3])
def test_statistics_of_parts_keep_their_bounds(spark, folder, tmp_path, parts):
    tables = ["gl_line_changes", "customer_changes"]
    for name in tables:
        whole = spark.read.parquet(f"{folder}/{name}.parquet")
        for batch in range(parts):
            part = whole.where(f"pmod(hash(kafka_offset, kafka_partition), {parts}) = {batch}")
            for _ in range(2):  # a repeated batch counts once
                quality.add_statistics(part, name, str(tmp_path), batch)
    found = {(r["table_name"], r["column_name"]): r for r in quality.stored_statistics(spark, str(tmp_path), tables).collect()}
    for name in tables:
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        rows = table.collect()
        assert len([key for key in found if key[0] == name]) == len(table.columns)
        for column, kind in table.dtypes:
            values, row = [r[column] for r in rows if r[column] is not None], found[name, column]
            distinct = len(set(values))
            assert row["null_count"] == len(rows) - len(values)
            assert abs(row["approx_distinct"] - distinct) <= (0.05 * distinct if distinct > 100 else 0), column
            if kind not in ("int", "bigint", "double") or not values:
                assert [row[c] for c in ("min_value", "max_value", "p50", "p95")] == [None] * 4
                continue
            values.sort()
            assert (row["min_value"], row["max_value"]) == (values[0], values[-1])
            for share, value in ((0.5, row["p50"]), (0.95, row["p95"])):
                low, high, rank = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value), math.ceil(share * len(values))
                assert value in values and low - 0.01 * len(values) <= rank <= high + 0.01 * len(values), column
