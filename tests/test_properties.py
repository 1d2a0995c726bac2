"""Queries without a SQL statement, checked by brute force, round trips or accuracy."""

from __future__ import annotations

import json
import math
import os
import random
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from ledgerlake.jobs import feeds, ledger, privacy, quality, receivables
from ledgerlake.jobs.reference import expand
from tests.conftest import duck_for

AS_OF = "2026-12-31"
NOW = "2027-01-01 00:00:00"


def _expected_number(text):
    """What a numeric field publishes: the number if it reads as one, else the text."""
    if text is None:
        return None
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return text
    return value if value.is_finite() and text.strip() else text


def test_keyed_json_round_trip(spark, folder):
    out = feeds.keyed_json_publish(spark, folder, now=NOW).collect()
    raw = pq.read_table(f"{folder}/invoice_csv.parquet").to_pylist()
    assert len(out) == len(raw)

    def norm(v):
        return str(Decimal(str(v)).normalize()) if isinstance(v, (int, float, Decimal)) else v

    got, want = [], []
    for m in out:
        v = json.loads(m["value"], parse_float=Decimal)
        assert v["_source"] == "MISA_CSV" and v["_topic"] == "erp.misa_invoices"
        got.append((m["kafka_key"], v["_file"], v["so_chung_tu"], v["dien_giai"],
                    norm(v["so_tien"]), norm(v["thue_gtgt"])))
    for r in raw:
        want.append((f"{r['ma_cty'] or 'MISA'}_{r['so_chung_tu'] or ''}", r["_file"], r["so_chung_tu"],
                     r["dien_giai"], norm(_expected_number(r["so_tien"])), norm(_expected_number(r["thue_gtgt"]))))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_approx_distinct_customers_within_bound(spark, folder):
    approx = {r["posting_month"]: r["approx_customers"]
              for r in ledger.approx_distinct_customers_per_month(spark, folder, as_of=AS_OF).collect()}
    con = duck_for(folder)
    rev = expand("$revenue_lines", {"as_of": f"DATE '{AS_OF}'", "now": f"TIMESTAMP '{NOW}'"})
    exact = dict(con.sql(f"SELECT posting_month, count(DISTINCT customer_id) FROM {rev} "
                         f"WHERE customer_id IS NOT NULL GROUP BY 1").fetchall())
    assert set(approx) == set(exact)
    for month, n in exact.items():
        if n <= 100:
            assert approx[month] == n
        else:
            assert abs(approx[month] - n) <= 0.05 * n


def test_days_to_pay_quantiles_rank_bound(spark, folder):
    out = {r["sales_channel"]: r for r in receivables.approx_days_to_pay_quantiles(spark, folder).collect()}
    items = expand("$remaining_ar_dec", {})
    con = duck_for(folder)
    rows = con.sql(f"SELECT sales_channel, cleared_date - invoice_date FROM {items} "
                   f"WHERE status = 'PAID' AND cleared_date IS NOT NULL").fetchall()
    groups = {}
    for ch, d in rows:
        groups.setdefault(ch, []).append(d)
    assert set(out) == set(groups)
    for ch, values in groups.items():
        values.sort()
        n = len(values)
        assert out[ch]["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == out[ch][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_table_profile_matches_files(spark, folder):
    prof = quality.table_profile(spark, folder).collect()
    for table in {r["table_name"] for r in prof}:
        meta = pq.ParquetFile(f"{folder}/{table}.parquet")
        rows = [r for r in prof if r["table_name"] == table]
        assert {r["row_count"] for r in rows} == {meta.metadata.num_rows}
        assert [r["column_name"] for r in sorted(rows, key=lambda r: r["ordinal"])] == meta.schema_arrow.names


def test_table_preview_is_a_bounded_sample(spark, folder):
    rows = feeds.table_preview(spark, folder, n=100).collect()
    assert len(rows) == 100
    full = {tuple(r) for r in spark.read.parquet(f"{folder}/gl_line_changes.parquet")
            .select("gl_id", "txn_id", "account_id", "amount").collect()}
    assert all(tuple(r) in full for r in rows)


def test_encryption_job_round_trip(spark, folder):
    rows = privacy.column_encryption_roundtrip(spark, folder).collect()
    for r in rows:
        expected = r["phone"] if r["phone"] else None
        assert r["phone_dec"] == expected
        assert r["tampered_dec"] is None and r["wrong_key_dec"] is None
        assert (r["phone_enc"] is None) == (expected is None)


def test_invoice_files_read_with_bom(spark, tmp_path):
    from ledgerlake.sources.invoices import INVOICE_COLUMNS, ingest, read_invoice_files
    # A made-up invoice file in the accounting package's layout.
    header = ",".join(INVOICE_COLUMNS)
    line = 'BH1,01/02/2025,01/02/2025,"Bán, hàng ""A""",C1,Khách,131,5111,"1.234.000",10,VND,1,BAN_HANG,1000,Cty,nv1'
    path = tmp_path / "hoadon_01.csv"
    path.write_bytes(("﻿" + header + "\n" + line + "\n").encode("utf-8"))
    rows = ingest(read_invoice_files(spark, str(tmp_path)), NOW).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["so_chung_tu"] == "BH1" and r["_file"] == "hoadon_01.csv" and r["dien_giai"] == 'Bán, hàng "A"'
    assert r["so_tien"] is None and r["thue_gtgt"] == Decimal("10.00")


def test_missing_change_table_counts_as_empty(spark, small_folder, tmp_path):
    for f in os.listdir(small_folder):
        if f != "payable_changes.parquet":
            os.symlink(os.path.join(small_folder, f), tmp_path / f)
    rates = {r["table_name"]: r for r in quality.dq_error_rate(spark, str(tmp_path), as_of=AS_OF).collect()}
    assert (rates["accounts_payable"]["silver_rows"], rates["accounts_payable"]["quarantine_rows"]) == (0, 0)
    assert rates["TOTAL"]["silver_rows"] > 0
