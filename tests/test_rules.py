"""Row rules, labels, decoding and latest-per-key on small built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.operators.conform import SPECS
from ledgerlake.plans import silver as S
from tests.rows import events

AS_OF = "2024-12-31"


def labels(spark, table, *cases, as_of=AS_OF):
    """Map of key -> error type (None when kept in silver) for one case per key."""
    key = SPECS[table].key
    rows = [{key: (i + 1 if key.endswith("_id") and key != "txn_id" else f"K{i}"), **c}
            for i, c in enumerate(cases)]
    df = events(spark, table, *rows)
    flagged = S.candidates(df, SPECS[table], as_of)
    kept = {r[key] for r in S.silver_from_candidates(flagged, SPECS[table]).collect()}
    out = {}
    for r in S.quarantine_from_candidates(flagged, SPECS[table]).collect():
        out[r[key]] = r["_error_type"]
    return [None if rows[i][key] in kept else out.get(rows[i][key], "MISSING") for i in range(len(rows))]


def test_header_rules(spark):
    got = labels(spark, "transactions",
                 {"total_debit": 0.0, "total_credit": 0.0}, {"total_debit": 0.0, "total_credit": 5.0},
                 {"currency": "XYZ"}, {"company_code": None}, {"status": "INVALID"},
                 {"total_debit": -1000.0}, {"status": None}, {"currency": "usd"},
                 {"status": "posted"}, {"posting_date": 20088}, {"posting_date": 20089},
                 {"total_debit": None, "total_credit": 5.0},
                 {"total_debit": -1.0, "status": "BAD"})
    assert got == ["AMOUNT_ZERO", None, "INVALID_CURRENCY", "NULL_COMPANY_CODE", "INVALID_STATUS",
                   "NEGATIVE_AMOUNT", "UNKNOWN", "INVALID_CURRENCY", "INVALID_STATUS", None,
                   "FUTURE_POSTING_DATE", "UNKNOWN", "NEGATIVE_AMOUNT"]


@pytest.mark.parametrize("currency", ["VND", "USD", "EUR", "JPY", "SGD"])
def test_allowed_currencies_pass(spark, currency):
    assert labels(spark, "transactions", {"currency": currency}) == [None]


def test_null_txn_ids_are_all_quarantined(spark):
    df = events(spark, "transactions", {"txn_id": None}, {"txn_id": None}, {"txn_id": None, "kafka_offset": 0})
    q = S.quarantine_table(df, SPECS["transactions"], AS_OF).collect()
    # Two distinct messages; the third row repeats the first delivery.
    assert sorted(r["_error_type"] for r in q) == ["NULL_TXN_ID", "NULL_TXN_ID"]
    assert S.silver_table(df, SPECS["transactions"], AS_OF).count() == 0


def test_header_decoding(spark):
    df = events(spark, "transactions", {"_updated_at": 1_700_000_000_000_000})
    row = S.silver_table(df, SPECS["transactions"], AS_OF).first()
    assert row["posting_date"] == dt.date(2024, 5, 7)
    assert row["posting_month"] == "2024-05"
    assert row["_updated_at"] == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert row["total_debit"] == Decimal("812500.00")


def test_receivable_rules(spark):
    got = labels(spark, "accounts_receivable",
                 {"customer_id": None}, {"amount": -100.0, "paid_amount": -200.0}, {"status": "CANCELLED"},
                 {"paid_amount": 700_000.0}, {"paid_amount": 640_000.0},
                 {"amount": -5.0, "paid_amount": 0.0}, {"status": "open"}, {"status": "DISPUTED"},
                 {"invoice_date": 20088}, {"invoice_date": 20089}, {"paid_amount": None, "amount": 1.0})
    assert got == ["NULL_CUSTOMER_ID", "NEGATIVE_AMOUNT", "INVALID_STATUS", "PAID_EXCEEDS_AMOUNT", None,
                   "PAID_EXCEEDS_AMOUNT", "INVALID_STATUS", None, None, "FUTURE_INVOICE_DATE", None]


@pytest.mark.parametrize("status", ["OPEN", "PARTIAL", "PAID", "OVERDUE", "DISPUTED"])
def test_receivable_statuses_pass(spark, status):
    assert labels(spark, "accounts_receivable", {"status": status}) == [None]


def test_payable_rules(spark):
    got = labels(spark, "accounts_payable",
                 {"vendor_id": None}, {"amount": -1.0, "paid_amount": -2.0}, {"status": "CANCELLED"},
                 {"status": "DISPUTED"}, {"vendor_id": None, "paid_amount": 9e9},
                 *[{"status": s} for s in ["OPEN", "PARTIAL", "PAID", "OVERDUE"]])
    assert got == ["NULL_VENDOR_ID", "NEGATIVE_AMOUNT", "INVALID_STATUS", "INVALID_STATUS", "NULL_VENDOR_ID",
                   None, None, None, None]


def test_open_balance_and_aging(spark):
    cases = [{"overdue_days": d} for d in [-1, 0, 1, 30, 31, 60, 61, 90, 91, None]]
    cases += [{"status": "PAID", "overdue_days": 120, "paid_amount": 640_000.0},
              {"paid_amount": 150_000.0}, {"amount_vnd": None}]
    df = events(spark, "accounts_receivable", *[{"ar_id": i + 1, **c} for i, c in enumerate(cases)])
    rows = {r["ar_id"]: r for r in S.silver_table(df, SPECS["accounts_receivable"], AS_OF).collect()}
    buckets = [rows[i + 1]["aging_bucket"] for i in range(10)]
    assert buckets == ["CURRENT", "CURRENT", "1_30_DAYS", "1_30_DAYS", "31_60_DAYS", "31_60_DAYS",
                       "61_90_DAYS", "61_90_DAYS", "OVER_90_DAYS", "OVER_90_DAYS"]
    assert rows[11]["aging_bucket"] == "PAID"
    assert rows[12]["outstanding_amount"] == Decimal("490000.00")
    assert rows[13]["outstanding_vnd"] is None
    ap = events(spark, "accounts_payable", {"paid_amount": 90_000.0})
    assert S.silver_table(ap, SPECS["accounts_payable"], AS_OF).first()["outstanding_amount"] == Decimal("180000.00")


def test_ledger_rules(spark):
    got = labels(spark, "general_ledger",
                 {"cost_center": None}, {"amount": 0.0}, {"debit_credit": "D", "amount": -5.0},
                 {"debit_credit": "C", "amount": -5.0}, {"debit_credit": "d", "amount": -5.0},
                 {"debit_credit": "D", "amount": -5.0, "cost_center": None})
    assert got == ["MISSING_COST_CENTER", "AMOUNT_ZERO", "NEGATIVE_AMOUNT", None, None, "NEGATIVE_AMOUNT"]


def test_quarantine_split_counts(spark):
    clean = events(spark, "transactions", {"txn_id": "A"}, {"txn_id": "B"})
    assert S.silver_table(clean, SPECS["transactions"], AS_OF).count() == 2
    mixed = events(spark, "transactions", {"txn_id": "A"}, {"txn_id": "B", "status": "X"},
                   {"txn_id": "C", "currency": "X"})
    assert S.silver_table(mixed, SPECS["transactions"], AS_OF).count() == 1
    assert S.quarantine_table(mixed, SPECS["transactions"], AS_OF).count() == 2
    customers = events(spark, "customers", {"customer_id": "A"}, {"customer_id": "B", "email": None})
    assert S.silver_table(customers, SPECS["customers"], None).count() == 2


def test_latest_event_wins_and_ties_break_on_offset(spark):
    df = events(spark, "transactions",
                {"txn_id": "A", "__ts_ms": 5, "kafka_offset": 1, "status": "DRAFT"},
                {"txn_id": "A", "__ts_ms": 5, "kafka_offset": 2, "status": "POSTED"},
                {"txn_id": "A", "__ts_ms": 4, "kafka_offset": 3, "status": "VOID"})
    row = S.silver_table(df, SPECS["transactions"], AS_OF).first()
    assert row["status"] == "POSTED"


def test_missing_change_markers_mean_live_row(spark):
    df = events(spark, "transactions", {"__op": None, "__deleted": None})
    row = S.silver_table(df, SPECS["transactions"], AS_OF).first()
    assert row["_cdc_op"] == "c" and row["_is_deleted"] is False


def test_delete_is_kept_unvalidated(spark):
    df = events(spark, "transactions", {"txn_id": "A"},
                {"txn_id": "A", "__op": "d", "__deleted": "true", "status": "WHATEVER"})
    rows = S.silver_table(df, SPECS["transactions"], AS_OF).collect()
    assert len(rows) == 1 and rows[0]["_is_deleted"] is True and rows[0]["status"] == "WHATEVER"
    assert S.quarantine_table(df, SPECS["transactions"], AS_OF).count() == 0
    gl = events(spark, "general_ledger", {"__deleted": "true", "cost_center": None})
    row = S.silver_table(gl, SPECS["general_ledger"], AS_OF).first()
    assert row["_is_deleted"] is True and row["dq_is_clean"] is None


def test_bad_latest_version_hides_good_one(spark):
    df = events(spark, "transactions", {"txn_id": "A"}, {"txn_id": "A", "status": "BAD"})
    assert S.silver_table(df, SPECS["transactions"], AS_OF).count() == 0
    assert [r["_error_type"] for r in S.quarantine_table(df, SPECS["transactions"], AS_OF).collect()] == ["INVALID_STATUS"]
