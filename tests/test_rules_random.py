"""Ranked rule labels against a plain-Python evaluation on random made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerlake.operators.conform import SPECS
from ledgerlake.plans import silver as S
from tests.rows import events

AS_OF = dt.date(2024, 12, 31)
EPOCH = dt.date(1970, 1, 1)


def tri_or(*xs):
    if any(x is True for x in xs):
        return True
    return None if any(x is None for x in xs) else False


def tri_and(*xs):
    if any(x is False for x in xs):
        return False
    return None if any(x is None for x in xs) else True


def cmp(a, op, b):
    if a is None or b is None:
        return None
    return {"<": a < b, ">": a > b, "=": a == b}[op]


def not_in(v, allowed):
    return None if v is None else v not in allowed


def header_rules(r):
    d, c = r["total_debit"], r["total_credit"]
    day = None if r["posting_date"] is None else EPOCH + dt.timedelta(days=r["posting_date"])
    return [("NEGATIVE_AMOUNT", tri_or(cmp(d, "<", 0), cmp(c, "<", 0))),
            ("INVALID_STATUS", not_in(r["status"], {"POSTED", "DRAFT", "VOID"})),
            ("NULL_TXN_ID", r["txn_id"] is None),
            ("NULL_COMPANY_CODE", r["company_code"] is None),
            ("INVALID_CURRENCY", not_in(r["currency"], {"VND", "USD", "EUR", "JPY", "SGD"})),
            ("AMOUNT_ZERO", tri_and(cmp(d, "=", 0), cmp(c, "=", 0))),
            ("FUTURE_POSTING_DATE", cmp(day, ">", AS_OF))]


def receivable_rules(r, partner="customer_id", statuses=("OPEN", "PARTIAL", "PAID", "OVERDUE", "DISPUTED"),
                     label="NULL_CUSTOMER_ID", payable=False):
    paid = r["paid_amount"] if r["paid_amount"] is not None else 0
    day = EPOCH + dt.timedelta(days=r["invoice_date"])
    rules = {"paid": ("PAID_EXCEEDS_AMOUNT", cmp(paid, ">", r["amount"])),
             "future": ("FUTURE_INVOICE_DATE", cmp(day, ">", AS_OF)),
             "partner": (label, r[partner] is None),
             "neg": ("NEGATIVE_AMOUNT", cmp(r["amount"], "<", 0)),
             "status": ("INVALID_STATUS", not_in(r["status"], set(statuses)))}
    order = ["partner", "paid", "future", "neg", "status"] if payable else ["paid", "future", "partner", "neg", "status"]
    return [rules[k] for k in order]


def line_rules(r):
    return [("NEGATIVE_AMOUNT", tri_and(r["debit_credit"] == "D", cmp(r["amount"], "<", 0))),
            ("MISSING_COST_CENTER", r["cost_center"] is None),
            ("AMOUNT_ZERO", cmp(r["amount"], "=", 0))]


def expected_label(results):
    for name, value in results:
        if value is True:
            return name
    return None if all(v is False for _, v in results) else "UNKNOWN"


def pick(rng, values):
    return rng.choice(values)


GENERATORS = {
    "transactions": (lambda rng, i: {
        "txn_id": None if rng.random() < 0.1 else f"T{i}",
        "company_code": pick(rng, ["1000", None]),
        "status": pick(rng, ["POSTED", "DRAFT", "VOID", "posted", "PARKED", None]),
        "currency": pick(rng, ["VND", "USD", "usd", " VND", "THB", None]),
        "total_debit": pick(rng, [0.0, 5.0, -1.0, None]),
        "total_credit": pick(rng, [0.0, 5.0, -1.0, None]),
        "posting_date": pick(rng, [20088, 20089, 19000, None])}, header_rules),
    "accounts_receivable": (lambda rng, i: {
        "ar_id": i + 1, "customer_id": pick(rng, ["C1", None]),
        "status": pick(rng, ["OPEN", "PARTIAL", "PAID", "OVERDUE", "DISPUTED", "open", "CLOSED"]),
        "amount": pick(rng, [0.0, 5.0, -5.0]), "paid_amount": pick(rng, [0.0, 5.0, 6.0, -6.0, None]),
        "invoice_date": pick(rng, [20088, 20089])}, receivable_rules),
    "accounts_payable": (lambda rng, i: {
        "ap_id": i + 1, "vendor_id": pick(rng, ["V1", None]),
        "status": pick(rng, ["OPEN", "PARTIAL", "PAID", "OVERDUE", "DISPUTED", "CANCELLED"]),
        "amount": pick(rng, [0.0, 5.0, -5.0]), "paid_amount": pick(rng, [0.0, 5.0, 6.0, None]),
        "invoice_date": pick(rng, [20088, 20089])},
        lambda r: receivable_rules(r, "vendor_id", ("OPEN", "PARTIAL", "PAID", "OVERDUE"), "NULL_VENDOR_ID", True)),
    "general_ledger": (lambda rng, i: {
        "gl_id": i + 1, "debit_credit": pick(rng, ["D", "C", "d", "X"]),
        "amount": pick(rng, [0.0, 5.0, -5.0]), "cost_center": pick(rng, ["CC1", None])}, line_rules),
}


@pytest.mark.parametrize("table", sorted(GENERATORS))
def test_random_rows_get_the_brute_force_label(spark, table):
    rng = random.Random(hash(table) % 1000)
    make, rules = GENERATORS[table]
    cases = [make(rng, i) for i in range(300)]
    # Each case is its own key (or a NULL key) and message position.
    df = events(spark, table, *[{**c, "kafka_offset": i} for i, c in enumerate(cases)])
    flagged = S.candidates(df, SPECS[table], AS_OF.isoformat())
    got = {r["kafka_offset"]: (r["_error_type"] if not r["dq_is_clean"] else None) for r in flagged.collect()}
    for i, c in enumerate(cases):
        assert got[i] == expected_label(rules(c)), (i, c, got[i])
