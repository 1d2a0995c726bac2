"""Company statements, the yearly close, roll rates and invoice posting on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from ledgerlake.jobs import feeds, ledger
from ledgerlake.plans.invoices import postable, posting_lines
from ledgerlake.plans.receivables import aging_roll_rates
from ledgerlake.plans.statements import closing_entries
from ledgerlake.sources.invoices import INVOICE_COLUMNS
from ledgerlake.sources.versions import read_published
from tests.conftest import AS_OF
from tests.rows import events


def day(text: str) -> int:
    return (dt.date.fromisoformat(text) - dt.date(1970, 1, 1)).days


def millis(text: str) -> int:
    return day(text) * 86_400_000 + 1


def test_balance_sheet_carries_months_without_postings(spark, folder):
    rows = ledger.balance_sheet(spark, folder, AS_OF).orderBy("company_code", "month").collect()
    months = defaultdict(list)
    for row in rows:
        months[row["company_code"]].append(row["month"])
        assert row["difference"] == row["assets"] + row["unclassified"] - row["liabilities"] - row["equity"] - row["accumulated_profit"]
    for found in months.values():
        numbers = [int(month[:4]) * 12 + int(month[5:]) for month in found]
        assert numbers == list(range(numbers[0], numbers[-1] + 1))


def test_close_balances_and_can_be_repeated(spark, folder, tmp_path):
    target = str(tmp_path / "entries")
    first = sorted(ledger.year_end_close(spark, folder, AS_OF, target).collect())
    earlier = ledger.year_end_close(spark, folder, "2024-12-31", target)
    assert sorted(earlier.collect()) == first  # years after 2024 keep their entries
    sums = defaultdict(Decimal)
    for company, year, _, side, amount in first:
        sums[company, year] += amount if side == "D" else -amount
    assert first and not any(sums.values())


def test_close_ends_with_the_last_full_year(spark):
    lines = events(spark, "general_ledger", {"gl_id": 1, "account_id": "5111", "debit_credit": "C", "amount": 70.0, "amount_vnd": None},
                   {"gl_id": 2, "account_id": "6411", "debit_credit": "D", "amount": 70.0, "amount_vnd": None})
    lines = lines.selectExpr("txn_id", "account_id", "debit_credit", "cast(amount AS decimal(18,2)) amount", "cast(NULL AS decimal(18,2)) amount_vnd")
    posted = events(spark, "transactions", {"txn_id": "T1", "fiscal_year": 2024})
    chart = spark.createDataFrame([("5111", "REVENUE"), ("6411", "EXPENSE")], "account_id string, account_type string")
    assert closing_entries(lines, posted, chart, 2023).count() == 0
    # Revenue equals expense, so nothing goes to retained earnings.
    assert sorted(tuple(r)[2:] for r in closing_entries(lines, posted, chart, 2024).collect()) == [
        ("5111", "D", Decimal(70)), ("6411", "C", Decimal(70))]


def test_roll_rates_equal_a_plain_replay(spark):
    rng, rows = random.Random(5), []
    for offset in range(120):
        month, date = rng.randint(1, 7), rng.randint(1, 28)
        rows.append({"ar_id": rng.randint(1, 25), "kafka_offset": offset, "__ts_ms": millis(f"2024-{month:02}-{date:02}"),
                     "due_date": day(f"2024-{rng.randint(1, 7):02}-15"), "amount": float(rng.randint(10, 99)), "paid_amount": rng.choice([None, 5.0]),
                     "status": rng.choice(["OPEN", "PARTIAL", "OVERDUE", "PAID", "open"]), "__op": rng.choice(["u", "u", "u", "d"]), "__deleted": None})

    def state(item: int, month: int):
        end = dt.date(2024, month + 1, 1) - dt.timedelta(1)
        seen = [r for r in rows if r["ar_id"] == item and r["__ts_ms"] < millis(f"2024-{month + 1:02}-01") - 1]
        row = max(seen, key=lambda r: (r["__ts_ms"], r["kafka_offset"]), default=None)
        if not row or row["__op"] == "d" or row["status"] not in ("OPEN", "PARTIAL", "OVERDUE"):
            return "SETTLED", 0
        late = day(str(end)) - row["due_date"]
        names = ["CURRENT", "1_30_DAYS", "31_60_DAYS", "61_90_DAYS", "OVER_90_DAYS"]
        return names[sum(late > bound for bound in (0, 30, 60, 90))], row["amount"] - (row["paid_amount"] or 0)

    expected = defaultdict(lambda: [0, 0])
    for month in range(1, 8):  # August ends after the report date
        for item in range(1, 26):
            (a, owed), (b, _) = state(item, month), state(item, month + 1)
            if a != "SETTLED" and month < 7:
                expected[f"2024-{month:02}", a, b][0] += 1
                expected[f"2024-{month:02}", a, b][1] += owed
    found = aging_roll_rates(events(spark, "accounts_receivable", *rows), "2024-08-30").collect()
    assert {tuple(r[:3]): [r[3], float(r[4])] for r in found} == dict(expected)


def invoice(**fields):
    row = dict.fromkeys(INVOICE_COLUMNS) | {"so_chung_tu": "A1", "ngay_hach_toan": "05/03/2024", "ma_tai_khoan_no": "1311", "ma_tai_khoan_co": "5111",
                                            "so_tien": "11.01", "thue_gtgt": "1.01", "ty_gia": "0.5", "loai_chung_tu": "BAN_HANG", "ma_cty": "C"}
    return row | {"_file": "a.csv"} | fields


def test_invoices_are_posted_once_or_rejected_with_a_reason(spark):
    rows = [invoice(), invoice(_file="b.csv"), invoice(so_chung_tu="A2", loai_chung_tu="MUA_HANG", thue_gtgt="0"),
            invoice(so_chung_tu="B1"), invoice(so_chung_tu="B1", so_tien="12"), invoice(so_chung_tu="B2", so_tien="1.000.000"),
            invoice(so_chung_tu="B3", thue_gtgt="12"), invoice(so_chung_tu="B4", ngay_hach_toan="2024-03-05"), invoice(so_chung_tu=None),
            invoice(so_chung_tu="B5", ty_gia="0"), invoice(so_chung_tu="B6", loai_chung_tu="KHAC")]
    schema = ", ".join(f"{name} string" for name in [*INVOICE_COLUMNS, "_file"])
    checked = postable(spark.createDataFrame([tuple(r.values()) for r in rows], schema))
    assert sorted((r["so_chung_tu"] or "", r["reason"]) for r in checked.where("reason IS NOT NULL").collect()) == [
        ("", "MISSING_FIELD"), ("B1", "REPEATED_NUMBER"), ("B1", "REPEATED_NUMBER"), ("B2", "INVALID_AMOUNT"), ("B3", "INVALID_TAX"),
        ("B4", "INVALID_DATE"), ("B5", "INVALID_RATE"), ("B6", "UNKNOWN_TYPE")]
    lines = posting_lines(checked.where("reason IS NULL")).orderBy("doc_number", "line_item").collect()
    assert [(r[1], r[2], r[4], r[5], str(r[6]), str(r[7])) for r in lines] == [
        ("A1", 1, "1311", "D", "11.01", "5.51"), ("A1", 2, "5111", "C", "10.00", "5.00"), ("A1", 3, "33311", "C", "1.01", "0.51"),
        ("A2", 1, "1311", "D", "11.01", "5.51"), ("A2", 3, "5111", "C", "11.01", "5.51")]


def test_posting_again_changes_nothing(spark, folder, tmp_path):
    target = str(tmp_path / "postings")
    first = feeds.invoice_posting(spark, folder, target).count()
    assert feeds.invoice_posting(spark, folder, target).count() == first > 0
    assert read_published(spark, target, "rejected").where("reason IS NULL").count() == 0
