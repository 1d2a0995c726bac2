"""Mart edge cases on made-up ledger rows."""

from __future__ import annotations

from decimal import Decimal

from ledgerlake.functions.money import money
from ledgerlake.plans import gold as G
from ledgerlake.plans import silver as S
from tests.rows import events

AS_OF = "2024-12-31"


def test_revenue_fallback_and_distinct_documents(spark):
    heads = S.posted_headers(events(spark, "transactions", {"txn_id": "T1"}), AS_OF)
    lines = S.clean_lines(events(spark, "general_ledger",
                                 {"gl_id": 1, "account_id": "5111", "amount_vnd": None, "amount": 100.0},
                                 {"gl_id": 2, "account_id": "5111", "amount_vnd": 50.0}))
    row = G.revenue_by_product(lines, heads).first()
    assert row["revenue_vnd"] == Decimal("150") and row["num_line_items"] == 2 and row["num_transactions"] == 1
    assert row["product_name"] == "Sữa tươi"


def test_deleted_header_counts_in_budget_but_not_revenue(spark):
    h = events(spark, "transactions", {"txn_id": "T1", "__op": "d", "__deleted": "true"})
    silver = S.silver_transactions(h, AS_OF)
    lines = S.clean_lines(events(spark, "general_ledger",
                                 {"gl_id": 1, "account_id": "6411", "debit_credit": "D", "amount": 10.0,
                                  "amount_vnd": 10.0},
                                 {"gl_id": 2, "account_id": "5111", "debit_credit": "C"}))
    assert G.revenue_by_product(lines, S.live(silver).where("status = 'POSTED'")).count() == 0
    assert G.trial_balance(lines, S.live(silver).where("status = 'POSTED'")).count() == 0
    budget = spark.createDataFrame([], "cost_center string, fiscal_year int, month int, budget_amount decimal(18,2)")
    bva = G.budget_vs_actual(budget, lines, silver).first()
    assert bva["actual"] == Decimal("10.00") and bva["status_flag"] == "OVER_BUDGET"
    assert bva["completion_pct"] is None


def test_budget_tolerance_only_in_account_view(spark):
    heads = S.posted_headers(events(spark, "transactions", {"txn_id": "T1"}), AS_OF)
    lines = S.clean_lines(events(spark, "general_ledger",
                                 {"gl_id": 1, "account_id": "6411", "debit_credit": "D", "amount": 90.0,
                                  "amount_vnd": 90.0, "cost_center": "A"},
                                 {"gl_id": 2, "account_id": "6412", "debit_credit": "D", "amount": 110.0,
                                  "amount_vnd": 110.0, "cost_center": "B"}))
    budget = spark.createDataFrame(
        [("A", 2024, 5, "6411", Decimal("100")), ("B", 2024, 5, "6412", Decimal("100")),
         ("C", 2024, 5, "6413", Decimal("100"))],
        "cost_center string, fiscal_year int, month int, account_code string, budget_amount decimal(18,2)")
    flags = {r["cost_center"]: r["status_flag"] for r in G.budget_variance_by_account(budget, lines, heads).collect()}
    assert flags == {"A": "ON_TRACK", "B": "ON_TRACK", "C": "UNDER_BUDGET"}
    coarse = {r["cost_center"]: r["status_flag"] for r in G.budget_vs_actual(budget, lines, heads).collect()}
    assert coarse == {"A": "UNDER_BUDGET", "B": "OVER_BUDGET", "C": "UNDER_BUDGET"}


def test_cash_flow_uses_document_totals(spark):
    heads = S.posted_headers(events(spark, "transactions", {"txn_id": "T1", "doc_type": "DZ",
                                                            "total_debit": 0.0, "total_credit": 7.0},
                                    {"txn_id": "T2", "doc_type": "ZZ"}), AS_OF)
    rows = {r["flow_category"]: r for r in G.cash_flow_summary(heads).collect()}
    assert rows["INFLOW_AR_COLLECTION"]["net_flow_vnd"] == Decimal("7")
    assert rows["OTHER"]["num_transactions"] == 1


def test_money_rounds_the_printed_amount_half_up(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-1.005,)], "x double")
    assert [r[0] for r in df.select(money("x")).collect()] == [Decimal("1.01"), Decimal("2.68"), Decimal("-1.01")]
