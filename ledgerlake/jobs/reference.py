"""Reference SQL (DuckDB dialect) that states what each job returns.

Each ``<job>.sql`` file beside the job modules is an independent statement of
a job's result over the stored tables, used to test the Spark jobs.  The
files share the fragments below through ``$name`` placeholders; ``$as_of``
and ``$now`` are the report date and load time.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from string import Template

HERE = Path(__file__).parent

_ORDER = "ORDER BY __ts_ms DESC, kafka_offset DESC, kafka_partition DESC"
_IS_DEL = "coalesce(__op = 'd' OR __deleted = 'true', false)"


def _latest(table: str, key: str) -> str:
    return (f"(SELECT * FROM {table} WHERE {key} IS NOT NULL "
            f"QUALIFY row_number() OVER (PARTITION BY {key} {_ORDER}) = 1)")


def _events(table: str, key: str) -> str:
    """Newest event per key plus each distinct NULL-key event."""
    return (f"(SELECT * FROM {table} WHERE {key} IS NOT NULL "
            f"QUALIFY row_number() OVER (PARTITION BY {key} {_ORDER}) = 1 "
            f"UNION ALL SELECT * FROM {table} WHERE {key} IS NULL "
            f"QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset) = 1)")


def _remaining(table: str, key: str) -> str:
    return f"(SELECT * FROM {_latest(table, key)} WHERE NOT {_IS_DEL})"


FRAGMENTS: dict[str, str] = {
    "is_del": _IS_DEL,
    # Current (newest, not deleted) raw rows of each change table.
    "remaining_headers": _remaining("txn_header_changes", "txn_id"),
    "remaining_lines": _remaining("gl_line_changes", "gl_id"),
    "remaining_receivables": _remaining("receivable_changes", "ar_id"),
    "remaining_payables": _remaining("payable_changes", "ap_id"),
    "remaining_customers": _remaining("customer_changes", "customer_id"),
    "remaining_vendors": _remaining("vendor_changes", "vendor_id"),
    "latest_customers": _latest("customer_changes", "customer_id"),
    "latest_vendors": _latest("vendor_changes", "vendor_id"),
    # Headers: decode, flag with the ranked rules.
    "hdr_flagged": f"""(SELECT *,
        CASE WHEN f_neg THEN 'NEGATIVE_AMOUNT' WHEN f_status THEN 'INVALID_STATUS'
             WHEN f_id THEN 'NULL_TXN_ID' WHEN f_co THEN 'NULL_COMPANY_CODE'
             WHEN f_cur THEN 'INVALID_CURRENCY' WHEN f_zero THEN 'AMOUNT_ZERO'
             WHEN f_future THEN 'FUTURE_POSTING_DATE' WHEN NOT is_clean THEN 'UNKNOWN' END AS _error_type,
        CASE WHEN f_neg THEN 'total_debit/total_credit' WHEN f_status THEN 'status'
             WHEN f_id THEN 'txn_id' WHEN f_co THEN 'company_code' WHEN f_cur THEN 'currency'
             WHEN f_zero THEN 'total_debit/total_credit' WHEN f_future THEN 'posting_date' END AS _error_column
      FROM (SELECT *, coalesce(NOT (f_neg OR f_status OR f_id OR f_co OR f_cur OR f_zero OR f_future), false) AS is_clean
        FROM (SELECT *,
            (total_debit < 0 OR total_credit < 0) AS f_neg,
            status NOT IN ('POSTED', 'DRAFT', 'VOID') AS f_status,
            txn_id IS NULL AS f_id, company_code IS NULL AS f_co,
            currency NOT IN ('VND', 'USD', 'EUR', 'JPY', 'SGD') AS f_cur,
            (total_debit = 0 AND total_credit = 0) AS f_zero,
            posting_date > $as_of AS f_future
          FROM (SELECT txn_id, doc_number, doc_type, company_code, fiscal_year, fiscal_period,
              DATE '1970-01-01' + posting_date AS posting_date,
              DATE '1970-01-01' + document_date AS document_date,
              reference, currency, CAST(exchange_rate AS DECIMAL(10,5)) AS exchange_rate,
              CAST(total_debit AS DECIMAL(18,2)) AS total_debit,
              CAST(total_credit AS DECIMAL(18,2)) AS total_credit, status,
              make_timestamp(_updated_at) AS _updated_at,
              strftime(DATE '1970-01-01' + posting_date, '%Y-%m') AS posting_month,
              coalesce(__op, 'c') AS _cdc_op, __ts_ms AS _cdc_ts_ms, {_IS_DEL} AS _is_deleted,
              kafka_partition, kafka_offset
            FROM {_events("txn_header_changes", "txn_id")}))))""",
    "silver_headers": "(SELECT * FROM $hdr_flagged WHERE txn_id IS NOT NULL AND (_is_deleted OR is_clean))",
    "posted_headers": "(SELECT * FROM $silver_headers WHERE NOT _is_deleted AND status = 'POSTED')",
    "quarantined_headers": "(SELECT * FROM $hdr_flagged WHERE txn_id IS NULL OR (NOT _is_deleted AND NOT is_clean))",
    # Ledger lines.
    "gl_flagged": f"""(SELECT *,
        CASE WHEN f_neg THEN 'NEGATIVE_AMOUNT' WHEN f_cc THEN 'MISSING_COST_CENTER'
             WHEN f_zero THEN 'AMOUNT_ZERO' WHEN NOT is_clean THEN 'UNKNOWN' END AS _error_type,
        CASE WHEN f_neg THEN 'amount' WHEN f_cc THEN 'cost_center'
             WHEN f_zero THEN 'total_debit/total_credit' END AS _error_column
      FROM (SELECT *, coalesce(NOT (f_neg OR f_cc OR f_zero), false) AS is_clean
        FROM (SELECT *, (debit_credit = 'D' AND amount < 0) AS f_neg, cost_center IS NULL AS f_cc,
                 amount = 0 AS f_zero
          FROM (SELECT gl_id, txn_id, line_item, account_id, debit_credit,
              CAST(amount AS DECIMAL(18,2)) AS amount, CAST(amount_vnd AS DECIMAL(18,2)) AS amount_vnd,
              cost_center, customer_id, vendor_id, make_timestamp(created_at) AS created_at,
              strftime(make_timestamp(created_at), '%Y-%m') AS created_month,
              coalesce(__op, 'c') AS _cdc_op, {_IS_DEL} AS _is_deleted, kafka_partition, kafka_offset
            FROM {_events("gl_line_changes", "gl_id")}))))""",
    "silver_lines": "(SELECT * FROM $gl_flagged WHERE gl_id IS NOT NULL AND (_is_deleted OR is_clean))",
    "clean_lines": "(SELECT * FROM $silver_lines WHERE NOT _is_deleted)",
    "quarantined_lines": "(SELECT * FROM $gl_flagged WHERE gl_id IS NULL OR (NOT _is_deleted AND NOT is_clean))",
}


def _open_items(table: str, key: str, partner: str, partner_label: str, statuses: str,
                extra: str, order: list[str]) -> str:
    labels = {
        "f_paid": ("PAID_EXCEEDS_AMOUNT", "paid_amount"),
        "f_future": ("FUTURE_INVOICE_DATE", "invoice_date"),
        "f_partner": (partner_label, partner),
        "f_neg": ("NEGATIVE_AMOUNT", "amount"),
        "f_status": ("INVALID_STATUS", "status"),
    }
    t = " ".join(f"WHEN {f} THEN '{labels[f][0]}'" for f in order)
    c = " ".join(f"WHEN {f} THEN '{labels[f][1]}'" for f in order)
    return f"""(SELECT *,
        CASE {t} WHEN NOT is_clean THEN 'UNKNOWN' END AS _error_type,
        CASE {c} END AS _error_column
      FROM (SELECT *, coalesce(NOT (f_paid OR f_future OR f_partner OR f_neg OR f_status), false) AS is_clean
        FROM (SELECT *, coalesce(paid_amount, 0) > amount AS f_paid, invoice_date > $as_of AS f_future,
                 {partner} IS NULL AS f_partner, amount < 0 AS f_neg, status NOT IN ({statuses}) AS f_status
          FROM (SELECT {key}, txn_id, {partner}, invoice_no,
              DATE '1970-01-01' + invoice_date AS invoice_date, DATE '1970-01-01' + due_date AS due_date,
              DATE '1970-01-01' + cleared_date AS cleared_date,
              CAST(amount AS DECIMAL(18,2)) AS amount, CAST(amount_vnd AS DECIMAL(18,2)) AS amount_vnd,
              CAST(paid_amount AS DECIMAL(18,2)) AS paid_amount, overdue_days, status, currency, {extra},
              CAST(CAST(amount AS DECIMAL(18,2)) - coalesce(CAST(paid_amount AS DECIMAL(18,2)), 0) AS DECIMAL(18,2)) AS outstanding_amount,
              CAST(CAST(amount_vnd AS DECIMAL(18,2)) - coalesce(CAST(paid_amount AS DECIMAL(18,2)), 0) AS DECIMAL(18,2)) AS outstanding_vnd,
              CASE WHEN status = 'PAID' THEN 'PAID' WHEN overdue_days <= 0 THEN 'CURRENT'
                   WHEN overdue_days <= 30 THEN '1_30_DAYS' WHEN overdue_days <= 60 THEN '31_60_DAYS'
                   WHEN overdue_days <= 90 THEN '61_90_DAYS' ELSE 'OVER_90_DAYS' END AS aging_bucket,
              strftime(DATE '1970-01-01' + invoice_date, '%Y-%m') AS invoice_month,
              {_IS_DEL} AS _is_deleted, kafka_partition, kafka_offset
            FROM {_events(table, key)}))))"""


FRAGMENTS["ar_flagged"] = _open_items(
    "receivable_changes", "ar_id", "customer_id", "NULL_CUSTOMER_ID",
    "'OPEN', 'PARTIAL', 'PAID', 'OVERDUE', 'DISPUTED'", "sales_channel",
    ["f_paid", "f_future", "f_partner", "f_neg", "f_status"])
FRAGMENTS["ap_flagged"] = _open_items(
    "payable_changes", "ap_id", "vendor_id", "NULL_VENDOR_ID",
    "'OPEN', 'PARTIAL', 'PAID', 'OVERDUE'", "vendor_type",
    ["f_partner", "f_paid", "f_future", "f_neg", "f_status"])
FRAGMENTS["silver_ar"] = "(SELECT * FROM $ar_flagged WHERE ar_id IS NOT NULL AND (_is_deleted OR is_clean))"
FRAGMENTS["silver_ap"] = "(SELECT * FROM $ap_flagged WHERE ap_id IS NOT NULL AND (_is_deleted OR is_clean))"
FRAGMENTS["quarantined_ar"] = "(SELECT * FROM $ar_flagged WHERE ar_id IS NULL OR (NOT _is_deleted AND NOT is_clean))"
FRAGMENTS["quarantined_ap"] = "(SELECT * FROM $ap_flagged WHERE ap_id IS NULL OR (NOT _is_deleted AND NOT is_clean))"
FRAGMENTS["silver_customers"] = f"""(SELECT customer_id, customer_name, customer_type, tax_code, phone, email,
    province, sales_region, sales_channel, CAST(credit_limit AS DECIMAL(18,2)) AS credit_limit,
    payment_terms, currency, is_active, make_timestamp(created_at) AS created_at, {_IS_DEL} AS _is_deleted
  FROM $latest_customers)"""
FRAGMENTS["silver_vendors"] = f"""(SELECT vendor_id, vendor_name, vendor_type, tax_code, phone, email, country,
    bank_account, payment_terms, is_active, make_timestamp(created_at) AS created_at, {_IS_DEL} AS _is_deleted
  FROM $latest_vendors)"""
# Budget sheet parsed: trimmed text, integers, amounts without separators.
FRAGMENTS["budget_parsed"] = """(SELECT trim(Budget_ID) AS budget_id,
    TRY_CAST(trim(Fiscal_Year) AS INTEGER) AS fiscal_year, TRY_CAST(trim("Month") AS INTEGER) AS month,
    trim(Cost_Center) AS cost_center, trim(Department) AS department, trim(Account_Code) AS account_code,
    trim(Account_Name) AS account_name, trim(Product_Group) AS product_group,
    coalesce(TRY_CAST(replace(replace(trim(Budget_Amount), '.', ''), ',', '') AS DECIMAL(18,2)), 0) AS budget_amount,
    trim(Currency) AS currency, trim(Approved_By) AS approved_by, trim(Status) AS status,
    trim(Updated_Date) AS updated_date
  FROM budget_sheet WHERE trim(Budget_ID) IS NOT NULL AND trim(Budget_ID) <> '')"""
FRAGMENTS["budget_plan"] = """(SELECT * FROM $budget_parsed
  QUALIFY row_number() OVER (PARTITION BY budget_id ORDER BY updated_date DESC NULLS LAST,
    fiscal_year DESC NULLS LAST, month DESC NULLS LAST, cost_center DESC NULLS LAST,
    department DESC NULLS LAST, account_code DESC NULLS LAST, account_name DESC NULLS LAST,
    product_group DESC NULLS LAST, budget_amount DESC NULLS LAST, currency DESC NULLS LAST,
    approved_by DESC NULLS LAST, status DESC NULLS LAST) = 1)"""
# USD-based snapshots to VND per unit.
FRAGMENTS["fx_cross"] = """(SELECT snapshot_at, currency, vnd_per_unit FROM (
    SELECT snapshot_at, 'USD' AS currency, v AS vnd_per_unit FROM $fx_snap
    UNION ALL SELECT snapshot_at, 'VND', 1.0 FROM $fx_snap
    UNION ALL SELECT snapshot_at, 'EUR', CASE WHEN eur > 0 THEN round(v / eur, 2) END FROM $fx_snap
    UNION ALL SELECT snapshot_at, 'JPY', CASE WHEN jpy > 0 THEN round(v / jpy, 2) END FROM $fx_snap
    UNION ALL SELECT snapshot_at, 'SGD', CASE WHEN sgd > 0 THEN round(v / sgd, 2) END FROM $fx_snap)
  WHERE vnd_per_unit IS NOT NULL)"""
FRAGMENTS["fx_snap"] = """(SELECT snapshot_at,
    CASE WHEN max(units_per_usd) FILTER (WHERE currency = 'VND') IS NULL
           OR max(units_per_usd) FILTER (WHERE currency = 'VND') = 0 THEN 25000.0
         ELSE max(units_per_usd) FILTER (WHERE currency = 'VND') END AS v,
    max(units_per_usd) FILTER (WHERE currency = 'EUR') AS eur,
    max(units_per_usd) FILTER (WHERE currency = 'JPY') AS jpy,
    max(units_per_usd) FILTER (WHERE currency = 'SGD') AS sgd
  FROM fx_api_rates GROUP BY snapshot_at)"""
FRAGMENTS["fx_current"] = """(SELECT currency, vnd_per_unit AS rate_vnd, CAST(snapshot_at AS DATE) AS effective_date,
    snapshot_at AS fetched_at FROM $fx_cross WHERE currency IN ('USD', 'EUR', 'JPY', 'SGD')
  QUALIFY row_number() OVER (PARTITION BY currency ORDER BY snapshot_at DESC) = 1)"""


def _decoded_items(key: str, partner: str, extra: str, source: str) -> str:
    return f"""(SELECT {key}, txn_id, {partner}, invoice_no, DATE '1970-01-01' + invoice_date AS invoice_date,
    DATE '1970-01-01' + due_date AS due_date, DATE '1970-01-01' + cleared_date AS cleared_date,
    CAST(amount AS DECIMAL(18,2)) AS amount, CAST(amount_vnd AS DECIMAL(18,2)) AS amount_vnd,
    CAST(paid_amount AS DECIMAL(18,2)) AS paid_amount, overdue_days, status, currency, {extra},
    strftime(DATE '1970-01-01' + invoice_date, '%Y-%m') AS invoice_month
  FROM {source})"""


# Current rows decoded (no row rules applied).
FRAGMENTS["remaining_ar_dec"] = _decoded_items("ar_id", "customer_id", "sales_channel",
                                               "$remaining_receivables")
FRAGMENTS["remaining_ap_dec"] = _decoded_items("ap_id", "vendor_id", "vendor_type", "$remaining_payables")
FRAGMENTS["distinct_null_key_headers"] = (
    "(SELECT * FROM txn_header_changes WHERE txn_id IS NULL "
    "QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset) = 1)")
# Rows kept by silver and rows quarantined, per rule-checked table.
FRAGMENTS["routing_counts"] = """(
  SELECT 'transactions' AS table_name,
    count(*) FILTER (WHERE txn_id IS NOT NULL AND (_is_deleted OR is_clean)) AS s,
    count(*) FILTER (WHERE NOT (txn_id IS NOT NULL AND (_is_deleted OR is_clean))) AS q FROM $hdr_flagged
  UNION ALL SELECT 'general_ledger',
    count(*) FILTER (WHERE gl_id IS NOT NULL AND (_is_deleted OR is_clean)),
    count(*) FILTER (WHERE NOT (gl_id IS NOT NULL AND (_is_deleted OR is_clean))) FROM $gl_flagged
  UNION ALL SELECT 'accounts_receivable',
    count(*) FILTER (WHERE ar_id IS NOT NULL AND (_is_deleted OR is_clean)),
    count(*) FILTER (WHERE NOT (ar_id IS NOT NULL AND (_is_deleted OR is_clean))) FROM $ar_flagged
  UNION ALL SELECT 'accounts_payable',
    count(*) FILTER (WHERE ap_id IS NOT NULL AND (_is_deleted OR is_clean)),
    count(*) FILTER (WHERE NOT (ap_id IS NOT NULL AND (_is_deleted OR is_clean))) FROM $ap_flagged)"""
FRAGMENTS["error_rates"] = """(SELECT table_name, CAST(s AS BIGINT) AS silver_rows, CAST(q AS BIGINT) AS quarantine_rows,
    CASE WHEN s + q = 0 THEN 0.0 ELSE q * 100.0 / (s + q) END AS error_rate_pct
  FROM (SELECT * FROM $routing_counts UNION ALL SELECT 'TOTAL', sum(s), sum(q) FROM $routing_counts))"""
FRAGMENTS["all_quarantine"] = """(
  SELECT 'transactions' AS source_table, _error_type AS error_type, _error_column AS error_column FROM $quarantined_headers
  UNION ALL SELECT 'general_ledger', _error_type, _error_column FROM $quarantined_lines
  UNION ALL SELECT 'accounts_receivable', _error_type, _error_column FROM $quarantined_ar
  UNION ALL SELECT 'accounts_payable', _error_type, _error_column FROM $quarantined_ap)"""
FRAGMENTS["revenue_lines"] = """(SELECT l.txn_id, l.account_id, substr(l.account_id, 1, 4) AS product_line,
    l.cost_center, l.customer_id, coalesce(l.amount_vnd, l.amount) AS amt, h.company_code, h.fiscal_year,
    h.fiscal_period, h.posting_month
  FROM $clean_lines l JOIN $posted_headers h ON l.txn_id = h.txn_id
  WHERE l.account_id LIKE '511%' AND l.debit_credit = 'C' AND coalesce(l.amount_vnd, l.amount) > 0)"""


def _expand(text: str, params: dict[str, str], depth: int = 0) -> str:
    if depth > 12:
        raise ValueError("fragment nesting too deep")
    out = Template(text).safe_substitute({**FRAGMENTS, **params})
    return out if "$" not in out.replace("$$", "") or out == text else _expand(out, params, depth + 1)


def expand(text: str, params: dict[str, str]) -> str:
    """Fill fragments and parameters into a SQL text."""
    return _expand(text, params)


def reference_sql(name: str, as_of: dt.date | str = None, now: dt.datetime | str = None,
                  **params) -> str:
    """The DuckDB statement of job ``name`` with its parameters filled in."""
    as_of = as_of or dt.date.today()
    now = now or dt.datetime.now().replace(microsecond=0)
    values = {"as_of": f"DATE '{as_of}'", "now": f"TIMESTAMP '{now}'",
              **{k: str(v) for k, v in params.items()}}
    return _expand((HERE / f"{name}.sql").read_text(), values)


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
