"""Builders of small change-event tables for tests.

Every row here is made up for the tests: a valid base row per table, with
fields overridden per case.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

from ledgerlake.operators.conform import CHANGE_METADATA, WIRE_SCHEMAS

POSITION = "kafka_partition INT, kafka_offset BIGINT, kafka_timestamp TIMESTAMP"

BASE = {
    "transactions": dict(txn_id="T1", doc_number="D1", doc_type="RV", company_code="1000", fiscal_year=2024,
                         fiscal_period=5, posting_date=19850, document_date=19850, entry_date=None,
                         reference=None, header_text=None, currency="VND", exchange_rate=1.0,
                         total_debit=812_500.0, total_credit=0.0, status="POSTED", created_by="u1",
                         source_system=None, reversal_doc=None, _updated_at=None),
    "accounts_receivable": dict(ar_id=1, txn_id="T1", customer_id="C1", invoice_no="INV1",
                                invoice_date=19850, due_date=19890, amount=640_000.0, currency="VND",
                                amount_vnd=640_000.0, paid_amount=0.0, overdue_days=0, status="OPEN",
                                payment_method=None, sales_channel="GT", plant=None, cleared_date=None,
                                created_at=None, updated_at=None),
    "accounts_payable": dict(ap_id=1, txn_id="T1", vendor_id="V1", invoice_no="INV1", invoice_date=19850,
                             due_date=19890, amount=270_000.0, currency="VND", amount_vnd=270_000.0,
                             paid_amount=0.0, overdue_days=0, status="OPEN", purchase_order=None,
                             vendor_type="SERVICE", plant=None, cleared_date=None, created_at=None,
                             updated_at=None),
    "general_ledger": dict(gl_id=1, txn_id="T1", line_item=1, account_id="5113", debit_credit="C",
                           amount=312_500.0, amount_vnd=312_500.0, cost_center="CC0001", plant=None,
                           customer_id=None, vendor_id=None, tax_code=None, assignment=None,
                           item_text=None, profit_center=None, created_at=1_700_000_000_000_000,
                           _updated_at=None),
    "customers": dict(customer_id="C1", customer_name="Khách 1", customer_type="TT", tax_code="0123456789",
                      phone="0987654321", email="abc@def.com", address=None, city=None, province="Hà Nội",
                      country="VN", sales_region="NORTH", sales_channel="GT", credit_limit=100.0,
                      payment_terms="NET30", currency="VND", is_active=True, created_at=0),
}


def schema(table: str) -> StructType:
    return StructType.fromDDL(f"{WIRE_SCHEMAS[table]}, {CHANGE_METADATA}, {POSITION}")


def events(spark, table: str, *overrides: dict):
    """One change event per override dict, on top of the table's base row.

    Offsets default to the position in the list; commit times to 1000 * offset.
    """
    import datetime as dt
    sch = schema(table)
    rows = []
    for i, o in enumerate(overrides):
        row = {**BASE[table], "__op": "c", "__table": table, "__ts_ms": 1000 * (i + 1),
               "__source_ts_ms": None, "__deleted": "false", "kafka_partition": 0, "kafka_offset": i,
               "kafka_timestamp": dt.datetime(2024, 1, 1)}
        row.update(o)
        rows.append(tuple(row.get(f.name) for f in sch.fields))
    return spark.createDataFrame(rows, sch)
