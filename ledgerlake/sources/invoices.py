"""Accounting-package invoice files: ingest and keyed JSON publishing.

The files are UTF-8 CSV with a byte-order mark and a header row.  Every
column is text; the gross amount, VAT and exchange rate are also read as
decimals ('.' as decimal point), unreadable text giving NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlake.functions.epoch import load_time

# Columns of an invoice file, in file order.
INVOICE_COLUMNS = ["so_chung_tu", "ngay_chung_tu", "ngay_hach_toan", "dien_giai", "ma_kh_ncc",
                   "ten_kh_ncc", "ma_tai_khoan_no", "ma_tai_khoan_co", "so_tien", "thue_gtgt",
                   "ma_tien_te", "ty_gia", "loai_chung_tu", "ma_cty", "ten_cty", "nguoi_lap"]
NUMERIC = {"so_tien": "decimal(18,2)", "thue_gtgt": "decimal(18,2)", "ty_gia": "decimal(18,5)"}
# Columns of an ingested record, in order.
INGESTED_COLUMNS = ["_file", "so_chung_tu", "ngay_chung_tu", "ngay_hach_toan", "dien_giai",
                    "ma_kh_ncc", "ma_tai_khoan_no", "ma_tai_khoan_co", "so_tien", "thue_gtgt",
                    "ma_tien_te", "ty_gia", "loai_chung_tu", "ma_cty", "_source", "_topic",
                    "_ingested_at"]
SOURCE = "MISA_CSV"
TOPIC = "erp.misa_invoices"
BOM = "﻿"
DATE_FORMAT = "dd/MM/yyyy"

FILE_SCHEMA = StructType([StructField(c, StringType(), True) for c in INVOICE_COLUMNS])


def read_invoice_files(spark: SparkSession, path: str) -> DataFrame:
    """Read invoice CSV files with their header and an explicit all-text schema.

    The source file name of every row is kept as ``_file``.
    """
    df = (spark.read.schema(FILE_SCHEMA).option("header", True).option("encoding", "UTF-8")
          .option("multiLine", True).option("escape", '"').csv(path))
    return df.select(F.col("_metadata.file_name").alias("_file"), *INVOICE_COLUMNS)


def strip_bom(col: Column) -> Column:
    return F.regexp_replace(col, "^" + BOM, "")


def number(col: str) -> Column:
    """Text read as a decimal; empty or unreadable text gives NULL."""
    return F.col(col).try_cast(NUMERIC[col])


def ingest(rows: DataFrame, now=None) -> DataFrame:
    """Typed invoice records with source, file and topic metadata."""
    cols = {c: (number(c) if c in NUMERIC else strip_bom(F.col(c)) if c == "so_chung_tu" else F.col(c))
            for c in INGESTED_COLUMNS if c in rows.columns}
    return rows.select(*[cols[c].alias(c) for c in INGESTED_COLUMNS if c in cols],
                       F.lit(SOURCE).alias("_source"), F.lit(TOPIC).alias("_topic"),
                       load_time(now).alias("_ingested_at")).select(*INGESTED_COLUMNS)


def _field_value(col: str) -> Column:
    """A numeric field as a VARIANT: the number, or the original text when unreadable."""
    text = F.col(col)
    num = number(col)
    as_text = F.try_variant_get(F.try_parse_json(F.to_json(F.array(text))), "$[0]", "variant")
    return F.when(num.isNotNull(), F.try_parse_json(num.cast("string"))).when(text.isNotNull(), as_text)


def publish_records(rows: DataFrame, now=None) -> DataFrame:
    """One keyed JSON message per ingested invoice row.

    The key is ``{company}_{document}`` (``MISA`` for a missing company, empty
    for a missing document number); the value holds every ingested field.
    """
    fields = []
    for c in INGESTED_COLUMNS:
        if c in NUMERIC:
            fields.append(_field_value(c).alias(c))
        elif c == "_source":
            fields.append(F.lit(SOURCE).alias(c))
        elif c == "_topic":
            fields.append(F.lit(TOPIC).alias(c))
        elif c == "_ingested_at":
            fields.append(F.date_format(load_time(now), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(c))
        elif c == "so_chung_tu":
            fields.append(strip_bom(F.col(c)).alias(c))
        else:
            fields.append(F.col(c).alias(c))
    key = F.concat(F.coalesce(F.col("ma_cty"), F.lit("MISA")), F.lit("_"),
                   F.coalesce(strip_bom(F.col("so_chung_tu")), F.lit("")))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return rows.select(key.alias("kafka_key"), value.alias("value"))


def parse_date(col: str) -> Column:
    return F.try_to_date(F.col(col), DATE_FORMAT)
