"""Privacy jobs: masked copies of the partner masters and column encryption."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions import privacy as P
from ledgerlake.jobs.silver import silver_customers, silver_vendors

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "email", "phone", "tax_code", "province", "_is_deleted"]
VENDOR_COLUMNS = ["vendor_id", "vendor_name", "email", "phone", "tax_code", "bank_account"]


def mask_customer_pii(spark: SparkSession, folder: str, salt: str, env: str = "development") -> DataFrame:
    """Customer master with masked contacts and a salted, joinable pseudonym id."""
    df = silver_customers(spark, folder).select(*CUSTOMER_COLUMNS)
    return P.mask_pii(df, env, salt=salt, id_column="customer_id")


def mask_vendor_pii(spark: SparkSession, folder: str, env: str = "development") -> DataFrame:
    """Vendor master with masked contacts and tax codes; ids stay joinable."""
    return P.mask_pii(silver_vendors(spark, folder).select(*VENDOR_COLUMNS), env)


def column_encryption_roundtrip(spark: SparkSession, folder: str, key: bytes | None = None,
                                other_key: bytes | None = None) -> DataFrame:
    """Encrypt the customer phone column, decrypt it back, and show that
    tampered or wrongly keyed ciphertext decrypts to NULL.

    Keys are never built in: without them, fresh random keys are drawn.
    """
    key = key or os.urandom(32)
    other_key = other_key or os.urandom(32)
    if key == other_key:
        raise ValueError("the two keys must differ")
    df = silver_customers(spark, folder).select("customer_id", "phone")
    enc = df.withColumn("phone_enc", P.encrypt("phone", key))
    return enc.select("customer_id", "phone", "phone_enc",
                      P.decrypt("phone_enc", key).alias("phone_dec"),
                      P.decrypt(P.tamper("phone_enc"), key).alias("tampered_dec"),
                      P.decrypt("phone_enc", other_key).alias("wrong_key_dec"))
