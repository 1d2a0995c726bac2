"""Masking and encryption on made-up personal data."""

from __future__ import annotations

import hashlib
import os

from ledgerlake.functions import privacy as P


def test_masks(spark):
    df = spark.createDataFrame(
        [("abc@def.com", "0987654321", "0123456789"), ("028-12345678", "028-12345678", "012"),
         ("@x.com", None, None), ("noat", "12", "")], "email string, phone string, tax_code string")
    rows = df.select(P.mask_email("email").alias("e"), P.mask_phone("phone").alias("p"),
                     P.mask_tax_code("tax_code").alias("t")).collect()
    assert (rows[0]["e"], rows[0]["p"], rows[0]["t"]) == ("a**@def.com", "*******321", "0123******")
    assert rows[1]["p"] == "028-*****678" and rows[1]["t"] == "012"
    assert rows[2]["e"] == "@x.com" and rows[2]["p"] is None and rows[2]["t"] is None
    assert rows[3]["e"] == "noat" and rows[3]["p"] == "12" and rows[3]["t"] == ""


def test_pseudonym_is_salted_sha256(spark):
    salt = "made-up-salt"
    df = spark.createDataFrame([("C1",), (None,)], "id string")
    rows = df.select(P.pseudonym("id", salt).alias("h")).collect()
    assert rows[0]["h"] == hashlib.sha256(f"C1-{salt}".encode()).hexdigest()
    assert rows[1]["h"] is None


def test_production_changes_nothing(spark):
    df = spark.createDataFrame([("abc@def.com",)], "email string")
    assert P.mask_pii(df, "production").first()["email"] == "abc@def.com"


def test_encryption_roundtrip_and_failures(spark):
    key, other = os.urandom(32), os.urandom(32)
    df = spark.createDataFrame([("0987654321",), ("",), (None,), ("0987654321",)], "phone string")
    enc = df.withColumn("enc", P.encrypt("phone", key))
    rows = enc.select("phone", "enc", P.decrypt("enc", key).alias("dec"),
                      P.decrypt(P.tamper("enc"), key).alias("tampered"),
                      P.decrypt("enc", other).alias("wrong")).collect()
    assert rows[0]["dec"] == "0987654321" and rows[0]["tampered"] is None and rows[0]["wrong"] is None
    assert rows[1]["enc"] is None and rows[1]["dec"] is None
    assert rows[2]["enc"] is None
    assert rows[0]["enc"] != rows[3]["enc"]
