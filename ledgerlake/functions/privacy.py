"""Masking and column encryption of personal data, as native expressions.

Masks keep enough shape to be useful in non-production copies: the first
letter and domain of an email, the last three digits of each digit run of a
phone number, the first four characters of a tax code.  Customer ids are
replaced by a salted SHA-256 pseudonym so masked tables still join.
Encryption is AES-GCM (randomized and authenticated) rendered as hex text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRODUCTION = "production"
KEEP_TAX_CHARS = 4


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def mask_email(col: str | Column) -> Column:
    """``abc@def.com`` -> ``a**@def.com``; emails without such an '@' are kept."""
    return F.regexp_replace(_c(col), r"(?s)^([^@])[^@]*(@.*)$", "$1**$2")


def mask_phone(col: str | Column) -> Column:
    """Star every digit that three more digits directly follow."""
    return F.regexp_replace(_c(col), r"[0-9](?=[0-9]{3})", "*")


def mask_tax_code(col: str | Column, keep: int = KEEP_TAX_CHARS) -> Column:
    """Keep the first ``keep`` characters and star the rest."""
    c = _c(col)
    return F.concat(F.substring(c, 1, keep), F.repeat(F.lit("*"), F.greatest(F.length(c) - keep, F.lit(0))))


def pseudonym(col: str | Column, salt: str) -> Column:
    """Lower-case hex SHA-256 of ``value || '-' || salt``; NULL stays NULL."""
    return F.sha2(F.concat(_c(col), F.lit("-"), F.lit(salt)), 256)


# Which mask applies to which column.
DEFAULT_POLICY = {"email": mask_email, "phone": mask_phone, "tax_code": mask_tax_code}


def mask_pii(df: DataFrame, env: str, salt: str | None = None, id_column: str | None = None,
             policy=None) -> DataFrame:
    """Apply the masking policy to whichever of its columns exist.

    Nothing changes in production.  With ``id_column`` and a ``salt`` the id
    is replaced by its pseudonym.
    """
    if env == PRODUCTION:
        return df
    policy = policy or DEFAULT_POLICY
    cols = {name: fn(name) for name, fn in policy.items() if name in df.columns}
    if id_column and id_column in df.columns:
        if not salt:
            raise ValueError("a salt is required to pseudonymise ids")
        cols[id_column] = pseudonym(id_column, salt)
    return df.withColumns(cols)


def encrypt(col: str | Column, key: bytes | str) -> Column:
    """AES-GCM ciphertext (random IV) as hex; NULL or empty text gives NULL."""
    return F.hex(F.aes_encrypt(F.nullif(_c(col), F.lit("")), F.lit(key), F.lit("GCM")))


def decrypt(col: str | Column, key: bytes | str) -> Column:
    """Plain text of ``encrypt``'s output; tampered, foreign or empty input gives NULL."""
    return F.try_aes_decrypt(F.unhex(_c(col)), F.lit(key), F.lit("GCM")).cast("string")


def tamper(col: str | Column) -> Column:
    """Change the last hex digit of a ciphertext to another valid hex digit."""
    c = _c(col)
    last = F.substring(c, -1, 1)
    swapped = F.when(last == "0", F.lit("1")).otherwise(F.lit("0"))
    return F.concat(F.left(c, F.length(c) - 1), swapped)
