"""Transactions for analysts who may follow a customer, device or address but not identify them.

Identities become keyed digests (HMAC-SHA-256): equal values have equal tokens
under one secret, in every run, and nobody without it can test a guess.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.latest import latest_transactions

_BLOCK = 64  # bytes that SHA-256 takes at once; the key is padded to them

CARRIED_COLUMNS = [
    "merchant_id",
    "merchant_category",
    "transaction_amount",
    "transaction_timestamp",
    "payment_method",
    "transaction_status",
    "transaction_type",
    "is_fraud",
    "fraud_score",
]
PRIVACY_INPUTS = ["customer_id", "customer_email", "device_id", "ip_address", *CARRIED_COLUMNS]


class Tokens:
    """Turns values into tokens under one secret.

    The padded keys are read from a one-row table while the query runs, so that
    they show in no plan, log or event file, as literals would.
    """

    def __init__(self, latest: DataFrame, secret: str):
        key = secret.encode()
        key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
        pads = [(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))]
        self._pads = latest.sparkSession.createDataFrame(pads, "inner_pad binary, outer_pad binary")

    def of(self, kind: str, value: Column) -> Column:
        """The token of a text; null for null. The same text of another kind has another token."""
        inner, outer = (self._pads.select(c).scalar() for c in ("inner_pad", "outer_pad"))
        message = F.concat(F.lit(f"{kind}:"), value).cast("binary")
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def pseudonymised_transactions(raw: DataFrame, secret: str) -> DataFrame:
    """The current version of every transaction, with tokens in place of identities.

    Customers are told apart by number and e-mail addresses regardless of case
    and of white space around them; devices and IP addresses by their exact text.
    """
    if not secret:
        raise ValueError("a secret is needed: without one, anybody could compute the tokens")
    rows = latest_transactions(raw, PRIVACY_INPUTS)
    tokens = Tokens(rows, secret)
    email = F.lower(F.regexp_replace("customer_email", r"(?U)^\s+|\s+$", ""))
    return rows.select(
        "transaction_key",
        tokens.of("customer", F.col("customer_id").cast("string")).alias("customer_token"),
        tokens.of("email", email).alias("email_token"),
        tokens.of("device", F.col("device_id")).alias("device_token"),
        tokens.of("ip", F.col("ip_address")).alias("ip_token"),
        *CARRIED_COLUMNS,
    )
