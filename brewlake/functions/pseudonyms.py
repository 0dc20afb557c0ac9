"""Pseudonyms that only the holder of a secret key can work out."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonym(value: Column | str, key: bytes) -> Column:
    """HMAC-SHA256 of a text under ``key``, as 64 hexadecimal digits; null stays null.

    The key travels inside the function, never as a literal, since Spark writes literals to plans and logs.
    Each distinct value of a batch is hashed once.
    """
    if not isinstance(key, bytes) or len(key) < 16:
        raise ValueError("the key must be at least 16 bytes")

    @F.pandas_udf("string")
    def keyed_hash(values: pd.Series) -> pd.Series:
        names = {v: hmac.new(key, v.encode(), hashlib.sha256).hexdigest() for v in values.dropna().unique()}
        return values.map(names)

    return keyed_hash(value)
