"""Comparing tags and ids that senders pad with spaces or write in the wrong case."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def loose_text(text: Column | str) -> Column:
    """The text without leading and trailing spaces, A to Z in small letters; other characters stay."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)
