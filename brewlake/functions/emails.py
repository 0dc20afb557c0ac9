"""Email comparison keys.

Uniqueness of customer emails ignores case and accents, as the relational
store's default collation does. Spark's ``UNICODE_CI_AI`` collation gives the
same equality, so grouping and joining on the collated value compares emails
that way without rewriting the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def email_key(email: Column | str, trim: bool = False) -> Column:
    """Comparison key of an email: equal for spellings that differ only in case or accents."""
    col = F.col(email) if isinstance(email, str) else email
    if trim:
        col = F.trim(col)
    return F.collate(col, CASE_ACCENT_INSENSITIVE)
