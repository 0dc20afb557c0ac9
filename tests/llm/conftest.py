from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts, or (id, text) pairs, with columns that operators must not trip over."""

    def build(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        full = [(i, t, "en", "made up", len(t or "")) for i, t in rows]
        frame = spark.createDataFrame(full, DOCUMENTS)
        for name in ("first", "windows", "node", "component", "fingerprint", "score", "label", "piece", "start"):
            frame = frame.selectExpr("*", f"'clash' as {name}")
        return frame

    return build
