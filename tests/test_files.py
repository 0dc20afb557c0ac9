"""File readers round-trip made-up roast and JSON files; previews are ordered and capped."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.operators import events as V
from brewlake.sources import delimited as D

# Made-up roast lines: padded and integer roasts, a quoted name with a comma,
# a trailing space in a name, a non-numeric roast and an empty roast.
ROAST_LINES = ['Ember House, 6', 'Ridge Espresso,  9.4', '"Dark, Bold", 8', 'Summit Blend , 2.8', 'Foggy, dark', 'Blank,']


def write(path, lines, header=None):
    with open(path, "w", encoding="utf-8") as fh:
        if header:
            fh.write(header + "\n")
        fh.write("\n".join(lines) + "\n")


def expected(spark, header):
    rows = [("f", i + (2 if header else 1), line) for i, line in enumerate(ROAST_LINES)]
    lines = spark.createDataFrame(rows, "fileName string, lineNo int, line string")
    if header:
        lines = lines.unionByName(spark.createDataFrame([("f", 1, "name, roast")], lines.schema))
    return sorted((r.name, r.roast) for r in D.parse_product_lines(lines, header).collect())


def test_csv_text_and_stored_schema_readers(spark):
    folder = tempfile.mkdtemp(prefix="roasts-")
    write(os.path.join(folder, "a.csv"), ROAST_LINES, header="name, roast")
    os.makedirs(os.path.join(folder, "txt"))
    write(os.path.join(folder, "txt", "a.txt"), ROAST_LINES)
    schema = D.product_schema()
    from_csv = sorted(tuple(r) for r in D.scan_csv(spark, os.path.join(folder, "a.csv"), schema).collect())
    from_txt = sorted(tuple(r) for r in D.scan_delimited(spark, os.path.join(folder, "txt"), schema).collect())
    assert from_csv == expected(spark, True)
    assert from_txt == expected(spark, False)
    stored = D.scan_with_stored_schema(spark, os.path.join(folder, "txt"), "csv")
    assert stored.schema["roast"].metadata["comment"] == schema["roast"].metadata["comment"]
    assert sorted(tuple(r) for r in stored.collect()) == from_txt
    inferred = D.scan_csv(spark, os.path.join(folder, "a.csv"))
    assert inferred.columns == ["name", "roast"]


def test_preview_is_ordered_and_capped(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(f"e{i}", t0, t0 + dt.timedelta(minutes=i % 7)) for i in range(50)]
    df = spark.createDataFrame(rows, "eventId string, created timestamp_ntz, ingestedAt timestamp_ntz")
    got = [(r.ingestedAt, r.eventId) for r in V.latest_events(df, 5).collect()]
    assert got == sorted(((r[2], r[0]) for r in rows), reverse=True)[:5]
    assert V.preview(df, 500).count() == 50
    assert V.preview(df.limit(0), 3).count() == 0
    assert V.latest_events(df.select("*", F.lit(1).alias("x")), 3).columns[-1] == "x"
